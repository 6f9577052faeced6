"""Forecast each sector's monthly imports one year ahead as level * shared trend * seasonal index.

Individual sector series are noisy, so the trend is pooled across all sectors and each sector's seasonal index is
shrunk according to its noise. Window functions operate on data aggregated to one row per sector and month.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    map_keys,
    median,
    regr_slope,
    sequence,
    struct,
    try_divide,
    var_samp,
    when,
)

from quayside.functions.periods import month_index_to_date, month_index, date_to_period
from quayside.operators.lookups import with_sector
from quayside.operators.months import latest_period
from quayside.plans.dashboard.facts import SECTOR, summarise_items
from quayside.plans.dashboard.measures import filter_non_electricity

MONTHS_PER_YEAR = 12
# Number of months between each phase's training cutoff and the end of the history.
HOLDOUT_MONTHS_BY_PHASE = {"backtest": MONTHS_PER_YEAR, "future": 0}
# The level is the median of this many trailing months, after detrending and seasonal adjustment.
LEVEL_MONTHS = 36
# Monthly values are capped at this multiple of the typical value for their sector and calendar month.
SPIKE_FACTOR = 2


def forecast_sectors(history: DataFrame, sectors: DataFrame) -> DataFrame:
    """Backtest on the last twelve months using earlier data, and forecast the next twelve from the full history."""
    facts = with_sector(
        filter_non_electricity(summarise_items(history, SECTOR)), sectors
    )
    series = _build_monthly_series(facts, month_index(latest_period(history)))
    season, trend = col("season"), col("trend")
    adjusted = when(col("ahead") > -LEVEL_MONTHS, try_divide("known", trend * season))
    level = median(adjusted).over(_phase_window("sector"))
    return (
        series.transform(_cap_outliers)
        .transform(_with_trend)
        .transform(_with_seasonality)
        .withColumn("forecast_usd", greatest(level * trend * season, lit(0.0)))
        .filter(col("ahead") > 0)
        .select(
            "sector",
            month_index_to_date(col("month")).alias("month_start"),
            "phase",
            "actual_usd",
            "forecast_usd",
        )
    )


def _build_monthly_series(facts: DataFrame, last_month: Column) -> DataFrame:
    """Build a zero-filled monthly series per sector and phase. ``known`` is null after the cutoff (``ahead`` > 0)."""
    month = col("month")
    end = col("last_month")
    cutoff = col("made_in")
    phases = (
        struct(lit(phase).alias("phase"), (end - holdout).alias("made_in"))
        for phase, holdout in HOLDOUT_MONTHS_BY_PHASE.items()
    )
    start = F.min(array_min(map_keys("by_month"))).over(Window.partitionBy())
    actual = when(month <= end, coalesce(col("by_month")[month], lit(0.0)))
    return (
        facts.groupBy(
            "sector", month_index(date_to_period("month_start")).alias("month")
        )
        .agg(F.sum("fob_usd").alias("fob_usd"))
        .groupBy("sector")
        .agg(
            map_from_entries(collect_list(struct("month", "fob_usd"))).alias("by_month")
        )
        .withColumn("last_month", last_month)
        .withColumn("first_month", start)
        .select("*", inline(array(*phases)))
        .withColumn(
            "month",
            explode(
                sequence(least("first_month", cutoff + 1), cutoff + MONTHS_PER_YEAR)
            ),
        )
        .select(
            "phase",
            "sector",
            "month",
            (month % MONTHS_PER_YEAR).alias("slot"),
            (month - cutoff).alias("ahead"),
            actual.alias("actual_usd"),
            when(month <= cutoff, actual).alias("known"),
        )
    )


def _cap_outliers(series: DataFrame) -> DataFrame:
    """Cap outliers so that a single month does not distort the trend or seasonality."""
    observed = col("known")
    baseline = greatest(
        median(observed).over(_phase_window("sector", "slot")),
        median(observed).over(_phase_window("sector")),
    )
    upper_bound = baseline * SPIKE_FACTOR
    return series.withColumn(
        "known", when(observed > upper_bound, upper_bound).otherwise(observed)
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add a log-linear trend, fitted to full-year totals to avoid seasonal bias."""
    year_window = _phase_window("year")
    is_full_year = (
        F.max("ahead").over(year_window) - F.min("ahead").over(year_window)
        == MONTHS_PER_YEAR - 1
    )
    yearly_growth = coalesce(
        regr_slope("log_total", "year").over(_phase_window()), lit(0.0)
    )
    return (
        series.withColumn("year", ceil(col("ahead") / MONTHS_PER_YEAR))
        .withColumn(
            "log_total", when(is_full_year, log(F.sum("known").over(year_window)))
        )
        .withColumn("trend", exp(yearly_growth * col("ahead") / MONTHS_PER_YEAR))
    )


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add seasonal indices, shrinking the pooled index towards 1 and each sector's towards the pooled index."""
    detrended = col("known") / col("trend")
    pooled_total = F.sum(detrended).over(_phase_window("month"))
    return (
        series.withColumn("together", pooled_total)
        .withColumn(
            "common_ratio",
            try_divide("together", avg("together").over(_phase_window())),
        )
        .withColumn(
            "own_ratio",
            try_divide(detrended, avg(detrended).over(_phase_window("sector"))),
        )
        .transform(
            _with_shrunk_seasonal_index, "common_ratio", lit(1.0), "common_season"
        )
        .transform(
            _with_shrunk_seasonal_index,
            "own_ratio",
            col("common_season"),
            "season",
            "sector",
        )
    )


def _with_shrunk_seasonal_index(
    series: DataFrame, ratio: str, prior: Column, name: str, *group: str
) -> DataFrame:
    """Add the mean ratio per calendar month, shrunk towards ``prior`` by the fraction of variance due to noise."""
    calendar_month_window = _phase_window(*group, "slot")
    group_window = _phase_window(*group)
    deviation = col("gap")
    sampling_variance = try_divide(
        var_samp(ratio).over(calendar_month_window),
        count(ratio).over(calendar_month_window),
    )
    weight = greatest(
        1
        - try_divide(
            avg("noise").over(group_window),
            avg(deviation * deviation).over(group_window),
        ),
        lit(0.0),
    )
    with_stats = series.withColumns(
        {
            "gap": avg(ratio).over(calendar_month_window) - prior,
            "noise": sampling_variance,
        }
    )
    return with_stats.withColumn(
        name, prior + coalesce(weight * deviation, lit(0.0))
    ).drop("gap", "noise")


def _phase_window(*group: str) -> WindowSpec:
    return Window.partitionBy("phase", *group)
