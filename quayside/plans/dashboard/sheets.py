"""Compute the data for each dashboard sheet, in page order: overview, origins, products, logistics and method.

Every sheet takes facts, either computed from the history or read from the published dataset. Window functions run
over totals by month or dimension member, so their input is bounded by the number of months and lookup table entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    inline,
    lit,
    min_by,
    month,
    row_number,
    struct,
    try_divide,
    when,
)

from quayside.functions.numbers import (
    BILLION,
    MILLION,
    THOUSAND,
    round_to_cents,
    variation,
)
from quayside.functions.periods import month_text
from quayside.operators.lookups import OTHER, OTHER_MODES, REST_OF_WORLD, SPECIAL_AREAS
from quayside.operators.ranking import (
    descending_by,
    display_position,
    share_of_group,
    rank_top_n,
    sum_over_group,
)
from quayside.plans.dashboard.measures import (
    sum_in_billions,
    moving_average,
    aggregate_recent_fob,
    filter_non_electricity,
    with_share,
    year_no,
    compute_yearly_shares,
)
from quayside.plans.dashboard.selection import NO_SELECTION, with_rollup_member

FUELS = "Combustibles"
PIPELINE_MODE = "Ductos"
LARGE_CHAPTER_SHARE = 0.015
MODE_GROUP_ORDER = ("Acuática", "Terrestre", "Aérea", PIPELINE_MODE, OTHER_MODES)
CALENDAR_COLUMNS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def kpis(facts: DataFrame) -> DataFrame:
    """Return one row of KPIs: recent imports, their relative change, and the top origin and sector with shares."""
    totals_df = (
        facts.unpivot(
            ["fob_recent_usd", "fob_previous_usd"],
            ["origin", "sector"],
            "dimension",
            "member",
        )
        .groupBy("dimension", "member")
        .agg(
            F.sum("fob_recent_usd").alias("recent"),
            F.sum("fob_previous_usd").alias("previous"),
        )
    )

    def get_measure(dimension: str, measure: str) -> Column:
        return when(col("dimension") == dimension, col(measure))

    def build_top_member_aggs(dimension: str) -> list[Column]:
        recent_fob = get_measure(dimension, "recent")
        top_member = min_by(
            "member", when(recent_fob.isNotNull(), struct(-recent_fob, "member"))
        )
        share = try_divide(F.max(recent_fob), F.sum(recent_fob))
        return [
            top_member.alias(f"top_{dimension}"),
            share.alias(f"top_{dimension}_share"),
        ]

    return totals_df.agg(
        sum_in_billions(get_measure("origin", "recent")).alias("recent_bn"),
        variation(
            F.sum(get_measure("origin", "recent")),
            F.sum(get_measure("origin", "previous")),
        ).alias("variation"),
        *build_top_member_aggs("origin"),
        *build_top_member_aggs("sector"),
    )


def monthly_evolution(facts: DataFrame, milestones: DataFrame) -> DataFrame:
    """Return monthly FOB with its twelve-month moving average, item counts and trade policy milestones."""
    return (
        filter_non_electricity(facts)
        .groupBy("month_start")
        .agg(
            sum_in_billions("fob_usd").alias("fob_bn"),
            (F.sum("item_count") / THOUSAND).alias("items_k"),
        )
        .join(milestones, col("month_start") == col("milestone_date"), "left")
        .select(
            "month_start",
            month_text("month_start").alias("month_text"),
            "fob_bn",
            moving_average().alias("moving_avg_bn"),
            "items_k",
            col("short_name").alias("milestone"),
        )
    )


def origin_evolution(facts: DataFrame) -> DataFrame:
    """Return monthly FOB and its moving average by origin, for cross-filtering the overview chart."""
    monthly_df = (
        filter_non_electricity(facts)
        .groupBy("origin", "month_start")
        .agg(sum_in_billions("fob_usd").alias("fob_bn"))
    )
    return monthly_df.withColumn("moving_avg_bn", moving_average("origin"))


def top_origins(facts: DataFrame, limit: int = 12) -> DataFrame:
    """Return the top origins by recent FOB, with their partner group and share of the total across all origins."""
    origins_df = (
        filter_non_electricity(facts)
        .groupBy("origin")
        .agg(
            F.min("origin_group").alias("origin_group"),
            sum_in_billions("fob_recent_usd").alias("recent_bn"),
        )
        .dropna(subset="recent_bn")
    )
    return rank_top_n(
        with_share(origins_df), descending_by("recent_bn", "origin"), limit
    )


def top_sectors(facts: DataFrame, limit: int = 7) -> DataFrame:
    """Return the top sectors overall, with their share of total imports and of each origin's imports."""
    shares_df = with_share(
        aggregate_recent_fob(with_rollup_member(facts, "origin"), "origin", "sector"),
        "origin",
    )
    overall_fob = when(col("origin") == NO_SELECTION["origin"], col("recent_bn"))
    return _filter_top_sectors(shares_df, overall_fob, limit).select(
        "origin", "sector", "sector_no", "recent_bn", "fob_share"
    )


def transport_ranking(facts: DataFrame) -> DataFrame:
    """Rank transport groups by recent FOB and include their share."""
    shares_df = with_share(aggregate_recent_fob(facts, "mode_group"))
    rank = row_number().over(Window.orderBy(*descending_by("recent_bn", "mode_group")))
    return shares_df.select(rank.alias("rank_no"), "*")


def origin_drilldown(facts: DataFrame) -> DataFrame:
    """Return recent imports, their relative change and the transport mix, by origin and overall."""
    totals_df = (
        with_rollup_member(facts, "origin")
        .groupBy("origin", "mode_group")
        .agg(
            sum_in_billions("fob_recent_usd").alias("recent_bn"),
            sum_in_billions("fob_previous_usd").alias("previous_bn"),
        )
    )
    origin_recent_fob = sum_over_group("recent_bn", "origin")
    return totals_df.select(
        "origin",
        "mode_group",
        "recent_bn",
        origin_recent_fob.alias("origin_recent_bn"),
        try_divide("recent_bn", origin_recent_fob).alias("fob_share"),
        variation(origin_recent_fob, sum_over_group("previous_bn", "origin")).alias(
            "origin_variation"
        ),
    ).dropna(subset="recent_bn")


def origin_map(facts: DataFrame) -> DataFrame:
    """Return recent FOB and share for each country on the map. Unmapped origins still count in the denominator."""
    by_country = filter_non_electricity(facts).groupBy("map_name")
    totals_df = by_country.agg(
        F.min("origin").alias("origin"),
        sum_in_billions("fob_recent_usd").alias("recent_bn"),
    )
    return with_share(totals_df).dropna(subset="map_name")


def winners_losers(facts: DataFrame, limit: int = 14) -> DataFrame:
    """Return the origins with the largest absolute change in share since the base year, in percentage points."""
    change = col("change_points")
    return (
        facts.groupBy("origin")
        .agg(
            F.sum("fob_recent_usd").alias("recent"), F.sum("fob_2019_usd").alias("base")
        )
        .select(
            "origin",
            share_of_group("recent").alias("recent_share"),
            share_of_group("base").alias("share_2019"),
        )
        .dropna()
        .withColumn("change_points", (col("recent_share") - col("share_2019")) * 100)
        .withColumn(
            "direction", when(change >= 0, "Ganó peso").otherwise("Perdió peso")
        )
        .orderBy(*descending_by(F.abs(change), "origin"))
        .limit(limit)
    )


def partner_share_by_year(facts: DataFrame) -> DataFrame:
    """Return each main partner's share of total imports by year, repeating the latest year's share as a label."""
    is_latest_year = col("year_no") == F.max("year_no").over(Window.partitionBy())
    return (
        compute_yearly_shares(facts, "origin_group")
        .withColumn("latest_share", when(is_latest_year, col("fob_share")))
        .filter(~col("origin_group").isin(SPECIAL_AREAS, REST_OF_WORLD))
    )


def selection_evolution(facts: DataFrame) -> DataFrame:
    """Return monthly FOB for each origin and sector, plus the rollup totals shown when nothing is selected."""
    selection_structs = [
        struct(lit(dimension).alias("dimension_name"), member.alias("selection"))
        for dimension, rollup_label in NO_SELECTION.items()
        for member in (col(dimension), lit(rollup_label))
    ]
    return (
        filter_non_electricity(facts)
        .select(inline(array(*selection_structs)), "month_start", "fob_usd")
        .groupBy("dimension_name", "selection", "month_start")
        .agg((F.sum("fob_usd") / MILLION).alias("fob_mn"))
    )


def product_tree(facts: DataFrame) -> DataFrame:
    """Return recent FOB and share of the total by sector and chapter."""
    return with_share(aggregate_recent_fob(facts, "sector", "chapter"))


def sector_by_partner(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each partner group's share of imports in each of the top sectors."""
    shares_df = with_share(
        aggregate_recent_fob(facts, "sector", "origin_group"), "sector"
    )
    top_sectors_df = _filter_top_sectors(shares_df, col("recent_bn"), limit)
    return top_sectors_df.select(
        "sector", "origin_group", "sector_no", "recent_bn", "fob_share"
    )


def chapter_changes(
    facts: DataFrame, min_usd: float = BILLION, min_share: float | None = None
) -> DataFrame:
    """Compare the recent FOB of large chapters with the previous twelve months.

    If given, ``min_share`` (a fraction of total recent FOB) overrides ``min_usd`` as the size threshold.
    """
    threshold = (
        lit(min_usd) if min_share is None else sum_over_group("recent_usd") * min_share
    )
    return (
        facts.groupBy("chapter")
        .agg(
            F.sum("fob_recent_usd").alias("recent_usd"),
            F.sum("fob_previous_usd").alias("previous_usd"),
        )
        .withColumn("is_large", col("recent_usd") >= threshold)
        .filter("is_large")
        .drop("is_large")
        .withColumn("variation", variation("recent_usd", "previous_usd"))
        .withColumn("direction", when(col("variation") >= 0, "Subió").otherwise("Bajó"))
    )


def transport_by_year(facts: DataFrame) -> DataFrame:
    """Return each transport group's share by year, with its position in the legend."""
    return compute_yearly_shares(facts, "mode_group").withColumn(
        "display_no", display_position(col("mode_group"), MODE_GROUP_ORDER)
    )


def region_by_transport(facts: DataFrame) -> DataFrame:
    """Return the transport mix of recent imports from each world region."""
    regions_df = facts.filter(col("world_region") != OTHER)
    return with_share(
        aggregate_recent_fob(regions_df, "world_region", "mode_group"), "world_region"
    )


def calendar(facts: DataFrame) -> DataFrame:
    """Pivot FOB to one row per year and one column per month. Months with no items are null."""
    month_aggs = (
        sum_in_billions(when(month("month_start") == month_no, col("fob_usd"))).alias(
            f"{name}_bn"
        )
        for month_no, name in enumerate(CALENDAR_COLUMNS, start=1)
    )
    return filter_non_electricity(facts).groupBy(year_no()).agg(*month_aggs)


def value_per_item(facts: DataFrame) -> DataFrame:
    """Return mean FOB per recent item by transport group, excluding pipelines, whose items are extreme outliers."""
    recent_item_count = F.sum(
        when(col("fob_recent_usd").isNotNull(), col("item_count")).otherwise(0)
    )
    return (
        filter_non_electricity(facts)
        .filter(col("mode_group") != PIPELINE_MODE)
        .groupBy("mode_group")
        .agg(
            recent_item_count.alias("item_count"),
            try_divide(F.sum("fob_recent_usd"), recent_item_count).alias(
                "per_item_usd"
            ),
        )
    )


def electricity_vs_fuels(facts: DataFrame) -> DataFrame:
    """Compare declared electricity with all other fuels by year. ``above_bn`` is set when electricity is higher."""
    fuels_bn = sum_in_billions(when(col("sector") == FUELS, col("fob_usd")))
    electricity_bn = sum_in_billions("electricity_usd")
    return facts.groupBy(year_no()).agg(
        fuels_bn.alias("fuels_bn"),
        electricity_bn.alias("electricity_bn"),
        when(electricity_bn > fuels_bn, electricity_bn).alias("above_bn"),
    )


def _filter_top_sectors(df: DataFrame, measure: Column, limit: int) -> DataFrame:
    """Keep rows for the top ``limit`` sectors by total ``measure`` (in billions), ranked as ``sector_no``."""
    # Convert back to dollars and round to cents so that floating-point error does not break ties.
    totals_df = df.withColumn(
        "sector_usd", round_to_cents(sum_over_group(measure, "sector") * BILLION)
    )
    rank = dense_rank().over(Window.orderBy(*descending_by("sector_usd", "sector")))
    return totals_df.withColumn("sector_no", rank).filter(col("sector_no") <= limit)
