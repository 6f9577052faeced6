"""Explorer views. Except for the KPI cards, each view takes the result of ``select_items``."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    grouping,
    inline,
    lag,
    lit,
    make_date,
    struct,
    trunc,
    when,
)

from quayside.functions.numbers import round_to_cents, percent_change
from quayside.functions.periods import (
    extract_month,
    month_start,
    get_previous_period_range,
    extract_year,
)
from quayside.operators.items import MONTH_ITEM_KEY
from quayside.operators.ranking import ascending, descending_by, top_per_group
from quayside.operators.sequence import limit_ordered_rows
from quayside.plans.explorer.filters import Filters, select_items
from quayside.sources.sinks import PublishedOutput, publish_csv

log = logging.getLogger(__name__)

MAX_EXPORT_ROWS = 200_000
EXPORT_NAME = "explorer_items.csv"
GRAINS = {"month": 1, "quarter": 3, "year": 12}


@dataclass(frozen=True)
class ItemExport(PublishedOutput):
    """Result of an item export. ``left_out`` is the number of items omitted because of the row limit."""

    left_out: int


def export_items(
    items: DataFrame, out_dir: str, limit: int = MAX_EXPORT_ROWS
) -> ItemExport:
    """Write the first ``limit`` items to CSV in history order, and log a warning if the export is truncated."""
    export_rows = items.select(*MONTH_ITEM_KEY, "importer", "adu", "pos_ncm", "fob_usd")
    sort_order = ascending(*MONTH_ITEM_KEY)
    limited_rows, omitted_count = limit_ordered_rows(export_rows, sort_order, limit)
    if omitted_count:
        log.warning(
            "The export holds the first %d items and leaves out %d. Narrow the filters.",
            limit,
            omitted_count,
        )
    return ItemExport(
        publish_csv(limited_rows.orderBy(*sort_order), out_dir, EXPORT_NAME).path,
        limited_rows,
        omitted_count,
    )


def build_kpi_cards(history: DataFrame, filters: Filters) -> DataFrame:
    """Return one row of KPIs, including the change from the preceding period of equal length."""
    return compare_with_prior_period(
        select_current_and_prior_items(history, filters), filters.first_period
    )


def select_current_and_prior_items(history: DataFrame, filters: Filters) -> DataFrame:
    """Select current and prior period items in one scan. An open-ended range ends at the history's latest month."""
    start = filters.first_period
    end = filters.last_period
    if start and not end:
        end = max(start, history.agg(F.max("periodo")).first()[0] or start)
    return select_items(
        history,
        (
            replace(filters, first_period=get_previous_period_range(start, end)[0])
            if start
            else filters
        ),
    )


def compare_with_prior_period(items: DataFrame, first_period: str | None) -> DataFrame:
    """Compute KPIs for items from ``first_period`` onward and compare their FOB with that of earlier items."""
    is_current = col("periodo") >= (first_period or "")
    current_cols = {
        name: when(is_current, col(name))
        for name in ("periodo", "importer", "destinacion", "fob_usd")
    }
    return (
        items.withColumns(
            {**current_cols, "previous_usd": when(~is_current, col("fob_usd"))}
        )
        .agg(*_metric_aggs(), F.sum("previous_usd").alias("previous_usd"))
        .withColumn("change_pct", percent_change("fob_usd", "previous_usd"))
    )


def evolution(items: DataFrame) -> DataFrame:
    """Return monthly, quarterly and yearly time series, with each bucket's change from the previous one.

    Distinct counts are not additive across months. To avoid recounting at each grain, every importer and declaration
    is aggregated once into a bitmask of the months in which it occurs each year. The counts for all of a year's
    buckets are then derived from at most 4,095 distinct bitmasks.
    """
    dimensions = ("importer", "destinacion", "periodo")
    is_month = col("periodo").isNotNull()
    metrics_by_bitmask = (
        items.withColumns(
            {
                "year_no": extract_year("periodo"),
                "bit": F.pow(2, extract_month("periodo") - 1).cast("int"),
            }
        )
        .groupingSets(
            [["year_no", dimension] for dimension in dimensions], "year_no", *dimensions
        )
        .agg(
            bit_or("bit").alias("months"),
            count("*").alias("item_count"),
            F.sum("fob_usd").alias("fob_usd"),
        )
        .groupBy("year_no", "months")
        .agg(
            count("importer").alias("importer_count"),
            count("destinacion").alias("declaration_count"),
            *(
                F.sum(when(is_month, col(name))).alias(name)
                for name in ("item_count", "fob_usd")
            ),
        )
    )
    buckets_sql = ", ".join(
        f"named_struct('grain', '{grain}', 'month_no', {offset + 1}, 'bits', {(1 << month_count) - 1 << offset})"
        for grain, month_count in GRAINS.items()
        for offset in range(0, 12, month_count)
    )
    previous_fob = lag("fob_usd").over(
        Window.partitionBy("grain").orderBy("bucket_start")
    )
    return (
        metrics_by_bitmask.selectExpr("*", f"inline(array({buckets_sql}))")
        .filter(col("months").bitwiseAND(col("bits")) != 0)
        .repartition("grain")
        .groupBy(
            "grain", make_date("year_no", "month_no", lit(1)).alias("bucket_start")
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("importer_count", "declaration_count")
            ),
            *_volume_rollup_aggs(),
        )
        .withColumn("change_pct", percent_change("fob_usd", previous_fob))
    )


def month_by_year(items: DataFrame) -> DataFrame:
    """Compare each calendar month with the same month of the most recent earlier year that has items for it."""
    month_window = Window.partitionBy("month_no").orderBy("year_no")
    return (
        items.groupBy(
            extract_month("periodo").alias("month_no"),
            extract_year("periodo").alias("year_no"),
        )
        .agg(*_metric_aggs())
        .select(
            "*",
            lag("year_no").over(month_window).alias("base_year"),
            percent_change("fob_usd", lag("fob_usd").over(month_window)).alias(
                "change_pct"
            ),
        )
    )


def rankings(items: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top importers and tariff codes by FOB, computing both rankings in a single pass."""
    totals = (
        items.unpivot(
            "fob_usd",
            ["importer", col("pos_ncm").alias("tariff")],
            "ranking",
            "member_name",
        )
        .groupBy("ranking", "member_name")
        .agg(
            round_to_cents(F.sum("fob_usd")).alias("fob_usd"),
            count("*").alias("item_count"),
        )
    )
    ranked = top_per_group(
        totals, ["ranking"], descending_by("fob_usd", "member_name"), limit
    )
    return ranked.select("ranking", "rank_no", "member_name", "fob_usd", "item_count")


def summaries(items: DataFrame) -> DataFrame:
    """Aggregate items by month, by importer, and by year and importer. ``summary_kind`` identifies the grouping set."""
    by_month = grouping("periodo") == 0
    by_year = grouping("year_no") == 0
    summary_kind = (
        when(by_month, "month").when(by_year, "year_importer").otherwise("importer")
    )
    group_keys = ("periodo", "year_no", "importer")
    return (
        items.groupBy("periodo", "destinacion", "importer")
        .agg(*_volume_aggs())
        .withColumn("year_no", extract_year("periodo"))
        .groupingSets([["periodo"], ["importer"], ["year_no", "importer"]], *group_keys)
        .agg(
            summary_kind.alias("summary_kind"),
            count_distinct("destinacion").alias("declaration_count"),
            *_volume_rollup_aggs(),
        )
        .select(
            "summary_kind", *group_keys, "declaration_count", "item_count", "fob_usd"
        )
    )


def overview(items: DataFrame) -> DataFrame:
    """Return the grand total, the three time series and the importer summaries, each identified by ``view_name``."""
    month = month_start("periodo")
    importer = col("importer")
    null_bucket = lit(None).cast("date")
    null_importer = lit(None).cast("string")
    keys_by_view = {
        "total": (null_bucket, null_importer),
        **{grain: (trunc(month, grain), null_importer) for grain in GRAINS},
        "importer": (null_bucket, importer),
        "year_importer": (trunc(month, "year"), importer),
    }
    key_structs = [
        struct(
            lit(name).alias("view_name"),
            bucket.alias("bucket_start"),
            member.alias("member"),
        )
        for name, (bucket, member) in keys_by_view.items()
    ]
    return (
        items.groupBy("periodo", "destinacion", "importer")
        .agg(*_volume_aggs())
        .select(inline(array(*key_structs)), "*")
        .groupBy("view_name", "bucket_start", "member")
        .agg(*_distinct_count_aggs(), *_volume_rollup_aggs())
        .withColumnRenamed("member", "importer")
    )


def _metric_aggs() -> list[Column]:
    return [*_distinct_count_aggs(), *_volume_aggs()]


def _distinct_count_aggs() -> list[Column]:
    return [
        count_distinct("importer").alias("importer_count"),
        count_distinct("destinacion").alias("declaration_count"),
    ]


def _volume_aggs() -> list[Column]:
    return [count("periodo").alias("item_count"), F.sum("fob_usd").alias("fob_usd")]


def _volume_rollup_aggs() -> list[Column]:
    return [F.sum("item_count").alias("item_count"), F.sum("fob_usd").alias("fob_usd")]
