"""Totals over time and by tariff code.

``raw_total_usd`` sums the declaration total repeated on every row. It greatly overstates the traded value and
serves as a checksum; ``fob_usd`` counts each item once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from quayside.functions.numbers import percent_change, whole_dollars
from quayside.functions.periods import (
    validate_period,
    month_index,
    month_start,
    extract_year,
)
from quayside.operators.items import MONTH_ITEM_KEY, aggregate_items
from quayside.operators.ranking import descending_by, rank_top_n


def compute_range_totals(history: DataFrame, first: str, last: str) -> DataFrame:
    """Compute row counts and declared totals for the full history, a month range and the latest month in one scan."""
    period = col("periodo")
    scope_filters = {
        "all": lit(True),
        "range": period.between(validate_period(first), validate_period(last)),
        "latest": period == col("latest_period"),
    }
    scope_metrics = (
        struct(
            lit(scope).alias("scope"),
            coalesce(F.sum(when(in_scope, col("row_count"))), lit(0)).alias(
                "row_count"
            ),
            F.sum(when(in_scope, col("raw_total_usd"))).alias("raw_total_usd"),
            F.min(when(in_scope, month_start(period))).alias("first_month"),
            F.max(when(in_scope, month_start(period))).alias("last_month"),
        )
        for scope, in_scope in scope_filters.items()
    )
    return (
        history.groupBy("periodo")
        .agg(
            count("*").alias("row_count"), F.sum("fob_total_usd").alias("raw_total_usd")
        )
        .withColumn("latest_period", F.max("periodo").over(Window.partitionBy()))
        .agg(array(*scope_metrics).alias("scopes"))
        .select(inline("scopes"))
    )


def totals_by_month(history: DataFrame) -> DataFrame:
    return history.groupBy("periodo").agg(F.sum("fob_total_usd").alias("raw_total_usd"))


def totals_by_year(history: DataFrame) -> DataFrame:
    """Return yearly FOB deduplicated by item, alongside the inflated row-level total."""
    items = aggregate_items(
        history,
        MONTH_ITEM_KEY,
        row_count=count("*"),
        raw_total_usd=F.sum("fob_total_usd"),
    )
    return items.groupBy(extract_year("periodo").alias("year_no")).agg(
        F.sum("row_count").alias("row_count"),
        whole_dollars(F.sum("raw_total_usd")).alias("raw_total_usd"),
        count("*").alias("item_count"),
        whole_dollars(F.sum("fob_usd")).alias("fob_usd"),
    )


def compute_year_over_year(history: DataFrame) -> DataFrame:
    """Compare monthly FOB with a 12-row lag and with the same calendar month of the previous year.

    The two baselines differ when months are missing.
    """
    month_window = Window.orderBy(month_index("periodo"))
    baselines = {
        "lagged": lag("fob_usd", 12).over(month_window),
        "year_ago": F.max("fob_usd").over(month_window.rangeBetween(-12, -12)),
    }
    comparisons = (
        column
        for name, baseline in baselines.items()
        for column in (
            baseline.alias(f"{name}_usd"),
            F.round(percent_change("fob_usd", baseline), 1).alias(f"{name}_pct"),
        )
    )
    monthly_totals = (
        aggregate_items(history, MONTH_ITEM_KEY)
        .groupBy("periodo")
        .agg(F.sum("fob_usd").alias("fob_usd"))
    )
    return monthly_totals.select("periodo", "fob_usd", *comparisons)


def totals_by_tariff(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return each tariff code's declared total, both exact and as a sum of rounded yearly totals.

    ``top_no`` holds the rank of the top ``limit`` codes.
    """
    totals = (
        history.groupBy("pos_ncm", extract_year("periodo"))
        .agg(F.sum("fob_total_usd").alias("year_usd"))
        .groupBy("pos_ncm")
        .agg(
            F.sum("year_usd").alias("raw_total_usd"),
            F.sum(whole_dollars("year_usd")).alias("yearly_parts_usd"),
        )
    )
    # Sort the null code last instead of filtering it out, so that both sides of the join share one scan.
    sort_order = [isnull("pos_ncm"), *descending_by("yearly_parts_usd", "pos_ncm")]
    return totals.join(
        rank_top_n(totals, sort_order, limit, "top_no").select("pos_ncm", "top_no"),
        "pos_ncm",
        "left",
    )
