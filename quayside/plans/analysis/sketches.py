"""Approximate aggregations using fixed-size, mergeable sketches where exact results would need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quayside.functions.codes import extract_heading
from quayside.functions.periods import month_index, extract_year
from quayside.operators.items import ITEM_KEY, aggregate_items
from quayside.operators.quantiles import iqr_fences
from quayside.sources.sinks import publish_parquet

MONTH_SKETCHES = "month_sketches"
SKETCH_COLUMNS = {
    "importer": "nombre_importador",
    "declaration": "destinacion",
    "tariff": "pos_ncm",
}
# 2**15 registers give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# A frequent-items sketch that tracks n names has a count error below FREQUENCY_ERROR_FACTOR * total rows / n.
FREQUENCY_ERROR_FACTOR = 3.5
# Each task emits a sketch of about 100 kB. Pre-merge them in this many buckets so no single task merges them all.
NUM_MERGE_BUCKETS = 256


def write_month_sketches(history: DataFrame, out_dir: str) -> DataFrame:
    """Write each month's row count and HyperLogLog sketches of its importers, declarations and tariff codes."""
    # HLL sketches ignore empty strings, so hash the values first.
    sketch_exprs = (
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
        ).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    )
    monthly_sketches = (
        _with_merge_bucket(history.select("periodo", *SKETCH_COLUMNS.values()))
        .groupBy("periodo", "lane")
        .agg(count("*").alias("row_count"), *sketch_exprs)
        .groupBy("periodo")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS),
        )
    )
    return publish_parquet(monthly_sketches, out_dir, MONTH_SKETCHES).rows


def estimate_distinct_counts(
    sketches: DataFrame, spans: tuple[int, ...] = (1, 12)
) -> DataFrame:
    """Estimate distinct counts over trailing windows of ``spans`` calendar months, using only the sketches."""
    month_offset = col("months_ahead")
    return (
        sketches.withColumn("span_months", explode(lit(list(spans))))
        .withColumn("months_ahead", explode(sequence(lit(0), col("span_months") - 1)))
        .groupBy(
            (month_index("periodo") + month_offset).alias("last_month"), "span_months"
        )
        .agg(
            F.max(when(month_offset == 0, col("periodo"))).alias("periodo"),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_count")
                for name in SKETCH_COLUMNS
            ),
        )
        .dropna(subset="periodo")
        .select(
            "periodo",
            "span_months",
            "row_count",
            *(f"{name}_count" for name in SKETCH_COLUMNS),
        )
    )


def estimate_heading_quartiles(history: DataFrame) -> DataFrame:
    """Estimate the quartiles and IQR outlier fences of item FOB for each tariff heading."""
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    low, high = iqr_fences(q1, q3)
    return (
        aggregate_items(
            history.withColumn("heading", extract_heading()), ITEM_KEY, "heading"
        )
        .dropna(subset=["heading", "fob_usd"])
        .groupBy("heading")
        .agg(
            count("*").alias("item_count"),
            percentile_approx("fob_usd", [0.25, 0.5, 0.75], RANK_ACCURACY).alias(
                "quartiles"
            ),
        )
        .withColumns(
            {
                "q1_usd": q1,
                "median_usd": median,
                "q3_usd": q3,
                "low_fence_usd": low,
                "high_fence_usd": high,
            }
        )
        .drop("quartiles")
    )


def find_frequent_importers(
    history: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find all importers that account for at least ``min_share`` of a year's rows with a non-null importer.

    Counts are accurate to within ``tolerance``, as a fraction of those rows, so importers just below the threshold
    may also be returned. Only one frequent-items sketch per year and task is shuffled.
    """
    top_k = math.ceil(1 / (min_share - 2 * tolerance))
    max_items_tracked = max(top_k, math.ceil(FREQUENCY_ERROR_FACTOR / tolerance))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("nombre_importador"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), lit(max_items_tracked)
    )
    return (
        _with_merge_bucket(
            history.select(
                extract_year("periodo").alias("year_no"), "nombre_importador"
            ).dropna()
        )
        .groupBy("year_no", "lane")
        .agg(partial_sketch.alias("summary"), count("*").alias("year_rows"))
        .groupBy("year_no")
        .agg(merged_sketch.alias("summary"), F.sum("year_rows").alias("year_rows"))
        .withColumn(
            "leaders",
            call_function("approx_top_k_estimate", col("summary"), lit(top_k)),
        )
        .select(
            "year_no",
            inline("leaders").alias("importer", "estimated_rows"),
            "year_rows",
        )
        .filter(col("estimated_rows") >= col("year_rows") * (min_share - tolerance))
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % NUM_MERGE_BUCKETS)
