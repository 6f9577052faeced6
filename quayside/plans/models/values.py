"""Estimate each item's expected value from historical prices of the same goods.

The log unit price is modelled as the median of the most specific product group seen in training, plus
adjustments for origin and price drift. Medians make the model robust to the misdeclared items that it is
meant to detect.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    floor,
    inline,
    lit,
    log,
    rint,
    struct,
    trim,
    try_divide,
)

from quayside.functions.codes import chapter_code, extract_heading, ncm6
from quayside.functions.periods import month_index
from quayside.operators.items import ITEM_KEY, aggregate_items
from quayside.operators.months import latest_period
from quayside.sources.scratch import materialize

SCORED_MONTHS = 12
# Medians are approximated from log-price histograms. 1% bins bound the histogram size regardless of item count.
BIN_WIDTH = 0.01
# An adjustment estimated from this many items is shrunk by half.
SHRINKAGE_PRIOR_ITEMS = 10


def score_items(history: DataFrame) -> DataFrame:
    """Predict ``expected_usd`` for each item in the last twelve months, training only on earlier items."""
    quantity = col("cant_unidad_medida")
    fob = col("fob_usd")
    items = aggregate_items(
        history,
        ITEM_KEY,
        "periodo",
        "pos_ncm",
        "unidad_medida",
        "pais_origen",
        "cant_unidad_medida",
    )
    years_back = floor(
        (month_index(latest_period(history)) - month_index("periodo")) / SCORED_MONTHS
    )
    valid_items = items.filter((fob > 0) & (quantity > 0)).dropna(subset="pos_ncm")
    items = materialize(
        valid_items.withColumn("years_back", years_back), "priced-items"
    )

    training = items.filter(col("years_back") > 0).withColumn(
        "log_price", log(fob) - log(quantity)
    )
    levels = _compute_group_medians(
        training, col("log_price"), {**_product_groupings(), "everything": lit("")}
    )
    adjustments = _compute_group_medians(
        _with_level(training, levels),
        col("log_price") - col("level"),
        _context_groupings(),
    )

    shrunk_adjustments = adjustments.withColumn(
        "median", col("median") * col("size") / (col("size") + SHRINKAGE_PRIOR_ITEMS)
    )
    scored = _join_group_medians(
        _with_level(items.filter(col("years_back") == 0), levels),
        shrunk_adjustments,
        _context_groupings(),
    )
    log_price = sum(
        (coalesce(name, lit(0.0)) for name in _context_groupings()), col("level")
    )
    expected = exp(log_price + log(quantity))
    return scored.select(
        *ITEM_KEY,
        fob,
        expected.alias("expected_usd"),
        try_divide(fob, expected).alias("value_ratio")
    )


def _product_groupings() -> dict[str, Column]:
    """Return the product grouping keys, ordered from most to least specific."""
    return {
        "tariff_and_unit": concat("pos_ncm", lit("|"), trim("unidad_medida")),
        "product": ncm6(),
        "heading": extract_heading(),
        "chapter": chapter_code(),
    }


def _context_groupings() -> dict[str, Column]:
    """Return the origin and drift grouping keys. Scored items use the drift of the last training year."""
    return {
        "origin": trim("pais_origen"),
        "drift": (col("years_back") <= 1).cast("string"),
    }


def _compute_group_medians(
    df: DataFrame, value: Column, groupings: Mapping[str, Column]
) -> DataFrame:
    """Compute the approximate ``median`` and the ``size`` of each group, for all groupings in a single pass."""
    group_keys = (
        struct(lit(name).alias("grouping"), key.alias("key"))
        for name, key in groupings.items()
    )
    group_window = Window.partitionBy("grouping", "key")
    cumulative_count = col("reached")
    bin_count = col("count")
    half_size = col("size") / 2
    medians = (
        df.select(inline(array(*group_keys)), rint(value / BIN_WIDTH).alias("bin"))
        .groupBy("grouping", "key", "bin")
        .count()
        .withColumns(
            {
                "reached": F.sum(bin_count).over(group_window.orderBy("bin")),
                "size": F.sum(bin_count).over(group_window),
            }
        )
        .filter(
            (cumulative_count >= half_size)
            & (cumulative_count - bin_count <= half_size)
        )
        .groupBy("grouping", "key", "size")
        .agg((avg("bin") * BIN_WIDTH).alias("median"))
    )
    return materialize(medians, "medians")


def _join_group_medians(
    df: DataFrame, medians: DataFrame, groupings: Mapping[str, Column]
) -> DataFrame:
    """Add one column per grouping with the median of the row's group, or null for an unseen group."""
    for name, key in groupings.items():
        lookup = medians.filter(col("grouping") == name).select(
            "key", col("median").alias(name)
        )
        df = df.join(lookup, key == col("key"), "left").drop("key")
    return df


def _with_level(df: DataFrame, levels: DataFrame) -> DataFrame:
    global_median = (
        levels.filter(col("grouping") == "everything").select("median").scalar()
    )
    return _join_group_medians(df, levels, _product_groupings()).withColumn(
        "level", coalesce(*_product_groupings(), global_median)
    )
