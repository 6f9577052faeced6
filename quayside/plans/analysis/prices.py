"""Per-product outlier detection for item values and unit prices, using exact quartiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, try_divide, when

from quayside.operators.items import ITEM_KEY, aggregate_items
from quayside.operators.joins import join_aggregate
from quayside.operators.quantiles import (
    is_amount_outlier,
    exact_quartiles,
    iqr_fences,
    is_price_outlier,
)
from quayside.operators.ranking import descending_by
from quayside.operators.trimming import trim_outliers
from quayside.sources.scratch import materialize

# Prices are comparable only within the same tariff code and unit, and only with a large enough sample.
PRODUCT_KEY = ["pos_ncm", "unidad_medida"]
MIN_PRICE_COUNT = 8


def compute_unit_prices(df: DataFrame, fob: Column) -> DataFrame:
    """Return the item key, product key and ``unit_price`` for rows with a product key and positive FOB and quantity."""
    quantity = col("cant_unidad_medida")
    valid_df = df.filter((fob > 0) & (quantity > 0)).dropna(subset=PRODUCT_KEY)
    return valid_df.select(
        *ITEM_KEY, *PRODUCT_KEY, try_divide(fob, quantity).alias("unit_price")
    )


def compute_product_quartiles(prices_df: DataFrame) -> DataFrame:
    """Compute ``q1`` and ``q3`` from materialized prices for each product with at least ``MIN_PRICE_COUNT`` prices."""
    return exact_quartiles(prices_df, PRODUCT_KEY, "unit_price").filter(
        col("group_size") >= MIN_PRICE_COUNT
    )


def find_value_outliers(
    history_df: DataFrame, prefix: str, limit: int = 20
) -> DataFrame:
    """Return the largest items under a tariff prefix whose FOB is outside the IQR fences for that prefix."""
    filtered_df = history_df.filter(col("pos_ncm").startswith(prefix)).dropna(
        subset="fob_unitario_usd"
    )
    items_df = materialize(
        aggregate_items(filtered_df, ITEM_KEY, "pos_ncm").withColumn(
            "prefix", lit(prefix)
        ),
        "items",
    )
    # There is only one group, so the broadcast is a single row.
    quartiles_df = exact_quartiles(items_df, ["prefix"], "fob_usd")
    return (
        items_df.join(broadcast(quartiles_df), "prefix")
        .filter(is_amount_outlier(col("fob_usd"), col("q1"), col("q3")))
        .select(
            *ITEM_KEY,
            "pos_ncm",
            "fob_usd",
            col("q1").alias("q1_usd"),
            col("q3").alias("q3_usd")
        )
        .orderBy(*descending_by("fob_usd", *ITEM_KEY))
        .limit(limit)
    )


def find_price_outliers(history_df: DataFrame) -> DataFrame:
    """Return all items whose unit price is outside their product's IQR fences, with ``side`` set to low or high."""
    prices_df = _materialize_item_prices(history_df)
    price = col("unit_price")
    q1 = col("q1")
    q3 = col("q3")
    side = when(price < q1, "low").otherwise("high")
    return (
        join_aggregate(prices_df, compute_product_quartiles(prices_df), PRODUCT_KEY)
        .filter(is_price_outlier(price, *iqr_fences(q1, q3)))
        .select(
            *prices_df.columns,
            q1.alias("q1_price"),
            q3.alias("q3_price"),
            side.alias("side")
        )
    )


def compute_price_bands(history_df: DataFrame) -> DataFrame:
    """Compute each product's unit price range after iterative outlier removal."""
    return trim_outliers(
        _materialize_item_prices(history_df), PRODUCT_KEY, "unit_price", MIN_PRICE_COUNT
    ).withColumnsRenamed(
        {
            "group_size": "item_count",
            "pass_count": "round_count",
            "lowest": "min_price",
            "median": "median_price",
            "highest": "max_price",
        }
    )


def _materialize_item_prices(history_df: DataFrame) -> DataFrame:
    items_df = aggregate_items(history_df, ITEM_KEY, *PRODUCT_KEY, "cant_unidad_medida")
    return materialize(compute_unit_prices(items_df, col("fob_usd")), "unit-prices")
