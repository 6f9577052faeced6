"""Tax burden and shipment flows of imported goods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    lit,
    trim,
    try_divide,
    when,
)

from quayside.functions.codes import chapter_code
from quayside.functions.periods import extract_year
from quayside.operators.items import MONTH_ITEM_KEY, aggregate_items, item_agg_exprs
from quayside.operators.lookups import decode
from quayside.operators.ranking import share_of_group, sum_over_group


def compute_tax_burden(history: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Compute each tax's effective rate by year and chapter, over the FOB of all the chapter's items, taxed or not.

    Aggregating by item and tax barely reduces the row count, so a single repartition by item serves both that
    aggregation and the subsequent window. Each item's FOB is attributed to exactly one aggregated row, so that the
    taxes and the tax base come from the same scan.
    """
    item_window = Window.partitionBy(*MONTH_ITEM_KEY)
    repartitioned = history.repartition(*MONTH_ITEM_KEY)
    agg_exprs = item_agg_exprs(
        chapter_code=F.max(chapter_code()), paid=F.max("arancel_monto")
    )
    item_taxes = repartitioned.groupBy(*MONTH_ITEM_KEY, "arancel_concepto").agg(
        *agg_exprs
    )
    payments = item_taxes.select(
        extract_year("periodo").alias("year_no"),
        F.max("chapter_code").over(item_window).alias("chapter_code"),
        "arancel_concepto",
        coalesce("paid", lit(0.0)).alias("paid"),
        F.max("fob_usd").over(item_window).alias("fob_usd"),
        equal_null(
            "arancel_concepto", F.max("arancel_concepto").over(item_window)
        ).alias("carries_fob"),
    )
    tax_totals = (
        payments.dropna(subset="fob_usd")
        .groupBy("year_no", "chapter_code", "arancel_concepto")
        .agg(
            count("*").alias("item_count"),
            F.sum("paid").alias("tax_usd"),
            F.sum(when(col("carries_fob"), col("fob_usd"))).alias("carried_usd"),
        )
        .withColumn(
            "chapter_fob_usd", sum_over_group("carried_usd", "year_no", "chapter_code")
        )
        .dropna(subset="arancel_concepto")
    )
    return decode(
        tax_totals, code_labels, "tax", "arancel_concepto", "tax_label"
    ).select(
        "year_no",
        "chapter_code",
        "arancel_concepto",
        "tax_label",
        "item_count",
        "tax_usd",
        "chapter_fob_usd",
        try_divide("tax_usd", "chapter_fob_usd").alias("tax_rate"),
    )


def compute_shipment_flows(history: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Break down each origin's yearly item count and FOB by country of shipment."""
    flows = (
        aggregate_items(history, MONTH_ITEM_KEY, "pais_origen", "pais_procedencia")
        .dropna(subset="fob_usd")
        .groupBy(
            extract_year("periodo").alias("year_no"),
            trim("pais_origen").alias("origin_code"),
            trim("pais_procedencia").alias("shipment_code"),
        )
        .agg(count("*").alias("item_count"), F.sum("fob_usd").alias("fob_usd"))
        .filter((col("origin_code") != "") & (col("shipment_code") != ""))
    )
    flows = decode(flows, code_labels, "country", "origin_code", "origin")
    return decode(
        flows, code_labels, "country", "shipment_code", "shipped_from"
    ).select(
        "year_no",
        "origin_code",
        "shipment_code",
        "origin",
        "shipped_from",
        (col("origin_code") != col("shipment_code")).alias("is_indirect"),
        "item_count",
        "fob_usd",
        share_of_group("fob_usd", "year_no", "origin_code").alias("fob_share"),
    )
