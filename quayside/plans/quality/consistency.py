"""Consistency checks for missing months, conflicting item fields, unreconciled totals and duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lead,
    posexplode,
    sequence,
    struct,
    trim,
    when,
)

from quayside.functions.codes import is_electricity
from quayside.functions.numbers import round_to_cents
from quayside.functions.periods import (
    month_index_to_date,
    is_valid_period,
    month_index,
    date_to_period,
)
from quayside.operators.items import MONTH_ITEM_KEY, aggregate_items, aggregate_by_key

ITEM_FIELDS = (
    "adu",
    "nombre_importador",
    "cant_unidad_medida",
    "fob_unitario_usd",
    "pais_origen",
    "pos_ncm",
)
TOLERANCE_USD = 1.0


def compute_monthly_coverage(history: DataFrame) -> DataFrame:
    """Count total, late-arriving and invalid-date rows for every month the history spans, including missing months."""
    record_period = trim("fecha")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def zero_if_gap(column: str) -> Column:
        return when(col("gap_months") == 0, col(column)).otherwise(0).alias(column)

    range_end = coalesce(lead("month").over(Window.orderBy("month")) - 1, col("month"))
    month_start = month_index_to_date(col("calendar_month"))
    return (
        history.groupBy("periodo", "fecha")
        .count()
        .groupBy(month_index("periodo").alias("month"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(
                is_valid_period(record_period) & (record_period < col("periodo"))
            ).alias("late_rows"),
            count_rows_where(~is_valid_period(record_period)).alias("bad_date_rows"),
        )
        .withColumn("with_gap", sequence("month", range_end))
        .select("*", posexplode("with_gap").alias("gap_months", "calendar_month"))
        .select(
            date_to_period(month_start).alias("periodo"),
            month_start.alias("month_start"),
            zero_if_gap("row_count"),
            (col("gap_months") > 0).alias("is_gap"),
            zero_if_gap("late_rows"),
            zero_if_gap("bad_date_rows"),
        )
    )


def find_conflicting_items(history: DataFrame) -> DataFrame:
    """Find items whose tax rows have conflicting values in a field. Nulls are ignored."""
    conflicts = concat_ws(
        ",", *(when(F.min(field) != F.max(field), field) for field in ITEM_FIELDS)
    )
    return aggregate_by_key(
        history,
        MONTH_ITEM_KEY,
        conflicts.alias("conflicting_fields"),
        count("*").alias("row_count"),
        F.min("fob_unitario_usd").alias("min_fob_usd"),
        F.max("fob_unitario_usd").alias("max_fob_usd"),
    ).filter(col("conflicting_fields") != "")


def find_unreconciled_declarations(history: DataFrame) -> DataFrame:
    """Find declarations whose declared total is missing, cannot be verified, or differs from the sum of their items."""
    difference = round_to_cents(col("declared_usd") - col("items_usd"))
    finding = (
        when(col("declared_usd").isNull(), "no_total")
        .when(col("unvalued_count") > 0, "unvalued_items")
        .when(F.abs(difference) > TOLERANCE_USD, "mismatch")
    )
    return (
        aggregate_items(history, MONTH_ITEM_KEY, "fob_total_usd")
        .groupBy("periodo", "destinacion")
        .agg(
            F.max("fob_total_usd").alias("declared_usd"),
            round_to_cents(F.sum("fob_usd")).alias("items_usd"),
            count("*").alias("item_count"),
            count_if(col("fob_usd").isNull()).alias("unvalued_count"),
        )
        .select(
            "periodo",
            "destinacion",
            finding.alias("finding"),
            "declared_usd",
            "items_usd",
            difference.alias("difference_usd"),
            "item_count",
            "unvalued_count",
        )
        .dropna(subset="finding")
    )


def find_duplicate_items(history: DataFrame) -> DataFrame:
    """Find groups of items with the same month, importer, tariff code, quantity and value, and their excess FOB."""
    duplicate_key = ["periodo", "importer", "pos_ncm", "quantity", "fob_usd"]
    fields = {
        "importer": col("nombre_importador"),
        "quantity": col("cant_unidad_medida"),
    }
    return (
        aggregate_items(history.withColumns(fields), MONTH_ITEM_KEY, "pos_ncm", *fields)
        .filter(col("fob_usd") > 0)
        .dropna(subset=duplicate_key)
        .groupBy(*duplicate_key)
        .agg(
            count("*").alias("item_count"),
            count_distinct("destinacion").alias("declaration_count"),
        )
        .filter(col("item_count") > 1)
        .withColumns(
            {
                "excess_usd": col("fob_usd") * (col("item_count") - 1),
                "is_electricity": is_electricity(),
            }
        )
    )


def find_re_reported_declarations(history: DataFrame) -> DataFrame:
    """Find declarations reported in multiple months, with their first and last versions.

    Monthly totals count these in every month while the dashboard counts them once, which is why the two differ.
    """
    version = struct("periodo", "item_count", "fob_usd")
    first, last = col("first"), col("last")
    is_unchanged = (first["item_count"] == last["item_count"]) & first[
        "fob_usd"
    ].eqNullSafe(last["fob_usd"])
    return (
        aggregate_items(history, MONTH_ITEM_KEY)
        .groupBy("periodo", "destinacion")
        .agg(
            count("*").alias("item_count"),
            round_to_cents(F.sum("fob_usd")).alias("fob_usd"),
        )
        .groupBy("destinacion")
        .agg(
            count("*").alias("month_count"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .filter(col("month_count") > 1)
        .select(
            "destinacion",
            "month_count",
            first["periodo"].alias("first_period"),
            last["periodo"].alias("last_period"),
            first["fob_usd"].alias("first_fob_usd"),
            last["fob_usd"].alias("last_fob_usd"),
            (~is_unchanged).alias("is_amended"),
        )
    )
