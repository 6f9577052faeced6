"""Maintain a table with one row per item, and detect item changes in new batches of reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    equal_null,
    isnull,
    lit,
    regexp_substr,
    row_number,
    when,
)

from quayside.operators.items import ITEM_KEY, MONTH_ITEM_KEY, aggregate_items
from quayside.operators.joins import null_safe_join
from quayside.operators.months import collect_periods
from quayside.sources.scratch import materialize
from quayside.sources.versioned import VersionedTable

ITEM_TABLE_SCHEMA = (
    "destinacion string, num_item int, periodo string, nombre_importador string, pos_ncm string, "
    "pais_origen string, fob_usd double, tax_usd double, source_name string, declaration_year string"
)


def write_item_table(history: DataFrame, path: str) -> None:
    """Overwrite the item table with the latest monthly record for each item in the history."""
    _item_table(history.sparkSession, path).overwrite(
        _get_latest_items(_aggregate_monthly_items(history, "history"))
    )


def upsert_items(records: DataFrame, path: str) -> None:
    """Upsert items from whole months of records, keeping the latest month and preferring the incoming row on ties.

    The table is partitioned by the year in the declaration number, which never changes for an item. A batch spans
    only a few declaration years, so only those partitions are read and atomically replaced.
    """
    table = _item_table(records.sparkSession, path)
    incoming_items = materialize(
        _aggregate_monthly_items(records, "report"), "reported-items"
    )
    years = [
        row.declaration_year
        for row in incoming_items.select("declaration_year").distinct().collect()
    ]
    table.replace_partitions(
        _get_latest_items(
            table.read(years).unionByName(incoming_items, allowMissingColumns=True)
        )
    )


def has_item_table(spark: SparkSession, path: str) -> bool:
    return _item_table(spark, path).exists()


def read_item_table(spark: SparkSession, path: str) -> DataFrame:
    return _item_table(spark, path).read().drop("declaration_year")


def diff_republished(history: DataFrame, records: DataFrame) -> DataFrame:
    """Return the items added, withdrawn or changed by ``records`` in months that also exist in the history."""

    def prepare_join_side(rows: DataFrame, side: str) -> DataFrame:
        items = aggregate_items(rows, MONTH_ITEM_KEY, "pos_ncm").toDF(
            *MONTH_ITEM_KEY, f"{side}_fob_usd", f"{side}_pos_ncm"
        )
        return items.withColumn(f"is_{side}", lit(True))

    incoming_items = materialize(prepare_join_side(records, "new"), "reported-items")
    existing_rows = history.filter(col("periodo").isin(collect_periods(incoming_items)))
    republished_items = incoming_items.filter(
        col("periodo").isin(collect_periods(existing_rows))
    )
    is_unchanged = equal_null("old_fob_usd", "new_fob_usd") & equal_null(
        "old_pos_ncm", "new_pos_ncm"
    )
    change_kind = (
        when(isnull("is_old"), "added")
        .when(isnull("is_new"), "withdrawn")
        .when(~is_unchanged, "changed")
    )
    return (
        null_safe_join(
            prepare_join_side(existing_rows, "old"),
            republished_items,
            MONTH_ITEM_KEY,
            "full",
        )
        .select(
            *MONTH_ITEM_KEY,
            change_kind.alias("change_kind"),
            "old_fob_usd",
            "new_fob_usd",
            "old_pos_ncm",
            "new_pos_ncm",
        )
        .filter(col("change_kind").isNotNull())
    )


def _item_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, ITEM_TABLE_SCHEMA, partition_by="declaration_year"
    )


def _aggregate_monthly_items(rows: DataFrame, source_name: str) -> DataFrame:
    value_cols = ("nombre_importador", "pos_ncm", "pais_origen")
    year = coalesce(regexp_substr("destinacion", lit("^[0-9]{2}")), lit("none"))
    items = aggregate_items(
        rows, MONTH_ITEM_KEY, *value_cols, tax_usd=F.sum("arancel_monto")
    )
    return items.withColumns(
        {
            "source_name": lit(source_name),
            "declaration_year": year,
            "is_incoming": lit(True),
        }
    )


def _get_latest_items(items: DataFrame) -> DataFrame:
    """Return the latest row per item. Assumes each item has at most one incoming row per month and one stored row."""
    latest_window = Window.partitionBy(*ITEM_KEY).orderBy(
        desc("periodo"), desc_nulls_last("is_incoming")
    )
    return items.withColumn("place", row_number().over(latest_window)).filter(
        col("place") == 1
    )
