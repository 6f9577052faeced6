"""Queries that build derived tables from the history in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from quayside.functions.periods import period_range_aggregates
from quayside.plans.history.compact import TAX_COLUMNS, write_compact_history
from quayside.plans.history.item_table import (
    diff_republished,
    has_item_table,
    upsert_items,
    read_item_table,
    write_item_table,
)
from quayside.plans.history.yearly import read_years, split_by_year
from quayside.sources.reports import parse_records
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import history_path, load_history, load_table


def split_history_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history partitioned by year, then read it back and summarise each year."""
    out_dir = out_dir or create_scratch_folder(spark, "yearly-files")
    split_by_year(spark, history_path(data_dir), out_dir)
    return (
        read_years(spark, out_dir)
        .groupBy("year_no", "periodo", "nombre_importador")
        .agg(count("*").alias("row_count"), F.sum("arancel_monto").alias("tax_usd"))
        .groupBy("year_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("periodo").alias("month_count"),
            *period_range_aggregates(),
            count_distinct("nombre_importador").alias("importer_count"),
            F.sum("tax_usd").alias("tax_usd"),
        )
    )


def compact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history without its tax rows, as a faster source for item-level reports."""
    path = history_path(out_dir or create_scratch_folder(spark, "compact-history"))
    return write_compact_history(load_history(spark, data_dir), path).drop(*TAX_COLUMNS)


def item_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest report records into the item table. The first run initialises it from the history."""
    path = f"{out_dir or create_scratch_folder(spark, 'item-table')}/items"
    if not has_item_table(spark, path):
        write_item_table(load_history(spark, data_dir), path)
    upsert_items(parse_records(load_table(spark, data_dir, "report_lines")), path)
    return read_item_table(spark, path)


def republished_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that reloading the republished months would insert, delete or update."""
    return diff_republished(
        load_history(spark, data_dir),
        parse_records(load_table(spark, data_dir, "report_lines")),
    )
