"""A small public demo extract, which must not contain the names of private individuals."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, trim

from quayside.functions.names import is_company
from quayside.functions.periods import period_range_aggregates, extract_year
from quayside.plans.history.order import in_history_order
from quayside.sources.history import last_period, read_history
from quayside.sources.scratch import materialize
from quayside.sources.sinks import PublishedOutput, publish_parquet

log = logging.getLogger(__name__)

DEMO_NAME = "impo_demo.parquet"
GLOVES_TARIFF_PREFIX = "4015"
LOOKBACK_YEARS = 2
# Small row groups let a browser fetch only the part of the file that it needs.
ROW_GROUP_ROWS = 20_000


@dataclass(frozen=True)
class DemoExtract(PublishedOutput):
    """The extract, its ``summarise_extract`` row, and a sample of excluded names that must not be published."""

    outline: Row
    excluded_names: list[str]


def publish_demo(
    spark: SparkSession,
    history_path: str,
    out_dir: str,
    prefix: str = GLOVES_TARIFF_PREFIX,
) -> DemoExtract:
    """Write company rows matching a tariff prefix to Parquet, covering the history's last three calendar years."""
    product_rows = read_history(spark, history_path).filter(
        col("pos_ncm").startswith(prefix)
    )
    product_rows = materialize(product_rows, "demo-rows")
    is_recent = (
        extract_year("periodo")
        >= extract_year(lit(last_period(spark, history_path))) - LOOKBACK_YEARS
    )
    rows = in_history_order(product_rows.filter(is_recent & is_company()))
    output = publish_parquet(rows, out_dir, DEMO_NAME, row_group_rows=ROW_GROUP_ROWS)
    summary = summarise_extract(output.rows).first()
    excluded_names = [
        row.importer for row in list_excluded_importers(product_rows).collect()
    ]
    log.info(
        "The extract has %d rows of %d importers, from %s to %s. Left out, among others: %s",
        *summary,
        excluded_names,
    )
    return DemoExtract(output.path, output.rows, summary, excluded_names)


def summarise_extract(rows: DataFrame) -> DataFrame:
    return rows.agg(
        count("*").alias("row_count"),
        count_distinct("nombre_importador").alias("importer_count"),
        *period_range_aggregates(),
    )


def list_excluded_importers(rows: DataFrame, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` names not classified as companies, for manual review of the rule."""
    names = rows.select(trim("nombre_importador").alias("importer")).distinct()
    return names.filter(~is_company("importer")).orderBy("importer").limit(limit)
