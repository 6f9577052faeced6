"""Export the history partitioned by calendar year, for tools that cannot load the full dataset."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.periods import extract_year
from quayside.operators.ranking import sort_with_salt
from quayside.sources import files
from quayside.sources.history import read_history
from quayside.sources.schema import HISTORY_ORDER, HISTORY_SCHEMA
from quayside.sources.sinks import (
    list_partition_folders,
    publish_parquet,
    publish_partitions,
)

log = logging.getLogger(__name__)

YEARLY = "impo_by_year"
# A browser cannot load much more than this at once.
WARNING_BYTES = 1.5 * 2**30


def split_by_year(
    spark: SparkSession, history_path: str, out_dir: str
) -> dict[int, int]:
    """Overwrite the whole yearly export, leaving no stale partitions, and return each year's size in bytes."""
    publish_parquet(
        _sort_by_year(read_history(spark, history_path)),
        out_dir,
        YEARLY,
        partition_by="year_no",
    )
    return report_year_sizes(spark, out_dir)


def overwrite_years(
    history_df: DataFrame, out_dir: str, years: Collection[int]
) -> dict[int, int]:
    """Overwrite the partitions for ``years`` and leave the others unchanged."""
    changed_df = history_df.filter(extract_year("periodo").isin(list(years)))
    publish_partitions(_sort_by_year(changed_df), f"{out_dir}/{YEARLY}", "year_no")
    return report_year_sizes(history_df.sparkSession, out_dir)


def read_years(
    spark: SparkSession, out_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read ``years`` (all by default) into one DataFrame with the history columns and ``year_no``."""
    df = spark.read.schema(f"{HISTORY_SCHEMA.toDDL()}, year_no int").parquet(
        f"{out_dir}/{YEARLY}"
    )
    return df if years is None else df.filter(col("year_no").isin(list(years)))


def report_year_sizes(
    spark: SparkSession, out_dir: str, warning_bytes: float = WARNING_BYTES
) -> dict[int, int]:
    """Log and return the size in bytes of each year partition, warning if it reaches ``warning_bytes``."""
    yearly_dir = f"{out_dir}/{YEARLY}"
    partition_dirs = list_partition_folders(spark, yearly_dir, "year_no")
    sizes = {
        int(year): files.size_bytes(spark, f"{yearly_dir}/{name}")
        for year, name in partition_dirs.items()
    }
    for year, size in sizes.items():
        if size >= warning_bytes:
            log.warning(
                "Year %d takes %.1f MiB, which may be too much for a browser.",
                year,
                size / 2**20,
            )
        else:
            log.info("Year %d takes %.1f MiB.", year, size / 2**20)
    return sizes


def _sort_by_year(df: DataFrame) -> DataFrame:
    return sort_with_salt(
        df.withColumn("year_no", extract_year("periodo")), "year_no", *HISTORY_ORDER
    )
