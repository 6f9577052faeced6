"""Access to the import history and the typed monthly files it is consolidated from."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from quayside.errors import MissingInput
from quayside.functions.links import relative_path
from quayside.sources import files
from quayside.sources.files import OwnedFolder
from quayside.sources.schema import (
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
)
from quayside.sources.sinks import publish_partitions
from quayside.sources.versioned import VersionedTable

MONTHLY_FILE_PATTERN = r"impo_([0-9]{6})(?:\.parquet)?"


@dataclass(frozen=True)
class Source:
    """A query input: either the monthly file for ``period`` or the full history."""

    rows: DataFrame
    period: str | None = None

    @property
    def name(self) -> str:
        return self.period or "history"


def get_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the history table maintained by the load jobs, partitioned by month to allow partition pruning."""
    return VersionedTable(spark, path, HISTORY_SCHEMA, partition_by="periodo")


def has_history(spark: SparkSession, path: str) -> bool:
    return get_history_table(spark, path).exists() or files.has_content(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history from a versioned table or from plain Parquet with the history schema."""
    table = get_history_table(spark, path)
    if table.exists():
        return table.read()
    if not files.has_content(spark, path):
        raise MissingInput(
            f"There is no import history at {path}. Load the monthly reports first."
        )
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).selectExpr(*HISTORY_COLUMNS)


def last_period(spark: SparkSession, path: str) -> str | None:
    """Return the history's latest month. Versioned months come from the manifest; only plain Parquet is scanned."""
    version = get_history_table(spark, path).version()
    periods = list(version.folders)
    if version.base or not version.number:
        periods += filter(
            None,
            read_history(spark, version.base or path).agg(F.max("periodo")).first(),
        )
    return max(periods, default=None)


def list_monthly_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each month to the path of its ``impo_YYYYMM`` Parquet file or folder, ignoring other entries."""
    matches = (
        re.fullmatch(MONTHLY_FILE_PATTERN, name)
        for name in files.list_visible_names(spark, folder)
    )
    return {match[1]: f"{folder}/{match[0]}" for match in matches if match}


def read_monthly_files(
    spark: SparkSession, folder: str, periods: Collection[str] | None = None
) -> DataFrame:
    """Read the monthly files for ``periods`` (default: all) in a single scan.

    Columns are resolved by name, missing columns are null, and the month is derived from the file name.
    """
    paths = [
        path
        for period, path in list_monthly_files(spark, folder).items()
        if periods is None or period in periods
    ]
    file_path = relative_path(
        col("_metadata.file_path"), files.qualify_path(spark, folder)
    )
    period = substring(file_path, len("impo_") + 1, 6)
    return (
        spark.read.schema(REPORT_SCHEMA)
        .parquet(*paths)
        .select(period.alias("periodo"), *REPORT_COLUMNS)
    )


def write_monthly_files(records_df: DataFrame, folder: str) -> dict[str, OwnedFolder]:
    """Publish one ``impo_YYYYMM`` Parquet folder for each month that has records."""
    return publish_partitions(
        records_df.select(*HISTORY_COLUMNS), folder, "periodo", "impo_{}".format
    )


def choose_source(spark: SparkSession, monthly_dir: str, history_path: str) -> Source:
    """Select the latest monthly file, since it is not merged yet, or fall back to the history if there is none."""
    monthly_files = list_monthly_files(spark, monthly_dir)
    if monthly_files:
        latest_period = max(monthly_files)
        return Source(
            read_monthly_files(spark, monthly_dir, [latest_period]), latest_period
        )
    if not has_history(spark, history_path):
        raise MissingInput(
            f"Found neither a monthly file in {monthly_dir} nor a history at {history_path}."
        )
    return Source(read_history(spark, history_path))
