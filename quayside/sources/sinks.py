"""Sinks that publish plain Parquet, CSV and JSON at stable paths for users and downstream tools.

Each output is written to a hidden staging folder and then moved into place, so an interrupted run exposes no
partial data and a rerun replaces the previous output. Sort order is preserved across the numbered part files.
"""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import files
from quayside.sources.files import OwnedFolder

COMPRESSION = "zstd"
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class PublishedOutput:
    """The path and DataFrame of a published output."""

    path: str
    rows: DataFrame


def sanitize_file_name_part(text: str) -> str:
    """Sanitize user input for a file name: keep letters, digits, ``-`` and ``_``, and replace spaces with ``_``."""
    return re.sub(r"[^\w -]", "", text).strip().replace(" ", "_")


def publish_parquet(
    df: DataFrame,
    folder: str,
    name: str,
    *,
    partition_by: str | None = None,
    row_group_rows: int | None = None,
) -> PublishedOutput:
    """Publish compressed Parquet at ``folder/name``. The returned DataFrame reads from the published files."""
    spark = df.sparkSession
    writer = df.write
    if row_group_rows:
        writer = writer.option("parquet.block.row.count.limit", row_group_rows)
    with files.staging(spark, folder) as staging_dir:
        staged = staging_dir.child("rows")
        writer.parquet(staged.path, partitionBy=partition_by, compression=COMPRESSION)
        path = staged.publish(folder, name).path
    return PublishedOutput(path, spark.read.schema(df.schema).parquet(path))


def publish_partitions(
    df: DataFrame, folder: str, column: str, name_fn: Callable[[str], str] | None = None
) -> dict[str, OwnedFolder]:
    """Write ``df`` partitioned by ``column`` in one job, then publish each partition as a Parquet folder.

    Other entries in ``folder`` are untouched. The partition value is stored only in the folder name, which
    defaults to ``column=value``.
    """
    spark = df.sparkSession
    published = {}
    with files.staging(spark, folder) as staging_dir:
        staged = staging_dir.child("rows")
        df.write.parquet(staged.path, partitionBy=column, compression=COMPRESSION)
        for value, name in list_partition_folders(spark, staged.path, column).items():
            published[value] = staged.child(name).publish(
                folder, name_fn(value) if name_fn else name
            )
    return published


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map each partition value to its ``column=value`` folder name."""
    prefix = f"{column}="
    names = files.list_visible_names(spark, folder)
    return {
        unquote(name.removeprefix(prefix)): name
        for name in names
        if name.startswith(prefix)
    }


def publish_csv(
    df: DataFrame, folder: str, name: str, *, byte_order_mark: bool = False
) -> PublishedOutput:
    """Publish UTF-8 CSV with a header in every part file, preserving whitespace and escaping quotes by doubling.

    Spreadsheets need the byte order mark to detect UTF-8. It is prepended to the first column name.
    """
    first_col = df.columns[0]
    output_df = (
        df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
        if byte_order_mark
        else df
    )
    with files.staging(df.sparkSession, folder) as staging_dir:
        staged = staging_dir.child("rows")
        output_df.write.csv(
            staged.path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return PublishedOutput(staged.publish(folder, name).path, df)


def publish_json(spark: SparkSession, document: Mapping, folder: str, name: str) -> str:
    return publish_text(
        spark, json.dumps(document, ensure_ascii=False, indent=2) + "\n", folder, name
    )


def publish_text(spark: SparkSession, text: str, folder: str, name: str) -> str:
    """Publish a small text file and return its path."""
    with files.staging(spark, folder) as staging_dir:
        staged = staging_dir.child(name)
        files.write_text(spark, staged.path, text)
        return staged.publish(folder, name).path
