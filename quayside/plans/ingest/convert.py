"""Convert text reports to typed Parquet, with permissive parsing per month or strict parsing per file."""

import logging
import posixpath
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.operators.months import collect_periods
from quayside.sources import files
from quayside.sources.history import list_monthly_files, write_monthly_files
from quayside.sources.reports import (
    is_after_header,
    file_period,
    filter_lines_by_file,
    number_lines,
    parse_strictly,
    list_report_files,
    list_report_periods,
    scan_reports,
    parse_scanned_records,
)
from quayside.sources.schema import REPORT_SCHEMA
from quayside.sources.scratch import materialize
from quayside.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Output is published after each job, so an interruption loses the work on at most this many months.
MONTHS_PER_JOB = 12

STRICT_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        *REPORT_SCHEMA,
    ]
)


@dataclass(frozen=True)
class StrictConversion:
    """The rows of all files converted so far, and this run's rejected files with their ``first_bad_line``."""

    rows: DataFrame
    refused: DataFrame


def iter_month_batches(periods: Collection[str]) -> Iterator[tuple[str, ...]]:
    return batched(sorted(periods), MONTHS_PER_JOB)


def convert_reports(
    spark: SparkSession,
    reports_dir: str,
    monthly_dir: str,
    periods: Collection[str] | None = None,
    force: bool = False,
) -> list[str]:
    """Write a monthly file for each of ``periods`` (all by default) and return the months that were written.

    Months that already have a monthly file are skipped unless ``force`` is set.
    """
    requested = set(
        list_report_periods(spark, reports_dir) if periods is None else periods
    )
    pending = (
        requested
        if force
        else requested - list_monthly_files(spark, monthly_dir).keys()
    )
    written = []
    for batch in iter_month_batches(pending):
        written += replace_monthly_files(
            parse_scanned_records(scan_reports(spark, reports_dir, batch)),
            monthly_dir,
            batch,
        )
    log.info(
        "Converted %d months and skipped %d converted before.",
        len(written),
        len(requested) - len(pending),
    )
    return written


def replace_monthly_files(
    records_df: DataFrame, monthly_dir: str, periods: Collection[str]
) -> list[str]:
    """Replace the monthly files for ``periods``, removing the existing file of any month that has no records."""
    spark = records_df.sparkSession
    existing_files = list_monthly_files(spark, monthly_dir)
    written_files = write_monthly_files(records_df, monthly_dir)
    for period in existing_files.keys() & set(periods):
        if (
            period not in written_files
            or written_files[period].path != existing_files[period]
        ):
            files.set_aside(
                spark, monthly_dir, posixpath.basename(existing_files[period])
            )
    return list(written_files)


def strict_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of rows converted in strict mode, with their ``file_path`` and ``line_no``."""
    return VersionedTable(spark, path, STRICT_SCHEMA)


def convert_reports_strictly(
    spark: SparkSession, reports_dir: str, out_dir: str, force: bool = False
) -> StrictConversion:
    """Load the report files into a typed table in a single commit, dropping lines with the wrong field count.

    One malformed number makes the whole file unreliable, so the file is rejected with a warning.
    Files already in the table are skipped unless ``force`` is set, and months with no pending files are not scanned.
    The text is read and parsed once, and files are selected with joins, so this scales to any number of files.
    """
    table = strict_table(spark, out_dir)
    files_df = list_report_files(spark, reports_dir)
    converted_df = table.read().select("file_path").distinct()
    pending_df = materialize(
        files_df if force else files_df.join(converted_df, "file_path", "left_anti"),
        "pending-files",
    )
    lines_df = scan_reports(
        spark,
        reports_dir,
        collect_periods(pending_df.withColumn("periodo", file_period())),
    )
    parsed_df = number_lines(
        parse_strictly(filter_lines_by_file(lines_df, pending_df))
    ).filter(col("is_accepted") & is_after_header())
    malformed_df = (
        parsed_df.filter("is_malformed")
        .groupBy("file_path")
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    rejected_df = materialize(malformed_df, "refused-files")
    for file_path, line_no in rejected_df.toLocalIterator():
        log.warning("Refused %s: line %d holds a malformed number.", file_path, line_no)
    valid_df = parsed_df.join(rejected_df, "file_path", "left_anti").select(
        STRICT_SCHEMA.fieldNames()
    )
    if force:
        table.overwrite(
            table.read()
            .join(pending_df, "file_path", "left_anti")
            .unionByName(valid_df)
        )
    elif not valid_df.isEmpty():
        table.append(valid_df)
    return StrictConversion(table.read(), rejected_df)
