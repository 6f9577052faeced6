"""Readers and parsers for the publisher's monthly text reports, ``impo_YYYYMM.lst``.

A report has two header lines, one line per declaration, item and tax with 16 unquoted, apostrophe-delimited
fields, and a footer. Page headers repeat throughout, so a record is identified by the six digits in its fourth
field. Functions that take ``lines_df`` expect the columns ``file_path``, ``line_no`` and ``line_text``.
"""

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    split,
    substring,
    substring_index,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from quayside.errors import MissingInput
from quayside.functions.links import relative_path
from quayside.functions.numbers import read_decimal, read_integer, read_rounded_integer
from quayside.functions.periods import build_period_glob
from quayside.operators.sequence import with_group_positions, with_monotonic_id
from quayside.sources import files
from quayside.sources.schema import REPORT_COLUMNS, REPORT_SCHEMA
from quayside.sources.scratch import materialize

SEPARATOR = "'"
HEADER_LINES = 2
FIELD_COUNT = len(REPORT_SCHEMA)
REPORT_PERIOD_PATTERN = r"([0-9]{6})\.lst$"
RECORD_PATTERN = r"^(?:[^']*'){3} *[0-9]{6} *(?:'|\z)"

FieldParsers = Mapping[str, Callable[[Column], Column]]
PERMISSIVE_PARSERS: FieldParsers = {
    "string": lambda text: when(text != "", text),
    "integer": read_rounded_integer,
    "double": read_decimal,
}
STRICT_PARSERS: FieldParsers = {
    "string": lambda text: text,
    "integer": read_integer,
    "double": read_decimal,
}


def file_period(path: Column | str = "file_path") -> Column:
    """Extract the month from a report's file name: the six digits before ``.lst``."""
    return substring(path, -len("YYYYMM.lst"), 6)


def line_field(name: str) -> Column:
    """Extract the raw text of one of a record's leading fields without the cost of splitting the whole line."""
    return substring_index(
        substring_index("line_text", SEPARATOR, REPORT_COLUMNS.index(name) + 1),
        SEPARATOR,
        -1,
    )


def field_count() -> Column:
    return (
        octet_length("line_text")
        - octet_length(replace("line_text", lit(SEPARATOR)))
        + 1
    )


def is_after_header() -> Column:
    return col("line_no") > HEADER_LINES


def is_record() -> Column:
    return is_after_header() & _matches_record_pattern()


def parse_records(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse record lines into the history columns, passing through ``extra_cols``.

    Missing or empty fields and unparseable numbers become null, and extra fields are ignored.
    """
    return _parse_fields_permissively(lines_df.filter(is_record()), *extra_cols)


def parse_strictly(raw_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with typed fields, keeping every line so that line numbers can still be assigned.

    String fields are unchanged. ``is_accepted`` flags lines that match the record pattern and have exactly 16
    fields; ``is_malformed`` flags lines with an unparseable number.
    """
    fields = col("fields")
    typed_cols = _cast_fields(fields, STRICT_PARSERS)
    parse_failures = [
        typed_cols[index].isNull() & (trim(get(fields, index)) != "")
        for index, field in enumerate(REPORT_SCHEMA)
        if field.dataType.typeName() != "string"
    ]
    is_accepted = _matches_record_pattern() & (size(fields) == FIELD_COUNT)
    flag_cols = is_accepted.alias("is_accepted"), greatest(*parse_failures).alias(
        "is_malformed"
    )
    return (
        _with_fields(raw_df)
        .select("*", *typed_cols, *flag_cols)
        .drop("line_text", "fields")
    )


def list_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` of each non-empty report under ``folder`` without opening any file."""
    _require_report_folder(spark, folder)
    df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"impo_{build_period_glob()}.lst",
    )
    # Unlike ``_metadata.file_path``, the binaryFile ``path`` column is not percent-encoded.
    path = replace("path", lit("%"), lit("%25"))
    return df.select(
        relative_path(path, files.qualify_path(spark, folder)).alias("file_path")
    )


def list_report_periods(spark: SparkSession, folder: str) -> list[str]:
    """Return the months that have a report anywhere under ``folder``, using file names only."""
    paths = _scan(spark, spark.read, folder).inputFiles()
    return sorted({re.search(REPORT_PERIOD_PATTERN, path)[1] for path in paths})


def scan_reports(
    spark: SparkSession, folder: str, periods: Collection[str] | None = None
) -> DataFrame:
    """Read the raw, unnumbered lines of the reports under ``folder``. Files outside ``periods`` are not opened.

    ``file_path`` is relative to the folder. Large files are split across tasks; ``split_start`` is the split's offset.
    """
    return _scan(spark, spark.read, folder, periods)


def stream_reports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream whole report files, with the same columns as ``scan_reports``."""
    # By default Spark ignores files over a week older than the latest one, but reports can arrive arbitrarily late.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _scan(spark, reader, folder)


def filter_lines_by_file(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep the raw lines whose ``file_path`` is in ``files_df``, ready for ``number_lines``."""
    return with_monotonic_id(raw_df).join(files_df, "file_path", "left_semi")


def number_lines(raw_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file. Upstream filters may only drop whole files."""
    numbered_df = with_group_positions(raw_df, ["file_path"], piece="split_start")
    return numbered_df.withColumn("line_no", col("position") + 1).drop(
        "split_start", "position", "group_size"
    )


def parse_scanned_records(raw_df: DataFrame) -> DataFrame:
    """Parse raw, unnumbered lines with the same result as ``parse_records``.

    Line numbers are only needed if a header line matches the record pattern. A cheap pass finds the files where
    that may be the case. Only those ambiguous files are numbered first; the rest are parsed without a shuffle.
    """
    row_id = col("counter")
    # Null if the first split has no records, in which case all its lines count as leading lines.
    lines_before_records = F.min(when(_matches_record_pattern(), row_id)) - F.min(
        row_id
    )
    ambiguous_df = (
        raw_df.filter(col("split_start") == 0)
        .withColumn("counter", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(least(lines_before_records, count("*")).alias("leading_lines"))
        .filter(col("leading_lines") < HEADER_LINES)
    )
    if ambiguous_df.isEmpty():
        return _parse_fields_permissively(raw_df.filter(_matches_record_pattern()))
    ambiguous_df = materialize(ambiguous_df, "doubtful-files")
    unambiguous_df = raw_df.join(ambiguous_df, "file_path", "left_anti").filter(
        _matches_record_pattern()
    )
    return _parse_fields_permissively(unambiguous_df).unionByName(
        parse_records(number_lines(filter_lines_by_file(raw_df, ambiguous_df)))
    )


def _matches_record_pattern() -> Column:
    return col("line_text").rlike(RECORD_PATTERN)


def _with_fields(df: DataFrame) -> DataFrame:
    # The explode generator blocks predicate pushdown, which would repeat the split for every downstream filter.
    return df.withColumn("fields", explode(array(split("line_text", SEPARATOR))))


def _parse_fields_permissively(df: DataFrame, *extra_cols: str) -> DataFrame:
    return _with_fields(df).select(
        file_period().alias("periodo"),
        *_cast_fields(col("fields"), PERMISSIVE_PARSERS),
        *extra_cols,
    )


def _cast_fields(fields: Column, parsers: FieldParsers) -> list[Column]:
    return [
        parsers[field.dataType.typeName()](get(fields, index)).alias(field.name)
        for index, field in enumerate(REPORT_SCHEMA)
    ]


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    periods: Collection[str] | None = None,
) -> DataFrame:
    _require_report_folder(spark, folder)
    text_df = reader.text(
        folder,
        recursiveFileLookup=True,
        pathGlobFilter=f"impo_{build_period_glob(periods)}.lst",
    )
    return text_df.select(
        relative_path(
            col("_metadata.file_path"), files.qualify_path(spark, folder)
        ).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _require_report_folder(spark: SparkSession, folder: str) -> None:
    if not files.exists(spark, folder):
        raise MissingInput(f"The report folder {folder} does not exist.")
