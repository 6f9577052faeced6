"""Extract the import report from each downloaded archive."""

import logging
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    regexp_replace,
    substring,
    when,
)

from quayside.functions.links import relative_path
from quayside.functions.periods import build_period_glob
from quayside.sources import files
from quayside.sources.archives import extract_member, find_reports, list_members
from quayside.sources.reports import scan_reports
from quayside.sources.scratch import materialize

log = logging.getLogger(__name__)

WARNING_MESSAGES = {
    "invalid": "%s is not a valid ZIP archive and was rejected.",
    "aggregated_only": "%s has only an aggregated report, which cannot be loaded.",
    "no_report": "%s has no import report.",
}


def unpack_archives(
    spark: SparkSession,
    archive_dir: str,
    reports_dir: str,
    periods: Collection[str] | None = None,
) -> DataFrame:
    """Extract the report from each ``<folder>/YYYYMM.zip`` in ``periods`` to ``<folder>/YYYYMM/impo_YYYYMM.lst``.

    Returns one row per ``archive`` with its ``periodo``, ``member_path``, ``report`` (relative to ``reports_dir``),
    the report's ``line_count`` and ``char_count``, and the ``outcome``: ``extracted``, ``skipped`` if the report
    already exists, or one of the failures in ``WARNING_MESSAGES``, which do not affect the other archives.
    """
    source_dir = files.qualify_path(spark, archive_dir)
    target_dir = files.qualify_path(spark, reports_dir)
    files.make_folder(spark, target_dir)
    archives_df = (
        _list_files(spark, source_dir, f"{build_period_glob(periods)}.zip", "archive")
        .withColumn("periodo", substring("archive", -len("YYYYMM.zip"), 6))
        .withColumn("archive_path", concat(lit(f"{source_dir}/"), "archive"))
    )
    report_path = concat(
        regexp_replace("archive", r"\.zip\z", "/impo_"), "periodo", lit(".lst")
    )
    existing_df = _list_files(spark, target_dir, "impo_*.lst", "report").withColumn(
        "is_present", lit(True)
    )
    reports_df = (
        find_reports(
            list_members(_repartition_archives(archives_df)),
            *archives_df.columns,
            "is_valid",
        )
        .withColumn("report", when(col("member_path").isNotNull(), report_path))
        .join(existing_df, "report", "left")
    )
    outcomes_df = _extract_missing(
        materialize(reports_df, "archive-reports"), target_dir
    )
    for row in (
        outcomes_df.filter(col("outcome").isin(*WARNING_MESSAGES))
        .select("archive", "outcome")
        .toLocalIterator()
    ):
        log.warning(WARNING_MESSAGES[row.outcome], row.archive)
    return _with_report_sizes(outcomes_df, scan_reports(spark, target_dir))


def _list_files(
    spark: SparkSession, base_dir: str, pattern: str, output_col: str
) -> DataFrame:
    """List matching paths under ``base_dir`` using Spark's file listing, since a scan would skip empty files."""
    input_files = spark.read.load(
        base_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    ).inputFiles()
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(input_files, pa.string())})
    )
    return uris_df.select(relative_path(col("uri"), base_dir).alias(output_col))


def _repartition_archives(archives_df: DataFrame) -> DataFrame:
    """Repartition by row count rather than data size, since each row represents a whole archive to process."""
    return archives_df.repartition(
        archives_df.sparkSession.sparkContext.defaultParallelism
    )


def _extract_missing(reports_df: DataFrame, target_dir: str) -> DataFrame:
    needs_extraction = col("report").isNotNull() & col("is_present").isNull()
    is_extracted = extract_member(
        "archive_path", "member_no", concat(lit(f"{target_dir}/"), "report")
    )
    extracted_df = _repartition_archives(
        reports_df.filter(needs_extraction)
    ).withColumn("outcome", when(is_extracted, "extracted").otherwise("invalid"))
    remaining_df = reports_df.filter(~needs_extraction).withColumn(
        "outcome",
        when(col("is_present"), "skipped")
        .when(~col("is_valid"), "invalid")
        .when(col("has_aggregated"), "aggregated_only")
        .otherwise("no_report"),
    )
    outcomes_df = extracted_df.unionByName(remaining_df).select(
        "archive", "periodo", "member_path", "report", "outcome"
    )
    return materialize(outcomes_df, "archive-outcomes")


def _with_report_sizes(outcomes_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    def build_size_column(name: str) -> Column:
        return when(
            ~col("outcome").isin(*WARNING_MESSAGES), coalesce(name, lit(0))
        ).alias(name)

    sizes_df = lines_df.groupBy(col("file_path").alias("report")).agg(
        count("*").alias("line_count"), F.sum(length("line_text")).alias("char_count")
    )
    return outcomes_df.join(sizes_df, "report", "left").select(
        *outcomes_df.columns,
        build_size_column("line_count"),
        build_size_column("char_count"),
    )
