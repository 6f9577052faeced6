"""List and extract members of the monthly ZIP archives in which reports are published."""

import io
import posixpath
import shutil
import sys
import uuid
import zipfile
import zlib
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    equal_null,
    lower,
    pandas_udf,
    posexplode_outer,
    regexp_replace,
    struct,
    substring_index,
    when,
)

# This is the only module that runs Python on executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_BUFFER_BYTES = 4 * 1024 * 1024
TINY_BYTES = 1024

# Errors raised for corrupt, encrypted or unsupported archives. Storage errors are left to Spark's task retries.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ValueError,
)


def classify_member(
    path: Column | str = "member_path", period: Column | str = "periodo"
) -> Column:
    """Classify a member as ``detailed`` (the month's import report), ``aggregated`` (its summary) or ``other``.

    Separators in report filenames vary, so only the digits are compared with the period. Summaries are
    often misnumbered, so their digits are not checked.
    """
    filename = lower(substring_index(path, "/", -1))
    matches_period = equal_null(regexp_replace(filename, "[^0-9]", ""), period)
    return (
        when(~filename.rlike(r"(?s)^impo.*\.(lst|txt)\z"), "other")
        .when(filename.contains("agregado"), "aggregated")
        .when(matches_period, "detailed")
        .otherwise("other")
    )


def find_reports(members: DataFrame, *archive_keys: str) -> DataFrame:
    """Return each archive's first detailed report (``member_no``, ``member_path``) and a ``has_aggregated`` flag."""
    kind = col("kind")
    return (
        members.withColumn("kind", classify_member())
        .groupBy(*archive_keys)
        .agg(
            F.min(when(kind == "detailed", struct("member_no", "member_path"))).alias(
                "report"
            ),
            bool_or(kind == "aggregated").alias("has_aggregated"),
        )
        .select(*archive_keys, "report.*", "has_aggregated")
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per member of each ``archive_path``, reading only the ZIP central directory.

    An empty or corrupt archive yields one row with a null member. ``is_valid`` is false for corrupt archives.
    """
    list_names_udf = pandas_udf(
        _list_member_names, "array<string>"
    ).asNondeterministic()
    return (
        archives.withColumn("names", list_names_udf("archive_path"))
        .select("*", posexplode_outer("names").alias("index", "member_path"))
        .withColumns(
            {"member_no": col("index") + 1, "is_valid": col("names").isNotNull()}
        )
        .drop("names", "index")
    )


def extract_member(
    archive_path: Column | str, member_no: Column | str, target_path: Column | str
) -> Column:
    """Return a column that extracts a member to ``target_path`` and evaluates to whether it was intact.

    A member is a single compressed stream, so one task copies it in chunks of a few megabytes. Output is written
    to a temporary file and renamed on completion, which makes task retries idempotent.
    """
    return pandas_udf(_extract_members, "boolean").asNondeterministic()(
        archive_path, member_no, target_path
    )


def _list_member_names(paths: pd.Series) -> pd.Series:
    def read_member_names(path: str) -> list[str] | None:
        with _open(path) as source, suppress(*CORRUPT_ARCHIVE_ERRORS), zipfile.ZipFile(
            source
        ) as archive:
            return archive.namelist()
        return None

    return paths.map(read_member_names)


def _extract_members(
    archives: pd.Series, numbers: pd.Series, targets: pd.Series
) -> pd.Series:
    return pd.Series(map(_extract, archives, numbers, targets), dtype=bool)


def _extract(archive_path: str, member_no: int, target_path: str) -> bool:
    filesystem, target = _resolve_filesystem(target_path)
    target_dir = posixpath.dirname(target)
    temp_path = f"{target_dir}/_partial-{uuid.uuid4().hex}"
    filesystem.create_dir(target_dir)
    with _open(archive_path) as source:
        try:
            with filesystem.open_output_stream(temp_path) as output, zipfile.ZipFile(
                source
            ) as archive:
                shutil.copyfileobj(
                    archive.open(archive.infolist()[int(member_no) - 1]),
                    output,
                    COPY_BUFFER_BYTES,
                )
        except CORRUPT_ARCHIVE_ERRORS:
            filesystem.delete_file(temp_path)
            return False
    filesystem.move(temp_path, target)
    return True


def _open(path: str) -> BinaryIO:
    """Open a seekable file. Tiny files are buffered, as ``zipfile`` seeks before their start and Arrow rejects that."""
    filesystem, resolved_path = _resolve_filesystem(path)
    source = filesystem.open_input_file(resolved_path)
    if source.size() > TINY_BYTES:
        return source
    with source:
        return io.BytesIO(source.read())


def _resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path, which is not percent-encoded and uses ``s3a`` for S3."""
    return fs.FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )
