"""Folder operations on any Spark-accessible file system, using Hadoop's ``FileSystem`` API.

Deletion is only exposed through ``OwnedFolder``, which the current run creates under a unique name. Data written
by earlier runs or other writers is never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
    return sorted(_iter_visible_names(spark, folder))


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a folder with at least one entry visible to Spark."""
    return any(_iter_visible_names(spark, path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size of the files at ``uris``, as listed by ``DataFrame.inputFiles``."""
    return sum(size_bytes(spark, unquote(uri)) for uri in uris)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a manifest."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_text_without_checksum(spark: SparkSession, path: str) -> str:
    """Read a small text file, bypassing Hadoop's local checksum, which is stale after a manual edit."""
    uri = qualify_path(spark, path)
    is_local = uri.startswith("file:")
    return (
        Path(uri.removeprefix("file:")).read_text("utf-8-sig")
        if is_local
        else read_text(spark, path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small document to a path that does not exist yet."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, target_path = _resolve_filesystem(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_filesystem(spark, source)[1], target_path
    ):
        raise OSError(
            f"Could not move {source} to {target}; is another job writing there?"
        )


def set_aside(spark: SparkSession, folder: str, name: str) -> None:
    """Archive any existing output under ``_superseded``, hidden from readers, so that it can be replaced."""
    if exists(spark, f"{folder}/{name}"):
        move(
            spark,
            f"{folder}/{name}",
            f"{folder}/{SUPERSEDED}/{generate_unique_name()}/{name}",
        )


def list_superseded(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's archived outputs, oldest first."""
    archives = (
        f"{folder}/{SUPERSEDED}/{entry}"
        for entry in list_visible_names(spark, f"{folder}/{SUPERSEDED}")
    )
    return [
        f"{archive}/{name}"
        for archive in archives
        for name in list_visible_names(spark, archive)
    ]


def find_last_published(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return an output's path, falling back to its latest archived copy if a replacement was interrupted."""
    if exists(spark, f"{folder}/{name}"):
        return f"{folder}/{name}"
    return max(
        (path for path in list_superseded(spark, folder) if path.endswith(f"/{name}")),
        default=None,
    )


def generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class OwnedFolder:
    """A folder created by the current run, and therefore safe for it to delete."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str) -> OwnedFolder:
        path = f"{parent.rstrip('/')}/{prefix}{generate_unique_name()}"
        make_folder(spark, path)
        return cls(spark, path)

    def child(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self.path}/{name}")

    def publish(self, folder: str, name: str) -> OwnedFolder:
        """Move this folder to ``folder/name``, archiving any existing output at that path."""
        set_aside(self.spark, folder, name)
        move(self.spark, self.path, f"{folder}/{name}")
        return OwnedFolder(self.spark, f"{folder}/{name}")

    def remove(self) -> None:
        fs, hadoop_path = _resolve_filesystem(self.spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve_filesystem(self.spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[OwnedFolder]:
    """Yield a hidden folder for staging output before it is published. The folder is deleted on exit."""
    folder = OwnedFolder.create(spark, parent, "_staging-")
    try:
        yield folder
    finally:
        folder.remove()


def _iter_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
