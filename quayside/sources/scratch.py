"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import JobError
from quayside.sources.files import OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_block")
_folder_by_table: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, removed when the application or ``temporary_scratch`` ends."""
    return _create_folder(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, makes generated IDs stable, and gives the planner accurate size statistics for
    deciding whether to broadcast the result.
    """
    return _write_scratch_table(df, _create_folder(df.sparkSession, label))


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate scratch tables it created."""
    folder = _create_folder(spark, label)
    with temporary_scratch():
        return _write_scratch_table(step(), folder)


def materialize_parts(
    spark: SparkSession, steps: Sequence[Callable[[], DataFrame]], label: str
) -> DataFrame:
    """Append the results of one or more steps to one table, deleting each step's scratch tables before the next."""
    folder = _create_folder(spark, label)
    for step in steps:
        with temporary_scratch():
            scratch_df = _write_scratch_table(step(), folder, "append")
    return scratch_df


def release(scratch_df: DataFrame) -> None:
    """Delete a scratch table returned by ``materialize``. It must no longer be in use."""
    _folder_by_table.pop(scratch_df).remove()


def materialize_iteration(
    scratch_df: DataFrame, step: Callable[[DataFrame], DataFrame], label: str
) -> DataFrame:
    """Run one iteration: materialize ``step(scratch_df)``, then delete the input and intermediate scratch tables."""
    next_df = materialize_step(scratch_df.sparkSession, lambda: step(scratch_df), label)
    release(scratch_df)
    return next_df


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. DataFrames backed by them must not be used after."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise JobError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = OwnedFolder.create(spark, checkpoint_root(spark), f"quayside-{label}-")
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder


def _write_scratch_table(
    df: DataFrame, folder: OwnedFolder, mode: str | None = None
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path, mode)
    scratch_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _folder_by_table[scratch_df] = folder
    return scratch_df
