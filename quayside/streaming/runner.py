"""Shared streaming helpers for running available-now queries and persisting their static inputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import MissingInput
from quayside.sources import files
from quayside.sources.scratch import temporary_scratch
from quayside.sources.sinks import publish_parquet
from quayside.sources.versioned import VersionedTable

# An interruption loses progress on at most this many files, regardless of backlog size.
FILES_PER_BATCH = 256


def run_available_now(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    target_table: VersionedTable | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available input in micro-batches sized by the source, then stop.

    Scratch tables are released after each batch. The target table tracks committed batches by ID, and those IDs
    are only valid with the checkpoint that produced them.
    """
    checkpoint = f"{out_dir}/_checkpoint"
    if (
        target_table
        and target_table.version().batch_id >= 0
        and not files.exists(target_table.spark, checkpoint)
    ):
        raise MissingInput(
            f"{target_table.path} was written by a stream whose checkpoint {checkpoint} is gone."
        )
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        temporary_scratch()(process_batch)
    )
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_or_create_static_table(
    spark: SparkSession, out_dir: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Build a table on a job's first run and reuse it afterwards.

    Spark would otherwise recompute it from the history for every batch, and a batch replayed after a
    restart might be checked against different data.
    """
    if files.exists(spark, f"{out_dir}/{name}"):
        return spark.read.parquet(f"{out_dir}/{name}")
    with temporary_scratch():
        return publish_parquet(build(), out_dir, name).rows
