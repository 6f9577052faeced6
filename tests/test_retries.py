"""Test that results are unaffected when tasks fail midway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from quayside.operators.sequence import with_group_positions
from quayside.sources.sinks import publish_partitions
from quayside.sources.versioned import VersionedTable

ROW_COUNT = 200_000


@pytest.fixture
def unreliable_rows(spark):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost, as made up for the test")
            yield batch.assign(attempt=TaskContext.get().attemptNumber())

    df = spark.range(ROW_COUNT, numPartitions=4).mapInPandas(
        fail_on_first_attempt, "id bigint, attempt int"
    )
    return df.withColumn("part", col("attempt").cast("string"))


def test_group_positions_are_contiguous_after_task_retry(unreliable_rows):
    numbered_df = with_group_positions(
        unreliable_rows.withColumn("piece", spark_partition_id()), ["part"], "piece"
    )
    assert (
        numbered_df.where("position = id AND attempt = 1").count()
        == numbered_df.count()
        == ROW_COUNT
    )


def test_append_writes_each_row_once_after_task_retry(spark, tmp_path, unreliable_rows):
    table = VersionedTable(spark, str(tmp_path), "id bigint, part string", "part")
    assert table.append(unreliable_rows) == ["1"]
    assert table.read().count() == ROW_COUNT


def test_publish_partitions_writes_each_row_once_after_task_retry(
    spark, tmp_path, unreliable_rows
):
    assert list(publish_partitions(unreliable_rows, str(tmp_path), "part")) == ["1"]
    assert spark.read.parquet(str(tmp_path)).count() == ROW_COUNT
