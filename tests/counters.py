"""Spark task metrics for testing how many rows a job reads and shuffles."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def counted(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for the Spark jobs run inside the block. The yielded object is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }:
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
