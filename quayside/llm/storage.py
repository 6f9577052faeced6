"""Scratch tables for operators that shuffle a large part of the corpus more than once."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from quayside.sources.scratch import materialize, materialize_parts, materialize_step

MATERIALIZATION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Shuffles up to this size are not worth splitting into multiple passes, however small the corpus is.
MIN_TURN_BYTES = 1 << 26


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as a table in the shared checkpoint directory.

    The upstream shuffle files are no longer needed, so Spark deletes them immediately instead of waiting for garbage
    collection. A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    with _materialization_conf(df.sparkSession):
        return materialize(df, label)


def stored_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step`` as in ``stored``, and release its intermediate scratch tables."""
    with _materialization_conf(spark):
        return materialize_step(spark, step, label)


class MultiPassRunner:
    """Runs a step whose shuffle exceeds the size of the corpus ``text`` in passes, each over a subset of the keys.

    The disk only holds one pass's shuffle data, roughly the size of the corpus, regardless of the number of passes.
    """

    def __init__(self, corpus_df: DataFrame):
        self.spark = corpus_df.sparkSession
        self.text_bytes = sum_column(corpus_df, octet_length("text"))

    def count(self, shuffled_bytes: int) -> int:
        return max(1, math.ceil(shuffled_bytes / max(self.text_bytes, MIN_TURN_BYTES)))

    def stored(
        self,
        step: Callable[[Column], DataFrame],
        key: str,
        shuffled_bytes: int,
        label: str,
    ) -> DataFrame:
        """Materialize ``step`` over all values of ``key``. ``step`` receives the key predicate for each pass."""

        def run_pass(pass_index: int, num_passes: int) -> DataFrame:
            return step(pmod(xxhash64(key), num_passes) == pass_index)

        return self.stored_by_number(run_pass, shuffled_bytes, label)

    def stored_by_number(
        self, step: Callable[[int, int], DataFrame], shuffled_bytes: int, label: str
    ) -> DataFrame:
        """Materialize a ``step`` that selects its own subset, given the pass index and the number of passes."""
        num_passes = self.count(shuffled_bytes)
        with _materialization_conf(self.spark):
            return materialize_parts(
                self.spark,
                [
                    partial(step, pass_index, num_passes)
                    for pass_index in range(num_passes)
                ],
                label,
            )


def sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


@contextmanager
def _materialization_conf(spark: SparkSession) -> Iterator[None]:
    conf = spark.conf
    original_conf = {key: conf.get(key) for key in MATERIALIZATION_CONF}
    try:
        for key, value in MATERIALIZATION_CONF.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
