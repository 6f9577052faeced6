"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons.

A wildcard key (the ``cut`` column) is the prefix and suffix left after masking a span of a string. Two strings are
one edit apart if and only if they share a key whose masked span is at most one character long.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    left,
    lit,
    right,
    sequence,
    shiftright,
    size,
    substr,
    xxhash64,
)

from quayside.operators.joins import join_aggregate

NUM_BLOCKING_SEGMENTS = 4


def build_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges connecting all distinct strings that differ by one insertion, deletion or substitution.

    Strings that share a wildcard key are linked to their minimum node, so each group needs one edge per string. They
    differ in only one character, so the alphabet bounds the group size. Keys are shuffled as two 64-bit hashes, so
    shuffle size is linear rather than quadratic in string length.
    """
    text, step = col(text_col), col("step")
    # Even steps insert the wildcard between characters; odd steps replace a character with it.
    prefix = left(text, shiftright(step, 1))
    suffix = substr(text, shiftright(step + 1, 1) + 1)
    return (
        _filter_match_candidates(df, node_col, text_col)
        .withColumn("step", explode(sequence(lit(0), F.length(text) * 2)))
        .select(node_col, concat(prefix, lit("\0"), suffix).alias("cut"))
        .groupBy(xxhash64("cut"), xxhash64(lit(1), "cut"))
        .agg(collect_list(node_col).alias("nodes"))
        .filter(size("nodes") > 1)
        .select(array_min("nodes").alias("least"), "nodes")
        .select("least", explode("nodes").alias("other"))
    )


def _filter_match_candidates(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Keep only strings that share a coarse blocking key, which prunes most of the input.

    Each key masks one of a few segments. The segments span the shorter string of a pair, so one must contain the edit.
    """
    text = col(text_col)
    length = col("shorter_length")
    segment = col("hole")
    start, end = (
        (length * boundary / NUM_BLOCKING_SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    blocking_keys_df = (
        df.withColumn(
            "shorter_length", explode(array(F.length(text), F.length(text) - 1))
        )
        .withColumn("hole", explode(lit(list(range(NUM_BLOCKING_SEGMENTS)))))
        .select(
            node_col,
            text_col,
            xxhash64(
                length, segment, left(text, start), right(text, length - end)
            ).alias("cut"),
        )
    )
    shared_keys_df = blocking_keys_df.groupBy("cut").count().filter(col("count") > 1)
    # Each string is about to be exploded into many rows, so balance partitions by row count rather than data size.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        join_aggregate(blocking_keys_df, shared_keys_df, ["cut"], "left_semi")
        .select(node_col, text_col)
        .repartition(num_partitions, node_col)
        .distinct()
    )
