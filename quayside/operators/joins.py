"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quayside.sources.scratch import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, returning each key column once.

    Spark compares structs field by field and treats null fields as equal, so this is still a plain equi-join.
    """

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("join_key", struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "join_key", how)
        .select("join_key.*", "*")
        .drop("join_key")
    )


def find_existing_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of a materialized ``batch`` that also exist in a much larger ``table``.

    An anti join or outer join with the batch on the left would shuffle the whole table. With the table on the left,
    Spark can broadcast the batch if it is small enough, and the table is only scanned.
    """
    return null_safe_join(
        table.select(*keys), batch.select(*keys), keys, "left_semi"
    ).distinct()


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate that has one row per key.

    The aggregate is materialized first. If it is small, Spark broadcasts it and ``df`` is not shuffled. Otherwise,
    adaptive query execution can split skewed partitions, which it does not do when one side is an aggregation.
    """
    return df.join(materialize(agg_df, "summary"), list(keys), how)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, slice_rows: int = 500
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    Adaptive query execution detects skew by input size, so it misses keys with few input rows but a large fan-out.
    Keys with more than ``slice_rows`` left rows are salted by the hash of ``spread_by``, and their right rows are
    replicated for every salt value. Other keys are not replicated.
    """
    hot_keys = (
        left.groupBy(key)
        .agg(ceil(count("*") / slice_rows).alias("slices"))
        .filter(col("slices") > 1)
    )
    num_salts = coalesce("slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("salt", salt).drop("slices")

    salted_left = add_salt(left, pmod(xxhash64(spread_by), num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [key, "salt"]).drop("salt")
