"""Helpers for sorting, top-N ranking and share-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    try_divide,
)


def ascending(*columns: Column | str) -> list[Column]:
    """Return ascending sort keys with nulls last, the convention for all outputs in this project."""
    return [asc_nulls_last(column) for column in columns]


def descending_by(measure: Column | str, *tiebreakers: Column | str) -> list[Column]:
    return [desc_nulls_last(measure), *ascending(*tiebreakers)]


def sort_with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Sort globally in ascending order, salting the sort key to avoid skew.

    Without a salt, all rows with the same key land in one partition. Using the source partition ID as a tiebreaker
    distributes even exact duplicates and stays deterministic when a task is retried.
    """
    salted_df = df.withColumn("source_task", spark_partition_id())
    return salted_df.orderBy(*ascending(*columns), "source_task").drop("source_task")


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Only each partition's local top rows are shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``rank_no``.

    Spark applies the limit per partition before the shuffle, so a skewed group does not overload one task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def sum_over_group(measure: Column | str, *group_cols: Column | str) -> Column:
    """Return a window sum per group, or over all rows. Intended for small aggregates keyed by date or lookup code."""
    return F.sum(measure).over(Window.partitionBy(*group_cols))


def share_of_group(measure: Column | str, *group_cols: Column | str) -> Column:
    """Return each row's fraction of ``sum_over_group``, or null if that sum is 0."""
    return try_divide(measure, sum_over_group(measure, *group_cols))


def display_position(value: Column, display_order: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``display_order``, or null if it is not listed."""
    return nullif(array_position(lit(list(display_order)), value), lit(0)).cast("int")
