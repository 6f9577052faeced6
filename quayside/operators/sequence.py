"""Distributed row numbering and adjacent-row comparisons for sequences too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from quayside.operators.joins import join_aggregate
from quayside.sources.scratch import materialize

BLOCK_ROWS = 100_000

AdjacentRowPredicate = Callable[[Column, Column], Column]


def with_monotonic_id(df: DataFrame) -> DataFrame:
    """Record the current row order in ``counter`` so ``with_group_positions`` can still use it after a join."""
    return (
        df
        if "counter" in df.columns
        else df.withColumn("counter", monotonically_increasing_id())
    )


def with_group_positions(
    df: DataFrame, group_cols: Sequence[str], piece: str
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group and the ``group_size``, without sorting the rows.

    Each group must consist of chunks ordered by the ``piece`` column, and each chunk must be contiguous within one
    partition, like text file splits or the partitions of a sort. Rows are numbered per partition, and only one row
    per chunk goes through a window. The IDs are materialized first because a later job may split the input differently.
    """
    indexed_df = materialize(with_monotonic_id(df), "counted-rows")
    group_window = Window.partitionBy(*group_cols)
    preceding_row_count = F.sum("size").over(group_window.orderBy(piece)) - col("size")
    offsets_df = (
        indexed_df.groupBy(*group_cols, piece)
        .agg(count("*").alias("size"), F.min("counter").alias("first_counter"))
        .select(
            *group_cols,
            piece,
            (preceding_row_count - col("first_counter")).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return (
        join_aggregate(indexed_df, offsets_df, [*group_cols, piece])
        .withColumn("position", col("counter") + col("shift"))
        .drop("counter", "shift")
    )


def with_ordered_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort, then apply ``with_group_positions``. Range partitioning distributes a large group across tasks."""
    sorted_df = df.orderBy(*group_cols, *order_by).withColumn(
        "piece", spark_partition_id()
    )
    return with_group_positions(sorted_df, group_cols, "piece").drop("piece")


def limit_ordered_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int
) -> tuple[DataFrame, int]:
    """Return the first ``limit`` rows according to ``order_by`` and the number of rows omitted.

    Intended for a large ``limit``, where Spark's built-in limit sends that many rows from every partition to one task.
    """
    materialized_df = materialize(df, "rows")
    if (omitted_count := materialized_df.count() - limit) <= 0:
        return materialized_df, 0
    return (
        with_ordered_positions(materialized_df, [], order_by)
        .filter(col("position") < limit)
        .select(df.columns),
        omitted_count,
    )


def count_adjacent_matches(
    df: DataFrame,
    file_order_cols: Sequence[str],
    position_col: str,
    value: Column,
    predicates: Mapping[str, AdjacentRowPredicate],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare each row with the previous row across files ordered by ``file_order_cols``.

    Returns one row per file with its ``row_count`` and, for each predicate, the number of rows that satisfy
    ``predicate(previous value, value)``. Rows are first compared within blocks of a file. Only boundary values
    are then compared between blocks and between files, so no task has to process a whole file.
    """
    runs_df = df.select(
        *file_order_cols,
        position_col,
        floor(col(position_col) / block_rows).alias("block"),
        value.alias("first_value"),
        lit(1).alias("row_count"),
        *(lit(0).alias(name) for name in predicates),
    )
    blocks_df = _merge_runs(
        runs_df, [*file_order_cols, "block"], position_col, "first_value", predicates
    )
    files_df = _merge_runs(
        blocks_df, file_order_cols, "block", "last_value", predicates
    )
    previous = lag("last_value").over(Window.orderBy(*file_order_cols))
    return files_df.withColumn("previous", previous).select(
        *file_order_cols,
        "row_count",
        *(
            _add_boundary_match(name, predicate).alias(name)
            for name, predicate in predicates.items()
        ),
    )


def _merge_runs(
    runs_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    last_value_col: str,
    predicates: Mapping[str, AdjacentRowPredicate],
) -> DataFrame:
    """Merge the adjacent runs of rows in each group, adding predicate matches at their boundaries to the counts."""
    run_window = Window.partitionBy(*group_cols).orderBy(order_col)
    return (
        runs_df.withColumn("previous", lag(last_value_col).over(run_window))
        .groupBy(*group_cols)
        .agg(
            min_by("first_value", order_col).alias("first_value"),
            max_by(last_value_col, order_col).alias("last_value"),
            F.sum("row_count").alias("row_count"),
            *(
                F.sum(_add_boundary_match(name, predicate)).alias(name)
                for name, predicate in predicates.items()
            ),
        )
    )


def _add_boundary_match(count_col: str, predicate: AdjacentRowPredicate) -> Column:
    return col(count_col) + when(
        predicate(col("previous"), col("first_value")), 1
    ).otherwise(0)
