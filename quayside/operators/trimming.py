"""Iterative per-group outlier removal using IQR fences.

A pass removes only the lowest and highest values, so each group is sorted once and its remaining values are
tracked as a range of positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.operators.quantiles import (
    QUARTILES,
    MAX_GROUP_ROWS_PER_TASK,
    array_quantile,
    iqr_fences,
    is_price_outlier,
    quantiles_between,
    with_sorted_positions,
    split_by_group_size,
)
from quayside.sources.scratch import materialize_iteration, materialize

BAND_QUANTILES = {"lowest": 0.0, "median": 0.5, "highest": 1.0}


def trim_outliers(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    min_size: int,
    max_rows_per_task: int = MAX_GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Remove IQR outliers from each group of positive values until it converges or shrinks below ``min_size``.

    Returns ``group_size``, ``kept_count``, ``pass_count`` (passes that removed a value) and the ``lowest``, ``median``
    and ``highest`` retained value. Groups larger than ``max_rows_per_task`` are not collected into a single task.
    """
    small_df, large_df = split_by_group_size(df, group_cols, max_rows_per_task)
    bands_df = _trim_small_groups(small_df, group_cols, value_col, min_size)
    return (
        bands_df
        if large_df is None
        else bands_df.unionByName(
            _trim_large_groups(large_df, group_cols, value_col, min_size)
        )
    )


def _trim_small_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str, min_size: int
) -> DataFrame:
    """Run all passes for each small group in a single expression over its sorted ``values`` array."""

    def build_state(first: Column, size: Column, pass_count: Column) -> Column:
        low, high = iqr_fences(
            *(
                array_quantile("values", first, size, fraction)
                for fraction in QUARTILES.values()
            )
        )
        extremes = (get("values", first), get("values", first + size - 1))
        needs_trim = (size >= min_size) & (
            is_price_outlier(extremes[0], low, high)
            | is_price_outlier(extremes[1], low, high)
        )
        fields = {
            "first": first,
            "size": size,
            "pass_count": pass_count,
            "low": low,
            "high": high,
            "is_open": needs_trim,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def run_pass(state: Column, _: Column) -> Column:
        def is_inlier(position: Column) -> Column:
            return ~is_price_outlier(
                get("values", position), state["low"], state["high"]
            )

        inlier_positions = F.filter(
            sequence(state["first"], state["first"] + state["size"] - 1), is_inlier
        )
        # Transforming a one-element array binds the positions to a lambda variable, so they are evaluated only once.
        next_state = transform(
            array(inlier_positions),
            lambda positions: build_state(
                positions[0], F.size(positions), state["pass_count"] + 1
            ),
        )[0]
        return when(state["is_open"], next_state).otherwise(state)

    # Each pass removes at least one value, so one iteration per value is enough; any extra iterations are no-ops.
    final_state = aggregate(
        "values", build_state(lit(0), F.size("values"), lit(0)), run_pass
    )
    first = col("trimmed.first")
    size = col("trimmed.size")
    return (
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("group_size"),
            sort_array(collect_list(value_col)).alias("values"),
        )
        .withColumn("trimmed", final_state)
        .select(
            *group_cols,
            "group_size",
            size.cast("bigint").alias("kept_count"),
            "trimmed.pass_count",
            *(
                array_quantile("values", first, size, fraction).alias(name)
                for name, fraction in BAND_QUANTILES.items()
            ),
        )
    )


def _trim_large_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str, min_size: int
) -> DataFrame:
    """Trim all large groups together, materializing one state row per group after each pass."""
    indexed_df = with_sorted_positions(df, group_cols, value_col)
    values_df = indexed_df.drop("group_size")
    first, last = col("first"), col("last")
    ranges_df = indexed_df.filter(col("position") == 0).select(
        *group_cols,
        "group_size",
        col("position").alias("first"),
        (col("group_size") - 1).alias("last"),
        lit(0).alias("pass_count"),
        (col("group_size") >= min_size).alias("is_open"),
    )

    def run_pass(state_df: DataFrame) -> DataFrame:
        trimmed_df = _run_trim_pass(
            values_df, state_df.filter("is_open"), group_cols, value_col, min_size
        )
        return state_df.filter(~col("is_open")).unionByName(trimmed_df)

    ranges_df = materialize(ranges_df, "kept-ranges")
    while not ranges_df.filter("is_open").isEmpty():
        ranges_df = materialize_iteration(ranges_df, run_pass, "kept-ranges")
    final_df = values_df.join(ranges_df, list(group_cols)).withColumn(
        "kept_count", last - first + 1
    )
    return quantiles_between(
        final_df,
        [*group_cols, "group_size", "kept_count", "pass_count"],
        value_col,
        first,
        last,
        BAND_QUANTILES,
    )


def _run_trim_pass(
    values_df: DataFrame,
    ranges_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    min_size: int,
) -> DataFrame:
    first = col("first")
    last = col("last")
    position = col("position")
    state_cols = [*group_cols, "group_size", "pass_count", "first", "last"]
    quartiles_df = quantiles_between(
        values_df.join(ranges_df, list(group_cols)),
        state_cols,
        value_col,
        first,
        last,
        QUARTILES,
    )
    is_inlier = position.between(first, last) & ~is_price_outlier(
        col(value_col), *iqr_fences(col("q1"), col("q3"))
    )
    has_shrunk = col("kept_count") < last - first + 1
    return (
        values_df.join(materialize(quartiles_df, "range-quartiles"), list(group_cols))
        .filter(is_inlier)
        .groupBy(*state_cols)
        .agg(
            F.min(position).alias("first_kept"),
            F.max(position).alias("last_kept"),
            count("*").alias("kept_count"),
        )
        .select(
            *group_cols,
            "group_size",
            col("first_kept").alias("first"),
            col("last_kept").alias("last"),
            (col("pass_count") + has_shrunk.cast("int")).alias("pass_count"),
            (has_shrunk & (col("kept_count") >= min_size)).alias("is_open"),
        )
    )
