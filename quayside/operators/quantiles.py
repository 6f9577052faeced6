"""Exact quartiles and IQR outlier fences per group, for groups of any size.

Group sizes are counted first. Small groups are sorted in a single task; large groups use a distributed sort and row
numbering. Both paths use the same positions and interpolation formula, so their results are bit-identical.
Inputs are read several times and should be materialized; keys and values must not be null.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    sort_array,
    when,
    xxhash64,
)

from quayside.operators.sequence import with_ordered_positions
from quayside.sources.scratch import materialize

# Maximum number of values from one group that a single task may hold.
MAX_GROUP_ROWS_PER_TASK = 50_000

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Distance from the quartiles to the fences, in interquartile ranges.
IQR_MULTIPLIER = Decimal("1.5")
# Relative margin by which a price must lie outside a fence, so that rounding in a division creates no false outliers.
FENCE_TOLERANCE = 1e-6


def iqr_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    offset = (q3 - q1) * IQR_MULTIPLIER
    return q1 - offset, q3 + offset


def is_price_outlier(price: Column, lower_fence: Column, upper_fence: Column) -> Column:
    margin = price * FENCE_TOLERANCE
    return (lower_fence - price > margin) | (price - upper_fence > margin)


def is_amount_outlier(amount: Column, q1: Column, q3: Column) -> Column:
    """Return whether a monetary amount is strictly outside the IQR fences.

    Decimal arithmetic ensures that an amount exactly on a fence is never flagged. Amounts that overflow the decimal
    type have no fractional precision left to lose and are compared without casting.
    """
    decimal_amount, *decimal_quartiles = (
        value.try_cast("decimal(30, 6)") for value in (amount, q1, q3)
    )
    return ~coalesce(
        decimal_amount.between(*iqr_fences(*decimal_quartiles)),
        amount.between(*iqr_fences(q1, q3)),
    )


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate the value at a fractional position from the values at the adjacent integer positions."""
    return lower + (upper - lower) * (position - floor(position))


def array_quantile(
    array_col: str, start: Column, size: Column, fraction: float
) -> Column:
    """Return a quantile of the ``size`` sorted array elements beginning at index ``start``."""
    position = start + (size - 1) * fraction
    lower, upper = (
        get(array_col, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, position)


def exact_quartiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_group_rows: int = MAX_GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Return ``group_size`` and the linearly interpolated quartiles ``q1`` and ``q3`` for each group."""
    small_groups, large_groups = split_by_group_size(df, group_cols, max_group_rows)
    collected_df = small_groups.groupBy(*group_cols).agg(
        count("*").alias("group_size"),
        sort_array(collect_list(value_col)).alias("values"),
    )
    quartiles = collected_df.withColumns(
        {
            name: array_quantile("values", lit(0), col("group_size"), fraction)
            for name, fraction in QUARTILES.items()
        }
    ).drop("values")
    if large_groups is None:
        return quartiles
    ranked_df = with_sorted_positions(large_groups, group_cols, value_col)
    last_position = col("group_size") - 1
    return quartiles.unionByName(
        quantiles_between(
            ranked_df,
            [*group_cols, "group_size"],
            value_col,
            lit(0),
            last_position,
            QUARTILES,
        )
    )


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], max_group_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of groups up to ``max_group_rows`` in size and those of larger groups (or None)."""
    large_group_keys = (
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > max_group_rows)
        .drop("count")
    )
    if large_group_keys.isEmpty():
        return df, None
    large_group_keys = materialize(large_group_keys, "large-groups")
    return df.join(large_group_keys, list(group_cols), "left_anti"), df.join(
        large_group_keys, list(group_cols), "left_semi"
    )


def with_sorted_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each value with its sorted ``position`` within its group and the ``group_size``.

    A hash of the whole row breaks ties, so a skewed value is also spread across tasks if the rows include a unique ID.
    """
    values_df = df.select(*group_cols, value_col, xxhash64(*df.columns).alias("tie"))
    return with_ordered_positions(values_df, group_cols, [value_col, "tie"]).drop("tie")


def quantiles_between(
    ranked_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    start: Column,
    end: Column,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles over positions ``start`` to ``end`` inclusive, shuffling at most two rows per quantile."""
    position = col("position")
    target_positions = {
        name: start + (end - start) * fraction for name, fraction in fractions.items()
    }

    def value_at(target: Column) -> Column:
        return F.max(when(position == target, col(value_col)))

    is_near_target = array_contains(
        array(*(F.abs(position - target) < 1 for target in target_positions.values())),
        True,
    )
    quantile_exprs = (
        interpolate(
            value_at(floor(target)), value_at(ceil(target)), F.max(target)
        ).alias(name)
        for name, target in target_positions.items()
    )
    return ranked_df.filter(is_near_target).groupBy(*group_cols).agg(*quantile_exprs)
