"""Aggregate tax rows to one row per item. This must happen before any item values are summed.

The history has one row per item and tax, with the item's value repeated on each, so a plain sum overcounts.
The deduplication key depends on the analysis, so several keys are defined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.sources.files import get_total_bytes

# Counts an item once, even if it is reported again in a later month.
ITEM_KEY = ("destinacion", "num_item")
# Counts an item once per month in which it is reported.
MONTH_ITEM_KEY = ("periodo", *ITEM_KEY)
# These count an item once per customs office and once per importer name, respectively.
OFFICE_ITEM_KEY = (*ITEM_KEY, "adu")
IMPORTER_ITEM_KEY = (*ITEM_KEY, "nombre_importador")

# Target Parquet bytes per sort task. The rows take about twenty times as much space in memory.
SORTED_BYTES = 8 << 20


def aggregate_items(
    df: DataFrame,
    keys: Sequence[str],
    *fields: str,
    is_compact: bool = False,
    **measures: Column
) -> DataFrame:
    """Return one row per key with the item's ``fob_usd``, the given ``fields`` and the aggregates in ``measures``.

    If an item's rows have conflicting values, each field takes its maximum non-null value, so the result does not
    depend on row order. Measures may need every tax row and disable pre-aggregation, which slows down large inputs.

    Set ``is_compact`` if the history already has about one row per item. Pre-aggregating it would add a second
    shuffle, and the hash table would hold as many rows as the sort it is meant to avoid.
    """
    agg_exprs = item_agg_exprs(*fields, **measures)
    num_partitions = _estimate_sort_partitions(df, keys, agg_exprs, is_compact)
    if num_partitions and not measures:
        df = _spellings(df, keys, ("fob_unitario_usd", *fields))
    return _repartition_and_aggregate(df, keys, agg_exprs, num_partitions)


def item_agg_exprs(*fields: str, **measures: Column) -> list[Column]:
    """Return the aggregate expressions of ``aggregate_items``, for use on data that is already partitioned."""
    return [
        F.max("fob_unitario_usd").alias("fob_usd"),
        *(F.max(field).alias(field) for field in fields),
        *(measure.alias(name) for name, measure in measures.items()),
    ]


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by a key with few rows per group, such as an item key, keeping task size bounded as the history grows.

    Numeric columns are hash-aggregated before the shuffle. For the min or max of a string, Spark instead sorts all
    rows in a task, and a file split can hold millions. So when the input exceeds ``SORTED_BYTES`` per core, it is first
    repartitioned by key into partitions of about that size. Either way there is one shuffle.
    """
    return _repartition_and_aggregate(
        df, keys, agg_exprs, _estimate_sort_partitions(df, keys, agg_exprs)
    )


def _estimate_sort_partitions(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    is_compact: bool = False,
) -> int | None:
    """Return the partition count for a sort-based aggregation, or None if no repartition is needed."""
    agg_schema = df.groupBy(*keys).agg(*agg_exprs).schema[len(keys) :]
    if (
        is_compact
        or df.isStreaming
        or not any(isinstance(field.dataType, StringType) for field in agg_schema)
    ):
        return None
    num_partitions = (
        1 + get_total_bytes(df.sparkSession, df.inputFiles()) // SORTED_BYTES
    )
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _repartition_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    num_partitions: int | None,
) -> DataFrame:
    return (
        (df.repartition(num_partitions, *keys) if num_partitions else df)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _spellings(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Pre-aggregate to one row per item and combination of string values, taking the maximum of the other fields.

    Grouping by the string columns lets Spark hash-aggregate tax rows as it reads them. A task that writes to hundreds
    of shuffle partitions buffers all its output, so it would otherwise hold every tax row of its file split.
    """
    non_key_cols = [field for field in dict.fromkeys(fields) if field not in keys]
    string_cols = [
        field
        for field in non_key_cols
        if isinstance(df.schema[field].dataType, StringType)
    ]
    return df.groupBy(*keys, *string_cols).agg(
        *(
            F.max(field).alias(field)
            for field in non_key_cols
            if field not in string_cols
        )
    )
