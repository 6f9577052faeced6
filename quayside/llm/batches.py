"""Process Arrow batches in bounded chunks, so that task memory usage is independent of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField

Batches = Iterator[pa.RecordBatch]

# Sized so that a chunk's per-character arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
INPUT_ROWS, OUTPUT_ROWS = 256, 16_384


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of at most ``max_bytes``, not counting each slice's last text."""
    return chunks_by_size(pc.binary_length(texts).fill_null(0), max_bytes)


def chunks_by_size(row_bytes: pa.Array, max_bytes: int) -> Iterator[slice]:
    sizes = row_bytes.to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to the replacement character."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def map_texts(
    func: Callable[[list[str]], Sequence], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It takes a chunk of strings and returns one value for each."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        result_chunks = [
            pa.array(func(to_python_strings(texts[row_slice])), arrow_type)
            for row_slice in chunks(texts)
        ]
        return pa.chunked_array(result_chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, return_type)(text)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over rows. It receives each row's values as arguments, with integer arrays as NumPy arrays."""
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), INPUT_ROWS):
                columns = map(_to_python_values, batch.slice(start, INPUT_ROWS).columns)
                for output_rows in batched(
                    chain.from_iterable(map(func, *columns)), OUTPUT_ROWS
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(output_rows, row_type)
                    )

    return df.mapInArrow(process_batches, schema)


def flat_map_groups(
    headers: DataFrame,
    members: DataFrame,
    key: str,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over ``members`` grouped by ``key``. Every key must have a matching row in ``headers``.

    ``func`` receives the header row's values and an iterator of member batches, sorted by ``order`` and without the
    key column. Members are streamed from Spark's external sort, so a group never has to fit in memory.
    """
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))
    member_cols = members.drop(key).columns

    def split_by_group(batches: Batches) -> Iterator[tuple]:
        group_id, header = 0, None
        for batch in batches:
            header_indices = np.flatnonzero(
                batch["is_head"].to_numpy(zero_copy_only=False)
            ).tolist()
            for header_index, end in pairwise([-1, *header_indices, len(batch)]):
                if header_index >= 0:
                    group_id = group_id + 1
                    header = batch["head"].slice(header_index, 1)
                if end > header_index + 1:
                    yield group_id, header, batch.select(member_cols)[
                        header_index + 1 : end
                    ]

    def process_groups(batches: Batches) -> Iterator[tuple]:
        for _, group in groupby(split_by_group(batches), itemgetter(0)):
            _, header, first_batch = next(group)
            header_values = (
                _to_python_values(column)[0] for column in header.flatten()
            )
            yield from func(
                *header_values, chain([first_batch], map(itemgetter(2), group))
            )

    def process_batches(batches: Batches) -> Batches:
        for output_rows in batched(process_groups(batches), OUTPUT_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    combined_df = headers.select(
        key, struct(*headers.columns).alias("head")
    ).unionByName(members, allowMissingColumns=True)
    combined_df = combined_df.repartition(key).sortWithinPartitions(
        key, isnull("head"), *order
    )
    header_exprs = {
        "is_head": isnotnull("head"),
        "head": coalesce("head", struct(*map(_placeholder_value, headers.schema))),
    }
    return combined_df.withColumns(header_exprs).mapInArrow(process_batches, schema)


def _placeholder_value(field: StructField) -> Column:
    """Return a typed null, or an empty array for array fields.

    Consecutive null arrays take quadratic time to serialize to Arrow.
    """
    value = array() if isinstance(field.dataType, ArrayType) else lit(None)
    return value.cast(field.dataType).alias(field.name)


def _to_python_values(column: pa.Array) -> Sequence:
    is_integer_list = pa.types.is_list(column.type) and pa.types.is_integer(
        column.type.value_type
    )
    return (
        column.to_numpy(zero_copy_only=False) if is_integer_list else column.to_pylist()
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split a flat array of values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )
