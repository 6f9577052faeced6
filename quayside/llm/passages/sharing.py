"""Find the seeds that occur more than once.

A corpus has about as many seeds as words, and most are unique. Shuffling one row per seed would be too expensive, so
seeds are packed into arrays and hash-partitioned, and only repeated seeds are expanded into rows. All occurrences of a
rare seed end up in the same task, which pairs them without another shuffle.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from quayside.llm.batches import (
    Batches,
    chunks,
    chunks_by_size,
    build_list_array,
    concat_ranges,
)
from quayside.llm.storage import MultiPassRunner

# Returns a mask selecting the seeds that belong to the current pass.
SeedFilter = Callable[[np.ndarray], np.ndarray]
SeedExtractor = Callable[[pa.RecordBatch, SeedFilter], pa.RecordBatch]
# Returns the number of earlier occurrences requested as sources for each seed occurrence.
SourceRequestFn = Callable[[pa.RecordBatch], np.ndarray | int]

# Approximate ratio of the shuffle size of a text's seeds to the size of the text.
SEED_GROWTH = 3
# Each pass runs one task per ``BUCKET_BYTES`` of text. Seeds are packed and counted in batches of ``PACK_SEEDS``.
BUCKET_BYTES, PACK_SEEDS = 1 << 23, 1 << 18


def find_shared_seeds(
    texts_df: DataFrame,
    list_seeds: SeedExtractor,
    seed_schema: str,
    request_fn: SourceRequestFn,
    max_rare_count: int,
    runner: MultiPassRunner,
) -> DataFrame:
    """Materialize the occurrences of each repeated ``seed``, setting ``is_common`` above ``max_rare_count``.

    ``list_seeds`` takes a batch of ``texts_df`` and extracts the selected seeds from its ``text`` column as rows of
    ``seed_schema``. Occurrences of rare seeds are linked to their sources by ``with_sources``.
    """
    buckets = max(
        math.ceil(runner.text_bytes / BUCKET_BYTES),
        runner.spark.sparkContext.defaultParallelism,
    )
    packed_schema = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in DataType.fromDDL(seed_schema)
    )

    def link_sources(packed_batches: Batches) -> Batches:
        for batch in filter(len, filter_repeated_seeds(packed_batches, max_rare_count)):
            yield from (
                [_with_empty_sources(batch)]
                if batch["is_common"][0].as_py()
                else with_sources(batch, request_fn)
            )

    def build_pass(turn: int, count: int) -> DataFrame:
        pack_fn = partial(
            _pack_seed_buckets,
            list_seeds=list_seeds,
            turn=turn,
            count=count,
            buckets=buckets,
        )
        packed_df = (
            texts_df.mapInArrow(pack_fn, f"bucket int, {packed_schema}")
            .repartitionById(buckets, "bucket")
            .drop("bucket")
        )
        return packed_df.mapInArrow(
            link_sources,
            f"{seed_schema}, is_common boolean, sources array<long>, places array<long>",
        )

    return runner.stored_by_number(
        build_pass, SEED_GROWTH * runner.text_bytes, "seed-places"
    )


def filter_repeated_seeds(packed_batches: Batches, max_rare_count: int) -> Batches:
    """Yield the occurrences of repeated seeds with an ``is_common`` flag.

    Common seeds are streamed rather than buffered, so task memory does not grow with their occurrence count.
    """
    unpacked = (
        pa.record_batch(
            [column.flatten() for column in packed.columns], packed.schema.names
        )
        for packed in packed_batches
    )
    buffered, common_seeds = [], np.empty(0, np.int64)
    for batch in _coalesce_batches(unpacked):
        rows = pa.concat_batches([*buffered, batch])
        sorted_seeds = np.sort(rows["seed"])
        common_seeds = np.union1d(
            common_seeds, _find_frequent_values(sorted_seeds, max(max_rare_count, 1))
        )
        is_common = pc.is_in(rows["seed"], pa.array(common_seeds))
        buffered = [rows.filter(pc.invert(is_common))]
        yield _with_common_flag(rows.filter(is_common), True)
    for rows in buffered:
        yield _with_common_flag(
            rows.filter(
                pc.is_in(rows["seed"], pa.array(_find_frequent_values(sorted_seeds, 1)))
            ),
            False,
        )


def with_sources(batch: pa.RecordBatch, request_fn: SourceRequestFn) -> Batches:
    """Yield the occurrences whose seed also appears in earlier texts.

    ``sources`` and ``places`` hold the keys and positions of the earlier occurrences, oldest first.
    """
    batch = batch.sort_by(
        [(name, "ascending") for name in ("seed", "doc_id", "key", "place")]
    )
    seed_starts = _run_starts(batch["seed"].to_numpy())
    source_counts = np.clip(
        _run_starts(batch["key"].to_numpy()) - seed_starts, 0, request_fn(batch)
    )
    matched_indices = np.flatnonzero(source_counts)
    for chunk in chunks_by_size(pa.array(source_counts[matched_indices]), PACK_SEEDS):
        row_indices = matched_indices[chunk]
        source_indices = concat_ranges(
            seed_starts[row_indices], source_counts[row_indices]
        )
        sources, positions = (
            build_list_array(
                batch[name].take(source_indices), source_counts[row_indices]
            )
            for name in ("key", "place")
        )
        yield batch.take(row_indices).append_column("sources", sources).append_column(
            "places", positions
        )


def _with_empty_sources(batch: pa.RecordBatch) -> pa.RecordBatch:
    empty_lists = build_list_array(
        np.empty(0, np.int64), np.zeros(len(batch), np.int64)
    )
    return batch.append_column("sources", empty_lists).append_column(
        "places", empty_lists
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        np.arange(len(values)) * (values != np.roll(values, 1))
    )


def _pack_seed_buckets(
    batches: Batches, list_seeds: SeedExtractor, turn: int, count: int, buckets: int
) -> Batches:
    text_chunks = (batch[rows] for batch in batches for rows in chunks(batch["text"]))
    for seed_batch in _coalesce_batches(
        list_seeds(chunk, lambda seeds: seeds % count == turn) for chunk in text_chunks
    ):
        bucket_ids = (seed_batch["seed"].to_numpy() // count % buckets).astype(
            np.min_scalar_type(buckets)
        )
        bucket_sizes, seed_batch = np.bincount(bucket_ids), seed_batch.take(
            np.argsort(bucket_ids, stable=True)
        )
        nonempty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
        arrays = (
            build_list_array(column, bucket_sizes[nonempty_buckets])
            for column in seed_batch.columns
        )
        yield pa.record_batch(
            [nonempty_buckets, *arrays], ["bucket", *seed_batch.schema.names]
        )


def _coalesce_batches(batches: Batches) -> Batches:
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= PACK_SEEDS:
            yield pa.concat_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffered)


def _find_frequent_values(sorted_values: np.ndarray, threshold: int) -> np.ndarray:
    return sorted_values[threshold:][
        sorted_values[threshold:] == sorted_values[:-threshold]
    ]


def _with_common_flag(batch: pa.RecordBatch, is_common: bool) -> pa.RecordBatch:
    return batch.append_column("is_common", pa.repeat(is_common, len(batch)))
