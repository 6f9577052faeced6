"""Find duplicate substrings in a shard of segments with a suffix array. The shard is spilled to disk and kept there."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import chunks, concat_ranges
from quayside.llm.suffixes.external import (
    memory_map_array,
    open_spill_file,
    allocate_zeros,
)
from quayside.llm.suffixes.induction import MemoryLimits, build_suffix_array

END, SEPARATOR, FIRST_BYTE = 0, 1, 2


def shard_repeats(
    batches: Iterator[pa.RecordBatch], length: int, limits: MemoryLimits
) -> Iterator[pa.RecordBatch]:
    """Yield, per ``key``, the spans of ``content`` covered by ``length``-byte substrings that occur at least twice."""
    with open_spill_file() as symbol_file, open_spill_file() as index_file:
        for batch in batches:
            for chunk in chunks(batch["content"]):
                contents = batch["content"][chunk]
                segment_ends = np.cumsum(pc.binary_length(contents).to_numpy() + 1)
                symbols = np.frombuffer(
                    b" ".join([*contents.to_pylist(), b""]), np.uint8
                ) + np.uint16(FIRST_BYTE)
                symbols[segment_ends - 1] = SEPARATOR
                symbol_file.write(symbols)
                pickle.dump((batch["key"][chunk].to_pylist(), segment_ends), index_file)
        symbol_file.write(np.uint16(END))
        is_repeated = _mark_repeated_suffixes(
            memory_map_array(symbol_file, np.uint16), length, limits
        )[:-1]
        index_file.seek(0)
        while len(is_repeated):
            keys, segment_ends = pickle.load(index_file)
            yield _build_duplicate_spans(
                keys, segment_ends, is_repeated[: segment_ends[-1]], length
            )
            is_repeated = is_repeated[segment_ends[-1] :]


def _mark_repeated_suffixes(
    text: np.ndarray, length: int, limits: MemoryLimits
) -> np.ndarray:
    """Return a mask of the suffixes that share their first ``length`` symbols with another suffix.

    Matching suffixes are adjacent in the suffix array, so only neighbours need to be checked.
    """
    positions, lcps = build_suffix_array(text, FIRST_BYTE + 256, length, limits)
    is_repeated = allocate_zeros(len(text), bool, limits.memory_items)
    for block in limits.blocks(len(text)):
        ranks = block.start + np.flatnonzero(lcps[block] >= length)
        is_repeated[positions[ranks]] = is_repeated[positions[ranks - 1]] = True
    return is_repeated


def _build_duplicate_spans(
    keys: list[bytes], segment_ends: np.ndarray, is_repeated: np.ndarray, length: int
) -> pa.RecordBatch:
    # A substring that contains a separator crosses a segment boundary and does not count as a duplicate.
    is_repeated[
        concat_ranges(segment_ends - length, np.full(len(segment_ends), length))
    ] = False
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(segment_ends, run_starts, side="right")
    segment_starts = np.append(0, segment_ends)[segment_indices]
    span_keys = pa.array(keys, pa.binary()).take(segment_indices)
    return pa.record_batch(
        {
            "key": span_keys,
            "start": run_starts - segment_starts,
            "end": run_stops - 1 + length - segment_starts,
        }
    )
