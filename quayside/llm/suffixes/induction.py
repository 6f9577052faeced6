"""Suffix array and LCP array construction by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it sorts before the next suffix and L-type otherwise. An LMS (leftmost S-type) suffix is an
S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass induces the order of all
L-type suffixes, and a descending pass over those induces the order of all S-type suffixes. The LMS suffixes
themselves are sorted by ranking the LMS substrings and recursing on the reduced text.

Each pass pops (symbol, kind, time; position, LCP) tuples from a disk-backed priority queue and pushes the tuple of
the preceding suffix, where LCP is the length of the longest common prefix. Data is processed in blocks, and large
arrays, including the text, are memory-mapped, so memory usage does not depend on the length of the text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayside.llm.suffixes.external import ExternalPriorityQueue, allocate_zeros

TIME_BITS, PREFIX_BITS = 32, 16
LATEST = (1 << TIME_BITS) - 1
MAX_PREFIX = (1 << PREFIX_BITS) - 1
MAX_SYMBOLS = (1 << 31) - 1
# Maximum size of a block, as a multiple of the block size, after adding the suffixes induced within it.
MAX_GROWTH = 4


class MemoryLimits(NamedTuple):
    """The maximum number of in-memory items per array or queue, and the number of items processed per block."""

    memory_items: int = 1 << 20
    block_items: int = 1 << 15

    def blocks(self, count: int, first: int = 0) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block_items, count))
            for start in range(first, count, self.block_items)
        )


class SuffixArray(NamedTuple):
    """Suffix positions in lexicographic order, each with its LCP with the previous suffix."""

    positions: np.ndarray
    prefixes: np.ndarray


def build_suffix_array(
    text: np.ndarray,
    alphabet_size: int,
    max_lcp: int,
    limits: MemoryLimits = MemoryLimits(),
) -> SuffixArray:
    """Build the suffix array of ``text``, with LCP values capped at ``max_lcp``.

    All symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) > MAX_SYMBOLS or max_lcp >= MAX_PREFIX:
        raise ValueError(
            f"At most {MAX_SYMBOLS} symbols and prefixes below {MAX_PREFIX} are supported."
        )
    if len(text) == 1:
        return _allocate_suffixes(1, limits)
    lms_positions, lms_lookup = _find_lms_positions(text, limits)
    lms_order, reduced_text, num_distinct = _rank_lms_substrings(
        text, alphabet_size, lms_positions, lms_lookup, limits
    )
    if num_distinct < len(lms_positions):
        # LMS positions are at least two symbols apart, so the reduced text needs only half the LCP cap.
        lms_order = build_suffix_array(
            reduced_text, num_distinct, max_lcp // 2 + 1, limits
        )
    seeds = _allocate_suffixes(len(lms_positions), limits)
    seeds.positions[0] = len(text) - 1
    for block in limits.blocks(len(lms_positions), first=1):
        current = lms_order.positions[block]
        previous = lms_order.positions[block.start - 1 : block.stop - 1]
        seeds.positions[block] = lms_positions[current]
        known_lcp = (
            lms_positions[current + lms_order.prefixes[block]] - seeds.positions[block]
        )
        seeds.prefixes[block] = _common_prefix_lengths(
            text, seeds.positions[block], lms_positions[previous], known_lcp, max_lcp
        )
    del lms_positions, lms_lookup, lms_order, reduced_text
    return _induced_sort(text, alphabet_size, seeds, max_lcp, limits)


def _find_lms_positions(
    text: np.ndarray, limits: MemoryLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LMS positions in text order and a lookup array from ``position // 2`` to LMS index."""
    lms_positions, lms_lookup = (
        allocate_zeros(len(text) // 2 + 1, np.int32, limits.memory_items)
        for _ in range(2)
    )
    count = 0
    run_starts = np.zeros(1, np.int64)
    is_descent = np.zeros(1, bool)
    for block in limits.blocks(len(text), first=1):
        current = text[block]
        previous = text[block.start - 1 : block.stop - 1]
        offsets = np.flatnonzero(current != previous)
        run_starts = np.append(run_starts[-1], offsets + block.start)
        is_descent = np.append(is_descent[-1], (current < previous)[offsets])
        block_lms = run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
        if block.stop == len(text):
            block_lms = np.append(block_lms, len(text) - 1)
        lms_positions[count : count + len(block_lms)], lms_lookup[block_lms >> 1] = (
            block_lms,
            np.arange(count, count + len(block_lms)),
        )
        count += len(block_lms)
    return lms_positions[:count], lms_lookup


def _rank_lms_substrings(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    lms_lookup: np.ndarray,
    limits: MemoryLimits,
) -> tuple[SuffixArray, np.ndarray, int]:
    """Return the LMS indices sorted by LMS substring, the rank of each substring, and the number of distinct ranks."""
    partially_sorted = _induced_sort(
        text,
        alphabet_size,
        _allocate_suffixes(len(lms_positions), limits)._replace(
            positions=lms_positions
        ),
        0,
        limits,
    ).positions
    lms_order = _allocate_suffixes(len(lms_positions), limits)
    reduced_text = allocate_zeros(len(lms_positions), np.int32, limits.memory_items)
    count = last_rank = 0
    for block in limits.blocks(len(text)):
        lms_indices = lms_lookup.take(partially_sorted[block] >> 1)
        lms_indices = lms_indices[
            lms_positions.take(lms_indices) == partially_sorted[block]
        ]
        lms_order.positions[count : count + len(lms_indices)] = lms_indices
        count += len(lms_indices)
    for block in limits.blocks(count, first=1):
        lms_indices = lms_order.positions[block.start - 1 : block.stop]
        starts = lms_positions.take(lms_indices)
        lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
        lcps = _common_prefix_lengths(
            text,
            starts[1:],
            starts[:-1],
            0,
            lengths[1:] * (lengths[1:] == lengths[:-1]),
        )
        ranks = last_rank + np.cumsum(lcps < lengths[1:])
        reduced_text[lms_indices[1:]], last_rank = ranks, int(ranks[-1])
    return lms_order, reduced_text, last_rank + 1


def _induced_sort(
    text: np.ndarray,
    alphabet_size: int,
    seeds: SuffixArray,
    max_lcp: int,
    limits: MemoryLimits,
) -> SuffixArray:
    """Run the ascending and descending induction passes. If ``max_lcp`` is 0, the seeds may be in any order."""
    l_pass, s_pass = (
        InductionPass(text, alphabet_size, max_lcp, limits, descending)
        for descending in (False, True)
    )
    for block in limits.blocks(len(seeds.positions)):
        l_pass.seed(seeds.positions[block], seeds.prefixes[block], block.start)
    # The descending pass needs each suffix's LCP with the next greater one, so defer the last suffix of each block.
    pending = np.empty(0, np.int64)
    remaining = len(text)
    for positions, lcps, is_induced in l_pass:
        l_suffixes = np.append(pending, positions[is_induced])
        ready = l_suffixes[:-1]
        pending = l_suffixes[-1:]
        reversed_lcps = lcps[is_induced][::-1]
        remaining -= len(ready)
        s_pass.seed(ready[::-1], reversed_lcps[: len(ready)], remaining)
    s_pass.seed(pending, np.zeros(1, np.int64), 0)
    del l_pass

    result = _allocate_suffixes(len(text) + 1, limits)
    end = len(text)
    for positions, lcps, _ in s_pass:
        start = end - len(positions)
        result.positions[start:end], result.prefixes[start + 1 : end + 1] = (
            positions[::-1],
            lcps[::-1],
        )
        end = start
    # The predecessor of position 0 wraps around to the sentinel, which no other suffix induces.
    result.positions[0] = len(text) - 1
    return SuffixArray(result.positions[:-1], result.prefixes[:-1])


class InductionPass:
    """A single pass over the buckets. Iterating yields blocks of (positions, LCP values, is-induced flags).

    Each symbol has two buckets: first the induced suffixes, in the order of their source suffixes, then the seeds.
    """

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        max_lcp: int,
        limits: MemoryLimits,
        descending: bool,
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.cap = max_lcp
        self.limits = limits
        self.descends = descending
        self.queue = ExternalPriorityQueue(len(text), limits.memory_items)
        self.time, self.previous = 1, len(text) - 1
        # Logical times at which each symbol was last induced, and at which an LCP of at most each length was last seen.
        self.induced_at = allocate_zeros(
            alphabet_size if max_lcp else 0, np.uint32, limits.memory_items
        )
        self.passed_at = np.zeros(max_lcp + 1, np.int64)

    def seed(self, positions: np.ndarray, lcps: np.ndarray, start_time: int) -> None:
        keys = (self._buckets(positions) + 1) << TIME_BITS | np.arange(
            start_time, start_time + len(positions)
        )
        values = positions.astype(np.int64) << PREFIX_BITS | lcps
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
            values = values.take((keys & LATEST) - start_time)
        self.queue.push(keys, values)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while self.queue:
            keys, values = self.queue.pop(self.limits.block_items)
            while (block := self._close(keys, values)) is None:
                half = len(keys) // 2
                self.queue.put_back(keys[half:], values[half:])
                keys, values = keys[:half], values[:half]
            buckets, values, target_buckets = block
            positions = values >> PREFIX_BITS
            lcps = values.astype(np.uint16)
            self._advance(buckets, positions, lcps, target_buckets)
            yield positions, lcps, buckets & 1 == 0

    def _buckets(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.text.take(positions)
        return np.left_shift(
            self.alphabet - 1 - symbols if self.descends else symbols, 1, dtype=np.int64
        )

    def _close(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Merge into a popped block all suffixes that it transitively induces within its own key range.

        Return each suffix's bucket, its value and its predecessor's bucket, or None if the block grows too large.
        """
        buckets = keys >> TIME_BITS
        last_bucket = keys[-1] >> TIME_BITS
        total = 0
        sources, generations = np.arange(len(keys)), []
        while len(keys):
            target_buckets = self._buckets((values >> PREFIX_BITS) - 1)
            generations.append((keys, sources, buckets, values, target_buckets))
            in_block = np.flatnonzero(
                (target_buckets >= buckets) & (target_buckets < last_bucket)
            )
            sources = in_block + total
            total = total + len(keys)
            if total > MAX_GROWTH * self.limits.block_items:
                return None
            buckets = target_buckets[in_block]
            values = (values[in_block] - (1 << PREFIX_BITS)) | MAX_PREFIX
            keys = buckets << TIME_BITS | LATEST
        if len(generations) == 1:
            return generations[0][2:]
        keys, sources, *columns = map(np.concatenate, zip(*generations))
        order = _argsort_by_prefix_doubling(keys, sources)
        return tuple(column.take(order) for column in columns)

    def _advance(
        self,
        buckets: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        target_buckets: np.ndarray,
    ) -> None:
        """Enqueue the suffixes induced beyond a block returned by ``_close``, and fill in its ``lcps`` in place."""
        sources = np.flatnonzero(target_buckets >= buckets)
        keys = np.sort(target_buckets.take(sources) << TIME_BITS | sources)
        sources = keys & LATEST
        num_in_block = keys.searchsorted(buckets[-1] << TIME_BITS)
        values = (positions.take(sources) - 1) << PREFIX_BITS
        if self.cap:
            # A bucket's first seed has not been compared with the suffix before it, so compute that LCP directly.
            bucket_starts = np.append(
                0, np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
            )
            bucket_starts = bucket_starts[
                (buckets[bucket_starts] & 1 == 1) & (bucket_starts + self.time > 1)
            ]
            previous_positions = np.where(
                bucket_starts, positions[bucket_starts - 1], self.previous
            )
            lcps[bucket_starts] = _common_prefix_lengths(
                self.text, positions[bucket_starts], previous_positions, 0, self.cap
            )
            values |= self._induce_prefixes(
                lcps, keys >> (TIME_BITS + 1), sources, num_in_block
            )
        self.queue.push(keys[num_in_block:] + self.time, values[num_in_block:])
        self.time, self.previous = self.time + len(positions), positions[-1]

    def _induce_prefixes(
        self,
        lcps: np.ndarray,
        symbols: np.ndarray,
        sources: np.ndarray,
        num_in_block: int,
    ) -> np.ndarray:
        """Compute the LCP of adjacent suffixes in a bucket as one plus the minimum LCP between their sources.

        The first ``num_in_block`` suffixes fall within the current block, so their LCPs are iterated to a fixed point.
        """
        bucket_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        range_starts = np.roll(sources, 1) + 1
        range_starts[bucket_starts] = 0
        last_induced_at = self.induced_at[symbols[bucket_starts]]
        upper_bounds = np.full(len(sources), self.cap, np.uint16)
        upper_bounds[bucket_starts] = np.where(
            last_induced_at,
            (self.passed_at.searchsorted(last_induced_at, "right") + 1).clip(
                max=self.cap
            ),
            0,
        )

        def compute_lcps(count: int) -> np.ndarray:
            return np.minimum(
                _range_minima(lcps, range_starts[:count], sources[:count]) + 1,
                upper_bounds[:count],
            )

        unresolved = np.flatnonzero(lcps == MAX_PREFIX)
        lcps[unresolved] = self.cap
        while (
            num_in_block
            and ((updated_lcps := compute_lcps(num_in_block)) < lcps[unresolved]).any()
        ):
            lcps[unresolved] = updated_lcps
        self.induced_at[symbols[bucket_starts - 1]] = (
            self.time + sources[bucket_starts - 1]
        )
        suffix_minima = np.minimum.accumulate(lcps[::-1])[::-1]
        end_offsets = suffix_minima.searchsorted(
            np.arange(self.cap + 1, dtype=np.uint16), "right"
        )
        self.passed_at = np.where(
            end_offsets, self.time + end_offsets - 1, self.passed_at
        )
        return compute_lcps(len(sources))


def _argsort_by_prefix_doubling(keys: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Argsort by key, breaking ties along the chain of source keys and doubling the comparison depth each round."""
    while True:
        order = np.argsort(keys, kind="stable")
        is_new_key = np.diff(keys.take(order), prepend=-1) != 0
        if is_new_key.all():
            return order
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(is_new_key)
        keys = ranks << TIME_BITS | ranks.take(sources)
        sources = sources.take(sources)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    levels = (np.frexp((ends - starts + 1).astype(np.float32))[1] - 1).astype(np.int64)
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Compute the LCP of each suffix pair symbol by symbol, starting at ``known_lcp`` and stopping at ``max_lcp``."""
    max_lcp = np.broadcast_to(max_lcp, len(left))
    lengths = np.minimum(known_lcp, max_lcp).astype(np.int64)
    active = np.flatnonzero(lengths < max_lcp)
    while len(active):
        offsets = lengths[active]
        active = active[
            text.take(left[active] + offsets) == text.take(right[active] + offsets)
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lcp[active]]
    return lengths


def _allocate_suffixes(count: int, limits: MemoryLimits) -> SuffixArray:
    return SuffixArray(
        allocate_zeros(count, np.int32, limits.memory_items),
        allocate_zeros(count, np.uint16, limits.memory_items),
    )
