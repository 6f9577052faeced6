"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are therefore partitioned by
shingle count, and for each partition documents are sketched in windows of that size. The containment threshold then
gives a lower bound on the probability of a MinHash collision between a window and an item, and each partition uses
enough permutations to make false negatives negligible. Every candidate is verified against the actual words.

Items are broadcast in blocks of bounded size, with one pass over the documents per block. If all items fit in a single
block, no documents are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    explode,
    sha2,
    size,
    sort_array,
    struct,
)

from quayside.llm.batches import map_texts, concat_ranges
from quayside.llm.columns import string_or_empty
from quayside.llm.hashing import TokenizedTexts, mix64, window_hashes
from quayside.llm.storage import stored
from quayside.operators.joins import join_aggregate

MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"
FILTER_SLOTS_PER_VALUE = 16


class ContaminationConfig(NamedTuple):
    """A document is contaminated if it contains at least a ``threshold`` fraction of an item's distinct shingles.

    ``miss_rate`` bounds the false negative rate per pair. An item block is flushed once it reaches ``block_chars``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_chars: int = 4_000_000


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, an array of (``item_id``, ``containment``) sorted by item id.

    ``items`` has an integer ``item_id`` and a ``text`` column. Words are case-insensitive alphanumeric runs, or single
    Chinese and Japanese characters. A document or item whose text is null or shorter than one shingle never
    matches. Items are deduplicated, and every row of ``docs`` is searched independently, even if it has a duplicate
    id.
    """
    return _with_matches(docs.select("doc_id", "text"), items, search).select(
        "row.doc_id", "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no matches."""
    return (
        _with_matches(docs, items, search).filter(size("matches") == 0).select("row.*")
    )


def _with_matches(
    docs: DataFrame, items: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return each ``row`` and its ``matches``. The first block is searched map-side; later blocks' hits are joined."""
    if not (0 < search.threshold <= 1 and 0 < search.miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    indexes = (
        ItemIndex(block, search)
        for block in _iter_item_blocks(items, search.block_chars)
    )
    match_cols = (
        map_texts(
            partial(ItemIndex.matches, index), string_or_empty("text"), MATCHES_SCHEMA
        )
        for index in indexes
    )
    empty_matches = array().cast(MATCHES_SCHEMA)
    digest = sha2(string_or_empty("text"), 256).alias("digest")
    matches_df = docs.select(
        struct("*").alias("row"),
        digest,
        next(match_cols, empty_matches).alias("matches"),
    )
    if hit_dfs := [
        stored(docs.select(digest, explode(match_col).alias("hit")), "hits")
        for match_col in match_cols
    ]:
        hits_df = (
            reduce(DataFrame.union, hit_dfs)
            .groupBy("digest")
            .agg(collect_set("hit").alias("hits"))
        )
        matches_df = join_aggregate(matches_df, hits_df, ["digest"], "left")
        matches_df = matches_df.withColumn(
            "matches", concat("matches", coalesce("hits", empty_matches))
        )
    return matches_df.select(
        "row", sort_array(array_distinct("matches")).alias("matches")
    )


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    block, num_chars = [], 0
    for item_id, text in (
        items.select("item_id", string_or_empty("text")).distinct().toLocalIterator()
    ):
        block.append((item_id, text))
        num_chars += len(text) + 1
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


class SizePartition:
    """A sorted lookup table of MinHash values for items with at most ``window`` shingles each."""

    def __init__(
        self, window: int, shingles: dict[int, np.ndarray], search: ContaminationConfig
    ):
        # An item's minimum-hash shingle is in a contaminated document with probability >= threshold. It is then also
        # the minimum of its window, unless another shingle in that window has a lower hash.
        min_size = min(map(len, shingles.values()))
        collision_prob = search.threshold * min_size / (min_size + window)
        num_perm = math.ceil(math.log(search.miss_rate) / math.log1p(-collision_prob))
        self.window = window
        self.multipliers = mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        sketches = [
            (hashes.astype(np.uint32)[:, None] * self.multipliers).min(axis=0)
            for hashes in shingles.values()
        ]
        values = np.concatenate(sketches)
        order = np.argsort(values)
        self.values = values[order]
        self.items = np.repeat(list(shingles), num_perm)[order]
        self.may_hold = np.zeros(
            1 << (FILTER_SLOTS_PER_VALUE * len(values) - 1).bit_length(), bool
        )
        self.may_hold[values & (len(self.may_hold) - 1)] = True

    def collisions(
        self, shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and item index of each MinHash collision between a window and an item.

        Text ``i`` has ``sizes[i]`` shingles starting at ``starts[i]``. Its last window is padded with its last shingle
        rather than crossing into the next text, so an adjacent text with the same item cannot mask its collisions.
        """
        window_counts = -(-sizes // self.window)
        text_indices = np.repeat(np.arange(len(sizes)), window_counts)
        window_starts = starts[text_indices] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        positions = np.minimum(
            window_starts + np.arange(self.window)[:, None],
            (starts + sizes - 1)[text_indices],
        )
        window_shingles = shingles.astype(np.uint32).take(positions)
        sketches = np.concatenate(
            [
                (window_shingles * multiplier).min(axis=0)
                for multiplier in self.multipliers
            ]
        )
        candidates = np.flatnonzero(
            self.may_hold.take(sketches & (len(self.may_hold) - 1))
        )
        lo, hi = (
            np.searchsorted(self.values, sketches[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(text_indices[candidates % len(text_indices)], hi - lo),
            self.items[concat_ranges(lo, hi - lo)],
        )


class ItemIndex:
    """An index over one block of items, partitioned by distinct shingle count rounded up to a power of two."""

    def __init__(self, block: list[tuple[int, str]], search: ContaminationConfig):
        self.block, self.search = block, search
        self.shingles = [
            np.unique(
                window_hashes(TokenizedTexts([text]).hashes, search.shingle_words)
            )
            for _, text in block
        ]
        by_size = defaultdict(dict)
        for item_idx, item_shingles in enumerate(self.shingles):
            if len(item_shingles):
                by_size[1 << (len(item_shingles) - 1).bit_length()][
                    item_idx
                ] = item_shingles
        self.partitions = [
            SizePartition(window, members, search)
            for window, members in by_size.items()
        ]

    def matches(self, texts: list[str]) -> list[list[tuple[int, float]]]:
        tokens = TokenizedTexts(texts)
        width = self.search.shingle_words
        shingles = window_hashes(tokens.hashes, width)
        results = [[] for _ in texts]
        for text_idx, item_indices in self._candidates(tokens, shingles).items():
            span = tokens.of_text(text_idx)
            distinct, positions = np.unique(
                shingles[span.start : span.stop - width + 1], return_index=True
            )
            for item_idx in item_indices:
                indices = np.searchsorted(distinct, self.shingles[item_idx]).clip(
                    max=len(distinct) - 1
                )
                match_positions = (
                    span.start
                    + positions[indices[distinct[indices] == self.shingles[item_idx]]]
                )
                if len(match_positions) / len(indices) >= self.search.threshold:
                    results[text_idx] += self._verified(
                        item_idx,
                        {tokens.spelling(pos, width) for pos in match_positions},
                    )
        return results

    def _candidates(
        self, tokens: TokenizedTexts, shingles: np.ndarray
    ) -> dict[int, set[int]]:
        """Return the candidate items to verify for each text, ignoring shingles that cross text boundaries."""
        candidates = defaultdict(set)
        sizes = (np.diff(tokens.first) - self.search.shingle_words + 1).clip(0)
        for partition in self.partitions if sizes.any() else ():
            text_indices, item_indices = partition.collisions(
                shingles, tokens.first[:-1], sizes
            )
            for text_idx, item_idx in zip(text_indices.tolist(), item_indices.tolist()):
                candidates[text_idx].add(item_idx)
        return candidates

    def _verified(
        self, item_idx: int, doc_shingles: set[bytes]
    ) -> list[tuple[int, float]]:
        (item_id, text), width = self.block[item_idx], self.search.shingle_words
        tokens = TokenizedTexts([text])
        item_shingles = {
            tokens.spelling(pos, width) for pos in range(len(tokens.hashes) - width + 1)
        }
        containment = len(item_shingles & doc_shingles) / len(item_shingles)
        return [(item_id, containment)] if containment >= self.search.threshold else []
