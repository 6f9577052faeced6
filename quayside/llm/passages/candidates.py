"""Candidate generation: find every earlier document that may share a passage with the remaining part of a text.

The seeds are all word n-grams of the length that a passage is guaranteed to match exactly, and each is joined to all
earlier documents containing it. An alignment starts and ends with such a seed, and an edit invalidates only the seeds
it overlaps (Ukkonen, 1992). A pair is therefore only aligned if its seeds are dense over a passage-length region.

Joining on common seeds would pair all documents that share a boilerplate phrase. Instead, they are assumed to match
any source found through a rare seed, and are only joined where they are dense enough to form a passage on their own.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_if,
    least,
    lit,
    pmod,
    size,
    struct,
)

from quayside.llm.batches import (
    Batches,
    flat_map_groups,
    flat_map_rows,
    concat_ranges,
    to_python_strings,
)
from quayside.llm.hashing import TokenizedTexts, mix64, window_hashes
from quayside.llm.passages.alignment import fast_isin
from quayside.llm.passages.sharing import SeedFilter, find_shared_seeds
from quayside.llm.storage import MultiPassRunner, stored, sum_column
from quayside.operators.joins import salted_join

EPSILON = 1e-9
# Maximum (source, word) pairs per batch. Limits how many sources a text is compared with at once.
MAX_CELLS = 1 << 20
# Sources are partitioned into blocks so that each seed has at most about this many postings per block.
BLOCK_HOLDERS = 256
# Estimated shuffle size in bytes of a match row, and of each additional match in that row.
MATCH_BYTES, HOLDER_BYTES = 40, 16
# Rare-seed matches are bounded by the text length, so they share a single block that sorts first.
RARE_BLOCK = -1


class SeedConfig(NamedTuple):
    """Seed parameters derived from passage length and identity. Seeds in over ``rare_holders`` texts are common."""

    min_words: int
    min_identity: float
    flank_chars: int
    rare_holders: int

    @property
    def width(self) -> int:
        """Seed length in words: every passage contains an exact match this long, however its edits are distributed."""
        edit_rate = 1 - self.min_identity
        max_edits = int(self.min_words * edit_rate + EPSILON)
        worst_cases = [(self.min_words, max_edits)]
        if edit_rate:
            worst_cases.append(
                (math.ceil((max_edits + 1) / edit_rate - EPSILON), max_edits + 1)
            )
        return max(
            1, min(num_words // (num_edits + 1) for num_words, num_edits in worst_cases)
        )

    def seeds(self, hashes: np.ndarray) -> np.ndarray:
        return window_hashes(hashes, self.width).view(np.int64)

    def is_dense(
        self, positions: np.ndarray, min_words: int, groups: np.ndarray | int = 0
    ) -> np.ndarray:
        """Flag the seeds in regions dense enough for a passage. Input must be sorted by group, then position."""
        width = self.width
        seed_loss_rate = width * (1 - self.min_identity)
        group_stride = len(positions) + positions.max(initial=0) + 2 * width
        surplus = (
            np.arange(len(positions))
            - (1 - seed_loss_rate) * positions
            - groups * group_stride
        )
        suffix_max = np.maximum.accumulate(surplus[::-1])
        last_idx = (
            len(positions)
            - 1
            - suffix_max.searchsorted(surplus - width * seed_loss_rate - 1e-3)
        )
        region_ends = np.where(
            positions[last_idx] - positions + width >= min_words, last_idx, -1
        )
        return np.maximum.accumulate(region_ends) >= np.arange(len(positions))


def find_candidate_regions(
    texts: DataFrame, seeding: SeedConfig, runner: MultiPassRunner
) -> DataFrame:
    """Return the regions (``source``, ``low``, ``high``) of earlier texts to align with each ``key``.

    ``texts`` has columns ``key``, ``doc_id``, ``text`` and the ``starts`` and ``ends`` of spans already removed.
    """
    text_columns = ("key", "text", "starts", "ends")
    seed_schema = "doc_id long, key long, seed long, place long, asks boolean"

    def get_source_limits(occurrences: pa.RecordBatch) -> np.ndarray:
        return occurrences["asks"].to_numpy(zero_copy_only=False) * seeding.rare_holders

    extract_seeds = partial(_extract_seeds, seeding=seeding)
    shared_seeds = find_shared_seeds(
        texts,
        extract_seeds,
        seed_schema,
        get_source_limits,
        seeding.rare_holders,
        runner,
    )
    common_seeds = (
        shared_seeds.filter("is_common")
        .groupBy("key")
        .agg(collect_list("seed").alias("common"))
    )
    common_seeds = stored(common_seeds, "common-seeds")
    rare_matches = shared_seeds.filter("NOT is_common").select(
        "key", lit(RARE_BLOCK).alias("block"), "seed", "sources", "places"
    )

    texts_with_common = texts.join(common_seeds, "key").select(
        "doc_id", *text_columns, "common"
    )
    dense_seeds = stored(
        flat_map_rows(
            texts_with_common,
            partial(_find_dense_common_seeds, seeding=seeding),
            seed_schema,
        ),
        "dense-seeds",
    )
    seed_counts = stored(
        dense_seeds.groupBy("seed").agg(
            count_if("asks").alias("askers"), F.count("*").alias("all")
        ),
        "counts",
    )
    num_blocks = math.ceil(
        (seed_counts.agg(F.max("all")).first()[0] or 1) / BLOCK_HOLDERS
    )
    queries = dense_seeds.filter("asks").select("seed", "doc_id", "key")
    postings = stored(_build_posting_lists(dense_seeds, num_blocks), "holders")

    def build_regions(pass_filter: Column) -> DataFrame:
        common_matches = _filter_earlier_postings(
            salted_join(queries.filter(pass_filter), postings, "seed", "key")
        )
        matches = rare_matches.filter(pass_filter).unionByName(common_matches)
        query_texts = (
            texts.filter(pass_filter)
            .join(common_seeds, "key", "left")
            .select(*text_columns, "common")
        )
        region_schema = "key long, source long, low int, high int"
        return flat_map_groups(
            query_texts,
            matches,
            "key",
            partial(_iter_candidate_regions, seeding=seeding),
            region_schema,
            order=["block"],
        )

    bytes_per_query = MATCH_BYTES * least(
        "all", lit(num_blocks)
    ) + HOLDER_BYTES // 2 * col("all")
    rare_bytes = sum_column(
        rare_matches, MATCH_BYTES + HOLDER_BYTES * (size("sources") - 1)
    )
    return runner.stored(
        build_regions,
        "key",
        rare_bytes + sum_column(seed_counts, col("askers") * bytes_per_query),
        "candidates",
    )


def find_maximal_matches(
    words: np.ndarray, source: np.ndarray, seeding: SeedConfig
) -> list[tuple[int, int, int]]:
    """Return all maximal exact matches of at least seed length between two texts, sorted for chaining.

    Each match is (start, source start, length), measured in words.
    """
    text_seeds = seeding.seeds(words)
    source_seeds = seeding.seeds(source)
    width = seeding.width
    positions = np.flatnonzero(fast_isin(text_seeds, source_seeds))
    source_positions = np.flatnonzero(fast_isin(source_seeds, text_seeds[positions]))
    seed_ranks = _rank_values(
        np.append(text_seeds[positions], source_seeds[source_positions])
    )

    def find_boundaries(offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return diagonals and positions, sorted in that order, of seed matches whose words at ``offset`` differ."""
        adjacent = positions + offset
        source_adjacent = source_positions + offset
        neighbours = 2 + _rank_values(
            np.append(
                words.take(adjacent, mode="clip"),
                source.take(source_adjacent, mode="clip"),
            )
        )
        # Give each text its own out-of-bounds sentinel, distinct from every word.
        neighbours[: len(positions)][(adjacent < 0) | (adjacent == len(words))] = 0
        neighbours[len(positions) :][
            (source_adjacent < 0) | (source_adjacent == len(source))
        ] = 1
        left, right = _pair_different_kinds(seed_ranks, neighbours, len(positions))
        return np.divmod(
            np.sort(
                (source_positions[right] - positions[left]) * len(words)
                + positions[left]
            ),
            len(words),
        )

    (diagonals, starts), (_, last_starts) = find_boundaries(-1), find_boundaries(width)
    order = np.argsort(starts * len(source) - (starts + diagonals))
    return list(
        zip(
            *(
                column[order].tolist()
                for column in (starts, starts + diagonals, last_starts + width - starts)
            )
        )
    )


def _rank_values(values: np.ndarray) -> np.ndarray:
    return np.sort(values).searchsorted(values)


def _pair_different_kinds(
    groups: np.ndarray, kinds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join the first ``count`` items to the rest on equal group and different kind, returning each side's indices.

    After sorting, an item's matches are the ranges on either side of its own kind, which avoids an all-pairs
    comparison on repetitive text.
    """
    num_kinds = kinds.max(initial=0) + 1
    keys = groups * num_kinds + kinds
    group_starts = groups[:count] * num_kinds
    order = np.argsort(keys[count:])
    bounds = np.concatenate(
        [group_starts, keys[:count] + 1, keys[:count], group_starts + num_kinds]
    )
    lows, highs = keys[count:][order].searchsorted(bounds).reshape(2, -1)
    return (
        np.repeat(np.tile(np.arange(count), 2), highs - lows),
        order[concat_ranges(lows, highs - lows)],
    )


def _build_posting_lists(occurrences: DataFrame, num_blocks: int) -> DataFrame:
    """Build one posting list per seed and block, so the join does not produce a row per source document."""
    posting = struct(_doc_order_key("doc_id", "key").alias("age"), "place")
    block = pmod("key", lit(num_blocks)).alias("block")
    posting_lists = occurrences.groupBy("seed", block).agg(
        collect_list(posting).alias("holders")
    )
    return posting_lists.withColumn("oldest", array_min("holders.age"))


def _filter_earlier_postings(pairs: DataFrame) -> DataFrame:
    order_key = _doc_order_key("doc_id", "key")
    earlier_postings = F.filter("holders", lambda posting: posting["age"] < order_key)
    filtered = pairs.filter(col("oldest") < order_key).withColumn(
        "holders", earlier_postings
    )
    return filtered.selectExpr(
        "key", "block", "seed", "holders.age.key AS sources", "holders.place AS places"
    )


def _doc_order_key(doc_id: str, key: str) -> Column:
    return struct(
        col(doc_id).isNull().alias("is_last"),
        col(doc_id).alias("id"),
        col(key).alias("key"),
    )


class SeededText:
    """The ordered ``seeds`` of a text. ``is_open`` flags those with at least one word that has not been removed."""

    def __init__(
        self,
        text: str,
        starts: np.ndarray | None,
        ends: np.ndarray | None,
        seeding: SeedConfig,
    ):
        tokens = TokenizedTexts([text])
        width = seeding.width
        self.seeds = seeding.seeds(tokens.hashes)
        self.starts = tokens.offsets(0)[0]
        is_retained = np.ones(len(self.starts), bool)
        for start, end in (
            ()
            if starts is None
            else zip(*map(self.starts.searchsorted, (starts, ends)))
        ):
            is_retained[start:end] = False
        retained_counts = np.append(0, np.cumsum(is_retained))
        self.is_open = retained_counts[width:] > retained_counts[:-width]

    def distinct(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct seeds at ``positions`` and their packed spans.

        A span holds the seed's first start offset in the high 32 bits and the distance to its last in the low 32 bits.
        """
        seeds, first_idx = np.unique(self.seeds[positions], return_index=True)
        last_idx = np.unique(self.seeds[positions[::-1]], return_index=True)[1]
        low = self.starts[positions[first_idx]]
        high = self.starts[positions[::-1][last_idx]]
        return seeds, low << 32 | high - low


def _extract_seeds(
    texts: pa.RecordBatch, wanted: SeedFilter, seeding: SeedConfig
) -> pa.RecordBatch:
    """Extract the ``distinct`` seeds of each text in a batch. ``asks`` is false if all of a text's words are removed."""
    tokens = TokenizedTexts(to_python_strings(texts["text"]))
    seeds = seeding.seeds(tokens.hashes)
    token_rows = np.repeat(np.arange(len(texts)), np.diff(tokens.first))
    positions = np.flatnonzero(
        wanted(seeds) & (token_rows[: len(seeds)] == token_rows[seeding.width - 1 :])
    )
    positions = positions[np.argsort(seeds[positions], stable=True)]
    seeds, seed_rows, is_first = (
        seeds[positions],
        token_rows[positions],
        np.ones(len(positions), bool),
    )
    is_first[1:] = (seeds[1:] != seeds[:-1]) | (seed_rows[1:] != seed_rows[:-1])
    starts = tokens.starts[positions] - tokens.text_starts[seed_rows]
    low, high, seed_rows = (
        starts[is_first],
        starts[np.roll(is_first, -1)],
        seed_rows[is_first],
    )

    def count_preceding(boundaries: pa.ListArray) -> np.ndarray:
        text_offsets = np.repeat(
            tokens.text_starts[:-1], boundaries.value_lengths().fill_null(0)
        )
        next_tokens = tokens.starts.searchsorted(
            text_offsets + boundaries.flatten().to_numpy()
        )
        return np.cumsum(np.bincount(next_tokens, minlength=len(token_rows) + 1))[:-1]

    is_query = (
        np.bincount(
            token_rows[
                count_preceding(texts["starts"]) == count_preceding(texts["ends"])
            ],
            minlength=len(texts),
        )
        > 0
    )
    id_columns = {name: texts[name].take(seed_rows) for name in ("doc_id", "key")}
    return pa.record_batch(
        {
            **id_columns,
            "seed": seeds[is_first],
            "place": low << 32 | high - low,
            "asks": is_query[seed_rows],
        }
    )


def _find_dense_common_seeds(
    doc_id: int | None, key: int, *values, seeding: SeedConfig
) -> Iterator[tuple]:
    """Yield the common seeds that lie in dense regions of a text.

    Sources use a lower length threshold, since they can be shorter than the passage by the allowed insertions.
    """
    *text_fields, common_seeds = values
    doc = SeededText(*text_fields, seeding)
    positions = np.flatnonzero(fast_isin(doc.seeds, common_seeds))
    dense_positions = positions[
        seeding.is_dense(positions, int(seeding.min_words * seeding.min_identity))
    ]
    if not len(dense_positions):
        return
    query_positions = positions[
        seeding.is_dense(positions, seeding.min_words) & doc.is_open[positions]
    ]
    seeds, spans = doc.distinct(dense_positions)
    for occurrence in zip(
        seeds.tolist(),
        spans.tolist(),
        fast_isin(seeds, doc.seeds[query_positions]).tolist(),
    ):
        yield doc_id, key, *occurrence


def _iter_candidate_regions(key: int, *values, seeding: SeedConfig) -> Iterator[tuple]:
    *text_fields, common_seeds, matches = values
    doc = SeededText(*text_fields, seeding)
    is_common = fast_isin(doc.seeds, () if common_seeds is None else common_seeds)
    max_sources, pending = max(1, MAX_CELLS // len(doc.seeds)), np.empty(
        (0, 3), np.int64
    )
    for is_rare, blocks in groupby(
        _unpack_matches(matches), lambda block: block[0] == RARE_BLOCK
    ):
        assumed_positions = np.flatnonzero(
            is_common if is_rare else is_common & ~doc.is_open
        )
        batches = (
            batch[get_candidate_match_mask(doc, assumed_positions, batch, seeding)]
            for batch in _rebatch_by_source(blocks, max_sources)
        )
        if is_rare:
            pending = np.concatenate(list(batches))
            continue
        for batch in filter(len, batches):
            in_batch = fast_isin(pending[:, 0], batch[:, 0])
            batch, pending = (
                np.concatenate([batch, pending[in_batch]]),
                pending[~in_batch],
            )
            yield from (
                (key, *region)
                for region in _merge_match_regions(batch, seeding.flank_chars)
            )
    if len(pending):
        yield from (
            (key, *region)
            for region in _merge_match_regions(pending, seeding.flank_chars)
        )


def _merge_match_regions(
    matches: np.ndarray, flank_chars: int
) -> Iterator[tuple[int, int, int]]:
    """Pad matches by ``flank_chars`` and merge overlapping intervals into (source, low, high) regions."""
    (sources, source_indices), starts = (
        np.unique(matches[:, 0], return_inverse=True),
        matches[:, 2] >> 32,
    )
    lows = np.sort(source_indices << 32 | np.maximum(starts - flank_chars, 0))
    highs = np.sort(
        source_indices << 32 | starts + (matches[:, 2] & 0xFFFFFFFF) + flank_chars
    )
    is_first = np.append(True, lows[1:] > highs[:-1])
    lows = lows[is_first]
    highs = highs[np.roll(is_first, -1)]
    return zip(
        sources[lows >> 32].tolist(),
        (lows & 0xFFFFFFFF).tolist(),
        (highs & 0xFFFFFFFF).tolist(),
    )


def _rebatch_by_source(
    blocks: Iterable[tuple[int, np.ndarray]], count: int
) -> Iterator[np.ndarray]:
    """Regroup block-ordered matches into batches of at most ``count`` sources, never splitting a source."""
    buffer, num_sources = [], 0
    for _, block_chunks in groupby(blocks, itemgetter(0)):
        rows = np.concatenate([chunk for _, chunk in block_chunks])
        buffer.append(rows := rows[np.argsort(rows[:, 0])])
        num_sources += 1 + np.count_nonzero(rows[1:, 0] != rows[:-1, 0])
        if num_sources > count:
            rows = np.concatenate(buffer)
            *batches, remainder = np.split(
                rows,
                np.flatnonzero(rows[1:, 0] != rows[:-1, 0])[count - 1 :: count] + 1,
            )
            buffer = [remainder]
            num_sources = num_sources - count * len(batches)
            yield from batches
    yield np.concatenate(buffer)


def _unpack_matches(matches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (block, rows) for each block in each batch, with one (source, seed, packed span) row per match."""
    for batch in matches:
        blocks = batch["block"].to_numpy()
        offsets = batch["sources"].offsets.to_numpy()
        sources, spans = (
            batch[name].flatten().to_numpy() for name in ("sources", "places")
        )
        rows = np.column_stack(
            [sources, np.repeat(batch["seed"].to_numpy(), np.diff(offsets)), spans]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(blocks)]
        ):
            yield blocks[start], rows[
                offsets[start] - offsets[0] : offsets[end] - offsets[0]
            ]


def get_candidate_match_mask(
    doc: SeededText,
    assumed_positions: np.ndarray,
    matches: np.ndarray,
    seeding: SeedConfig,
) -> np.ndarray:
    """Return a mask of the matches that may belong to a passage containing words not yet removed.

    Every source is assumed to match at ``assumed_positions``. A region that is not dense for all sources combined
    cannot be dense for any one of them, so it is pruned first. Sources with the same seed set are grouped and checked
    through one representative. A cell encodes a (source group, position in ``doc``) pair.
    """
    positions = np.sort(
        np.append(
            assumed_positions, np.flatnonzero(fast_isin(doc.seeds, matches[:, 1]))
        )
    )
    positions = np.unique(positions[seeding.is_dense(positions, seeding.min_words)])
    stride = len(doc.seeds)
    is_candidate = np.zeros(len(matches), bool)
    if not doc.is_open[positions].any():
        return is_candidate
    assumed_positions = assumed_positions[fast_isin(assumed_positions, positions)]
    positions = positions[np.argsort(doc.seeds[positions])]
    seeds, offsets, counts = np.unique(
        doc.seeds[positions], return_index=True, return_counts=True
    )
    seed_indices = seeds.searchsorted(matches[:, 1])
    match_indices = np.flatnonzero(
        seeds.take(seed_indices, mode="clip") == matches[:, 1]
    )
    if not len(match_indices):
        return is_candidate
    seed_indices, (group_ids, is_representative) = seed_indices[
        match_indices
    ], _group_sources_by_seed_set(matches[match_indices])
    group_seeds = seed_indices[is_representative]
    cells = (
        np.repeat(group_ids[is_representative], counts[group_seeds]) * stride
        + positions[concat_ranges(offsets[group_seeds], counts[group_seeds])]
    )
    all_cells = np.sort(
        np.append(
            cells, np.arange(group_ids.max() + 1)[:, None] * stride + assumed_positions
        )
    )
    dense_cells = all_cells[
        seeding.is_dense(all_cells % stride, seeding.min_words, all_cells // stride)
    ]
    candidate_cells = dense_cells[
        fast_isin(
            dense_cells // stride,
            dense_cells[doc.is_open[dense_cells % stride]] // stride,
        )
    ]
    group_seed_mask = np.zeros((group_ids.max() + 1, len(seeds)), bool)
    group_seed_mask[
        candidate_cells // stride,
        seeds.searchsorted(doc.seeds[candidate_cells % stride]),
    ] = True
    is_candidate[match_indices] = group_seed_mask[group_ids, seed_indices]
    return is_candidate


def _group_sources_by_seed_set(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per match, a group id for its source's seed set and whether that source is the first in the group.

    ``matches`` must already be grouped by source.
    """
    is_first = np.append(True, matches[1:, 0] != matches[:-1, 0])
    digests = np.add.reduceat(
        mix64(matches[:, 1].astype(np.uint64)), np.flatnonzero(is_first)
    )
    _, representatives, group_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    source_indices = np.cumsum(is_first) - 1
    return (
        group_ids[source_indices],
        representatives[group_ids[source_indices]] == source_indices,
    )
