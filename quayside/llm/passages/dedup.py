"""Fuzzy passage-level deduplication across a corpus.

A document's seeds are a winnowed sample of its word k-mers plus every passage-length n-gram. Each seed is joined to
its first occurrence in the corpus, so a passage shared by n documents produces O(n) matches rather than O(n^2). The
matches between two documents are chained, and only the source regions spanned by the chains are fetched and aligned.

This first stage handles all exact duplicates and the large duplicate clusters. The remainder of each text is then
aligned with all its ``candidates``, whose seeds are neither sampled nor limited to their first occurrence.

Seeds, matches and excerpts are many times larger than the texts, so ``MultiPassRunner`` shuffles them in passes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    flatten,
    make_valid_utf8,
    struct,
    xxhash64,
)

from quayside.llm.batches import (
    Batches,
    chunks,
    flat_map_groups,
    flat_map_rows,
    to_python_strings,
)
from quayside.llm.columns import string_or_empty
from quayside.llm.hashing import TokenizedTexts, minimizers, window_hashes
from quayside.llm.passages.alignment import (
    align,
    fast_isin,
    find_candidate_sources,
    build_directional_views,
    align_across_runs,
    are_isolated_runs,
)
from quayside.llm.passages.candidates import (
    SeedConfig,
    find_candidate_regions,
    find_maximal_matches,
)
from quayside.llm.passages.chaining import Match, compute_chain_ranks, extract_chains
from quayside.llm.passages.sharing import SeedFilter, find_shared_seeds
from quayside.llm.storage import MultiPassRunner, stored, stored_step, sum_column
from quayside.sources.scratch import release

NGRAM_SIZE = 3
PASSAGE_SCHEMA = "struct<start: int, end: int, source_doc_id: long, source_start: int, source_end: int, identity: double>"
REGIONS_SCHEMA = (
    "key long, source long, low int, high int, chains array<array<array<int>>>"
)
# Batch size for checking which exact-match runs need alignment.
TESTED_RUNS = 1 << 14

# A chain's exact-match runs (start, source start, length), and whether it is a single isolated run.
Chain = tuple[list[tuple[int, int, int]], bool]


class MatchConfig(NamedTuple):
    """Matching parameters. A passage needs ``min_words`` and ``min_identity`` with its source, by word edit distance.

    Each seed shape (k, w) selects the minimizer of every w consecutive k-mers, so any exact match of k + w - 1 words
    shares a seed. Every n-gram of ``min_words`` words is also a seed, which an earlier fragment of a passage is too
    short to contain. An alignment can extend ``flank_chars`` beyond its chain's seeds. ``rare_holders`` only affects
    how the work is partitioned.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_shapes: tuple[tuple[int, int], ...] = ((6, 12), (32, 19))
    flank_chars: int = 1000
    rare_holders: int = 64

    @property
    def seeding(self) -> SeedConfig:
        return SeedConfig(
            self.min_words, self.min_identity, self.flank_chars, self.rare_holders
        )

    @property
    def min_shared_grams(self) -> int:
        """Lower bound on the number of n-grams a passage shares with its source.

        Each edit invalidates at most ``NGRAM_SIZE`` n-grams (Ukkonen, 1992).
        """
        return (
            int(self.min_words * (1 - NGRAM_SIZE * (1 - self.min_identity)))
            - NGRAM_SIZE
            + 1
        )


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``passages`` it shares with earlier documents, and its ``text`` without them.

    The first occurrence is kept, ordered by id with nulls last and ties broken by a hash of the text. Offsets are in
    code points, end-exclusive. Words are case-insensitive runs of letters and digits, or single Chinese and Japanese
    characters. Null text is treated as empty. Duplicates within a document are not removed, and rows with the same id
    and text count as one document.
    """
    text = make_valid_utf8(string_or_empty("text"))
    rows = docs.select(
        xxhash64("doc_id", text).alias("key"), "doc_id", text.alias("text")
    )
    runner = MultiPassRunner(rows)
    initial_passages = _find_aligned_passages(
        rows, partial(_find_chained_regions, rows, matching, runner), matching, runner
    )
    remaining_passages = _find_aligned_passages(
        rows,
        partial(_find_remaining_regions, rows, initial_passages, matching, runner),
        matching,
        runner,
    )
    return flat_map_rows(
        rows.join(initial_passages, "key", "left")
        .join(remaining_passages.toDF("key", "further"), "key", "left")
        .drop("key"),
        _remove_passages,
        f"doc_id long, passages array<{PASSAGE_SCHEMA}>, text string",
    )


def _find_chained_regions(
    rows: DataFrame, matching: MatchConfig, turns: MultiPassRunner
) -> DataFrame:
    return flat_map_rows(
        _find_seed_matches(rows, matching, turns),
        partial(_chain_matches, matching=matching),
        REGIONS_SCHEMA,
    )


def _find_remaining_regions(
    rows: DataFrame, passages: DataFrame, matching: MatchConfig, turns: MultiPassRunner
) -> DataFrame:
    removed_spans = passages.selectExpr(
        "key", "passages.start AS starts", "passages.end AS ends"
    )
    texts = stored(
        rows.dropDuplicates(["key"]).join(removed_spans, "key", "left"), "texts"
    )
    return find_candidate_regions(texts, matching.seeding, turns)


def _find_aligned_passages(
    rows: DataFrame,
    find_regions: Callable[[], DataFrame],
    matching: MatchConfig,
    turns: MultiPassRunner,
) -> DataFrame:
    """Align each document with its candidate source regions and collect the shared ``passages`` per ``key``."""
    regions = stored_step(rows.sparkSession, find_regions, "stretches")
    excerpt_bytes = sum_column(regions, col("high") - col("low"))
    sources = stored_step(
        rows.sparkSession, partial(_select_source_docs, rows, regions), "sources"
    )
    align_step = partial(_align_regions, rows, sources, regions, matching)
    passages = turns.stored(align_step, "key", excerpt_bytes, "passages")
    release(regions)
    release(sources)
    return passages.groupBy("key").agg(collect_list("passage").alias("passages"))


def _select_source_docs(rows: DataFrame, stretches: DataFrame) -> DataFrame:
    source_keys = stored(
        stretches.select(col("source").alias("key")).distinct(), "wanted"
    )
    return (
        rows.join(source_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .withColumnRenamed("key", "source")
    )


def _align_regions(
    rows: DataFrame,
    sources: DataFrame,
    stretches: DataFrame,
    matching: MatchConfig,
    share: Column,
) -> DataFrame:
    """Return one row per aligned passage. Regions stay in separate rows, since a document's sources are unbounded."""
    texts = rows.filter(share).select("key", "text")
    stretches = stretches.filter(share)
    excerpt = col("text").substr(col("low") + 1, col("high") - col("low"))
    regions_with_text = stretches.join(sources, "source")
    excerpts = regions_with_text.select(
        "doc_id", excerpt.alias("excerpt"), *stretches.drop("source", "high").columns
    )
    iter_passages = partial(_iter_passage_rows, matching=matching)
    return flat_map_groups(
        texts, excerpts, "key", iter_passages, f"key long, passage {PASSAGE_SCHEMA}"
    )


def _find_seed_matches(
    rows: DataFrame, matching: MatchConfig, turns: MultiPassRunner
) -> DataFrame:
    """Collect, per document, (span, source, source span) for each seed that first occurs in another document."""
    seed_schema = "doc_id long, key long, seed long, place long"
    extract_seeds = partial(_extract_seeds, matching=matching)
    shared_seeds = find_shared_seeds(
        rows, extract_seeds, seed_schema, lambda _: 1, matching.rare_holders, turns
    )
    common_seeds = shared_seeds.filter("is_common")
    occurrence = struct(col("doc_id").isNull(), "doc_id", "key", "place")
    joined = common_seeds.join(
        stored(
            common_seeds.groupBy("seed").agg(F.min(occurrence).alias("first")),
            "first-places",
        ),
        "seed",
    )
    common_matches = joined.filter("key != first.key").selectExpr(
        "key", "array(place, first.key, first.place) AS match"
    )
    rare_matches = shared_seeds.filter("NOT is_common").selectExpr(
        "key", "array(place, sources[0], places[0]) AS match"
    )
    matches_by_doc = (
        common_matches.unionByName(rare_matches).repartition("key").groupBy("key")
    )
    return matches_by_doc.agg(flatten(collect_set("match")).alias("matches"))


def _extract_seeds(
    texts: pa.RecordBatch, wanted: SeedFilter, matching: MatchConfig
) -> pa.RecordBatch:
    """Extract the document, hash and span of each seed.

    Start and length are packed into one integer because this is the largest shuffle.
    """
    tokens = TokenizedTexts(to_python_strings(texts["text"]))
    columns = []
    token_rows = np.repeat(np.arange(len(texts)), np.diff(tokens.first))
    tokens_remaining = tokens.first[token_rows + 1] - np.arange(len(token_rows))
    for width, window in (*matching.seed_shapes, (matching.min_words, 1)):
        hashes = window_hashes(tokens.hashes, width)
        seeds, (positions, windows) = hashes.view(np.int64), minimizers(hashes, window)
        # Keep a k-mer only if at least one window that selected it lies within a single text.
        positions = positions[
            np.logical_or.reduceat(tokens_remaining >= width + window - 1, windows)
            & wanted(seeds[positions])
        ]
        first_tokens = tokens.first[token_rows[positions]]
        # Nearly every k-mer is selected in repetitive text. Two occurrences of each per passage length are enough.
        buckets = (positions - first_tokens) // (
            matching.min_words // 2 + 1
        ) + first_tokens
        positions = positions[
            np.sort(np.unique(seeds[positions] + buckets, return_index=True)[1])
        ]
        seed_rows, starts = token_rows[positions], tokens.starts[positions]
        lengths = tokens.ends[positions + width - 1] - starts
        columns.append(
            (
                seed_rows,
                seeds[positions],
                (starts - tokens.text_starts[seed_rows]) << 32 | lengths,
            )
        )
    seed_rows, seeds, positions = map(np.concatenate, zip(*columns))
    id_columns = {name: texts[name].take(seed_rows) for name in ("doc_id", "key")}
    return pa.record_batch({**id_columns, "seed": seeds, "place": positions})


def _chain_matches(
    key: int, matches: np.ndarray, matching: MatchConfig
) -> Iterator[tuple]:
    """Yield the source regions spanned by a document's chains, with the match start offsets in both texts.

    Overlapping seeds on the same diagonal are merged into one match.
    """
    by_source, last_match = defaultdict(dict), {}
    for span, source, source_span in sorted(matches.reshape(-1, 3).tolist()):
        start = span >> 32
        diagonal = (source_span >> 32) - (span >> 32)
        first, end = last_match.get((source, diagonal), (0, 0))
        first = first if start < end else start
        end = max(end, start + (source_span & 0xFFFFFFFF))
        last_match[source, diagonal], by_source[source][first, first + diagonal] = (
            first,
            end,
        ), end - first
    for source, lengths in by_source.items():
        regions = []
        chains = extract_chains(
            [Match(*starts, length) for starts, length in lengths.items()]
        )
        for chain in sorted(chains, key=lambda c: c[0].source_start):
            low = max(chain[0].source_start - matching.flank_chars, 0)
            high = (
                max(match.source_start + match.length for match in chain)
                + matching.flank_chars
            )
            low, prev_high, region_chains = (
                regions.pop() if regions and low <= regions[-1][1] else (low, high, [])
            )
            region_chains.append(list(zip(*chain))[:2])
            regions.append((low, max(prev_high, high), region_chains))
        yield from ((key, source, *region) for region in regions)


def _iter_passage_rows(
    key: int, text: str, stretches: Batches, matching: MatchConfig
) -> Iterator[tuple]:
    for batch in stretches:
        for rows in chunks(batch["excerpt"]):
            yield from (
                (key, passage)
                for passage in _drop_nested_passages(
                    _find_passages(text, batch[rows].to_pylist(), matching)
                )
            )


def _remove_passages(
    doc_id: int | None, text: str, *found: list[dict] | None
) -> Iterator[tuple]:
    passages = list(
        _drop_nested_passages(
            tuple(passage.values())
            for stage_passages in found
            for passage in stage_passages or ()
        )
    )
    segments, cursor = [], 0
    for start, end, *_ in passages:
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    yield doc_id, passages, "".join([*segments, text[cursor:]])


def _drop_nested_passages(passages: Iterable[tuple]) -> Iterator[tuple]:
    """Yield passages sorted by start, dropping any contained in another passage from the same source."""
    max_end_by_source = {}
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], p[2] or 0, p[3:])):
        _, end, source, *_ = passage
        if end > max_end_by_source.get(source, 0):
            max_end_by_source[source] = end
            yield passage


def _find_passages(
    text: str, found: Sequence[dict], matching: MatchConfig
) -> Iterator[tuple]:
    tokens = TokenizedTexts([text, *(region["excerpt"] for region in found)])
    words, *sources = (
        tokens.hashes[first:end] for first, end in pairwise(tokens.first.tolist())
    )
    candidates = find_candidate_sources(
        words, sources, matching.min_words, matching.min_identity
    )
    if not candidates:
        return
    hashes, ngrams, (starts, ends) = (
        words.tolist(),
        window_hashes(words, NGRAM_SIZE),
        tokens.offsets(0),
    )
    for idx in candidates:
        region, source = found[idx], sources[idx]
        if (
            np.count_nonzero(fast_isin(window_hashes(source, NGRAM_SIZE), ngrams))
            < matching.min_shared_grams
        ):
            continue
        source_starts, source_ends = (
            offsets + region["low"] for offsets in tokens.offsets(idx + 1)
        )
        if "chains" in region:
            anchors = (
                (
                    starts.searchsorted(offsets),
                    source_starts.searchsorted(source_offsets),
                )
                for offsets, source_offsets in region["chains"]
            )
            chains = [
                (list(zip(pos.tolist(), source_pos.tolist(), repeat(0))), False)
                for pos, source_pos in anchors
            ]
        else:
            chains = find_candidate_chains(words, source, matching)
        word_passages = _align_chains(hashes, source.tolist(), chains, matching)
        for start, end, _, source_start, source_end, identity in _drop_nested_passages(
            word_passages
        ):
            source_span = source_starts.item(source_start), source_ends.item(
                source_end - 1
            )
            yield starts.item(start), ends.item(end - 1), region[
                "doc_id"
            ], *source_span, identity


def find_candidate_chains(
    words: np.ndarray, source: np.ndarray, matching: MatchConfig
) -> list[Chain]:
    """Return chains of exact-match runs between two texts, best first, dropping any that cannot reach passage length.

    Texts that repeat a word share one run per repetition, and nearly all of those runs are short and isolated.
    """
    matches = find_maximal_matches(words, source, matching.seeding)
    if not matches:
        return []
    ranks = np.array(compute_chain_ranks(matches))
    order = np.argsort(ranks, stable=True)
    runs = np.column_stack(
        [
            np.fromiter(map(itemgetter(field), matches), np.int64)[order]
            for field in range(3)
        ]
    )
    batches = (
        runs[offset : offset + TESTED_RUNS]
        for offset in range(0, len(runs), TESTED_RUNS)
    )
    is_isolated = np.concatenate(
        [
            are_isolated_runs(words, source, batch, matching.min_identity)
            for batch in batches
        ]
    )
    _, chain_offsets, sizes = np.unique(
        ranks[order], return_index=True, return_counts=True
    )
    spans = (
        np.maximum.reduceat(runs[:, 0] + runs[:, 2], chain_offsets)
        - runs[chain_offsets, 0]
    )
    is_candidate = (spans >= matching.min_words) | np.logical_or.reduceat(
        ~is_isolated, chain_offsets
    )
    candidate_matches = [
        matches[idx] for idx in order[np.repeat(is_candidate, sizes)].tolist()
    ]
    chains = (
        candidate_matches[start:end]
        for start, end in pairwise([0, *np.cumsum(sizes[is_candidate]).tolist()])
    )
    return list(
        zip(chains, (is_isolated[chain_offsets] & (sizes == 1))[is_candidate].tolist())
    )


def _align_chains(
    words: list, source: list, chains: Iterable[Chain], matching: MatchConfig
) -> Iterator[tuple]:
    """Yield passages as word offsets, with no source id. A zero-length run is only an anchor at a matching word."""
    min_words = matching.min_words
    min_identity = matching.min_identity
    views = build_directional_views(words, source, min_identity)
    is_aligned = bytearray(len(words))
    for chain, is_isolated in chains:
        start, source_start, length = chain[0]
        # Skip chains well inside a passage already found in this region; they would only realign the same words.
        if is_aligned.find(0, max(start - min_words, 0), chain[-1][0] + min_words) < 0:
            continue
        if is_isolated:
            is_aligned[start : start + length] = b"\1" * length
            yield start, start + length, None, source_start, source_start + length, 1.0
            continue
        alignments = list(
            align(words, source, [run[:2] for run in chain], min_identity, views)
        )
        if len(chain) > 1:
            alignments += align_across_runs(
                words, source, chain, min_words, min_identity
            )
        for alignment in alignments:
            if alignment.end - alignment.start >= min_words:
                is_aligned[alignment.start : alignment.end] = b"\1" * (
                    alignment.end - alignment.start
                )
                yield alignment.start, alignment.end, None, alignment.source_start, alignment.source_end, alignment.identity
