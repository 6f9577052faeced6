"""Remove every byte covered by a long substring that occurs more than once in the corpus.

A single suffix array over the whole corpus cannot be built in parallel, so the corpus is sharded such that no repeat
crosses shards. Each window of the target length has an *anchor*, its substring with the minimum hash (a minimizer).
Consecutive windows with the same anchor form a *segment*. Identical windows have identical anchors, so a segment with
a unique anchor contains no repeats.

Duplicate texts and segments are found by counting content hashes and removed entirely, without sorting. In a heavily
duplicated corpus, this accounts for most of the removed bytes. Suffix arrays handle the rest: if an anchor has several
distinct segments, one copy of each is sent to that anchor's shard.

An anchor in a very common passage can be skewed, with too many distinct segments for one task. Those segments are
searched recursively as texts, using longer anchors. The longest anchor is the full window, which has only one segment.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from quayside.llm.batches import flat_map_rows
from quayside.llm.columns import let, string_or_empty
from quayside.llm.hashing import minimizers, window_hashes
from quayside.llm.storage import stored
from quayside.llm.suffixes.induction import MAX_PREFIX, MemoryLimits
from quayside.llm.suffixes.shard import shard_repeats

SEGMENT_SCHEMA = "text binary, offset long, anchor long, content binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class ShardingConfig(NamedTuple):
    """Settings that control how the work is partitioned. They do not affect the result.

    ``shard_bytes`` is the target shard size. Anchors with more than ``anchor_segments`` distinct segments are split.
    """

    shard_bytes: int = 1 << 22
    anchor_segments: int = 250
    limits: MemoryLimits = MemoryLimits()


def remove_repeated_bytes(
    docs_df: DataFrame, length: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and remaining UTF-8 bytes (``kept``).

    A byte is removed if it is part of a ``length``-byte substring that also occurs at another position, even in the
    same text, so no copy is retained. Substrings are matched against the original input and never cross text
    boundaries. ``kept`` may contain partial characters. Null text is treated as empty, and each row is a separate
    text regardless of its ID.
    """
    if not 0 < length < MAX_PREFIX:
        raise ValueError(f"The length must lie between 1 and {MAX_PREFIX - 1}.")
    keyed_df = docs_df.select(
        "doc_id", string_or_empty("text").cast("binary").alias("content")
    ).withColumn("key", _content_hash())
    texts_df = keyed_df.select("key", "content").filter(F.length("content") >= length)
    counts_df = texts_df.groupBy("key", _content_size()).agg(count("*").alias("copies"))
    anchor_lengths = sorted({(length + 1) // 2, length - length // 20, length})
    ranges_df = _get_duplicate_ranges(counts_df).unionByName(
        _find_repeated_ranges(texts_df, length, anchor_lengths, sharding)
    )
    ranges_by_text_df = ranges_df.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("ranges")
    )
    joined_df = keyed_df.join(stored(ranges_by_text_df, "ranges"), "key", "left")
    return flat_map_rows(
        joined_df.select("doc_id", "content", "ranges.start", "ranges.end"),
        _remove_spans,
        RESULT_SCHEMA,
    )


def _find_repeated_ranges(
    texts_df: DataFrame,
    length: int,
    anchor_lengths: list[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Find ranges (``key``, ``start``, ``end``) covering substrings repeated within or across distinct texts.

    Segments are counted by content hash. Their bytes are only fetched if they need a suffix array comparison.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    candidate_texts_df = _find_texts_with_shared_anchors(
        texts_df, length, anchor_length
    )
    extracted_df = flat_map_rows(
        candidate_texts_df,
        partial(_extract_segments, length=length, anchor_length=anchor_length),
        SEGMENT_SCHEMA,
    )
    occurrences_df = stored(
        extracted_df.select(
            "text", "offset", "anchor", _content_hash().alias("key"), _content_size()
        ),
        "segment-places",
    )
    first_occurrence = F.min(struct("text", "offset")).alias("at")
    distinct_df = occurrences_df.groupBy("anchor", "key", "size").agg(
        count("*").alias("copies"), first_occurrence
    )
    segments_df = stored(distinct_df, "segments")
    anchor_stats_df = segments_df.groupBy("anchor").agg(
        count("*").alias("segments"), F.sum("size").alias("bytes")
    )
    is_skewed = (col("segments") > sharding.anchor_segments) & lit(
        bool(remaining_lengths)
    )
    anchors_df = stored(
        anchor_stats_df.filter(col("segments") > 1).withColumn("is_crowded", is_skewed),
        "anchors",
    )
    bytes_by_skew_flag = dict(anchors_df.groupBy("is_crowded").sum("bytes").collect())

    candidate_segments_df = stored(
        _fetch_bytes(segments_df.join(anchors_df, "anchor"), candidate_texts_df),
        "segment-bytes",
    )
    ranges_df = _search_shards(
        candidate_segments_df.filter(~col("is_crowded")),
        bytes_by_skew_flag.get(False, 0),
        length,
        sharding,
    )
    if bytes_by_skew_flag.get(True):
        ranges_df = ranges_df.unionByName(
            _find_repeated_ranges(
                candidate_segments_df.filter("is_crowded"),
                length,
                remaining_lengths,
                sharding,
            )
        )
    joined_df = occurrences_df.join(
        stored(ranges_df.unionByName(_get_duplicate_ranges(segments_df)), "repeats"),
        "key",
    )
    return joined_df.selectExpr(
        "text AS key", "start + offset AS start", "end + offset AS end"
    )


def _fetch_bytes(segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extract all segments of each text at once, since Spark copies the whole text for every row that reads it."""
    segments_by_text_df = segments_df.groupBy(col("at.text").alias("key")).agg(
        collect_list(struct("anchor", "is_crowded", "key", "size", "at.offset")).alias(
            "wanted"
        )
    )

    def slice_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "content", text.substr(segment["offset"] + 1, segment["size"])
            ),
        )

    return texts_df.join(segments_by_text_df, "key").select(
        inline(let(col("content"), slice_segments))
    )


def _search_shards(
    segments_df: DataFrame, total_bytes: int, length: int, sharding: ShardingConfig
) -> DataFrame:
    sharded_df = segments_df.repartition(
        1 + total_bytes // sharding.shard_bytes, "anchor"
    ).select("key", "content")
    find_repeats = partial(shard_repeats, length=length, limits=sharding.limits)
    return sharded_df.mapInArrow(find_repeats, "key binary, start long, end long")


def _find_texts_with_shared_anchors(
    texts_df: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return distinct texts that have a repeated anchor, with ``unique`` listing the segments whose anchor occurs once.

    Only unique anchors are joined back to the texts, since a count is enough to find them and they are never hot keys.
    """
    keyed_df = texts_df.select(xxhash64("content").alias("route"), "key", "content")
    extract_anchors = partial(
        _extract_anchors, length=length, anchor_length=anchor_length
    )
    anchors_df = flat_map_rows(
        keyed_df.drop("key"),
        extract_anchors,
        "route long, anchor array<long>, windows array<long>",
    )
    unique_anchors_df = (
        anchors_df.select("route", inline(arrays_zip("anchor", "windows")))
        .groupBy("anchor")
        .agg(
            count("*").alias("uses"),
            F.min("route").alias("route"),
            F.min("windows").alias("windows"),
        )
        .filter(col("uses") == 1)
        .repartition("route")
        .groupBy("route")
        .agg(
            collect_list("windows").alias("unique"),
            F.sum(col("windows").bitwiseAND(0xFFFF)).alias("covered"),
        )
    )
    is_unique = col("covered").eqNullSafe(F.length("content") - length + 1)
    candidate_texts_df = keyed_df.join(
        stored(unique_anchors_df, "unique-anchors"), "route", "left"
    ).filter(~is_unique)
    return stored(
        candidate_texts_df.select("key", "content", "unique").dropDuplicates(["key"]),
        "doubtful-texts",
    )


def _content_size() -> Column:
    return F.length("content").cast("long").alias("size")


def _content_hash() -> Column:
    return substring(unhex(sha2("content", 256)), 1, 16)


def _get_duplicate_ranges(counts_df: DataFrame) -> DataFrame:
    """Return a full-length range for each text or segment that occurs more than once."""
    duplicates_df = counts_df.filter(col("copies") > 1)
    return duplicates_df.select(
        "key", lit(0).cast("long").alias("start"), col("size").alias("end")
    )


def _compute_segments(
    content: bytes, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, offset and window count of each segment in a text."""
    hashes = window_hashes(np.frombuffer(content, np.uint8), anchor_length)
    anchor_positions, offsets = minimizers(hashes, length - anchor_length + 1)
    return (
        hashes[anchor_positions].view(np.int64),
        offsets,
        np.append(offsets[1:], len(content) - length + 1) - offsets,
    )


def _extract_anchors(
    route: int, content: bytes, length: int, anchor_length: int
) -> Iterator[tuple]:
    """Yield a text's anchors. Offset and window count are bit-packed, as this is the largest shuffle by row count."""
    anchors, offsets, window_counts = _compute_segments(content, length, anchor_length)
    yield route, anchors, offsets << 16 | window_counts


def _extract_segments(
    key: bytes,
    content: bytes,
    unique: np.ndarray | None,
    length: int,
    anchor_length: int,
) -> Iterator:
    unique_segments = set() if unique is None else set(unique.tolist())
    for anchor, offset, window_count in zip(
        *(
            column.tolist()
            for column in _compute_segments(content, length, anchor_length)
        )
    ):
        if offset << 16 | window_count not in unique_segments:
            yield key, offset, anchor, content[
                offset : offset + window_count + length - 1
            ]


def _remove_spans(
    doc_id: int | None,
    content: bytes,
    starts: np.ndarray | None,
    ends: np.ndarray | None,
) -> Iterator[tuple]:
    spans, retained_chunks, cursor = [], [], 0
    for start, end in () if starts is None else zip(starts.tolist(), ends.tolist()):
        if spans and start <= cursor:
            start = spans.pop()[0]
        retained_chunks.append(content[cursor:start])
        cursor = max(cursor, end)
        spans.append((start, cursor))
    yield doc_id, len(content), spans, b"".join([*retained_chunks, content[cursor:]])
