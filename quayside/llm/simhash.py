"""SimHash near-duplicate detection with exact, tiled Hamming distance comparisons.

Distinct fingerprints are grouped into tiles by popcount (number of set bits). If two fingerprints are within the
Hamming radius, so are their popcounts, so other tile pairs are pruned. The rest are compared in NumPy using XOR and
popcount. Matching fingerprints also agree on at least one of a few bit blocks, so tiles are built per block, within
buckets of that block's value. The bucket count scales with the corpus, which keeps the work per fingerprint constant
without missing any matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from quayside.llm.batches import flat_map_rows, map_texts
from quayside.llm.columns import string_or_empty
from quayside.operators.components import connected_components
from quayside.operators.joins import join_aggregate
from quayside.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
# About 10% of fingerprints share the most common popcount, so they fit in one tile if a bucket is sized for eight.
TILES_PER_BUCKET = 8


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``radius``. Text shorter than a shingle counts as
    one shingle. Null or blank text has fingerprint 0 and is matched normally. Rows with null or duplicate IDs are
    included as is, and ``component_id`` is null only if all IDs in the group are null. ``tile_rows`` does not affect
    the result.
    """
    members_df = _assign_groups(docs_df, shingle_words, radius, tile_rows)
    min_ids_df = members_df.groupBy("group").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    return join_aggregate(members_df, min_ids_df, ["group"]).select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 1024
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, choosing the lowest ID (nulls last)."""
    members_df = _assign_groups(docs_df, shingle_words, radius, tile_rows)
    canonical_keys_df = members_df.groupBy("group").agg(
        F.min("identity").alias("identity")
    )
    keyed_df = docs_df.select(struct("*").alias("row"), _row_key())
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(lit(0)))
    distinct_df = keyed_df.withColumn("copy", row_number).filter(col("copy") == 1)
    return distinct_df.join(canonical_keys_df, "identity", "left_semi").select("row.*")


def compute_simhash(text: str, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def build_bucket_masks(radius: int, buckets: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius agree on at least one mask.

    At least n of ``radius + n`` blocks must match. n = 1 suffices until there are more buckets than block values.
    """
    num_matching_blocks = (
        1 if buckets <= 1 << (FINGERPRINT_BITS - 1) // (radius + 1) else 2
    )
    num_blocks = radius + num_matching_blocks
    block_masks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS - 1, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return list(map(sum, combinations(block_masks, num_matching_blocks)))


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate IDs and sorts preferred rows first."""
    digest = unhex(md5(string_or_empty("text")))
    return struct(
        col("doc_id").isNull().alias("has_no_id"), "doc_id", digest.alias("digest")
    ).alias("identity")


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``group`` (the minimum fingerprint in its component)."""
    if shingle_words < 1 or not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"A shingle needs a word, and the radius must lie between 0 and {FINGERPRINT_BITS - 1}."
        )
    fingerprint = map_texts(
        lambda texts: [compute_simhash(text, shingle_words) for text in texts],
        string_or_empty("text"),
        "long",
    )
    fingerprints_df = materialize(
        docs_df.select(_row_key(), fingerprint.alias("fingerprint")), "fingerprints"
    )
    buckets = 1 + fingerprints_df.count() // (TILES_PER_BUCKET * tile_rows)
    pairs_df = _find_candidate_tile_pairs(
        _build_tiles(
            fingerprints_df.select("fingerprint").distinct(), radius, buckets, tile_rows
        ),
        radius,
    )
    edges_df = flat_map_rows(
        pairs_df, partial(_compare_tiles, radius=radius), "one long, other long"
    )
    joined_df = fingerprints_df.join(
        connected_components(edges_df).toDF("fingerprint", "group"),
        "fingerprint",
        "left",
    )
    return joined_df.withColumn("group", coalesce("group", "fingerprint"))


def _build_tiles(
    fingerprints_df: DataFrame, radius: int, buckets: int, tile_rows: int
) -> DataFrame:
    """Group fingerprints into tiles by bucket and popcount, splitting oversized groups across several tiles."""
    blocks = [
        col("fingerprint").bitwiseAND(mask)
        for mask in build_bucket_masks(radius, buckets)
    ]
    bucketed_df = fingerprints_df.select(
        "fingerprint", posexplode(array(*blocks)).alias("block", "bits")
    ).select(
        "fingerprint",
        (
            col("block").cast("long") * buckets + pmod(xxhash64("bits"), lit(buckets))
        ).alias("bucket"),
        bit_count("fingerprint").alias("ones"),
    )
    slice_counts_df = bucketed_df.groupBy("bucket", "ones").agg(
        ceil(count("*") / tile_rows).alias("slices")
    )
    tile_key = struct(
        "bucket", "ones", pmod(xxhash64("fingerprint"), col("slices")).alias("slice")
    )
    grouped_by_tile = join_aggregate(
        bucketed_df, slice_counts_df, ["bucket", "ones"]
    ).groupBy(tile_key.alias("tile"))
    return materialize(
        grouped_by_tile.agg(collect_list("fingerprint").alias("prints")), "tiles"
    )


def _find_candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return each candidate tile pair once. Tiles are paired by key first, then joined to their fingerprints."""
    candidate_popcount = explode(sequence("tile.ones", col("tile.ones") + radius))
    lower_df = tiles_df.select(
        col("tile").alias("lower"), "tile.bucket", candidate_popcount.alias("ones")
    )
    upper_df = tiles_df.select(col("tile").alias("upper"), "tile.bucket", "tile.ones")
    pairs_df = lower_df.join(upper_df, ["bucket", "ones"]).filter(
        col("lower") <= col("upper")
    )
    joined_df = pairs_df.join(tiles_df.toDF("lower", "left"), "lower").join(
        tiles_df.toDF("upper", "right"), "upper"
    )
    return joined_df.select("left", "right")


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Return at most one edge per fingerprint, preserving the connectivity of all matches between two tiles."""
    fingerprints = np.concatenate((left, right))
    unsigned = fingerprints.view(np.uint64)
    distances = np.bitwise_count(
        unsigned[: len(left), None] ^ unsigned[None, len(left) :]
    )
    src, dst = np.divmod(np.flatnonzero(distances <= radius), len(right))
    roots = fingerprints[_find_component_roots(len(fingerprints), src, dst + len(left))]
    return zip(
        fingerprints[roots != fingerprints].tolist(),
        roots[roots != fingerprints].tolist(),
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component. Intended for small graphs."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
