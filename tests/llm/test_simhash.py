"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import pytest
import xxhash

from quayside.llm import queries, simhash
from tests.brute_force import group_by_key, find_connected_components
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_prose, sample, with_edge_case_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple], radius: int = 3) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]
    components = {value: value for value in fingerprints} | find_connected_components(
        edges
    )
    doc_ids = group_by_key(
        (components[value], doc_id)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    )
    return [
        (row[0], value, min(doc_ids.get(components[value], [None])))
        for row, value in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(("radius", "tile_rows"), [(3, 1024), (3, 2), (7, 3)])
def test_groups_transitive_near_duplicates_regardless_of_tile_size(
    spark, radius, tile_rows
):
    words = make_prose(1, 400).split()
    overlapping_texts = [
        " ".join(words[start : start + 200]) for start in range(0, 120)
    ]
    rows = with_edge_case_rows([*overlapping_texts, "Two WORDS", "two\twords"])
    expected = reference_groups(rows, radius)
    assert (
        5
        < len({component for *_, component in expected})
        < len({value for _, value, _ in expected}) / 2
    )
    result = simhash.find_near_duplicate_groups(
        make_documents(spark, rows), radius=radius, tile_rows=tile_rows
    ).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, component) for doc_id, value, component in result],
        expected,
    )


def test_simhash_of_long_text_uses_all_shingles():
    text = "so it goes " * 25_000 + make_prose(1, 30_000)
    assert simhash.compute_simhash(text, 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("buckets", [1, 10**7])
def test_any_three_bit_flips_leave_a_bucket_mask_unaffected(buckets):
    masks = simhash.build_bucket_masks(3, buckets)
    assert all(2 ** mask.bit_count() >= buckets for mask in masks)
    assert not any(
        all(mask & (1 << a | 1 << b | 1 << c) for mask in masks)
        for a, b, c in combinations(range(64), 3)
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    rows = [((0, popcount, 0), [popcount]) for popcount in (10, 13, 14)]
    tiles_df = spark.createDataFrame(
        rows, "tile struct<bucket: long, ones: int, slice: long>, prints array<long>"
    )
    candidate_pairs = sorted(
        (*left, *right)
        for left, right in simhash._find_candidate_tile_pairs(tiles_df, 3).collect()
    )
    assert candidate_pairs == [(10, 10), (10, 13), (13, 13), (13, 14), (14, 14)]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (make_prose(seed, 80) for seed in range(3))
    unique_rows = [(2, text_a), (2, text_b), (None, text_c), (7, None)]
    docs_df = make_documents(
        spark,
        [
            *unique_rows,
            *unique_rows,
            (5, text_a.upper().replace("É", "é")),
            (None, text_a),
            (8, " "),
        ],
    )
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df).collect(),
        make_documents(spark, unique_rows).collect(),
    )


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    groups = reference_groups(sample(small_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in groups
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, small_dir).collect(), expected)
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
