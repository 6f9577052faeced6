"""Test external suffix sorting against a naive sort, and substring deduplication against brute-force window counts."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.suffixes.dedup import ShardingConfig, remove_repeated_bytes
from quayside.llm.suffixes.external import ExternalPriorityQueue
from quayside.llm.suffixes.induction import MemoryLimits, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    perturb_text,
    make_prose,
    sample,
    with_edge_case_rows,
)


def reference_removal(rows: list[tuple], length: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        content[start : start + length]
        for content in contents
        for start in range(len(content) - length + 1)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if window_counts[content[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduped_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(content),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped_bytes,
            )
        )
    return results


def run_removal(spark, rows: list[tuple], *options) -> list[tuple]:
    result = remove_repeated_bytes(make_documents(spark, rows), *options).collect()
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in result
    ]


PERIODIC_SEQUENCES = st.tuples(
    st.lists(st.integers(1, 4), max_size=7), st.integers(1, 12)
).map(lambda pair: pair[0] * pair[1])


@given(
    st.lists(PERIODIC_SEQUENCES, max_size=5),
    st.sampled_from([1, 6, 200]),
    st.sampled_from([MemoryLimits(), MemoryLimits(16, 3)]),
)
@settings(deadline=None, database=None, max_examples=60)
def test_suffix_and_lcp_arrays_match_brute_force(sequences, max_lcp, limits):
    text = [*(symbol for sequence in sequences for symbol in sequence), 0]
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array, lcp_array = build_suffix_array(
        np.array(text, np.uint16), 5, max_lcp, limits
    )
    assert suffix_array.tolist() == expected_order
    assert lcp_array.tolist() == [
        0,
        *(
            min(len(commonprefix([text[a:], text[b:]])), max_lcp)
            for a, b in pairwise(expected_order)
        ),
    ]


def test_priority_queue_preserves_order_after_spilling():
    keys = np.random.default_rng(1).permutation(20_000)
    queue = ExternalPriorityQueue(20_000, 1500)
    batches = []
    for run in np.sort(keys.reshape(-1, 20)):
        queue.push(run, -run)
    assert queue.spilled > 18_000
    while queue:
        batches.append(queue.pop(600))
    assert max(len(batch_keys) for batch_keys, _ in batches) < 1200
    assert np.concatenate(batches, axis=1).tolist() == [
        list(range(20_000)),
        list(range(0, -20_000, -1)),
    ]


def test_suffix_sort_peak_memory_is_below_output_size():
    text = np.append(
        np.frombuffer(make_prose(1, 40_000).encode(), np.uint8), np.uint8(0)
    )
    tracemalloc.start()
    suffix_array, _ = build_suffix_array(text, 256, 200, MemoryLimits(2048, 1024))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < suffix_array.nbytes
    prefixes = [text[start : start + 40].tobytes() for start in suffix_array.tolist()]
    assert prefixes == sorted(prefixes)


def test_dedup_handles_duplicates_periodic_text_and_length_boundary(spark):
    passage = make_prose(1, 100).replace("é", "e")
    long_text = make_prose(2, 15_000)
    texts = [
        long_text,
        perturb_text(long_text, 60),
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{passage[300:499]}>",
        passage[300:],
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 20_000,
        "short",
        "short",
        f"é{passage[:200]}",
        f"©{passage[:200]}",
    ]
    rows = with_edge_case_rows([make_prose(3, 50), *texts])
    assert_same_rows(run_removal(spark, rows), reference_removal(rows, 200))


@pytest.mark.parametrize("length", [1, 40])
def test_dedup_matches_reference_with_small_shards_and_skewed_anchors(spark, length):
    rng = random.Random(4)

    def make_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    rows = with_edge_case_rows(
        [
            f"{make_noise()}a passage that every document has in it{make_noise()}"
            for _ in range(60)
        ]
    )
    sharding = ShardingConfig(
        shard_bytes=2000, anchor_segments=2, limits=MemoryLimits(512, 128)
    )
    assert_same_rows(
        run_removal(spark, rows, length, sharding), reference_removal(rows, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_removal(spark, []) == []


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_removal(
            sample(small_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir).collect(), expected)
