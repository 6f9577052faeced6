"""Test the containment search against a brute-force shingle intersection of every document and benchmark item."""

import re

import pytest

from quayside.llm import queries
from quayside.llm.decontamination import (
    ItemIndex,
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    perturb_text,
    make_cjk_text,
    make_prose,
    sample,
    table,
    with_edge_case_rows,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def reference_matches(text: str | None, items: list[tuple]) -> list[tuple]:
    doc_shingles = shingles(text)
    scores = {
        (item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for item_id, item in items
        if (item_shingles := shingles(item))
    }
    return sorted(match for match in scores if match[1] >= 0.8)


BENCHMARK_ITEMS = [
    (size, make_prose(size, size)) for size in (4, 5, 9, 14, 30, 65, 400)
]


@pytest.mark.parametrize("block_chars", [ContaminationConfig().block_chars, 500])
def test_matches_reference_across_item_and_document_sizes(spark, block_chars):
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[3], (1, None), (2, ""), (3, "the " * 40)]
    texts = [
        f"{make_prose(1000, 40)} {item.upper().replace(' ', ', ')}! {make_prose(1001, 7)}"
        for _, item in BENCHMARK_ITEMS
    ]
    texts += [
        f"{make_prose(1002, 50_000)} {make_prose(14, 14)} {make_prose(30, 30)}",
        perturb_text(make_prose(400, 400), 50),
    ]
    # Boundary cases: exactly at the threshold, just below it, and an item split across documents.
    texts += [make_prose(14, 12), make_prose(14, 11), *make_prose(9, 9).rsplit(" ", 5)]
    rows = with_edge_case_rows(texts)
    docs = make_documents(spark, rows)
    benchmark = table(spark, items, "item_id", "text")
    actual = find_contamination(
        docs, benchmark, ContaminationConfig(block_chars=block_chars)
    ).collect()
    expected = [(doc_id, reference_matches(text, items)) for doc_id, text in rows]
    assert (9, [(14, 0.8)]) in expected and (10, []) in expected
    assert_same_rows(
        [(doc_id, list(map(tuple, matches))) for doc_id, matches in actual], expected
    )


def test_finds_all_items_at_threshold():
    items = [(seed, make_prose(seed, 24)) for seed in range(500)]
    texts = [
        f"{make_prose(-1, 30)} {' '.join(item.split()[:20])} {make_prose(777, 30)}"
        for _, item in items[2:]
    ]
    actual = ItemIndex(items[2:], ContaminationConfig()).matches(texts)
    assert actual == [[(item_id, 0.8)] for item_id, _ in items[2:]]


@pytest.mark.parametrize(
    "item_words, copied", [(37, 31), (70, 57), (24, 20), (9, 8), (37, 37)]
)
def test_finds_item_in_consecutive_duplicate_documents(item_words, copied):
    for seed in range(10):
        items, texts = [(1, make_prose(seed, item_words))], [
            make_prose(seed, copied)
        ] * 200
        assert reference_matches(texts[0], items)
        assert ItemIndex(items, ContaminationConfig()).matches(texts) == [
            reference_matches(text, items) for text in texts
        ]


def test_finds_item_in_text_without_spaces():
    item, prefix, suffix = (make_cjk_text(seed, 24) for seed in range(3))
    texts = [
        prefix + item + suffix,
        prefix + item[:20] + suffix,
        prefix + item[:19] + suffix,
    ]
    assert ItemIndex([(1, item)], ContaminationConfig()).matches(texts) == [
        [(1, 1.0)],
        [(1, 0.8)],
        [],
    ]


def test_drops_only_contaminated_rows(spark):
    clean_rows = with_edge_case_rows([make_prose(1000, 60)])
    docs = make_documents(spark, [*clean_rows, (0, make_prose(30, 30))])
    benchmark = table(spark, BENCHMARK_ITEMS, "item_id", "text")
    assert_same_rows(
        drop_contaminated(docs, benchmark).collect(),
        make_documents(spark, clean_rows).collect(),
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(clean_rows) + 1
    assert find_contamination(make_documents(spark, []), benchmark).isEmpty()


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    items = sample(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in sample(small_dir, "documents", "doc_id", "text"):
        matches = dict(reference_matches(text, items))
        expected.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                max(matches.values(), default=0.0),
                ",".join(map(str, matches)),
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(
        queries.benchmark_decontamination(spark, small_dir).collect(), expected
    )
