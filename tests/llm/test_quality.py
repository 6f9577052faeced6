"""Tests for quality rules against pure-Python reference counts and labelled data."""

import random
import re
from collections import Counter

from quayside.llm import queries
from quayside.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    make_prose,
    sample,
    with_edge_case_rows,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#𝒵  \n\r\x0c\x85", k=rng.randrange(40)))
        for _ in range(300)
    ]
    rows = with_edge_case_rows(
        [*random_texts, "a a a", "a a a a", make_prose(1, 100_000), "la " * 100_000]
    )
    result = assess_quality(make_documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        result.collect(), [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_rejects_only_violating_text(spark):
    valid_text = make_prose(1, 50)
    lines = [make_prose(seed, 8) for seed in range(10)]
    cases = {
        "": valid_text,
        "length": make_prose(1, 49),
        "repeated_words": f"{valid_text} {valid_text}",
        "word_length": valid_text + "x" * 1000,
        "symbols": valid_text + " ######",
        "capitals": valid_text.upper(),
        "stop_words": re.sub(r"\b(the|of|and)\b", "zzz", valid_text),
        "repeated_lines": valid_text + "\nhome" * 5,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "unfinished_lines": "... \n".join(lines),
    }
    result = sorted(
        assess_quality(make_documents(spark, list(enumerate(cases.values())))).collect()
    )
    assert [(",".join(row.broken_rules), row.kept) for row in result] == [
        (rule_name, not rule_name) for rule_name in cases
    ]


def test_filter_threshold_is_inclusive_and_columns_are_preserved(spark):
    docs_df = make_documents(
        spark, [(1, "a # b c"), (1, "a # b c"), (2, "a # b"), (None, None)]
    )
    filtered_df = filter_by_quality(
        docs_df, [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.25)]
    )
    assert_same_rows(
        filtered_df.collect(), docs_df.filter("NOT doc_id <=> 2").collect()
    )
    assert assess_quality(make_documents(spark, [])).isEmpty()


def test_query_matches_labels_without_shuffle_or_python_udfs(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    rows = {row.doc_id: row for row in result.collect()}
    for doc_id, text in sample(sample_dir, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = counts = reference_counts(text)
        assert rows[doc_id][1:7] == (
            *counts,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
    labelled_rows = [
        (rows[doc_id], label)
        for doc_id, label in sample(sample_dir, "labels", "doc_id", "quality")
    ]
    assert (
        sum(row.kept != (label and not row.base_failed) for row, label in labelled_rows)
        <= len(labelled_rows) / 100
    )
