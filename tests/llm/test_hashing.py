"""Tests for vectorised hashing against loop-based reference implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.hashing import TokenizedTexts, minimizers, window_hashes


def first_occurrence_indices(values: list) -> list[int]:
    return [values.index(value) for value in values]


@given(
    st.binary(max_size=40).map(lambda raw: [byte % 2 for byte in raw]),
    st.integers(1, 9),
)
@settings(deadline=None, database=None)
def test_window_hashes_are_equal_iff_windows_are_equal(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    assert first_occurrence_indices(
        window_hashes(np.array(values, np.uint8), width).tolist()
    ) == first_occurrence_indices(windows)


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_minimizer_is_leftmost_minimum_hash_in_window(values, width):
    starts = range(len(values) - width + 1)
    min_positions = [
        min(range(start, start + width), key=values.__getitem__) for start in starts
    ]
    positions, windows = minimizers(np.array(values, np.uint64) << np.uint64(32), width)
    assert list(zip(positions, windows)) == [
        (pos, min_positions.index(pos)) for pos in sorted(set(min_positions))
    ]


@given(st.lists(st.text("aAéÉ1 .\n😀梦の。", max_size=15), min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_word_hashes_are_case_insensitive_and_context_independent(texts):
    tokenized = TokenizedTexts(texts)
    expected = [re.findall(r"[梦の]|[^\W梦の]+", text.lower()) for text in texts]
    assert first_occurrence_indices(
        tokenized.hashes.tolist()
    ) == first_occurrence_indices([word for words in expected for word in words])
    for i, text in enumerate(texts):
        assert [
            text[start:end].lower() for start, end in zip(*tokenized.offsets(i))
        ] == expected[i]
        assert (
            tokenized.hashes[tokenized.of_text(i)].tolist()
            == TokenizedTexts([text]).hashes.tolist()
        )
