"""Tests that lattice tokenization matches the SentencePiece encoder and that decoding restores the text."""

import random

import pyarrow as pa
import pytest

from quayside.llm import queries
from quayside.llm.pieces.codec import decode_tokens, encode
from quayside.llm.pieces.lattice import segment_words
from quayside.llm.pieces.vocabulary import MAX_POSITIONS, Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    make_prose,
    sample,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def test_encodes_edge_case_texts_with_few_common_words(spark, vocabulary):
    rng = random.Random(3)
    pieces = [piece for piece, _, _ in vocabulary.pieces()]
    texts = [" " * count + suffix for count in range(40) for suffix in ("", "the")]
    texts += ["".join(rng.choices("aab  -=.\n梦😀é▁1\0", k=30)) for _ in range(200)]
    texts += ["".join(rng.choices(pieces, k=4)) for _ in range(500)]
    rows = with_edge_case_rows(
        [*texts, "<s> <0x41> </s>", "a" * 200_000, f"{make_prose(1, 50)} " * 2000]
    )
    result = (
        encode(make_documents(spark, rows), vocabulary, common_words=20)
        .select("doc_id", "token_ids")
        .toArrow()
    )
    processor = vocabulary.processor()
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_same_rows([row.values() for row in result.to_pylist()], expected)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, "")]], ids=["no rows", "no words"]
)
def test_empty_input_produces_no_tokens(spark, vocabulary, rows):
    result = encode(make_documents(spark, rows), vocabulary).collect()
    assert_same_rows(result, [(doc_id, 0, [], True) for doc_id, _ in rows])


def test_lattice_plan_has_no_python_udfs_or_edge_shuffle(spark, vocabulary):
    words_df = (
        spark.range(3).selectExpr("concat('▁a', id) AS word").repartition(2, "word")
    )
    plan = get_executed_plan(segment_words(words_df, vocabulary))
    assert (
        "Python" not in plan
        and plan.count("Exchange hashpartitioning") == 1
        and "BroadcastHashJoin" in plan
    )


def test_aggregates_edges_once_and_segments_single_characters(spark, vocabulary):
    characters = [
        (piece, [token_id])
        for piece, token_id, _ in vocabulary.pieces()
        if len(piece) == 1
    ]
    lexicon_df = segment_words(
        spark.createDataFrame([(piece,) for piece, _ in characters], "word string"),
        vocabulary,
    )
    plan = get_executed_plan(lexicon_df)
    assert plan.count("partial_collect_list(") == 1
    assert_same_rows(lexicon_df.collect(), characters)


def test_matches_pieces_of_all_lengths_without_exploding_substrings(spark, vocabulary):
    pieces = [piece for piece, _, _ in vocabulary.pieces()]
    words = sorted(
        {
            *pieces,
            *(f"\0{piece}\U0010fffd{piece[1:]}" for piece in pieces[::10]),
            "▁" * (MAX_POSITIONS - 1),
        }
    )
    lexicon_df = segment_words(
        spark.createDataFrame(pa.table({"word": words})), vocabulary
    )
    assert get_executed_plan(lexicon_df).count("Generate explode") == 1
    actual = lexicon_df.toArrow().sort_by("word").to_pydict()
    assert actual == {"word": words, "ids": vocabulary.encode_words(words)}


def test_split_yields_same_word_after_comma_or_period(vocabulary):
    words, lengths = vocabulary.split(["cargo, cargo.▁cargo", ""])
    assert words.to_pylist() == ["▁cargo", ",", "▁cargo", ".", "▁cargo"]
    assert words.dictionary.to_pylist() == [
        "▁cargo",
        ",",
        ".",
    ] and lengths.tolist() == [5, 0]


def test_decodes_null_special_and_invalid_token_ids(spark, vocabulary):
    token_ids = vocabulary.processor().encode("día")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *token_ids, 2], "día"),
        ([*token_ids, vocabulary.byte_ids[0xFF]], "día�"),
    ]
    cases += [
        ([*token_ids, unknown_id], "día ⁇ ") for unknown_id in (0, None, -1, 10**6)
    ]
    df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert [
        row[0] for row in df.select(decode_tokens("ids", vocabulary)).collect()
    ] == [text for _, text in cases]


def test_query_matches_sentencepiece_on_sample_documents(spark, small_dir, vocabulary):
    processor = vocabulary.processor()
    encoded = [
        (doc_id, processor.encode(text))
        for doc_id, text in sample(small_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(
        queries.sentencepiece_round_trip(spark, small_dir).collect(), expected
    )
