"""Tests for language identification on held-out documents and for each language signal on synthetic pages."""

import html

import pytest

from quayside.llm import queries
from quayside.llm.language import identify_languages, train_text_model
from tests.llm.corpus import make_pages, sample, table


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_text_model(
        queries.read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )


def test_classifies_short_held_out_texts_without_other_signals(
    spark, sample_dir, model
):
    docs = sample(sample_dir, "documents", "doc_id", "text", "lang")
    training_texts = {text for doc_id, text, _ in docs if doc_id % 2 == 0}
    held_out = [
        row for row in docs if row[1] not in training_texts and len(row[1]) > 600
    ]
    rows = [(doc_id, None, html.escape(text[300:420])) for doc_id, text, _ in held_out]
    predictions = dict(
        identify_languages(make_pages(spark, rows), model)
        .select("page_id", "language")
        .collect()
    )
    assert sum(
        predictions[doc_id] == language for doc_id, _, language in held_out
    ) >= 0.97 * len(held_out)


def test_each_signal_determines_language_when_others_are_missing(
    spark, sample_dir, model
):
    texts = {
        lang: text
        for text, lang in sample(sample_dir, "documents", "text", "lang")[:60]
        if len(text) > 900
    }
    english, spanish = (html.escape(texts[language]) for language in ("en", "es"))
    background = [(0, "http://a.big.com/", english)] * 30 + [
        (0, "http://es.big.com/", spanish)
    ] * 8
    background += [(0, "http://www.tienda.com/", spanish)] * 8
    background += [
        (0, f"http://{lang}.com/", html.escape(text)) for lang, text in texts.items()
    ] * 8
    cases = [
        ("http://ES.big.com:80/", None, "es"),
        ("http://new.big.com/", "", "en"),
        ("http://new.tienda.com/", "<p>...</p>", "es"),
        ("http://unknown.at/", None, "de"),
        (None, "<HTML class=x lang='FR-ca'>", "fr"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        ("http://es.big.com/", f"<html lang=es>{english * 50}", "en"),
        ("no address", "<html lang=xx>", "en"),
    ]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases, 1)]
    result = identify_languages(
        make_pages(spark, [*background, *rows, (None, None, None)]), model
    ).collect()
    assert len(result) == len(background) + len(rows) + 1
    assert [row.language for row in sorted(row for row in result if row.page_id)] == [
        case[2] for case in cases
    ]
    assert all(0.25 <= row.probability <= 1 for row in result)


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    untrained_model = train_text_model(
        table(spark, [(1, "text", None), (2, None, "")], "doc_id", "text", "lang")
    )
    assert (
        identify_languages(make_pages(spark, [(1, None, "words")]), untrained_model)
        .first()
        .language
        == "und"
    )
    assert identify_languages(make_pages(spark, []), model).isEmpty()


def test_query_matches_declared_language_of_sample_pages(spark, small_dir):
    result = queries.language_id(spark, small_dir).collect()
    assert len(result) == len(sample(small_dir, "pages", "page_id"))
    assert sum(
        row.language == row.text_language == row.declared_language for row in result
    ) >= 0.95 * len(result)
