"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.pii import crf
from quayside.llm.pii.detection import detect_pii, redact
from quayside.llm.pii.examples import generate_synthetic_examples
from quayside.llm.pii.patterns import PII_TYPES, find_pattern_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_prose, sample, with_edge_case_rows


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(digit << i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def tag_entities(model: crf.CRFModel, text: str) -> list[str]:
    return [
        f"{pii_type} {text[start:end]}"
        for pii_type, start, end in crf.tag(model, [text], [find_pattern_spans(text)])[
            0
        ]
    ]


@pytest.fixture(scope="module")
def model(spark):
    return crf.train(generate_synthetic_examples(spark))


TEXT_FRAGMENTS = [
    *"a@.-+ (_é٣",
    "0",
    "1",
    "255",
    "0256",
    "1.2.3.4",
    "b@c.de",
    "+1 555 0100",
    "4111111111111111",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
@settings(deadline=None, database=None, max_examples=500)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_belief_propagation_gives_exact_marginals_on_acyclic_graph():
    rng = np.random.default_rng(1)
    n_labels = len(crf.LABELS)
    scores = rng.normal(size=(n_labels, 4))
    potentials = rng.normal(size=(2 * n_labels, n_labels))
    graph = SimpleNamespace(
        chain=(np.array([0, 2]), np.array([1, 3])), skip=(np.array([1]), np.array([3]))
    )
    expected = np.zeros((n_labels, 4))
    for a, b, c, d in product(range(n_labels), repeat=4):
        pairwise_score = (
            potentials[a, b] + potentials[c, d] + potentials[n_labels + b, d]
        )
        expected[[a, b, c, d], range(4)] += np.exp(
            scores[[a, b, c, d], range(4)].sum() + pairwise_score
        )
    assert crf.propagate_beliefs(graph, scores, potentials)[0] == pytest.approx(
        expected / expected.sum(axis=0)
    )


def test_skip_edges_propagate_labels_to_distant_mentions(model):
    text = (
        f"then Quilbor left. {make_prose(1, 5000)} we met Dr. Quilbor there. "
        + "and QUILBOR saw Tarvane again. " * 20
    )
    assert tag_entities(model, text) == ["person Quilbor"] * 2 + ["person QUILBOR"] * 20
    is_skip = np.isin(model.keys, crf.POTENTIAL_KEYS[len(crf.LABELS) :])
    assert tag_entities(
        model._replace(weights=model.weights * ~is_skip[:, None]), text
    ) == ["person Quilbor"]
    assert (
        crf.tag(model, ["we met Dr. Quilbor", "then Quilbor left"], [[], []])[1] == []
    )


@pytest.mark.parametrize(
    "text",
    [
        "The European Central Bank raised rates. PhDs use iPhones and PDFs at Example GmbH.",
        "see below. Chapter 12 Introduction",
        "Bargain " * 200,
    ],
    ids=["mixed case", "numbered heading", "one word over and over"],
)
def test_no_false_positives_on_pii_like_text(model, text):
    assert tag_entities(model, text) == []


def test_detects_lowercase_names(model):
    assert tag_entities(model, "hello, my name is john smith.") == ["person john smith"]
    assert tag_entities(model, "we met Dr. Smith there. then smith left.") == [
        "person Smith",
        "person smith",
    ]


def test_learns_names_in_caseless_scripts(spark):
    rows = [(f"{i} 我叫王明。", [("person", 5, 7)]) for i in range(10, 40)]
    rows += [(f"{i} שמי דנה", [("person", 7, 10)]) for i in range(10, 40)]
    trained_model = crf.train(
        spark.createDataFrame(rows, generate_synthetic_examples(spark).schema)
    )
    assert tag_entities(trained_model, "我叫王明。") + tag_entities(
        trained_model, "שמי דנה"
    ) == ["person 王明", "person דנה"]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, 300, first_seed=10**6).collect()
    predictions = crf.tag(model, [row.text for row in held_out], [[]] * len(held_out))
    true_positives = sum(
        len(set(spans) & set(row.spans)) for spans, row in zip(predictions, held_out)
    )
    assert true_positives >= 0.9 * sum(
        map(len, predictions)
    ) and true_positives >= 0.8 * sum(len(row.spans) for row in held_out)


def test_redaction_masks_pii_and_preserves_other_text(spark, model):
    pii_text = 'Ask Mrs. Ana Velkor, 12 Orchid Road, ana@1.2.3.4 or +1 (202) 555-0100 for token = "9f8e7d6c5b4a39281706"'
    redacted_text = (
        'Ask Mrs. [PERSON], [ADDRESS], [EMAIL] or [PHONE] for token = "[SECRET]"'
    )
    clean_rows = with_edge_case_rows(
        [
            make_prose(1, 100_000),
            "a" * 300_000 + "@",
            "Released under the Open License, Version 2.0.",
        ]
    )
    result = redact(make_documents(spark, [*clean_rows, (0, pii_text)]), model)
    assert_same_rows(
        result.collect(),
        make_documents(spark, [*clean_rows, (0, redacted_text)]).collect(),
    )
    assert detect_pii(make_documents(spark, clean_rows), model).filter(
        "size(spans) = 0"
    ).count() == len(clean_rows)
    assert detect_pii(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("no capitals", [("other", 0, 2), ("person", None, 1)])]],
)
def test_model_without_valid_training_examples_tags_no_entities(spark, rows):
    examples_df = spark.createDataFrame(rows, generate_synthetic_examples(spark).schema)
    assert tag_entities(crf.train(examples_df), "Dr. Quilbor") == []


def test_query_matches_reference_spans_on_sample_documents(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in sample(sample_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        assert rows[doc_id][1:6] == (
            *map(serialized_spans.count, PII_TYPES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows[doc_id].spans.startswith(serialized_spans)
        assert rows[doc_id].spans.count("secret") >= text.count('token = "')
    assert (
        sum(bool(re.search("person|address", row.spans)) for row in rows.values())
        <= len(rows) / 100
    )
