"""Detect and redact PII in a single pass over the documents, with no shuffle.

Every row is processed independently and in full, regardless of its id. A null or empty text has no spans.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quayside.llm.batches import map_texts
from quayside.llm.columns import string_or_empty
from quayside.llm.pii.crf import CRFModel, tag
from quayside.llm.pii.graph import Span
from quayside.llm.pii.patterns import find_pattern_spans

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def detect_pii(docs_df: DataFrame, model: CRFModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` as end-exclusive code point offsets, ordered by kind and then start.

    Pattern matches come first and may overlap each other. The model appends its spans and never modifies the matches.
    """
    return docs_df.select(
        "doc_id",
        map_texts(
            partial(_detect_spans, model), string_or_empty("text"), SPANS_SCHEMA
        ).alias("spans"),
    )


def redact(docs_df: DataFrame, model: CRFModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. A null text stays null.

    Overlapping spans are merged and take the kind of the first.
    """
    redacted_text = map_texts(
        lambda texts: list(map(_mask_spans, texts, _detect_spans(model, texts))),
        string_or_empty("text"),
        "string",
    )
    return docs_df.withColumn("text", when(col("text").isNotNull(), redacted_text))


def _detect_spans(model: CRFModel, texts: list[str]) -> list[list[Span]]:
    pattern_spans = [find_pattern_spans(text) for text in texts]
    return [
        matched + predicted
        for matched, predicted in zip(pattern_spans, tag(model, texts, pattern_spans))
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
