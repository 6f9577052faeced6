"""Threshold-based quality rules, compiled into a single projection of built-in functions with no shuffle.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
Null text has no words, so it fails the same rules as empty text. Each row is evaluated independently of its ID and of
other rows.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayside.llm.columns import let, string_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or
    der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les des en un du une que pour est par qui dans avec sur pas au
    de la que el en y los se del las un por con no su una para es al lo
    """.split())


class QualityRule(NamedTuple):
    """Inclusive bounds on the metric ``count``, or on its ratio to the metric ``per`` if one is given."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        value = metrics[self.count]
        denominator = metrics[self.per] if self.per else lit(1)
        too_low = (
            lit(False) if self.at_least is None else value < denominator * self.at_least
        )
        too_high = (
            lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return too_low | too_high


# Baseline rules that apply to any corpus, regardless of language or genre.
BASE_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("unfinished_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, failed rule names (``broken_rules``) and pass flag (``kept``)."""
    return docs_df.select("doc_id", inline(array(_evaluate_rules(rules, stop_words))))


def filter_by_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass all quality rules."""
    return docs_df.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.filter(rule_names, lambda name: name.isNotNull())
        return metrics.withField("broken_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    text = string_or_empty("text")
    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(
            tokenized,
            lambda parts: _compute_text_metrics(
                text, parts["words"], parts["lines"], stop_words
            ),
        ),
        apply_rules,
    )


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_repeat_words": when(
            size(words) > REPEAT_NGRAM_SIZE, _count_repeated_ngram_words(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: _ends_with_ellipsis(rtrim(line, lit(" \t\r"))))
        ),
    }
    return struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, for O(n log n) instead of O(n^2)."""

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return struct(ngram_text.alias("spelling"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(ngrams, index + offset)["spelling"] for offset in (-1, 1)
            )
            return (ngram["spelling"] == prev_text) | (ngram["spelling"] == next_text)

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = flatten(
            transform(
                starts, lambda start: sequence(start, start + REPEAT_NGRAM_SIZE - 1)
            )
        )
        return size(array_distinct(positions))

    return let(
        sort_array(
            transform(sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE), build_ngram)
        ),
        count_covered_words,
    )
