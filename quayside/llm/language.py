"""Language identification of web pages by Bayesian fusion of four signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host, domain, suffix)

The text likelihood comes from a naive Bayes model of character trigrams. The other factors are estimated from the pages
themselves, by summing the text predictions per declared language and per host. Priors are smoothed hierarchically:
host towards domain, domain towards suffix (TLD), and TLD towards the whole corpus with its country's language boosted.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from quayside.errors import JobError
from quayside.llm.batches import chunks, map_texts, to_python_strings
from quayside.llm.columns import let, string_or_empty
from quayside.llm.extraction import extract_text_from_html
from quayside.llm.hashing import CASE_FOLD_TABLE, to_code_points, window_hashes
from quayside.llm.urls import extract_host
from quayside.operators.joins import join_aggregate
from quayside.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_SIZE = 3
NUM_BUCKETS = 1 << 16
MAX_LANGUAGES = 200
# Pseudo-count, in pages, that each level of the hierarchy gives to its parent's prior.
SMOOTHING_PAGES = 5.0
# Prior odds multipliers for the declared language and for the language of a country-code TLD.
DECLARED_ODDS, SUFFIX_ODDS = 20.0, 10.0
# Fraction of the prior spread uniformly, so that no language is ruled out even on a monolingual host.
UNIFORM_PRIOR_WEIGHT = 0.01

LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\s[^<>]*?(?<![\w-])lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
# Country-code TLDs grouped by primary language.
TLDS_BY_LANGUAGE = {
    "de": "at ch de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}


class TextModel(NamedTuple):
    """A naive Bayes model of hashed character trigrams, indexed as ``log_likelihoods[language, bucket]``."""

    languages: list[str]
    log_likelihoods: np.ndarray


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a trigram model on every ``text`` with a ``lang`` label. Its size depends only on the number of languages.

    If there are no labelled rows, the model's only language is ``und``.
    """
    labelled_df = docs.select(
        string_or_empty("lang").alias("lang"), string_or_empty("text").alias("text")
    ).filter(col("lang") != "")
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise JobError(
            f"The column lang has more than {MAX_LANGUAGES} values; it should hold language codes."
        )
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_trigrams, languages), "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages) or 1, NUM_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Smooth towards the mean frequency across languages, so a trigram unseen in training favours no language.
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    smoothed = 0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + 1e-9
    return TextModel(languages or [UNDETERMINED], np.log(smoothed).astype(np.float32))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return each row's ``page_id``, most likely ``language``, its ``probability``, and the per-signal predictions.

    These are ``text_language`` (null if there are no words), ``declared_language`` (null if undeclared) and
    ``host_language``. Missing signals are ignored, so a page without text is classified by the remaining ones. A page's
    own text is excluded from the counts used to classify it (leave-one-out). Duplicate rows are each counted, and ties
    go to the alphabetically first language.
    """
    languages = model.languages
    signals_df = materialize(
        _extract_language_signals(pages, model), "language-evidence"
    )
    hosts_df = materialize(
        _sum_votes(signals_df, ["suffix", "domain", "host"], languages),
        "language-hosts",
    )
    totals = np.array(_sum_votes(hosts_df, [], languages).first().votes) + 1
    corpus_prior = lit((totals / totals.sum()).tolist())

    df = signals_df
    for level, source_df in (
        ("declared", signals_df),
        ("suffix", hosts_df),
        ("domain", hosts_df),
        ("host", hosts_df),
    ):
        level_votes_df = _sum_votes(source_df, [level], languages).withColumnRenamed(
            "votes", f"{level}_votes"
        )
        df = join_aggregate(df, level_votes_df, [level])

    prior = _boost_language(
        corpus_prior, _tld_to_language(col("suffix")), SUFFIX_ODDS, languages
    )
    for level, child_votes_col in (
        ("suffix", "domain_votes"),
        ("domain", "host_votes"),
        ("host", "votes"),
    ):
        prior = _apply_dirichlet_smoothing(level, child_votes_col, prior)
    declared_probs = _apply_dirichlet_smoothing(
        "declared",
        "votes",
        _boost_language(corpus_prior, col("declared"), DECLARED_ODDS, languages),
    )
    declared_odds = zip_with(
        _mix_with_uniform(declared_probs, languages),
        _mix_with_uniform(corpus_prior, languages),
        lambda a, b: a / b,
    )
    df = df.withColumn("prior", _mix_with_uniform(prior, languages))
    df = df.withColumn(
        "posterior",
        _normalize(
            _multiply_elementwise(
                _multiply_elementwise(col("prior"), declared_odds), col("text")
            )
        ),
    )
    return df.select(
        "page_id",
        _most_likely_language("posterior", languages).alias("language"),
        array_max("posterior").alias("probability"),
        when(array_max("votes") > 0, _most_likely_language("votes", languages)).alias(
            "text_language"
        ),
        nullif("declared", lit("")).alias("declared_language"),
        _most_likely_language("prior", languages).alias("host_language"),
    )


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of the trigram centred on each word character."""
    code_points, starts = to_code_points(texts)
    folded = CASE_FOLD_TABLE.take(code_points, mode="clip")
    is_word_char = folded[1:-1] != 0
    buckets = (window_hashes(folded, NGRAM_SIZE) & np.uint64(NUM_BUCKETS - 1)).view(
        np.int64
    )
    return (
        buckets[is_word_char],
        np.repeat(np.arange(len(texts)), np.diff(starts))[:-1][is_word_char],
    )


def _count_trigrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) * NUM_BUCKETS, np.int64)
    for batch in batches:
        labels = np.array(
            [languages.index(language) for language in batch["lang"].to_pylist()]
        )
        for chunk in chunks(batch["text"]):
            buckets, text_indices = _hash_trigrams(
                to_python_strings(batch["text"][chunk])
            )
            np.add.at(counts, labels[chunk][text_indices] * NUM_BUCKETS + buckets, 1)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _compute_text_likelihoods(
    model: TextModel, htmls: list[str]
) -> list[np.ndarray | None]:
    """Return per-language likelihoods of each page's main text, normalized to sum to 1, or None if it has no words."""
    buckets, text_indices = _hash_trigrams(
        [extract_text_from_html(html) for html in htmls]
    )
    # Each character appears in three trigrams, so divide to avoid triple-counting its evidence.
    log_scores = (
        np.stack(
            [
                np.bincount(text_indices, weights[buckets], len(htmls))
                for weights in model.log_likelihoods
            ],
            axis=1,
        )
        / NGRAM_SIZE
    )
    likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return [
        row / row.sum() if count else None
        for row, count in zip(
            likelihoods, np.bincount(text_indices, minlength=len(htmls))
        )
    ]


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    html = string_or_empty("html")
    num_languages = len(model.languages)
    host = regexp_replace(
        extract_host(string_or_empty("url")), r"^.*@|\.?(:[0-9]*)?$", ""
    )
    declared = coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in LANGUAGE_DECLARATION_PATTERNS
        ),
        lit(""),
    )
    # Under suffixes such as co.uk, the registered domain has three labels.
    has_compound_suffix = host.rlike(r"\.(ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}$")
    signals_df = pages.select(
        "page_id",
        host.alias("host"),
        when(has_compound_suffix, substring_index(host, ".", -3))
        .otherwise(substring_index(host, ".", -2))
        .alias("domain"),
        substring_index(host, ".", -1).alias("suffix"),
        lower(declared).alias("declared"),
        map_texts(
            partial(_compute_text_likelihoods, model), html, "array<double>"
        ).alias("text"),
    )
    defaults = {"votes": 0.0, "text": 1.0}
    return signals_df.withColumns(
        {
            name: coalesce("text", lit([value] * num_languages))
            for name, value in defaults.items()
        }
    )


def _sum_votes(df: DataFrame, keys: list[str], languages: list[str]) -> DataFrame:
    sums = (coalesce(F.sum(col("votes")[i]), lit(0.0)) for i in range(len(languages)))
    return df.groupBy(*keys).agg(array(*sums).alias("votes"))


def _apply_dirichlet_smoothing(
    level: str, child_votes_col: str, parent_prior: Column
) -> Column:
    """Return a level's Dirichlet-smoothed distribution, excluding the child's votes to avoid double-counting."""
    is_known = (col(level) != "").cast("double")
    other_votes = zip_with(
        f"{level}_votes",
        child_votes_col,
        lambda total, child: greatest(total - child, lit(0.0)) * is_known,
    )
    return _normalize(
        zip_with(
            other_votes,
            parent_prior,
            lambda votes, prob: votes + SMOOTHING_PAGES * prob,
        )
    )


def _tld_to_language(tld: Column) -> Column:
    return coalesce(
        *(
            when(tld.isin(tlds.split()), language)
            for language, tlds in TLDS_BY_LANGUAGE.items()
        )
    )


def _boost_language(
    probs: Column, target: Column, odds: float, languages: list[str]
) -> Column:
    factors = transform(
        lit(languages), lambda language: when(language == target, odds).otherwise(1.0)
    )
    return _normalize(_multiply_elementwise(probs, factors))


def _mix_with_uniform(probs: Column, languages: list[str]) -> Column:
    return transform(
        probs,
        lambda prob: (1 - UNIFORM_PRIOR_WEIGHT) * prob
        + UNIFORM_PRIOR_WEIGHT / len(languages),
    )


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _most_likely_language(probs_col: str, languages: list[str]) -> Column:
    return lit(languages)[array_position(probs_col, array_max(probs_col)) - 1]
