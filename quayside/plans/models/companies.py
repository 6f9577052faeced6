"""Classify importer names as companies or individuals, including names that contain no legal form."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnull,
    least,
    lit,
    regexp_extract_all,
    size,
    struct,
    translate,
    try_element_at,
    when,
)

from quayside.functions.names import is_company, normalize_name
from quayside.operators.classifier import build_feature_tokens, with_class_probabilities

HOLDOUT_START = datetime(2026, 1, 1, tzinfo=UTC)
NUM_HASH_FEATURES = 2**15
WORD_COUNT_CAP = 6


def classify_names(
    history_df: DataFrame,
    reviews_df: DataFrame,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Score every name with a model trained on the names whose latest label predates ``holdout_start``.

    Later labels are returned alongside the prediction but excluded from training, so they give an unbiased evaluation.
    """
    labelled_review = when(
        col("is_company").isNotNull(), struct("reviewed_at", "review_id", "is_company")
    )
    labels_df = reviews_df.groupBy(
        normalize_name("importer_name").alias("importer")
    ).agg(F.max(labelled_review).alias("verdict"))
    is_training = col("verdict.reviewed_at") < holdout_start
    tokens = _tokenize_name(col("importer")).alias("tokens")
    training_df = labels_df.filter(is_training).select(
        tokens, col("verdict.is_company").alias("label")
    )
    importers_df = (
        history_df.select(normalize_name().alias("importer")).dropna().distinct()
    )
    names_df = importers_df.join(labels_df, "importer", "full").select("*", tokens)
    score = when(isnull("chances"), 0.5).otherwise(
        coalesce(col("chances")[lit(True)], lit(0.0))
    )
    return with_class_probabilities(names_df, training_df, NUM_HASH_FEATURES).select(
        "importer",
        when(isnull("verdict"), "unreviewed")
        .when(is_training, "train")
        .otherwise("holdout")
        .alias("split_name"),
        col("verdict.is_company").alias("reviewed_company"),
        score.alias("company_score"),
        (score >= 0.5).alias("predicted_company"),
    )


def _tokenize_name(name: Column) -> Column:
    """Return a name's words plus feature tokens for its first word, last word, word count and rule-based class."""
    words = regexp_extract_all(translate(name, "?.", "Ñ"), lit(r"[\p{L}\p{Nd}]+"), 0)
    features = {
        "first": get(words, 0),
        "last": try_element_at(words, lit(-1)),
        "words": least(size(words), lit(WORD_COUNT_CAP)),
        "legal_form": is_company(name),
    }
    return concat(words, build_feature_tokens(features))
