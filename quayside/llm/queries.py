"""Queries that run each operator on a full table in a data directory and reduce large outputs to counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from quayside.llm import decontamination, extraction, language, quality, simhash, urls
from quayside.llm.passages.dedup import remove_repeated_passages
from quayside.llm.pieces import codec
from quayside.llm.pieces.vocabulary import Vocabulary
from quayside.llm.pii import crf, detection, patterns
from quayside.llm.pii.examples import generate_synthetic_examples
from quayside.llm.suffixes.dedup import remove_repeated_bytes

SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fixed-format PII counts, a hash of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    model = crf.train(generate_synthetic_examples(spark))
    return detection.detect_pii(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in patterns.PII_TYPES
        ),
        sha2(
            _format_structs(filter_spans(*patterns.PII_TYPES), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_structs("spans", "kind", "start", "end").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, whether it passes overall, and its failed rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token IDs, its token count, and whether decoding reproduces the original text."""
    return codec.encode(read_table(spark, data_dir, "documents"), Vocabulary())


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page's URL is allowed, applying ``SITE_RULES`` and then the default pattern rules."""
    site_rules = urls.create_rule_table(spark, SITE_RULES)
    pattern_rules = urls.create_rule_table(spark, urls.DEFAULT_PATTERN_RULES)
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"), site_rules, pattern_rules
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a text model trained on all documents."""
    model = language.train_text_model(read_table(spark, data_dir, "documents"))
    return language.identify_languages(read_table(spark, data_dir, "pages"), model)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, maximum containment and matched item IDs."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages each document shares with earlier ones, their sources, and a hash of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("passages").cast("long").alias("n_passages"),
        sort_array(array_distinct("passages.source_doc_id")).alias("source_doc_ids"),
        _format_structs("passages", "start", "end").alias("spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans covered by repeated 200-byte substrings, and hash the remaining bytes."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _format_structs(structs: Column | str, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *(struct[field] for field in fields))
        ),
        ",",
    )
