"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input columns. Nulls, empty strings and duplicates are handled as documented by each operator: the first stage drops
null and empty texts, and the second keeps one row from each set of duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm import decontamination, quality, simhash
from quayside.llm.pieces import codec
from quayside.llm.pieces.vocabulary import Vocabulary
from quayside.llm.pii import crf, detection
from quayside.llm.pii.examples import generate_synthetic_examples
from quayside.llm.queries import read_table
from quayside.llm.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped as too short."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest ID per cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, keeping all rows. Null texts stay null."""
    redacted_df = detection.redact(docs, crf.train(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a round-trip flag per row. Null text is treated as empty."""
    return codec.encode(docs, Vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
