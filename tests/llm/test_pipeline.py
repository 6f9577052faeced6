"""End-to-end pipeline tests and per-stage edge cases. The texts and email address are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from quayside.llm.pieces.vocabulary import Vocabulary
from tests.llm.corpus import make_documents, make_prose, table

BENCHMARK_ITEM = make_prose(1, 20)
GOOD = make_prose(2, 1500)
OTHER = make_prose(3, 60)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{GOOD} {'#' * 200}",
        GOOD,
        GOOD,
        f"{GOOD} more",
        f"{make_prose(4, 60)} {BENCHMARK_ITEM}",
        f"{OTHER} ana@mail.example",
    ]
    make_documents(spark, list(enumerate([*texts, "too short", None]))).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    processor = Vocabulary().processor()
    result = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id: processor.decode(row.token_ids) for row in result} == {
        1: GOOD,
        5: f"{OTHER} [EMAIL]",
    }
    assert all(row.round_trip for row in result)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [0, 3, 3]),
        ("simhash_near_dedup", [0, 1, 3]),
        ("benchmark_decontamination", [0, 1, 2, 3, 3]),
        ("pii", [0, 1, 2, 3, 3]),
        ("sentencepiece", [0, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    base_df = make_documents(
        spark, [(None, make_prose(5, 60)), (1, None), (2, ""), (3, OTHER), (3, OTHER)]
    )
    docs_df = base_df.withColumn("n_chars", lit(None).cast("long"))
    result = stage(spark, docs_df, data_dir)
    assert sorted(row.doc_id or 0 for row in result.collect()) == kept
    assert (result.dtypes == docs_df.dtypes) == (name != "sentencepiece")
    assert stage(spark, docs_df.limit(0), data_dir).isEmpty()
