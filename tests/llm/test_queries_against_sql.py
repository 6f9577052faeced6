"""Tests that corpus queries with a SQL equivalent match the results of running that SQL in DuckDB."""

import pytest

from quayside.llm import expected_sql, queries
from tests.compare import assert_matches_sql

EXPECTED_SQL = {
    queries.quality_rules: expected_sql.QUALITY_RULES,
    queries.url_filters: expected_sql.URL_FILTERS,
    queries.benchmark_decontamination: expected_sql.BENCHMARK_DECONTAMINATION,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, EXPECTED_SQL[query])
