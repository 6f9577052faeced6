"""Tests that a history too large to sort per input split is repartitioned first and gives the same results."""

import re

import pytest

from quayside.catalog import QUERIES
from quayside.plans.dashboard.facts import ALL_DIMENSIONS, load_facts
from quayside.plans.history.compact import write_compact_history
from quayside.sources import files
from quayside.sources.tables import history_path, load_history
from tests.builders import make_row, write_tables
from tests.compare import assert_same_rows

STRING_AGGREGATION_QUERIES = [
    "item_table_upsert",
    "origin_switches",
    "transport_imputation",
    "dashboard_transport_by_year",
    "dashboard_transport_ranking",
    "dashboard_value_per_item",
    "item_consistency_audit",
    "repeated_items",
    "tariff_market_leaders",
    "explorer_evolution",
    "explorer_summaries",
    "importer_cohorts",
    "import_price_index",
    "dashboard_origin_map",
    "dashboard_partner_share_by_year",
    "dashboard_winners_losers",
    "dashboard_calendar",
    "dashboard_chapter_changes",
    "dashboard_electricity_vs_fuels",
    "dashboard_monthly_evolution",
]
MAX_AGGREGATION_QUERIES = [
    "importers_in_tariff",
    "approx_tariff_quartiles",
    "origin_switches",
    "dashboard_transport_by_year",
    "dashboard_transport_ranking",
    "dashboard_value_per_item",
    "repeated_items",
    "tariff_market_leaders",
    "explorer_evolution",
    "explorer_summaries",
    "importer_cohorts",
    "import_price_index",
    "dashboard_origin_map",
    "dashboard_partner_share_by_year",
    "dashboard_winners_losers",
    "dashboard_calendar",
    "dashboard_chapter_changes",
    "dashboard_electricity_vs_fuels",
    "dashboard_monthly_evolution",
]


def get_pre_shuffle_steps(df) -> list[str]:
    """Return the physical plan fragment between each history scan and the next exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        fragment.rsplit("Exchange", 1)[-1]
        for fragment in re.split(r"FileScan.*impo\.parquet", plan)[:-1]
    ]


@pytest.mark.parametrize("name", STRING_AGGREGATION_QUERIES)
def test_large_history_is_not_sorted_before_shuffle(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    expected = QUERIES[name](spark, awkward_dir).collect()

    bytes_per_task = (
        files.size_bytes(spark, history_path(awkward_dir))
        // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("quayside.operators.items.SORTED_BYTES", bytes_per_task)
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    result_df = QUERIES[name](spark, awkward_dir)

    scan_stages = [
        steps for df in (*written_dfs, result_df) for steps in get_pre_shuffle_steps(df)
    ]
    assert scan_stages and not any("Sort [" in steps for steps in scan_stages)
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("name", MAX_AGGREGATION_QUERIES)
def test_tax_rows_are_aggregated_before_shuffle(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr("quayside.operators.items.SORTED_BYTES", 16)
    scan_stages = get_pre_shuffle_steps(QUERIES[name](spark, awkward_dir))
    assert scan_stages and all("HashAggregate" in steps for steps in scan_stages)


def test_large_compact_history_is_shuffled_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write_compact_history(load_history(spark, awkward_dir), str(tmp_path))
    monkeypatch.setattr("quayside.operators.items.SORTED_BYTES", 256)
    facts_df = load_facts(spark, awkward_dir, *ALL_DIMENSIONS, source=str(tmp_path))
    plan = facts_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange hashpartitioning.*destinacion", plan)) == 1
    assert_same_rows(
        facts_df.collect(), load_facts(spark, awkward_dir, *ALL_DIMENSIONS).collect()
    )


def test_get_total_bytes_handles_special_characters_in_paths(spark, tmp_path):
    data_dir = write_tables(tmp_path / "año 100%20+", impo=[make_row()])
    total_bytes = files.get_total_bytes(
        spark, load_history(spark, data_dir).inputFiles()
    )
    assert total_bytes == files.size_bytes(spark, history_path(data_dir))
