"""Test the physical plan properties that determine performance on a large history table."""

import re

import pytest

from quayside.catalog import QUERIES
from quayside.sources.history import get_history_table
from quayside.sources.reports import parse_records
from quayside.sources.tables import load_history, load_table
from tests.awkward_tables import LOOKUP_TABLES
from tests.builders import make_dataframe, make_row, write_tables
from tests.compare import assert_same_rows


def get_final_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def find_history_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "impo.parquet" in line
    ]


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "dashboard_top_sectors",
        "explorer_cards",
        "explorer_evolution",
        "explorer_summaries",
        "period_range_totals",
        "tariff_declared_totals",
        "tariff_market_leaders",
        "tax_burden_by_chapter",
        "watchlist_prefix_match",
        "yearly_totals",
    ],
)
def test_fob_columns_are_scanned_once_without_cross_joins_or_python_udfs(
    spark, small_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert len([scan for scan in find_history_scans(plan) if "fob_" in scan]) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    ("name", "exchanges"), [("tax_burden_by_chapter", 1), ("explorer_evolution", 2)]
)
def test_shuffle_count_on_high_cardinality_keys(spark, small_dir, name, exchanges):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert (
        len(re.findall("Exchange hashpartitioning.*(?:destinacion|importer)", plan))
        == exchanges
    )


def test_ranking_prunes_columns_pushes_down_filter_and_avoids_global_sort(
    spark, small_dir
):
    plan = get_final_plan(QUERIES["importers_in_tariff"](spark, small_dir))
    (scan,) = find_history_scans(plan)
    assert "StringStartsWith(pos_ncm,8504)" in scan
    assert scan.split("ReadSchema: ")[1].count(":") == 5
    assert "TakeOrderedAndProject" in plan


def test_market_leaders_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(QUERIES["tariff_market_leaders"](spark, small_dir)),
    )


def test_month_range_prunes_history_partitions(spark, awkward_dir, tmp_path):
    (tmp_path / "code_labels.parquet").symlink_to(f"{awkward_dir}/code_labels.parquet")
    get_history_table(spark, str(tmp_path / "impo.parquet")).overwrite(
        load_history(spark, awkward_dir)
    )
    for name in (
        "tariff_ranking_year",
        "trailing_months_totals",
        "origin_rows_latest",
        "explorer_rankings",
    ):
        (scan,) = find_history_scans(
            get_final_plan(QUERIES[name](spark, str(tmp_path)))
        )
        assert re.search(
            r"PartitionFilters: \[isnotnull\(periodo#\d+\), \(periodo#\d+ >= ", scan
        )


def test_dashboard_scans_versioned_history_once_and_skips_it_with_stored_extract(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, **LOOKUP_TABLES)
    (tmp_path / "impo.parquet").unlink()
    get_history_table(spark, f"{data_dir}/impo.parquet").overwrite(
        make_dataframe(spark, [make_row()])
    )
    assert (
        len(
            find_history_scans(
                get_final_plan(QUERIES["dashboard_kpis"](spark, data_dir))
            )
        )
        == 1
    )
    QUERIES["dashboard_extract"](spark, data_dir, out_dir=data_dir)
    assert not find_history_scans(
        get_final_plan(QUERIES["dashboard_kpis"](spark, data_dir, stored_dir=data_dir))
    )


def test_lookup_tables_are_broadcast_only_below_threshold(spark, small_dir, configure):
    broadcast_df = QUERIES["dashboard_top_origins"](spark, small_dir)
    assert re.search(r"BroadcastHashJoin \[origin_code", get_final_plan(broadcast_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    non_broadcast_df = QUERIES["dashboard_top_origins"](spark, small_dir)
    assert not re.search(
        r"BroadcastHashJoin \[origin_code", get_final_plan(non_broadcast_df)
    )
    assert_same_rows(non_broadcast_df.collect(), broadcast_df.collect())


def test_lines_are_split_once_despite_downstream_filters(spark, small_dir):
    records_df = parse_records(load_table(spark, small_dir, "report_lines"))
    assert (
        get_final_plan(
            records_df.filter("fob_unitario_usd > 0 AND pos_ncm LIKE '85%'")
        ).count("split(")
        == 1
    )
