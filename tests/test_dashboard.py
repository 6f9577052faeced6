"""Test the stored dashboard: dataset, pages, cross-filtering and monthly restatements."""

import json
import re

import pytest

from quayside.catalog import QUERIES
from quayside.errors import JobError, MissingInput
from quayside.plans.dashboard import pages, sheets
from quayside.plans.dashboard.dataset import (
    DIMENSION_COLUMNS,
    MEASURE_COLUMNS,
    build_dashboard,
    read_dataset,
    read_figures,
)
from quayside.plans.dashboard.facts import ALL_DIMENSIONS, load_facts
from quayside.plans.dashboard.queries import (
    dashboard_cross_filter,
    dashboard_extract,
    dashboard_publish,
)
from quayside.plans.dashboard.restatement import prepare_restatement, restate
from quayside.plans.dashboard.selection import (
    build_filtered_sheets,
    build_selection_cards,
)
from quayside.plans.history.compact import COMPACT, write_compact_history
from quayside.sources import files
from quayside.sources.history import last_period, read_history
from quayside.sources.scratch import materialize
from tests.awkward_tables import LOOKUP_TABLES
from tests.builders import read_csv_rows, make_dataframe, make_row, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.counters import counted
from tests.test_queries_against_sql import EXPECTED_SQL

SHEETS = [
    (name, sheet.__name__)
    for name, page in pages.PAGES.items()
    for sheet in page.sheets
]


@pytest.fixture(scope="module")
def dashboard_dir(spark, awkward_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("dashboard")
    dashboard_publish(spark, awkward_dir, out_dir=str(out_dir))
    return out_dir


@pytest.fixture(scope="module")
def facts(spark, awkward_dir):
    return materialize(load_facts(spark, awkward_dir, *ALL_DIMENSIONS), "facts")


def test_dashboard_extract_raises_without_history(spark, tmp_path):
    with pytest.raises(MissingInput, match="no import history"):
        dashboard_extract(spark, str(tmp_path))


def test_dashboard_csv_and_figures_are_consistent(dashboard_dir):
    records = read_csv_rows(dashboard_dir / "dashboard_dataset.csv")
    assert tuple(records[0]) == DIMENSION_COLUMNS + MEASURE_COLUMNS
    sort_keys = [
        [(name == "map_name" and not r[name], r[name]) for name in DIMENSION_COLUMNS]
        for r in records
    ]
    assert sort_keys == sorted(sort_keys)

    figures = json.loads((dashboard_dir / "dashboard_figures.json").read_text())
    assert figures["dataset_rows"] == len(records)
    assert figures["chapter_count"] == len({record["chapter"] for record in records})
    assert (figures["first_month"], figures["last_month"]) == (
        "enero de 2019",
        "febrero de 2026",
    )
    assert figures["recent_window"] == {
        "from": "marzo de 2025",
        "to": "febrero de 2026",
    }
    assert figures["previous_window"] == {
        "from": "marzo de 2024",
        "to": "febrero de 2025",
    }
    assert figures["figures"][-1]["scope"] == "total"


@pytest.mark.parametrize(("page", "sheet"), SHEETS)
def test_stored_sheet_matches_sql_without_reading_history(
    spark, awkward_dir, dashboard_dir, page, sheet
):
    query = QUERIES[f"dashboard_{sheet}"]
    sheet_df = query(spark, awkward_dir, stored_dir=str(dashboard_dir))
    assert all(
        re.search("dashboard_dataset|milestones", path)
        for path in sheet_df.inputFiles()
    )
    for result_df in (
        sheet_df,
        spark.read.parquet(f"{dashboard_dir}/dashboard_pages/{page}/{sheet}"),
    ):
        assert_matches_sql(result_df, awkward_dir, EXPECTED_SQL[query])


def test_pages_with_missing_sheets_are_not_published(
    spark, awkward_dir, dashboard_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(pages, "_write_sheet", lambda df, path: None)
    with pytest.raises(JobError, match="lacks these sheets.*overview/kpis"):
        dashboard_publish(spark, awkward_dir, str(dashboard_dir), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_captions_use_abbreviated_months_and_dot_thousands_separator(spark, tmp_path):
    rows = [
        make_row("202608", num_item=number, fob_unitario_usd=1e7)
        for number in range(1234)
    ]
    build_dashboard(spark, write_tables(tmp_path, impo=rows * 2), str(tmp_path))
    assert json.loads((tmp_path / "dashboard_figures.json").read_text())[
        "captions"
    ] == {
        "recent_window": "sep 2025 a ago 2026",
        "previous_window": "sep 2024 a ago 2025",
        "source_rows": "2.468",
        "item_count": "1.234",
        "dataset_rows": "1",
        "fob_musd": "12.340",
        "electricity_items": "0",
        "electricity_musd": "0",
    }


@pytest.mark.parametrize(
    ("sheet", "within"),
    [
        (sheets.product_tree, []),
        (sheets.transport_ranking, []),
        (sheets.transport_by_year, ["year_no"]),
        (sheets.sector_by_partner, ["sector"]),
        (sheets.region_by_transport, ["world_region"]),
        (sheets.origin_drilldown, ["origin"]),
    ],
)
def test_shares_sum_to_one(facts, sheet, within):
    share_totals = [
        row[-1]
        for row in sheet(facts).groupBy(*within).sum("fob_share").dropna().collect()
    ]
    assert share_totals and share_totals == pytest.approx([1] * len(share_totals))


def test_cross_filter_matches_precomputed_drilldown(facts):
    drilldown_df = sheets.origin_drilldown(facts).filter("origin = 'Suria'")
    filtered_df = build_filtered_sheets(facts, "origin", ["Suria"]).filter(
        "sheet_name = 'transport'"
    )
    assert_same_rows(
        filtered_df.select("member_name", "fob_bn", "fob_share").collect(),
        drilldown_df.select("mode_group", "recent_bn", "fob_share").collect(),
    )
    cards = build_selection_cards(facts, "origin", ["Suria"]).first()
    assert (cards.selection, cards.variation) == (
        "Suria",
        pytest.approx(drilldown_df.first().origin_variation),
    )
    assert (
        build_selection_cards(facts, "sector", []).first().selection
        == "Todos los rubros"
    )


def test_multi_origin_shares_use_total_imports_unless_member_has_single_origin(
    spark, tmp_path
):
    shipments = [
        ("202401", "203", "8", 1e9),
        ("202402", "310", "8", 2e9),
        ("202402", "310", "2", 3e9),
        ("202402", "372", "2", 4e9),
    ]
    rows = [
        make_row(
            period,
            num_item=number,
            pais_origen=origin,
            medio_transporte=mode,
            fob_unitario_usd=fob,
        )
        for number, (period, origin, mode, fob) in enumerate(shipments)
    ]
    dashboard_extract(
        spark,
        write_tables(tmp_path / "data", impo=rows, **LOOKUP_TABLES),
        str(tmp_path),
    )
    assert_same_rows(
        dashboard_cross_filter(
            spark, "no data folder", str(tmp_path), members=["Suria", "Estia"]
        ).collect(),
        [
            ("month", "202401", 1.0, 1.0, None),
            ("month", "202402", 5.0, 3.0, None),
            ("transport", "Acuática", 3.0, None, 0.3),
            ("transport", "Aérea", 3.0, None, 0.6),
            ("sector", "Máquinas", 6.0, None, 0.6),
        ],
    )
    cards_df = build_selection_cards(
        read_dataset(spark, str(tmp_path)), "origin", ["Suria", "Estia"]
    )
    assert cards_df.collect() == [("Todos los orígenes", 6, None)]


def test_incremental_restatement_matches_full_build_after_interruption(
    spark, tmp_path, stop_once
):
    unchanged_rows = [
        make_row("202302"),
        make_row("202401", "B", fob_unitario_usd=7.0),
        make_row("202401", "C"),
    ]
    # Declaration B's item reverts to its earlier month, C's moves to a later month, and both comparison windows shift.
    republished_rows = [make_row("202402", "D")]
    new_rows = [make_row("202502", "C", pais_origen="203")]
    data_dir = write_tables(
        tmp_path / "old",
        impo=[*unchanged_rows, make_row("202402", "B")],
        **LOOKUP_TABLES,
    )
    out_dir = str(tmp_path)
    build_dashboard(spark, data_dir, out_dir)
    prepare_restatement(spark, data_dir, out_dir)
    (tmp_path / "old/impo.parquet").unlink()
    original_rows = read_dataset(spark, out_dir).collect()
    with stop_once(files, "set_aside", after=True):
        restate(make_dataframe(spark, new_rows), data_dir, out_dir)
    # Worst case: the job fails after moving the old dataset to its backup path but before swapping in the new one.
    files.set_aside(spark, out_dir, "dashboard_dataset.parquet")
    assert_same_rows(read_dataset(spark, out_dir).collect(), original_rows)

    for month_rows in (republished_rows, new_rows):
        restate(make_dataframe(spark, month_rows), data_dir, out_dir)
    rebuilt_dir = write_tables(
        tmp_path / "new",
        impo=unchanged_rows + republished_rows + new_rows,
        **LOOKUP_TABLES,
    )
    build_dashboard(spark, rebuilt_dir, rebuilt_dir)
    assert_same_rows(
        read_dataset(spark, out_dir).collect(),
        read_dataset(spark, rebuilt_dir).collect(),
    )
    assert read_figures(spark, out_dir) | {"generated": ""} == read_figures(
        spark, rebuilt_dir
    ) | {"generated": ""}


def test_prepare_restatement_writes_complete_history_with_one_shuffle(spark, tmp_path):
    edge_case_rows = [
        make_row("201809"),
        make_row("202402", None, num_item=None),
        make_row("202403", "", pos_ncm=None, nombre_importador=""),
    ]
    items = [
        *(make_row(num_item=number) for number in range(200)),
        make_row(divisa="EUR"),
        *edge_case_rows,
    ]
    rows = [
        item | {"arancel_concepto": tax}
        for item in items
        for tax in ("010", "010", None)
    ]
    data_dir = write_tables(tmp_path / "data", impo=rows, **LOOKUP_TABLES)
    out_dir = str(tmp_path)
    dashboard_extract(spark, data_dir, out_dir)
    with counted(spark) as metrics:
        prepare_restatement(spark, data_dir, out_dir)
        assert last_period(spark, f"{out_dir}/{COMPACT}") == "202403"
    assert (metrics.rows_read, metrics.rows_shuffled) == (len(rows), len(items))
    expected_df = write_compact_history(
        make_dataframe(spark, rows), f"{out_dir}/by_month"
    )
    assert_same_rows(
        read_history(spark, f"{out_dir}/{COMPACT}").collect(), expected_df.collect()
    )
