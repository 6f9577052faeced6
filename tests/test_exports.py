"""Test the output files and options of the exports, explorer and dashboard."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.errors import JobError, MissingInput
from quayside.operators.months import filter_by_date_range
from quayside.plans.analysis.summaries import run_sql
from quayside.plans.explorer.filters import Filters, select_items
from quayside.plans.explorer.session import ExplorerSession
from quayside.plans.explorer.views import build_kpi_cards, export_items
from quayside.plans.exports import extracts, queries
from quayside.plans.exports.demo import publish_demo
from quayside.plans.exports.month_table import export_month_table
from quayside.sources.history import Source
from quayside.sources.tables import history_path
from tests.builders import (
    read_csv_rows,
    make_dataframe,
    make_row,
    read_parquet_rows,
    write_tables,
)
from tests.compare import assert_same_rows


def test_importer_export_filename_sort_order_and_row_counts(
    spark, many_tasks, tmp_path, monkeypatch, caplog
):
    rows = [
        make_row(num_item=10),
        make_row(num_item=None),
        make_row(num_item=2, nombre_importador="Norte SA"),
        make_row(pos_ncm=None),
    ]
    history_df = make_dataframe(spark, [*rows, make_row(nombre_importador="SUR S.A.")])
    export = extracts.export_importer(history_df, str(tmp_path), "norte s%", "8504.")
    assert Path(export.path).name == "impo_norte_s_ncm8504.csv"
    assert [record["num_item"] for record in read_csv_rows(export.path)] == [
        "2",
        "10",
        "",
    ]
    assert [tuple(record.values()) for record in read_csv_rows(export.names.path)] == [
        ("NORTE S.A.", "2"),
        ("Norte SA", "1"),
    ]
    assert export.fits_spreadsheet

    monkeypatch.setattr(extracts, "SPREADSHEET_ROWS", 3)
    assert extracts.export_importer(history_df, str(tmp_path), "NORTE").row_count == 4
    assert "fit in a spreadsheet" in caplog.text


def test_demo_excludes_individuals_and_limits_row_group_size(spark, tmp_path):
    included_rows = [
        make_row("202401", num_item=number, pos_ncm="4015.12.00")
        for number in range(200_000)
    ]
    excluded_rows = [
        make_row("202608"),
        make_row("202312", pos_ncm="4015.12.00"),
        *(
            make_row(pos_ncm="4015.12.00", nombre_importador=f" PERSONA {number:02d}")
            for number in range(20)
        ),
    ]
    demo = publish_demo(
        spark,
        history_path(write_tables(tmp_path, impo=included_rows + excluded_rows)),
        str(tmp_path / "out"),
    )
    assert demo.outline == (200_000, 1, "202401", "202401")
    assert demo.excluded_names == [f"PERSONA {number:02d}" for number in range(15)]
    footers = [pq.read_metadata(part) for part in Path(demo.path).glob("part-*")]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert max(group.num_rows for group in row_groups) == 20_000


def test_month_table_allows_month_selection_only_for_history_source(spark, tmp_path):
    history_df = make_dataframe(
        spark,
        [make_row("202401", "B"), make_row("202401", "A"), make_row("202402", "C")],
    )
    labels_df = make_dataframe(spark, [], "code_labels")
    export_month_table(Source(history_df), labels_df, str(tmp_path))
    export_month_table(Source(history_df), labels_df, str(tmp_path), "202401")
    assert read_parquet_rows(tmp_path / "items_202402.parquet", "declaration") == [
        ("C",)
    ]
    assert read_parquet_rows(tmp_path / "items_202401.parquet", "declaration") == [
        ("A",),
        ("B",),
    ]
    with pytest.raises(JobError, match="monthly file"):
        export_month_table(
            Source(history_df, "202402"), labels_df, str(tmp_path), "202401"
        )


def test_watchlist_exports_read_codes_from_text_file(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "quayside")
    data_dir = write_tables(
        tmp_path,
        impo=[
            make_row(),
            make_row(num_item=2, pos_ncm="9503.00.99", fob_unitario_usd=900.0),
        ],
    )
    watchlist_path = tmp_path / "codes.txt"
    watchlist_path.write_text(
        "85044010 fuentes\r\n# 392690\r\n\r\n 950300\r\n123456\r\n",
        encoding="utf-8-sig",
    )
    for export, name in [
        (queries.watchlist_summary, "summary"),
        (queries.watchlist_item_detail, "items"),
    ]:
        export(spark, data_dir, str(watchlist_path), str(tmp_path))
        assert [
            record["\ufeffncm6"]
            for record in read_csv_rows(tmp_path / f"watchlist_{name}.csv")
        ] == ["950300", "850440"]
    assert "2 codes had movement. These 1 had none: 123456" in caplog.text
    assert "2 items worth 1000.00 dollars" in caplog.text
    with pytest.raises(MissingInput, match="does not exist"):
        queries.watchlist_summary(spark, data_dir, str(tmp_path / "missing.txt"))


def test_explorer_exports_first_items_up_to_limit(spark, many_tasks, tmp_path, caplog):
    rows = [
        make_row("202403"),
        make_row("202402", num_item=None),
        make_row("202402", num_item=5),
        make_row(nombre_importador=None),
    ]
    items_df = select_items(
        make_dataframe(spark, rows), Filters(importer="", offices=[])
    )
    export = export_items(items_df, str(tmp_path), limit=2)
    assert export.left_out == 2 and "leaves out 2" in caplog.text
    exported_rows = read_csv_rows(export.path)
    assert [(record["periodo"], record["num_item"]) for record in exported_rows] == [
        ("202401", "1"),
        ("202402", "5"),
    ]


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        ("202403", "202403", (1, 4, 2)),
        ("202403", None, (2, 12, 3)),
        (None, "202402", (2, 3, None)),
        ("202501", None, (0, None, None)),
    ],
)
def test_kpi_cards_compare_with_previous_range_of_equal_length(
    spark, first, last, expected
):
    history_df = make_dataframe(
        spark,
        [
            make_row(f"20240{month + 1}", fob_unitario_usd=2.0**month)
            for month in range(4)
        ],
    )
    card = build_kpi_cards(
        history_df, Filters(first_period=first, last_period=last)
    ).first()
    assert (card.item_count, card.fob_usd, card.previous_usd) == expected


def test_date_filter_selects_months_starting_within_range(spark):
    history_df = make_dataframe(
        spark, [make_row(period) for period in ("202301", "202302", "202303", "202304")]
    )
    assert [
        r.periodo
        for r in filter_by_date_range(
            history_df, date(2023, 1, 2), date(2023, 3, 1)
        ).collect()
    ] == ["202302", "202303"]


@pytest.mark.parametrize(
    "name", ["D'ORO", "x' OR '1' = '1", "A\\'B\\", "${spark.app.name}", '"NUÑEZ" {0}']
)
def test_filter_values_are_escaped_in_sql(spark, name):
    history_df = make_dataframe(
        spark,
        [
            make_row(nombre_importador=name.replace("Ñ", "?"), adu=name),
            make_row(num_item=2),
        ],
    )
    filters = Filters(
        importer=name.lower(),
        offices=[name, "001"],
        regime_types=["IC04"],
        tariff_prefix="85",
    )
    expected = [("202401", "24001IC04000001A", 1, 100, name, name, "8504.40.10")]
    assert (
        run_sql(history_df, filters.sql()).collect()
        == select_items(history_df, filters).collect()
        == expected
    )


def test_explorer_session_filters_by_date_range(spark):
    rows = [
        make_row("202402"),
        make_row("202403", fob_unitario_usd=30.0),
        make_row("202404", nombre_importador=None),
        make_row("202405"),
    ]
    history_df = make_dataframe(spark, rows * 2)
    session = ExplorerSession(
        history_df, Filters(first_period=date(2024, 2, 2), last_period=date(2024, 4, 1))
    )
    assert_same_rows(
        session.view("overview").collect(),
        [
            ("total", None, None, 1, 1, 2, 130.0),
            ("month", date(2024, 3, 1), None, 1, 1, 1, 30.0),
            ("month", date(2024, 4, 1), None, 0, 1, 1, 100.0),
            ("quarter", date(2024, 1, 1), None, 1, 1, 1, 30.0),
            ("quarter", date(2024, 4, 1), None, 0, 1, 1, 100.0),
            ("year", date(2024, 1, 1), None, 1, 1, 2, 130.0),
            ("importer", None, "NORTE S.A.", 1, 1, 1, 30.0),
            ("importer", None, None, 0, 1, 1, 100.0),
            ("year_importer", date(2024, 1, 1), "NORTE S.A.", 1, 1, 1, 30.0),
            ("year_importer", date(2024, 1, 1), None, 0, 1, 1, 100.0),
        ],
    )
    assert session.view("cards").first() == pytest.approx((1, 1, 2, 130, 100, 30))
    assert (
        ExplorerSession(
            history_df, Filters(), session.sql.replace("202404", "202405")
        ).items.count()
        == 3
    )
