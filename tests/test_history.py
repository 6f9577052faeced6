"""Tests for building, updating and repairing the history, including recovery from interrupted runs."""

import logging
import random
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.catalog import QUERIES
from quayside.errors import JobError, MissingInput, OutOfOrderError, OutputExistsError
from quayside.plans.history import maintenance, outline, refresh, unattended
from quayside.plans.history.compact import write_compact_history
from quayside.plans.history.item_table import (
    upsert_items,
    read_item_table,
    write_item_table,
)
from quayside.plans.history.maintenance import (
    register_parquet_history,
    build_history,
    rebuild_history,
    reload_months,
    update_history,
)
from quayside.plans.history.order import (
    count_history_order_violations,
    in_history_order,
)
from quayside.plans.history.yearly import read_years, split_by_year, report_year_sizes
from quayside.plans.ingest import convert
from quayside.plans.ingest.discovery import PeriodFilter
from quayside.sources import files
from quayside.sources.history import (
    get_history_table,
    last_period,
    list_monthly_files,
    read_history,
    read_monthly_files,
)
from quayside.sources.reports import parse_records
from quayside.sources.schema import HISTORY_COLUMNS, HISTORY_ORDER
from quayside.sources.tables import history_path, load_history, load_table
from quayside.sources.versioned import VersionedTable
from tests.awkward_tables import LOOKUP_TABLES, LINK_TEMPLATE
from tests.builders import (
    make_arrow_table,
    make_dataframe,
    make_report_line,
    utc_datetime,
    make_row,
    read_parquet_rows,
    write_report,
)
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.counters import counted


@pytest.fixture
def reports(tmp_path):
    reports_dir = tmp_path / "reports"
    write_report(reports_dir / "a", "202312", [make_report_line("202312")])
    write_report(
        reports_dir / "a",
        "202401",
        [make_report_line(num_item=2), make_report_line(num_item=2)],
    )
    write_report(reports_dir / "b", "202401", [make_report_line(num_item=1)])
    return str(reports_dir)


@pytest.fixture
def history(tmp_path):
    return str(tmp_path / "impo.parquet")


def read_item_keys(spark, history):
    return sorted(read_history(spark, history).select("periodo", "num_item").collect())


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


LOADED_ITEM_KEYS = [("202312", 1), ("202401", 1), ("202401", 2), ("202401", 2)]


def test_build_sorts_compresses_and_splits_large_months_across_files(
    spark, many_tasks, tmp_path, history
):
    keys = [
        (f"D{number:02d}", item, tax)
        for number in range(30)
        for item in (2, 10, None)
        for tax in ("010", None)
    ]
    lines = [
        make_report_line("202401", declaration, num_item=item, arancel_concepto=tax)
        for declaration, item, tax in keys
    ]
    write_report(
        tmp_path / "reports", "202401", random.Random(1).sample(lines, len(lines))
    )
    build_history(spark, str(tmp_path / "reports"), history)
    (partition_dir,) = Path(history).glob("_data/*/periodo=202401")
    assert read_parquet_rows(partition_dir, *HISTORY_ORDER[1:]) == keys
    assert len(get_data_file_mtimes(partition_dir)) > 4
    assert {
        pq.read_metadata(part_file).row_group(0).column(0).compression
        for part_file in get_data_file_mtimes(partition_dir)
    } == {"ZSTD"}
    assert count_history_order_violations(spark, history) == 0


def test_duplicate_rows_are_distributed_across_write_tasks(
    spark, many_tasks, tmp_path, history
):
    write_report(tmp_path / "reports", "202401", [make_report_line()] * 300)
    assert build_history(spark, str(tmp_path / "reports"), history).row_count == 300
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in get_data_file_mtimes(history)
        )
        < 100
    )


def test_build_returns_report_and_overwrites_only_when_forced(spark, reports, history):
    report = build_history(spark, reports, history)
    assert "4 rows in 2 months, from 202312 to 202401" in str(report)
    assert not get_data_file_mtimes(f"{history}/_monthly")
    with pytest.raises(OutputExistsError):
        build_history(spark, reports, history)
    with pytest.raises(MissingInput):
        build_history(spark, reports, history, PeriodFilter(first="202501"), force=True)
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS
    build_history(
        spark,
        reports,
        history,
        PeriodFilter(last="202312"),
        force=True,
        keep_monthly=True,
    )
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS[:1]
    assert get_data_file_mtimes(f"{history}/_monthly/impo_202312")


def test_interrupted_build_publishes_nothing_and_resumes_without_reconverting(
    spark, reports, history, stop_once, monkeypatch
):
    with stop_once(VersionedTable, "_publish"):
        build_history(spark, reports, history)
    with pytest.raises(MissingInput, match="no import history"):
        read_history(spark, history)
    monkeypatch.delattr(maintenance, "scan_reports")
    build_history(spark, reports, history)
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS


def test_resumed_build_leaves_no_orphan_files(
    spark, reports, history, stop_once, monkeypatch
):
    monkeypatch.setattr(convert, "MONTHS_PER_JOB", 1)
    with stop_once(maintenance, "publish_json", after=True):
        build_history(spark, reports, history)
    first_month_mtimes = get_data_file_mtimes(history)
    build_history(spark, reports, history)
    assert (
        first_month_mtimes
        and first_month_mtimes.items() < get_data_file_mtimes(history).items()
    )
    assert len(get_data_file_mtimes(history)) == len(
        read_history(spark, history).inputFiles()
    )
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS


def test_forced_build_reconverts_each_month_once_across_retries(
    spark, reports, history, stop_once, monkeypatch
):
    build_history(spark, reports, history, keep_monthly=True)
    write_report(Path(reports, "a"), "202312", [make_report_line("202312", num_item=7)])
    with stop_once(VersionedTable, "_publish"):
        build_history(spark, reports, history, force=True)
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS
    monkeypatch.delattr(maintenance, "scan_reports")
    build_history(spark, reports, history, force=True)
    assert read_item_keys(spark, history) == [("202312", 7), *LOADED_ITEM_KEYS[1:]]


def test_forced_run_drops_month_whose_report_is_now_empty(
    spark, tmp_path, reports, history
):
    monthly_dir = str(tmp_path / "monthly")
    convert.convert_reports(spark, reports, monthly_dir)
    write_report(Path(reports, "a"), "202312", [])
    assert build_history(
        spark, reports, history, monthly_dir=monthly_dir
    ).row_count == len(LOADED_ITEM_KEYS)
    build_history(spark, reports, history, monthly_dir=monthly_dir, force=True)
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS[1:]
    convert.convert_reports(spark, reports, monthly_dir, force=True)
    assert list(list_monthly_files(spark, monthly_dir)) == ["202401"]


def test_load_update_and_reload_summaries(spark):
    unchanged_rows = [
        make_row("202401", "B", arancel_monto=1.5),
        make_row("202401", "A", arancel_monto=2.0),
        make_row("202401", None),
    ]
    before_df = make_dataframe(
        spark, [*unchanged_rows, make_row("202402"), make_row("202402")]
    )
    after_df = make_dataframe(
        spark,
        [
            *unchanged_rows,
            make_row("202402", "C", arancel_monto=None),
            make_row("202403", "D"),
            make_row("202403", "D"),
        ],
    )
    assert sorted(outline.summarise_load(after_df).collect()) == [
        ("202401", 3, 2, 8.5, "A", "B"),
        ("202402", 1, 1, None, "C", "C"),
        ("202403", 2, 1, 10, "D", "D"),
    ]
    assert sorted(outline.summarise_update(after_df, ["202403"]).collect()) == [
        ("202401", False, 3, 2, 8.5),
        ("202402", False, 1, 1, None),
        ("202403", True, 2, 1, 10),
    ]
    assert sorted(
        outline.summarise_reload(before_df, after_df, ["202402", "202403"]).collect()
    ) == [
        ("202401", "kept", 3, 3, 8.5),
        ("202402", "replaced", 2, 1, None),
        ("202403", "added", 0, 2, 10),
    ]


def test_unattended_update_skips_missing_or_corrupt_archives_and_resumes(
    spark, tmp_path, history, stop_once, monkeypatch, caplog
):
    periods = [f"20240{month}" for month in range(1, 6)]
    links = "".join(
        f'<a href="{LINK_TEMPLATE.format(period)}">' for period in periods[:4]
    )
    pages_df = make_dataframe(
        spark, [(1, utc_datetime(2024, 6, 1), "page", links)], "listing_pages"
    )
    for period in ("202401", "202403", "202404", "202405"):
        with zipfile.ZipFile(tmp_path / f"{period}.zip", "w") as archive:
            archive.write(
                write_report(tmp_path / "text", period, [make_report_line(period)] * 2),
                f"impo_{period}.lst",
            )
    (tmp_path / "text/202403.zip").write_text(
        "a damaged second archive, made up for the test"
    )

    def run_update():
        return sorted(
            unattended.update_from_archives(pages_df, str(tmp_path), history).collect()
        )

    monkeypatch.setattr(convert, "MONTHS_PER_JOB", 3)
    with stop_once(unattended, "update_history", after=True):
        run_update()
    first_month_mtimes = get_data_file_mtimes(history)
    first_batch_outcomes = [
        ("202401", "old", 2, 1),
        ("202402", "no_archive", 0, 0),
        ("202403", "no_report", 0, 0),
    ]
    assert run_update() == [*first_batch_outcomes, ("202404", "loaded", 2, 1)]
    assert "202402 is published, but its archive is missing" in caplog.text
    final_mtimes = get_data_file_mtimes(history)
    assert first_month_mtimes.items() < final_mtimes.items()
    assert {outcome for _, outcome, *_ in run_update()} == {
        "old"
    } and get_data_file_mtimes(history) == final_mtimes


def test_update_appends_only_newer_months_without_rewriting_files(
    spark, reports, history, stop_once
):
    assert update_history(spark, reports, history).written == ["202312", "202401"]
    initial_mtimes = get_data_file_mtimes(history)
    for period in ("202311", "202401", "202402"):
        write_report(Path(reports, "c"), period, [make_report_line(period, num_item=9)])
    with stop_once(VersionedTable, "_publish"):
        update_history(spark, reports, history)
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS

    report = update_history(spark, reports, history)
    assert (report.written, report.row_count) == (["202402"], 5)
    assert read_item_keys(spark, history) == [*LOADED_ITEM_KEYS, ("202402", 9)]
    assert initial_mtimes.items() <= get_data_file_mtimes(history).items()

    paths_before_rerun = sorted(Path(history).rglob("*"))
    assert update_history(spark, reports, history).written == []
    assert sorted(Path(history).rglob("*")) == paths_before_rerun
    with pytest.raises(JobError, match="cannot be forced"):
        update_history(spark, reports, history, force=True)


def test_unsorted_update_is_not_published(spark, reports, history, monkeypatch):
    build_history(spark, reports, history)
    write_report(
        Path(reports),
        "202402",
        [make_report_line("202402", "B"), make_report_line("202402", "A")],
    )
    monkeypatch.setattr(maintenance, "in_history_order", lambda df: df)
    with pytest.raises(OutOfOrderError):
        update_history(spark, reports, history)
    assert read_item_keys(spark, history) == LOADED_ITEM_KEYS


def test_reload_replaces_whole_months_of_registered_parquet_history(
    spark, tmp_path, reports, history, stop_once
):
    base_file = tmp_path / "single.parquet"
    table = make_arrow_table(
        "impo", [make_row("202401", num_item=7), make_row("202402", num_item=8)]
    )
    pq.write_table(
        table.rename_columns([name.upper() for name in table.column_names]), base_file
    )
    original_bytes = base_file.read_bytes()
    with pytest.raises(OutputExistsError, match="Adopt"):
        update_history(spark, reports, str(base_file))
    register_parquet_history(spark, str(base_file), history)
    write_report(Path(reports), "202402", [])

    with stop_once(files, "move"):
        reload_months(spark, reports, history)
    assert read_item_keys(spark, history) == [("202401", 7), ("202402", 8)]
    assert reload_months(
        spark, reports, history, PeriodFilter(only=["202401"])
    ).written == ["202401"]
    assert reload_months(spark, reports, history).written == ["202312", "202401"]
    assert read_item_keys(spark, history) == [*LOADED_ITEM_KEYS, ("202402", 8)]
    assert count_history_order_violations(spark, history) == 0
    assert last_period(spark, history) == "202402"
    assert base_file.read_bytes() == original_bytes


def test_rebuild_matches_columns_by_name(spark, tmp_path, history):
    with pytest.raises(MissingInput):
        rebuild_history(spark, str(tmp_path), history)
    table = make_arrow_table("impo", [make_row()]).drop_columns("periodo")
    pq.write_table(
        table.select(table.column_names[::-1]), tmp_path / "impo_202401.parquet"
    )
    pq.write_table(table.drop_columns("divisa"), tmp_path / "impo_202402.parquet")
    pq.write_table(table, tmp_path / "impo_backup.parquet")
    rebuild_history(spark, str(tmp_path), history)
    with pytest.raises(OutputExistsError):
        rebuild_history(spark, str(tmp_path), history)
    rebuild_history(spark, str(tmp_path), history, force=True)
    expected = [make_row(), make_row("202402", fecha="202401", divisa=None)]
    assert_same_rows(
        read_history(spark, history).collect(), [r.values() for r in expected]
    )


def test_rebuild_reports_monthly_row_counts_without_rescanning_history(
    spark, many_tasks, tmp_path, history
):
    rows_by_period = {
        "202401": [make_row()] * 2000,
        "202402": [dict.fromkeys(HISTORY_COLUMNS), make_row(destinacion="")],
        "202403": [],
    }
    for period, rows in rows_by_period.items():
        pq.write_table(
            make_arrow_table("impo", rows).drop_columns("periodo"),
            tmp_path / f"impo_{period}.parquet",
        )
    with counted(spark) as rebuild_metrics:
        report = rebuild_history(spark, str(tmp_path), history)
    assert (report.month_rows, report.written) == (
        {"202401": 2000, "202402": 2},
        ["202401", "202402"],
    )
    with counted(spark) as sort_only_metrics:
        in_history_order(read_monthly_files(spark, str(tmp_path))).write.parquet(
            str(tmp_path / "sorted")
        )
    assert (
        report.row_count
        <= rebuild_metrics.rows_read
        < sort_only_metrics.rows_read + 100
    )


def test_report_sums_monthly_row_counts_across_base_file_and_appends(
    spark, tmp_path, reports, history
):
    pq.write_table(
        make_arrow_table("impo", [make_row("202311"), make_row("202312")]),
        tmp_path / "single.parquet",
    )
    register_parquet_history(spark, str(tmp_path / "single.parquet"), history)
    for _ in range(2):
        get_history_table(spark, history).append(
            make_dataframe(spark, [make_row("202312")] * 2)
        )
    assert update_history(spark, reports, history).month_rows == {
        "202311": 1,
        "202312": 5,
        "202401": 3,
    }
    assert reload_months(spark, reports, history).month_rows == {
        "202311": 1,
        "202312": 1,
        "202401": 3,
    }


def test_split_by_year_writes_sorted_partitions_and_removes_stale_years(
    spark, awkward_dir, tmp_path, history, caplog
):
    output_dir = str(tmp_path / "out")
    sizes = split_by_year(spark, history_path(awkward_dir), output_dir)
    written_rows = [
        r
        for year in sorted(sizes)
        for r in read_parquet_rows(
            f"{output_dir}/impo_by_year/year_no={year}", *HISTORY_COLUMNS
        )
    ]
    assert_same_rows(written_rows, fetch_sql_rows(awkward_dir, "FROM impo"))
    sort_keys = [
        tuple(r[HISTORY_COLUMNS.index(name)] for name in HISTORY_ORDER)
        for r in written_rows
    ]
    assert sort_keys == fetch_sql_rows(
        awkward_dir, f"SELECT {', '.join(HISTORY_ORDER)} FROM impo ORDER BY ALL"
    )
    assert {
        r.year_no for r in read_years(spark, output_dir, [2019, 2025]).collect()
    } == {2019, 2025}

    with pytest.raises(MissingInput):
        split_by_year(spark, history, output_dir)
    make_dataframe(spark, [make_row("202401")]).write.parquet(history)
    assert list(split_by_year(spark, history, output_dir)) == [2024]
    assert not [
        record for record in caplog.records if record.levelno >= logging.WARNING
    ]
    report_year_sizes(spark, output_dir, warning_bytes=1)
    assert "too much for a browser" in caplog.text


def test_refresh_resumes_after_interruption_and_rewrites_only_changed_years(
    spark, tmp_path, reports, history, stop_once
):
    output_dir = str(tmp_path / "out")
    with stop_once(refresh, "split_by_year"):
        refresh.refresh_all(spark, reports, history, output_dir)
    assert not Path(output_dir, refresh.MONTHLY_FIGURES).exists()
    expected = [(2023, 1, None, 0, None), (2024, 3, 200, 2, None)]
    assert (
        sorted(refresh.refresh_all(spark, reports, history, output_dir).collect())
        == expected
    )

    previous_year_mtimes = get_data_file_mtimes(
        f"{output_dir}/impo_by_year/year_no=2023"
    )
    compact_mtimes = get_data_file_mtimes(f"{output_dir}/impo_compact")
    write_report(
        Path(reports),
        "202402",
        [make_report_line("202402", num_item=3, pos_ncm="2716.00.00")],
    )
    with stop_once(refresh, "summarise_stored"):
        refresh.refresh_all(spark, reports, history, output_dir)
    expected = [(2023, 1, None, 0, None), (2024, 4, 200, 2, 100)]
    assert (
        sorted(refresh.refresh_all(spark, reports, history, output_dir).collect())
        == expected
    )
    assert (
        get_data_file_mtimes(f"{output_dir}/impo_by_year/year_no=2023")
        == previous_year_mtimes
    )
    assert {
        path.parent.name
        for path in get_data_file_mtimes(f"{output_dir}/impo_compact").keys()
        - compact_mtimes
    } == {"periodo=202402"}

    output_mtimes = get_data_file_mtimes(output_dir)
    assert (
        sorted(refresh.refresh_all(spark, reports, history, output_dir).collect())
        == expected
    )
    assert get_data_file_mtimes(output_dir) == output_mtimes


def test_refresh_counts_yearly_rows_without_scanning_them(
    spark, many_tasks, tmp_path, history
):
    rows_with_nulls = [
        make_row("202401", None, num_item=None),
        make_row("202402", fob_unitario_usd=None, num_item=2),
    ]
    pq.write_table(
        make_arrow_table("impo", [make_row("202312")] * 2000 + rows_with_nulls),
        tmp_path / "single.parquet",
    )
    register_parquet_history(spark, str(tmp_path / "single.parquet"), history)
    write_report(tmp_path / "reports", "202403", [])
    output_dir = str(tmp_path / "out")
    original_conf = spark.conf.getAll
    expected = [(2023, 2000, 100.0, 1, None), (2024, 2, 100.0, 1, None)]
    assert_same_rows(
        refresh.refresh_all(
            spark, str(tmp_path / "reports"), history, output_dir
        ).collect(),
        expected,
    )
    assert spark.conf.getAll == original_conf

    with counted(spark) as metrics:
        assert_same_rows(
            refresh._figures_by_year(spark, output_dir).collect(), expected
        )
    assert metrics.rows_read < 100


def test_incremental_upsert_is_atomic_idempotent_and_matches_batch(
    spark, awkward_dir, tmp_path, stop_once
):
    records_df = parse_records(load_table(spark, awkward_dir, "report_lines"))
    batch_path = str(tmp_path / "at_once")
    incremental_path = str(tmp_path / "in_steps")
    for path in (batch_path, incremental_path):
        write_item_table(load_history(spark, awkward_dir), path)
    with stop_once(VersionedTable, "_publish"):
        upsert_items(records_df, incremental_path)
    assert_same_rows(
        read_item_table(spark, incremental_path).collect(),
        read_item_table(spark, batch_path).collect(),
    )

    upsert_items(records_df, batch_path)
    for period in ("202603", "201809", "202602", "202603"):
        upsert_items(records_df.filter(records_df.periodo == period), incremental_path)
    assert_same_rows(
        read_item_table(spark, incremental_path).collect(),
        read_item_table(spark, batch_path).collect(),
    )


def test_item_queries_match_on_compact_and_full_history(spark, awkward_dir, tmp_path):
    for name in LOOKUP_TABLES:
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")
    compact_df = write_compact_history(
        load_history(spark, awkward_dir), history_path(str(tmp_path))
    )
    assert compact_df.count() < load_history(spark, awkward_dir).count()
    for name in (
        "dashboard_extract",
        "top_importers",
        "explorer_month_by_year",
        "unit_price_outliers",
    ):
        assert_same_rows(
            QUERIES[name](spark, str(tmp_path)).collect(),
            QUERIES[name](spark, awkward_dir).collect(),
        )


def test_compacting_full_history_in_place_raises(spark, reports, history):
    build_history(spark, reports, history)
    with pytest.raises(OutputExistsError, match="taxes would be lost"):
        write_compact_history(read_history(spark, history), history)
