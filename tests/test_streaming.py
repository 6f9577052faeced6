"""Test that streaming jobs match batch results regardless of micro-batch boundaries or failures between commits."""

import os
import random
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.errors import JobError
from quayside.plans.history.maintenance import reload_months, update_history
from quayside.plans.history.order import count_history_order_violations
from quayside.sources import files
from quayside.sources.history import get_history_table
from quayside.sources.tables import stream_table
from quayside.sources.versioned import VersionedTable
from quayside.streaming import expected_sql, queries
from quayside.streaming.ingest import ingest_new_reports
from quayside.streaming.totals import update_monthly_totals
from tests.builders import (
    make_arrow_table,
    make_file_lines,
    make_dataframe,
    make_report_line,
    utc_datetime,
    make_row,
    write_report,
)
from tests.compare import assert_matches_sql

JOBS = [
    (queries.stream_monthly_item_totals, "impo", expected_sql.MONTHLY_ITEM_TOTALS),
    (queries.stream_delivery_windows, "report_lines", expected_sql.DELIVERY_WINDOWS),
    (queries.stream_watchlist_alerts, "report_lines", expected_sql.WATCHLIST_ALERTS),
    (queries.stream_price_alerts, "report_lines", expected_sql.PRICE_ALERTS),
    (
        queries.stream_new_importer_products,
        "report_lines",
        expected_sql.NEW_IMPORTER_PRODUCTS,
    ),
]


def append_input_file(data_dir: Path, table_name: str, rows: list) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(os.listdir(table_dir))}.parquet",
    )


def split_into_three_batches(job, rows: list[dict]) -> list[list[dict]]:
    """Split rows randomly, except for the watchlist alerts job, which needs whole files in arrival order."""
    if job is not queries.stream_watchlist_alerts:
        shuffled_rows = random.Random(4).sample(rows, len(rows))
        return [shuffled_rows[start::3] for start in range(3)]
    sorted_rows = sorted(rows, key=lambda r: (r["received_at"], r["file_path"]))
    first, second, *rest = (
        list(lines) for _, lines in groupby(sorted_rows, lambda r: r["file_path"])
    )
    return [first, second, [r for lines in rest for r in lines]]


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("part-*"))


def delete_last_checkpoint_commit(out_dir: Path) -> None:
    """Simulate a failure after a batch is written but before Spark commits it to the checkpoint."""
    last_commit = max(out_dir.glob("_checkpoint/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_batching_and_replay_do_not_change_result(
    spark, awkward_dir, tmp_path, job, streamed, sql
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    data_dir.mkdir()
    for table_path in Path(awkward_dir).iterdir():
        if table_path.stem != streamed:
            (data_dir / table_path.name).symlink_to(table_path)
    for batch_index, batch in enumerate(
        split_into_three_batches(
            job, pq.read_table(f"{awkward_dir}/{streamed}.parquet").to_pylist()
        )
    ):
        append_input_file(data_dir, streamed, batch)
        result = job(spark, str(data_dir), str(out_dir))
        if batch_index == 1:
            delete_last_checkpoint_commit(out_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, str(data_dir), sql)
    assert (out_dir / "_checkpoint/state").exists() == (
        job is queries.stream_delivery_windows
    )


def test_later_row_increases_item_value_despite_failure_between_table_writes(
    spark, tmp_path, stop_once
):
    def run():
        stream_df = stream_table(spark, str(tmp_path), "impo", files_per_batch=1)
        return update_monthly_totals(stream_df, str(tmp_path / "out"))

    append_input_file(
        tmp_path,
        "impo",
        [make_row(fob_unitario_usd=5.0), make_row("202402", fob_unitario_usd=None)],
    )
    append_input_file(tmp_path, "impo", [make_row(fob_unitario_usd=7.0)])
    with stop_once(VersionedTable, "overwrite"):
        run()
    assert sorted(run().collect()) == [("202401", 2, 1, 7.0), ("202402", 1, 1, None)]


def test_report_files_are_ingested_exactly_once_including_late_arrivals(
    spark, tmp_path, stop_once
):
    reports_dir = tmp_path / "reports"
    history_path = str(tmp_path / "impo.parquet")

    def run():
        history_df = ingest_new_reports(
            spark, str(reports_dir), history_path, files_per_batch=1
        )
        return sorted(history_df.select("periodo", "num_item").collect())

    write_report(reports_dir / "a", "202401", [make_report_line(), make_report_line()])
    write_report(
        reports_dir / "b",
        "202401",
        [make_report_line(num_item=2)],
        header=[make_report_line(num_item=99)] * 2,
    )
    with stop_once(VersionedTable, "merge_batch", after=True):
        run()
    expected = [("202401", 1), ("202401", 1), ("202401", 2)]
    assert run() == expected

    late_report = write_report(
        reports_dir / "a", "201809", [make_report_line("201809")]
    )
    os.utime(late_report, (1e9, 1e9))
    assert run() == run() == [("201809", 1), *expected]


def test_streaming_ingest_preserves_order_and_does_not_duplicate_batch_loads(
    spark, tmp_path
):
    reports_dir = tmp_path / "reports"
    stream_table_path = str(tmp_path / "watched")
    batch_table_path = str(tmp_path / "loaded")
    for declaration in "BA":
        write_report(
            reports_dir / declaration,
            "202401",
            [make_report_line("202401", declaration)],
        )
        ingest_new_reports(spark, str(reports_dir), stream_table_path)
    assert count_history_order_violations(spark, stream_table_path) == 0
    with pytest.raises(JobError, match="Watch instead"):
        update_history(spark, str(reports_dir), stream_table_path)
    write_report(reports_dir / "C", "202401", [make_report_line("202401", "C")])
    reload_months(spark, str(reports_dir), stream_table_path)
    assert ingest_new_reports(spark, str(reports_dir), stream_table_path).count() == 3

    update_history(spark, str(reports_dir), batch_table_path)
    with pytest.raises(JobError, match="not loaded by watching"):
        ingest_new_reports(spark, str(reports_dir), batch_table_path)


def test_monthly_totals_track_versioned_history_changes(spark, tmp_path):
    def run():
        return sorted(
            queries.stream_monthly_item_totals(
                spark, str(tmp_path), str(tmp_path / "out")
            ).collect()
        )

    history_table = get_history_table(spark, str(tmp_path / "impo.parquet"))
    history_table.overwrite(
        make_dataframe(spark, [make_row(), make_row(), make_row("202402")])
    )
    assert run() == [("202401", 2, 1, 100), ("202402", 1, 1, 100)]
    history_table.replace_partitions(
        make_dataframe(spark, [make_row(fob_unitario_usd=5.0), make_row("202403")])
    )
    assert run() == [("202401", 1, 1, 5), ("202402", 1, 1, 100), ("202403", 1, 1, 100)]
    history_table.overwrite(make_dataframe(spark, [make_row("202404")]))
    assert run() == [("202404", 1, 1, 100)]


def test_small_late_batch_rewrites_only_affected_partitions_and_cleans_up_scratch(
    spark, tmp_path, own_scratch
):
    def run(periods, importer_ids):
        append_input_file(tmp_path, "impo", [make_row(period) for period in periods])
        lines = [
            make_report_line(nombre_importador=f"IMPORTER {importer_id}")
            for importer_id in importer_ids
        ]
        append_input_file(
            tmp_path,
            "report_lines",
            make_file_lines("a/impo_202401.lst", utc_datetime(2024, 2, 1), lines),
        )
        queries.stream_monthly_item_totals(
            spark, str(tmp_path), str(tmp_path / "totals")
        )
        assert (
            queries.stream_new_importer_products(
                spark, str(tmp_path), str(tmp_path / "pairs")
            ).count()
            == 6
        )
        return list_data_files(tmp_path / "totals/items"), list_data_files(
            tmp_path / "pairs/new_pairs"
        )

    scratch_before = files.list_visible_names(spark, own_scratch)
    item_files_before, pair_files_before = run(["202401", "202402", "202403"], range(6))
    item_files_after, pair_files_after = run(["202401"], [0])
    assert [path.parent.name for path in item_files_after - item_files_before] == [
        "periodo=202401"
    ]
    assert len(pair_files_after - pair_files_before) == 1 < len(pair_files_before)
    assert files.list_visible_names(spark, own_scratch) == scratch_before


def test_watchlist_alerts_handle_out_of_order_backlog_batches(spark, tmp_path):
    for day in (3, 1, 2):
        lines = make_file_lines(
            f"{day}/impo_202401.lst",
            utc_datetime(2024, 2, day),
            [make_report_line(fob_unitario_usd=day)],
        )
        append_input_file(tmp_path, "report_lines", lines)
    append_input_file(tmp_path, "watchlist_lines", [(1, "850440")])
    alerts_df = queries.stream_watchlist_alerts(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert [alert.fob_usd for alert in alerts_df.collect()] == [1]
    assert len(list(tmp_path.glob("out/_checkpoint/commits/[0-9]*"))) == 3


def test_stream_rejects_restart_on_populated_table_without_checkpoint(spark, tmp_path):
    history_path = str(tmp_path / "impo.parquet")
    get_history_table(spark, history_path).append(
        make_dataframe(spark, [make_row()]), batch_id=0
    )
    write_report(tmp_path / "reports", "202402", [make_report_line("202402")])
    with pytest.raises(JobError, match="checkpoint"):
        ingest_new_reports(spark, str(tmp_path / "reports"), history_path)
    with pytest.raises(JobError, match="cannot be streamed"):
        stream_table(spark, str(tmp_path), "impo")
