"""Tests for ingesting archives and text reports. The corrupt archives and malformed lines are synthetic."""

import zipfile
from pathlib import Path

import pytest

from quayside.errors import MissingInput
from quayside.plans.ingest import convert
from quayside.plans.ingest.audit import audit_lines
from quayside.plans.ingest.convert import convert_reports, convert_reports_strictly
from quayside.plans.ingest.discovery import PeriodFilter
from quayside.plans.ingest.unpack import unpack_archives
from quayside.sources import files
from quayside.sources.history import choose_source, list_monthly_files
from quayside.sources.reports import number_lines, scan_reports, parse_scanned_records
from tests.builders import (
    HEADER,
    make_dataframe,
    make_report_line,
    make_row,
    read_parquet_rows,
    write_report,
)
from tests.compare import assert_same_rows


def write_archive(path: Path, members: dict[str, str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return path


def test_line_numbers_are_continuous_across_file_splits(spark, many_tasks, tmp_path):
    paths = [
        write_report(
            tmp_path / "año 1%+",
            "202401",
            [make_report_line(num_item=number) for number in range(150)],
            end="\r\n",
        ),
        write_report(tmp_path, "202402", [make_report_line(), "", make_report_line()]),
    ]
    scanned_df = scan_reports(spark, str(tmp_path))
    assert scanned_df.select("split_start").distinct().count() > 5
    expected = [
        (str(path.relative_to(tmp_path)), text, line_no)
        for path in paths
        for line_no, text in enumerate(path.read_text().splitlines(), start=1)
    ]
    assert_same_rows(number_lines(scanned_df).collect(), expected)


def test_permissive_parsing_handles_malformed_lines(spark, tmp_path):
    lines = [
        make_report_line(
            nombre_importador=' TALLER "SUR" ',
            num_item="  3.0",
            arancel_monto="     ",
            fob_total_usd="#####",
        ),
        make_report_line(divisa="") + "'surplus",
        make_report_line().rsplit("'", 2)[0],
        make_report_line(fecha=" 202312"),
        make_report_line(fecha="2024-1"),
        *HEADER,
    ]
    write_report(tmp_path, "202401", lines)
    expected = [
        make_row(
            nombre_importador=' TALLER "SUR" ',
            num_item=3,
            arancel_monto=None,
            fob_total_usd=None,
        ),
        make_row(divisa=None),
        make_row(arancel_concepto=None, arancel_monto=None),
        make_row(fecha=" 202312"),
    ]
    assert_same_rows(
        parse_scanned_records(scan_reports(spark, str(tmp_path))).collect(),
        [r.values() for r in expected],
    )


@pytest.mark.parametrize(
    "header",
    [
        HEADER,
        [make_report_line(), HEADER[1]],
        [HEADER[0], make_report_line()],
        ["x" * 5000, make_report_line()],
        ["", ""],
    ],
)
def test_skips_exactly_two_header_lines_regardless_of_content(
    spark, many_tasks, tmp_path, header
):
    write_report(
        tmp_path,
        "202401",
        [make_report_line(num_item=number) for number in range(100, 160)],
        header,
    )
    write_report(tmp_path, "202402", [make_report_line(num_item=160)])
    records_df = parse_scanned_records(scan_reports(spark, str(tmp_path)))
    assert sorted(record.num_item for record in records_df.collect()) == list(
        range(100, 161)
    )


def test_converted_months_are_skipped_unless_forced(spark, tmp_path):
    reports_dir = tmp_path / "reports"
    monthly_dir = tmp_path / "monthly"
    write_report(reports_dir, "202401", [make_report_line()])
    assert list(convert_reports(spark, str(reports_dir), str(monthly_dir))) == [
        "202401"
    ]
    write_report(reports_dir, "202401", [make_report_line(num_item=2)])
    write_report(reports_dir, "202402", [make_report_line("202402")])
    assert list(convert_reports(spark, str(reports_dir), str(monthly_dir))) == [
        "202402"
    ]
    assert read_parquet_rows(monthly_dir / "impo_202401", "num_item") == [(1,)]
    assert list(
        convert_reports(spark, str(reports_dir), str(monthly_dir), force=True)
    ) == ["202401", "202402"]
    assert read_parquet_rows(monthly_dir / "impo_202401", "num_item") == [(2,)]


def test_interrupted_conversion_preserves_completed_months(
    spark, tmp_path, monkeypatch, stop_once
):
    reports_dir = tmp_path / "reports"
    monthly_dir = str(tmp_path / "monthly")
    for period in ("202401", "202402"):
        write_report(reports_dir, period, [make_report_line(period)])
    monkeypatch.setattr(convert, "MONTHS_PER_JOB", 1)
    with stop_once(convert, "write_monthly_files", after=True):
        convert_reports(spark, str(reports_dir), monthly_dir)
    assert list(list_monthly_files(spark, monthly_dir)) == ["202401"]
    assert list(convert_reports(spark, str(reports_dir), monthly_dir)) == ["202402"]


def test_strict_conversion_rejects_whole_files(spark, tmp_path, caplog):
    reports_dir = tmp_path / "reports"
    output_dir = str(tmp_path / "out")

    def run_conversion(force=False):
        converted_df = convert_reports_strictly(
            spark, str(reports_dir), output_dir, force
        ).rows
        return sorted(converted_df.select("file_path", "line_no", "divisa").collect())

    wrong_field_count_lines = [
        make_report_line(num_item="x") + "'surplus",
        make_report_line().rsplit("'", 1)[0],
    ]
    write_report(
        reports_dir / "año",
        "202401",
        [make_report_line(divisa=""), *wrong_field_count_lines],
    )
    write_report(
        reports_dir / "b",
        "202401",
        [make_report_line(), make_report_line(num_item="3.0")],
    )
    assert run_conversion() == [("año/impo_202401.lst", 3, "")]
    assert "Refused b/impo_202401.lst: line 4" in caplog.text

    write_report(
        reports_dir / "año", "202401", [make_report_line(arancel_monto="12,50")]
    )
    write_report(reports_dir / "b", "202401", [make_report_line()])
    assert run_conversion() == [
        ("año/impo_202401.lst", 3, ""),
        ("b/impo_202401.lst", 3, "DOL"),
    ]
    assert run_conversion(force=True) == [("b/impo_202401.lst", 3, "DOL")]


def test_strict_conversion_publishes_many_files_with_one_move(
    spark, tmp_path, monkeypatch
):
    reports_dir = tmp_path / "reports 1%"
    output_dir = str(tmp_path / "out")
    dir_names = [f"año {number}%20+" for number in range(300)]
    for name in dir_names[:200]:
        write_report(
            reports_dir / name,
            "202401",
            [make_report_line()],
            header=[make_report_line(num_item="x")] * 2,
        )
    convert_reports_strictly(spark, str(reports_dir), output_dir)
    for name in dir_names:
        write_report(reports_dir / name, "202401", ["", make_report_line()])

    move_calls, original_move = [], files.move
    monkeypatch.setattr(
        files, "move", lambda *args: move_calls.append(original_move(*args))
    )
    rows = (
        convert_reports_strictly(spark, str(reports_dir), output_dir)
        .rows.select("file_path", "line_no")
        .collect()
    )
    assert_same_rows(
        rows,
        [
            (f"{name}/impo_202401.lst", 3 + (index >= 200))
            for index, name in enumerate(dir_names)
        ],
    )
    assert len(move_calls) == 1


def test_rejected_lines_are_quarantined(spark, tmp_path):
    write_report(tmp_path / "reports", "202401", [make_report_line(), "torn line"])
    audit_df = audit_lines(
        number_lines(scan_reports(spark, str(tmp_path / "reports"))), str(tmp_path)
    )
    assert audit_df.select(
        "record_count", "rejected_count", "is_complete"
    ).collect() == [(1, 1, True)]
    quarantined_rows = read_parquet_rows(
        tmp_path / "rejected_lines", "file_path", "line_no", "line_text"
    )
    assert quarantined_rows == [("impo_202401.lst", 4, "torn line")]


def test_unpack_continues_after_invalid_archives_and_skips_already_extracted(
    spark, tmp_path, caplog
):
    archives_dir = tmp_path / "mis archivos"
    reports_dir = tmp_path / "informes ñ"
    text = "ñandú\n\n𝒵\n"
    members = {
        "total_impo_202401.lst": "x",
        "d/IMPO_2024_01.TXT": text,
        "impo_202401.lst": "x",
    }
    write_archive(archives_dir / "a/202401.zip", members)
    write_archive(archives_dir / "202402.zip", {"impo_agregado_2024_2.lst": "x"})
    write_archive(archives_dir / "202403.zip", {})
    (archives_dir / "202404.zip").write_text("<html>Error</html>" * 100)
    corrupt_archive = write_archive(
        archives_dir / "202405.zip", {"impo_202405.lst": "intact"}
    )
    corrupt_archive.write_bytes(
        corrupt_archive.read_bytes().replace(b"intact", b"broken")
    )
    write_archive(archives_dir / "202406.zip", {"../../impo_202406.lst": "x\n"})
    (archives_dir / "202407.zip").touch()

    def run_unpack():
        outcomes_df = unpack_archives(spark, str(archives_dir), str(reports_dir))
        return sorted(
            outcomes_df.select(
                "periodo", "outcome", "line_count", "char_count"
            ).collect()
        )

    assert run_unpack() == [
        ("202401", "extracted", 3, 6),
        ("202402", "aggregated_only", None, None),
        ("202403", "no_report", None, None),
        ("202404", "invalid", None, None),
        ("202405", "invalid", None, None),
        ("202406", "extracted", 1, 1),
        ("202407", "invalid", None, None),
    ]
    extracted_files = {
        str(path.relative_to(reports_dir)): path.read_text()
        for path in reports_dir.rglob("*")
        if path.is_file()
    }
    assert extracted_files == {
        "a/202401/impo_202401.lst": text,
        "202406/impo_202406.lst": "x\n",
    }
    assert "202402.zip has only an aggregated report" in caplog.text
    assert "202404.zip is not a valid ZIP archive" in caplog.text
    assert [period for period, outcome, *_ in run_unpack() if outcome == "skipped"] == [
        "202401",
        "202406",
    ]


def test_period_filter_selects_and_validates_periods(caplog):
    published_periods = ["202403", "202401", "202402", "202312"]
    assert PeriodFilter().among(published_periods) == sorted(published_periods)
    assert PeriodFilter("202401", "202402").among(published_periods) == [
        "202401",
        "202402",
    ]
    assert PeriodFilter(first="202401", only=["202312", "202403", "202409"]).among(
        published_periods
    ) == ["202403"]
    assert "not published: 202409" in caplog.text
    with pytest.raises(ValueError, match="YYYYMM"):
        PeriodFilter(only=["202413"])


def test_choose_source_prefers_latest_monthly_file_over_history(spark, tmp_path):
    monthly_dir = str(tmp_path)
    history_dir = str(tmp_path / "impo.parquet")
    with pytest.raises(MissingInput, match="neither"):
        choose_source(spark, monthly_dir, history_dir)
    make_dataframe(spark, [make_row("202512")]).write.parquet(history_dir)
    assert choose_source(spark, monthly_dir, history_dir).name == "history"
    for name in ("impo_202401", "impo_202402.parquet", "impo_backup", "impo_2024031"):
        make_dataframe(spark, [make_row()]).drop("periodo").write.parquet(
            f"{monthly_dir}/{name}"
        )
    source = choose_source(spark, monthly_dir, history_dir)
    assert (source.name, source.rows.select("periodo").collect()) == (
        "202402",
        [("202402",)],
    )
