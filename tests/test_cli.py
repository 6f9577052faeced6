"""End-to-end CLI tests, from archive ingestion to exports."""

import shlex
import zipfile

import pytest

from quayside import cli
from quayside.catalog import QUERIES
from quayside.cli.parameters import parse_query_parameters
from quayside.errors import JobError
from quayside.plans.explorer.filters import Filters
from tests.awkward_tables import LOOKUP_TABLES
from tests.builders import make_report_line, write_report, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(command, status=0):
        assert cli.main(shlex.split(command)) == status
        return "".join(capsys.readouterr())

    return run_command


def test_monthly_pipeline_from_archive_to_exports(run, tmp_path):
    data_dir = tmp_path / "data"
    reports_dir = tmp_path / "reports"
    out_dir = tmp_path / "out"
    history_path = data_dir / "impo.parquet"
    write_tables(data_dir, **LOOKUP_TABLES)
    history_path.unlink()
    report_path = write_report(
        tmp_path,
        "202603",
        [
            make_report_line("202603"),
            make_report_line("202603", num_item=2, pos_ncm="4015.12.00"),
        ],
    )
    with zipfile.ZipFile(data_dir / "202603.zip", "w") as archive:
        archive.write(report_path, report_path.name)

    assert "neither a monthly file" in run(f"summary {data_dir}", status=1)
    assert "loaded" not in run(f"plan {data_dir}")
    assert "extracted" in run(f"unpack {data_dir} {reports_dir}")
    assert "true" in run(f"audit {reports_dir} {out_dir}")
    assert "200.0" in run(f"refresh {reports_dir} {history_path} {out_dir}")
    assert "in order" in run(f"verify {history_path}")
    assert "loaded" in run(f"plan {data_dir}")
    assert "cannot be forced" in run(
        f"update {reports_dir} {history_path} --force", status=1
    )

    assert "NORTE S.A." in run(f"summary {data_dir}")
    assert "arancel_monto" in run(f"columns {data_dir}")
    assert "|202603" in run(f"sql {data_dir} 'SELECT max(PERIODO) FROM impo'")
    assert "Norlandia" in run(
        f"sql {data_dir} 'FROM impo JOIN countries ON pais_origen = country_code SELECT *'"
    )
    assert "NORTE S.A." in run(
        f"export-importer {data_dir} {out_dir} norte --tariff 85"
    )
    assert "Choose from" in run(f"query {data_dir} nothing", status=1)
    assert "NORTE S.A." in run(f"query {data_dir} importer_search --set search=norte")
    assert "these names: year" in run(
        f"query {data_dir} tariff_ranking_year --set month=3", status=1
    )
    for command in [
        f"query {data_dir} yearly_totals --out {out_dir}",
        f"export-tariff {data_dir} {out_dir} 4015",
        f"month-table {data_dir} {out_dir} --month 202603",
        f"watchlist {data_dir} {out_dir}",
        f"demo {history_path} {out_dir}",
        f"explore {data_dir} {out_dir} --office 001 --office 002 --regime IC04 --tariff 85 --from-date 2026-01-15",
        f"dashboard {data_dir} {out_dir}",
        f"merge-items {reports_dir} {out_dir}/items",
    ]:
        run(command)
    selection_path = out_dir / "explorer_selection.sql"
    selection_path.write_text(selection_path.read_text().replace("'85'", "'40'"))
    assert "4015.12.00" in run(
        f"explore {out_dir} {out_dir} --year 2026 --sql-file {selection_path} --view items"
    )
    assert "explorer_items.csv" in run(f"unused {out_dir}")
    assert {path.name for path in out_dir.glob("[!_.]*")} == {
        "dashboard_dataset.csv",
        "dashboard_dataset.parquet",
        "dashboard_figures.json",
        "dashboard_pages",
        "explorer_items.csv",
        "explorer_selection.sql",
        "impo_by_year",
        "impo_compact",
        "impo_demo.parquet",
        "impo_ncm4015.parquet",
        "impo_norte_ncm85.csv",
        "impo_norte_ncm85.names.csv",
        "items",
        "items_202603.parquet",
        "monthly_figures",
        "rejected_lines",
        "watchlist_items.csv",
        "watchlist_summary.csv",
        "yearly_totals.parquet",
    }


def test_alternative_load_commands_produce_same_history(run, spark, tmp_path):
    reports_dir = tmp_path / "reports"
    monthly_dir = tmp_path / "monthly"
    write_report(
        reports_dir, "202401", [make_report_line(), make_report_line(num_item=2)]
    )
    run(f"convert {reports_dir} {monthly_dir} --to 202412")
    assert "|202401 " in run(f"summary {monthly_dir}")
    run(f"rebuild {monthly_dir} {tmp_path}/a/impo.parquet")
    run(f"load {reports_dir} {tmp_path}/b/impo.parquet --only 202401")
    run(f"watch {reports_dir} {tmp_path}/c/impo.parquet")
    run(f"split {tmp_path}/a/impo.parquet {tmp_path}")
    run(f"adopt {tmp_path}/impo_by_year {tmp_path}/d/impo.parquet")
    assert (
        len(
            {
                run(f"sql {tmp_path}/{name} 'SELECT * FROM impo ORDER BY num_item'")
                for name in "abcd"
            }
        )
        == 1
    )


def test_month_argument_is_validated_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["reload", "reports", "history", "--only", "202413"])
    assert "YYYYMM" in capsys.readouterr().err


def test_query_parameters_are_parsed_by_declared_type():
    settings = [
        "years=2024,2025",
        "offices=001,002",
        "first_period=2024-12-15",
        "last_period=202506",
        "view=cards",
    ]
    assert parse_query_parameters(QUERIES["explorer_session"], settings) == {
        "years": (2024, 2025),
        "view": "cards",
        "filters": Filters(
            offices=("001", "002"), first_period="202501", last_period="202506"
        ),
    }
    assert parse_query_parameters(QUERIES["dashboard_cross_filter"], ["members="]) == {
        "members": ()
    }
    assert all(parse_query_parameters(query, []) == {} for query in QUERIES.values())
    with pytest.raises(JobError, match="not valid"):
        parse_query_parameters(QUERIES["tariff_ranking_year"], ["year=last"])
