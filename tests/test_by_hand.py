"""Test reports against hand-calculated results on synthetic rows, and check that duplicate rows do not affect them."""

import pyarrow.parquet as pq
import pytest

from quayside.catalog import QUERIES
from quayside.plans.analysis import prices, trade, trends
from tests.awkward_tables import LOOKUP_TABLES
from tests.builders import make_dataframe, make_row, write_tables
from tests.compare import assert_same_rows


def history(spark, columns: str, rows: list[tuple]):
    """Build a history DataFrame with one item per tuple of column values."""
    return make_dataframe(
        spark,
        [
            make_row(num_item=n, **dict(zip(columns.split(), values)))
            for n, values in enumerate(rows)
        ],
    )


@pytest.mark.parametrize(("last", "outliers"), [(61.78, 0), (61.79, 1), (1e300, 1)])
def test_outlier_must_strictly_exceed_iqr_fence(spark, last, outliers):
    items_df = history(
        spark,
        "fob_unitario_usd",
        [(fob,) for fob in (2.64, 4.88, 10.48, 20.32, 31.2, last)],
    )
    assert prices.find_value_outliers(items_df, "8504").count() == outliers


def test_tax_burden_counts_each_item_once(spark):
    rows = [
        make_row(),
        make_row(arancel_monto=8.0),
        make_row(arancel_concepto="415", arancel_monto=None, pos_ncm="01"),
    ]
    rows += [
        make_row(num_item=2, arancel_concepto=None, fob_unitario_usd=300.0),
        make_row(num_item=3, fob_unitario_usd=None),
    ]
    labels_df = make_dataframe(spark, LOOKUP_TABLES["code_labels"], "code_labels")
    assert sorted(
        trade.compute_tax_burden(make_dataframe(spark, rows), labels_df).collect()
    ) == [
        (2024, "85", "010", "DERECHOS", 1, 8, 400, 0.02),
        (2024, "85", "415", "415", 1, 0, 400, 0),
    ]


def test_price_index_is_chained_and_resets_after_gap(spark):
    rows = [
        ("202001", "07", 10.0, 100.0),
        ("202101", "07", 15.0, 300.0),
        ("202101", "01", 1.0, 100.0),
    ]
    rows += [("202201", "07", 15.0, 450.0), ("202401", "07", 1.0, 9.0)]
    items_df = history(
        spark, "periodo unidad_medida cant_unidad_medida fob_unitario_usd", rows
    )
    assert_same_rows(
        trends.compute_price_index(
            items_df,
            make_dataframe(spark, LOOKUP_TABLES["sectors"], "sectors"),
            "201901",
        )
        .drop("sector")
        .collect(),
        [
            (2020, 0, 0.0, None, None, 100.0),
            (2021, 1, 0.75, 2.0, 1.5, 200.0),
            (2022, 1, 1.0, 1.5, 1.0, 300.0),
            (2024, 0, 0.0, None, None, 100.0),
        ],
    )


def test_detects_importer_switching_origin_and_back(spark):
    rows = [
        ("202001", "372", 30.0),
        ("202001", "310", 10.0),
        ("202201", "203", 5.0),
        ("202201", "372", 5.0),
    ]
    items_df = history(
        spark, "periodo pais_origen fob_unitario_usd", [*rows, ("202301", " 372", 8.0)]
    )
    assert sorted(
        trends.find_origin_switches(items_df).drop("importer", "ncm6").collect()
    ) == [
        (2022, 2020, "372", "203", 10, 0.75, 0.5, True),
        (2023, 2022, "203", "372", 8, 0.5, 1, False),
    ]


def test_cohort_retention_tracks_churn_and_reactivation(spark):
    rows = [
        ("202001", "NU?EZ"),
        ("202001", "SUR"),
        ("202201", " nuñez"),
        ("202301", None),
    ]
    assert sorted(
        trends.compute_cohort_retention(
            history(spark, "periodo nombre_importador", rows)
        ).collect()
    ) == [
        (2020, 2020, 2, 2, 0, 0, 1, 200),
        (2020, 2021, 2, 0, 0, 2, 0, None),
        (2020, 2022, 2, 1, 1, 0, 0.5, 100),
        (2020, 2023, 2, 0, 0, 1, 0, None),
    ]


@pytest.fixture(scope="module")
def repeated_dir(awkward_dir, tmp_path_factory):
    rows = pq.read_table(f"{awkward_dir}/impo.parquet").to_pylist()
    return write_tables(
        tmp_path_factory.mktemp("repeated"),
        impo=rows + rows[::2] + rows[::3],
        **LOOKUP_TABLES,
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "explorer_evolution",
        "import_price_index",
        "importer_cohorts",
        "item_value_outliers",
        "origin_switches",
        "tax_burden_by_chapter",
        "top_importers",
    ],
)
def test_duplicate_rows_do_not_affect_results(spark, awkward_dir, repeated_dir, name):
    assert_same_rows(
        QUERIES[name](spark, repeated_dir).collect(),
        QUERIES[name](spark, awkward_dir).collect(),
    )
