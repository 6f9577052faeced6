"""Tests that models beat their baselines on holdout data, avoid leakage, and handle edge cases and missing input."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from quayside.errors import JobError
from quayside.expected_sql import ITEMS, LAST_MONTH, MONTH, items
from quayside.operators import fitting
from quayside.plans.dashboard.expected_sql import DASHBOARD_SELECTION_EVOLUTION
from quayside.plans.models import queries
from quayside.plans.models.companies import HOLDOUT_START, classify_names
from quayside.plans.models.forecast import forecast_sectors
from quayside.plans.models.transport import impute_transport
from quayside.plans.models.values import score_items
from quayside.sources.tables import load_history, load_table
from tests.awkward_tables import LOOKUP_TABLES
from tests.brute_force import group_by_key
from tests.builders import make_dataframe, utc_datetime, make_row
from tests.compare import assert_same_rows, fetch_sql_rows

IS_RECENT = f"{MONTH} > {LAST_MONTH} - INTERVAL 12 MONTH"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def with_modified_recent_months(spark, data_dir, **overrides):
    """Return the history with the given columns overridden in its last twelve months."""
    ((first_recent_period,),) = fetch_sql_rows(
        data_dir, f"SELECT min(periodo) FROM impo WHERE {IS_RECENT}"
    )
    is_recent = col("periodo") >= first_recent_period
    override_columns = {
        name: when(is_recent, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return load_history(spark, data_dir).withColumns(override_columns)


def test_company_model(spark, data_dir, sample_dir):
    labels_sql = """
        WITH checks AS (SELECT *, upper(trim(importer_name, ' ')) AS name FROM importer_reviews)
        SELECT name, CASE WHEN is_company IS NULL THEN 'unreviewed'
                          WHEN reviewed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'holdout' ELSE 'train' END,
               is_company
        FROM (SELECT name FROM checks UNION SELECT upper(trim(nombre_importador, ' ')) FROM impo)
        LEFT JOIN (
            SELECT DISTINCT ON (name) * FROM checks
            WHERE is_company IS NOT NULL ORDER BY reviewed_at DESC, review_id DESC
        ) USING (name)
        WHERE name IS NOT NULL
    """
    result = queries.company_name_model(spark, data_dir).collect()
    assert_same_rows([r[:3] for r in result], fetch_sql_rows(data_dir, labels_sql))
    assert all(
        0 <= r.company_score <= 1 and r.predicted_company == (r.company_score >= 0.5)
        for r in result
    )
    holdout_matches = [
        r.predicted_company == r.reviewed_company
        for r in result
        if r.split_name == "holdout"
    ]
    assert len(holdout_matches) >= 50 or data_dir != sample_dir
    if len(holdout_matches) >= 50:
        assert np.mean(holdout_matches) >= (
            0.92 if len(holdout_matches) >= 200 else 0.8
        )


def test_holdout_labels_do_not_leak_into_company_scores(spark, sample_dir):
    history_df = load_history(spark, sample_dir)
    reviews_df = load_table(spark, sample_dir, "importer_reviews")
    flipped_df = reviews_df.withColumn(
        "is_company", col("is_company") != (col("reviewed_at") >= HOLDOUT_START)
    )
    score_dfs = (
        classify_names(history_df, labels_df).select("importer", "company_score")
        for labels_df in (reviews_df, flipped_df)
    )
    assert_same_rows(*(df.collect() for df in score_dfs))


@pytest.mark.parametrize(("verdict", "score"), [(None, 0.5), (True, 1.0), (False, 0.0)])
def test_company_scores_are_constant_with_fewer_than_two_classes(spark, verdict, score):
    reviews_df = make_dataframe(
        spark, [(1, "SUR", verdict, utc_datetime(2024, 1, 1))], "importer_reviews"
    )
    assert [
        r.company_score
        for r in classify_names(
            make_dataframe(spark, [make_row()]), reviews_df
        ).collect()
    ] == [score, score]


def test_transport_model(spark, data_dir, sample_dir):
    splits_sql = f"""
        SELECT destinacion, CASE WHEN mode_code IS NULL THEN 'missing' WHEN {IS_RECENT} THEN 'holdout' END, mode_code
        FROM {items("destinacion")} LEFT JOIN transport_modes ON mode_code = trim(medio_transporte, ' ')
    """
    declarations = fetch_sql_rows(data_dir, splits_sql)
    train_label_counts = Counter(
        code for _, split, code in declarations if split is None
    )
    result = queries.transport_imputation(spark, data_dir).collect()
    assert_same_rows([r[:3] for r in result], [d for d in declarations if d[1]])
    assert all(
        r.predicted_code in (train_label_counts or [None]) and 0 <= r.confidence <= 1
        for r in result
    )
    holdout_rows = [r for r in result if r.split_name == "holdout"]
    assert len(holdout_rows) >= 200 or data_dir != sample_dir
    if len(holdout_rows) >= 200:
        majority_class_accuracy = np.mean(
            [
                r.known_code == train_label_counts.most_common(1)[0][0]
                for r in holdout_rows
            ]
        )
        assert (
            np.mean([r.known_code == r.predicted_code for r in holdout_rows])
            >= majority_class_accuracy + 0.15
        )


def test_holdout_labels_do_not_leak_into_transport_predictions(spark, small_dir):
    modes_df = load_table(spark, small_dir, "transport_modes")
    codes = [mode.mode_code for mode in modes_df.collect()]
    history_dfs = [
        with_modified_recent_months(spark, small_dir, medio_transporte=lit(code))
        for code in (max(codes), None)
    ]
    prediction_dfs = (
        impute_transport(df, modes_df).drop("split_name", "known_code")
        for df in history_dfs
    )
    assert_same_rows(*(df.collect() for df in prediction_dfs))


def test_value_model(spark, data_dir, sample_dir):
    valid_items_sql = f"""
        SELECT destinacion, num_item, fob, cant_unidad_medida, {IS_RECENT}
        FROM {ITEMS} WHERE fob > 0 AND cant_unidad_medida > 0 AND pos_ncm IS NOT NULL
    """
    items_by_recency = group_by_key(
        (item[4], item[:4]) for item in fetch_sql_rows(data_dir, valid_items_sql)
    )
    result = queries.item_value_model(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in result], [item[:3] for item in items_by_recency[True]]
    )
    assert all(
        0 < r.expected_usd < np.inf and r.value_ratio == r.fob_usd / r.expected_usd
        for r in result
    )
    assert len(result) >= 500 or data_dir != sample_dir
    if len(result) >= 500:
        median_unit_price = np.median(
            [fob / quantity for *_, fob, quantity in items_by_recency[False]]
        )
        baseline_error = np.median(
            [
                abs(np.log(fob / quantity / median_unit_price))
                for *_, fob, quantity in items_by_recency[True]
            ]
        )
        assert (
            np.median([abs(np.log(r.value_ratio)) for r in result])
            <= baseline_error / 2
        )


def test_holdout_declared_values_do_not_leak_into_expected_values(spark, small_dir):
    inflated_columns = {
        name: col(name) * 1000
        for name in ("fob_unitario_usd", "fob_total_usd", "arancel_monto")
    }
    history_dfs = [
        load_history(spark, small_dir),
        with_modified_recent_months(spark, small_dir, **inflated_columns),
    ]
    assert_same_rows(
        *(
            score_items(df).select("destinacion", "num_item", "expected_usd").collect()
            for df in history_dfs
        )
    )


def test_unseen_goods_are_scored_unless_training_set_is_empty(spark):
    recent_row = make_row(
        "202501", "NEW", pos_ncm="0101.10.00", pais_origen=None, cant_unidad_medida=3.0
    )
    assert score_items(make_dataframe(spark, [recent_row])).first().expected_usd is None
    assert score_items(
        make_dataframe(spark, [make_row("202401"), recent_row])
    ).first().expected_usd == pytest.approx(30, rel=0.01)


def test_importer_segments(spark, data_dir, sample_dir):
    purchases_sql = f"""
        SELECT nombre_importador, coalesce(sector_name, 'Otros'), fob FROM {ITEMS}
        LEFT JOIN sectors
          ON TRY_CAST(regexp_extract(pos_ncm, '^[0-9][0-9]') AS INT) BETWEEN first_chapter AND last_chapter
        WHERE fob > 0 AND nombre_importador IS NOT NULL QUALIFY count(*) OVER (PARTITION BY nombre_importador) >= 5
    """
    purchases_by_importer = group_by_key(
        (name, (sector, fob))
        for name, sector, fob in fetch_sql_rows(data_dir, purchases_sql)
    )
    result = queries.importer_segments(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in result],
        [
            (name, len(purchases), sum(fob for _, fob in purchases))
            for name, purchases in purchases_by_importer.items()
        ],
    )
    assert len(result) >= 100 or data_dir != sample_dir
    if not result:
        return
    sectors = sorted(
        {
            sector
            for purchases in purchases_by_importer.values()
            for sector, _ in purchases
        }
    )
    sector_shares = np.array(
        [
            [
                sum(group_by_key(purchases_by_importer[r.importer])[sector]) / r.fob_usd
                for sector in sectors
            ]
            for r in result
        ]
    )
    segments = np.array([r.segment_no for r in result])
    centroid_distances = {
        n: np.linalg.norm(
            sector_shares - sector_shares[segments == n].mean(axis=0), axis=1
        )
        for n in set(segments)
    }
    assigned_distances = np.array(
        [centroid_distances[segment][index] for index, segment in enumerate(segments)]
    )
    assert [r.distance for r in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert (
        np.mean(
            assigned_distances
            <= np.min(list(centroid_distances.values()), axis=0) + 1e-12
        )
        >= 0.95
    )
    if len(result) >= 100:
        assert set(segments) == set(range(1, 9))
        assert (assigned_distances**2).sum() <= (
            (sector_shares - sector_shares.mean(axis=0)) ** 2
        ).sum() / 2


def test_sector_forecast(spark, data_dir, sample_dir):
    monthly_fob_sql = f"""
        SELECT selection, month_start, fob_mn * 1e6 FROM ({DASHBOARD_SELECTION_EVOLUTION})
        WHERE dimension_name = 'sector' AND selection <> 'Todos los rubros'
    """
    actuals = {
        (sector, month): fob
        for sector, month, fob in fetch_sql_rows(data_dir, monthly_fob_sql)
    }
    result = queries.sector_forecast(spark, data_dir).collect()
    phase_counts = Counter((r.sector, r.phase) for r in result)
    assert phase_counts == {
        (sector, phase): 12 for sector, _ in actuals for phase in ("backtest", "future")
    }
    assert all(
        0 <= r.forecast_usd < np.inf and (r.actual_usd is None) == (r.phase == "future")
        for r in result
    )
    backtest_rows = [r for r in result if r.phase == "backtest"]
    assert [r.actual_usd for r in backtest_rows] == pytest.approx(
        [actuals.get(r[:2], 0) for r in backtest_rows]
    )
    if data_dir == sample_dir:
        prior_year_actuals = [
            actuals.get(
                (r.sector, r.month_start.replace(year=r.month_start.year - 1)), 0
            )
            for r in backtest_rows
        ]
        seasonal_naive_error = sum(
            abs(r.actual_usd - prior_year_usd)
            for r, prior_year_usd in zip(backtest_rows, prior_year_actuals)
        )
        assert (
            sum(abs(r.actual_usd - r.forecast_usd) for r in backtest_rows)
            <= seasonal_naive_error
        )


def test_holdout_months_do_not_leak_into_backtest(spark, small_dir):
    sectors_df = load_table(spark, small_dir, "sectors")
    history_dfs = [
        with_modified_recent_months(
            spark, small_dir, fob_unitario_usd=col("fob_unitario_usd") * factor
        )
        for factor in (1, 50)
    ]
    backtest_dfs = (
        forecast_sectors(df, sectors_df).filter("phase = 'backtest'").drop("actual_usd")
        for df in history_dfs
    )
    assert_same_rows(*(df.collect() for df in backtest_dfs))


def test_forecast_captures_trend_and_per_sector_seasonality(spark):
    def compute_fob(tariff, month):
        peak_month = 3 if tariff == "0101" else 9
        return 1.1 ** (month.year + month.month / 12 - 2019) * (
            300.0 if month.month == peak_month else 100.0
        )

    tariff_by_sector = {"Agro": "0101", "Máquinas": "8504"}
    months = [
        date(year, month, 1) for year in range(2019, 2025) for month in range(1, 13)
    ]
    rows = [
        make_row(
            f"{month:%Y%m}",
            f"{month}{tariff}",
            pos_ncm=tariff,
            fob_unitario_usd=compute_fob(tariff, month),
        )
        for month in months
        for tariff in tariff_by_sector.values()
    ]
    result = forecast_sectors(
        make_dataframe(spark, rows),
        make_dataframe(spark, LOOKUP_TABLES["sectors"], "sectors"),
    ).collect()
    assert [r.forecast_usd for r in result] == pytest.approx(
        [compute_fob(tariff_by_sector[r.sector], r.month_start) for r in result]
    )


def test_forecast_is_robust_to_single_outlier_month(spark):
    periods = [
        f"{year}{month:02d}" for year in range(2019, 2026) for month in range(1, 13)
    ]
    rows = [
        make_row(
            period, period, fob_unitario_usd=5000.0 if period == "202306" else 100.0
        )
        for period in periods
    ]
    result = forecast_sectors(
        make_dataframe(spark, rows), make_dataframe(spark, [], "sectors")
    ).collect()
    assert [r.forecast_usd for r in result] == pytest.approx([100] * 24, rel=0.05)


@pytest.mark.parametrize(
    "query",
    [
        queries.company_name_model,
        queries.transport_imputation,
        queries.importer_segments,
    ],
)
def test_fit_raises_when_iteration_limit_is_reached(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.setattr(fitting, "RUNAWAY_ITERATIONS", 1)
    with pytest.raises(JobError, match="did not converge"):
        query(spark, small_dir)
