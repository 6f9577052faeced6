"""Test that approximate aggregates stay within their error bounds and iterated price bands match brute force."""

import math
import random

import pytest
from pyarrow.dataset import write_dataset

from quayside.expected_sql import ITEMS, MONTH, YEAR
from quayside.plans.analysis import queries, sketches
from quayside.plans.analysis.expected_sql import UNIT_PRICES
from tests.brute_force import group_by_key, compute_trimmed_band
from tests.builders import make_arrow_table, make_row
from tests.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write more distinct values than the sketches can track exactly, with importers at and below the heavy-hitter threshold."""
    names = (
        ["HOT"] * 20_000
        + ["JUST ENOUGH"] * 600
        + ["TOO FEW"] * 299
        + [f"NAME {n}" for n in range(39_101)]
    )
    rows = [
        make_row(
            f"20240{n % 3 + 1}",
            f"D{n}",
            nombre_importador=name,
            fob_unitario_usd=n * 7919 % 60_001 + 1.0,
        )
        for n, name in enumerate(names)
    ]
    out_dir = tmp_path_factory.mktemp("varied")
    # Write multiple files so Spark runs multiple tasks and has to merge their sketches.
    shuffled_table = make_arrow_table("impo", random.Random(6).sample(rows, len(rows)))
    write_dataset(
        shuffled_table,
        out_dir / "impo.parquet",
        format="parquet",
        max_rows_per_file=15_000,
        max_rows_per_group=15_000,
    )
    return str(out_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "varied_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir, tmp_path):
    exact_counts_sql = f"""
        SELECT last_period, span, count(*), count(DISTINCT nombre_importador), count(DISTINCT destinacion),
               count(DISTINCT pos_ncm)
        FROM (SELECT DISTINCT periodo AS last_period, {MONTH} AS last_month, unnest([1, 12]) AS span FROM impo)
        JOIN impo ON {MONTH} BETWEEN last_month - to_months(span - 1) AND last_month GROUP BY ALL ORDER BY ALL
    """
    result_df = queries.approx_distinct_counts(spark, data_dir, str(tmp_path))
    assert all(sketches.MONTH_SKETCHES in path for path in result_df.inputFiles())
    for estimated, exact in zip(
        sorted(result_df.collect()),
        fetch_sql_rows(data_dir, exact_counts_sql),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    fob_sql = f"SELECT left(pos_ncm, 4), fob FROM {ITEMS} WHERE fob IS NOT NULL AND pos_ncm IS NOT NULL ORDER BY fob"
    fob_by_heading = group_by_key(fetch_sql_rows(data_dir, fob_sql))
    result = queries.approx_tariff_quartiles(spark, data_dir).collect()
    assert sorted(r[:2] for r in result) == sorted(
        (heading, len(values)) for heading, values in fob_by_heading.items()
    )
    for heading, item_count, q1, median, q3, lower_fence, upper_fence in result:
        for estimate, quantile in [(q1, 0.25), (median, 0.5), (q3, 0.75)]:
            min_rank = max(math.floor((quantile - 0.01) * item_count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * item_count) + 1, item_count)
            assert (
                fob_by_heading[heading][min_rank - 1]
                <= estimate
                <= fob_by_heading[heading][max_rank - 1]
            )
        assert q1 <= median <= q3
        assert (lower_fence, upper_fence) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )


def test_heavy_hitters_include_all_frequent_importers_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts_sql = f"""
        SELECT {YEAR} AS year_no, nombre_importador, count(*), sum(count(*)) OVER (PARTITION BY year_no)
        FROM impo WHERE nombre_importador IS NOT NULL GROUP BY 1, 2
    """
    exact_counts = {
        (year, name): (count, year_total)
        for year, name, count, year_total in fetch_sql_rows(data_dir, exact_counts_sql)
    }
    heavy_hitters = {
        r[:2]: r[2:] for r in queries.approx_heavy_importers(spark, data_dir).collect()
    }
    assert {
        key
        for key, (count, year_total) in exact_counts.items()
        if count * 100 >= year_total
    } <= heavy_hitters.keys()
    for key, (estimate, reported_total) in heavy_hitters.items():
        count, year_total = exact_counts[key]
        assert reported_total == year_total and count * 200 >= year_total
        assert abs(estimate - count) <= math.ceil(0.001 * year_total)


def test_price_bands_match_brute_force(spark, data_dir):
    prices = group_by_key(
        ((tariff, unit), price)
        for *_, tariff, unit, price in fetch_sql_rows(data_dir, UNIT_PRICES)
    )
    expected = [
        (*product, *compute_trimmed_band(values)) for product, values in prices.items()
    ]
    assert_same_rows(queries.iterated_price_bands(spark, data_dir).collect(), expected)
