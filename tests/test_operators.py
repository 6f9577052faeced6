"""Test distributed operators against brute-force results, using low thresholds to exercise the hot-key paths."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from quayside.operators.components import connected_components
from quayside.operators.items import (
    IMPORTER_ITEM_KEY,
    ITEM_KEY,
    MONTH_ITEM_KEY,
    OFFICE_ITEM_KEY,
    aggregate_items,
)
from quayside.operators.joins import null_safe_join, salted_join
from quayside.operators.quantiles import (
    is_amount_outlier,
    exact_quartiles,
    with_sorted_positions,
)
from quayside.operators.sequence import count_adjacent_matches
from quayside.operators.similarity import find_similar_sets
from quayside.operators.spelling import build_one_edit_edges
from quayside.operators.trimming import trim_outliers
from tests.brute_force import (
    edit_distance,
    group_by_key,
    find_connected_components,
    compute_trimmed_band,
)
from tests.builders import make_dataframe, make_row
from tests.compare import assert_same_rows


def table(spark, rows, *columns):
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns))


@pytest.fixture(scope="module")
def prices():
    rng = random.Random(3)
    groups = {
        "hot": [rng.lognormvariate(3, 0.6) for _ in range(600)] + [20.0] * 200,
        "equal": [0.1] * 40,
        "nearly equal": [0.3] * 30 + [0.1 + 0.2, 0.31],
        "shrinks below eight": [0.001, 10.0, 10.5, 11.0, 11.5, 12.0, 15.0, 900.0],
        "too small": [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 500.0],
        "single": [4.0],
    }
    return groups, [
        (name, value, index)
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]


def test_aggregate_items_groups_by_each_item_key(spark):
    rows = [
        make_row(),
        make_row(arancel_concepto="415"),
        make_row("202402"),
        make_row(adu="002"),
        make_row(nombre_importador="SUR S.A."),
    ]
    history_df = make_dataframe(
        spark,
        [
            *rows,
            make_row(num_item=None, fob_unitario_usd=None),
            make_row(num_item=None, fob_unitario_usd=1.0),
        ],
    )
    totals = [
        aggregate_items(history_df, key).agg(F.sum("fob_usd")).first()[0]
        for key in (ITEM_KEY, MONTH_ITEM_KEY, OFFICE_ITEM_KEY, IMPORTER_ITEM_KEY)
    ]
    assert totals == [101, 201, 201, 201]


@pytest.mark.parametrize("task_rows", [0, 35, 10_000])
def test_exact_quartiles(spark, many_tasks, prices, task_rows):
    groups, rows = prices
    result = exact_quartiles(
        table(spark, rows, "key", "value", "id"), ["key"], "value", task_rows
    )
    expected = [
        (name, len(values), *np.quantile(values, [0.25, 0.75]).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_quartile_paths_match_exactly_and_iqr_bounds_are_inclusive(spark):
    rng = random.Random(6)
    groups = [[264, 488, 1048, 2032, 3120]] + [
        sorted(rng.sample(range(8, 10**9, 8), 5)) for _ in range(300)
    ]
    rows, expected = [], []
    for key, (_, b, c, d, e) in enumerate(groups):
        q1, q3 = (3 * b + c) // 4, (d + 3 * e) // 4
        low = (5 * q1 - 3 * q3) // 2
        high = (5 * q3 - 3 * q1) // 2
        for index, cents in enumerate([*groups[key], high + key % 2]):
            rows.append((key, cents / 100, index))
            expected += [] if low <= cents <= high else [(key, index)]
    assert rows[5] == (0, 61.78, 5)
    amounts_df = table(spark, rows, "key", "value", "id")
    small_path_df, large_path_df = (
        exact_quartiles(amounts_df, ["key"], "value", task_rows) for task_rows in (6, 0)
    )
    assert sorted(small_path_df.collect()) == sorted(large_path_df.collect())
    outliers_df = amounts_df.join(small_path_df, "key").where(
        is_amount_outlier(col("value"), col("q1"), col("q3"))
    )
    assert sorted(outliers_df.select("key", "id").collect()) == expected


@pytest.mark.parametrize("task_rows", [0, 35, 10_000])
def test_trim_outliers(spark, prices, task_rows):
    groups, rows = prices
    expected = [
        (name, *compute_trimmed_band(values)) for name, values in groups.items()
    ]
    assert max(passes for _, _, _, passes, *_ in expected) >= 3
    result = trim_outliers(
        table(spark, rows, "key", "value", "id"), ["key"], "value", 8, task_rows
    )
    assert_same_rows(result.collect(), expected)


def test_equal_values_get_distinct_positions(spark, many_tasks):
    df = spark.range(900).select(lit("hot").alias("key"), lit(1.0).alias("value"), "id")
    assert sorted(
        r.position for r in with_sorted_positions(df, ["key"], "value").collect()
    ) == list(range(900))


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_counts_adjacent_matches_across_blocks_and_files(spark, many_tasks, block_rows):
    rng = random.Random(5)
    rows = [
        (file, 3 * line, rng.randrange(5))
        for file, size in enumerate([1, 90, 12])
        for line in range(size)
    ]
    decreases_by_file = group_by_key(
        (row[0], row[2] < prev_row[2]) for prev_row, row in pairwise([rows[0], *rows])
    )
    shuffled_df = table(spark, rng.sample(rows, len(rows)), "file", "line", "value")
    result = count_adjacent_matches(
        shuffled_df,
        ["file"],
        "line",
        col("value"),
        {"down": lambda a, b: b < a},
        block_rows,
    )
    assert_same_rows(
        result.collect(),
        [(file, len(flags), sum(flags)) for file, flags in decreases_by_file.items()],
    )


def test_null_safe_join_matches_null_keys(spark):
    left = spark.sql(
        "VALUES ('a', NULL, 1), (NULL, NULL, 2), ('a', 1, 3) AS t(k, n, x)"
    )
    right = spark.sql("VALUES ('a', NULL, 4), (NULL, 1, 5) AS t(k, n, y)")
    expected = [
        ("a", None, 1, 4),
        (None, None, 2, None),
        ("a", 1, 3, None),
        (None, 1, None, 5),
    ]
    assert_same_rows(
        null_safe_join(left, right, ["k", "n"], "full").collect(), expected
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, many_tasks, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(120).select(greatest("id", lit(100)).alias("key"), "id")
    left = skewed_df.toDF("key", "a")
    right = skewed_df.toDF("key", "b")
    result = (
        salted_join(left, right, "key", "a", slice_rows=5)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows([r[:3] for r in result], left.join(right, "key").collect())
    assert (
        max(map(len, group_by_key((r.task, r) for r in result).values()))
        < len(result) / 2
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(600), 600)
    chain_edges = list(pairwise(nodes[:200]))
    star_edges = [(nodes[200], node) for node in nodes[200:400]]
    edges = (
        chain_edges
        + star_edges
        + star_edges
        + [tuple(rng.sample(nodes[400:], 2)) for _ in range(120)]
    )
    expected = [
        (node, component_id)
        for node, component_id in find_connected_components(edges).items()
        if node != component_id
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "a", "b")).collect(), expected
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(2)
    dense_texts = {"".join(rng.choices("AÑ𝒵B", k=rng.randrange(9))) for _ in range(250)}
    # Cover every edit position with isolated pairs, so a third string cannot mask a missed match.
    isolated_texts = set()
    for length, position, replaced_chars in product((10, 11, 12), range(13), (0, 1)):
        original = "".join(rng.choices("CDEFGHIJ", k=length))
        isolated_texts |= {
            original,
            f"{original[:position]}X{original[position + replaced_chars :]}",
        }
    texts = sorted(dense_texts | isolated_texts)
    expected_edges = [
        (a, b) for a, b in combinations(texts, 2) if edit_distance(a, b) == 1
    ]
    edges = build_one_edit_edges(
        table(spark, zip(texts, texts), "node", "text"), "node", "text"
    ).collect()
    assert all(edit_distance(*edge) <= 1 for edge in edges)
    assert find_connected_components(edges) == find_connected_components(expected_edges)


@pytest.mark.parametrize(
    ("threshold", "paired_size"), [(0.5, 48), (0.5, 7), (0.2, 6), (0.7, 0), (1.0, 48)]
)
def test_similar_sets_finds_every_pair(spark, threshold, paired_size):
    rng = random.Random(8)
    sets = {
        f"o{n:03d}": set(rng.choices(range(24), range(1, 25), k=rng.randrange(1, 20)))
        for n in range(150)
    }
    sets |= {f"copy{n}": sets["o000"] for n in range(5)}
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    rows = [
        (set_id, str(element))
        for set_id, elements in sets.items()
        for element in elements
    ] * 2
    memberships_df = table(spark, [*rows, (None, "1"), ("o001", None)], "who", "what")
    assert_same_rows(
        find_similar_sets(
            memberships_df, "who", "what", threshold, 1, paired_size
        ).collect(),
        expected,
    )
