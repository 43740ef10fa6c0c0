"""Tests comparing the DataFrame operators with brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.operators import baskets, ordered
from marketloom.operators.components import connected_components
from marketloom.operators.distributions import (
    compute_histogram,
    estimate_kernel_density,
)
from marketloom.operators.joins import join_with_match_counts, lookup_join
from marketloom.operators.quantiles import compute_medians, summarize
from marketloom.operators.series import drop_empty_last_period
from tests.comparing import assert_rows_equal, rows


def test_lookup_join_preserves_rows_and_never_matches_null_keys(spark):
    facts_df = spark.createDataFrame(
        [("a",), ("a",), ("",), (None,), ("z",)], "key string"
    )
    lookup_df = spark.createDataFrame(
        [("a", 1), ("", 2), (None, 3)], "key string, value int"
    )
    matched = [("a", 1), ("a", 1), ("", 2)]
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, "key"), [*matched, (None, None), ("z", None)]
    )
    assert_rows_equal(lookup_join(facts_df, lookup_df, "key", "inner"), matched)


def test_join_with_match_counts_avoids_fan_out_on_hot_key(spark):
    skewed_df = spark.range(200_000).select(F.lit("hot").alias("key"))
    assert_rows_equal(
        join_with_match_counts(skewed_df, skewed_df, "key").agg(
            F.count("*"), F.sum("matches")
        ),
        [(200_000, 4 * 10**10)],
    )


@pytest.mark.parametrize("split", [False, True])
def test_window_aggregates_match_brute_force(spark, as_on_a_cluster, split):
    rng = random.Random(1)
    values = [None, *range(-5, 9)]
    data = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{step % 40}"]),
            step,
            rng.choice(values),
        )
        for step in range(400)
    ]
    aggregates = {
        "rows": ordered.count_preceding(),
        "sum": ordered.sum_preceding("value"),
        "max": ordered.max_preceding("value"),
        "min": ordered.min_preceding("value"),
        "total": ordered.sum_over_group("value"),
    }
    df = spark.createDataFrame(data, "key string, step int, value int")
    expected = []
    for key, step, value in data:
        group = [row for row in data if row[0] == key]
        preceding = [row[2] for row in group if row[1] > step]
        non_null = [x for x in preceding if x is not None]
        group_values = [row[2] for row in group if row[2] is not None]
        extremes = (max(non_null, default=None), min(non_null, default=None))
        total = sum(group_values) if group_values else None
        expected.append(
            (key, step, value, len(preceding), sum(non_null), *extremes, total)
        )
    assert_rows_equal(
        ordered.with_window_aggregates(
            df, ["key"], [F.desc("step")], aggregates, split
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("hot_key", "hot_rows"), [("hot", 100_001), (None, 100_001), ("hot", 9000)]
)
def test_detects_large_group_above_row_threshold(spark, hot_key, hot_rows):
    key = F.when(F.col("id") < hot_rows, hot_key).otherwise(F.col("id").cast("string"))
    df = spark.range(300_000).select(key.alias("key"))
    assert ordered.has_large_group(df, "key") == (hot_rows > ordered.LARGE_GROUP_ROWS)


@pytest.mark.parametrize("limit", [1, 100_000])
def test_medians_match_on_small_and_large_group_paths(spark, monkeypatch, limit):
    monkeypatch.setattr(ordered, "LARGE_GROUP_ROWS", limit)
    data = [
        ("a", 1.0, 7.0),
        ("a", 2.0, 7.0),
        ("a", 3.0, 7.0),
        ("a", 10.0, 0.0),
        (None, -4.0, 5.0),
    ]
    df = spark.createDataFrame(data, "key string, x double, y double")
    assert_rows_equal(
        compute_medians(df, "key", ["x", "y"]),
        [("a", 4, 2.5, 7.0), (None, 1, -4.0, 5.0)],
    )


def test_summarize_is_exact_and_skips_null_and_non_finite_values(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    values = [rng.choice([0.0, 1e9 + rng.random()]) for _ in range(500)]
    invalid_values = [None, float("nan"), float("inf")]
    df = spark.createDataFrame(
        [(value,) for value in values + invalid_values], "value double"
    )
    mean_and_median = (statistics.mean(values), statistics.median(values))
    assert_rows_equal(
        summarize(df),
        [(500, *mean_and_median, statistics.stdev(values), 0.0, max(values))],
    )


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(3).normal(size=300).tolist()
    counts, edges = np.histogram(values, bins=7)
    df = spark.createDataFrame(
        [(value,) for value in [*values, None, float("nan")]], "x double"
    )
    expected = zip(
        range(7), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist(), strict=True
    )
    assert_rows_equal(compute_histogram(df, "x", bins=7), expected, ordered=True)


def test_constant_column_fills_one_bin_and_has_no_density(spark):
    df = spark.createDataFrame([(4,)] * 3, "x int")
    assert_rows_equal(
        compute_histogram(df, "x", bins=2), [(0, 3.5, 4.0, 0), (1, 4.0, 4.5, 3)]
    )
    assert estimate_kernel_density(df, "x").isEmpty()


@pytest.mark.parametrize(
    ("amounts", "kept"),
    [([5, 0, 0], 2), ([5, None], 1), ([0, 5], 2), ([0], 0), ([], 0)],
)
def test_drops_at_most_one_trailing_empty_period(spark, amounts, kept):
    series_df = spark.createDataFrame(
        list(enumerate(amounts)), "period int, amount int"
    )
    trimmed_df = drop_empty_last_period(series_df, "period", "amount")
    assert_rows_equal(trimmed_df, list(enumerate(amounts))[:kept], ordered=True)


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    nodes = [f"n{n:04d}" for n in range(700)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:500]
    cycle = nodes[500:550]
    star = nodes[550:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*cycle, cycle[0]]),
        *[(star[0], leaf) for leaf in star] * 2,
        ("alone", "alone"),
        ("alone", None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), "a", "b"
    )
    assert_rows_equal(
        components_df,
        [
            (n, min(component))
            for component in (chain, cycle, star)
            for n in component
            if n != min(component)
        ],
    )


@pytest.fixture(params=["whole", "tiled"])
def shopping(request, spark, monkeypatch):
    """Return memberships and pair counts, with large overlapping baskets and a disjoint star graph."""
    if request.param == "tiled":
        monkeypatch.setattr(baskets, "TILE_ITEMS", 8)
        monkeypatch.setattr(ordered, "LARGE_GROUP_ROWS", 8)
    rng = random.Random(5)
    basket_items = [
        rng.sample(range(90), size)
        for size in [70, 40, 40, *rng.choices(range(1, 5), k=80)]
    ]
    basket_items += [[100, leaf] for leaf in range(101, 108)] + [[200]]
    data = [
        (f"b{n}", f"i{item}") for n, items in enumerate(basket_items) for item in items
    ]
    df = spark.createDataFrame(
        [*data, *data[:9], (None, "i1"), ("b1", None)], "b string, i string"
    )
    pair_counts = Counter(
        (f"i{a}", f"i{b}")
        for items in basket_items
        for a, b in itertools.permutations(items, 2)
    )
    return baskets.build_memberships(df, "b", "i"), pair_counts


def test_frequent_pairs_match_brute_force(shopping):
    memberships, pair_counts = shopping
    expected = [
        (a, b, count) for (a, b), count in pair_counts.items() if a < b and count >= 2
    ]
    assert_rows_equal(baskets.find_frequent_pairs(memberships), expected)


def test_neighbour_counts_match_brute_force(shopping):
    memberships, pair_counts = shopping
    assert_rows_equal(
        baskets.count_neighbours(memberships),
        Counter(a for a, _ in pair_counts).items(),
    )


def test_page_rank_matches_exact_solution(shopping):
    memberships, pair_counts = shopping
    weighted_degree = defaultdict(int)
    for (item, _), weight in pair_counts.items():
        weighted_degree[item] += weight
    items = sorted(weighted_degree)
    transition_matrix = np.array(
        [[pair_counts[a, b] / weighted_degree[b] for b in items] for a in items]
    )
    exact_ranks = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transition_matrix,
        np.full(len(items), 0.15 / len(items)),
    )

    ranked = sorted(rows(baskets.page_rank(memberships)))
    assert [row[:2] for row in ranked] == sorted(weighted_degree.items())
    assert [row[2] for row in ranked] == pytest.approx(exact_ranks.tolist(), rel=0.005)
    assert sum(row[2] for row in ranked) == pytest.approx(1)


def test_large_basket_is_not_expanded_into_pairs(spark):
    size = 200_000
    large_basket_df = spark.range(size).select(
        F.lit(-1).alias("b"), F.col("id").alias("i")
    )
    small_baskets_df = spark.range(size).select(
        F.floor(F.col("id") / 2).alias("b"), F.col("id").alias("i")
    )
    memberships = baskets.build_memberships(
        large_basket_df.union(small_baskets_df), "b", "i"
    )
    assert_rows_equal(
        baskets.find_frequent_pairs(memberships).groupBy("baskets").count(),
        [(2, size // 2)],
    )
    assert_rows_equal(
        baskets.count_neighbours(memberships).groupBy("partners").count(),
        [(size - 1, size)],
    )


def test_overlapping_large_baskets_are_not_expanded_into_pairs(spark):
    first_df = spark.range(110_000).select(F.lit(1).alias("b"), F.col("id").alias("i"))
    second_df = spark.range(10_000, 130_000).select(
        F.lit(2).alias("b"), F.col("id").alias("i")
    )
    counts_df = baskets.count_neighbours(
        baskets.build_memberships(first_df.union(second_df), "b", "i")
    )
    expected = [(109_999, 10_000), (129_999, 100_000), (119_999, 20_000)]
    assert_rows_equal(counts_df.groupBy("partners").count(), expected)
