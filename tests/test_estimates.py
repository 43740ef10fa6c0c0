"""Tests for reports that have no reference SQL, checked against exact or brute-force results."""

import bisect
import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from marketloom import reports
from marketloom.reports.estimates import SKETCH_TABLE, estimate_reach_between
from marketloom.specs import expand
from tests.building import parse_timestamp
from tests.comparing import assert_rows_equal, run_query, rows

SALES_SQL = """
SELECT seller_id, customer_id, strftime(order_purchase_timestamp, '%Y-%m') AS month
FROM shop_orders JOIN shop_order_items USING (order_id)
WHERE seller_id IS NOT NULL AND customer_id IS NOT NULL AND month IS NOT NULL
"""


def assert_estimates_close(estimated, exact):
    estimated, exact = (
        {row[:-1]: row[-1] for row in records} for records in (rows(estimated), exact)
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - expected) <= max(1, 0.05 * expected)
        for key, expected in exact.items()
    )


def test_reach_is_close_to_exact_count(spark, any_extract):
    exact_sql = f"""
        SELECT seller_id, period, count(DISTINCT customer_id)
        FROM (SELECT *, unnest([month, month[:4], 'all']) AS period FROM ({SALES_SQL})) GROUP BY 1, 2
    """
    assert_estimates_close(
        reports.approx_customer_reach(spark, any_extract),
        run_query(any_extract, exact_sql),
    )


def test_reach_is_unchanged_when_hot_key_is_salted(spark, extract, as_on_a_cluster):
    skewed_orders = [("hot", f"c{n}", None, "2024-01-05") for n in range(200)]
    source = extract(
        orders=[*skewed_orders, ("plain", "other", None, "2024-01-06")],
        order_items=[
            ("plain", 1, "p", "s0"),
            *[("hot", 1, "p", f"s{n}") for n in range(30)],
        ],
    )
    reach_df = (
        reports.approx_customer_reach(spark, source)
        .filter("period = 'all'")
        .drop("period")
    )
    assert_rows_equal(reach_df, [(f"s{n}", 200 + (n == 0)) for n in range(30)])


def test_stored_sketches_estimate_reach_for_any_month_range(spark, supplied, tmp_path):
    reports.approx_customer_reach(spark, supplied("sf0.1"), str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / SKETCH_TABLE))
    exact_sql = f"""
        SELECT seller_id, count(DISTINCT customer_id) FROM ({SALES_SQL})
        WHERE month BETWEEN '2022-11' AND '2024-02' GROUP BY 1
    """
    assert_estimates_close(
        estimate_reach_between(sketches_df, "2022-11", "2024-02"),
        run_query(supplied("sf0.1"), exact_sql),
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_extract):
    query = """
        SELECT period, list(payment_value::DOUBLE ORDER BY payment_value)
        FROM (SELECT *, unnest([coalesce(strftime(purchased, '%Y-%m'), 'unknown'), 'all']) AS period
              FROM ${payment_totals} p LEFT JOIN ${single_orders} o USING (order_id))
        WHERE payment_value IS NOT NULL GROUP BY 1
    """
    values_by_period = dict(run_query(any_extract, expand(query)))
    estimates = rows(reports.approx_order_value_quantiles(spark, any_extract))
    assert Counter(row[0] for row in estimates) == dict.fromkeys(values_by_period, 6)
    for period, percentile, count, value in estimates:
        values = values_by_period[period]
        assert count == len(values) and value in values
        assert (
            bisect.bisect_left(values, value) <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            bisect.bisect_right(values, value) >= (percentile / 100 - 0.002) * count - 1
        )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark, extract):
    sellers = (
        ["just"] * 50 + ["nearly"] * 49 + [f"s{n}" for n in range(9901)] + [None] * 5000
    )
    source = extract(order_items=[{"seller_id": seller} for seller in sellers])
    assert_rows_equal(
        reports.approx_heavy_hitters(spark, source), [("seller_id", "just", 50)]
    )


def test_frequent_category_sets_match_level_wise_search(spark, any_extract):
    query = """
        SELECT DISTINCT category, order_id
        FROM shop_order_items JOIN ${product_categories} p USING (product_id)
        WHERE category IS NOT NULL AND order_id IS NOT NULL
    """
    orders_by_category = defaultdict(set)
    for category, order_id in run_query(any_extract, expand(query)):
        orders_by_category[category].add(order_id)
    all_orders = set().union(*orders_by_category.values())
    expected, orders_by_itemset = [], {(): all_orders}
    while orders_by_itemset:
        orders_by_itemset = {
            (*itemset, item): common_orders
            for itemset, orders in orders_by_itemset.items()
            for item in orders_by_category
            if (item,) > itemset[-1:]
            and len(common_orders := orders & orders_by_category[item])
            >= max(3, len(all_orders) / 1000)
        }
        expected += [
            (
                "|".join(itemset),
                len(itemset),
                len(orders),
                len(orders) / len(all_orders),
            )
            for itemset, orders in orders_by_itemset.items()
        ]
    assert_rows_equal(reports.frequent_category_sets(spark, any_extract), expected)


def test_pagerank_matches_power_iteration(spark, any_extract):
    query = """
        SELECT list(DISTINCT product_id) FROM shop_order_items
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id
    """
    adjacency = defaultdict(Counter)
    for (basket,) in run_query(any_extract, query):
        for product, neighbor in itertools.permutations(basket, 2):
            adjacency[product][neighbor] += 1
    weighted_degree = {product: edges.total() for product, edges in adjacency.items()}
    scores = {product: 1 / len(adjacency) for product in adjacency}
    for _ in range(100):
        scores = {
            product: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[neighbor] * weight / weighted_degree[neighbor]
                for neighbor, weight in edges.items()
            )
            for product, edges in adjacency.items()
        }
    expected = [
        (
            product,
            len(adjacency[product]),
            weighted_degree[product],
            pytest.approx(score, rel=0.005),
        )
        for product, score in sorted(scores.items())
    ]
    assert sorted(rows(reports.product_copurchase_rank(spark, any_extract))) == expected


def test_late_delivery_drivers_match_injected_effects(spark, extract):
    rng = random.Random(6)
    orders, items = [], []
    for index in range(24_000):
        month, seller, state = index % 12 + 1, rng.randrange(10), rng.choice("ABCD")
        late_probability = 0.05
        late_probability += 0.15 * (state == "D")
        late_probability += 0.70 * (month == 5 and seller == 3)
        late_probability += 0.12 * (month == 12)
        purchased_at = parse_timestamp(f"2023-{month:02d}-10")
        delivered_at = purchased_at + timedelta(
            days=12 if rng.random() < late_probability else 5
        )
        promised_date = purchased_at + timedelta(days=9)
        orders.append(
            (
                f"o{index}",
                state,
                None,
                purchased_at,
                None,
                None,
                delivered_at,
                promised_date,
            )
        )
        items.append((f"o{index}", 1, "p", f"s{seller}"))
    source = extract(
        orders=orders,
        order_items=items,
        customers=[(state, None, None, None, state) for state in "ABCD"],
        sellers=[(f"s{seller}", None, None, "A") for seller in range(10)],
    )

    causes = reports.late_delivery_drivers(spark, source).collect()
    top_causes = {
        row.period: (row.dimension, row.cause) for row in causes if row.rank == 1
    }
    assert top_causes == {
        "2023-05": ("seller", "s3"),
        "2023-12": ("season", "December"),
        "all": ("route", "A > D"),
    }
    late_counts = Counter(row[3].month for row in orders if row[6] > row[7])
    expected_excess = (
        late_counts[5] - sum(late_counts[month] for month in range(1, 5)) / 4
    )
    attributed_excess = sum(
        row.excess_late_orders for row in causes if row.period == "2023-05"
    )
    assert attributed_excess == pytest.approx(expected_excess, abs=0.05)


def test_late_delivery_drivers_are_ranked_without_gaps(spark, any_extract):
    causes = reports.late_delivery_drivers(spark, any_extract).collect()
    for _, period_rows in itertools.groupby(causes, key=lambda row: row.period):
        ranks, excess = zip(
            *[(row.rank, row.excess_late_orders) for row in period_rows], strict=True
        )
        assert list(ranks) == list(range(1, len(ranks) + 1))
        assert list(excess) == sorted(excess, reverse=True)
