"""Tests for holdout accuracy, data leakage, model persistence and edge-case input."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from marketloom import models
from marketloom.models import recommendations
from marketloom.models.forecast import forecast_error
from marketloom.specs import expand, load_spec_sql
from tests.building import parse_timestamp, generate_edge_case_tables
from tests.comparing import assert_rows_equal, run_query, rows

CUTOFF = parse_timestamp("2024-01-01")

# Expected rows for each model, excluding the last column, which holds the prediction.
LABEL_QUERIES = {
    "late_delivery_risk": """
        SELECT order_id, (delivered > promised)::INT FROM ${single_orders}
        WHERE purchased >= '2024-01-01'""",
    "delivery_days_model": """
        SELECT order_id, floor(date_diff('microsecond', purchased, delivered) / 86400e6)::BIGINT
        FROM ${single_orders} WHERE purchased >= '2024-01-01'""",
    "freight_value_model": """
        SELECT order_id, order_item_id, product_id, seller_id, freight_value FROM shop_order_items
        WHERE (freight_value IS NOT NULL AND shipping_limit_date < '2024-01-01') IS NOT TRUE""",
    "repeat_purchase_propensity": """
        SELECT customer_id, max((purchased >= '2024-01-01' AND purchased < '2024-06-29')::INT)
        FROM ${single_orders} WHERE customer_id IS NOT NULL
        GROUP BY 1 HAVING min(purchased) < '2024-01-01'""",
    "review_complaint_model": """
        SELECT review_id, order_id, if(review_score BETWEEN 1 AND 5, (review_score < 3)::INT, NULL)
        FROM (SELECT DISTINCT * FROM shop_reviews)
        WHERE review_creation_date >= '2024-01-01' AND review_comment_message <> ''""",
    "product_category_model": """
        SELECT product_id, max(product_category_name) AS category FROM shop_products
        WHERE product_id IS NOT NULL
        GROUP BY 1 HAVING category IS NULL OR product_id[-1] IN ('0', '1', '2')""",
}
PROBABILITY_MODELS = (
    "late_delivery_risk",
    "repeat_purchase_propensity",
    "review_complaint_model",
)


def compute_roc_auc(predictions_df):
    labelled = predictions_df.toPandas().iloc[:, -2:].dropna()
    is_positive = labelled.iloc[:, 0] == 1
    ranks = labelled.iloc[:, 1].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_compact_clusters(points, weights, labels, num_clusters, max_variance_ratio):
    """Assert that 99% of the weight has its nearest centroid and within-cluster variance is low."""
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = [
        np.average(points[labels == n], 0, weights[labels == n])
        for n in range(num_clusters)
    ]
    sq_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    within_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (
        np.average(within_sq_distances <= sq_distances.min(axis=1), weights=weights)
        >= 0.99
    )
    total_sq_distances = ((points - np.average(points, 0, weights)) ** 2).sum(axis=1)
    assert within_sq_distances @ weights <= max_variance_ratio * (
        total_sq_distances @ weights
    )


@pytest.mark.parametrize("kind", ["awkward", "empty", "only_future"])
@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_returns_valid_prediction_for_every_row(spark, request, extract, name, kind):
    if kind == "only_future":
        source = extract(
            orders=[
                ("o", "c", None, "2024-02-01"),
                ("undelivered", "c", None, "2023-12-31"),
            ],
            order_items=[("o", 1, "p0")],
            products=[("p0",)],
            reviews=[("r", "o", 1, None, "text", "2024-02-01")],
        )
    else:
        source = request.getfixturevalue(kind)
    result = rows(getattr(models, name)(spark, source))
    assert_rows_equal(
        [row[:-1] for row in result], run_query(source, expand(LABEL_QUERIES[name]))
    )
    for *_, prediction in result:
        if name == "product_category_model":
            assert (prediction is None) == (kind == "only_future")
        else:
            assert 0 <= prediction <= (1 if name in PROBABILITY_MODELS else 1e6)


@pytest.mark.parametrize("name", [*LABEL_QUERIES, "customer_segments"])
def test_saved_model_scores_without_retraining(spark, supplied, tmp_path, name):
    job = getattr(models, name)
    source = supplied("sf0.001")
    expected = rows(job(spark, source, str(tmp_path)))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert_rows_equal(job(spark, source, str(tmp_path), retrain=False), expected)
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_holdout_labels_do_not_leak_into_predictions(spark, awkward, extract, name):
    def is_holdout(timestamp):
        return timestamp is not None and timestamp >= CUTOFF

    tables = generate_edge_case_tables(seed=7)
    holdout_order_ids = {row[0] for row in tables["orders"] if is_holdout(row[3])}
    altered_tables = {
        "orders": [
            (
                (
                    *row[:2],
                    "lost",
                    row[3],
                    None,
                    None,
                    parse_timestamp("2024-12-24"),
                    row[7],
                )
                if row[0] in holdout_order_ids
                else row
            )
            for row in tables["orders"]
        ],
        "payments": [
            row for row in tables["payments"] if row[0] not in holdout_order_ids
        ],
        "order_items": [
            (*row[:6], 99) if is_holdout(row[4]) else row
            for row in tables["order_items"]
        ],
        "reviews": [
            (*row[:2], 6 - row[2], *row[3:]) if is_holdout(row[5]) and row[2] else row
            for row in tables["reviews"]
        ],
        "products": [
            (row[0], "secret", *row[2:]) if row[0] and row[0][-1] in "012" else row
            for row in tables["products"]
        ],
    }
    predictions = [
        [(row[0], row[-1]) for row in rows(getattr(models, name)(spark, source))]
        for source in (awkward, extract(**{**tables, **altered_tables}))
    ]
    assert predictions[0]
    assert_rows_equal(*predictions)


@pytest.mark.parametrize(
    ("name", "least"),
    [
        ("late_delivery_risk", 0.72),
        ("repeat_purchase_propensity", 0.73),
        ("review_complaint_model", 0.88),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifiers_meet_minimum_roc_auc(spark, supplied, name, least, scale):
    assert compute_roc_auc(getattr(models, name)(spark, supplied(scale))) >= least


@pytest.mark.parametrize(
    ("name", "most"), [("delivery_days_model", 0.8), ("freight_value_model", 0.75)]
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_regressor_mae_beats_median_baseline(spark, supplied, name, most, scale):
    result = getattr(models, name)(spark, supplied(scale)).toPandas()
    actual, predicted = result.iloc[:, -2:].dropna().astype(float).to_numpy().T
    assert (
        np.abs(actual - predicted).mean()
        <= most * np.abs(actual - np.median(actual)).mean()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_model_meets_minimum_holdout_accuracy(spark, supplied, scale):
    labelled = models.product_category_model(spark, supplied(scale)).toPandas().dropna()
    assert (labelled.actual_category == labelled.predicted_category).mean() >= 0.5


def test_category_model_predicts_only_training_class(spark, extract):
    source = extract(products=[("p9", "casa"), ("p8",)])
    assert_rows_equal(
        models.product_category_model(spark, source), [("p8", None, "casa")]
    )


def test_complaint_model_ignores_case_and_token_position(spark, extract):
    # Synthetic review messages.
    examples = [(1, "broken box"), (5, "lovely box")] * 5
    messages = {
        "plain": "broken",
        "shouted": "  BROKEN ",
        "buried": "box " * 9000 + "broken",
        "good": "lovely",
    }
    train_rows = [
        (f"r{n}", "o", score, None, text, "2023-01-01")
        for n, (score, text) in enumerate(examples)
    ]
    holdout_rows = [
        (name, "o", None, None, text, "2024-01-01") for name, text in messages.items()
    ]
    scored_df = models.review_complaint_model(
        spark, extract(reviews=train_rows + holdout_rows)
    )
    probability = dict(scored_df.select("review_id", "probability").collect())
    assert (
        probability["plain"]
        == probability["shouted"]
        == pytest.approx(probability["buried"])
    )
    assert probability["good"] < 0.5 < probability["plain"]


def test_forecast_covers_every_known_state_and_day(spark, any_extract):
    query = """
        SELECT customer_state, purchased::DATE FROM ${single_orders} o
        LEFT JOIN ${single_customers} c USING (customer_id) WHERE purchased IS NOT NULL
    """
    counts = Counter(run_query(any_extract, expand(query)))
    days = [date(2024, 6, 3) + timedelta(days=n) for n in range(28)]
    states = {state for state, day in counts if day < days[0]}
    forecast_df = models.daily_order_forecast(spark, any_extract)
    state_days = list(itertools.product(states, days))
    assert_rows_equal(
        forecast_df.drop("forecast_orders"), [(*key, counts[key]) for key in state_days]
    )
    assert all(0 <= row.forecast_orders < math.inf for row in forecast_df.collect())

    if sum(counts[key] for key in state_days) > 150:
        last_week = {day: days[day.weekday()] - timedelta(days=7) for day in days}
        naive_errors = [
            counts[state, day] - counts[state, last_week[day]]
            for state, day in state_days
        ]
        assert forecast_error(forecast_df).first().rmse <= 0.85 * math.sqrt(
            np.mean(np.square(naive_errors))
        )


def test_forecast_follows_weekly_seasonality_and_ignores_future_orders(spark, extract):
    days = [parse_timestamp("2024-06-03") - timedelta(days=n) for n in range(1, 141)]
    orders = [
        (f"{day} {n}", None, None, day)
        for day in days
        for n in range(2 + day.weekday())
    ]
    surge = [(f"surge {n}", None, None, "2024-06-03") for n in range(500)]
    for row in models.daily_order_forecast(
        spark, extract(orders=orders + surge)
    ).collect():
        assert row.forecast_orders == pytest.approx(
            2 + row.purchase_date.weekday(), rel=0.02
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact(spark, supplied, scale):
    segments_df = models.customer_segments(spark, supplied(scale))
    scores = run_query(supplied(scale), load_spec_sql("customer_rfm_scores"))
    assert_rows_equal(segments_df.drop("segment"), [row[:4] for row in scores])
    customers = segments_df.toPandas()
    log_rfm = np.log1p(customers.iloc[:, 1:4].astype(float).clip(lower=0).to_numpy())
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert_compact_clusters(
        points, np.ones(len(points)), customers.segment.to_numpy(), 5, 0.4
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_zones_are_compact(spark, supplied, scale):
    locations = models.delivery_zones(spark, supplied(scale)).toPandas()
    points = locations[["lat", "lng"]].to_numpy()
    weights = locations.customers.to_numpy()
    assert_compact_clusters(points, weights, locations.zone.to_numpy(), 12, 0.2)
    for _, zone in locations.groupby("zone"):
        centroid_lat = np.average(zone.lat, weights=zone.customers)
        assert zone.centre_lat.tolist() == pytest.approx([centroid_lat] * len(zone))


def test_zones_do_not_depend_on_partitioning(spark, supplied, settings):
    expected = rows(models.delivery_zones(spark, supplied("sf0.01")))
    settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert_rows_equal(models.delivery_zones(spark, supplied("sf0.01")), expected)


@pytest.mark.parametrize("positions", [0, 1, 12, 13])
def test_uses_all_zones_given_enough_distinct_locations(spark, extract, positions):
    prefixes = [
        (f"{n:05d}", 1.0 + (n // 2) ** 3 / 100, 1.0) for n in range(2 * positions)
    ]
    customers = [(f"c{prefix}", None, prefix.lstrip("0")) for prefix, *_ in prefixes]
    source = extract(
        geolocation=prefixes, customers=[*customers, ("nowhere", None, "99999")]
    )
    zone_counts = Counter(
        row.zone for row in models.delivery_zones(spark, source).collect()
    )
    assert sorted(zone_counts) == list(range(min(positions, 12)))
    assert zone_counts.total() == len(prefixes)


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_share_a_segment(spark, extract, customers):
    source = extract(
        orders=[(f"o{n}", f"c{n}", None, "2024-01-01") for n in range(customers)]
    )
    assert_rows_equal(
        models.customer_segments(spark, source).select("segment"), [(0,)] * customers
    )


@pytest.mark.parametrize("short_history", [3, 32])
def test_recommendations_match_brute_force(spark, monkeypatch, short_history):
    monkeypatch.setattr(recommendations, "SHORT_HISTORY", short_history)
    rng = random.Random(11)
    categories = {f"p{n:03d}": rng.choice(["all", "a", "b", None]) for n in range(300)}
    purchases = {
        f"c{n}": set(
            rng.choices(list(categories), range(300, 0, -1), k=rng.randint(1, 7))
        )
        for n in range(200)
    }
    purchases |= {"nearly all": set(list(categories)[4:]), "all": set(categories)}
    history = [
        (customer, p, categories[p])
        for customer, products in purchases.items()
        for p in products
    ]
    buyer_counts = Counter(row[1] for row in history)
    category_counts = Counter(row[2] for row in history)

    def score(customer, product):
        category = categories[product]
        category_purchases = (
            sum(categories[p] == category for p in purchases[customer])
            if category
            else 0
        )
        affinity = category_purchases / len(purchases[customer]) * 0.25
        return (
            buyer_counts[product] / len(history) * 0.75
            + buyer_counts[product] / category_counts[category] * affinity
        )

    expected = []
    for customer, products in purchases.items():
        scored = sorted(
            (-score(customer, product), product)
            for product in categories.keys() - products
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(scored[:10], 1)
        ]
    df = spark.createDataFrame(
        history, "customer_id string, product_id string, category string"
    )
    assert_rows_equal(recommendations.recommend(df, loyalty=0.25), expected)


def split_purchases_at_cutoff(source):
    """Return each customer's products, split by whether the first purchase precedes the cutoff."""
    query = """
        SELECT customer_id, product_id, min(purchased) >= '2024-01-01'
        FROM ${single_orders} o JOIN shop_order_items USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased IS NOT NULL
        GROUP BY 1, 2
    """
    splits = defaultdict(set), defaultdict(set)
    for customer, product, is_holdout in run_query(source, expand(query)):
        splits[is_holdout][customer].add(product)
    return splits


def get_recommendations(spark, source):
    recommended = defaultdict(set)
    for customer, _, product in rows(models.product_recommendations(spark, source)):
        recommended[customer].add(product)
    return recommended


def test_recommends_up_to_ten_products_bought_only_by_others(spark, any_extract):
    (train, _), recommended = split_purchases_at_cutoff(
        any_extract
    ), get_recommendations(spark, any_extract)
    sold_products = set().union(*train.values())
    assert recommended.keys() <= train.keys()
    for customer, purchased in train.items():
        assert recommended[customer] <= sold_products - purchased
        assert len(recommended[customer]) == min(10, len(sold_products - purchased))


def test_recommendations_beat_popularity_baseline(spark, supplied):
    (train, holdout), recommended = split_purchases_at_cutoff(
        supplied("sf0.1")
    ), get_recommendations(spark, supplied("sf0.1"))
    buyer_counts = pd.Series(
        [p for purchased in train.values() for p in purchased]
    ).value_counts()
    popular_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in train.keys() & holdout.keys():
        candidates = (
            product for product in popular_products if product not in train[customer]
        )
        baseline_hits += bool(holdout[customer] & set(itertools.islice(candidates, 10)))
        hits += bool(holdout[customer] & recommended[customer])
    assert hits > 1.2 * baseline_hits
