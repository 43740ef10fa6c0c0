"""Tests for reports, using a small shop dataset with hand-calculated expected results."""

from datetime import date

import pytest

from marketloom import plans, recipes, reports
from marketloom.reports.retention import count_orders_per_customer
from tests.building import write_extract
from tests.comparing import assert_rows_equal


def make_order(order_id, customer, purchased, approved, delivered, estimated_delivery):
    return (
        order_id,
        customer,
        None,
        purchased,
        approved,
        None,
        delivered,
        estimated_delivery,
    )


def make_item(order_id, product, seller, price, freight):
    return (order_id, 1, product, seller, None, price, freight)


SMALL_SHOP = {
    "orders": [
        make_order(
            "o1",
            "c1",
            "2020-01-01 23:00",
            "2020-01-01 23:30",
            "2020-01-02 01:00",
            "2020-01-10",
        ),
        make_order(
            "o2",
            "c1",
            "2020-01-31 23:59",
            "2020-02-01 08:00",
            "2020-02-10 09:00",
            "2020-02-10",
        ),
        make_order("o3", "c2", "2020-02-05 10:00", None, "2020-02-05 09:00", None),
        make_order(
            "o4",
            "c3",
            "2020-02-10 00:00",
            "2020-02-10 01:00",
            "2020-02-20",
            "2020-02-20",
        ),
        make_order(
            "o5", "c4", "2020-03-01 12:00", "2020-03-01 13:00", None, "2020-03-10"
        ),
        make_order("o6", None, None, None, None, None),
    ],
    "order_items": [
        make_item("o1", "prod-0001", "seller-a0001", 100, 10),
        make_item("o1", "prod-0001", "seller-a0001", 100, 10),
        make_item("o2", "prod-0002", "seller-b0001", 50, 5),
        make_item("o3", "prod-0003", "s9", 20, 2),
        make_item("o4", "prod-9999", "s9", 30, 3),
        make_item("o5", "prod-0001", "s9", 40, None),
    ],
    "payments": [
        ("o1", 1, "card", 1, 200),
        ("o1", 2, "voucher", 1, 20),
        ("o2", 1, "card", 1, 55),
        ("o3", 1, "transfer", 1, 22),
        ("o4", 1, "card", 1, 33),
        ("o6", 1, "card", 1, 10),
    ],
    "customers": [
        {"customer_id": customer, "customer_state": state}
        for customer, state in {"c1": "AA", "c2": "BB", "c3": "AA", "c4": "CC"}.items()
    ],
    "sellers": [("seller-a0001",), ("seller-b0001",), ("s9",)],
    "products": [("prod-0001", "casa"), ("prod-0002", "outros"), ("prod-0003", None)],
    "categories": [("casa", "home")],
}

EXPECTED = {
    "orders_over_time": [
        (None, 1, 0),
        ("2020-01", 2, 2),
        ("2020-02", 2, 2),
        ("2020-03", 1, 0),
    ],
    "customer_retention": [("First-time", 4), ("Repeat", 1)],
    "delivery_performance_by_state": [("BB", 1, -1.0, 0.0), ("AA", 3, 6.33, 33.33)],
    "revenue_by_category": [("home", 220.0), (None, 77.0)],
    "top_products": [
        ("prod-0001", "home", 220.0, 2),
        ("prod-0002", None, 55.0, 1),
        ("prod-0003", None, 22.0, 1),
    ],
    "conversion_funnel": [(6, 4, 4)],
    "average_order_value": [(56.67,)],
    "average_paid_order_value": [(68.0, "R$ 68.00")],
    "repeat_purchase_rate": [(20.0,)],
    "repeat_customer_rate": [(25.0,)],
    "monthly_payment_revenue": [
        ("2020-01", 275.0),
        ("2020-02", 55.0),
        ("2020-03", 0.0),
    ],
    "monthly_item_revenue": [("2020-01", 275.0), ("2020-02", 55.0)],
    "payment_methods": [
        ("card", 4, 298.0, 400 / 6, "66.7%"),
        ("transfer", 1, 22.0, 100 / 6, "16.7%"),
        ("voucher", 1, 20.0, 100 / 6, "16.7%"),
    ],
    "top_states": [("AA", 308.0), ("BB", 22.0), ("CC", None)],
    "seller_performance": [
        ("***0001", 1, 220.0),
        ("***s9", 3, 55.0),
        ("***0001", 1, 55.0),
    ],
    "top_products_labelled": [
        ("***0001 - home", 2, 220.0),
        ("***0002 - None", 1, 55.0),
        ("***0003 - None", 1, 22.0),
    ],
    "delivery_metrics": [(4.5, 4.5, 25.0, 400 / 6, 400 / 6)],
    "order_summary": [(3.0, 0.0, 100 / 6, 400 / 6, 400 / 6)],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    plans.write_warehouse(
        spark, write_extract(tmp_path_factory.mktemp("shop"), **SMALL_SHOP), folder
    )
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_warehouse_report_matches_expected_rows(spark, warehouse, name):
    assert_rows_equal(
        getattr(reports, name)(spark, warehouse), EXPECTED[name], ordered=True
    )


def test_monthly_revenue_filters_by_inclusive_date_range(spark, warehouse):
    day = date(2020, 1, 31)
    report = reports.monthly_item_revenue_in_range
    assert_rows_equal(report(spark, warehouse, day, day), [("2020-01", 55.0)])


@pytest.mark.parametrize(
    "dates", [{}, {"start": date(2024, 4, 1)}, {"end": date(2020, 1, 1)}]
)
def test_date_filter_is_skipped_unless_both_bounds_are_set(
    spark, warehouse, tmp_path, dates
):
    all_months = EXPECTED["monthly_item_revenue"]
    assert_rows_equal(
        reports.monthly_item_revenue_in_range(spark, warehouse, **dates), all_months
    )
    all_orders_df = plans.order_features(spark, warehouse)
    assert_rows_equal(
        recipes.filter_date_range(spark, warehouse, **dates), all_orders_df
    )
    plans.dashboard_tables(spark, warehouse, str(tmp_path), **dates)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/monthly_item_revenue_in_range"), all_months
    )


def test_top_k_limit_is_configurable(spark, warehouse):
    assert_rows_equal(
        reports.seller_performance(spark, warehouse, k=2),
        EXPECTED["seller_performance"][:2],
    )


def test_retention_supports_custom_grouping_key(spark):
    orders_df = spark.createDataFrame(
        [("o1", "p"), ("o2", "p")], "order_id string, person string"
    )
    assert_rows_equal(count_orders_per_customer(orders_df, "person"), [("p", 2)])
