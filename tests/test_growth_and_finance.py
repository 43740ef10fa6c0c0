"""Tests for the growth, cash flow and delivery promise reports against hand-computed results."""

from decimal import Decimal

import pytest

from marketloom import reports
from tests.comparing import assert_rows_equal


def make_sale(order_id, product_id, price, seller_id="s"):
    return (order_id, 1, product_id, seller_id, None, price, 0)


def to_decimals(*amounts):
    return tuple(map(Decimal, amounts))


def test_counts_new_retained_churned_and_reactivated_customers(spark, extract):
    order_months = {"steady": (1, 1, 2, 3), "wavering": (1, 3), "late": (3,)}
    orders = [
        ("o", customer_id, None, f"2024-0{month}-09")
        for customer_id in order_months
        for month in order_months[customer_id]
    ]
    assert_rows_equal(
        reports.customer_growth(spark, extract(orders=orders)),
        [
            ("2024-01", 2, 0, 0, 0, True),
            ("2024-02", 0, 1, 0, 1, True),
            ("2024-03", 1, 1, 1, 0, False),
        ],
        ordered=True,
    )


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark, extract):
    source = extract(
        orders=[("jan", "c", None, "2024-01-31"), ("feb", "c", None, "2024-02-01")],
        order_items=[
            make_sale("jan", "kept", 10),
            make_sale("jan", "dropped", 7),
            *[make_sale("feb", "kept", 12)] * 3,
            make_sale("feb", "added", 5),
        ],
    )
    assert_rows_equal(
        reports.revenue_bridge(spark, source),
        [
            ("2024-01", 0, 0, 0, 17, 0, 17, True),
            ("2024-02", 17, 20, 6, 5, -7, 41, False),
        ],
    )


def test_revenue_bridge_components_sum_to_revenue(spark, awkward):
    for _, *components, revenue, _ in reports.revenue_bridge(spark, awkward).collect():
        assert sum(components) == pytest.approx(revenue, abs=1e-6)


def test_first_instalment_includes_rounding_remainder(spark, extract):
    source = extract(
        orders=[("o", "c", None, "2023-12-31")],
        payments=[("o", 1, "card", 3, "100.00"), ("o", 2, "card", 0, "5.00")],
    )
    expected = [
        ("2023-12", 1, *to_decimals("105", "38.34", "66.66")),
        ("2024-01", 2, *to_decimals("0", "66.66", "0")),
    ]
    assert_rows_equal(
        reports.instalment_cash_flow(spark, source), expected, ordered=True
    )


def test_cash_flow_handles_any_instalment_count(spark, extract):
    source = extract(
        orders=[("o", "c", None, "2024-01-01")],
        payments=[
            ("o", 1, "card", 121, "1210.00"),
            ("o", 2, "card", 2**31 - 1, "5.00"),
        ],
    )
    expected = [
        ("2024-01", 1, *to_decimals("1215", "15", "1200")),
        ("2024-02", 120, *to_decimals("0", "1200", "0")),
        ("2034-02", 2**31 - 122, *to_decimals("0", "0", "0")),
    ]
    assert_rows_equal(
        reports.instalment_cash_flow(spark, source), expected, ordered=True
    )


def test_cash_flow_and_payouts_include_every_payment(spark, extract):
    amounts_by_order = {
        "no freight": "10.01",
        "no items": "20.00",
        "unknown": "40.00",
        None: "80.00",
    }
    source = extract(
        orders=[
            (order_id, "c", None, "2024-01-01")
            for order_id in ("no freight", "no items")
        ],
        order_items=[
            ("no freight", 1, "p", seller_id, None, 7, None) for seller_id in "ab"
        ],
        payments=[
            (order_id, 1, "card", 121, amount)
            for order_id, amount in amounts_by_order.items()
        ],
    )
    cash_flow = reports.instalment_cash_flow(spark, source).collect()
    assert cash_flow[0] == (None, None, *to_decimals("120", "120", "0"))
    assert (
        sum(row.billed for row in cash_flow)
        == sum(row.due for row in cash_flow)
        == Decimal("150.01")
    )
    assert_rows_equal(
        reports.seller_payouts(spark, source).select("seller_id", "month", "payout"),
        [
            ("a", "2024-01", Decimal("5.00")),
            ("b", "2024-01", Decimal("5.01")),
            (None, "2024-01", Decimal("20.00")),
            (None, None, Decimal("120.00")),
        ],
    )


def test_payouts_sum_to_payment_total(spark, extract):
    source = extract(
        order_items=[make_sale("o", "p", 40, seller_id) for seller_id in "abc"]
        + [make_sale("o", "p", -5, "d")],
        payments=[("o", 1, "card", 1, "100.00")],
    )
    payouts_df = reports.seller_payouts(spark, source).select("seller_id", "payout")
    assert_rows_equal(
        payouts_df, zip("abc", to_decimals("33.33", "33.33", "33.34"), strict=True)
    )


def test_delivery_survival_right_censors_undelivered_orders(spark, extract):
    source = extract(
        orders=[
            ("fast", "c", None, "2024-01-01", None, None, "2024-01-03"),
            ("slow", "c", None, "2024-01-01", None, None, "2024-01-09"),
            ("lost", "c", None, "2024-01-01"),
            ("recent", "c", None, "2024-01-15"),
            ("newest", "c", " Cancelled", "2024-01-20"),
        ]
    )
    survival_df = reports.delivery_survival(spark, source).drop("customer_state")
    assert_rows_equal(survival_df, [(2, 4, 1, 25.0), (8, 2, 1, 62.5)])


@pytest.mark.parametrize(("target", "needed"), [(50, 6), (90, 10), (91, 11)])
def test_promise_review_finds_shortest_lead_time_meeting_target(
    spark, extract, target, needed
):
    orders = [
        (
            f"o{day}",
            "c",
            None,
            "2024-01-10",
            None,
            None,
            f"2024-01-{day} 08:00",
            "2024-01-15",
        )
        for day in range(11, 21)
    ]
    source = extract(
        orders=orders, order_items=[make_sale(order[0], "p", 1) for order in orders] * 2
    )
    assert_rows_equal(
        reports.promise_review(spark, source, target), [(None, None, 10, 40, 5, needed)]
    )


def test_retention_requires_complete_observation_window(spark, extract):
    def make_first_order(customer_id, delivered_at):
        return (
            customer_id,
            customer_id,
            None,
            "2024-01-01",
            None,
            None,
            delivered_at,
            "2024-01-10",
        )

    source = extract(
        orders=[
            make_first_order("pleased", "2024-01-05"),
            make_first_order("let down", "2024-01-12"),
            make_first_order("too recent", "2024-01-20"),
            ("before delivery", "let down", None, "2024-01-03"),
            ("last moment", "pleased", None, "2024-01-15"),
            ("too long after", "let down", None, "2024-01-25"),
        ]
    )
    retention_df = reports.retention_by_lateness(spark, source, within_days=10)
    assert_rows_equal(retention_df, [(False, 1, 1, 100.0), (True, 1, 0, 0.0)])
