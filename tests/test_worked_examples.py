"""Test reports against hand-calculated results, covering ties, nulls and day boundaries."""

import math
from datetime import date
from decimal import Decimal

from marketloom import plans, quality, reports
from marketloom.reports.geography import geocode_customers_and_sellers
from marketloom.reports.late_causes import aggregate_deliveries
from marketloom.sources.shop import open_shop
from tests.building import parse_timestamp, update
from tests.comparing import assert_rows_equal, rows


def make_order(
    order_id, purchased=None, delivered=None, estimated=None, customer="c", **kwargs
):
    stage_timestamps = kwargs.get("approved"), kwargs.get("handed_over")
    return (
        order_id,
        customer,
        kwargs.get("status"),
        purchased,
        *stage_timestamps,
        delivered,
        estimated,
    )


def make_item(order_id, product="p", price=1, freight=0, seller="s", due=None):
    return (order_id, 1, product, seller, due, price, freight)


def to_decimals(*amounts):
    return tuple(Decimal(amount).quantize(Decimal("0.01")) for amount in amounts)


# Delivery times of -1, 0 and 29 days, plus an undelivered order, which counts as 0 days.
DELIVERIES = [
    make_order("backwards", "2024-01-01 12:00", "2024-01-01 11:00", "2024-01-01 11:00"),
    make_order("overnight", "2024-01-01 23:00", "2024-01-02 01:00", "2024-01-02"),
    make_order("slow", "2024-01-01", "2024-01-30 23:59:59", approved="2024-01-01"),
    make_order(None, "2024-01-01", None, "2023-01-01"),
]


def test_delivery_stats_include_zero_and_negative_days(spark, extract):
    stats_df = reports.delivery_time_stats(spark, extract(orders=DELIVERIES))
    assert_rows_equal(stats_df, [(7.0, 0.0, math.sqrt(646 / 3), -1, 29)])


def test_histogram_bins_exclude_upper_edge_except_last_bin(spark, extract):
    bins = rows(reports.delivery_time_histogram(spark, extract(orders=DELIVERIES)))
    assert len(bins) == 30
    assert [row for row in bins if row[3]] == [
        (0, -1, 0, 1),
        (1, 0, 1, 2),
        (29, 28, 29, 1),
    ]


def test_density_matches_gaussian_kde_for_two_values_and_is_empty_for_one(
    spark, extract
):
    bandwidth = math.sqrt(0.5) * 2**-0.2
    density = (1 + math.exp(-0.5 / bandwidth**2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    curve = rows(reports.delivery_time_density(spark, extract(orders=DELIVERIES[:2])))
    assert len(curve) == 200
    assert_rows_equal(
        curve[::199],
        [(0, -1.0, density, density / 15), (199, 0.0, density, density / 15)],
    )
    assert reports.delivery_time_density(
        spark, extract(orders=DELIVERIES[:1])
    ).isEmpty()


def test_delivery_is_late_only_when_strictly_after_estimate(spark, extract):
    distribution_df = reports.late_delivery_distribution(
        spark, extract(orders=DELIVERIES)
    )
    assert_rows_equal(distribution_df, [(0, "On Time", 3, 75.0), (1, "Late", 1, 25.0)])


def test_funnel_deduplicates_orders_only_in_placed_stage(spark, extract):
    assert_rows_equal(
        reports.funnel_stages(spark, extract(orders=DELIVERIES * 400)),
        [
            (1, "Placed", 3, "3"),
            (2, "Approved", 400, "400"),
            (3, "Delivered", 1200, "1,200"),
        ],
    )


def test_exploration_tables_handle_single_unpaid_order(spark, extract):
    source = extract(
        orders=DELIVERIES[2:3],
        order_items=[make_item("slow", price=8)],
        products=[("p",)],
    )
    assert {
        name: tuple(metrics)
        for name, *metrics in rows(plans.exploration_tables(spark, source))
    } == {
        "delivery_time_stats": (1, 29),
        "delivery_time_histogram": (30, 1),
        "delivery_time_density": (0, None),
        "late_delivery_distribution": (1, 1),
        "monthly_payment_revenue": (1, 0),
        "revenue_by_category": (1, 8),
        "top_products": (1, 8),
        "funnel_stages": (3, 3),
        "average_order_value": (1, None),
        "repeat_purchase_rate": (1, 0),
    }


def test_stage_durations_exclude_negative_and_incomplete_stages(spark, extract):
    def make_approved_order(order_id, approval_time, **kwargs):
        return make_order(
            order_id,
            "2024-01-31 10:00",
            approved=f"2024-01-31 {approval_time}",
            **kwargs,
        )

    orders = [
        make_approved_order("a", "10:00"),
        make_approved_order("b", "11:00", handed_over="2024-01-31 10:30"),
    ]
    orders += [
        make_approved_order("c", "21:00", handed_over="2024-02-01 00:30"),
        make_order("c"),
    ]
    assert_rows_equal(
        reports.fulfilment_stage_durations(spark, extract(orders=orders)),
        [
            ("2024-01", "approval", 3, 4.0, 1.0, 9.0),
            ("2024-01", "handover", 1, 3.5, 3.5, 3.5),
        ],
    )


def test_backlog_compares_calendar_dates(spark, extract):
    orders = [
        make_order("a", "2024-01-01 23:59", "2024-01-03 23:00", "2024-01-01"),
        make_order("same day", "2024-01-02 01:00", "2024-01-02 23:00"),
        make_order("open", "2024-01-03", None, "2024-01-03", customer="unknown"),
    ]
    source = extract(orders=orders, customers=[("c", None, None, None, "AA")])
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    expected = [(days[0], "AA", 1, 0), (days[1], "AA", 1, 1), (days[2], None, 1, 0)]
    assert_rows_equal(reports.open_order_backlog(spark, source), expected)


def test_review_scores_round_one_second_delay_up_to_one_day(spark, extract):
    source = extract(
        orders=[
            make_order("late", None, "2024-01-05 00:00:01", "2024-01-05"),
            make_order("open"),
        ],
        reviews=[
            *[("a", "late", 2)] * 2,
            ("b", "late", 5),
            ("c", "late", 10),
            ("d", "open", 3),
        ],
    )
    expected = [(1, 2, 3.5, 50.0), (None, 1, 3.0, 0.0)]
    assert_rows_equal(reports.review_score_by_lateness(spark, source), expected)


def test_zip_prefix_uses_median_coordinates_and_most_frequent_city_and_state(
    spark, extract
):
    points = [
        ("123", 1.0, 10.0, " SÃO Rio", "bb "),
        ("00123", 2.0, 20.0, "são rio", "AA"),
        ("00123", 4.0, 30.0, "alto", None),
        ("00123", 90.0, 180.0, None, None),
        *[("00123", lat, 0.0, "alto", "BB") for lat in (0.0, 91.0, math.nan, None)],
    ]
    locations_df = reports.zip_prefix_locations(spark, extract(geolocation=points))
    assert_rows_equal(locations_df, [("00123", 4, 3.0, 25.0, "sao rio", "AA")])


def test_two_degrees_of_latitude_fall_in_200_km_bucket(spark, extract):
    source = extract(
        orders=[make_order("o", "2024-01-01", "2024-01-04 12:00", "2024-01-04")],
        order_items=[make_item("o"), make_item("o"), make_item("o", seller="nowhere")],
        customers=[("c", None, "1")],
        sellers=[("s", "00002")],
        geolocation=[("00001", 10.0, 5.0), ("2", 12.0, 5.0)],
    )
    expected = [(200, 1, 3.0, 100.0), (None, 1, 3.0, 100.0)]
    assert_rows_equal(reports.delivery_by_distance(spark, source), expected)


def test_cohort_retention_uses_calendar_months(spark, extract):
    purchase_times = {
        "a": ["2023-12-31 23:59", "2024-01-01", "2024-01-02"],
        "b": ["2023-12-01", None],
    }
    orders = [
        make_order("o", ts, customer=customer)
        for customer in purchase_times
        for ts in purchase_times[customer]
    ]
    cohorts_df = reports.customer_cohort_retention(spark, extract(orders=orders))
    assert_rows_equal(
        cohorts_df, [("2023-12", 0, 2, 2, 100.0), ("2023-12", 1, 1, 2, 50.0)]
    )


def test_identity_groups_are_transitive_and_repeat_rate_spans_accounts(spark, extract):
    source = extract(
        customers=[
            ("c", "x"),
            ("b", "x"),
            ("b", "y"),
            ("a", "y"),
            ("x", None),
            (None, "y"),
        ],
        orders=[make_order(f"o{customer}", customer=customer) for customer in "aabc"],
    )
    groups_df = reports.customer_identity_groups(spark, source)
    assert_rows_equal(
        groups_df, [*[(customer, "a", 3, 3) for customer in "abc"], ("x", "x", 1, 0)]
    )
    assert_rows_equal(reports.repeat_rate_by_person(spark, source), [(2, 1, 1, 50.0)])


def test_repurchase_intervals_break_ties_by_id_and_include_simultaneous_delivery(
    spark, extract
):
    orders = [
        make_order("first", "2024-01-01 12:00", "2024-01-04 11:00"),
        make_order("b", "2024-01-04 11:00", "2024-01-02"),
        make_order("a", "2024-01-04 11:00"),
        make_order("last", "2024-01-06 11:00"),
    ]
    assert_rows_equal(
        reports.repurchase_intervals(spark, extract(orders=orders)).drop("customer_id"),
        [("first", 1, None, None), ("a", 2, 2, 0), ("b", 3, 0, 0), ("last", 4, 2, 2)],
    )


def test_daily_trend_fills_missing_dates_and_computes_7_day_moving_average(
    spark, extract
):
    source = extract(
        orders=[make_order("a", "2024-02-27 23:59:59"), make_order("b", "2024-03-05")],
        order_items=[
            make_item("a", price=20, freight=1),
            make_item("b", price=7),
            make_item("b", freight=None),
        ],
    )
    trend = sorted(rows(reports.daily_revenue_trend(spark, source)))
    assert [row[3] for row in trend] == [21, 10.5, 7, 5.25, 4.2, 3.5, 3, 1]
    assert trend[2::5] == [
        (date(2024, 2, 29), 0, 0, 7, 21),
        (date(2024, 3, 5), 1, 7, 1, 28),
    ]


def test_rolling_revenue_excludes_sales_from_28_days_earlier(spark, extract):
    prices = {"2024-01-01": 1, "2024-01-28": 10, "2024-01-29": 100, "2024-02-26": 1000}
    source = extract(
        orders=[make_order(day, day) for day in prices],
        order_items=[make_item(day, price=price) for day, price in prices.items()],
    )
    rolling_df = reports.seller_rolling_revenue(spark, source).select(
        "revenue_28d", "previous_28d"
    )
    assert_rows_equal(
        rolling_df,
        [
            to_decimals(1, 0),
            to_decimals(11, 0),
            to_decimals(110, 1),
            to_decimals(1000, 110),
        ],
    )


def test_scorecard_counts_each_order_once_per_seller(spark, extract):
    source = extract(
        orders=[
            make_order("o", None, "2024-01-09", "2024-01-08", handed_over="2024-01-03")
        ],
        order_items=[
            *[make_item("o", due=day) for day in ("2024-01-02", "2024-01-04")],
            make_item("unknown", price=5),
            make_item("o", freight=None, seller="punctual", due="2024-01-03"),
        ],
        reviews=[("r1", "o", 1), ("r2", "o", 2), ("r3", "o", 0), ("r4", "unknown", 5)],
    )
    expected = [("s", 7.0, 2, 1, 1, 1, 3.25), ("punctual", None, 1, 1, 1, 0, 1.5)]
    assert_rows_equal(reports.seller_scorecard(spark, source), expected)


def test_tied_products_rank_by_id(spark, extract):
    prices = {"b": 30, "a": 30, "C": 30, "d": 10, "refunded": -25}
    source = extract(
        order_items=[
            make_item("o", product, price) for product, price in prices.items()
        ],
        products=[(product,) for product in prices] * 2,
    )
    assert_rows_equal(
        reports.product_revenue_concentration(spark, source),
        [
            ("C", 1, 30.0, 30.0),
            ("a", 2, 30.0, 60.0),
            ("b", 3, 30.0, 90.0),
            ("d", 4, 10.0, 100.0),
        ],
    )
    assert_rows_equal(
        reports.top_products_per_category(spark, source),
        [
            (None, 1, "C", 30.0, 40.0),
            (None, 2, "a", 30.0, 40.0),
            (None, 3, "b", 30.0, 40.0),
        ],
    )


def test_concentration_excludes_sellers_without_positive_revenue(spark, extract):
    prices = {"large": 75, "small": 25, "refunded": -5, None: 9}
    items = [
        make_item("o", price=price, seller=seller) for seller, price in prices.items()
    ]
    concentration_df = reports.seller_concentration(spark, extract(order_items=items))
    assert_rows_equal(concentration_df, [(None, 2, 100.0, 75.0, 6250.0)])


def test_lift_counts_baskets_and_not_units(spark, extract):
    baskets = {"1": "aab", "2": "abc", "3": "a", "4": "d", None: "bc"}
    items = [
        make_item(order_id, product)
        for order_id, products in baskets.items()
        for product in products
    ]
    pairs_df = reports.products_bought_together(spark, extract(order_items=items))
    assert_rows_equal(pairs_df, [("a", "b", 2, 3, 2, 4 / 3)])


def test_cube_distinguishes_null_dimension_values_from_subtotals(spark, extract):
    source = extract(
        orders=[make_order("o", "2024-01-31")],
        order_items=[make_item("o", "ball", 5), make_item("o", "unlisted", None)],
        products=[("ball", "brinquedo")],
        categories=[("brinquedo", "toys")],
    )
    cube_df = reports.revenue_cube(spark, source)
    assert cube_df.count() == 12
    assert_rows_equal(
        cube_df.filter("level IN (0, 7)"),
        [
            (0, "2024-01", None, "toys", 1, 1, 5.0),
            (0, "2024-01", None, None, 1, 1, None),
            (7, None, None, None, 2, 1, 5.0),
        ],
    )


def test_summary_stats_ignore_null_and_non_finite_values(spark, extract):
    source = extract(
        order_items=[
            make_item("o", price=price, freight=None) for price in (-1, 1, 2, 2, None)
        ],
        geolocation=[("1", lat, None) for lat in (math.nan, math.inf, 4.0)],
    )
    stats = {
        column: metrics
        for column, *metrics in rows(quality.numeric_summary_stats(spark, source))
    }
    assert_rows_equal([stats["price"]], [(4, 1.0, 1.5, math.sqrt(2), -1.0, 2.0)])
    assert stats["geolocation_lat"] == [1, 4, 4, None, 4, 4]
    assert stats["freight_value"] == [0, None, None, None, None, None]


def test_orphan_references_counts_null_orphaned_and_ambiguous_foreign_keys(
    spark, extract
):
    orders = [
        make_order("o", customer=customer)
        for customer in ("once", "twice", "gone", "gone", None)
    ]
    source = extract(
        orders=orders, customers=[("once",), ("twice",), ("twice",), (None,)]
    )
    references_df = quality.orphan_references(spark, source).filter("row_count > 0")
    assert_rows_equal(references_df, [("shop_orders", "customer_id", 5, 1, 2, 1, 1)])


def test_equal_timestamps_are_not_timeline_anomalies(spark, extract):
    day = "2024-01-02"
    orders = [
        make_order("instant", day, day, approved=day, handed_over=day),
        make_order("backwards", day, "2024-01-01"),
        *[make_order(None, status=" Delivered ")] * 2,
    ]
    assert_rows_equal(
        quality.order_timeline_anomalies(spark, extract(orders=orders)),
        [
            ("backwards", "delivery_before_purchase", 1),
            ("backwards", "delivery_without_approval", 1),
            (None, "status_without_delivery", 2),
        ],
    )


def test_reconciliation_reports_first_matching_reason(spark, extract):
    paid_amounts = {"even": 1, "short": "0.99", "no freight": 1, "no items": -2}
    source = extract(
        orders=[make_order("short")] * 2,
        order_items=[
            make_item("even"),
            make_item("short"),
            make_item("unpaid"),
            make_item("no freight", freight=None),
        ],
        payments=[
            (order_id, 1, "card", 1, amount)
            for order_id, amount in paid_amounts.items()
        ],
    )
    assert_rows_equal(
        quality.payment_reconciliation(spark, source),
        [
            ("short", *to_decimals(1, "0.99", "-0.01"), "underpaid", True),
            ("unpaid", *to_decimals(1, 0, -1), "no_payment", False),
            ("no freight", *to_decimals(0, 1, 1), "overpaid", False),
            ("no items", *to_decimals(0, -2, -2), "no_items", False),
        ],
    )


def test_review_csv_export_preserves_values_except_empty_strings(spark, extract):
    timestamp = parse_timestamp("2024-09-08 00:30:00.000001")
    review = ("007", None, 0, "NA", ' "a",\\\r\n\t📦 ', timestamp, None)
    source = extract(reviews=[review, review, ("r", "o", 5, "", " ")])
    expected = [review, review, ("r", "o", 5, None, " ", None, None)]
    assert_rows_equal(plans.export_reviews_csv(spark, source), expected)


def test_orders_as_of_includes_changes_at_cutoff_timestamp(spark, extract):
    source = extract(
        orders=[
            make_order(order_id, status="created")
            for order_id in ("changed", "deleted", "later")
        ],
        order_updates=[
            update(1, "2024-07-05", "upsert", "changed", "c", "shipped"),
            update(2, "2024-07-04", "delete", "deleted"),
            update(3, "2024-07-05 00:00:00.000001", "delete", "later"),
        ],
    )
    snapshot_df = plans.orders_as_of(
        spark, source, parse_timestamp("2024-07-05")
    ).select("order_id", "order_status")
    assert_rows_equal(snapshot_df, [("changed", "shipped"), ("later", "created")])


def test_late_causes_include_orders_without_items_and_normalize_state_codes(
    spark, extract
):
    source = extract(
        orders=[
            make_order(key, "2024-01-01", "2024-01-09", "2024-01-08", key)
            for key in "abc"
        ],
        order_items=[make_item("a"), make_item("b"), make_item("b")],
        customers=[("a", None, None, None, "aa "), ("b", None, None, None, "AA")],
        sellers=[("s", None, None, "bb")],
    )
    shop = open_shop(spark, source)
    counts_df = aggregate_deliveries(
        shop.orders, shop.items, *geocode_customers_and_sellers(shop), shop.products
    )
    assert_rows_equal(
        counts_df.select("route", "orders", "late"),
        [("BB > AA", 2.0, 2.0), (None, 1.0, 1.0)],
    )
