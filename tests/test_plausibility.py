"""Tests for cross-record data quality checks and cleansing, with hand-computed results."""

from datetime import date, timedelta

from marketloom import plans, quality
from tests.building import update
from tests.comparing import assert_rows_equal


def test_price_outliers_are_relative_to_product_median(spark, extract):
    prices = ["19.00", "20.00", "21.00", "2000.00", "2.00", "-20.00", None]
    items = [
        ("o", item_id, "p", "s", None, price) for item_id, price in enumerate(prices)
    ]
    source = extract(order_items=[*items, ("o", 9, "dear", "s", None, "2000.00")])
    outliers_df = quality.price_outliers(spark, source).select(
        "order_item_id", "usual_price", "reason"
    )
    assert_rows_equal(
        outliers_df,
        [(3, 20.0, "too_high"), (4, 20.0, "too_low"), (5, 20.0, "not_positive")],
    )


def test_renamed_payment_type_is_reported_as_drift(spark, extract):
    source = extract(
        orders=[("jan", "c", None, "2024-01-01"), ("feb", "c", None, "2024-02-01")],
        payments=[("jan", 1, "card")] * 3 + [("feb", 1, "CARD")],
    )
    drift_df = quality.label_drift(spark, source).filter("column_name = 'payment_type'")
    expected = [("2024-01", 3, 25.0, "card"), ("2024-02", 1, 75.0, "CARD")]
    assert_rows_equal(drift_df.drop("column_name"), expected)


def test_merge_dry_run_reports_cleared_values(spark, extract):
    source = extract(
        orders=[
            ("kept", "c"),
            ("edited", "c", "created"),
            ("gone", "c"),
            ("gone", "c"),
        ],
        order_updates=[
            update(1, "2024-07-01", "upsert", "edited", None, "shipped", "2024-06-30"),
            update(2, "2024-07-01", "delete", "gone"),
            update(3, "2024-07-01", "delete", "never seen"),
            update(4, "2024-07-01", "upsert", "new"),
        ],
    )
    expected = [
        ("*", "inserted", 1),
        ("*", "replaced", 1),
        ("*", "deleted", 2),
        ("customer_id", "cleared", 1),
        ("order_status", "changed", 1),
        ("order_purchase_timestamp", "filled", 1),
    ]
    assert_rows_equal(quality.merge_impact(spark, source), expected)


def test_delete_counts_as_separate_status_transition(spark, extract):
    source = extract(
        order_updates=[
            update(1, "2024-07-01", "upsert", "o", "c", "created"),
            update(2, "2024-07-02", "upsert", "o", "c", None),
            update(3, "2024-07-04", "delete", "o"),
            update(4, "2024-07-09", "upsert", "o", "c", "created"),
        ]
    )
    expected = [
        ("created", None, False, 1, 24.0, 24.0),
        (None, None, True, 1, 48.0, 48.0),
    ]
    assert_rows_equal(plans.status_transitions(spark, source), expected)


def test_address_uses_single_record_and_fills_nulls_from_zip_prefix(spark, extract):
    source = extract(
        customers=[
            ("sparse", "p", "1234", None, None),
            ("moved", "p", "99999", None, None),
            ("moved", "p", "01234", " SÃO ÇÁ", "bb "),
        ],
        geolocation=[("01234", -23.5, -46.5, "Vila Nova", "AA")],
    )
    expected = [
        ("sparse", "01234", "vila nova", "AA", -23.5, -46.5, False),
        ("moved", "01234", "sao ca", "BB", -23.5, -46.5, True),
    ]
    assert_rows_equal(plans.customer_addresses(spark, source), expected)


def test_volume_anomalies_flag_outage_but_not_low_volume_sundays(spark, extract):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(71)]
    outage_date = date(2024, 3, 5)
    orders = [
        (f"{day} {n}", "c", None, day.isoformat())
        for day in days
        for n in range(1 if day.weekday() == 6 else 24)
        if day != outage_date
    ]
    anomalies_df = quality.volume_anomalies(
        spark, extract(orders=orders[:-20])
    ).orderBy("purchase_date")
    assert anomalies_df.first().purchase_date == outage_date
    assert_rows_equal(
        anomalies_df.drop("purchase_date"),
        [(0, True, 24.0, -4.8), (4, False, 24.0, -4.0)],
    )
