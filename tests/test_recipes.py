"""Tests for the recipes on a small dataset, with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from marketloom import recipes
from tests.building import parse_timestamp, make_file_rows, write_extract
from tests.comparing import assert_rows_equal

PURCHASED_AT = parse_timestamp("2024-02-29 23:00")
TABLES = {
    "orders": [
        (
            "late",
            "c",
            "done",
            "2024-02-29 23:00",
            None,
            None,
            "2024-03-02 22:00",
            "2024-03-02",
        ),
        ("open", "c", None, None, "2024-03-01"),
    ],
    "order_items": [
        ("late", 1, "p", "s", None, 1000, 0),
        ("late", 2, "p", "s", None, 1000, 250),
        ("lost", 1, "q", None, None, 1, None),
    ],
    "payments": [
        ("late", 1, "card", 2, "0.05"),
        ("late", 2, "card", 0, "1.95"),
        ("open", 1, None, 1, None),
    ],
    "reviews": [("r1", "late", 5, None, ""), ("r2", "late", 5)],
    "customers": [("c", None, None, None, "AA")] * 2,
    "sellers": [("s",), ("seller-1234", None, None, "BB")],
    "products": [("p",)] * 3,
    "geolocation": [("1", 0.0), ("1", float("nan")), ("1", None)],
    "order_files": make_file_rows("f", "2024-02-29 23:00:00,2023-02-29 00:00:00"),
}
REVENUES = Decimal("1000.00"), Decimal("1250.00")

# Expected values of each recipe's trailing columns.
EXPECTED = {
    "agg_global": [(3, sum(REVENUES))],
    "agg_grouped": [("card", 2, 1), ("card", 0, 1), (None, 1, 1)],
    "agg_count": [(5, 2, 1)],
    "agg_count_distinct": [("s", 1), (None, 1)],
    "agg_sum": [("late", 2, 2), ("open", None, 0)],
    "agg_mean": [("done", 1.0, 100.0), (None, 0.0, 0.0)],
    "agg_median": [("card", 1.0), (None, None)],
    "agg_stddev": [("p", 0.0), ("q", None)],
    "agg_min_max": [("c", PURCHASED_AT, PURCHASED_AT)],
    "agg_conditional_count": [("card", 1), (None, 0)],
    "agg_conditional_distinct": [(1,)],
    "agg_two_level": [(2, 1)],
    "share_of_total": [("s", 2, 200 / 3), (None, 1, 100 / 3)],
    "unpivot_metrics": [(1, "Price", 667.0), (2, "Freight", 125.0)],
    "delivery_time_days": [("late", 1), ("open", None)],
    "approved_flag": [("late", 0), ("open", 1)],
    "month_period": [("late", date(2024, 2, 1)), ("open", None)],
    "calendar_date": [("late", date(2024, 2, 29)), ("open", None)],
    "case_label": [("late", "Late"), ("open", None)],
    "cast_value": [("late", True, "1"), ("open", False, "0")],
    "parse_timestamp": [(PURCHASED_AT,), (None,)],
    "item_revenue": [(REVENUES[0],), (REVENUES[1],), (None,)],
    "safe_ratio": [("late", 1, None), ("late", 2, 400.0), ("lost", 1, None)],
    "round_value": [("late", 1, 0.03), ("late", 2, None), ("open", 1, None)],
    "null_test": [("1", 1, 2)],
    "mask_identifier": [("***s", None), ("***1234", "BB")],
    "product_label": [("***p - None",)] * 3,
    "format_currency": [("s", "R$ 2,250.00", "R$ 2,250")],
    "format_metric": [("2024-02", "1", "100.00%"), (None, "1", "0.00%")],
    "share_label": [("AA", "100.0%")],
    "filter_by_value": [(0, 1, 0, 0)],
    "filter_conjunction": [(1, 0, 1, 1)],
    "top_k": [("late", sum(REVENUES)), ("lost", None)],
    "join_items_products": [(revenue, None, 3) for revenue in REVENUES],
    "join_orders_items": [(revenue, "2024-02", 1) for revenue in REVENUES],
    "join_items_orders_customers": [(revenue, "AA", 2) for revenue in REVENUES],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_recipe_returns_expected_rows(spark, shop, name):
    result = getattr(recipes, name)(spark, shop)
    expected = EXPECTED[name]
    assert_rows_equal(result.select(result.columns[-len(expected[0]) :]), expected)
