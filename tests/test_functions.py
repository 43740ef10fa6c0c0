"""Edge case tests for the column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from marketloom.functions import display, numbers, places, times
from marketloom.functions.columns import is_finite
from tests.building import parse_timestamp


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, *rows):
        result_df = spark.createDataFrame(rows, schema).select(expression)
        return [value for (value,) in result_df.collect()]

    return evaluate_expression


def test_floor_days_between_rounds_elapsed_time_down(evaluate):
    cases = {
        ("2020-01-01 23:00", "2020-01-02 01:00"): 0,
        ("2020-01-01 10:00", "2020-01-01 09:00"): -1,
        ("2020-01-02 10:00", "2020-01-01 10:00"): -1,
        ("2020-01-01 00:00", "2020-01-01 23:59:59.999999"): 0,
        ("2020-01-01 00:00:00.000001", "2020-01-01 00:00"): -1,
        # DST gap: the session time zone skips the hour after midnight on 2023-09-03.
        ("2023-09-03 00:30", "2023-09-04 00:45"): 1,
        ("0001-01-01 00:00", "9999-12-31 00:00"): 3652058,
    }
    rows = [(parse_timestamp(start), parse_timestamp(end)) for start, end in cases]
    days = evaluate(
        times.floor_days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", *rows
    )
    assert days == list(cases.values())


def test_hour_truncation_ignores_session_time_zone(evaluate):
    rows = [
        (parse_timestamp("2023-09-03 00:30"),),
        (parse_timestamp("1969-12-31 23:59:59"),),
    ]
    hours = evaluate(times.period_start("t", times.HOUR), "t timestamp_ntz", *rows)
    assert hours == [
        parse_timestamp("2023-09-03 00:00"),
        parse_timestamp("1969-12-31 23:00"),
    ]


def test_date_range_includes_full_start_and_end_days(evaluate):
    end_of_day = "23:59:59.999999"
    timestamps = [
        f"2020-01-30 {end_of_day}",
        "2020-01-31",
        f"2020-01-31 {end_of_day}",
        "2020-02-01",
    ]
    rows = [(parse_timestamp(timestamp),) for timestamp in timestamps]
    day = date(2020, 1, 31)
    in_range = evaluate(times.within_dates("t", day, day), "t timestamp_ntz", *rows)
    assert in_range == [False, True, True, False]
    assert all(evaluate(times.within_dates("t", day, None), "t timestamp_ntz", *rows))


def test_malformed_timestamps_raise_only_in_strict_mode(evaluate):
    assert evaluate(
        times.parse_timestamp_ntz("t", strict=False), "t string", ("2024-02-30",)
    ) == [None]
    with pytest.raises(DateTimeException):
        evaluate(times.parse_timestamp_ntz("t"), "t string", ("2024-02-30",))


def test_ratios_round_half_away_from_zero_exactly(evaluate):
    cases = {
        ("2.01", 2): 1.01,
        ("-2.01", 2): -1.01,
        ("2.01", -2): -1.01,
        ("49999999.99", 10**10): 0.0,
        ("50000000.00", 10**10): 0.01,
        ("1.00", 0): None,
    }
    rows = [(Decimal(total), count) for total, count in cases]
    rounded = evaluate(
        numbers.rounded_ratio("t", "n"), "t decimal(18,2), n bigint", *rows
    )
    assert rounded == list(cases.values())


def test_is_finite_rejects_nan_and_infinity(evaluate):
    rows = [(1.0,), (float("nan"),), (float("-inf"),), (None,)]
    assert evaluate(is_finite("x"), "x double", *rows) == [True, False, False, None]


def test_masked_ids_show_at_most_four_characters(evaluate):
    rows = [("abcdef", "home"), ("s9", None), (None, "home")]
    labels = evaluate(
        display.format_product_label("id", "category"),
        "id string, category string",
        *rows,
    )
    assert labels == ["***cdef - home", "***s9 - None", None]


def test_currency_has_thousands_separators(evaluate):
    texts = evaluate(
        display.currency_text("x"), "x double", (1234.5,), (-7.0,), (None,)
    )
    assert texts == ["R$ 1,234.50", "R$ -7.00", None]


def test_only_shares_above_three_percent_are_labelled(evaluate):
    labels = evaluate(
        display.format_share_label("x"), "x double", (3.0,), (3.1,), (12.35,), (12.25,)
    )
    assert labels == ["", "3.1%", "12.4%", "12.2%"]


def test_zip_prefixes_are_padded_but_never_truncated(evaluate):
    prefixes = evaluate(
        places.pad_zip_prefix("z"), "z string", ("123",), ("1234567",), (None,)
    )
    assert prefixes == ["00123", "1234567", None]


def test_normalizes_city_names(evaluate):
    rows = [(" São Çá ",), ("SÃO ÇÁ",), ("Łódź",), (None,)]
    cities = evaluate(places.clean_city("city"), "city string", *rows)
    assert cities == ["sao ca", "sao ca", "łodz", None]


def test_great_circle_distances(evaluate):
    distance = places.great_circle_km(F.lit(0.0), F.lit(0.0), "lat", "lng")
    km = evaluate(
        distance,
        "lat double, lng double",
        (0.0, 0.0),
        (1.0, 0.0),
        (0.0, 180.0),
        (None, 1.0),
    )
    assert km == [
        0.0,
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(20015.087, abs=1e-3),
        None,
    ]
