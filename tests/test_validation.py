"""Tests that injected data quality issues produce exactly the expected validation findings."""

import pytest

from marketloom import quality
from marketloom.operators.profiling import describe_columns
from marketloom.quality.validation import (
    check_features,
    check_missing,
    check_duplicates,
)
from tests.comparing import assert_rows_equal, rows

FEATURES_SCHEMA = "delivery_time_days long, approved_flag int, delivered_flag int, late_delivery_flag int"


def index_findings(findings):
    return {
        (check, subject): (value, level)
        for _, check, subject, value, level in rows(findings)
    }


def test_nan_is_missing_and_blank_text_is_not(spark):
    df = spark.createDataFrame(
        [(1.0, ""), (float("nan"), " "), (None, "NA")], "x double, `a.b` string"
    )
    assert_rows_equal(
        check_missing(df, "t"), [("t", "missing_values", "x", 2.0, "warning")]
    )
    assert_rows_equal(
        check_missing(df.drop("x"), "t"), [("t", "missing_values", "*", 0.0, "info")]
    )


def test_duplicates_are_counted_by_key_or_full_row(spark):
    data = [("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 2), ("b", 1)]
    df = spark.createDataFrame(data, "key string, n int")
    assert_rows_equal(
        check_duplicates(df, "t", ["key"]),
        [("t", "duplicate_rows", "key", 3.0, "warning")],
    )
    assert_rows_equal(
        check_duplicates(df, "t"), [("t", "duplicate_rows", "*", 1.0, "warning")]
    )
    assert_rows_equal(
        check_duplicates(df, "t", ["id"]),
        [("t", "required_column", "id", 0.0, "error")],
    )


def test_inconsistent_and_null_flags_are_reported(spark):
    findings = index_findings(
        check_features(
            spark.createDataFrame([(0, None, 0, 1), (4, 1, 1, 0)], FEATURES_SCHEMA)
        )
    )
    assert findings["late_not_delivered", "*"] == (1, "warning")
    assert findings["flag_distribution", "approved_flag=null"] == (1, "info")
    assert findings["summary", "approved_pct"] == (100, "info")
    assert findings["summary", "median_days"] == (2, "info")


def test_missing_column_skips_only_dependent_checks(spark, tmp_path, caplog):
    features_df = spark.createDataFrame([(3, 1, 1, 0)], FEATURES_SCHEMA).drop(
        "delivered_flag"
    )
    features_df.write.parquet(str(tmp_path / "orders_fact"))
    findings = index_findings(quality.validate_order_features(spark, str(tmp_path)))
    assert findings.pop(("required_column", "delivered_flag")) == (0, "error")
    assert {subject for _, subject in findings} == {
        *features_df.columns,
        "approved_flag=1",
        "late_delivery_flag=0",
        "avg_days",
        "median_days",
        "late_pct",
        "approved_pct",
    }
    levels = [
        record.levelname
        for record in caplog.records
        if "delivered_flag" in record.message
    ]
    assert levels == ["ERROR"]


@pytest.mark.parametrize(
    "column", ["order_id", "late_delivery_flag", "delivery_time_days"]
)
def test_invalid_schema_is_reported_without_raising(spark, column):
    findings = rows(
        check_features(spark.createDataFrame([("junk",)], f"{column} string"))
    )
    assert sum(row[1] == "required_column" for row in findings) == 4


def test_validation_log_retains_findings_from_every_run(spark, awkward, tmp_path):
    runs = [
        rows(quality.validate_tables(spark, awkward, str(tmp_path))) for _ in range(2)
    ]
    log_df = spark.read.parquet(str(tmp_path))
    assert log_df.select("run").distinct().count() == 2
    assert_rows_equal(log_df.drop("run"), runs[0] + runs[1])


def test_lists_column_metadata_for_view(spark, extract):
    column_metadata = rows(quality.table_columns(spark, extract(orders=[("o1",)])))
    assert column_metadata[0] == (0, "order_id", "string", True, 0)
    assert column_metadata[-2:] == [
        (11, "late_delivery_flag", "int", False, 0),
        (12, "payment_value", "decimal(28,2)", True, 1),
    ]
    assert_rows_equal(describe_columns(spark.range(3)), [(0, "id", "bigint", False)])


def test_order_feature_validation_accepts_custom_table(spark, extract):
    folder = extract(orders=[("o1",)])
    features_df = spark.createDataFrame([(3, 1, 0, 1)], FEATURES_SCHEMA)
    features_df.write.parquet(f"{folder}/orders_transformed")
    findings = quality.validate_order_features(
        spark, folder, table="orders_transformed"
    )
    assert index_findings(findings)["late_not_delivered", "*"] == (1, "warning")
