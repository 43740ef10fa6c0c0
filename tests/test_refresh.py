"""Tests for full loads: stored output, reruns and failure handling."""

import math
from decimal import Decimal

import pytest

from marketloom import plans, quality, reports
from marketloom.plans import refresh
from marketloom.sources import schemas
from marketloom.sources.csv_files import MISSING_TOKENS, read_written_csv, write_csv
from marketloom.sources.extract import Extract
from marketloom.sources.schemas import QUERYABLE_NAMES
from marketloom.sources.warehouse import Warehouse
from marketloom.specs import load_spec_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, connect

DERIVED_TABLES = {
    "orders_fact": "order_features",
    "products_dim": "translate_categories",
}


def expected_table_sql(table: schemas.Table) -> str:
    spec_name = DERIVED_TABLES.get(table.name)
    return (
        load_spec_sql(spec_name) if spec_name else f"SELECT * FROM {table.dataset.name}"
    )


def expected_totals(folder, queries, missing_tokens=()):
    """Yield the expected control totals for each column, computed in plain Python."""
    for name, query in queries.items():
        cursor = connect(folder).execute(query)
        records = cursor.fetchall()
        for index, (column, data_type, *_) in enumerate(cursor.description):
            values = [
                row[index]
                for row in records
                if row[index] not in (None, *missing_tokens)
            ]
            if str(data_type) == "VARCHAR":
                total = float(sum(map(len, values)))
            elif str(data_type) in ("DOUBLE", "TIMESTAMP"):
                values = [
                    v for v in values if not (isinstance(v, float) and math.isnan(v))
                ]
                total = None
            else:
                total = float(sum(values, Decimal(0)))
            yield name, column, len(records), len(records) - len(values), total


@pytest.fixture(scope="module")
def raw_csv(spark, awkward, tmp_path_factory):
    """Write the edge-case extract as CSV, reversing the column order of every file."""
    folder = tmp_path_factory.mktemp("raw-csv")
    for name, df in Extract(spark, awkward).discover_all().items():
        write_csv(df.select(*reversed(df.columns)), f"{folder}/{name}.csv")
    return str(folder)


def test_warehouse_preserves_all_rows_and_values(spark, any_extract, tmp_path):
    totals_df = plans.build_warehouse(spark, any_extract, str(tmp_path))
    queries = {
        table.name: expected_table_sql(table) for table in schemas.WAREHOUSE_TABLES
    }
    assert_rows_equal(totals_df, expected_totals(any_extract, queries))
    for table in schemas.WAREHOUSE_TABLES:
        stored_df = Warehouse(spark, tmp_path).table(table)
        assert_matches_sql(stored_df, any_extract, expected_table_sql(table))
        csv_df = read_written_csv(stored_df, f"{tmp_path}/cleaned_csv/{table.csv_name}")
        assert_rows_equal(csv_df, stored_df.replace("", None))


def test_refresh_registers_views_and_warns_about_undelivered_orders(
    spark, extract, caplog
):
    plans.write_warehouse(
        spark, extract(orders=[("o1",), ("o2",)], payments=[("o1", 1, "card", 1, 5)])
    )
    assert all(spark.catalog.tableExists(name) for name in QUERYABLE_NAMES)
    payments_df = spark.sql("SELECT order_id, payment_value FROM orders_transformed")
    assert_rows_equal(payments_df, [("o1", 5), ("o2", None)])
    assert "2 orders have not been delivered" in caplog.text


def test_failed_refresh_blocks_reads_until_rerun(spark, extract, tmp_path, monkeypatch):
    plans.build_warehouse(
        spark, extract(orders=[("old", "c", None, "2020-01-01")]), str(tmp_path)
    )
    new_extract = extract(orders=[("new", "c", None, "2021-05-01")])

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_csv", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            plans.build_and_validate(spark, new_extract, str(tmp_path))
    assert not (tmp_path / "validation_log").exists()
    with pytest.raises(RuntimeError, match="has not finished"):
        reports.orders_over_time(spark, str(tmp_path))

    findings = plans.build_and_validate(spark, new_extract, str(tmp_path))
    assert_matches_sql(findings, new_extract, load_spec_sql("build_and_validate"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "validation_log")).drop("run"), findings
    )
    assert_rows_equal(
        reports.orders_over_time(spark, str(tmp_path)), [("2021-05", 1, 0)]
    )


def test_missing_dataset_is_reported_before_any_write(spark, empty, tmp_path):
    source = Extract(spark, empty, {"shop_reviews": "elsewhere.csv"})
    with pytest.raises(FileNotFoundError, match="shop_reviews"):
        plans.build_warehouse(spark, source, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_raw_csv_loads_with_declared_types(spark, awkward, raw_csv):
    queries = {d.name: f"SELECT * FROM {d.name}" for d in schemas.EXTRACT_DATASETS}
    expected = expected_totals(awkward, queries, ("", *MISSING_TOKENS))
    assert_rows_equal(plans.load_raw_bundle(spark, raw_csv), expected)


@pytest.mark.parametrize(
    ("infer_types", "extras"), [(False, ("1", "true")), (True, (1, True))]
)
def test_csv_refresh_keeps_extra_columns_and_logs_invalid_values(
    spark, extract, tmp_path, caplog, infer_types, extras
):
    folder = extract()
    header = ",".join(["purchase_month", "gift", *schemas.ORDERS.types])
    with open(f"{folder}/own name.csv", "w", encoding="utf-8") as file:
        file.write(
            f"{header}\n1,true,007,c1,NA,2024-01-01 10:00:00,soon,,2024-01-03 10:00:00,\n"
        )
    source = Extract(spark, folder, {"shop_orders": "own name.csv"})
    plans.build_warehouse(spark, source, str(tmp_path), infer_types=infer_types)
    orders_df = Warehouse(spark, tmp_path).orders
    columns = [
        "purchase_month",
        "gift",
        "order_id",
        "order_status",
        "delivery_time_days",
    ]
    assert_rows_equal(orders_df.select(*columns), [(*extras, "007", None, 2)])
    assert "{'order_approved_at': 1}" in caplog.text


def test_refresh_casts_parquet_columns_to_declared_types(spark, extract, tmp_path):
    folder = extract()
    schema = "order_id int, payment_value double, bank string"
    spark.createDataFrame([(7, 19.95, "own")], schema).write.parquet(
        f"{folder}/paid.parquet"
    )
    source = Extract(spark, folder, {"shop_payments": "paid.parquet"})
    plans.write_warehouse(spark, source, str(tmp_path))
    assert_rows_equal(
        Warehouse(spark, tmp_path).payments, [("7", Decimal("19.95"), "own")]
    )


def test_product_dimension_overwrites_output_but_not_warehouse(
    spark, awkward, raw_csv, tmp_path
):
    parquet_df = plans.build_product_dimension(spark, awkward, str(tmp_path))
    columns = parquet_df.columns
    expected = parquet_df.collect()
    assert_rows_equal(
        plans.build_product_dimension(spark, raw_csv, str(tmp_path)).select(*columns),
        expected,
    )
    (tmp_path / "orders_fact").mkdir()
    with pytest.raises(ValueError, match="is a warehouse"):
        plans.build_product_dimension(spark, awkward, str(tmp_path))


def test_cleaned_csv_reloads_idempotently_into_separate_store(
    spark, any_extract, tmp_path
):
    plans.write_csv_bundle(spark, any_extract, str(tmp_path / "csv"))
    queries = {
        name: expected_table_sql(table)
        for name, table in refresh.RELOADED_TABLES.items()
    }
    for _ in range(2):
        totals_df = plans.reload_cleaned_csv(
            spark, str(tmp_path / "csv"), str(tmp_path / "store")
        )
        assert_rows_equal(
            totals_df, expected_totals(any_extract, queries, ("", *MISSING_TOKENS))
        )


def test_reload_checks_both_inputs_exist_before_writing(spark, tmp_path):
    (tmp_path / "orders_clean.csv").write_text("order_id\no1\n")
    with pytest.raises(FileNotFoundError, match="customers_clean"):
        plans.reload_cleaned_csv(spark, str(tmp_path), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_table_profile_counts_nulls_and_nan(spark, any_extract):
    datasets = {dataset.name: dataset for dataset in schemas.EXTRACT_DATASETS}
    totals = expected_totals(
        any_extract, {name: f"SELECT * FROM {name}" for name in datasets}
    )
    expected = []
    for table, column, row_count, missing_count, _ in totals:
        types = datasets[table].types
        column_metadata = (table, column, list(types).index(column), types[column])
        expected.append(
            (*column_metadata, row_count - missing_count, missing_count, row_count)
        )
    assert_rows_equal(quality.table_profile(spark, any_extract), expected)
