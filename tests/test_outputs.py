"""Tests for the output written by the export, ingest, history, mart and sample jobs."""

import csv
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import ParseException

from marketloom import plans, reports
from marketloom.plans.history import as_of
from marketloom.specs import load_spec_sql
from tests.building import (
    parse_timestamp,
    generate_edge_case_tables,
    write_order_files,
    update,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, run_query, rows


def read_csv_export(export_dir):
    """Read the header and rows of a CSV export without using Spark."""
    parts = []
    for part in sorted(export_dir.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def test_exports_preserve_row_order_and_overwrite_previous_output(
    spark, awkward, empty, tmp_path, as_on_a_cluster, capsys
):
    plans.export_reports(spark, awkward, str(tmp_path))
    report_df = reports.orders_over_time(spark, awkward)
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in rows(report_df)
    ]
    assert read_csv_export(tmp_path / "orders_over_time") == [
        report_df.columns,
        *expected,
    ]
    (preview,) = [
        x for x in capsys.readouterr().out.split("\n\n") if "orders_over_time" in x
    ]
    assert len(preview.splitlines()) == 2 + 5

    plans.export_reports(spark, empty, str(tmp_path))
    assert read_csv_export(tmp_path / "orders_over_time") == [report_df.columns]


def test_query_parameters_prevent_sql_injection(spark, extract, tmp_path):
    # Sample SQL injection payload.
    payload = "card' OR '1' = '1"
    source = extract(payments=[("o1", 1, "card"), ("o2", 1, payload)])
    query = (
        "SELECT order_id AS `the order` FROM Payments_Fact WHERE payment_type = :kind"
    )
    result = plans.export_query(
        spark, source, str(tmp_path), "mine", query, {"kind": payload}
    )
    assert_rows_equal(result, [("o2",)])
    assert read_csv_export(tmp_path / "mine") == [["the order"], ["o2"]]


def test_allows_queries_and_rejects_write_statements(spark, extract, tmp_path):
    source = extract(payments=[("o1",), ("o2",)])
    query = "WITH p AS (FROM payments_fact SELECT order_id) SELECT * FROM p ORDER BY 1 DESC;\n"
    plans.export_query(spark, source, str(tmp_path), "mine", query)
    assert read_csv_export(tmp_path / "mine") == [["order_id"], ["o2"], ["o1"]]
    with pytest.raises(ParseException):
        plans.sql_query(
            spark, source, "INSERT INTO payments_fact SELECT * FROM payments_fact"
        )


@pytest.mark.parametrize(
    "ending", ["; -- total", ";\n/* it's\nall; */ ;\n", " -- no ; here"]
)
def test_query_allows_trailing_comments(spark, extract, ending):
    query = f"SELECT count(*), '; --' -- it's a count;\nFROM payments_fact{ending}"
    assert_rows_equal(
        plans.sql_query(spark, extract(payments=[("o1",)]), query), [(1, "; --")]
    )


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b"])
def test_export_rejects_unsafe_output_names(spark, empty, tmp_path, name):
    with pytest.raises(ValueError, match="plain output name"):
        plans.export_query(spark, empty, str(tmp_path), name)


def test_export_overwrites_previous_export_but_not_table(spark, extract):
    source = extract(payments=[("o1", 1, "card", 1, 5)])
    for _ in range(2):
        assert plans.export_query(spark, source, source).count() == 1
    with pytest.raises(FileExistsError):
        plans.export_query(spark, source, source, "shop_orders.parquet")


def test_dashboard_refreshes_warehouse_and_masks_ids(spark, extract, tmp_path):
    source = extract(
        orders=[("o1", "c1", None, "2020-01-05"), ("o2", "c1", None, "2020-02-05")],
        order_items=[
            (o, 1, "product-1234", "seller-5678", None, 10, 1) for o in ("o1", "o2")
        ],
        products=[("product-1234",)],
        sellers=[("seller-5678",)],
    )
    date_range = (date(2020, 1, 1), date(2020, 1, 31))
    plans.dashboard_tables(
        spark, f"{tmp_path}/warehouse", f"{tmp_path}/panels", *date_range, source
    )
    panels = {
        p.name: rows(spark.read.parquet(str(p)))
        for p in (tmp_path / "panels").iterdir()
    }
    assert len(panels) == 9
    assert panels["monthly_item_revenue_in_range"] == [("2020-01", 11.0)]
    assert panels["seller_performance"] == [("***5678", 2, 22.0)]
    assert panels["top_products_labelled"] == [("***1234 - None", 2, 22.0)]


def test_malformed_lines_are_quarantined_once_with_reason(spark, awkward, tmp_path):
    for _ in range(2):
        plans.ingest_order_files(spark, awkward, str(tmp_path))
    orders_df = spark.read.parquet(str(tmp_path / "ingested_orders"))
    assert_matches_sql(orders_df, awkward, load_spec_sql("ingest_order_files"))
    quarantine_df = spark.read.parquet(str(tmp_path / "rejected_lines"))
    assert ("plain.csv", 8, "o3,c3", "wrong_field_count") in rows(quarantine_df)
    assert_rows_equal(
        quarantine_df.drop("line_text"),
        [
            ("broken.csv", 2, "malformed_header"),
            ("plain.csv", 8, "wrong_field_count"),
            ("plain.csv", 9, "malformed_quoting"),
            ("plain.csv", 10, "malformed_quoting"),
        ],
    )


def test_reads_order_files_from_directory(spark, awkward, tmp_path):
    write_order_files(tmp_path, generate_edge_case_tables(seed=7)["order_files"])
    for job in (plans.ingest_order_files, plans.order_file_audit):
        assert_matches_sql(
            job(spark, str(tmp_path)), awkward, load_spec_sql(job.__name__)
        )


def test_parses_long_lines_without_truncation(spark, extract):
    status = 'a "b", ' * 50_000
    escaped = status.replace('"', '""')
    source = extract(
        order_files=[("f", 1, "order_id,order_status"), ("f", 2, f'o1,"{escaped}"')]
    )
    assert_rows_equal(
        plans.ingest_order_files(spark, source).select("order_status"), [(status,)]
    )


def test_history_supports_point_in_time_queries(spark, extract, tmp_path):
    source = extract(
        order_updates=[
            update(4, "2024-07-07", "upsert", "o1", "c", "created"),
            update(3, "2024-07-05", "delete", "o1"),
            update(2, "2024-07-03", "upsert", "o1", "c", "shipped"),
            update(1, "2024-07-01", "upsert", "o1", "c", "created"),
        ]
    )
    plans.order_status_history(spark, source, str(tmp_path))
    history_df = plans.order_status_history(spark, source, str(tmp_path))
    expected = {
        "06-30": [],
        "07-02": [(1,)],
        "07-03": [(2,)],
        "07-05": [],
        "08-01": [(3,)],
    }
    for day, versions in expected.items():
        assert_rows_equal(
            as_of(history_df, parse_timestamp(f"2024-{day}")).select("version"),
            versions,
        )


def test_mart_is_partitioned_by_month(spark, awkward, extract, tmp_path):
    plans.item_sales_mart(spark, awkward, str(tmp_path))
    source = extract(
        orders=[("o1", "c", None, "2020-01-05")], order_items=[("o1", 1), ("o2", 2)]
    )
    assert plans.item_sales_mart(spark, source, str(tmp_path)).count() == 2
    partition_df = spark.read.parquet(
        str(tmp_path / "item_sales_mart" / "purchase_month=2020-01")
    )
    assert_rows_equal(partition_df.select("order_id"), [("o1",)])


def test_sample_includes_all_related_rows_for_each_order(spark, any_extract, tmp_path):
    tables = ("orders", "order_items", "payments", "reviews")
    counts = [
        Counter(
            order_id
            for (order_id,) in run_query(
                any_extract, f"SELECT order_id FROM shop_{table}"
            )
        )
        for table in tables
    ]
    order_ids = counts[0].keys() - {None}
    summary = rows(plans.sample_orders(spark, any_extract, str(tmp_path)))
    sampled_ids = {row[0] for row in summary}
    assert sampled_ids <= order_ids
    assert abs(len(sampled_ids) - 0.1 * len(order_ids)) <= 1.5 * math.sqrt(
        len(order_ids)
    )
    assert_rows_equal(
        summary,
        [
            (order_id, *[count[order_id] for count in counts])
            for order_id in sampled_ids
        ],
    )
    reviews = [
        row
        for row in run_query(any_extract, "SELECT * FROM shop_reviews")
        if row[1] in sampled_ids
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "reviews_fact_sample")), reviews
    )


def test_sampling_depends_only_on_order_id_and_seed(spark, extract):
    def sample_order_ids(numbers, seed):
        source = extract(orders=[(f"{n:04d}",) for n in numbers])
        return {
            row.order_id
            for row in plans.sample_orders(spark, source, seed=seed).collect()
        }

    small_sample = sample_order_ids(range(300), seed=1)
    assert small_sample == {
        order_id
        for order_id in sample_order_ids(reversed(range(900)), seed=1)
        if order_id < "0300"
    }
    assert small_sample != sample_order_ids(range(300), seed=2)
