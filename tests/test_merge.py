"""Tests for change feed merges: batching, out-of-order updates, replays and failure recovery."""

import random

import pytest

from marketloom import plans, reports
from marketloom.plans.merge import OrderMerger
from marketloom.sources.warehouse import Warehouse
from marketloom.specs import expand, load_spec_sql
from tests.building import generate_edge_case_tables, update
from tests.comparing import assert_matches_sql, assert_rows_equal, run_query

ORDERS = [
    ("jan", "c", "created", "2024-01-05"),
    ("feb", "c", "created", "2024-02-05"),
    ("mar", "c", "created", "2024-03-05"),
    (None, "c", "created", "2024-02-06"),
    ("undated",),
]
UPDATES = [
    update(1, "2024-07-02", "delete", "jan"),
    update(2, "2024-07-02", "upsert", "feb", "c", "shipped", "2024-04-05"),
    update(3, "2024-07-02", "delete", "undated"),
]
EXPECTED_ORDERS = [("feb", "shipped"), ("mar", "created"), (None, "created")]


def select_statuses(orders_df):
    return orders_df.select("order_id", "order_status")


def test_batch_order_does_not_affect_table_or_report(spark, awkward, extract, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    updates = tables["order_updates"]
    random.Random(8).shuffle(updates)
    for batch in (updates[:40], updates[40:90], updates[:40], updates[90:]):
        source = extract(orders=tables["orders"], order_updates=batch)
        plans.incremental_orders_over_time(spark, source, str(tmp_path))

    merger = OrderMerger(Warehouse(spark, tmp_path))
    assert_matches_sql(
        merger.warehouse.orders, awkward, load_spec_sql("merge_order_updates")
    )
    assert_rows_equal(
        merger.monthly_report(), reports.orders_over_time(spark, str(tmp_path))
    )
    invalid_updates_sql = """
        SELECT update_id FROM shop_order_updates EXCEPT SELECT update_id FROM ${valid_updates}
    """
    quarantined_df = (
        merger.quarantine.read().filter("reason IS NOT NULL").select("update_id")
    )
    assert_rows_equal(quarantined_df, run_query(awkward, expand(invalid_updates_sql)))


def test_unaffected_month_partitions_are_not_rewritten(spark, extract, tmp_path):
    def list_march_files():
        return sorted((tmp_path / "orders_fact" / "layout_piece=2024-03_0").iterdir())

    plans.write_warehouse(spark, extract(orders=ORDERS), str(tmp_path))
    files_before = list_march_files()
    changes_df = plans.incremental_orders_over_time(
        spark, extract(order_updates=UPDATES), str(tmp_path)
    )
    assert list_march_files() == files_before
    assert_rows_equal(changes_df.filter("NOT changed").select("month"), [("2024-03",)])
    assert_rows_equal(
        select_statuses(Warehouse(spark, tmp_path).orders), EXPECTED_ORDERS
    )
    assert_rows_equal(
        select_statuses(spark.table("orders_transformed")), EXPECTED_ORDERS
    )


def test_single_update_rewrites_only_one_partition_of_large_month(
    spark, extract, tmp_path, monkeypatch
):
    def list_part_files():
        return {
            (path.parent.name, path.name)
            for path in tmp_path.glob("orders_fact/*/part-*")
        }

    monkeypatch.setattr("marketloom.sources.warehouse.BYTES_PER_ID_BUCKET", 500)
    orders = [(f"o{index}", "c", "created", "2024-03-05") for index in range(60)]
    plans.incremental_orders_over_time(spark, extract(orders=orders), str(tmp_path))
    files_before = list_part_files()
    source = extract(order_updates=[update(1, "2024-07-02", "delete", "o7")])
    changes_df = plans.incremental_orders_over_time(spark, source, str(tmp_path))
    assert len(files_before) > 4 and len(files_before - list_part_files()) == 1
    assert_rows_equal(changes_df, [("2024-03", 60, 59, 0, 0, True)])


def test_stale_update_does_not_overwrite_newer_update(spark, extract, tmp_path):
    plans.merge_order_updates(
        spark, extract(orders=ORDERS, order_updates=UPDATES), str(tmp_path)
    )
    stale_updates = [
        update(8, "2024-07-01", "upsert", "jan"),
        update(0, "2024-07-02", "delete", "feb"),
    ]
    merged_df = plans.merge_order_updates(
        spark, extract(order_updates=stale_updates), str(tmp_path)
    )
    assert_rows_equal(select_statuses(merged_df), EXPECTED_ORDERS)


@pytest.mark.parametrize(
    "step", ["_replace_pieces", "_recount_pieces", "_extend_ledger"]
)
def test_next_run_completes_interrupted_merge(
    spark, extract, tmp_path, monkeypatch, step
):
    source = extract(orders=ORDERS, order_updates=UPDATES)
    with monkeypatch.context() as patch:
        patch.setattr(OrderMerger, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            plans.incremental_orders_over_time(spark, source, str(tmp_path))
    with pytest.raises(RuntimeError, match="has not finished"):
        reports.orders_over_time(spark, str(tmp_path))

    stale_source = extract(order_updates=[update(9, "2024-07-01", "upsert", "jan")])
    assert_rows_equal(
        select_statuses(plans.merge_order_updates(spark, stale_source, str(tmp_path))),
        EXPECTED_ORDERS,
    )
    stored_report_df = OrderMerger(Warehouse(spark, tmp_path)).monthly_report()
    assert_rows_equal(
        stored_report_df, [("2024-02", 0, 0), ("2024-03", 1, 0), ("2024-04", 1, 0)]
    )


def test_change_feed_is_reapplied_after_full_refresh(spark, extract, tmp_path):
    source = extract(orders=ORDERS, order_updates=UPDATES)
    plans.merge_order_updates(spark, source, str(tmp_path))
    plans.write_warehouse(spark, source, str(tmp_path))
    assert Warehouse(spark, tmp_path).orders.count() == len(ORDERS)
    assert_rows_equal(
        select_statuses(plans.merge_order_updates(spark, source, str(tmp_path))),
        EXPECTED_ORDERS,
    )
