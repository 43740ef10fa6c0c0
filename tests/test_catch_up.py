"""Tests for warehouse ingestion of order files and the change feed, out of order and after failures."""

import pytest

from marketloom import plans
from marketloom.sources.batch_table import BatchTable
from marketloom.sources.warehouse import Warehouse
from tests.building import make_file_rows, update
from tests.comparing import assert_rows_equal

HEADER = "order_id,order_status"
STORED_ORDERS = [(order_id, "c", "stored") for order_id in ("a", "a", "d", None)]
FIRST_FILE = make_file_rows(
    "1.csv", HEADER, "a,first file", "b,first file", ",no id", "cut short"
)
SECOND_FILE = make_file_rows(
    "2.csv", HEADER, "a,early line", "a,late line", "c,deleted", ",no id"
)
UPDATES = [
    update(1, "2024-07-01", "upsert", "b", "c", "updated"),
    update(2, "2024-07-01", "delete", "c"),
    update(3, None, "delete", "d"),
]
EXPECTED_ORDERS = [
    ("a", "late line"),
    ("b", "updated"),
    ("d", "stored"),
    (None, "stored"),
]


def test_catch_up_is_order_independent_idempotent_and_resumable(
    spark, extract, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path)
    original_append = BatchTable.append
    partial_source = extract(
        orders=STORED_ORDERS, order_files=SECOND_FILE, order_updates=UPDATES[:1]
    )
    full_source = extract(order_files=FIRST_FILE + SECOND_FILE, order_updates=UPDATES)

    def fail_on_files_append(table, *args):
        if table.path.endswith("files"):
            raise OSError("stopped after the merge")
        original_append(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "append", fail_on_files_append)
        with pytest.raises(OSError, match="stopped after the merge"):
            plans.catch_up_warehouse(spark, partial_source, warehouse_dir)
    assert not (tmp_path / "exports").exists()

    manifest = plans.catch_up_warehouse(spark, full_source, warehouse_dir).collect()
    written_files = sorted(tmp_path.glob("orders_fact/*/*"))
    assert_rows_equal(
        plans.catch_up_warehouse(spark, full_source, warehouse_dir), manifest
    )
    assert sorted(tmp_path.glob("orders_fact/*/*")) == written_files

    orders_df = Warehouse(spark, warehouse_dir).orders.select(
        "order_id", "order_status"
    )
    assert_rows_equal(orders_df, EXPECTED_ORDERS + [(None, "no id")] * 2)
    rejected_df, quarantined_df = (
        BatchTable.open(spark, f"{warehouse_dir}/{name}").read().select("reason")
        for name in ("rejected_lines", "quarantined_updates")
    )
    assert_rows_equal(
        rejected_df.union(quarantined_df),
        [("wrong_field_count",), ("missing_changed_at",)],
    )
    assert len(list(tmp_path.glob("exports/*"))) == 8
    assert len(list(tmp_path.glob("validation_log/*"))) == 2
