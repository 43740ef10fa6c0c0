"""Tests that streams match batch queries despite out-of-order input and restarts after failures."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from marketloom import streaming
from marketloom.sources import batch_table
from marketloom.sources.batch_table import BatchTable
from marketloom.specs import load_spec_sql
from marketloom.streaming import review_match
from marketloom.streaming.runner import Pace, StreamJob
from tests.building import (
    parse_timestamp,
    generate_edge_case_tables,
    make_file_rows,
    append_tables,
    write_order_files,
    update,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

INPUT_DATASETS = {
    "stream_category_revenue": ["order_items"],
    "stream_current_orders": ["order_updates"],
    "stream_daily_funnel": ["orders"],
    "stream_delivery_review_match": ["orders", "reviews"],
    "stream_feed_quality": ["order_updates"],
    "stream_order_file_ingest": ["order_files"],
    "stream_overdue_alerts": ["order_updates"],
    "stream_purchase_sessions": ["orders"],
}


@pytest.fixture(autouse=True)
def fold_often(monkeypatch):
    monkeypatch.setattr(batch_table, "FOLD_FACTOR", 2)


def split_into_three_batches(dataset_name, records):
    if dataset_name == "order_files":
        file_names = sorted({row[0] for row in records})
        return [
            [row for row in records if row[0] in file_names[i::3]] for i in range(3)
        ]
    shuffled = random.Random(9).sample(records, len(records))
    return [shuffled[i::3] for i in range(3)]


@pytest.mark.parametrize("name", INPUT_DATASETS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=7)
    feed_batches = {
        feed: split_into_three_batches(feed, tables[feed])
        for feed in INPUT_DATASETS[name]
    }
    source = str(tmp_path / "landing")
    output = str(tmp_path / "output")
    append_tables(source, products=tables["products"], categories=tables["categories"])

    def ingest_batch(index):
        append_tables(
            source, **{feed: batches[index] for feed, batches in feed_batches.items()}
        )
        return getattr(streaming, name)(spark, source, output, Pace(files_per_batch=1))

    def run_with_failure(job, stream, mode, write_batch, original_run=StreamJob.run):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("stopped before the checkpoint was written")

        original_run(job, stream, mode, write_then_fail)

    ingest_batch(0)
    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "run", run_with_failure)
        with pytest.raises(
            StreamingQueryException, match="stopped before the checkpoint"
        ):
            ingest_batch(1)
    assert_matches_sql(ingest_batch(2), awkward, load_spec_sql(name))
    assert_matches_sql(
        getattr(streaming, name)(spark, source, output), awkward, load_spec_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name, feeds in INPUT_DATASETS.items() if "orders" in feeds]
)
def test_stream_handles_sentinel_timestamps_and_empty_files(spark, tmp_path, name):
    for timestamp in ("0001-01-01 00:00", "9999-12-31 23:59:59", None):
        orders = (
            [("o", "c", None, timestamp, None, None, timestamp)] if timestamp else []
        )
        append_tables(tmp_path, orders=orders, reviews=[])
    assert getattr(streaming, name)(spark, str(tmp_path), pace=Pace(1)).count() == 2


def test_late_arriving_order_merges_two_sessions(spark, tmp_path):
    def ingest_orders(*day_times):
        orders = [
            (f"o {day_time}", "c", None, f"2024-01-0{day_time}")
            for day_time in day_times
        ]
        append_tables(tmp_path, orders=orders)
        return streaming.stream_purchase_sessions(spark, str(tmp_path), str(tmp_path))

    assert (
        ingest_orders("1 23:00", "1 23:30", "2 00:30", "2 01:00:00.000001").count() == 3
    )
    last_ts = parse_timestamp("2024-01-02 01:00:00.000001")
    merged = (
        "c",
        parse_timestamp("2024-01-01 23:00"),
        parse_timestamp("2024-01-02 00:30"),
        4,
    )
    assert_rows_equal(
        ingest_orders("2 00:00", "1 23:00"), [merged, ("c", last_ts, last_ts, 1)]
    )


def test_alerts_are_raised_as_event_time_advances_and_cleared_by_updates(
    spark, tmp_path
):
    def make_upsert(
        update_id, changed_at, order_id, due_date, status="shipped", delivered=None
    ):
        return update(
            update_id,
            changed_at,
            "upsert",
            order_id,
            "c",
            status,
            None,
            None,
            None,
            delivered,
            due_date,
        )

    def run_alerts(*updates):
        append_tables(tmp_path, order_updates=updates)
        alerts_df = streaming.stream_overdue_alerts(spark, str(tmp_path), str(tmp_path))
        return dict(alerts_df.select("order_id", "overdue_days").collect())

    upserts = [
        make_upsert(n, "2024-07-01", order_id, "2024-07-05")
        for n, order_id in enumerate("abcde")
    ]
    assert run_alerts(*upserts) == {}
    assert run_alerts(update(10, "2024-07-07", "delete", "unrelated")) == dict.fromkeys(
        "abcde", 2
    )
    assert run_alerts(
        make_upsert(11, "2024-07-06", "a", "2024-07-05", delivered="2024-07-06"),
        make_upsert(12, "2024-07-06", "b", "2024-07-05", status="cancelled"),
        make_upsert(13, "2024-07-06", "c", "2024-07-20"),
        update(14, "2024-07-06", "delete", "d"),
        update(15, "2030-01-01", None, "invalid"),
    ) == {"e": 2}


def test_unchanged_alerts_are_not_rewritten_and_state_partitions_are_configurable(
    spark, tmp_path
):
    def make_upsert(update_id, changed_at, order_id):
        return update(
            update_id, changed_at, "upsert", order_id, "c", *[None] * 5, "2024-06-01"
        )

    append_tables(
        tmp_path,
        order_updates=[
            make_upsert(1, "2024-07-01", "a"),
            make_upsert(2, "2024-07-01", "b"),
        ],
    )
    streaming.stream_overdue_alerts(
        spark, str(tmp_path), str(tmp_path), Pace(state_partitions=3)
    )
    noop_upsert = make_upsert(3, "2024-07-02", "a")
    noop_delete = update(4, "2024-07-02", "delete", "unknown")
    append_tables(
        tmp_path,
        order_updates=[noop_upsert, noop_delete, make_upsert(5, "2024-07-03", "c")],
    )
    alerts_df = streaming.stream_overdue_alerts(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        alerts_df.select("order_id", "overdue_days"),
        [(order_id, 32) for order_id in "abc"],
    )
    for table in ("alerts", "awaited"):
        written_df = spark.read.parquet(
            f"{tmp_path}/overdue_alerts/{table}/batch-00000001"
        )
        assert_rows_equal(written_df.filter("_batch = 1").select("order_id"), [("c",)])
    assert len(list(tmp_path.glob("overdue_alerts/checkpoint/state/0/[0-9]*"))) == 3


def test_review_join_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(review_match, "DELIVERIES_PER_TASK", 10)
    timestamps = [
        parse_timestamp("2024-01-01") + timedelta(minutes=n) for n in range(200)
    ]
    events_df = spark.createDataFrame(
        [
            ("calm", timestamps[0], None, None, None),
            *[("hot", ts, "r", 5, ts) for ts in timestamps],
        ],
        "order_id string, delivered_at timestamp_ntz, review_id string, review_score int, "
        "answered_at timestamp_ntz",
    )
    sizes = (
        review_match.match_reviews(events_df, events_df, "left")
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(sizes) == 200 * 201 // 2 + 1 and max(sizes) < sum(sizes) / 2


def test_file_split_across_micro_batches_is_fully_loaded(spark, tmp_path):
    for line in reversed(make_file_rows("a.csv", "order_id", "o1", "o2")):
        append_tables(tmp_path, order_files=[line])
    loaded_df = streaming.stream_order_file_ingest(spark, str(tmp_path), pace=Pace(1))
    assert_rows_equal(loaded_df.select("order_id"), [("o1",), ("o2",)])


def test_review_replaces_unmatched_delivery_row(spark, tmp_path):
    def ingest_and_match(**tables):
        append_tables(tmp_path, **tables)
        matched_df = streaming.stream_delivery_review_match(
            spark, str(tmp_path), str(tmp_path)
        )
        return matched_df.select("order_id", "review_id")

    def make_review(review_id, answered_at):
        return (review_id, "o", 5, None, None, None, answered_at)

    delivery = {"order_id": "o", "order_delivered_customer_date": "2024-01-01 23:00"}
    late_review = make_review("late", "2024-01-08 23:00:00.000001")
    assert_rows_equal(
        ingest_and_match(orders=[delivery], reviews=[late_review]), [("o", None)]
    )
    assert_rows_equal(
        ingest_and_match(reviews=[make_review("last", "2024-01-08 23:00")]),
        [("o", "last")],
    )
    assert_rows_equal(ingest_and_match(orders=[delivery]), [("o", "last")])


def test_invalid_updates_are_quarantined_once(spark, tmp_path):
    invalid_updates = [
        update(1, None, "upsert", "o"),
        update(2, "2024-07-01", "drop", "o"),
    ]
    for _ in range(2):
        append_tables(tmp_path, order_updates=invalid_updates)
        assert streaming.stream_current_orders(
            spark, str(tmp_path), str(tmp_path)
        ).isEmpty()
    quarantine_df = BatchTable(
        spark, f"{tmp_path}/current_orders/quarantine", ["update_id"]
    ).read()
    expected_reasons = [(1, "missing_changed_at"), (2, "unknown_action")]
    assert_rows_equal(quarantine_df.select("update_id", "reason"), expected_reasons)


def test_redelivered_file_is_ingested_once(spark, tmp_path):
    for _ in range(2):
        append_tables(
            tmp_path, order_files=make_file_rows("a.csv", "order_id", "o1", "o2,extra")
        )
        assert (
            streaming.stream_order_file_ingest(
                spark, str(tmp_path), str(tmp_path)
            ).count()
            == 1
        )
    quarantine_df = BatchTable(spark, f"{tmp_path}/order_file_ingest/quarantine").read()
    assert_rows_equal(quarantine_df, [("a.csv", 3, "o2,extra", "wrong_field_count")])


def test_order_files_are_ingested_incrementally_from_landing_zone(
    spark, awkward, tmp_path
):
    source = tmp_path / "landing zone"
    output = str(tmp_path / "output")
    first, *rest = split_into_three_batches(
        "order_files", generate_edge_case_tables(seed=7)["order_files"]
    )
    for lines in (first, rest[0] + rest[1]):
        write_order_files(source, lines)
        loaded_df = streaming.stream_order_file_ingest(
            spark, str(source), output, Pace(1)
        )
    assert_matches_sql(loaded_df, awkward, load_spec_sql("stream_order_file_ingest"))


def test_batch_table_matches_reference_dict_and_compacts_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["key"], "key int, value int")
    rng, expected = random.Random(10), {}
    assert table.read().isEmpty()
    for batch_id in range(7):
        previous_snapshot = dict(expected)
        deleted_key, *upserted_keys = rng.sample([None, 1, 2, 3, 4], 3)
        expected.pop(deleted_key, None)
        expected.update(dict.fromkeys(upserted_keys, batch_id))
        df = spark.createDataFrame(
            [(key, batch_id) for key in upserted_keys], "key int, value int"
        )
        table.write(
            batch_id, df, deleted=spark.createDataFrame([(deleted_key,)], "key int")
        )
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=batch_id), previous_snapshot.items())
    assert len(table.live_folders()) == 3

    uncommitted_df = spark.createDataFrame([(1, 99)], "key int, value int")
    uncommitted_df.write.parquet(f"{tmp_path}/batch-00000007")
    assert table.next_batch() == 7
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(BatchTable.open(spark, str(tmp_path)).read(), expected.items())


def test_writer_deletes_only_its_own_expired_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "KEPT_BATCHES", 2)
    BatchTable(spark, str(tmp_path)).write(0, spark.range(1))
    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(1, 6):
        table.write(batch_id, spark.range(1))
    assert sorted(int(path.name[-1]) for path in tmp_path.iterdir()) == [0, 3, 4, 5]
    assert [table.read(before).count() for before in (4, 5, 6)] == [4, 5, 6]
