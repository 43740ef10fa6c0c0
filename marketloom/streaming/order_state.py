"""Streaming jobs that maintain current order state and overdue alerts from the change feed.

The state store holds each order's latest update, including deletes, so a stale update that arrives
late has no effect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.orders import (
    CANCELLED,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    is_delivered,
)
from marketloom.functions.times import wall_clock, floor_days_between
from marketloom.operators.enrich import with_delivery_features
from marketloom.sources import schemas
from marketloom.sources.batch_table import BatchTable
from marketloom.sources.change_feed import (
    PRECEDENCE_COLUMNS,
    rejection_reason,
    is_upsert,
    is_valid,
    get_latest_updates,
)
from marketloom.sources.shop import Source
from marketloom.streaming.runner import AVAILABLE_NOW, Pace, StreamJob


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per order, plus the deduplicated invalid updates.

    Keeping both in one aggregation lets a single query feed the orders and quarantine tables.
    """
    group_keys = (
        F.when(is_valid(), F.col("order_id")),
        F.when(~is_valid(), F.col("update_id")),
    )
    payload_columns = [
        column for column in updates.columns if column not in PRECEDENCE_COLUMNS
    ]
    latest = F.max(F.struct(*PRECEDENCE_COLUMNS, *payload_columns)).alias("newest")
    return updates.groupBy(*group_keys).agg(latest).select("newest.*")


def get_active_orders(latest: DataFrame) -> DataFrame:
    """Return the orders whose latest update is a valid upsert, with their delivery features."""
    upserts = latest.filter(is_valid() & is_upsert())
    return with_delivery_features(
        upserts.select(*schemas.ORDERS.types, "update_id", "changed_at")
    )


def read_alerts(alerts: BatchTable, event_clock: BatchTable) -> DataFrame:
    """Read the stored alerts and add ``overdue_days`` as of the latest stored event time."""
    max_event_time = event_clock.read().agg(F.max("changed_at")).scalar()
    return alerts.read().withColumn(
        "overdue_days", floor_days_between(ESTIMATED_DELIVERY_AT, max_event_time)
    )


def stream_current_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's current row and delivery features, and quarantine invalid updates."""
    job = StreamJob(spark, "current_orders", output, pace)
    latest = latest_updates(job.read(source, schemas.ORDER_UPDATES)).withColumn(
        "reason", rejection_reason()
    )
    orders = job.table("orders", ["order_id"], get_active_orders(latest).schema)
    quarantine = job.table("quarantine", ["update_id"], latest.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = job.stage(batch_df)
        orders.write(
            batch_id,
            get_active_orders(batch_df),
            batch_df.filter(is_valid() & ~is_upsert()),
        )
        quarantine.write(batch_id, batch_df.filter(~is_valid()))

    job.run(latest, "update", process_batch)
    return orders.read()


def stream_overdue_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for undelivered orders that are past their estimated delivery time.

    The clock is the feed's maximum event time, so an order can become overdue without being
    updated. Each batch writes only the alerts it raises or clears. It checks only the orders it
    changes and those whose estimated delivery time has passed since the previous batch.
    """
    job = StreamJob(spark, "overdue_alerts", output, pace)
    fields = ["customer_id", "order_status", DELIVERED_AT, ESTIMATED_DELIVERY_AT]
    latest = get_latest_updates(job.read(source, schemas.ORDER_UPDATES), fields)
    alert_schema = latest.select(
        "order_id", "customer_id", ESTIMATED_DELIVERY_AT
    ).schema
    pending_orders, alerts = (
        job.table(name, alert_schema.names, alert_schema)
        for name in ("awaited", "alerts")
    )
    event_clock = job.table("clock", [], "changed_at timestamp_ntz")
    is_pending = (
        is_upsert() & ~is_delivered() & ~F.col("order_status").eqNullSafe(CANCELLED)
    )

    def build_overdue_filter(before: int) -> Column:
        (max_event_time,) = event_clock.read(before).agg(F.max("changed_at")).first()
        return (
            F.col(ESTIMATED_DELIVERY_AT) < wall_clock(max_event_time)
            if max_event_time
            else F.lit(False)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = job.stage(batch_df)
        event_times = batch_df.select("changed_at").union(
            event_clock.read(before=batch_id)
        )
        event_clock.replace(
            batch_id, event_times.agg(F.max("changed_at").alias("changed_at"))
        )
        was_overdue = build_overdue_filter(before=batch_id)
        is_overdue = build_overdue_filter(before=batch_id + 1)

        old_pending = pending_orders.read(
            before=batch_id, among=batch_df.select("order_id")
        )
        new_pending = batch_df.filter(is_pending).select(*alert_schema.names)
        pending_orders.exchange(batch_id, old_pending, new_pending)
        new_alerts = new_pending.union(
            pending_orders.read(before=batch_id + 1).filter(~was_overdue)
        ).filter(is_overdue)
        alerts.exchange(batch_id, old_pending.filter(was_overdue), new_alerts)

    job.run(latest, "update", process_batch)
    return read_alerts(alerts, event_clock)
