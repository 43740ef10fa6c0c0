"""Order status history as validity periods (SCD Type 2), for point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import HOUR, elapsed, wall_clock
from marketloom.operators.enrich import with_delivery_features
from marketloom.operators.joins import union_by_name
from marketloom.operators.ordered import (
    has_large_group,
    max_preceding,
    min_preceding,
    with_window_aggregates,
    sum_preceding,
    sum_over_group,
)
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources import files, schemas
from marketloom.sources.change_feed import is_upsert, is_valid, get_latest_updates
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.shop import Source, open_extract

HISTORY_TABLE = "order_status_history"
DEFAULT_AS_OF_TIME = datetime(2024, 8, 1)


def build_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per period in which an order existed with an unchanged status.

    The first window pass drops updates that do not change the state. The second scans the
    remaining updates in reverse chronological order to find each period's ``valid_to``.
    """
    valid_updates = updates.filter(is_valid())
    is_skewed = has_large_group(valid_updates, "order_id")
    state = F.struct(
        is_upsert().cast("int").alias("exists"),
        F.when(is_upsert(), F.col("order_status")).alias("order_status"),
    )
    order_states = valid_updates.groupBy("order_id", "changed_at").agg(
        F.max_by(state, "update_id").alias("state")
    )
    lag_aggregates = {"previous": max_preceding(F.struct("changed_at", "state"))}
    state_changes = (
        with_window_aggregates(
            order_states, ["order_id"], ["changed_at"], lag_aggregates, is_skewed
        )
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .select("order_id", "changed_at", "state.*")
    )
    period_aggregates = {
        "valid_to": min_preceding("changed_at"),
        "later_periods": sum_preceding("exists"),
        "periods": sum_over_group("exists"),
    }
    return (
        with_window_aggregates(
            state_changes,
            ["order_id"],
            [F.desc("changed_at")],
            period_aggregates,
            is_skewed,
        )
        .filter(F.col("exists") == 1)
        .select(
            "order_id",
            (F.col("periods") - F.col("later_periods")).cast("int").alias("version"),
            "order_status",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the history row valid at ``moment`` for each order that existed at that time."""
    as_of_time = wall_clock(moment)
    is_unexpired = F.isnull("valid_to") | (F.col("valid_to") > as_of_time)
    return history.filter((F.col("valid_from") <= as_of_time) & is_unexpired)


def replay_until(orders: DataFrame, updates: DataFrame, moment: datetime) -> DataFrame:
    """Return the orders with all changes up to ``moment`` applied, regardless of arrival time."""
    latest_updates = materialize(
        get_latest_updates(updates.filter(F.col("changed_at") <= wall_clock(moment)))
    )
    unchanged_orders = orders.join(latest_updates, "order_id", "left_anti")
    upserts = latest_updates.filter(is_upsert()).select(*schemas.ORDERS.types)
    return with_delivery_features(union_by_name([unchanged_orders, upserts]))


def count_transitions(history: DataFrame) -> DataFrame:
    """Count status transitions, including deletes, with the mean and max hours in the prior status.

    Each period is joined to the next on both order ID and timestamp, which avoids join key skew.
    """
    next_periods = history.select(
        "order_id",
        F.col("valid_from").alias("valid_to"),
        F.col("order_status").alias("to_status"),
        F.lit(False).alias("deleted"),
    )
    duration_hours = elapsed("valid_from", "valid_to", HOUR)
    return (
        history.filter(~F.col("is_current"))
        .join(next_periods, ["order_id", "valid_to"], "left")
        .fillna({"deleted": True})
        .groupBy(F.col("order_status").alias("from_status"), "to_status", "deleted")
        .agg(
            F.count("*").alias("transitions"),
            F.avg(duration_hours).alias("avg_hours"),
            F.max(duration_hours).alias("max_hours"),
        )
    )


def order_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild the status history table from the change feed, and return it."""
    history = build_status_history(
        open_extract(spark, source).read(schemas.ORDER_UPDATES)
    )
    return replace_table(
        history, files.join(output or new_scratch_path(spark, "history"), HISTORY_TABLE)
    )


def status_transitions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild the status history table, and return transition counts and durations."""
    return count_transitions(order_status_history(spark, source, output))


def orders_as_of(
    spark: SparkSession, source: Source, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return an orders snapshot as of a time after the extract, to rerun a closed month's reports."""
    extract = open_extract(spark, source)
    return replay_until(
        extract.read(schemas.ORDERS), extract.read(schemas.ORDER_UPDATES), moment
    )
