"""Validation and deduplication of the order change feed, shared by batch and streaming jobs.

An upsert contains the full order row; a delete contains only its ID. Updates may be duplicated,
late or out of order, so they are resolved by event time rather than arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.sources.schemas import ORDERS

UPSERT = "upsert"
DELETE = "delete"

# The latest change takes precedence; ties are broken by the highest update ID.
PRECEDENCE_COLUMNS = ("changed_at", "update_id")
ORDER_FIELDS = tuple(column for column in ORDERS.types if column != "order_id")


def rejection_reason() -> Column:
    """Return the reason an update is invalid, or null if it is valid."""
    return (
        F.when(F.isnull("order_id"), "missing_order_id")
        .when(F.isnull("changed_at"), "missing_changed_at")
        .when(F.isnull("action"), "missing_action")
        .when(~F.col("action").isin(UPSERT, DELETE), "unknown_action")
    )


def is_valid() -> Column:
    """Return true for updates with no ``rejection_reason``. Supports Parquet predicate pushdown."""
    has_required_fields = (
        F.isnotnull("order_id") & F.isnotnull("changed_at") & F.isnotnull("action")
    )
    return has_required_fields & F.col("action").isin(UPSERT, DELETE)


def is_upsert() -> Column:
    """Return true for updates whose action is upsert."""
    return F.col("action") == UPSERT


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct invalid updates with their rejection ``reason``."""
    return (
        updates.filter(~is_valid()).distinct().withColumn("reason", rejection_reason())
    )


def get_latest_updates(
    updates: DataFrame, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Return the latest valid update for each order from a batch or streaming DataFrame."""
    latest_update = F.max(F.struct(*PRECEDENCE_COLUMNS, "action", *fields)).alias(
        "newest"
    )
    return (
        updates.filter(is_valid())
        .groupBy("order_id")
        .agg(latest_update)
        .select("order_id", "newest.*")
    )
