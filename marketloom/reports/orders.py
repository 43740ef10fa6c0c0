"""Order volume reports: monthly trend, conversion funnel and backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.display import format_number
from marketloom.functions.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from marketloom.functions.times import date_of, month_start, format_month
from marketloom.operators.distributions import labelled_rows
from marketloom.operators.enrich import with_customer_state
from marketloom.operators.joins import deduplicate_by_key
from marketloom.operators.series import fill_missing_days
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop

# Funnel columns and their display labels, in stage order.
FUNNEL_STAGES = {
    "placed_orders": "Placed",
    "approved_orders": "Approved",
    "delivered_orders": "Delivered",
}


def count_by_month(orders: DataFrame) -> DataFrame:
    """Count distinct orders and delivered rows per purchase month (null for undated orders)."""
    return (
        orders.groupBy(month_start(PURCHASED_AT).alias("month"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("delivered_flag").alias("delivered_orders"),
        )
        .withColumn("month", format_month("month"))
    )


def count_by_day(orders: DataFrame) -> DataFrame:
    """Count distinct ``orders`` per ``purchase_date``, filling gaps in the date range."""
    daily_counts = (
        orders.filter(F.isnotnull(PURCHASED_AT))
        .groupBy(date_of(PURCHASED_AT).alias("purchase_date"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return fill_missing_days(daily_counts, "purchase_date", ["orders"])


def count_funnel(orders: DataFrame) -> DataFrame:
    """Count distinct orders, approved rows and delivered rows, each stage independently."""
    return orders.agg(
        F.count_distinct("order_id").alias("placed_orders"),
        F.sum("approved_flag").alias("approved_orders"),
        F.sum("delivered_flag").alias("delivered_orders"),
    )


def label_funnel(funnel: DataFrame) -> DataFrame:
    """Unpivot the single-row funnel into one row per stage, with display text."""
    return labelled_rows(funnel, FUNNEL_STAGES).select(
        F.col("position").alias("stage_order"),
        F.col("label").alias("stage"),
        F.col("value").alias("count"),
        format_number("value").alias("display"),
    )


def count_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open and overdue orders per day and customer state, up to the last purchase date.

    Each order emits a few +1 and -1 events instead of one row per day that it stays open. Events
    are summed per state and day, so each running total processes at most one row per calendar day.
    """
    dated_orders = deduplicate_by_key(
        orders,
        "order_id",
        "customer_id",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    )
    dated_orders = with_customer_state(
        dated_orders.filter(F.isnotnull(PURCHASED_AT)), customers
    )
    deltas = materialize(
        dated_orders.select(
            F.col("customer_state").alias("state"), F.inline(_backlog_events())
        )
        .filter(F.isnotnull("day"))
        .groupBy("state", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("bought", "open_orders", "overdue_orders")
            ]
        )
    )
    last_day = deltas.filter(F.col("bought") > 0).agg(F.max("day")).scalar()
    state_window = Window.partitionBy("state").orderBy("day")
    interval_end = F.coalesce(F.date_sub(F.lead("day").over(state_window), 1), last_day)
    return (
        deltas.filter(F.col("day") <= last_day)
        .select(
            F.sequence("day", interval_end).alias("days"),
            "state",
            F.sum("open_orders").over(state_window).alias("open_orders"),
            F.sum("overdue_orders").over(state_window).alias("overdue_orders"),
        )
        .filter(F.col("open_orders") > 0)
        .select(
            F.explode("days").alias("backlog_date"),
            "state",
            "open_orders",
            "overdue_orders",
        )
    )


def _backlog_events() -> Column:
    open_date = date_of(PURCHASED_AT)
    close_date = date_of(DELIVERED_AT)
    overdue_date = F.when(
        F.isnotnull(ESTIMATED_DELIVERY_AT),
        F.greatest(open_date, F.date_add(date_of(ESTIMATED_DELIVERY_AT), 1)),
    )
    was_open = flag(close_date.isNull() | (close_date > open_date))
    was_overdue = flag(
        overdue_date.isNotNull() & (close_date.isNull() | (close_date > overdue_date))
    )
    zero, one = F.lit(0), F.lit(1)
    event_schema = (
        "struct<day: date, bought: int, open_orders: int, overdue_orders: int>"
    )
    return F.array(
        F.struct(open_date, one, was_open, zero).cast(event_schema),
        F.struct(overdue_date, zero, zero, was_overdue).cast(event_schema),
        F.struct(close_date, zero, -was_open, -was_overdue).cast(event_schema),
    )


def orders_over_time(spark: SparkSession, source: Source) -> DataFrame:
    """Report the monthly trend of placed and delivered orders."""
    return count_by_month(open_shop(spark, source).orders).orderBy("month")


def conversion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of orders placed, approved and delivered."""
    return count_funnel(open_shop(spark, source).orders)


def funnel_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Report the funnel as labelled rows for charts and tiles."""
    return label_funnel(conversion_funnel(spark, source))


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Report open orders and those past their estimated delivery date, per day and state."""
    shop = open_shop(spark, source)
    return count_backlog(shop.orders, shop.customers)
