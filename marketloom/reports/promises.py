"""Delivery time survival analysis and delivery estimate accuracy by route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent, safe_divide
from marketloom.functions.orders import (
    CANCELLED,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    has_status,
    is_delivered,
    is_late,
)
from marketloom.functions.places import clean_state
from marketloom.functions.times import ceil_days_between, floor_days_between
from marketloom.operators.enrich import get_shipments, with_customer_state
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.sources.shop import Source, open_shop

ON_TIME_TARGET_PCT = 95

_ROUTE_COLUMNS = ["seller_state", "customer_state"]


def estimate_delivery_curves(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the cumulative percentage of orders delivered by customer state and elapsed days.

    Uses the Kaplan-Meier estimator. Undelivered orders are right-censored at the latest purchase
    timestamp, or excluded if cancelled. Orders are pre-aggregated by whole days, so window size
    is bounded by the date range.
    """
    flagged_orders = orders.withColumn("cancelled", has_status(CANCELLED))
    unique_orders = deduplicate_by_key(
        flagged_orders,
        "order_id",
        "customer_id",
        "cancelled",
        PURCHASED_AT,
        DELIVERED_AT,
    )
    observed_until = F.coalesce(DELIVERED_AT, orders.agg(F.max(PURCHASED_AT)).scalar())
    durations = (
        unique_orders.filter(is_delivered() | ~F.col("cancelled"))
        .withColumn("days", floor_days_between(PURCHASED_AT, observed_until))
        .filter(F.col("days") >= 0)
    )
    state_window = Window.partitionBy("customer_state")
    survival_prob = F.product(1 - safe_divide("delivered_orders", "waiting_orders"))
    return (
        with_customer_state(durations, customers)
        .groupBy(clean_state("customer_state").alias("customer_state"), "days")
        .agg(
            F.count("*").alias("orders"),
            F.count(DELIVERED_AT).alias("delivered_orders"),
        )
        .withColumn(
            "waiting_orders", F.sum("orders").over(state_window.orderBy(F.desc("days")))
        )
        .withColumn(
            "delivered_pct",
            (1 - survival_prob.over(state_window.orderBy("days"))) * 100,
        )
        .filter(F.col("delivered_orders") > 0)
        .select(
            "customer_state",
            "days",
            "waiting_orders",
            "delivered_orders",
            "delivered_pct",
        )
    )


def evaluate_delivery_promises(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    target_pct: int = ON_TIME_TARGET_PCT,
) -> DataFrame:
    """Compare each route's average promised days with the minimum needed to meet ``target_pct``.

    Shipments are pre-aggregated by whole days, so window size is bounded by the date range.
    """
    timestamp_cols = [PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT]
    complete_orders = deduplicate_by_key(
        orders, "order_id", "customer_id", *timestamp_cols
    ).dropna(subset=timestamp_cols)
    deliveries = with_customer_state(complete_orders, customers).filter(
        F.col(DELIVERED_AT) >= F.col(PURCHASED_AT)
    )
    shipments = lookup_join(
        get_shipments(items),
        deduplicate_by_key(sellers, "seller_id", "seller_state"),
        "seller_id",
    )
    duration_counts = (
        lookup_join(shipments, deliveries, "order_id", "inner")
        .withColumns(
            {state_col: clean_state(state_col) for state_col in _ROUTE_COLUMNS}
        )
        .groupBy(
            *_ROUTE_COLUMNS, ceil_days_between(PURCHASED_AT, DELIVERED_AT).alias("days")
        )
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(~is_late()).alias("on_time"),
            F.sum(ceil_days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT)).alias(
                "promised"
            ),
        )
    )
    route_window = Window.partitionBy(*_ROUTE_COLUMNS)
    shipment_count = F.sum("shipments")
    meets_target = (
        shipment_count.over(route_window.orderBy("days")) * 100
        >= shipment_count.over(route_window) * target_pct
    )
    return (
        duration_counts.withColumn(
            "sufficient_days", F.when(meets_target, F.col("days"))
        )
        .groupBy(*_ROUTE_COLUMNS)
        .agg(
            shipment_count.alias("shipments"),
            percent(F.sum("on_time"), shipment_count).alias("on_time_pct"),
            safe_divide(F.sum("promised"), shipment_count).alias("avg_promised_days"),
            F.min("sufficient_days").alias("needed_days"),
        )
    )


def delivery_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Report the probability of delivery by elapsed days, accounting for undelivered orders."""
    shop = open_shop(spark, source)
    return estimate_delivery_curves(shop.orders, shop.customers)


def promise_review(
    spark: SparkSession, source: Source, target_pct: int = ON_TIME_TARGET_PCT
) -> DataFrame:
    """Report the lead time needed to meet the on-time target on each state-to-state route."""
    shop = open_shop(spark, source)
    return evaluate_delivery_promises(
        shop.orders, shop.items, shop.customers, shop.sellers, target_pct
    )
