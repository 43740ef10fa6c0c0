"""Customer retention and repeat purchase metrics by account, person and cohort."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent, rounded_ratio
from marketloom.functions.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_late,
)
from marketloom.functions.times import month_number, month_start, format_month
from marketloom.operators.enrich import get_customer_purchases
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop

# Customer type labels.
FIRST_TIME = "First-time"
REPEAT = "Repeat"

REPURCHASE_WINDOW_DAYS = 90


def count_orders_per_customer(
    orders: DataFrame, customer_col: str = "customer_id"
) -> DataFrame:
    """Count non-null order IDs per customer as ``order_count``. Null customers form one group.

    If the source creates a new account for each order, use the person ID as ``customer_col``.
    """
    return orders.groupBy(customer_col).agg(F.count("order_id").alias("order_count"))


def count_by_customer_type(order_counts: DataFrame) -> DataFrame:
    """Count first-time customers (exactly one order) and repeat customers (all others)."""
    customer_type = F.when(F.col("order_count") == 1, FIRST_TIME).otherwise(REPEAT)
    return order_counts.groupBy(customer_type.alias("customer_type")).agg(
        F.count("*").alias("num_customers")
    )


def repeat_percentage() -> Column:
    """Return an aggregate for the percentage of rows with ``order_count`` > 1, to two decimals."""
    return rounded_ratio(F.count_if(F.col("order_count") > 1) * 100, F.count("*"))


def compute_person_repeat_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the repeat rate from deduplicated orders, combining each person's accounts."""
    account_counts = count_orders_per_customer(
        deduplicate_by_key(orders, "order_id", "customer_id")
    )
    person_counts = (
        account_counts.join(
            deduplicate_by_key(customers, "customer_id", "customer_unique_id"),
            "customer_id",
        )
        .filter(F.isnotnull("customer_unique_id"))
        .groupBy("customer_unique_id")
        .agg(F.sum("order_count").alias("order_count"), F.count("*").alias("accounts"))
    )
    return person_counts.agg(
        F.count("*").alias("persons"),
        F.count_if(F.col("order_count") > 1).alias("repeat_persons"),
        F.count_if(F.col("accounts") > 1).alias("multi_account_persons"),
        repeat_percentage().alias("repeat_rate_pct"),
    )


def collect_active_months(orders: DataFrame) -> DataFrame:
    """Collect distinct purchase ``months`` per customer. Set size is bounded by the date range."""
    return (
        orders.filter(F.isnotnull("customer_id") & F.isnotnull(PURCHASED_AT))
        .groupBy("customer_id")
        .agg(F.collect_set(month_start(PURCHASED_AT)).alias("months"))
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    activity = (
        collect_active_months(orders)
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return activity.select(
        format_month("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        "active_customers",
        "cohort_size",
        percent("active_customers", "cohort_size").alias("retention_pct"),
    )


def compute_repurchase_by_first_delivery(
    orders: DataFrame, within_days: int = REPURCHASE_WINDOW_DAYS
) -> DataFrame:
    """Compare repurchase rates in the ``within_days`` after late and on-time first deliveries.

    Only customers with a fully observed repurchase window are included. A late delivery starts
    the window later, which would otherwise bias its rate downward.
    """
    purchases = materialize(
        get_customer_purchases(orders, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    )
    first_order = F.min(
        F.struct(PURCHASED_AT, "order_id", DELIVERED_AT, is_late().alias("late"))
    )
    first_delivered_at = F.col("first")[DELIVERED_AT]
    window_end = first_delivered_at + F.lit(timedelta(days=within_days))
    is_fully_observed = window_end <= purchases.agg(F.max(PURCHASED_AT)).scalar()
    eligible_customers = (
        purchases.groupBy("customer_id")
        .agg(first_order.alias("first"))
        .filter(F.isnotnull("first.late") & is_fully_observed)
    )
    is_repurchase = (F.col(PURCHASED_AT) > first_delivered_at) & (
        F.col(PURCHASED_AT) <= window_end
    )
    return (
        lookup_join(purchases, eligible_customers, "customer_id", "inner")
        .groupBy("customer_id", F.col("first.late").alias("first_was_late"))
        .agg(F.bool_or(is_repurchase).alias("returned"))
        .groupBy("first_was_late")
        .agg(F.count("*").alias("customers"), F.count_if("returned").alias("returned"))
        .withColumn("returned_pct", percent("returned", "customers"))
    )


def customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of first-time and repeat customers."""
    order_counts = count_orders_per_customer(open_shop(spark, source).orders)
    return count_by_customer_type(order_counts).orderBy("customer_type")


def repeat_purchase_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Report the repeat rate for exports, treating null customer IDs as a single customer."""
    order_counts = count_orders_per_customer(open_shop(spark, source).orders)
    return order_counts.agg(repeat_percentage().alias("repeat_purchase_rate_pct"))


def repeat_customer_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Report the repeat rate for the dashboard, excluding null customer IDs."""
    orders_with_customer = open_shop(spark, source).orders.filter(
        F.isnotnull("customer_id")
    )
    return count_orders_per_customer(orders_with_customer).agg(
        repeat_percentage().alias("repeat_purchase_rate")
    )


def repeat_rate_by_person(spark: SparkSession, source: Source) -> DataFrame:
    """Report the person-level repeat rate, since one person may have several accounts."""
    shop = open_shop(spark, source)
    return compute_person_repeat_rate(shop.orders, shop.customers)


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Report retention for each monthly cohort of new customers."""
    return compute_cohort_retention(open_shop(spark, source).orders)


def retention_by_lateness(
    spark: SparkSession, source: Source, within_days: int = REPURCHASE_WINDOW_DAYS
) -> DataFrame:
    """Report repurchase rates by whether the customer's first order was delivered late."""
    return compute_repurchase_by_first_delivery(
        open_shop(spark, source).orders, within_days
    )
