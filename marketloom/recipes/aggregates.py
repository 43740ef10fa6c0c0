"""Recipes for aggregations and descriptive statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import money_or_zero, safe_divide
from marketloom.functions.orders import PURCHASED_AT, price_with_freight
from marketloom.operators.distributions import (
    DENSITY_POINTS,
    HISTOGRAM_BINS,
    compute_histogram,
    estimate_kernel_density,
    labelled_rows,
    with_percent_of_total,
)
from marketloom.operators.joins import union_by_name
from marketloom.operators.quantiles import quantile, rank_distinct_values, summarize
from marketloom.reports.retention import count_orders_per_customer
from marketloom.sources import schemas
from marketloom.sources.shop import Source, open_shop


def agg_global(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sold item count and total revenue as one row, even for empty input."""
    return open_shop(spark, source).items.agg(
        F.count("*").alias("items"), F.sum(price_with_freight()).alias("revenue")
    )


def scalar_result(spark: SparkSession, source: Source) -> DataFrame:
    """Return total item revenue as a single cell for a dashboard tile."""
    return agg_global(spark, source).select("revenue")


def agg_grouped(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments by type and number of instalments, including null grouping keys."""
    payments = open_shop(spark, source).payments
    return payments.groupBy("payment_type", "payment_installments").count()


def agg_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count all reviews and reviews with a message for each review score."""
    by_score = open_shop(spark, source).reviews.groupBy("review_score")
    return by_score.agg(
        F.count("*").alias("reviews"),
        F.count("review_comment_message").alias("with_message"),
    )


def agg_count_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct products sold by each seller."""
    by_seller = open_shop(spark, source).items.groupBy("seller_id")
    return by_seller.agg(F.count_distinct("product_id").alias("products"))


def agg_sum(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments per order, returning both a nullable and a zero-filled total."""
    total_paid = F.sum("payment_value")
    by_order = open_shop(spark, source).payments.groupBy("order_id")
    return by_order.agg(
        total_paid.alias("paid"), money_or_zero(total_paid).alias("paid_or_zero")
    )


def agg_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean delivery days and the late delivery percentage per order status."""
    by_status = open_shop(spark, source).orders.groupBy("order_status")
    return by_status.agg(
        F.avg("delivery_time_days").alias("avg_days"),
        (F.avg("late_delivery_flag") * 100).alias("late_pct"),
    )


def agg_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median payment per type, or null if all its values are null."""
    value = F.col("payment_value").cast("double").alias("value")
    values = open_shop(spark, source).payments.select("payment_type", value)
    null_rows = values.filter(F.isnull("value"))
    by_type = union_by_name(
        [rank_distinct_values(values, ["payment_type"]), null_rows]
    ).groupBy("payment_type")
    return by_type.agg(quantile(0.5).alias("median_value"))


def agg_stddev(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the sample standard deviation of price per product, or null for a single sale."""
    by_product = open_shop(spark, source).items.groupBy("product_id")
    return by_product.agg(F.stddev_samp("price").alias("price_std"))


def agg_min_max(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's first and last purchase timestamps."""
    by_customer = open_shop(spark, source).orders.groupBy("customer_id")
    return by_customer.agg(
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )


def agg_conditional_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments with more than one instalment per payment type."""
    by_type = open_shop(spark, source).payments.groupBy("payment_type")
    return by_type.agg(
        F.count_if(F.col("payment_installments") > 1).alias("in_instalments")
    )


def agg_conditional_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct customers with at least one late delivery."""
    late_customer_id = F.when(F.col("late_delivery_flag") == 1, F.col("customer_id"))
    return open_shop(spark, source).orders.agg(
        F.count_distinct(late_customer_id).alias("customers")
    )


def agg_two_level(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by the number of orders they have placed."""
    order_counts = count_orders_per_customer(open_shop(spark, source).orders)
    return order_counts.groupBy("order_count").agg(F.count("*").alias("customers"))


def summary_stats(
    spark: SparkSession,
    source: Source,
    table: str = schemas.ORDER_ITEMS_FACT.name,
    column: str = "freight_value",
) -> DataFrame:
    """Compute the exact mean, median, standard deviation and range of a numeric column."""
    return summarize(
        open_shop(spark, source).by_name(table).select(F.col(column).alias("value"))
    )


def histogram(
    spark: SparkSession,
    source: Source,
    table: str = schemas.ORDER_ITEMS_FACT.name,
    column: str = "freight_value",
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram of a numeric column."""
    return compute_histogram(open_shop(spark, source).by_name(table), column, bins)


def density_curve(
    spark: SparkSession,
    source: Source,
    table: str = schemas.ORDER_ITEMS_FACT.name,
    column: str = "freight_value",
    points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute a kernel density estimate of a numeric column."""
    return estimate_kernel_density(
        open_shop(spark, source).by_name(table), column, points
    )


def share_of_total(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's percentage of all items sold."""
    return with_percent_of_total(
        open_shop(spark, source).items.groupBy("seller_id").count(), "count"
    )


def unpivot_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot mean item price and mean freight into labelled rows for a bar chart."""
    labels = {"price": "Price", "freight_value": "Freight"}
    means = [
        safe_divide(F.sum(column), F.count(column)).alias(column) for column in labels
    ]
    return labelled_rows(open_shop(spark, source).items.agg(*means), labels)
