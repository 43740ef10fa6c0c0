"""Payment-based revenue reports. See ``reports.revenue`` for item-based revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.display import currency_text, format_share_label
from marketloom.functions.numbers import money_or_zero, percent, rounded_ratio
from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import month_start, format_month
from marketloom.operators.enrich import count_order_copies, sum_payments_by_order
from marketloom.sources.shop import Source, open_shop


def compute_value_per_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Divide the total payments of known orders by the distinct order count.

    Each duplicate order row adds that order's payment total again.
    """
    order_counts = count_order_copies(orders.filter(F.isnotnull("order_id")))
    total_paid = F.sum(F.col("payment_value") * F.col("copies"))
    return order_counts.join(sum_payments_by_order(payments), "order_id", "left").agg(
        rounded_ratio(total_paid, F.count("*")).alias("avg_order_value")
    )


def compute_value_per_paid_order(payments: DataFrame) -> DataFrame:
    """Compute the average value of orders with a payment row, as a number and as currency text."""
    average = rounded_ratio(F.sum("payment_value"), F.count_distinct("order_id"))
    return payments.agg(average.alias("avg_order_value")).withColumn(
        "display", currency_text("avg_order_value")
    )


def sum_payments_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum payments per purchase month, excluding undated orders. Months without payments get 0."""
    dated_orders = orders.filter(F.isnotnull(PURCHASED_AT))
    total_paid = money_or_zero(F.sum(F.col("payment_value") * F.col("copies")))
    return (
        count_order_copies(dated_orders, month_start(PURCHASED_AT).alias("month"))
        .join(sum_payments_by_order(payments), "order_id", "left")
        .groupBy("month")
        .agg(total_paid.cast("double").alias("payment_value"))
        .withColumn("month", format_month("month"))
        .orderBy("month")
    )


def summarize_payment_methods(payments: DataFrame) -> DataFrame:
    """Compute row count, value and labelled row share per payment type, highest value first."""
    methods = payments.groupBy("payment_type").agg(
        F.count("*").alias("count"),
        F.sum("payment_value").cast("double").alias("total_value"),
    )
    return (
        methods.withColumn(
            "share_pct", percent("count", payments.agg(F.count("*")).scalar())
        )
        .withColumn("label", format_share_label("share_pct"))
        .orderBy(F.desc_nulls_last("total_value"), "payment_type")
    )


def average_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Report the average payment per order, including unpaid orders."""
    shop = open_shop(spark, source)
    return compute_value_per_order(shop.orders, shop.payments)


def average_paid_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Report the average value of orders that have a payment, formatted for the dashboard."""
    return compute_value_per_paid_order(open_shop(spark, source).payments)


def monthly_payment_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report the monthly revenue trend based on payments."""
    shop = open_shop(spark, source)
    return sum_payments_by_month(shop.orders, shop.payments)


def payment_methods(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count, value and share of each payment method."""
    return summarize_payment_methods(open_shop(spark, source).payments)


def payment_method_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report each payment method's share for the pie chart."""
    return payment_methods(spark, source).drop("total_value")
