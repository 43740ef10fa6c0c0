"""Month-over-month reports: customer growth accounting and the revenue bridge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import money_or_zero, safe_divide
from marketloom.functions.orders import price_with_freight
from marketloom.functions.times import format_month
from marketloom.operators.enrich import get_purchase_months
from marketloom.operators.joins import lookup_join
from marketloom.reports.retention import collect_active_months
from marketloom.sources.shop import Source, open_shop

LIFECYCLE_STATUSES = ("new", "retained", "returning", "lapsed")


def compute_growth_accounting(orders: DataFrame) -> DataFrame:
    """Count each month's buyers who are new, retained from the prior month or back after a gap.

    ``lapsed_customers`` counts those who bought in the prior month but not the current one.
    """
    month = F.col("month")
    next_months = F.transform(
        "months", lambda active_month: F.add_months(active_month, 1)
    )
    status = (
        F.when(month == F.array_min("months"), "new")
        .when(~F.array_contains("months", month), "lapsed")
        .when(F.array_contains("months", F.add_months(month, -1)), "retained")
        .otherwise("returning")
    )
    counts = [
        F.count_if(F.col("move") == s).alias(f"{s}_customers")
        for s in LIFECYCLE_STATUSES
    ]
    customer_statuses = (
        collect_active_months(orders)
        .withColumn("month", F.explode(F.array_union("months", next_months)))
        .withColumn("move", status)
    )
    return _filter_observed_months(customer_statuses.groupBy("month").agg(*counts))


def compute_revenue_bridge(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Decompose each month-over-month revenue change into four effects.

    For a product sold in both months, the change in units at the previous price is the volume
    effect and the remainder is the price effect. Other products count as added or dropped. Each
    sale is exploded into its own month and the next month's prior period, avoiding a self-join.
    """
    sales = items.select(
        "order_id", "product_id", price_with_freight().alias("revenue")
    )
    is_previous = F.col("lag") == 1
    product_months = (
        lookup_join(
            sales.filter(F.isnotnull("revenue")),
            get_purchase_months(orders),
            "order_id",
            "inner",
        )
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy("product_id", F.add_months("month", "lag").alias("month"))
        .agg(
            F.count_if(is_previous).alias("old_units"),
            F.count_if(~is_previous).alias("units"),
            F.sum(F.when(is_previous, F.col("revenue"))).alias("old_revenue"),
            F.sum(F.when(~is_previous, F.col("revenue"))).alias("revenue"),
        )
    )
    previous = F.col("old_revenue")
    current = F.col("revenue")
    at_previous_price = F.when(
        current.isNotNull(), previous * safe_divide("units", "old_units")
    )
    amounts = {
        "previous_revenue": money_or_zero(F.sum(previous)),
        "volume_effect": F.coalesce(F.sum(at_previous_price - previous), F.lit(0)),
        "price_effect": F.coalesce(F.sum(current - at_previous_price), F.lit(0)),
        "added_products": money_or_zero(F.sum(F.when(previous.isNull(), current))),
        "dropped_products": money_or_zero(F.sum(F.when(current.isNull(), -previous))),
        "revenue": money_or_zero(F.sum(current)),
    }
    totals = [amount.cast("double").alias(name) for name, amount in amounts.items()]
    return _filter_observed_months(product_months.groupBy("month").agg(*totals))


def _filter_observed_months(monthly: DataFrame) -> DataFrame:
    """Drop the month after the data ends, which would show spurious losses, and format the rest.

    The last observed month is not ``complete``: later data may reverse its apparent losses.
    """
    max_month = F.max("month").over(Window.partitionBy())
    label = F.when(F.col("month") < max_month, format_month("month"))
    return (
        monthly.withColumns(
            {"month": label, "complete": F.add_months("month", 1) < max_month}
        )
        .filter(F.isnotnull("month"))
        .orderBy("month")
    )


def customer_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Report new, retained, returning and lapsed customer counts per month."""
    return compute_growth_accounting(open_shop(spark, source).orders)


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Report the monthly change in item revenue as volume, price and assortment effects."""
    shop = open_shop(spark, source)
    return compute_revenue_bridge(shop.items, shop.orders)
