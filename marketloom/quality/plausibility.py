"""Plausibility checks on well-formed data: price outliers, volume anomalies and monthly drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent
from marketloom.functions.times import format_month
from marketloom.operators.enrich import (
    get_product_categories,
    get_purchase_months,
    with_customer_state,
)
from marketloom.operators.joins import lookup_join, union_by_name
from marketloom.operators.quantiles import compute_medians
from marketloom.reports.orders import count_by_day
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop
from marketloom.sources.star_schema import Shop

# A price above or below the product's median by at least this factor is treated as a data error.
OUTLIER_FACTOR = 10

BASELINE_WEEKS = 8
ANOMALY_THRESHOLD = 4.0


def find_price_outliers(items: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return items whose price is not positive or is far from the product's ``usual_price``.

    ``usual_price`` is the exact median of the product's positive prices, so it is robust to outliers.
    """
    cents = F.col("cents")
    median_cents = F.col("usual")
    priced_df = items.withColumn("cents", (F.col("price") * 100).cast("double"))
    positive_df = priced_df.filter(F.isnotnull("product_id") & (cents > 0))
    median_prices = compute_medians(
        positive_df, "product_id", ["cents"]
    ).withColumnRenamed("cents", "usual")
    reason = (
        F.when(cents <= 0, "not_positive")
        .when(cents >= median_cents * factor, "too_high")
        .when(cents * factor <= median_cents, "too_low")
    )
    return (
        lookup_join(priced_df, median_prices, "product_id")
        .withColumns({"usual_price": median_cents / 100, "reason": reason})
        .filter(F.isnotnull("reason"))
        .select(
            "order_id", "order_item_id", "product_id", "price", "usual_price", "reason"
        )
    )


def get_monthly_categorical_values(shop: Shop) -> DataFrame:
    """Return categorical values by purchase month, as ``column_name, value, month``.

    Includes each order's customer state, each payment's type and each item's category.
    """
    orders = with_customer_state(
        get_purchase_months(shop.orders, "customer_id"), shop.customers
    )
    orders = materialize(orders.drop("customer_id"))
    items = lookup_join(shop.items, get_product_categories(shop.products), "product_id")
    sources = {
        "customer_state": orders,
        "payment_type": shop.payments.join(orders, "order_id"),
        "category": items.join(orders, "order_id"),
    }
    return union_by_name(
        df.select(
            F.lit(column).alias("column_name"), F.col(column).alias("value"), "month"
        )
        for column, df in sources.items()
    )


def measure_drift(monthly_values: DataFrame) -> DataFrame:
    """Measure how far each column's monthly distribution is from its overall distribution.

    ``drift_pct`` is the total variation distance: the share of the month's rows that would need a
    different value for the distributions to match. ``rising_value`` is the value that exceeds its
    expected row count by the most.
    """
    counts = materialize(
        monthly_values.groupBy(
            "column_name", "month", F.struct("column_name", "value").alias("label")
        )
        # Cast to decimal so that multiplying two counts stays exact.
        .agg(F.count("*").cast("decimal(19,0)").alias("rows"))
    )

    def sum_counts(alias: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("rows").alias(alias))

    period = F.struct("column_name", "month").alias("period")
    totals = sum_counts("in_month", "column_name", "month").join(
        sum_counts("in_all", "column_name"), "column_name"
    )
    joined_df = lookup_join(
        counts.select("*", period), sum_counts("of_label", "label"), "label"
    )
    joined_df = lookup_join(
        joined_df, totals.select(period, "in_month", "in_all"), "period"
    )
    scaled_excess = F.col("rows") * F.col("in_all") - F.col("of_label") * F.col(
        "in_month"
    )
    drift = percent(
        F.sum(F.greatest(scaled_excess, F.lit(0))), F.max("in_month") * F.max("in_all")
    )
    return joined_df.groupBy("column_name", format_month("month").alias("month")).agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        drift.alias("drift_pct"),
        F.max(F.struct(scaled_excess, "label.value"))["value"].alias("rising_value"),
    )


def find_anomalous_days(
    daily_counts: DataFrame, deviations: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the days in a gapless series whose ``orders`` deviate from the weekday's baseline.

    The baseline is the median for the same weekday over the preceding weeks. Order arrivals are
    roughly Poisson, so a count's standard deviation is about its square root. The last day is not
    marked ``complete`` because more orders may still arrive.
    """
    weekday_window = Window.partitionBy(F.weekday("purchase_date")).orderBy(
        "purchase_date"
    )
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    has_history = F.row_number().over(weekday_window) > BASELINE_WEEKS
    expected = F.col("expected_orders")
    is_complete = F.col("purchase_date") < F.max("purchase_date").over(
        Window.partitionBy()
    )
    return (
        daily_counts.select("purchase_date", "orders", is_complete.alias("complete"))
        .withColumn(
            "expected_orders",
            F.when(has_history, _rolling_median("orders", baseline_window)),
        )
        .withColumn("deviation", (F.col("orders") - expected) / F.sqrt(expected + 1))
        .filter(F.abs("deviation") >= deviations)
    )


def _rolling_median(column: str, window: WindowSpec) -> Column:
    """Compute the median over a window of ``BASELINE_WEEKS`` rows.

    Spark's built-in median does not support window frames.
    """
    values = F.sort_array(F.collect_list(column).over(window))
    return (
        F.get(values, (BASELINE_WEEKS - 1) // 2) + F.get(values, BASELINE_WEEKS // 2)
    ) / 2


def price_outliers(
    spark: SparkSession, source: Source, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Find items with an implausible price, which can push a product to the top of a ranking."""
    return find_price_outliers(open_shop(spark, source).items, factor)


def label_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure monthly drift in states, payment types and categories to detect upstream changes."""
    return measure_drift(get_monthly_categorical_values(open_shop(spark, source)))


def volume_anomalies(
    spark: SparkSession, source: Source, deviations: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find days with unusually high or low order volume, e.g. from a sale or missing source data."""
    return find_anomalous_days(
        count_by_day(open_shop(spark, source).orders), deviations
    )
