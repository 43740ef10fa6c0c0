"""Reports on delivery times and late delivery rates.

Undelivered orders have 0 delivery days. Each report documents whether it excludes these orders
or includes them as zeros.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent, safe_divide, rounded_ratio
from marketloom.functions.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    FEATURE_COLUMNS,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from marketloom.functions.times import (
    HOUR,
    ceil_days_between,
    elapsed,
    month_start,
    format_month,
)
from marketloom.operators.distributions import (
    DENSITY_POINTS,
    HISTOGRAM_BINS,
    compute_histogram,
    estimate_kernel_density,
)
from marketloom.operators.joins import (
    MATCH_COUNT_COLUMN,
    join_with_match_counts,
    lookup_join,
    deduplicate_by_key,
)
from marketloom.operators.quantiles import mean, quantile, rank_distinct_values
from marketloom.sources.shop import Source, open_shop

# Display labels for the late delivery flag.
ON_TIME = "On Time"
LATE = "Late"

FULFILMENT_STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}


def count_feature_values(orders: DataFrame) -> DataFrame:
    """Count ``rows`` for each combination of the delivery features present in the schema.

    Whole days and three flags yield a few thousand combinations regardless of order volume,
    so exact medians can be computed from these counts.
    """
    available_columns = [
        column for column in FEATURE_COLUMNS if column in orders.columns
    ]
    return orders.groupBy(*available_columns).agg(F.count("*").alias("rows"))


def weighted_mean(value: Column) -> Column:
    """Return the weighted mean of non-null values in ``count_feature_values`` output."""
    return safe_divide(
        F.sum(value * F.col("rows")), F.sum(F.when(value.isNotNull(), F.col("rows")))
    )


def weighted_median(value: Column) -> Column:
    """Return the exact weighted median of non-null values in ``count_feature_values`` output."""
    return F.percentile(value, 0.5, F.col("rows"))


def build_summary_aggregates(columns: list[str]) -> dict[str, Column]:
    """Build aggregates that summarize all orders from ``count_feature_values`` output.

    Metrics whose input column is not in ``columns`` are skipped.
    """
    aggregates = {}
    if "delivery_time_days" in columns:
        days = F.col("delivery_time_days").try_cast("double")
        aggregates = {
            "avg_days": weighted_mean(days),
            "median_days": weighted_median(days),
        }
    rate_columns = {
        "late_pct": "late_delivery_flag",
        "delivered_pct": "delivered_flag",
        "approved_pct": "approved_flag",
    }
    for name, column in rate_columns.items():
        if column in columns:
            aggregates[name] = weighted_mean(F.col(column).try_cast("double") * 100)
    return aggregates


def compute_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Compute the delivery KPIs.

    Delivery time and late rate cover delivered orders; delivered and approved rates cover all.
    """
    is_delivered = F.col("delivered_flag") == 1
    days = F.when(is_delivered, F.col("delivery_time_days"))
    return count_feature_values(orders).agg(
        weighted_mean(days).alias("avg_delivery_time"),
        weighted_median(days).alias("median_delivery_time"),
        weighted_mean(F.when(is_delivered, F.col("late_delivery_flag") * 100)).alias(
            "late_percentage"
        ),
        weighted_mean(F.col("delivered_flag") * 100).alias("delivered_percentage"),
        weighted_mean(F.col("approved_flag") * 100).alias("approved_percentage"),
    )


def describe_delivery_days(orders: DataFrame) -> DataFrame:
    """Compute ``mean, median, std, min, max`` of delivery days.

    Spark's exact median keeps one counter per distinct value, and whole days have low cardinality.
    """
    days_column = "delivery_time_days"
    return orders.agg(
        F.avg(days_column).alias("mean"),
        F.median(days_column).alias("median"),
        F.stddev_samp(days_column).alias("std"),
        F.min(days_column).alias("min"),
        F.max(days_column).alias("max"),
    )


def summarize_delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return delivered order count, mean days and late rate per customer state, fastest first.

    Duplicate customer rows each contribute to the mean and the rate, as in a regular join.
    """
    delivered_orders = orders.filter(F.col("delivered_flag") == 1)
    weight = F.col(MATCH_COUNT_COLUMN)
    weighted_days = F.col("delivery_time_days") * weight
    weighted_late = F.col("late_delivery_flag") * weight
    return (
        join_with_match_counts(
            delivered_orders, customers, "customer_id", "customer_state"
        )
        .groupBy("customer_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            rounded_ratio(F.sum(weighted_days), F.sum(weight)).alias(
                "avg_delivery_days"
            ),
            rounded_ratio(F.sum(weighted_late) * 100, F.sum(weight)).alias("pct_late"),
        )
        .orderBy("avg_delivery_days", "customer_state")
    )


def count_by_lateness(orders: DataFrame) -> DataFrame:
    """Return order counts and percentages by late flag; undelivered orders count as on time."""
    label = (
        F.when(F.col("late_delivery_flag") == 1, LATE).otherwise(ON_TIME).alias("label")
    )
    global_window = Window.partitionBy()
    share = percent("count", F.sum("count").over(global_window)).alias("pct")
    counts = orders.groupBy("late_delivery_flag").count()
    return counts.select("late_delivery_flag", label, "count", share).orderBy(
        "late_delivery_flag"
    )


def summarize_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration in hours by purchase month and stage.

    Stages with a null start or end timestamp, or a negative duration, are excluded.
    """
    dated_orders = deduplicate_by_key(
        orders, "order_id", PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT
    ).filter(F.isnotnull(PURCHASED_AT))
    stage_hours = [
        elapsed(*bounds, HOUR).alias(stage)
        for stage, bounds in FULFILMENT_STAGES.items()
    ]
    durations = (
        dated_orders.select(month_start(PURCHASED_AT).alias("month"), *stage_hours)
        .unpivot("month", None, "stage", "value")
        .filter(F.col("value") >= 0)
    )
    return (
        rank_distinct_values(durations, ["month", "stage"])
        .groupBy("month", "stage")
        .agg(
            F.sum("rows").alias("orders"),
            mean().alias("mean_hours"),
            quantile(0.5).alias("median_hours"),
            quantile(0.9).alias("p90_hours"),
        )
        .withColumn("month", format_month("month"))
    )


def summarize_reviews_by_days_late(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by days from estimated to actual delivery.

    Days are rounded up so that every late delivery has a positive value.
    """
    delays = deduplicate_by_key(
        orders, "order_id", DELIVERED_AT, ESTIMATED_DELIVERY_AT
    ).select(
        "order_id",
        ceil_days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT).alias("days_late"),
    )
    valid_reviews = reviews.filter(F.col("review_score").between(1, 5)).distinct()
    return (
        lookup_join(valid_reviews, delays, "order_id", "inner")
        .groupBy("days_late")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            percent(F.count_if(F.col("review_score") <= 2), F.count("*")).alias(
                "low_score_pct"
            ),
        )
    )


def delivery_performance_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivery time and late rate per customer state for delivered orders."""
    shop = open_shop(spark, source)
    return summarize_delivery_by_state(shop.orders, shop.customers)


def delivery_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five delivery KPIs; delivery time and late rate cover delivered orders only."""
    return compute_delivery_metrics(open_shop(spark, source).orders)


def order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five delivery KPIs over all orders, counting undelivered orders as zero days."""
    counts = count_feature_values(open_shop(spark, source).orders)
    return counts.agg(
        *[
            expr.alias(name)
            for name, expr in build_summary_aggregates(counts.columns).items()
        ]
    )


def delivery_time_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary statistics of delivery days over all orders."""
    return describe_delivery_days(open_shop(spark, source).orders)


def delivery_time_histogram(
    spark: SparkSession, source: Source, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of delivery days over all orders."""
    return compute_histogram(
        open_shop(spark, source).orders, "delivery_time_days", bins
    )


def delivery_time_density(
    spark: SparkSession,
    source: Source,
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Estimate the kernel density of delivery days over all orders, to overlay on the histogram."""
    return estimate_kernel_density(
        open_shop(spark, source).orders, "delivery_time_days", points, bins
    )


def late_delivery_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of the late delivery flag over all orders."""
    return count_by_lateness(open_shop(spark, source).orders)


def fulfilment_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly duration statistics for the approval, handover and transit stages."""
    return summarize_stage_durations(open_shop(spark, source).orders)


def review_score_by_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Return review score statistics by number of days late."""
    shop = open_shop(spark, source)
    return summarize_reviews_by_days_late(shop.orders, shop.reviews)
