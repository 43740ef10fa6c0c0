"""Root cause analysis of late orders, ranking sellers, routes, categories, distances and seasons.

A spike is a month whose late rate is significantly above the baseline of the preceding months. Its
excess is the number of late orders above what the baseline predicts, attributed as follows:

1. A cause is a candidate if its orders have significantly more excess than their volume explains.
2. Each order is attributed to its most severe candidate, to avoid double counting.
3. The excess rate of unattributed orders is marketplace-wide, and is attributed to the season.

The period ``all`` applies the same method to the full history against the overall late rate. It
lists persistent causes, with the late orders that would be avoided if they performed like the rest.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent, safe_divide
from marketloom.functions.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_late,
)
from marketloom.functions.places import clean_state
from marketloom.functions.times import month_number, month_start, format_month
from marketloom.operators.enrich import get_product_categories
from marketloom.operators.joins import lookup_join, deduplicate_by_key, union_by_name
from marketloom.operators.ordered import (
    count_preceding,
    with_window_aggregates,
    sum_over_group,
)
from marketloom.reports.geography import distance_band, geocode_customers_and_sellers
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop

DIMENSIONS = ("seller", "route", "category", "distance")
SEASON = "season"
WHOLE_HISTORY = "all"

BASELINE_MONTHS = 6
# Significance threshold, in standard errors.
MIN_Z_SCORE = 3.0
DISTANCE_BAND_KM = 500


def aggregate_deliveries(
    orders: DataFrame,
    items: DataFrame,
    geocoded_customers: DataFrame,
    geocoded_sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Aggregate ``orders`` and ``late`` counts per month and combination of dimension values.

    An order is weighted equally across its items, so counts can be fractional. An order without
    items has a weight of 1 and null dimensions.
    """
    flagged_orders = (
        deduplicate_by_key(
            orders,
            "order_id",
            "customer_id",
            PURCHASED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        )
        .withColumns(
            {"month": month_start(PURCHASED_AT), "late": is_late().cast("int")}
        )
        .dropna(subset=["month", "late"])
        .join(
            items.groupBy("order_id").agg((1 / F.count("*")).alias("part")),
            "order_id",
            "left",
        )
    )
    enriched = lookup_join(items, get_product_categories(products), "product_id")
    enriched = lookup_join(enriched, geocoded_sellers, "seller_id")
    enriched = lookup_join(
        enriched,
        lookup_join(flagged_orders, geocoded_customers, "customer_id"),
        "order_id",
        "inner",
    )
    route = F.concat(
        clean_state("seller_state"), F.lit(" > "), clean_state("customer_state")
    )
    band = distance_band(DISTANCE_BAND_KM)
    return (
        union_by_name(
            [
                enriched,
                flagged_orders.filter(F.isnull("part")).withColumn("part", F.lit(1.0)),
            ]
        )
        .groupBy(
            "month",
            F.col("seller_id").alias("seller"),
            route.alias("route"),
            "category",
            F.concat(band, F.lit(" to "), band + DISTANCE_BAND_KM, F.lit(" km")).alias(
                "distance"
            ),
        )
        .agg(
            F.sum("part").alias("orders"),
            F.sum(F.col("part") * F.col("late")).alias("late"),
        )
    )


def rank_causes(
    delivery_counts: DataFrame,
    baseline_months: int = BASELINE_MONTHS,
    min_z_score: float = MIN_Z_SCORE,
) -> DataFrame:
    """Rank each period's causes by ``excess_late_orders``, which sum to the period's excess."""
    delivery_counts = materialize(delivery_counts)
    period_weights = materialize(
        _build_period_weights(delivery_counts, baseline_months, min_z_score)
    )
    segments = _compute_excess_by_period(delivery_counts, period_weights)
    attributed = materialize(
        _attribute_to_causes(
            segments, materialize(_find_candidate_causes(segments, min_z_score))
        )
    )
    ranked = with_window_aggregates(
        _separate_seasonal_effect(attributed),
        ["period"],
        [F.desc("excess"), "dimension", "cause"],
        {"ahead": count_preceding(), "period_excess": sum_over_group("excess")},
    )
    return ranked.select(
        "period",
        (F.col("ahead") + 1).alias("rank"),
        "dimension",
        "cause",
        F.round("orders", 2).alias("orders"),
        F.round("late", 2).alias("late_orders"),
        F.round(percent("late", "orders"), 2).alias("late_pct"),
        F.round(percent(F.col("late") - F.col("excess"), "orders"), 2).alias(
            "expected_late_pct"
        ),
        F.round("excess", 2).alias("excess_late_orders"),
        F.round(percent("excess", "period_excess"), 2).alias("share_pct"),
    ).orderBy("period", "rank")


def _build_period_weights(
    delivery_counts: DataFrame, baseline_months: int, min_z_score: float
) -> DataFrame:
    """Compute the weights of each month's order and late counts in each period's excess.

    A month contributes ``late * per_late + orders * per_order``. A spike counts its own late orders
    in full and subtracts those of its baseline months, scaled to its order volume. ``inside`` is 1
    for months within the period, and ``drift`` is the period's excess per order. There are only a
    few rows per calendar month, which keeps the unpartitioned windows small.
    """
    baseline_window = Window.orderBy(month_number("month")).rangeBetween(
        -baseline_months, -1
    )
    global_window = Window.partitionBy()
    monthly = (
        delivery_counts.groupBy("month")
        .agg(F.sum("orders").alias("orders"), F.sum("late").alias("late"))
        .withColumns(
            {
                "base_orders": F.sum("orders").over(baseline_window),
                "base_late": F.sum("late").over(baseline_window),
                "usual_rate": F.sum("late").over(global_window)
                / F.sum("orders").over(global_window),
            }
        )
    )
    rate_diff = safe_divide("late", "orders") - safe_divide("base_late", "base_orders")
    pooled_rate = safe_divide(
        F.col("late") + F.col("base_late"), F.col("orders") + F.col("base_orders")
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / F.col("orders") + 1 / F.col("base_orders"))
    )
    is_current = F.col("lag") == 0
    spikes = (
        monthly.filter(rate_diff > std_error * min_z_score)
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(baseline_months))))
        .select(
            format_month("month").alias("period"),
            F.add_months("month", -F.col("lag")).alias("month"),
            is_current.cast("int").alias("inside"),
            F.when(is_current, 1.0)
            .otherwise(-safe_divide("orders", "base_orders"))
            .alias("per_late"),
            F.lit(0.0).alias("per_order"),
            rate_diff.alias("drift"),
        )
    )
    history = monthly.select(
        F.lit(WHOLE_HISTORY).alias("period"),
        "month",
        F.lit(1).alias("inside"),
        F.lit(1.0).alias("per_late"),
        (-F.col("usual_rate")).alias("per_order"),
        F.lit(0.0).alias("drift"),
    )
    return spikes.unionByName(history)


def _compute_excess_by_period(
    delivery_counts: DataFrame, period_weights: DataFrame
) -> DataFrame:
    orders, late = F.col("orders"), F.col("late")
    return delivery_counts.join(period_weights, "month").select(
        "period",
        "drift",
        *DIMENSIONS,
        (orders * F.col("inside")).alias("orders"),
        (late * F.col("inside")).alias("late"),
        (late * F.col("per_late") + orders * F.col("per_order")).alias("excess"),
    )


def _find_candidate_causes(segments: DataFrame, min_z_score: float) -> DataFrame:
    """Return ``period, dimension, cause, severity`` for the statistically significant causes.

    ``severity`` is the cause's excess late rate beyond that of the period as a whole.
    """
    residual = F.sum(F.col("excess") - F.col("drift") * F.col("orders"))
    return (
        segments.unpivot(
            [c for c in segments.columns if c not in DIMENSIONS],
            None,
            "dimension",
            "cause",
        )
        .filter(F.isnotnull("cause"))
        .groupBy("period", "dimension", "cause")
        .agg(
            safe_divide(residual, F.sum("orders")).alias("severity"),
            (residual / F.sqrt(F.sum("late") + 1)).alias("evidence"),
        )
        .filter(F.col("evidence") >= min_z_score)
        .drop("evidence")
    )


def _attribute_to_causes(segments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Aggregate totals per period and most severe candidate cause.

    Unattributed orders have a null dimension and cause.
    """
    for dimension in DIMENSIONS:
        dimension_candidates = candidates.filter(
            F.col("dimension") == dimension
        ).select(
            "period",
            F.col("cause").alias(dimension),
            F.struct("severity", "dimension", "cause").alias(f"{dimension}_charge"),
        )
        segments = segments.join(dimension_candidates, ["period", dimension], "left")
    top_cause = F.greatest(*[f"{dimension}_charge" for dimension in DIMENSIONS])
    return segments.groupBy(
        "period",
        top_cause["dimension"].alias("dimension"),
        top_cause["cause"].alias("cause"),
    ).agg(*[F.sum(name).alias(name) for name in ("orders", "late", "excess")])


def _separate_seasonal_effect(attributed: DataFrame) -> DataFrame:
    """Subtract the unattributed excess rate from every cause and assign it to the season."""
    is_unattributed = F.isnull("cause").cast("int")
    common_rate = safe_divide(
        F.sum(F.col("excess") * is_unattributed),
        F.sum(F.col("orders") * is_unattributed),
    )
    period_totals = attributed.groupBy("period").agg(
        F.sum("orders").alias("orders"),
        F.sum("late").alias("late"),
        F.coalesce(common_rate, F.lit(0.0)).alias("common"),
        F.sum(F.col("excess") * is_unattributed).alias("unblamed_excess"),
        F.sum(F.col("orders") * (1 - is_unattributed)).alias("blamed_orders"),
    )
    causes = (
        attributed.filter(F.isnotnull("cause"))
        .join(period_totals.select("period", "common"), "period")
        .withColumn("excess", F.col("excess") - F.col("common") * F.col("orders"))
    )
    seasons = period_totals.filter(F.col("period") != WHOLE_HISTORY).withColumns(
        {
            "dimension": F.lit(SEASON),
            "cause": F.date_format(F.to_date("period", "yyyy-MM"), "MMMM"),
            "excess": F.col("unblamed_excess")
            + F.col("common") * F.col("blamed_orders"),
        }
    )
    return causes.select(*attributed.columns).unionByName(
        seasons.select(*attributed.columns)
    )


def late_delivery_drivers(
    spark: SparkSession,
    source: Source,
    baseline_months: int = BASELINE_MONTHS,
    min_z_score: float = MIN_Z_SCORE,
) -> DataFrame:
    """Report the causes of each late-rate spike and the persistent causes, largest excess first."""
    shop = open_shop(spark, source)
    delivery_counts = aggregate_deliveries(
        shop.orders, shop.items, *geocode_customers_and_sellers(shop), shop.products
    )
    return rank_causes(delivery_counts, baseline_months, min_z_score)
