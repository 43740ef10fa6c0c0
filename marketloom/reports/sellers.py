"""Seller revenue, service quality and market concentration reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.display import mask_id
from marketloom.functions.numbers import money_or_zero, percent, safe_divide
from marketloom.functions.orders import (
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_late,
    price_with_freight,
)
from marketloom.functions.times import date_of
from marketloom.operators.enrich import get_product_categories
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.reports.revenue import cast_revenue_to_double, get_top_by_revenue
from marketloom.sources.shop import Source, open_shop

ROLLING_DAYS = 28


def rank_sellers(items: DataFrame, sellers: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` known sellers by revenue, masking IDs last to avoid merging sellers."""
    return get_top_by_revenue(items, sellers, "seller_id", [], k).select(
        mask_id("seller_id").alias("seller_id"),
        F.col("orders").alias("order_count"),
        "total_revenue",
    )


def compute_rolling_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily, trailing 28-day and previous 28-day revenue per seller and sale date.

    Sales are pre-aggregated by day, so even the largest seller's window has one row per date.
    """
    order_dates = deduplicate_by_key(
        orders.filter(F.isnotnull(PURCHASED_AT)), "order_id", PURCHASED_AT
    ).select("order_id", date_of(PURCHASED_AT).alias("purchase_date"))
    sales = items.select(
        "order_id", "seller_id", price_with_freight().alias("revenue")
    ).filter(F.isnotnull("seller_id") & F.isnotnull("revenue"))
    daily_revenue = (
        lookup_join(sales, order_dates, "order_id", "inner")
        .groupBy("seller_id", "purchase_date")
        .agg(money_or_zero(F.sum("revenue")).alias("revenue"))
    )
    seller_window = Window.partitionBy("seller_id").orderBy(
        F.unix_date("purchase_date")
    )
    # Subtract running totals: they cost one addition per row, while sliding frames are recomputed.
    running_total, total_one_period_ago, total_two_periods_ago = (
        money_or_zero(
            F.sum("revenue").over(
                seller_window.rangeBetween(Window.unboundedPreceding, -lag)
            )
        )
        for lag in (0, ROLLING_DAYS, 2 * ROLLING_DAYS)
    )
    return daily_revenue.withColumns(
        {
            "revenue_28d": money_or_zero(running_total - total_one_period_ago),
            "previous_28d": money_or_zero(total_one_period_ago - total_two_periods_ago),
        }
    )


def compute_seller_metrics(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute seller revenue, lateness and review metrics, counting each order once per seller."""
    shipments = (
        items.filter(F.isnotnull("seller_id"))
        .groupBy("seller_id", "order_id")
        .agg(
            F.sum(price_with_freight()).alias("revenue"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )
    review_scores = (
        reviews.filter(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"))
    )
    order_timestamps = deduplicate_by_key(
        orders, "order_id", SHIPPED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT
    )
    return cast_revenue_to_double(
        lookup_join(
            shipments,
            order_timestamps.join(review_scores, "order_id", "full"),
            "order_id",
        )
        .groupBy("seller_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.count("order_id").alias("orders"),
            F.count(DELIVERED_AT).alias("delivered_orders"),
            F.count_if(is_late()).alias("late_orders"),
            F.count_if(F.col(SHIPPED_AT) > F.col("deadline")).alias("late_handovers"),
            F.avg("score").alias("avg_review_score"),
        )
    )


def compute_market_concentration(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the seller count, top seller share and Herfindahl index per category.

    Only sellers with positive revenue are included. The index is the sum of squared percentage
    shares, so 10,000 means a single seller.
    """
    sales = (
        items.filter(F.isnotnull("seller_id"))
        .groupBy("product_id", "seller_id")
        .agg(F.sum(price_with_freight()).alias("revenue"))
    )
    revenue = F.col("revenue")
    sum_of_squares = F.sum(F.pow(revenue, 2))
    return cast_revenue_to_double(
        lookup_join(sales, get_product_categories(products), "product_id")
        .groupBy("category", "seller_id")
        .agg(F.sum(revenue).alias("revenue"))
        .filter(revenue > 0)
        .groupBy("category")
        .agg(
            F.count("*").alias("sellers"),
            F.sum(revenue).alias("total_revenue"),
            percent(F.max(revenue), F.sum(revenue)).alias("top_seller_pct"),
            safe_divide(sum_of_squares * 10_000, F.pow(F.sum(revenue), 2)).alias(
                "herfindahl_index"
            ),
        )
    )


def seller_performance(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Report the top ``k`` sellers by item revenue, with masked IDs."""
    shop = open_shop(spark, source)
    return rank_sellers(shop.items, shop.sellers, k)


def seller_rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report each seller's revenue for the trailing 28 days and the previous 28 days."""
    shop = open_shop(spark, source)
    return compute_rolling_revenue(shop.items, shop.orders)


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report each seller's sales, late carrier handovers, late deliveries and review score."""
    shop = open_shop(spark, source)
    return compute_seller_metrics(shop.items, shop.orders, shop.reviews)


def seller_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Report seller market concentration by category."""
    shop = open_shop(spark, source)
    return compute_market_concentration(shop.items, shop.products)
