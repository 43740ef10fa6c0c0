"""Item revenue (price plus freight) over time and by region.

Amounts are summed as decimals and cast to double only in the output. Where possible, items are
aggregated per order before joining to orders, which avoids a row-level join on the largest table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import money_or_zero, safe_divide
from marketloom.functions.orders import PURCHASED_AT, price_with_freight
from marketloom.functions.times import date_of, month_start, format_month
from marketloom.operators.enrich import (
    count_order_copies,
    get_product_categories,
    sum_revenue_by,
    with_customer_state,
)
from marketloom.operators.joins import (
    MATCH_COUNT_COLUMN,
    join_with_match_counts,
    lookup_join,
    deduplicate_by_key,
)
from marketloom.operators.ranking import get_top_k
from marketloom.operators.series import fill_missing_days, drop_empty_last_period
from marketloom.sources.shop import Source, open_shop

TREND_DAYS = 7


def get_top_by_revenue(
    items: DataFrame, dimension: DataFrame, join_key: str, attributes: list[str], k: int
) -> DataFrame:
    """Return the top ``k`` dimension entries by ``total_revenue``, with their ``orders`` count.

    Duplicate dimension rows multiply revenue, as in a regular join. Distinct orders are counted
    only for the broadcast top ``k`` entries, which avoids shuffling every item's order ID.
    """
    group_cols = [join_key, *attributes]
    revenue_totals = join_with_match_counts(
        sum_revenue_by(items, join_key), dimension, join_key, *attributes
    ).select(
        *group_cols,
        (F.col("revenue") * F.col(MATCH_COUNT_COLUMN)).alias("total_revenue")
    )
    top_entries = get_top_k(revenue_totals, "total_revenue", k, group_cols)
    top_with_counts = (
        items.select(join_key, "order_id")
        .join(F.broadcast(top_entries), join_key)
        .groupBy(*group_cols, "total_revenue")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return cast_revenue_to_double(
        get_top_k(top_with_counts, "total_revenue", k, group_cols)
    )


def cast_revenue_to_double(df: DataFrame) -> DataFrame:
    """Cast ``total_revenue`` to double. Call after ranking and comparing the exact decimals."""
    return df.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def compute_monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum item revenue by purchase month, dropping the last month if it has no revenue yet."""
    order_months = count_order_copies(orders, month_start(PURCHASED_AT).alias("month"))
    monthly_revenue = (
        order_months.join(sum_revenue_by(items, "order_id"), "order_id")
        .groupBy("month")
        .agg(F.sum(F.col("revenue") * F.col("copies")).alias("total_revenue"))
        .withColumn("month", format_month("month"))
    )
    return cast_revenue_to_double(
        drop_empty_last_period(monthly_revenue, "month", "total_revenue")
    )


def rank_states(
    items: DataFrame, orders: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` customer states by revenue, pre-aggregated by order and customer."""
    customer_orders = count_order_copies(orders, "customer_id")
    customer_revenue = (
        lookup_join(
            customer_orders, sum_revenue_by(items, "order_id"), "order_id", "inner"
        )
        .groupBy("customer_id")
        .agg(F.sum(F.col("revenue") * F.col("copies")).alias("revenue"))
    )
    state_revenue = (
        lookup_join(customers, customer_revenue, "customer_id", "inner")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    return cast_revenue_to_double(
        get_top_k(state_revenue, "total_revenue", k, ["state"])
    )


def compute_daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute gap-filled daily orders and revenue, with a 7-day moving average and running total.

    The windows run over one row per day, so their size is bounded by the date range.
    """
    daily_totals = (
        deduplicate_by_key(orders, "order_id", PURCHASED_AT)
        .filter(F.isnotnull(PURCHASED_AT))
        .join(sum_revenue_by(items, "order_id"), "order_id", "left")
        .groupBy(date_of(PURCHASED_AT).alias("purchase_date"))
        .agg(
            F.count("*").alias("orders"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
        )
    )
    filled_totals = fill_missing_days(
        daily_totals, "purchase_date", ["orders", "revenue"]
    )
    cumulative_window = Window.orderBy("purchase_date")
    rolling_window = cumulative_window.rowsBetween(1 - TREND_DAYS, 0)
    return filled_totals.select(
        "purchase_date",
        "orders",
        F.col("revenue").cast("double"),
        safe_divide(
            F.sum("revenue").over(rolling_window), F.count("*").over(rolling_window)
        ).alias("avg_revenue_7d"),
        F.sum("revenue")
        .over(cumulative_window)
        .cast("double")
        .alias("running_revenue"),
    )


def build_revenue_cube(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of item count, distinct orders and revenue over month, state and category.

    ``level`` is a bitmask of rolled-up dimensions (month = 4, state = 2, category = 1) that
    distinguishes subtotal nulls from missing values. An order has one month and one state, so
    distinct order counts are additive across both. Only category needs two grains; the rest of
    the cube is rolled up from small aggregates instead of expanding every item eight times.
    """
    order_totals = (
        lookup_join(items, get_product_categories(products), "product_id")
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            F.grouping("category").alias("any_category"),
            F.count("*").alias("items"),
            F.sum(price_with_freight()).alias("total_revenue"),
        )
        .withColumn("orders", F.isnotnull("order_id").cast("int"))
    )
    order_dimensions = with_customer_state(
        deduplicate_by_key(orders, "order_id", "customer_id", PURCHASED_AT), customers
    ).select(
        "order_id",
        format_month(PURCHASED_AT).alias("month"),
        F.col("customer_state").alias("state"),
    )
    category_cols = ["category", "any_category"]
    agg_exprs = [
        F.sum(name).alias(name) for name in ("items", "orders", "total_revenue")
    ]
    level = F.grouping("month") * 4 + F.grouping("state") * 2 + F.col("any_category")
    grouping_sets = [
        ["month", "state", *category_cols],
        ["month", *category_cols],
        ["state", *category_cols],
        category_cols,
    ]
    return cast_revenue_to_double(
        lookup_join(order_totals, order_dimensions, "order_id")
        .groupBy(*grouping_sets[0])
        .agg(*agg_exprs)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.cast("int").alias("level"), *agg_exprs)
        .select(
            "level", "month", "state", "category", "items", "orders", "total_revenue"
        )
    )


def monthly_item_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly item revenue (price plus freight) for all dates."""
    return monthly_item_revenue_in_range(spark, source)


def monthly_item_revenue_in_range(
    spark: SparkSession,
    source: Source,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Report monthly item revenue, filtered by purchase date only if both bounds are given."""
    shop = open_shop(spark, source)
    return compute_monthly_revenue(shop.orders_between(start, end), shop.items)


def top_states(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Report the top ``k`` customer states by item revenue."""
    shop = open_shop(spark, source)
    return rank_states(shop.items, shop.orders, shop.customers, k)


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report gap-filled daily orders and revenue, with a moving average and running total."""
    shop = open_shop(spark, source)
    return compute_daily_revenue(shop.orders, shop.items)


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Report pre-aggregated revenue and orders for all groupings of month, state and category."""
    shop = open_shop(spark, source)
    return build_revenue_cube(shop.items, shop.orders, shop.customers, shop.products)
