"""Recipes for selecting, filtering, sorting and joining rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.orders import PURCHASED_AT, price_with_freight
from marketloom.functions.times import format_month
from marketloom.operators.enrich import ENGLISH_CATEGORY, sum_revenue_by
from marketloom.operators.joins import MATCH_COUNT_COLUMN, join_with_match_counts
from marketloom.operators.ranking import get_top_k
from marketloom.operators.series import drop_empty_last_period
from marketloom.plans.refresh import TRANSLATION_COLUMN
from marketloom.reports.payments import sum_payments_by_month
from marketloom.sources import schemas
from marketloom.sources.shop import Source, open_shop


def scan_table(
    spark: SparkSession, source: Source, table: str = schemas.CUSTOMERS_DIM.name
) -> DataFrame:
    """Read a full warehouse table or view by name."""
    return open_shop(spark, source).by_name(table)


def project_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select each order's purchase timestamp and payment; scans prune unused columns."""
    orders = open_shop(spark, source).by_name(schemas.ORDERS_VIEW)
    return orders.select(F.col(PURCHASED_AT).alias("purchased_at"), "payment_value")


def rename_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Rename product columns, ignoring any that are not in the schema."""
    column_mapping = {
        ENGLISH_CATEGORY: TRANSLATION_COLUMN,
        "product_weight": "product_weight_g",
    }
    return open_shop(spark, source).products.withColumnsRenamed(column_mapping)


def filter_by_value(spark: SparkSession, source: Source) -> DataFrame:
    """The orders that have not been delivered."""
    return open_shop(spark, source).orders.filter(F.col("delivered_flag") == 0)


def filter_conjunction(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that were delivered but never approved."""
    delivered_without_approval = (F.col("delivered_flag") == 1) & (
        F.col("approved_flag") == 0
    )
    return open_shop(spark, source).orders.filter(delivered_without_approval)


def filter_date_range(
    spark: SparkSession,
    source: Source,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter orders by purchase date range, or return all orders if either bound is missing.

    Warehouse reads prune month partitions outside the range.
    """
    return open_shop(spark, source).orders_between(start, end)


def sort_ascending(spark: SparkSession, source: Source) -> DataFrame:
    """Sort orders by purchase timestamp ascending, nulls first."""
    orders = open_shop(spark, source).orders
    return orders.select("order_id", PURCHASED_AT).orderBy(PURCHASED_AT, "order_id")


def sort_descending(spark: SparkSession, source: Source) -> DataFrame:
    """Sort payments by value descending, nulls last."""
    payments = open_shop(spark, source).payments.select("order_id", "payment_value")
    return payments.orderBy(F.desc_nulls_last("payment_value"), "order_id")


def top_k(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders by item revenue."""
    order_revenue = sum_revenue_by(open_shop(spark, source).items, "order_id")
    return get_top_k(order_revenue, "revenue", k, ["order_id"])


def trim_trailing_period(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments by month, dropping the last month if nothing has been paid in it yet."""
    shop = open_shop(spark, source)
    monthly_payments = sum_payments_by_month(shop.orders, shop.payments)
    return drop_empty_last_period(monthly_payments, "month", "payment_value")


def join_items_products(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join items to products to add the category; ``matches`` counts matching rows."""
    shop = open_shop(spark, source)
    return join_with_match_counts(
        _select_sales(shop.items), shop.products, "product_id", ENGLISH_CATEGORY
    )


def join_items_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join items to sellers; ``matches`` counts matching rows."""
    shop = open_shop(spark, source)
    return join_with_match_counts(_select_sales(shop.items), shop.sellers, "seller_id")


def join_orders_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join orders to customers to add the state; ``matches`` counts matching rows."""
    shop = open_shop(spark, source)
    orders = shop.orders.select("order_id", "customer_id")
    return join_with_match_counts(
        orders, shop.customers, "customer_id", "customer_state"
    )


def join_orders_items(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join items to orders to add the purchase month; ``matches`` counts matching rows."""
    shop = open_shop(spark, source)
    month = format_month(PURCHASED_AT).alias("month")
    return join_with_match_counts(
        _select_sales(shop.items), shop.orders, "order_id", month
    )


def join_items_orders_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Join items to customer states via orders; ``matches`` counts matches across both joins."""
    shop = open_shop(spark, source)
    states_by_order = (
        join_orders_customers(spark, shop)
        .groupBy("order_id", "customer_state")
        .agg(F.sum(MATCH_COUNT_COLUMN).alias(MATCH_COUNT_COLUMN))
    )
    return _select_sales(shop.items).join(states_by_order, "order_id")


def _select_sales(items: DataFrame) -> DataFrame:
    revenue = price_with_freight().alias("revenue")
    return items.select("order_id", "product_id", "seller_id", revenue)
