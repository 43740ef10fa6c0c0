"""Transformations that enrich raw marketplace tables for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName
from marketloom.functions.orders import (
    PURCHASED_AT,
    delivery_features,
    price_with_freight,
)
from marketloom.functions.times import month_start
from marketloom.operators.joins import lookup_join, deduplicate_by_key

LOCAL_CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"


def with_delivery_features(orders: DataFrame) -> DataFrame:
    """Add delivery days and the approved, delivered and late flags to every row."""
    return orders.withColumns(delivery_features())


def with_english_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each product's English category name using a null-safe left join.

    All products are kept, and a category with two translations produces two rows. A null category
    matches the translation listed for null, if there is one.
    """
    translations = categories.withColumnRenamed(LOCAL_CATEGORY, "_translated")
    join_condition = F.col(LOCAL_CATEGORY).eqNullSafe(F.col("_translated"))
    return products.join(translations, join_condition, "left").drop("_translated")


def sum_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return ``order_id, payment_value`` with the total paid for each order."""
    valid_payments = payments.filter(F.isnotnull("order_id"))
    return valid_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value")
    )


def with_payment_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's total ``payment_value``. Split payments do not cause join fan-out."""
    return lookup_join(orders, sum_payments_by_order(payments), "order_id")


def count_order_copies(orders: DataFrame, *attributes: ColumnOrName) -> DataFrame:
    """Count the rows for each combination of order id and attributes, as ``copies``.

    Weighting by this count gives the same sums as a plain join without fan-out on duplicate ids.
    """
    return orders.groupBy("order_id", *attributes).agg(F.count("*").alias("copies"))


def sum_revenue_by(items: DataFrame, key: str) -> DataFrame:
    """Return ``key, revenue``: total price plus freight per non-null order, product or seller."""
    valid_items = items.filter(F.isnotnull(key))
    return valid_items.groupBy(key).agg(F.sum(price_with_freight()).alias("revenue"))


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return ``product_id, category`` with one English category per translated product."""
    deduplicated = deduplicate_by_key(products, "product_id", ENGLISH_CATEGORY)
    return deduplicated.withColumnRenamed(ENGLISH_CATEGORY, "category")


def get_customer_purchases(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order with a non-null customer and purchase timestamp."""
    deduplicated = deduplicate_by_key(
        orders, "order_id", "customer_id", PURCHASED_AT, *columns
    )
    return deduplicated.dropna(subset=["customer_id", PURCHASED_AT])


def get_purchase_months(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per dated order, with the first day of its purchase ``month``."""
    deduplicated = deduplicate_by_key(orders, "order_id", PURCHASED_AT, *columns)
    dated_orders = deduplicated.filter(F.isnotnull(PURCHASED_AT))
    return dated_orders.select(
        "order_id", month_start(PURCHASED_AT).alias("month"), *columns
    )


def get_shipments(items: DataFrame) -> DataFrame:
    """Return distinct non-null ``order_id, seller_id`` pairs, as each seller ships separately."""
    pairs = items.select("order_id", "seller_id")
    return pairs.filter(F.isnotnull("order_id") & F.isnotnull("seller_id")).distinct()


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_state`` without dropping or duplicating rows."""
    return lookup_join(
        orders,
        deduplicate_by_key(customers, "customer_id", "customer_state"),
        "customer_id",
    )
