"""Checks for duplicates, orphan rows and inconsistent orders, which silently distort reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import nan_to_null
from marketloom.functions.numbers import money_or_zero
from marketloom.functions.orders import (
    APPROVED_AT,
    DELIVERED,
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    has_status,
    is_delivered,
    price_with_freight,
)
from marketloom.operators.joins import union_by_name
from marketloom.sources import schemas
from marketloom.sources.shop import Source, open_extract, open_shop

# Foreign keys of the star schema, as (child dataset, join key, parent dataset).
FOREIGN_KEYS = (
    (schemas.ORDERS, "customer_id", schemas.CUSTOMERS),
    (schemas.ORDER_ITEMS, "order_id", schemas.ORDERS),
    (schemas.PAYMENTS, "order_id", schemas.ORDERS),
    (schemas.REVIEWS, "order_id", schemas.ORDERS),
    (schemas.ORDER_ITEMS, "product_id", schemas.PRODUCTS),
    (schemas.ORDER_ITEMS, "seller_id", schemas.SELLERS),
)


def count_duplicates(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, exact duplicates, key duplicates and conflicting keys.

    Duplicate counts exclude the first occurrence. Nulls compare equal, and NaN is treated as null.
    """
    normalized_columns = [
        nan_to_null(field).alias(field.name) for field in table.schema.fields
    ]
    key_counts = (
        table.groupBy(*normalized_columns)
        .agg(F.count("*").alias("_rows"))
        .groupBy(*key)
        .agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_versions"))
    )
    row_count = F.col("_rows")
    version_count = F.col("_versions")
    return key_counts.agg(
        _sum_or_zero(row_count).alias("row_count"),
        _sum_or_zero(row_count - version_count).alias("repeated_rows"),
        _sum_or_zero(row_count - 1).alias("repeated_keys"),
        F.count_if(version_count > 1).alias("conflicting_keys"),
    )


def audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one row counting the child rows that a join on ``join_key`` would drop or fan out.

    Both sides are counted per key in one aggregation, so no join is needed.
    """
    key_counts = (
        union_by_name(
            [
                child_df.select(join_key, F.lit(1).alias("uses")),
                parent_df.select(join_key, F.lit(1).alias("entries")),
            ]
        )
        .groupBy(join_key)
        .agg(F.count("uses").alias("uses"), F.count("entries").alias("entries"))
    )
    child_count = F.col("uses")
    parent_count = F.col("entries")
    has_key = F.isnotnull(join_key)
    return key_counts.agg(
        _sum_or_zero(child_count).alias("row_count"),
        _sum_or_zero(F.when(~has_key, child_count)).alias("null_rows"),
        _sum_or_zero(F.when(has_key & (parent_count == 0), child_count)).alias(
            "orphan_rows"
        ),
        F.count_if(has_key & (parent_count == 0)).alias("orphan_ids"),
        _sum_or_zero(F.when(has_key & (parent_count > 1), child_count)).alias(
            "multiplied_rows"
        ),
    )


def find_anomalies(orders: DataFrame) -> DataFrame:
    """Return ``order_id, anomaly, row_count`` for out-of-sequence or missing order events."""
    purchased_at, approved_at, shipped_at, delivered_at = map(
        F.col, (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    )
    rules = {
        "approval_before_purchase": approved_at < purchased_at,
        "handover_before_approval": shipped_at < approved_at,
        "delivery_before_handover": delivered_at < shipped_at,
        "delivery_before_purchase": delivered_at < purchased_at,
        "delivery_without_approval": is_delivered() & approved_at.isNull(),
        "delivery_without_purchase": is_delivered() & purchased_at.isNull(),
        "status_without_delivery": ~is_delivered() & has_status(DELIVERED),
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    return (
        orders.select("order_id", F.explode(violations).alias("anomaly"))
        .filter(F.isnotnull("anomaly"))
        .groupBy("order_id", "anomaly")
        .agg(F.count("*").alias("row_count"))
    )


def reconcile(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the order IDs whose payment total differs from their item total, with the reason.

    The three tables are unioned and aggregated in a single shuffle.
    """
    combined_df = union_by_name(
        [
            items.select(
                "order_id", price_with_freight().alias("owed"), F.lit(1).alias("item")
            ),
            payments.select("order_id", "payment_value", F.lit(1).alias("payment")),
            orders.select("order_id", F.lit(1).alias("order")),
        ]
    )
    reason = (
        F.when(F.col("items") == 0, "no_items")
        .when(F.col("payments") == 0, "no_payment")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        combined_df.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            money_or_zero(F.sum("owed")).alias("item_total"),
            money_or_zero(F.sum("payment_value")).alias("paid_total"),
            F.count("item").alias("items"),
            F.count("payment").alias("payments"),
            (F.count("order") > 0).alias("known_order"),
        )
        .withColumn(
            "difference", money_or_zero(F.col("paid_total") - F.col("item_total"))
        )
        .filter(F.col("difference") != 0)
        .withColumn("reason", reason)
        .select(
            "order_id",
            "item_total",
            "paid_total",
            "difference",
            "reason",
            "known_order",
        )
    )


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def duplicate_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates in each raw dataset, separating exact copies from conflicting versions."""
    tables = open_extract(spark, source).discover_all()
    return union_by_name(
        count_duplicates(tables[dataset.name], dataset.key).select(
            F.lit(dataset.name).alias("table_name"), "*"
        )
        for dataset in schemas.EXTRACT_DATASETS
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that a join would drop or fan out for each foreign key in the raw datasets."""
    extract = open_extract(spark, source)
    return union_by_name(
        audit_foreign_key(extract.read(child), extract.read(parent), join_key).select(
            F.lit(child.name).alias("table_name"),
            F.lit(join_key).alias("column_name"),
            "*",
        )
        for child, join_key, parent in FOREIGN_KEYS
    )


def order_timeline_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders with inconsistent timestamps or status, which distort delivery metrics."""
    return find_anomalies(open_shop(spark, source).orders)


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find the orders that explain the difference between payment-based and item-based revenue."""
    shop = open_shop(spark, source)
    return reconcile(shop.orders, shop.items, shop.payments)
