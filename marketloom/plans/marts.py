"""Data marts for analysts: a denormalized sales table and an order sample for exploration."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.orders import PURCHASED_AT, price_with_freight
from marketloom.functions.times import format_month
from marketloom.operators.enrich import get_product_categories, with_customer_state
from marketloom.operators.joins import lookup_join, deduplicate_by_key, union_by_name
from marketloom.runtime import run_concurrently, new_scratch_path
from marketloom.sources import files, schemas
from marketloom.sources.parquet_files import replace_table, overwrite_partitions
from marketloom.sources.schemas import Table
from marketloom.sources.shop import Source, open_shop

MONTH_PARTITION = "purchase_month"
MART_TABLE = "item_sales_mart"

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 1
# Child tables of orders, keyed by the name of their row count column in the sample summary.
ORDER_DETAIL_TABLES = {
    "item_rows": schemas.ORDER_ITEMS_FACT,
    "payment_rows": schemas.PAYMENTS_FACT,
    "review_rows": schemas.REVIEWS_FACT,
}


def denormalize_items(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Join each item to its order, customer, seller and category.

    Each lookup table is first deduplicated on its join key, so no item is lost or duplicated.
    """
    unique_orders = deduplicate_by_key(orders, "order_id", "customer_id", PURCHASED_AT)
    enriched = lookup_join(items, get_product_categories(products), "product_id")
    enriched = lookup_join(
        enriched, deduplicate_by_key(sellers, "seller_id", "seller_state"), "seller_id"
    )
    enriched = lookup_join(
        enriched, with_customer_state(unique_orders, customers), "order_id"
    )
    return enriched.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        format_month(PURCHASED_AT).alias(MONTH_PARTITION),
        "customer_id",
        "customer_state",
        "seller_state",
        "category",
        price_with_freight().alias("item_revenue"),
    )


def in_sample(fraction: float, seed: int) -> Column:
    """Return a predicate matching about ``fraction`` of order IDs, based only on ID and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be from 0 to 1, not {fraction}")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), "order_id"), 11)
        / 2**53
    )
    return F.isnotnull("order_id") & (normalized_hash < fraction)


def item_sales_mart(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the denormalized sales table, partitioned by purchase month, and return it."""
    shop = open_shop(spark, source)
    mart = denormalize_items(
        shop.items, shop.orders, shop.customers, shop.sellers, shop.products
    )
    path = files.join(output or new_scratch_path(spark, "marts"), MART_TABLE)
    overwrite_partitions(mart, path, MONTH_PARTITION)
    return spark.read.schema(mart.schema).parquet(path).select(*mart.columns)


def sample_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write a deterministic sample of orders with all their child rows.

    Every table is filtered on the same hash at scan time. Only the sampled rows are then joined,
    to drop orphaned child rows. Returns each order's row count in each of the four tables.
    """
    tables = open_shop(spark, source).tables(
        [schemas.ORDERS_FACT, *ORDER_DETAIL_TABLES.values()]
    )
    folder = output or new_scratch_path(spark, "sample")
    is_sampled = in_sample(fraction, seed)

    def write_sample(table: Table, order_ids: DataFrame | None = None) -> DataFrame:
        sample = tables[table.name].filter(is_sampled)
        if order_ids is not None:
            sample = lookup_join(sample, order_ids, "order_id", "inner")
        return replace_table(sample, files.join(folder, f"{table.name}_sample"))

    orders = write_sample(schemas.ORDERS_FACT)
    sampled_ids = orders.select("order_id").distinct()
    details = run_concurrently(
        spark,
        [partial(write_sample, t, sampled_ids) for t in ORDER_DETAIL_TABLES.values()],
    )
    count_columns = ["order_rows", *ORDER_DETAIL_TABLES]
    row_indicators = union_by_name(
        df.select("order_id", F.lit(1).alias(column))
        for df, column in zip([orders, *details], count_columns, strict=True)
    )
    return row_indicators.groupBy("order_id").agg(
        *[F.count(column).alias(column) for column in count_columns]
    )
