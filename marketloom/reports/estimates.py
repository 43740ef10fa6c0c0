"""Approximate reports built on fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName
from marketloom.functions.numbers import safe_divide
from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import month_start, format_month
from marketloom.operators.enrich import sum_payments_by_order, get_shipments
from marketloom.operators.joins import (
    lookup_join,
    deduplicate_by_key,
    salted_join,
    union_by_name,
)
from marketloom.operators.ordered import has_large_group
from marketloom.runtime import new_scratch_path
from marketloom.sources import files
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.shop import Source, open_shop

ALL_TIME = "all"
UNDATED = "unknown"

# 2**13 registers: about 1.1% standard error, using at most about 8 KB per sketch.
SKETCH_PRECISION = 13
LARGE_SKETCH_BYTES = 256
SKETCH_TABLE = "seller_month_buyers"

PERCENTILES = (1, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_SHARE = 0.005


def build_buyer_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per seller and month: ``seller_id, month, buyers``.

    An order id may appear on many rows with different customers. These are aggregated into sketches
    before the join, so it fans out per month rather than per customer. A hot order id has large
    sketches that are slow to merge, so its join is salted to spread its sellers across all cores.
    """
    is_valid = (
        F.isnotnull("order_id") & F.isnotnull("customer_id") & F.isnotnull(PURCHASED_AT)
    )
    orders = orders.filter(is_valid)
    shipments = get_shipments(items)
    buyers = orders.groupBy("order_id", month_start(PURCHASED_AT).alias("month")).agg(
        F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION).alias("buyers")
    )
    if has_large_group(orders, "order_id"):
        is_large = F.length("buyers") > LARGE_SKETCH_BYTES
        regular_sales = lookup_join(
            shipments, buyers.filter(~is_large), "order_id", "inner"
        )
        skewed_sales = salted_join(
            shipments, buyers.filter(is_large), "order_id", "seller_id"
        )
        sales = regular_sales.unionByName(skewed_sales)
    else:
        sales = lookup_join(shipments, buyers, "order_id", "inner")
    return _merge_sketches(sales, "month").withColumn("month", format_month("month"))


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall: ``seller_id, period, customers``.

    Months roll up into years and years into all time, so each sketch is merged only once.
    """
    monthly = sketches.withColumnRenamed("month", "period")
    yearly = _merge_sketches(
        monthly, F.substring_index("period", "-", 1).alias("period")
    )
    all_time = _merge_sketches(yearly).withColumn("period", F.lit(ALL_TIME))
    return _estimate_cardinality(union_by_name([monthly, yearly, all_time]))


def estimate_reach_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return estimated ``seller_id, customers`` for a range such as ``2023-11`` to ``2024-02``."""
    return _estimate_cardinality(
        _merge_sketches(
            sketches.filter(F.col("month").between(first_month, last_month))
        )
    )


def _merge_sketches(sketches: DataFrame, *period_cols: ColumnOrName) -> DataFrame:
    return sketches.groupBy("seller_id", *period_cols).agg(
        F.hll_union_agg("buyers").alias("buyers")
    )


def _estimate_cardinality(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("customers", F.hll_sketch_estimate("buyers")).drop(
        "buyers"
    )


def estimate_order_value_percentiles(
    orders: DataFrame, payments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return estimated ``period, percentile, orders, order_value`` per purchase month and overall."""
    order_values = (
        sum_payments_by_order(payments.filter(F.isnotnull("payment_value")))
        .join(deduplicate_by_key(orders, "order_id", PURCHASED_AT), "order_id", "left")
        .select(
            F.coalesce(format_month(PURCHASED_AT), F.lit(UNDATED)).alias("month"),
            F.col("payment_value").cast("double").alias("value"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = order_values.rollup("month").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("values"),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return summaries.select(
        F.coalesce("month", F.lit(ALL_TIME)).alias("period"),
        "orders",
        F.explode(by_percentile).alias("percentile", "order_value"),
    ).select("period", "percentile", "orders", "order_value")


def find_heavy_hitters(
    df: DataFrame, column: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``value, items`` for values that make up at least ``share`` of the non-null rows.

    The first pass keeps ``2 / share`` counters per task and has no false negatives. The second
    removes false positives by counting the candidates exactly, with all other values in one group.
    The number of counters therefore bounds the size of both the broadcast and the window.
    """
    values = df.select(column).filter(F.isnotnull(column))
    frequent_items = values.stat.freqItems([column], share / 2)
    candidates = frequent_items.select(
        F.explode(frequent_items.columns[0]).alias("value")
    )
    return (
        values.join(F.broadcast(candidates), F.col(column) == F.col("value"), "left")
        .groupBy("value")
        .agg(F.count("*").alias("items"))
        .withColumn(
            "share", safe_divide("items", F.sum("items").over(Window.partitionBy()))
        )
        .filter(F.isnotnull("value") & (F.col("share") >= share))
        .drop("share")
    )


def approx_customer_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per seller and period, writing monthly sketches to ``output``."""
    shop = open_shop(spark, source)
    path = files.join(output or new_scratch_path(spark, "reach"), SKETCH_TABLE)
    return estimate_reach_by_period(
        replace_table(build_buyer_sketches(shop.orders, shop.items), path)
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail percentiles of order value, per month and overall."""
    shop = open_shop(spark, source)
    return estimate_order_value_percentiles(shop.orders, shop.payments)


def approx_heavy_hitters(
    spark: SparkSession, source: Source, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the most frequent sellers and products in the item table using bounded memory."""
    items = open_shop(spark, source).items
    return union_by_name(
        find_heavy_hitters(items, column, share).select(
            F.lit(column).alias("column_name"), "*"
        )
        for column in ("seller_id", "product_id")
    )
