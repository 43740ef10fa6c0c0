"""Revenue rankings for products and categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.display import format_product_label
from marketloom.functions.numbers import percent
from marketloom.operators.enrich import (
    ENGLISH_CATEGORY,
    get_product_categories,
    sum_revenue_by,
)
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordered import (
    count_preceding,
    with_window_aggregates,
    sum_preceding,
    sum_over_group,
)
from marketloom.operators.ranking import get_top_k
from marketloom.reports.revenue import cast_revenue_to_double, get_top_by_revenue
from marketloom.sources.shop import Source, open_shop


def rank_categories(items: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` categories (English names) by revenue, excluding unknown products."""
    categories = (
        lookup_join(
            products, sum_revenue_by(items, "product_id"), "product_id", "inner"
        )
        .groupBy(F.col(ENGLISH_CATEGORY).alias("category"))
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    return cast_revenue_to_double(
        get_top_k(categories, "total_revenue", k, ["category"])
    )


def rank_products(items: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` by revenue as ``product_id, category, total_revenue, num_orders``."""
    catalogue = products.select("product_id", F.col(ENGLISH_CATEGORY).alias("category"))
    top_k = get_top_by_revenue(items, catalogue, "product_id", ["category"], k)
    return top_k.withColumnRenamed("orders", "num_orders")


def rank_within_categories(items: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return each category's top ``k`` products by revenue, with their share of its total.

    Spark applies the rank limit in each task before the shuffle, so even a skewed category sends
    only ``k`` rows per task to its window partition.
    """
    product_revenue = (
        sum_revenue_by(items, "product_id")
        .filter(F.isnotnull("revenue"))
        .join(get_product_categories(products), "product_id")
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_k = product_revenue.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    totals = product_revenue.groupBy(F.col("category").alias("whole")).agg(
        F.sum("revenue").alias("total")
    )
    return top_k.join(totals, F.col("category").eqNullSafe(F.col("whole"))).select(
        "category",
        "rank",
        "product_id",
        F.col("revenue").cast("double").alias("total_revenue"),
        percent("revenue", "total").alias("share_pct"),
    )


def compute_cumulative_revenue_share(items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute the cumulative revenue share at each rank."""
    product_revenue = sum_revenue_by(items, "product_id").filter(F.col("revenue") > 0)
    ranked = with_window_aggregates(
        product_revenue,
        [],
        [F.desc("revenue"), "product_id"],
        {
            "ahead": count_preceding(),
            "above": sum_preceding("revenue"),
            "total": sum_over_group("revenue"),
        },
    )
    return ranked.select(
        "product_id",
        (F.col("ahead") + 1).alias("rank"),
        F.col("revenue").cast("double").alias("total_revenue"),
        percent(F.col("above") + F.col("revenue"), "total").alias("cumulative_pct"),
    )


def revenue_by_category(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Report the top ``k`` categories by item revenue."""
    shop = open_shop(spark, source)
    return rank_categories(shop.items, shop.products, k)


def top_products(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Report the top ``k`` products by item revenue."""
    shop = open_shop(spark, source)
    return rank_products(shop.items, shop.products, k)


def top_products_labelled(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Report the top ``k`` products by revenue, with masked labels for the dashboard."""
    return top_products(spark, source, k).select(
        format_product_label("product_id", "category").alias("product"),
        F.col("num_orders").alias("order_count"),
        "total_revenue",
    )


def top_products_per_category(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Report the top ``k`` products by revenue in each category."""
    shop = open_shop(spark, source)
    return rank_within_categories(shop.items, shop.products, k)


def product_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue concentration: products ranked by revenue, with cumulative shares."""
    return compute_cumulative_revenue_share(open_shop(spark, source).items)
