"""Market basket analysis. Every order is included in full, with no cap on basket size."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import safe_divide
from marketloom.operators.baskets import (
    build_memberships,
    page_rank,
    count_neighbours,
    find_frequent_pairs,
)
from marketloom.operators.enrich import get_product_categories
from marketloom.operators.joins import lookup_join
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop

MIN_ITEMSET_ORDERS = 3
MIN_ITEMSET_SUPPORT = 0.001


def compute_pair_lift(items: DataFrame) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least two orders."""
    memberships = build_memberships(items, "order_id", "product_id")
    item_counts = memberships.groupBy("item").count()
    basket_count = memberships.agg(F.count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(memberships).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for product_column, count_column in (
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ):
        pairs = lookup_join(
            pairs, item_counts.toDF(product_column, count_column), product_column
        )
    return pairs.withColumn(
        "lift",
        safe_divide("pair_orders", "orders_a") * safe_divide(basket_count, "orders_b"),
    )


def rank_by_centrality(items: DataFrame) -> DataFrame:
    """Run PageRank on the co-purchase graph; return ``product_id, neighbours, strength, score``."""
    memberships = build_memberships(items, "order_id", "product_id")
    ranked = count_neighbours(memberships).join(page_rank(memberships), "item")
    return ranked.withColumnsRenamed({"item": "product_id", "partners": "neighbours"})


def mine_category_itemsets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = MIN_ITEMSET_ORDERS,
    min_support: float = MIN_ITEMSET_SUPPORT,
) -> DataFrame:
    """Mine category itemsets that meet ``min_orders`` and ``min_support`` using FP-growth.

    Each basket is a set of categories, so its size is bounded by the catalogue's category count.
    """
    categories = get_product_categories(products).filter(F.isnotnull("category"))
    baskets = materialize(
        lookup_join(
            items.filter(F.isnotnull("order_id")), categories, "product_id", "inner"
        )
        .groupBy("order_id")
        .agg(F.collect_set("category").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count))
    # FP-growth rounds its threshold up from a float; subtract 0.5 to avoid an off-by-one error.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / max(basket_count, 1)))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(F.col("freq") >= min_count)
    return itemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("size"),
        F.col("freq").alias("orders"),
        safe_divide("freq", F.lit(basket_count)).alias("support"),
    )


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return compute_pair_lift(open_shop(spark, source).items)


def product_copurchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return rank_by_centrality(open_shop(spark, source).items)


def frequent_category_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = MIN_ITEMSET_ORDERS,
    min_support: float = MIN_ITEMSET_SUPPORT,
) -> DataFrame:
    """Return category itemsets of any size that are frequently ordered together."""
    shop = open_shop(spark, source)
    return mine_category_itemsets(shop.items, shop.products, min_orders, min_support)
