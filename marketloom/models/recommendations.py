"""Recommend products by popularity, weighted by each customer's category affinity.

A product's score is the probability that it is the customer's next purchase, modelled as a mixture
of overall popularity and popularity within the categories they have bought from. Within a
category the score is monotonic in popularity, so a customer's best candidates are all near the
top of a few best-seller lists. Reading only those gives the exact top ``k`` without a cross join
of customers and products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import truncating_divide, safe_divide
from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import wall_clock
from marketloom.models.parameters import TRAINING_CUTOFF
from marketloom.operators.enrich import LOCAL_CATEGORY, get_customer_purchases
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.operators.ordered import (
    count_preceding,
    with_window_aggregates,
    sum_over_group,
)
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources import files
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.shop import Source, open_shop

NUM_RECOMMENDATIONS = 10
# Assumed fraction of a customer's purchases that come from categories they have bought from before.
CATEGORY_LOYALTY = 0.2
RECOMMENDATION_TABLE = "product_recommendations"
# Maximum purchase history length for array-based ranking.
SHORT_HISTORY = 32

_ALL_PRODUCTS = "all"
_RANKS_PER_PAGE = 128


def build_purchase_history(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct ``customer_id, product_id`` purchases before the cutoff, with ``category``."""
    prior_orders = get_customer_purchases(orders).filter(
        F.col(PURCHASED_AT) < wall_clock(cutoff)
    )
    purchases = lookup_join(
        items.filter(F.isnotnull("product_id")), prior_orders, "order_id", "inner"
    )
    categories = deduplicate_by_key(products, "product_id", LOCAL_CATEGORY).select(
        "product_id", F.lower(F.trim(LOCAL_CATEGORY)).alias("category")
    )
    return lookup_join(
        purchases.select("customer_id", "product_id").distinct(),
        categories,
        "product_id",
    )


def recommend(
    history: DataFrame, k: int = NUM_RECOMMENDATIONS, loyalty: float = CATEGORY_LOYALTY
) -> DataFrame:
    """Return each customer's top ``k`` products as ``customer_id, rank, product_id``.

    Candidates are products that only other customers have bought. In the worst case a customer
    owns all the top entries of a list, so one extra candidate is needed per purchased product. For
    most customers these fit in a small array. The few with longer histories are ranked with joins.
    """
    history = materialize(history)
    list_purchases = history.withColumn(
        "list", F.explode(_best_seller_list_keys(F.col("category")))
    )
    list_purchases = list_purchases.filter(F.isnotnull("list"))
    history_sizes = history.groupBy("customer_id").agg(
        F.count("*").alias("owned_in_all")
    )
    heavy_buyers = materialize(
        history_sizes.filter(F.col("owned_in_all") > SHORT_HISTORY)
    )
    max_history = heavy_buyers.agg(F.max("owned_in_all")).first()[0] or SHORT_HISTORY
    best_sellers = materialize(
        _rank_best_sellers(list_purchases).filter(F.col("place") < max_history + k)
    )

    short_histories = history.join(heavy_buyers, "customer_id", "left_anti")
    ranked = _rank_with_arrays(short_histories, best_sellers, k, loyalty)
    if max_history == SHORT_HISTORY:
        return ranked
    return ranked.union(
        _rank_with_joins(
            list_purchases.join(heavy_buyers, "customer_id"), best_sellers, k, loyalty
        )
    )


def _best_seller_list_keys(category: Column) -> Column:
    """Return a product's best-seller list keys: overall and category (null if uncategorised)."""
    return F.array(F.lit(_ALL_PRODUCTS), F.concat(F.lit("category:"), category))


def _category_affinity(
    list_count: Column, total_count: Column, loyalty: float
) -> Column:
    """Return the customer's mixture weight for a category ``list``, or 0 for the overall list."""
    return F.when(F.col("list") == _ALL_PRODUCTS, 0.0).otherwise(
        list_count / total_count * loyalty
    )


def _recommendation_score(popularity: Column, share: Column, loyalty: float) -> Column:
    """Combine overall popularity and category affinity (``pull``) into a purchase probability."""
    return popularity * (1 - loyalty) + share * F.col("pull")


def _rank_with_arrays(
    history: DataFrame, best_sellers: DataFrame, k: int, loyalty: float
) -> DataFrame:
    """Rank products once per category mix, then exclude each customer's own purchases.

    ``mix`` repeats a list key once per purchased product on that list. The top products of each
    list are scored for the mix, and these candidates are merged into ``ranking``. Array sizes are
    bounded by the ``SHORT_HISTORY`` limit.
    """
    customers = materialize(
        history.repartition("customer_id")
        .groupBy("customer_id")
        .agg(
            F.collect_list("product_id").alias("bought"),
            F.sort_array(
                F.flatten(F.collect_list(_best_seller_list_keys(F.col("category"))))
            ).alias("mix"),
        )
    )
    entry = F.struct("place", "product_id", "popularity", "share")
    top_products = (
        best_sellers.filter(F.col("place") < SHORT_HISTORY + k)
        .groupBy("list")
        .agg(F.sort_array(F.collect_list(entry)).alias("top"))
    )

    def count_purchases(list_key: Column) -> Column:
        return F.size("mix") - F.size(F.array_remove("mix", list_key))

    def score_candidate(candidate: Column) -> Column:
        sort_key = -_recommendation_score(
            candidate["popularity"], candidate["share"], loyalty
        )
        return F.struct(
            sort_key.alias("order"), candidate["product_id"].alias("product_id")
        )

    list_count = count_purchases(F.col("list"))
    total_count = count_purchases(F.lit(_ALL_PRODUCTS))
    candidates = F.collect_list(
        F.transform(F.slice("top", 1, list_count + k), score_candidate)
    )
    # A product can appear in two lists; deduplication keeps the first entry, which has the full score.
    ranked_ids = F.array_distinct(F.sort_array(F.flatten(candidates))["product_id"])
    rankings = (
        customers.select("mix")
        .distinct()
        .withColumn("list", F.explode(F.array_distinct("mix")))
        .withColumn("pull", _category_affinity(list_count, total_count, loyalty))
        .join(top_products, "list")
        .groupBy("mix")
        .agg(F.slice(ranked_ids, 1, total_count + k).alias("ranking"))
    )
    top_k = F.slice(F.array_except("ranking", "bought"), 1, k)
    return (
        lookup_join(customers, rankings, "mix")
        .select("customer_id", F.posexplode(top_k).alias("rank", "product_id"))
        .withColumn("rank", F.col("rank") + 1)
    )


def _rank_with_joins(
    list_purchases: DataFrame, best_sellers: DataFrame, k: int, loyalty: float
) -> DataFrame:
    """Compute the same ranking as ``_rank_with_arrays`` using joins, for long purchase histories.

    The join key includes the list page, so customers match only the pages they may need, and a
    customer who needs a whole list is spread across tasks to avoid skew. Each task emits only its
    top ``k`` rows per customer.
    """
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        list_purchases.groupBy("customer_id", "list", "owned_in_all")
        .agg(F.count("*").alias("owned"))
        .withColumn(
            "pull", _category_affinity(F.col("owned"), F.col("owned_in_all"), loyalty)
        )
        .withColumn("last", F.col("owned") + (k - 1))
        .withColumn(
            "page",
            F.explode(F.sequence(F.lit(0), truncating_divide("last", _RANKS_PER_PAGE))),
        )
        .repartition("customer_id", "list", "page")
        .join(
            best_sellers.withColumn(
                "page", truncating_divide("place", _RANKS_PER_PAGE)
            ),
            ["list", "page"],
        )
        .filter(F.col("place") <= F.col("last"))
        .groupBy("customer_id", "product_id")
        .agg(
            F.max(
                _recommendation_score(F.col("popularity"), F.col("share"), loyalty)
            ).alias("score")
        )
        .join(list_purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id", F.row_number().over(rank_window).alias("rank"), "product_id"
        )
        .filter(F.col("rank") <= k)
    )


def _rank_best_sellers(list_purchases: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) and ``share`` per list, and overall ``popularity``."""
    buyer_counts = list_purchases.groupBy("list", "product_id").agg(
        F.count("*").alias("buyers")
    )
    aggregates = {"place": count_preceding(), "list_buyers": sum_over_group("buyers")}
    total_purchases = (
        list_purchases.filter(F.col("list") == _ALL_PRODUCTS).agg(F.count("*")).scalar()
    )
    return with_window_aggregates(
        buyer_counts, ["list"], [F.desc("buyers"), "product_id"], aggregates
    ).select(
        "list",
        "place",
        "product_id",
        safe_divide("buyers", "list_buyers").alias("share"),
        safe_divide("buyers", total_purchases).alias("popularity"),
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Write and return each customer's top ``k`` products, excluding those already purchased."""
    shop = open_shop(spark, source)
    history = build_purchase_history(shop.orders, shop.items, shop.catalogue, cutoff)
    path = files.join(
        output or new_scratch_path(spark, "recommendations"), RECOMMENDATION_TABLE
    )
    return replace_table(recommend(history, k), path)
