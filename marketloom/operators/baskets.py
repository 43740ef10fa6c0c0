"""Item co-occurrence analysis without enumerating every pair in every basket.

A basket of n items has about n * n / 2 pairs, so one huge basket would dominate the runtime. Three
exact optimisations avoid that:

* Sums over an item's neighbours use one total per basket, so PageRank needs no pairs.
* When neighbours must be listed, an item is never paired within its largest basket. That basket's
  contribution comes from its size or from a membership test. This is the prefix filter of
  set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).
* When neighbours are only counted, items with the same set of large baskets are paired as a group.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketloom.operators.joins import lookup_join, union_by_name
from marketloom.operators.ordered import has_large_group
from marketloom.runtime import Generations, cached, materialize

# Baskets with more items than this are split across tasks.
TILE_ITEMS = 256
MIN_PARTITION_ROWS = 25_000
DAMPING = 0.85
# The scores' relative error is about this tolerance divided by (1 - damping).
RANK_TOLERANCE = 5e-4


def build_memberships(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """Materialize the distinct non-null ``basket, item`` pairs with each basket's ``size``."""
    members = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    members = members.filter(F.isnotnull("basket") & F.isnotnull("item"))
    if has_large_group(members, "basket"):
        sizes = members.distinct().groupBy("basket").agg(F.count("*").alias("size"))
        return materialize(lookup_join(members.distinct(), sizes, "basket"))
    size = F.count("*").over(Window.partitionBy("basket"))
    return materialize(
        members.repartition("basket").distinct().withColumn("size", size)
    )


def find_frequent_pairs(members: DataFrame) -> DataFrame:
    """Return ``item_a, item_b, baskets`` for all pairs that co-occur in at least two baskets.

    Of the two items' largest baskets, only the smaller can contain both. A frequent pair therefore
    shares a basket that is the largest for neither item, so it survives the prefix filter.
    """
    candidates = _exclude_largest_basket(members)
    left = candidates.withColumnsRenamed({"item": "item_a", "largest": "largest_a"})
    right = candidates.withColumnRenamed("largest", "largest_b")
    membership_key = F.when(
        F.col("largest_a") <= F.col("largest_b"),
        F.struct(F.col("largest_a.basket"), F.col("item")),
    ).otherwise(F.struct(F.col("largest_b.basket"), F.col("item_a").alias("item")))
    pair_counts = (
        _tiled_basket_join(left, right)
        .filter(F.col("item_a") < F.col("item"))
        .groupBy(
            "item_a", F.col("item").alias("item_b"), membership_key.alias("unchecked")
        )
        .count()
        .select("item_a", "item_b", "count", "unchecked.*")
    )
    basket_count = F.col("count") + F.isnotnull("size").cast("int")
    return (
        pair_counts.join(members, ["basket", "item"], "left")
        .select("item_a", "item_b", basket_count.alias("baskets"))
        .filter(F.col("baskets") >= 2)
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Return ``item, partners``: the number of distinct co-occurring items, omitting isolated items.

    Neighbours are the other items in an item's largest basket, plus those that appear only in its
    other baskets. Items with the same set of large baskets share a signature (``kin``). They have
    the same neighbours in those baskets, so these are counted once per signature.
    """
    is_large = F.col("size") > TILE_ITEMS
    one = F.lit(1)
    counts = [_get_largest_baskets(members).select("item", F.col("largest.size") - 1)]
    small_pairs = _find_additional_neighbours(
        _exclude_largest_basket(members).filter(~is_large), members
    )
    if not (large := members.filter(is_large)).isEmpty():
        signature = F.struct(
            *[F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (0, 1)]
        )
        signatures = materialize(large.groupBy("item").agg(signature.alias("kin")))
        merged = lookup_join(large, signatures, "item").select(
            "basket", F.col("kin").alias("item"), "size"
        )
        merged = materialize(merged.distinct())
        group_pairs = _find_additional_neighbours(
            _exclude_largest_basket(merged), merged
        ).toDF("own_kin", "kin")
        group_counts = (
            lookup_join(group_pairs, signatures.groupBy("kin").count(), "kin")
            .groupBy("own_kin")
            .sum("count")
        )
        counts.append(
            lookup_join(signatures, group_counts.toDF("kin", "count"), "kin", "inner")[
                "item", "count"
            ]
        )

        small_pairs = lookup_join(
            lookup_join(small_pairs, signatures, "item"),
            signatures.toDF("owner", "own_kin"),
            "owner",
        )
        small_pairs = small_pairs.join(group_pairs, ["own_kin", "kin"], "left_anti")
    counts.append(small_pairs.select("owner", one))
    partial_counts = union_by_name(df.toDF("item", "partners") for df in counts)
    return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def page_rank(
    members: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Run PageRank on the item co-occurrence graph and return ``item, strength, score``.

    Edges are weighted by shared basket count, and ``strength`` is an item's weighted degree.
    Iteration stops when no score's relative change exceeds ``tolerance``. The graph is undirected,
    which allows Chebyshev acceleration (Golub and Varga, 1961) and cuts iterations to about a third.
    """
    multi_item = members.filter(F.col("size") > 1)
    checkpointer = Generations()
    nodes = checkpointer.advance(
        multi_item.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.sum(F.col("size") - 1).alias("strength"),
            F.max("size").alias("size"),
        )
    )
    node_count, edge_count, total_strength, max_basket_size = nodes.agg(
        F.count("*"), F.sum("baskets"), F.sum("strength"), F.max("size")
    ).first()
    if node_count == 0:
        return nodes.select("item", "strength", F.lit(0.0).alias("score"))

    # Each item contributes rank to its baskets and receives their totals minus its own contributions.
    teleport = (1 - damping) / node_count
    contribution = F.col("guess") / F.col("strength")
    score = (F.col("pool") - contribution * F.col("baskets")) * damping + teleport
    excess_error = F.max(F.abs(score - F.col("guess")) - score * tolerance).alias(
        "excess"
    )

    initial_rank = F.col("strength") * (damping / total_strength) + teleport
    state = nodes.drop("size").withColumns(
        {"guess": initial_rank, "earlier": initial_rank}
    )
    sums = [
        F.sum(c).alias(c) for c in ("baskets", "strength", "guess", "earlier", "pool")
    ]
    with cached(_partition_by_item(multi_item, edge_count)) as edges:
        # Populate the cache first; until then the planner does not know its partitioning.
        edges.count()
        for weight in _chebyshev_weights(damping):
            basket_totals = _sum_basket_contributions(
                edges,
                state.select("item", contribution.alias("payment")),
                max_basket_size,
            )
            convergence = Observation()
            updated = (
                union_by_name([state, basket_totals])
                .groupBy("item")
                .agg(*sums)
                .observe(convergence, excess_error)
            )
            checkpointed = checkpointer.advance(updated)
            if convergence.get["excess"] <= 0:
                break
            next_rank = F.col("earlier") + (score - F.col("earlier")) * weight
            state = checkpointed.withColumns(
                {"guess": next_rank, "earlier": F.col("guess")}
            ).drop("pool")
    return checkpointed.select("item", "strength", score.alias("score"))


def _find_additional_neighbours(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``owner, item`` pairs that share a candidate basket but not the owner's largest."""
    return (
        _tiled_basket_join(candidates.withColumnRenamed("item", "owner"), members)
        .select("owner", F.col("largest.basket"), "item")
        .distinct()
        .join(members, ["basket", "item"], "left_anti")
        .select("owner", "item")
    )


def _partition_by_item(members: DataFrame, rows: int) -> DataFrame:
    """Partition and sort memberships by item so each iteration joins them without a reshuffle.

    AQE does not coalesce the partitions of cached data, so small inputs get fewer partitions.
    """
    max_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, rows // MIN_PARTITION_ROWS + 2)
    return members.repartition(num_partitions, "item").sortWithinPartitions("item")


def _sum_basket_contributions(
    edges: DataFrame, payments: DataFrame, max_basket_size: int
) -> DataFrame:
    """Return ``item, pool`` per membership, where ``pool`` is the basket's total rank contribution.

    Baskets that fit in one tile use a window sum. Larger ones are aggregated and joined back.
    """
    is_small = F.col("size") <= TILE_ITEMS
    basket_total = F.sum("payment").over(Window.partitionBy("basket")).alias("pool")
    small_totals = (
        edges.filter(is_small).join(payments, "item").select("item", basket_total)
    )
    if max_basket_size <= TILE_ITEMS:
        return small_totals
    large = edges.filter(~is_small)
    large_totals = (
        large.join(payments, "item")
        .groupBy("basket")
        .agg(F.sum("payment").alias("pool"))
    )
    return small_totals.union(
        lookup_join(large, large_totals, "basket").select("item", "pool")
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _get_largest_baskets(members: DataFrame) -> DataFrame:
    multi_item = members.filter(F.col("size") > 1)
    return multi_item.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("largest")
    )


def _exclude_largest_basket(members: DataFrame) -> DataFrame:
    with_largest = lookup_join(
        members.filter(F.col("size") > 1),
        _get_largest_baskets(members),
        "item",
        "inner",
    )
    return with_largest.filter(F.col("basket") != F.col("largest.basket"))


def _tiled_basket_join(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Join on basket, salting by tile to distribute large baskets across tasks."""
    replicated = candidates.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), _tile_count() - 1))
    )
    salted = members.withColumn("tile", _tile_id())
    return replicated.drop("size").join(salted.drop("size"), ["basket", "tile"])


def _tile_count() -> Column:
    return F.ceil(F.col("size") / TILE_ITEMS)


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("item"), _tile_count())
