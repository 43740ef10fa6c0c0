"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with the longest path, and no step collects a node's
adjacency list in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.joins import lookup_join
from marketloom.runtime import Generations


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return ``node, root``, where ``root`` is the smallest node in the same component.

    Root nodes and nodes without an edge to another node are omitted.
    """
    checkpointer = Generations()
    current_edges = checkpointer.advance(
        edges.filter(F.col(source) != F.col(target))
        .select(
            F.greatest(source, target).alias("node"),
            F.least(source, target).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.advance(_small_star(_large_star(current_edges)))
    return current_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, "root")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0
