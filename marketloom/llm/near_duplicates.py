"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. The rest are clustered by a
multi-index Hamming join on their MinHash signatures, and matches within each cluster are verified
against the full shingle sets, so there are no false positives. A true match is missed only if the
signatures exceed the join's maximum distance. This happens with probability ``miss_chance`` at the
similarity threshold, and far less often above it.

Only the texts of clustered documents are shuffled, and clusters can be any size.

Null or blank texts have no shingles and never match. Texts are not truncated. Rows with the same
id are treated as versions of one document and share its component. Rows with a null id never
match, have no component and are kept. Other columns can have any name, and empty input returns no
rows.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import sliced_udf
from marketloom.llm.hamming_join import hamming_clusters, plan_layout
from marketloom.llm.linking import link_within_groups
from marketloom.llm.minhash import SKETCH_SCHEMA, jaccard_test, sketch_texts
from marketloom.llm.tables import (
    pack_row,
    read_table,
    materialise_with_broadcast_hint,
    text_or_empty,
    unpack_row,
)
from marketloom.operators.components import connected_components
from marketloom.operators.joins import lookup_join
from marketloom.runtime import materialize

BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 1024


class SimilarityConfig(NamedTuple):
    """Documents match if they share at least ``percent`` of their shingles of length ``words``."""

    words: int = 5
    percent: float = 80
    miss_chance: float = 1e-5


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Each connected component is identified by its smallest id, and that document is kept.
    """
    layout = plan_layout(config.percent / 100, config.miss_chance)
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty()).toDF(
        "node", "text"
    )
    sketch_fn = partial(sketch_texts, config.words, layout.length)
    sketch = sliced_udf(documents.sparkSession, sketch_fn, SKETCH_SCHEMA)("text").alias(
        "sketch"
    )
    sketches = materialize(texts.select("node", sketch).select("node", "sketch.*"))

    valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    deduplicated = materialize(
        valid_sketches.groupBy("digest", "signature").agg(F.min("node").alias("root"))
    )
    exact_edges = lookup_join(
        valid_sketches, deduplicated.select("digest", "root"), "digest"
    ).select("node", "root")
    clusters = hamming_clusters(
        deduplicated.select(F.col("root").alias("node"), "signature"), layout
    )
    verified_edges = _verify_clusters(texts, clusters, config)
    components = connected_components(
        exact_edges.unionByName(verified_edges), "node", "root"
    )

    component_id = F.coalesce("root", "node")
    return lookup_join(sketches, components, "node").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one unchanged row per group, breaking ties by hash if rows share the retained id."""
    groups = near_duplicate_groups(documents, config).filter(F.isnotnull("doc_id"))
    keep_flags = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    keep_flags = materialise_with_broadcast_hint(keep_flags)
    flagged = lookup_join(
        pack_row(documents, doc_id=F.col("doc_id").cast("long")), keep_flags, "doc_id"
    )
    retained = flagged.filter(F.isnull("kept")).select("row")
    if not keep_flags.filter("kept").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = flagged.filter("kept").groupBy("doc_id").agg(canonical_row)
        retained = retained.union(deduplicated.select("row"))
    return unpack_row(retained)


def duplicate_groups(
    spark: SparkSession, corpus: str, shingle_words: int = 3, percent: float = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    documents = read_table(spark, corpus, "documents")
    return near_duplicate_groups(documents, SimilarityConfig(shingle_words, percent))


def _verify_clusters(
    texts: DataFrame, clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within clusters and return the components as ``node, root``."""
    endpoints = clusters.select("root", F.explode(F.array("node", "root"))).toDF(
        "group", "node"
    )
    clustered = lookup_join(
        texts, materialise_with_broadcast_hint(endpoints.distinct()), "node", "inner"
    ).distinct()
    weight = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // BLOCK_TEXTS))
    members = clustered.withColumn("weight", weight).withColumnRenamed(
        "text", "payload"
    )
    similarity_fn = partial(jaccard_test, config.words, config.percent)
    return link_within_groups(materialize(members), similarity_fn, BLOCK_BYTES)
