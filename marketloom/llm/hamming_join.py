"""Cluster byte signatures by Hamming distance using a multi-index join.

A signature is split into m chunks. If two signatures differ in fewer than 2m bytes, then by the
pigeonhole principle they differ in at most one byte of some chunk. To cover every mismatch
position, each byte is masked in turn and the rest of its chunk is used as a bucket key. Any two
signatures within the threshold therefore share a bucket, where their full distance is verified.

With s spare chunks, they share buckets in more than s chunks. A signature with at most s chunks in
oversized buckets can therefore be pruned from those buckets without losing any matches. This
avoids comparing unrelated texts that merely quote the same passage.
"""

from collections.abc import Iterator
from functools import partial
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import power_of_two
from marketloom.llm.batches import concat_bytes, configure_workers
from marketloom.llm.linking import Test, link_within_groups
from marketloom.llm.tables import materialise_with_broadcast_hint
from marketloom.operators.joins import lookup_join
from marketloom.runtime import materialize

BLOCK_SIGNATURES = 2048
CROWDED_BUCKET = 64
SPARE_CHUNKS = 2

# Keys are 64 bits: one byte encodes the masked position, and the other seven hold the chunk.
_MAX_LENGTH, _MAX_CHUNK_BYTES = 256, 7


class SignatureLayout(NamedTuple):
    """Parameters for splitting a signature into chunks."""

    chunks: int
    chunk_bytes: int
    spare_chunks: int = SPARE_CHUNKS

    @property
    def length(self) -> int:
        """Signature length in bytes."""
        return self.chunks * self.chunk_bytes

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance in bytes at which a pair is guaranteed to share a bucket."""
        return 2 * (self.chunks - self.spare_chunks) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability of exceeding ``max_distance`` at the given Jaccard similarity."""
        p_mismatch = (1 - similarity) * 255 / 256
        n = self.length
        tail_distances = range(self.max_distance + 1, n + 1)
        return sum(
            comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d)
            for d in tail_distances
        )


def plan_layout(similarity: float, max_miss_rate: float) -> SignatureLayout:
    """Choose the most selective layout that meets the false negative limit at ``similarity``."""
    for chunk_bytes in range(_MAX_CHUNK_BYTES, 1, -1):
        for chunks in range(SPARE_CHUNKS + 1, _MAX_LENGTH // chunk_bytes + 1):
            if (layout := SignatureLayout(chunks, chunk_bytes)).miss_chance(
                similarity
            ) <= max_miss_rate:
                return layout
    raise ValueError(f"A similarity of {similarity} is too low for signatures to tell")


def hamming_clusters(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return connected components as ``node, root``, linking signatures within ``max_distance``.

    ``signatures`` is a materialised ``node, signature`` table. Roots and singletons are omitted.
    """
    configure_workers(signatures.sparkSession)
    keys_df = _bucket_keys(signatures, layout)
    # Range partition by key and node to spread hot keys across tasks. Nearly all keys are unique.
    partitioned_df = keys_df.repartitionByRange("key", "node").sortWithinPartitions(
        "key"
    )
    candidates_df = materialize(
        partitioned_df.mapInArrow(_drop_singleton_keys, keys_df.schema)
    )

    # Near duplicates share many keys, so deduplicate buckets with the same members into one group.
    group_id = F.bit_xor(F.xxhash64("node")).alias("group")
    buckets_df = (
        candidates_df.distinct()
        .groupBy("key")
        .agg(group_id, F.count("*").alias("size"))
    )
    bucket_members_df = lookup_join(
        candidates_df, buckets_df.filter("size > 1"), "key", "inner"
    )
    groups_df = materialize(_prune_candidate_groups(bucket_members_df, layout))
    candidate_signatures_df = lookup_join(
        signatures,
        materialise_with_broadcast_hint(groups_df.select("node").distinct()),
        "node",
        "inner",
    )
    members_df = lookup_join(
        groups_df,
        materialise_with_broadcast_hint(candidate_signatures_df),
        "node",
        "inner",
    ).select(
        "group", "node", F.lit(1).alias("weight"), F.col("signature").alias("payload")
    )
    return link_within_groups(
        members_df, partial(_distance_predicate, layout), BLOCK_SIGNATURES
    )


def _bucket_keys(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return ``node, key`` rows with one bucket key per signature byte."""

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    chunk_start = F.col("chunk") * layout.chunk_bytes
    byte_offset = F.col("error")
    chunk_value = F.conv(
        F.hex(F.substring("signature", chunk_start + 1, layout.chunk_bytes)), 16, 10
    )
    chunks_df = signatures.withColumn("chunk", explode_range(layout.chunks)).select(
        "node", "chunk", chunk_value.cast("long").alias("value")
    )
    masked_chunk = F.col("value").bitwiseOR(0xFF * power_of_two(8 * byte_offset))
    position_bits = F.shiftleft(
        (chunk_start + byte_offset).cast("long"), 8 * _MAX_CHUNK_BYTES
    )
    return chunks_df.withColumn("error", explode_range(layout.chunk_bytes)).select(
        "node", position_bits.bitwiseOR(masked_chunk).alias("key")
    )


def _prune_candidate_groups(
    bucket_members_df: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return distinct ``group, node`` rows, pruning nodes from oversized groups where safe."""
    is_oversized = F.col("size") > CROWDED_BUCKET
    chunk_index = F.floor(
        F.shiftrightunsigned("key", 8 * _MAX_CHUNK_BYTES) / layout.chunk_bytes
    )
    can_prune = (
        F.size(F.collect_set(F.when(is_oversized, chunk_index))) <= layout.spare_chunks
    )
    small_groups = F.collect_set(F.when(~is_oversized, F.col("group")))
    groups = (
        F.when(can_prune, small_groups)
        .otherwise(F.collect_set("group"))
        .alias("groups")
    )
    return (
        bucket_members_df.groupBy("node")
        .agg(groups)
        .select(F.explode("groups").alias("group"), "node")
    )


def _drop_singleton_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop singleton keys but keep each batch's first and last row, as keys may span batches."""
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        same_key = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
        yield batch.filter(same_key[:-1] | same_key[1:])


def _distance_predicate(layout: SignatureLayout, signatures: pa.Array) -> Test:
    matrix = concat_bytes(signatures).reshape(len(signatures), layout.length)
    return (
        lambda i, candidates: (matrix[candidates] != matrix[i]).sum(axis=1)
        <= layout.max_distance
    )
