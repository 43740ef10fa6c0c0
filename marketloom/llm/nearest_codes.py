"""Exact nearest-neighbour search on binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, and each segment is indexed. Two codes less than ``m * (r + 1)``
bits apart differ by at most r bits in some segment. The search therefore probes segment values at
radius 0, 1, 2 and so on, verifies candidates against the full codes, and finishes a query as soon
as its kth distance is below that bound.

Each segment's index is sharded by its leading bits, and a query probes only the shards within the
current radius. Each radius runs as one Spark job whose result is materialised. Skewed shards are
split into tiles, and duplicate query codes are searched only once.

Rows with a null id or code are ignored. Rows are deduplicated by id, keeping the greatest code.
Distance ties are broken by the smaller id. If there are fewer than k rows, all are returned, so
an empty table returns no neighbours. Other columns are ignored.
"""

from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.llm.arrays import power_of_two
from marketloom.llm.batches import offsets, configure_workers, concat_ranges
from marketloom.llm.tables import read_table
from marketloom.llm.tiles import TILE_COLUMNS, assign_tiles
from marketloom.operators.joins import lookup_join, deduplicate_by_key, union_by_name
from marketloom.runtime import materialize

SHARD_BITS = 16
QUERIES_PER_TILE = 1 << 13

_WORD_BITS = 64


class Segment(NamedTuple):
    """A segment's bit positions, split into the shard id and the lookup key within the shard."""

    shard_bits: range
    key_bits: range


def sign_code(vector: ColumnOrName, bits: int) -> Column:
    """Encode a vector as 64-bit words with a bit set for each positive element.

    Missing, null and NaN elements count as non-positive. A null vector returns null.
    """
    elements = as_column(vector)

    def encode_word(word_index: Column) -> Column:
        def set_bit_if_positive(code: Column, bit: Column) -> Column:
            element = F.get(elements, word_index * _WORD_BITS + bit)
            is_positive = (element > 0) & ~F.isnan(element)
            return F.when(is_positive, code.bitwiseOR(power_of_two(bit))).otherwise(
                code
            )

        last_bit = F.least(F.lit(_WORD_BITS), bits - word_index * _WORD_BITS) - 1
        return F.aggregate(
            F.sequence(F.lit(0), last_bit), F.lit(0).cast("long"), set_bit_if_positive
        )

    word_indices = F.sequence(F.lit(0), F.lit(ceil(bits / _WORD_BITS) - 1))
    return F.when(elements.isNotNull(), F.transform(word_indices, encode_word))


def nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    bits: int,
    k: int = 10,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return ``query_id, rank, neighbour_id, distance`` for the k rows nearest to each query.

    Both inputs need an integer ``id`` and a ``code`` of length ``bits``, stored as an array of
    64-bit words. If ``skip_own_id`` is true, the row with the same id as the query is excluded.
    """
    if min(bits, k) < 1:
        raise ValueError("Both bits and k must be positive")
    configure_workers(rows.sparkSession)
    search_k = k + skip_own_id
    # Ties are broken by the smaller id, so only the first search_k rows per code can be neighbours.
    duplicate_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    unique_rows = deduplicate_by_key(rows, "id", "code").withColumn(
        "copy", duplicate_rank
    )
    indexed = materialize(unique_rows.filter(F.col("copy") <= search_k).drop("copy"))
    unique_queries = materialize(deduplicate_by_key(queries, "id", "code").dropna())

    results = _search_nearest(
        unique_queries.select("code").distinct(), indexed.dropna(), bits, search_k
    )
    neighbours = F.filter(
        "found", lambda x: (x["id"] != F.col("id")) | F.lit(not skip_own_id)
    )
    ranked = lookup_join(unique_queries, results, "code", "inner").select(
        "id", F.posexplode(F.slice(neighbours, 1, k)).alias("place", "neighbour")
    )
    return ranked.select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("neighbour.id").alias("neighbour_id"),
        "neighbour.distance",
    )


def embedding_neighbours(
    spark: SparkSession, corpus: str, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Find nearest neighbours by sign bits for embeddings with ids divisible by ``query_every``."""
    embeddings = read_table(spark, corpus, "embeddings")
    bits = embeddings.select(F.greatest(F.max(F.size("embedding")), F.lit(1))).first()[
        0
    ]
    encoded = embeddings.select("vec_id", sign_code("embedding", bits)).toDF(
        "id", "code"
    )
    return nearest_codes(
        encoded.filter(F.col("id") % query_every == 0), encoded, bits, k
    )


def plan_segments(bits: int, n_rows: int) -> list[Segment]:
    """Plan segments of about ``log2(n_rows)`` bits, so that each lookup matches about one row."""
    n_segments = ceil(bits / max(1, ceil(log2(max(n_rows, 1)))))
    spans = [
        range(bits * i // n_segments, bits * (i + 1) // n_segments)
        for i in range(n_segments)
    ]
    return [Segment(span[:-SHARD_BITS], span[-SHARD_BITS:]) for span in spans]


def _search_nearest(codes: DataFrame, rows: DataFrame, bits: int, k: int) -> DataFrame:
    """Return ``code, found``, with the nearest rows as sorted ``distance, id`` structs."""
    n_rows = rows.count()
    k = min(k, n_rows)
    segments = plan_segments(bits, n_rows)
    entries = _explode_segments(rows, segments).select(
        F.struct("segment", F.col("home").alias("shard")).alias("group"),
        F.col("id").cast("long").alias("node"),
        F.lit(1).alias("weight"),
        "code",
    )
    empty_hits = F.array().cast("array<struct<distance: int, id: long>>")
    pending = codes.withColumn("found", empty_hits)
    completed, radius = [pending.limit(0)], 0
    while k and not pending.isEmpty():
        hits = _probe(pending, entries, segments, radius, k)
        previous_hits = pending.select("code", F.inline_outer("found"))
        top_hits = materialize(_top_k_hits(hits.unionByName(previous_hits), k))
        is_complete = F.coalesce(
            _kth_distance(k) < len(segments) * (radius + 1), F.lit(False)
        )
        completed.append(top_hits.filter(is_complete))
        pending = top_hits.filter(~is_complete)
        radius = radius + 1
    return union_by_name(completed)


def _kth_distance(k: int) -> Column:
    return F.get("found", k - 1)["distance"]


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the k nearest distinct hits for each query code.

    In the input, a row may match through several segments, and a query with no hits has a null hit.
    """
    distance_window = Window.partitionBy("code").orderBy(
        F.asc_nulls_last("distance"), "id"
    )
    top_hits = hits.withColumn("rank", F.dense_rank().over(distance_window)).filter(
        F.col("rank") <= k
    )
    hit = F.when(F.isnotnull("id"), F.struct("distance", "id"))
    return top_hits.groupBy("code").agg(F.sort_array(F.collect_set(hit)).alias("found"))


def _explode_segments(codes: DataFrame, segments: list[Segment]) -> DataFrame:
    """Explode each code into one row per ``segment``, with its shard id in ``home``."""

    def compute_shard_id(segment: Segment) -> Column:
        bits = [
            F.getbit(
                F.col("code")[position // _WORD_BITS], F.lit(position % _WORD_BITS)
            )
            * (1 << shift)
            for shift, position in enumerate(segment.shard_bits)
        ]
        return sum(bits, F.lit(0))

    shard_ids = F.posexplode(F.array(*map(compute_shard_id, segments)))
    return codes.select("*", shard_ids.alias("segment", "home"))


def _probe(
    queries: DataFrame, entries: DataFrame, segments: list[Segment], radius: int, k: int
) -> DataFrame:
    """Return ``code, distance, id`` for top rows with a segment exactly ``radius`` bits away."""
    n_shards = F.lit([1 << len(segment.shard_bits) for segment in segments])[
        F.col("segment")
    ]
    max_shard_bits = max(len(segment.shard_bits) for segment in segments)
    shard_masks = np.flatnonzero(
        np.bitwise_count(np.arange(1 << max_shard_bits)) <= radius
    ).astype(np.int32)
    shard = F.col("home").bitwiseXOR(F.col("detour")).alias("shard")
    probes = (
        _explode_segments(
            queries.select("code", _kth_distance(k).alias("bound")), segments
        )
        .withColumn("detour", F.explode(F.lit(shard_masks)))
        .filter(F.col("detour") < n_shards)
        .select(
            F.struct("segment", shard).alias("group"),
            F.xxhash64("code").alias("node"),
            F.lit(1).alias("weight"),
            (radius - F.bit_count("detour")).alias("errors"),
            F.coalesce("bound", F.size("code") * _WORD_BITS).alias("bound"),
            "code",
        )
    )
    sides = assign_tiles(probes, entries, QUERIES_PER_TILE, 2 << SHARD_BITS)
    grouped_probes, grouped_entries = (
        side.toDF(*side.columns).groupBy(*TILE_COLUMNS) for side in sides
    )
    return grouped_probes.cogroup(grouped_entries).applyInArrow(
        lambda left, right: _probe_tile(segments, k, left, right),
        "code array<long>, distance int, id long",
    )


def _probe_tile(
    segments: list[Segment], k: int, probes: pa.Table, entries: pa.Table
) -> pa.Table:
    key_bits = segments[probes["group"][0]["segment"].as_py()].key_bits
    query_codes = _code_word_matrix(probes)
    codes = _code_word_matrix(entries)
    ids = entries["node"].to_numpy()
    keys = _bit_field(codes, key_bits)
    key_order = np.argsort(keys)
    counts = np.bincount(keys, minlength=1 << len(key_bits))
    starts = offsets(counts)
    popcounts = np.bitwise_count(np.arange(len(counts)))
    key_radii = probes["errors"].to_numpy()
    bounds = probes["bound"].to_numpy()
    flip_masks = {
        radius: np.flatnonzero(popcounts == radius) for radius in np.unique(key_radii)
    }

    hits = []
    for query, key in enumerate(_bit_field(query_codes, key_bits)):
        probe_keys = key ^ flip_masks[key_radii[query]]
        candidates = key_order[concat_ranges(starts[probe_keys], counts[probe_keys])]
        distances = np.bitwise_count(codes[candidates] ^ query_codes[query]).sum(
            axis=1, dtype=np.int64
        )
        in_range = distances <= bounds[query]
        verified = np.stack(
            [
                np.full(in_range.sum(), query),
                ids[candidates[in_range]],
                distances[in_range],
            ]
        )
        hits.append(verified[:, np.lexsort(verified)[:k]])
    queries, neighbours, distances = np.concatenate(hits, axis=1)
    columns = [probes["code"].take(queries), distances.astype(np.int32), neighbours]
    return pa.table(columns, ["code", "distance", "id"])


def _code_word_matrix(table: pa.Table) -> np.ndarray:
    words = table["code"].combine_chunks().flatten().to_numpy()
    return words.view(np.uint64).reshape(len(table), -1)


def _bit_field(codes: np.ndarray, positions: range) -> np.ndarray:
    bits = np.unpackbits(codes.astype("<u8").view(np.uint8), axis=1, bitorder="little")
    return bits[:, positions] @ (1 << np.arange(len(positions)))
