"""Join helpers for sources with null, duplicate or skewed keys.

No broadcast hints are used. Spark chooses between a broadcast join and a shuffle join based on
the size of each side.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName

MATCH_COUNT_COLUMN = "matches"
SALTS_PER_CORE = 4


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null ``key`` with the maximum non-null value of each column.

    Later versions of a record mostly fill in missing fields, so this merges the versions
    without depending on their order.
    """
    max_exprs = [F.max(column).alias(column) for column in columns]
    return df.filter(F.isnotnull(key)).groupBy(key).agg(*max_exprs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup_df`` with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of a join come
    directly from a shuffle. A table just grouped by the key does not: Spark reuses its
    partitioning, and the hot key stays in one task. Null-safe equality partitions by a derived
    expression, which forces a separate shuffle of the lookup table. Null keys still never match,
    because they are filtered out of the lookup table first.
    """
    if how == "inner":
        df = df.filter(F.isnotnull(key))
    lookup_df = lookup_df.filter(F.isnotnull(key)).withColumnRenamed(key, "_lookup_key")
    return df.join(lookup_df, F.col(key).eqNullSafe(F.col("_lookup_key")), how).drop(
        "_lookup_key"
    )


def join_with_match_counts(
    df: DataFrame, lookup_df: DataFrame, key: str, *attributes: ColumnOrName
) -> DataFrame:
    """Inner join after pre-aggregating duplicates in ``lookup_df`` into counts to avoid fan-out.

    Each output row represents ``matches`` rows of the plain join. For a key duplicated on both
    sides, the cost is therefore the sum of its row counts rather than their product.
    """
    match_counts = lookup_df.groupBy(key, *attributes).agg(
        F.count("*").alias(MATCH_COUNT_COLUMN)
    )
    return lookup_join(df, match_counts, key, "inner")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join with a salt hashed from ``salt_by`` to distribute each key across all cores.

    AQE detects skew by size in bytes, so use this for keys that are small but expensive to process.
    ``lookup_df`` is replicated a few times per core, so it should contain only those keys.
    """
    num_salts = SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    # An explicit partition count stops AQE from coalescing the small partitions.
    return (
        salted.repartition(num_salts, key, "_salt")
        .join(replicated, [key, "_salt"])
        .drop("_salt")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
