"""Partition the probe-target pairs of each join key into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.tables import materialise_with_broadcast_hint
from marketloom.operators.joins import lookup_join, union_by_name

TILE_COLUMNS = ("group", "probe_block", "target_block")


def assign_tiles(
    probes: DataFrame, targets: DataFrame, probe_limit: int, target_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` so that each probe-target pair in a group shares exactly one tile.

    Both inputs need ``group``, ``weight`` and ``node`` columns. Rows are hash-partitioned on
    ``node`` into blocks of roughly the given weight limit, then replicated once per block on the
    other side. Groups missing from either input produce no tiles.
    """
    weights = union_by_name(
        [
            probes.select("group", F.col("weight").alias("probe_weight")),
            targets.select("group", F.col("weight").alias("target_weight")),
        ]
    )
    block_counts = weights.groupBy("group").agg(
        F.ceil(F.sum("probe_weight") / probe_limit).alias("probe_blocks"),
        F.ceil(F.sum("target_weight") / target_limit).alias("target_blocks"),
    )
    block_counts = materialise_with_broadcast_hint(block_counts.dropna())

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(df, block_counts, "group", "inner")
            .withColumn(f"{side}_block", block_id(f"{side}_blocks"))
            .withColumn(
                f"{other_side}_block", F.explode(all_block_ids(f"{other_side}_blocks"))
            )
            .drop("probe_blocks", "target_blocks", "weight")
        )

    return assign_blocks(probes, "probe", "target"), assign_blocks(
        targets, "target", "probe"
    )


def block_id(block_count_col: str) -> Column:
    """Return a row's block id, based on the hash of its ``node``."""
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def all_block_ids(block_count_col: str) -> Column:
    """Return an array of all block ids."""
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)
