"""Enforce key uniqueness and referential integrity, which validation only warns about.

No values are modified. Each row is written exactly once, with the first outcome that applies:

* ``null_key``: one of its key columns is null.
* ``copy``: an exact duplicate (all but one of a set of identical rows).
* ``superseded``: another row with the same key has fewer nulls, with ties won by greater values.
* ``orphan``: it references a row that is not kept, so rejecting an order cascades to its items.
* ``kept``: none of the above.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.operators.joins import lookup_join, deduplicate_by_key, union_by_name
from marketloom.operators.profiling import compute_control_totals
from marketloom.quality.integrity import FOREIGN_KEYS
from marketloom.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from marketloom.sources import files
from marketloom.sources.parquet_files import is_parquet, replace_table
from marketloom.sources.schemas import Dataset
from marketloom.sources.shop import Source, open_extract

OUTCOME_COLUMN = "repair_outcome"
OUTCOME_KEPT = "kept"
QUARANTINE_FOLDER = "quarantine"
COPIES_PER_TASK = 1 << 20
MARK_WORDS = 1 << 20


def classify_rows(
    table: DataFrame, key: Sequence[str], parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return every row with its repair outcome in ``OUTCOME_COLUMN``.

    ``parent_tables`` maps each foreign key column to the kept rows of the table it references.

    Violations are first detected using only the primary and foreign keys. Only suspect rows are
    compared in full; the rest are kept without being shuffled or materialized. ``table`` is
    scanned several times.
    """
    rows = table.select(F.struct("*").alias("row")).withColumn(
        "suspect", ~_has_key(key)
    )
    key_hash = F.xxhash64(*[F.col("row")[name] for name in key])
    hash_counts = rows.filter("NOT suspect").groupBy(key_hash.alias("hash")).count()
    rows = _flag_suspect_rows(rows, key_hash, hash_counts.filter("count > 1"))

    orphan_keys = {
        column: _find_orphan_keys(table, column, parent_df)
        for column, parent_df in parent_tables.items()
    }
    for column, keys_df in orphan_keys.items():
        orphan_hashes = keys_df.select(F.xxhash64("reference").alias("hash"))
        rows = _flag_suspect_rows(rows, F.xxhash64(F.col("row")[column]), orphan_hashes)

    valid_df = rows.filter("NOT suspect").withColumn(
        OUTCOME_COLUMN, F.lit(OUTCOME_KEPT)
    )
    classified_df = _classify_suspect_rows(rows.filter("suspect"), key, orphan_keys)
    return union_by_name([valid_df, classified_df]).select("row.*", OUTCOME_COLUMN)


def _has_key(key: Sequence[str]) -> Column:
    return F.least(F.lit(True), *[F.col("row")[name].isNotNull() for name in key])


def _find_orphan_keys(table: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return distinct non-null ``column`` values missing from ``parent_df``, as ``reference``."""
    all_keys = union_by_name(
        df.select(F.col(column).alias("reference"), F.lit(is_parent).alias("found"))
        for df, is_parent in ((table, False), (parent_df, True))
    )
    missing_keys = deduplicate_by_key(all_keys, "reference", "found").filter(
        "NOT found"
    )
    # Cast back to the original type: the union may widen it, which would change the hash.
    reference = F.col("reference").cast(table.select(column).schema[0].dataType)
    return materialize(missing_keys.select(reference))


def _flag_suspect_rows(
    rows: DataFrame, row_hash: Column, suspect_hashes: DataFrame
) -> DataFrame:
    """Also set ``suspect`` on every row whose ``row_hash`` matches a ``hash`` in ``suspect_hashes``.

    This is a single-hash Bloom filter: each hash sets one bit among ``MARK_WORDS`` 64-bit words, so
    the broadcast size is bounded however many hashes there are. A valid row that shares a bit is a
    false positive, which only costs time.
    """

    def get_bit_position(hash_col: Column) -> list[Column]:
        bit = F.shiftrightunsigned(hash_col, 58).cast("int")
        return [F.pmod(hash_col, MARK_WORDS).alias("word"), bit.alias("bit")]

    bits = F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")
    bitmap_df = materialize(
        suspect_hashes.select(*get_bit_position(F.col("hash")))
        .groupBy("word")
        .agg(bits)
    )
    joined_df = rows.select("*", *get_bit_position(row_hash)).join(
        F.broadcast(bitmap_df), "word", "left"
    )
    is_bit_set = F.bit_get("bits", "bit").eqNullSafe(1)
    return joined_df.select("row", (F.col("suspect") | is_bit_set).alias("suspect"))


def _classify_suspect_rows(
    rows: DataFrame, key: Sequence[str], orphan_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``row`` with ``OUTCOME_COLUMN``. ``rows`` must hold all of a key's rows or none.

    Exact duplicates are reduced to a count before any shuffle, and the best version of each key is
    chosen by aggregation, so neither a heavily duplicated row nor a hot key causes task skew.
    """
    row, has_key = F.col("row"), _has_key(key)
    versions = materialize(rows.groupBy("row").count())
    keyed_df = versions.filter(has_key).withColumn(
        "key", F.struct(*[row[name] for name in key])
    )
    non_null_count = sum(
        flag(row[name].isNotNull()) for name in rows.schema["row"].dataType.names
    )
    best_df = keyed_df.groupBy("key").agg(
        F.max(F.struct(non_null_count, row))["row"].alias("best"),
        F.count("*").alias("versions"),
    )

    best_df = best_df.withColumn(OUTCOME_COLUMN, F.lit(OUTCOME_KEPT))
    for column, keys_df in orphan_keys.items():
        orphans_df = keys_df.withColumn("fault", F.lit("orphan"))
        joined_df = lookup_join(
            best_df.withColumn("reference", F.col("best")[column]),
            orphans_df,
            "reference",
        )
        best_df = joined_df.withColumn(
            OUTCOME_COLUMN, F.coalesce("fault", OUTCOME_COLUMN)
        ).drop("reference", "fault")
    best_df = materialize(best_df)

    conflicts_df = lookup_join(
        keyed_df, best_df.filter("versions > 1").select("key", "best"), "key", "inner"
    )
    rejected_count = F.col("count") - flag(has_key)
    rejected_df = versions.withColumn(
        OUTCOME_COLUMN, F.when(has_key, "copy").otherwise("null_key")
    )
    return union_by_name(
        [
            best_df.withColumnRenamed("best", "row"),
            conflicts_df.filter(row != F.col("best")).withColumn(
                OUTCOME_COLUMN, F.lit("superseded")
            ),
            _replicate_rows(
                rejected_df.withColumn("count", rejected_count).filter("count > 0")
            ),
        ]
    ).select("row", OUTCOME_COLUMN)


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, spreading very large counts across multiple tasks."""
    chunk_starts = F.sequence(F.lit(1).cast("bigint"), "count", F.lit(COPIES_PER_TASK))
    chunk_end = F.least(F.col("start") + COPIES_PER_TASK - 1, "count")
    # An explicit partition count stops adaptive query execution from coalescing small partitions.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    chunks = rows.withColumn("start", F.explode(chunk_starts)).repartition(
        num_partitions, "row", "start"
    )
    return chunks.withColumn("number", F.explode(F.sequence("start", chunk_end)))


def repair_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the related datasets with unique keys and valid foreign keys; quarantine other rows.

    Both outputs overwrite those of any previous run. Returns their control totals per outcome.
    """
    extract = open_extract(spark, source)
    folder = output or new_scratch_path(spark, "repaired")
    destinations = folder, files.join(folder, QUARANTINE_FOLDER)
    if files.qualify_path(spark, extract.folder) in {
        files.qualify_path(spark, dest) for dest in destinations
    }:
        raise ValueError(f"Repairing into {folder} would overwrite the input")

    sorter = TopologicalSorter()
    for child, _, parent in FOREIGN_KEYS:
        sorter.add(child, parent)
    inputs = {
        dataset: extract.discover(dataset)
        for child, _, parent in FOREIGN_KEYS
        for dataset in (child, parent)
    }
    valid_tables: dict[Dataset, DataFrame] = {}
    stored_tables: dict[str, DataFrame] = {}

    def repair_dataset(dataset: Dataset) -> None:
        parent_tables = {
            column: valid_tables[parent]
            for child, column, parent in FOREIGN_KEYS
            if child == dataset
        }
        valid_path, quarantine_path = (
            files.join(dest, f"{dataset.name}.parquet") for dest in destinations
        )
        with scratch_scope():
            table = inputs[dataset]
            if not is_parquet(extract.locate(dataset)):
                # Classification scans the table several times, so materialize it to parse CSV once.
                table = materialize(table)
            classified_df = classify_rows(table, dataset.key, parent_tables)
            valid_tables[dataset] = replace_table(
                classified_df.filter(F.col(OUTCOME_COLUMN) == OUTCOME_KEPT).drop(
                    OUTCOME_COLUMN
                ),
                valid_path,
            )
            quarantined_df = replace_table(
                classified_df.filter(F.col(OUTCOME_COLUMN) != OUTCOME_KEPT),
                quarantine_path,
            )
        stored_tables[dataset.name] = (
            valid_tables[dataset]
            .withColumn(OUTCOME_COLUMN, F.lit(OUTCOME_KEPT))
            .union(quarantined_df)
        )

    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(spark, [partial(repair_dataset, dataset) for dataset in ready])
        sorter.done(*ready)
    return compute_control_totals(stored_tables, by=[OUTCOME_COLUMN]).withColumnRenamed(
        OUTCOME_COLUMN, "outcome"
    )
