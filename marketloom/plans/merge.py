"""Incrementally merge the change feed into the warehouse without a full reload."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.enrich import with_delivery_features
from marketloom.operators.joins import union_by_name
from marketloom.plans.refresh import load_table
from marketloom.runtime import run_concurrently, materialize, new_scratch_path
from marketloom.sources import files, schemas
from marketloom.sources.batch_table import BatchTable
from marketloom.sources.change_feed import (
    PRECEDENCE_COLUMNS,
    UPSERT,
    get_invalid_updates,
    is_upsert,
    is_valid,
)
from marketloom.sources.extract import Extract
from marketloom.sources.parquet_files import replace_table, overwrite_partitions
from marketloom.sources.schemas import Table
from marketloom.sources.shop import Source, open_extract
from marketloom.sources.warehouse import (
    PARTITION_COLUMN,
    UNKNOWN_MONTH,
    Warehouse,
    order_bucket,
    partition_bucket,
    partition_month,
    order_partition_key,
)

_RANK_TYPE = "struct<changed_at: timestamp_ntz, update_id: bigint, file_name: string, line_no: bigint>"
_COUNT_COLUMNS = ("total_orders", "delivered_orders")


class OrderMerger:
    """Incrementally updates ``orders_fact`` and the monthly order report from batches of changes.

    Only the partitions affected by a batch are rewritten and recounted. Their new contents are
    fully staged before the table is modified, so the next run can resume an interrupted merge.
    A ledger records the latest change per order, including deletes, so that a late or duplicate
    change never overwrites a newer one. A full refresh starts a new ``state_folder``.

    Only one merger may write to a warehouse at a time.
    """

    def __init__(self, warehouse: Warehouse):
        if (load_id := warehouse.load_id()) is None:
            raise RuntimeError(
                f"The last refresh of {warehouse.folder} has not finished"
            )
        self.spark = spark = warehouse.spark
        self.warehouse = warehouse
        self.state_folder = state_folder = files.join(
            warehouse.folder, "merges", load_id
        )
        self.quarantine = BatchTable(
            spark, files.join(warehouse.folder, "quarantined_updates"), ["update_id"]
        )
        self.ledger = BatchTable(
            spark,
            files.join(state_folder, "ledger"),
            ["subject"],
            f"subject string, rank {_RANK_TYPE}",
        )
        self._counts = BatchTable(
            spark,
            files.join(state_folder, "orders_over_time"),
            [PARTITION_COLUMN],
            f"{PARTITION_COLUMN} string, total_orders bigint, delivered_orders bigint",
        )
        self._staged_winners = files.join(state_folder, "staged_winners")
        self._staged_rows = files.join(state_folder, "staged_rows")
        self._staged_pieces = files.join(state_folder, "_STAGED_PIECES")

    def monthly_report(self) -> DataFrame:
        """Return the stored ``orders_over_time``, computed on first call and maintained by merges.

        A month's partitions have disjoint order IDs, so their distinct counts can be summed.
        """
        self.resume()
        if self._counts.next_batch() == 0:
            self._counts.replace(
                0, _count_by_partition(self.warehouse.partitioned_orders())
            )
        month = F.nullif(partition_month(), F.lit(UNKNOWN_MONTH)).alias("month")
        return (
            self._counts.read()
            .groupBy(month)
            .agg(*[F.sum(column).alias(column) for column in _COUNT_COLUMNS])
        )

    def apply(self, updates: DataFrame, file_orders: DataFrame | None = None) -> None:
        """Merge a batch of updates, and quarantine invalid ones with their rejection reason.

        ``file_orders`` contains orders with their source ``file_name`` and ``line_no``.
        """
        self.resume()
        quarantine_invalid = partial(
            self.quarantine.append, get_invalid_updates(updates)
        )
        stage_changes = partial(self._stage, _get_latest_changes(updates, file_orders))
        run_concurrently(self.spark, [quarantine_invalid, stage_changes])
        self.resume()

    def resume(self) -> None:
        """Commit the staged merge, if there is one. This operation is idempotent."""
        partitions = json.loads(
            files.read_marker(self.spark, self._staged_pieces) or "null"
        )
        if partitions is None:
            return
        staged_rows = self.spark.read.parquet(self._staged_rows)
        empty_partitions = sorted(
            set(partitions).difference(
                _collect_distinct_values(staged_rows.select(PARTITION_COLUMN))
            )
        )
        with self.warehouse.merging():
            run_concurrently(
                self.spark,
                [
                    partial(self._replace_pieces, staged_rows, empty_partitions),
                    partial(self._recount_pieces, staged_rows, empty_partitions),
                    self._extend_ledger,
                ],
            )
        files.write_marker(self.spark, self._staged_pieces, "null")

    def _stage(self, changes: DataFrame) -> None:
        if self.ledger.next_batch():
            changes = materialize(changes)
            applied_ranks = self.ledger.read(among=changes.select("subject")).toDF(
                "subject", "applied"
            )
            is_newer = F.isnull("applied") | (F.col("rank") > F.col("applied"))
            changes = (
                changes.join(applied_ranks, "subject", "left")
                .filter(is_newer)
                .drop("applied")
            )
        latest_changes = replace_table(changes, self._staged_winners)
        num_buckets = self.warehouse.id_buckets()
        upserts = with_delivery_features(
            latest_changes.filter(is_upsert()).select(*schemas.ORDERS.types)
        ).withColumn(PARTITION_COLUMN, order_partition_key(num_buckets))

        target = self.warehouse.partitioned_orders()
        has_id = F.isnotnull("order_id")
        changed_ids = latest_changes.filter(has_id).select("order_id")
        affected_buckets = _collect_distinct_values(
            changed_ids.select(order_bucket(num_buckets))
        )
        candidate_rows = target.filter(
            has_id & partition_bucket().isin(affected_buckets)
        )
        matched_rows = candidate_rows.join(changed_ids, "order_id", "left_semi")
        partitions = _collect_distinct_values(
            union_by_name([matched_rows, upserts]).select(PARTITION_COLUMN)
        )

        partition_rows = target.filter(F.col(PARTITION_COLUMN).isin(partitions))
        unchanged_rows = partition_rows.filter(has_id).join(
            changed_ids, "order_id", "left_anti"
        )
        merged_rows = union_by_name(
            [partition_rows.filter(~has_id), unchanged_rows, upserts]
        )
        replace_table(merged_rows.to(target.schema), self._staged_rows)
        files.write_marker(self.spark, self._staged_pieces, json.dumps(partitions))

    def _replace_pieces(
        self, staged_rows: DataFrame, empty_partitions: list[str]
    ) -> None:
        overwrite_partitions(
            staged_rows,
            self.warehouse.path(schemas.ORDERS_FACT),
            PARTITION_COLUMN,
            keep_others=True,
        )
        for partition in empty_partitions:
            self.warehouse.empty_piece(partition, staged_rows)

    def _recount_pieces(
        self, staged_rows: DataFrame, empty_partitions: list[str]
    ) -> None:
        if self._counts.next_batch():
            partition_names = F.lit(empty_partitions).cast("array<string>")
            deleted_keys = self.spark.range(1, numPartitions=1).select(
                F.explode(partition_names).alias(PARTITION_COLUMN)
            )
            self._counts.append(_count_by_partition(staged_rows), deleted_keys)

    def _extend_ledger(self) -> None:
        self.ledger.append(
            self.spark.read.parquet(self._staged_winners).select("subject", "rank")
        )


def _get_latest_changes(updates: DataFrame, file_orders: DataFrame | None) -> DataFrame:
    """Return the highest-ranked change per ``subject`` (an order, or a file line with no order ID).

    File lines have no change timestamp, so updates always take precedence. Lines are ranked by
    file name, then line number.
    """
    null_file_columns = {
        "file_name": F.lit(None).cast("string"),
        "line_no": F.lit(None).cast("bigint"),
    }
    changes = updates.filter(is_valid()).withColumns(null_file_columns)
    if file_orders is not None:
        changes = union_by_name(
            [changes, file_orders.withColumn("action", F.lit(UPSERT))]
        )
    line_key = F.concat_ws(" ", F.lit("line"), "line_no", "file_name")
    merge_key = F.coalesce(F.concat(F.lit("order "), "order_id"), line_key).alias(
        "subject"
    )
    rank = F.struct(*PRECEDENCE_COLUMNS, *null_file_columns).alias("rank")
    latest_change = F.max(F.struct(rank, "action", *schemas.ORDERS.types)).alias("best")
    return changes.groupBy(merge_key).agg(latest_change).select("subject", "best.*")


def _count_by_partition(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy(PARTITION_COLUMN).agg(
        F.count_distinct("order_id"), F.sum("delivered_flag")
    )
    return counts.toDF(PARTITION_COLUMN, *_COUNT_COLUMNS)


def _collect_distinct_values(df: DataFrame) -> list:
    """Collect the sorted distinct values of a single-column DataFrame to the driver.

    Use only for partitions and buckets, whose cardinality is bounded by the table's partition count.
    """
    return sorted(value for (value,) in df.distinct().collect())


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly report. A month missing from either version counts as 0."""
    combined = union_by_name(
        report.toDF("month", f"orders_{suffix}", f"delivered_{suffix}")
        for suffix, report in (("before", before), ("after", after))
    )
    count_columns = (
        "orders_before",
        "orders_after",
        "delivered_before",
        "delivered_after",
    )
    orders_before, orders_after, delivered_before, delivered_after = map(
        F.col, count_columns
    )
    has_changed = (orders_before != orders_after) | (
        delivered_before != delivered_after
    )
    return (
        combined.groupBy("month")
        .agg(
            *[
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in count_columns
            ]
        )
        .withColumn("changed", has_changed)
    )


def open_merger(
    extract: Extract,
    folder: str | None,
    tables: Sequence[Table] = (schemas.ORDERS_FACT,),
) -> OrderMerger:
    """Return a merger for the warehouse at ``folder``.

    A new warehouse is initialized by loading ``tables`` from the extract.
    """
    spark = extract.spark
    warehouse = Warehouse(spark, folder or new_scratch_path(spark, "warehouse"))
    existing_names = set(files.list_names(spark, warehouse.folder))
    other_tables = {
        table.name for table in schemas.WAREHOUSE_TABLES if table not in tables
    }
    has_orders = (
        schemas.ORDERS_FACT.name in existing_names and warehouse.load_id() is not None
    )
    if not has_orders and existing_names.isdisjoint(other_tables):
        extract.tables(tables)
        with warehouse.loading():
            run_concurrently(
                spark,
                [partial(load_table, extract, warehouse, table) for table in tables],
            )
    return OrderMerger(warehouse)


def merge_order_updates(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Apply the change feed at ``source`` to the stored orders, and return the updated table."""
    extract = open_extract(spark, source)
    merger = open_merger(extract, warehouse)
    merger.apply(extract.read(schemas.ORDER_UPDATES))
    return merger.warehouse.table(schemas.ORDERS_FACT)


def incremental_orders_over_time(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Update the stored monthly report from the change feed, and return a before/after comparison."""
    extract = open_extract(spark, source)
    merger = open_merger(extract, warehouse)
    before = merger.monthly_report()
    merger.apply(extract.read(schemas.ORDER_UPDATES))
    return compare_reports(before, merger.monthly_report())
