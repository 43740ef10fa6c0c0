"""The persisted star schema, with marker files that prevent reads of partially written tables."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import format_month, within_dates
from marketloom.sources import files, schemas
from marketloom.sources.parquet_files import overwrite_partitions
from marketloom.sources.schemas import QUERYABLE_NAMES, Table
from marketloom.sources.star_schema import Shop

PARTITION_COLUMN = "layout_piece"
UNKNOWN_MONTH = "unknown"
# Each month of orders_fact gets one additional hash bucket per this many bytes of raw orders.
BYTES_PER_ID_BUCKET = 4 << 30


class Warehouse(Shop):
    """A directory with one Parquet subdirectory per table.

    ``orders_fact`` is partitioned by purchase month and a hash of the order id, so that date filters
    can prune partitions and merges rewrite only the affected ones. ``PARTITION_COLUMN`` belongs to
    the storage layout and is not part of the table's schema.
    """

    _BUCKETS_MARKER = "_ID_BUCKETS"
    _LOAD_MARKER = "_LOAD_ID"
    _MERGE_MARKER = "_MERGE"
    _SCHEMA_MARKER = "_SCHEMA"
    _UNFINISHED = "unfinished"

    def path(self, table: Table) -> str:
        """Return the path of the table's directory."""
        return files.join(self.folder, table.name)

    def exists(self) -> bool:
        """Return whether the directory contains a load marker or any warehouse table."""
        return files.contains_any(
            self.spark, self.folder, [self._LOAD_MARKER, *QUERYABLE_NAMES]
        )

    def load_id(self) -> str | None:
        """Return the unique id of the latest load, or None if it is still running or has failed."""
        marker_path = files.join(self.folder, self._LOAD_MARKER)
        if not files.exists(self.spark, marker_path):
            return "initial"
        stored_id = files.read_marker(self.spark, marker_path)
        return None if stored_id == self._UNFINISHED else stored_id

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Reject reads until the ``with`` block succeeds, so readers never mix old and new data."""
        marker_path = files.join(self.folder, self._LOAD_MARKER)
        files.write_marker(self.spark, marker_path, self._UNFINISHED)
        self._opened.clear()
        yield
        files.write_marker(self.spark, marker_path, uuid.uuid4().hex)

    @contextmanager
    def merging(self) -> Iterator[None]:
        """Reject reads of ``orders_fact`` until the ``with`` block or a new load succeeds."""
        marker_path = files.join(self.folder, self._MERGE_MARKER)
        files.write_marker(self.spark, marker_path, self.load_id())
        self._opened.clear()
        yield
        files.write_marker(self.spark, marker_path, "")
        for view in (schemas.ORDERS_FACT.name, schemas.ORDERS_VIEW):
            if self.spark.catalog.tableExists(view):
                self.spark.catalog.refreshTable(view)

    def replace(self, table: Table, df: DataFrame, raw_bytes: int = 0) -> DataFrame:
        """Overwrite a table and read it back. ``raw_bytes`` determines the orders' bucket count."""
        if table == schemas.ORDERS_FACT:
            self._replace_orders(df, buckets=1 + raw_bytes // BYTES_PER_ID_BUCKET)
        else:
            df.write.parquet(self.path(table), mode="overwrite")
        files.write_marker(self.spark, self._schema_path(table), df.schema.json())
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(table))
        self._opened[table] = _drop_partition_column(table, stored_df)
        return self._opened[table]

    def id_buckets(self) -> int:
        """Return the number of hash buckets per month in ``orders_fact``."""
        marker_path = files.join(self.path(schemas.ORDERS_FACT), self._BUCKETS_MARKER)
        if (buckets := files.read_marker(self.spark, marker_path)) is None:
            raise RuntimeError(
                f"The orders of {self.folder} need a refresh before a merge"
            )
        return int(buckets)

    def empty_piece(self, partition: str, template_df: DataFrame) -> None:
        """Overwrite a partition of ``orders_fact`` with no rows and the schema of ``template_df``."""
        path = files.join(
            self.path(schemas.ORDERS_FACT), f"{PARTITION_COLUMN}={partition}"
        )
        template_df.drop(PARTITION_COLUMN).filter(F.lit(False)).write.parquet(
            path, mode="overwrite"
        )

    def partitioned_orders(self) -> DataFrame:
        """Return ``orders_fact`` including its partition column."""
        return self._read(schemas.ORDERS_FACT, discover=True)

    def orders_between(self, start: date | None, end: date | None) -> DataFrame:
        if start is None or end is None:
            return self.orders
        orders = self._read(schemas.ORDERS_FACT).filter(
            within_dates(PURCHASED_AT, start, end)
        )
        if PARTITION_COLUMN not in orders.columns:
            return orders
        partition_filter = partition_month().between(
            start.isoformat()[:7], end.isoformat()[:7]
        )
        return orders.filter(partition_filter).drop(PARTITION_COLUMN)

    def _replace_orders(self, df: DataFrame, buckets: int) -> None:
        if PARTITION_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"The column name {PARTITION_COLUMN} is reserved for the layout of the orders"
            )
        path = self.path(schemas.ORDERS_FACT)
        overwrite_partitions(
            df.withColumn(PARTITION_COLUMN, order_partition_key(buckets)),
            path,
            PARTITION_COLUMN,
        )
        if not any(
            name.startswith(PARTITION_COLUMN)
            for name in files.list_names(self.spark, path)
        ):
            self.empty_piece(f"{UNKNOWN_MONTH}_0", df)
        files.write_marker(
            self.spark, files.join(path, self._BUCKETS_MARKER), str(buckets)
        )

    def _open(self, table: Table, discover: bool = False) -> DataFrame:
        return _drop_partition_column(table, self._read(table, discover))

    def _read(self, table: Table, discover: bool = False) -> DataFrame:
        if (load_id := self.load_id()) is None:
            raise RuntimeError(f"The last refresh of {self.folder} has not finished")
        merge_load_id = files.read_marker(
            self.spark, files.join(self.folder, self._MERGE_MARKER)
        )
        if table == schemas.ORDERS_FACT and merge_load_id == load_id:
            raise RuntimeError(f"The last merge into {self.folder} has not finished")
        reader = self.spark.read
        if not discover and (
            schema_json := files.read_marker(self.spark, self._schema_path(table))
        ):
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.parquet(self.path(table))

    def _schema_path(self, table: Table) -> str:
        return files.join(self.path(table), self._SCHEMA_MARKER)


def order_bucket(buckets: int) -> Column:
    """Return the hash bucket of an order id."""
    return F.pmod(F.xxhash64("order_id"), buckets)


def order_partition_key(buckets: int) -> Column:
    """Return an order's partition key: its purchase month and hash bucket, e.g. ``2024-02_7``."""
    month = F.coalesce(format_month(PURCHASED_AT), F.lit(UNKNOWN_MONTH))
    return F.concat_ws("_", month, order_bucket(buckets))


def partition_month() -> Column:
    """Extract the month from the partition key."""
    return F.substring_index(PARTITION_COLUMN, "_", 1)


def partition_bucket() -> Column:
    """Extract the hash bucket from the partition key."""
    return F.substring_index(PARTITION_COLUMN, "_", -1).cast("bigint")


def _drop_partition_column(table: Table, df: DataFrame) -> DataFrame:
    return df.drop(PARTITION_COLUMN) if table == schemas.ORDERS_FACT else df
