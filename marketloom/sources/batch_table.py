"""A merge-on-read Parquet table, updated incrementally by writing only the changed rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.sources import files

FOLD_FACTOR = 8
# Retain each snapshot for this many subsequent batches so that in-flight reads can finish.
KEPT_BATCHES = 64

_FOLDER_PREFIX = "batch-"
_FIRST_BATCH_MARKER = "_FIRST_BATCH"
_KEYS = "_KEYS"
_BATCH_COLUMN = "_batch"
_DELETED_COLUMN = "_deleted"


class BatchTable:
    """A table stored as numbered batches of changes. Reads return the latest row for each key.

    Without ``keys``, the table is append-only. A batch becomes visible once its commit marker is
    written, and rewriting a batch overwrites it, so an interruption never loses or duplicates
    data. Every 8th batch compacts the previous 7, every 64th the previous 63, and so on, which
    limits the number of folders to scan. A long-lived writer deletes the superseded folders it
    created; folders from earlier runs are left to the storage retention policy.

    Providing ``schema`` allows the table to be read before its first batch is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_batches: set[int] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BatchTable":
        """Open an existing table using its stored key columns."""
        folders = cls(spark, path).live_folders()
        if not folders:
            raise FileNotFoundError(f"Nothing has been stored at {path}")
        return cls(
            spark,
            path,
            json.loads(files.read_marker(spark, files.join(folders[0], _KEYS))),
        )

    def next_batch(self) -> int:
        """Return the batch ID following the latest committed batch."""
        return next(iter(self._live_batches()), -1) + 1

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``among`` holds a subset of the key columns. Rows are filtered to its values before
        deduplication.
        """
        batches = self._live_batches(before)
        if not batches:
            if self._schema is None:
                raise FileNotFoundError(f"Nothing has been stored at {self.path}")
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self.spark.range(0).select(*null_cols)
        rows = self._scan(batches)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi").select(*rows.columns)
        if len(batches) > 1:
            rows = self._newest(rows)
        return rows.filter(~F.col(_DELETED_COLUMN)).drop(_BATCH_COLUMN, _DELETED_COLUMN)

    def added(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        batch_rows = self._scan([batch_id]).filter(
            (F.col(_BATCH_COLUMN) == batch_id) & ~F.col(_DELETED_COLUMN)
        )
        return batch_rows.drop(_BATCH_COLUMN, _DELETED_COLUMN)

    def write(
        self, batch_id: int, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted``. A key must not appear in both."""
        changes = rows.withColumn(_DELETED_COLUMN, F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias(_DELETED_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))

        compaction_start = batch_id + 1 - _compaction_span(batch_id + 1)
        live_batches = (
            self._live_batches(batch_id) if compaction_start < batch_id else {}
        )
        batches_to_compact = {
            live_id: start
            for live_id, start in live_batches.items()
            if live_id >= compaction_start
        }
        if batches_to_compact:
            changes = self._newest(changes.unionByName(self._scan(batches_to_compact)))
        self._commit(
            batch_id, min([compaction_start, *batches_to_compact.values()]), changes
        )

    def append(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Write the next batch."""
        self.write(self.next_batch(), rows, deleted)

    def exchange(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Write the diff from ``old_rows`` to ``new_rows``. All table columns must be keys."""
        self.write(
            batch_id, new_rows.subtract(old_rows), deleted=old_rows.subtract(new_rows)
        )

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        metadata_cols = {
            _DELETED_COLUMN: F.lit(False),
            _BATCH_COLUMN: F.lit(batch_id).cast("bigint"),
        }
        self._commit(batch_id, 0, rows.withColumns(metadata_cols))

    def live_folders(self) -> list[str]:
        """Return the folders in the current snapshot, newest first."""
        return [self._folder(batch_id) for batch_id in self._live_batches()]

    def _commit(self, batch_id: int, first: int, changes: DataFrame) -> None:
        if first == 0:
            changes = changes.filter(~F.col(_DELETED_COLUMN))
        folder = self._folder(batch_id)
        changes.write.parquet(folder, mode="overwrite")
        files.write_marker(self.spark, files.join(folder, _KEYS), json.dumps(self.keys))
        files.write_marker(
            self.spark, files.join(folder, _FIRST_BATCH_MARKER), str(first)
        )
        self._own_batches.add(batch_id)
        self._retire(before=batch_id + 1 - KEPT_BATCHES)

    def _retire(self, before: int) -> None:
        """Delete folders created by this writer that were superseded before the given batch."""
        if old_batch_ids := {
            batch_id for batch_id in self._own_batches if batch_id < before
        }:
            for batch_id in old_batch_ids - self._live_batches(before).keys():
                filesystem, folder_path = files.resolve(
                    self.spark, self._folder(batch_id)
                )
                filesystem.delete(folder_path, True)
                self._own_batches.remove(batch_id)

    def _live_batches(self, before: int | None = None) -> dict[int, int]:
        """Map each committed, non-superseded batch to the first batch it covers, newest first."""
        names = files.list_names(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix(_FOLDER_PREFIX))
            for name in names
            if _FOLDER_PREFIX in name
        ]
        live_batches = {}
        for batch_id in sorted(batch_ids, reverse=True):
            if before is None or batch_id < before:
                first_batch_id = files.read_marker(
                    self.spark, files.join(self._folder(batch_id), _FIRST_BATCH_MARKER)
                )
                if first_batch_id is not None:
                    live_batches[batch_id] = before = int(first_batch_id)
        return live_batches

    def _scan(self, batch_ids: Iterable[int]) -> DataFrame:
        reader = self.spark.read
        if self._schema is not None:
            storage_schema = (
                StructType(list(self._schema))
                .add(_DELETED_COLUMN, "boolean")
                .add(_BATCH_COLUMN, "long")
            )
            reader = reader.schema(storage_schema)
        return reader.parquet(*map(self._folder, batch_ids))

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        values = F.struct(
            *[column for column in rows.columns if column not in self.keys]
        )
        latest_rows = rows.groupBy(*self.keys).agg(
            F.max_by(values, _BATCH_COLUMN).alias("_newest")
        )
        return latest_rows.select(*self.keys, "_newest.*").select(*rows.columns)

    def _folder(self, batch_id: int) -> str:
        return files.join(self.path, f"{_FOLDER_PREFIX}{batch_id:08d}")


def _compaction_span(count: int) -> int:
    """Return the largest power of ``FOLD_FACTOR`` that divides ``count``."""
    span = 1
    while count % (span * FOLD_FACTOR) == 0:
        span *= FOLD_FACTOR
    return span
