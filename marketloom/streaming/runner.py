"""Utilities for reading datasets as streams and running the queries that maintain output tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.runtime import new_scratch_path, scratch_scope
from marketloom.sources import files
from marketloom.sources.batch_table import BatchTable
from marketloom.sources.parquet_files import is_parquet
from marketloom.sources.schemas import Dataset
from marketloom.sources.shop import Source, open_extract
from marketloom.streaming.event_log import EventLog

# There is no watermark, so state is never evicted. RocksDB keeps it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partitioning settings for a streaming query.

    If ``every`` is an interval such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available files and exits, and the next run resumes from the checkpoint.

    ``state_partitions`` is fixed by the first run, so choose it for the eventual state size.
    It defaults to the session's number of shuffle partitions.
    """

    files_per_batch: int = 1000
    every: str | None = None
    state_partitions: int | None = None

    def __post_init__(self):
        if not self.files_per_batch:
            raise ValueError("A batch needs a limit on its files")


AVAILABLE_NOW = Pace()


class StreamJob:
    """Runner for one streaming query, with its checkpoint and tables under a single directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str | None,
        pace: Pace = AVAILABLE_NOW,
    ):
        self.spark = spark
        self.folder = (
            files.join(output, name) if output else new_scratch_path(spark, name)
        )
        self.pace = pace

    def read(self, source: Source, dataset: Dataset) -> DataFrame:
        """Read a Parquet dataset as a streaming file source."""
        path = open_extract(self.spark, source).locate(dataset)
        if not is_parquet(path):
            raise ValueError(
                f"Only Parquet datasets can be read as streams of rows, not {path}"
            )
        return self._watch(path, "parquet", dataset.ddl)

    def read_urls(self, directory: str) -> DataFrame:
        """Stream the ``url`` of each new file in a directory without opening the files."""
        listing = self._watch(directory, "binaryFile", _BINARY_FILE_SCHEMA)
        return listing.select(F.col("_metadata.file_path").alias("url"))

    def table(
        self, name: str, keys: Sequence[str], schema: StructType | str
    ) -> BatchTable:
        """Return the named table under the job's directory."""
        return BatchTable(self.spark, files.join(self.folder, name), keys, schema)

    def event_log(self, name: str, events: DataFrame) -> EventLog:
        """Return a persistent event log with the schema of ``events``."""
        return EventLog(self.table(name, [], events.schema))

    def stage(self, batch_df: DataFrame) -> DataFrame:
        """Stage a micro-batch as Parquet for reuse, so its state is updated only once."""
        path = files.join(self.folder, "staged_batch")
        batch_df.write.parquet(path, mode="overwrite")
        # Read back with the job's session, which uses AQE, unlike the stream's session.
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def run(
        self,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id. It must be idempotent on replay."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        interval = self.pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(process_with_cleanup)
        )
        with _apply_state_defaults(self.spark, self.pace.state_partitions):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _watch(self, path: str, file_format: str, schema: str) -> DataFrame:
        # Files copied in with an old modification time must not be skipped.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        # The braces make the name a glob, which matches a single file as well as a directory.
        parent_dir, name = path.rsplit("/", 1)
        return reader.load(f"{parent_dir}/{{{name}}}", file_format, schema)


@contextmanager
def _apply_state_defaults(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings, so a starting query inherits them."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # AQE cannot coalesce state partitions, and the core count is fixed in local mode.
        defaults[_SHUFFLE_PARTITIONS_KEY] = spark.sparkContext.defaultParallelism
    original_conf = {
        key: spark.conf.get(key, None) for key in (*defaults, _SHUFFLE_PARTITIONS_KEY)
    }
    overrides = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    }
    if partitions:
        overrides[_SHUFFLE_PARTITIONS_KEY] = partitions
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
