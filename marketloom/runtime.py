"""Shared scratch space and concurrent job submission.

Intermediate results are written to ``spark.checkpoint.dir``, which is accessible from every
cluster node, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketloom.sources import files
from marketloom.sources.parquet_files import create_table

T = TypeVar("T")

SCRATCH_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10

_scope: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SCRATCH_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SCRATCH_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="marketloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return files.join(get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


class ScratchTable:
    """An intermediate result materialized in its own new scratch folder."""

    def __init__(self, frame: DataFrame):
        self._folder = new_scratch_path(frame.sparkSession, "step")
        self.rows = create_table(frame, self._folder)
        if (scope := _scope.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        """Delete this table's scratch folder."""
        filesystem, folder_path = files.resolve(self.rows.sparkSession, self._folder)
        filesystem.delete(folder_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Consume their results inside it."""
    scratch_tables: list[ScratchTable] = []
    token = _scope.set(scratch_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in scratch_tables:
            table.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once.

    Downstream steps can then prune columns and plan joins using its actual size.
    """
    return ScratchTable(frame).rows


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, preserving row order and arbitrary column names and types."""
    get_scratch_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


class Generations:
    """Checkpoints the state of an iterative job, retaining only the latest iteration."""

    def __init__(self):
        self._newest: ScratchTable | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Materialize the new state, then delete the previous checkpoint."""
        previous, self._newest = self._newest, ScratchTable(state)
        if previous:
            previous.discard()
        return self._newest.rows


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(job)) for job in jobs
        ]
        return [future.result() for future in futures]
