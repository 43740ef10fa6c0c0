"""Helpers for running NumPy and Arrow code on size-bounded slices in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import marketloom
from marketloom.runtime import new_scratch_path
from marketloom.sources import files

MAX_SLICE_SIZE = 4 << 20

_ARCHIVE = "marketloom-code"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and default the Arrow batch size to about one slice.

    Worker memory is allocated outside the executor heap and is several times the batch size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, MAX_SLICE_SIZE)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if any(_ARCHIVE in name for name in sc.listFiles):
        return
    package_dir = Path(marketloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    filesystem, archive_path = files.resolve(
        spark, f"{new_scratch_path(spark, _ARCHIVE)}.zip"
    )
    stream = filesystem.create(archive_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(filesystem.makeQualified(archive_path).toUri().toString())


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of complete strings or lists."""
    configure_workers(spark)
    limit = MAX_SLICE_SIZE

    @F.arrow_udf(return_type)
    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[span]) for span in slice_by_weight(sizes(values), limit)]
        )

    return apply_in_slices


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to record batch slices of ``df``, sized by its ``text`` column."""
    configure_workers(df.sparkSession)
    limit = MAX_SLICE_SIZE

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[span])
                for span in slice_by_weight(sizes(batch["text"]), limit)
            )

    return df.mapInArrow(apply_in_slices, schema)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose total weight, excluding the last item, is below ``limit``."""
    slice_ids = offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the length of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate string or binary values into a single byte array."""
    list_array = pa.LargeListArray.from_arrays(
        [0, len(values)], values.cast(pa.large_binary())
    )
    joined = pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine the named arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
