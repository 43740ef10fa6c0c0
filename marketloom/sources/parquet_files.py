"""Helpers to read Parquet tables, and to write them and read the result back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_parquet(path: str) -> bool:
    """Return whether a raw file or directory has the ``.parquet`` extension."""
    return path.endswith(".parquet")


def read_typed_parquet(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read all columns of a table, casting those whose type differs from the one in ``types``."""
    df = spark.read.parquet(path)
    casts = {
        column: F.col(column).cast(types[column])
        for column, dtype in df.dtypes
        if types.get(column, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new directory and read them back. Fails if the path already exists."""
    return _write(rows, path, "errorifexists")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with the given rows and read them back."""
    return _write(rows, path, "overwrite")


def overwrite_partitions(
    rows: DataFrame, path: str, partition_column: str, keep_others: bool = False
) -> None:
    """Overwrite a partitioned table, or only the partitions in ``rows`` if ``keep_others`` is set.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    rows.hint("rebalance", partition_column).write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    ).parquet(path, mode="overwrite", partitionBy=partition_column)


def _write(rows: DataFrame, path: str, mode: str) -> DataFrame:
    rows.write.parquet(path, mode=mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
