"""Helpers for reading corpus tables and joining small results back to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.runtime import materialize
from marketloom.sources import files

BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``labels``, from the corpus directory."""
    return spark.read.parquet(files.join(corpus, f"{name}.parquet"))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def materialise_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts on the other side. If the uncompressed size exceeds
    ``BROADCAST_BYTES``, the join falls back to a shuffle with the same result.
    """
    materialised = materialize(df)
    size_bytes = materialised.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    return (
        F.broadcast(materialised)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else materialised
    )


def pack_row(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return documents.select(F.struct("*").alias("row"), *extra_columns)


def unpack_row(packed: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing any with the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return packed.select(
        *[F.col("row")[name].alias(name) for name in names], *extra_columns
    )
