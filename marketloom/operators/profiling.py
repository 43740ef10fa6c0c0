"""Column-level data profiling in a single pass per table."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from marketloom.functions.columns import quoted_column, nan_to_null
from marketloom.operators.joins import union_by_name

_COLUMN_METADATA_SCHEMA = (
    StructType()
    .add("position", "integer")
    .add("column_name", "string")
    .add("data_type", "string")
    .add("nullable", "boolean")
)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return ``position, column_name, data_type, nullable`` using only the schema."""
    return df.sparkSession.range(1, numPartitions=1).select(
        _explode_column_metadata(df)
    )


def profile_columns(
    df: DataFrame, totals: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``describe_columns`` plus ``non_null``, ``missing`` (null or NaN) and ``row_count``.

    ``totals`` adds ``total``, a control total for reconciling a copy with its source: the sum of
    an integer or decimal column, the total length of a string column, and null for other types.
    ``by`` groups by the given columns and profiles the remaining columns per group.
    """
    profiled_df = df.drop(*by)
    fields = profiled_df.schema.fields
    metrics = {"non_null": [F.count(nan_to_null(field)) for field in fields]}
    if totals:
        metrics["total"] = [_control_sum(field) for field in fields]
    metric_arrays = [F.array(*exprs).alias(name) for name, exprs in metrics.items()]
    metric_values = [F.get(name, "position").alias(name) for name in metrics]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"), *metric_arrays)
        .select(_explode_column_metadata(profiled_df), "*")
        .select(*by, *_COLUMN_METADATA_SCHEMA.names, *metric_values, "row_count")
        .withColumn("missing", F.col("row_count") - F.col("non_null"))
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``table_name, column_name, row_count, missing_count, total`` to reconcile a load."""
    return union_by_name(
        profile_columns(df, totals=True, by=by).select(
            F.lit(name).alias("table_name"),
            *by,
            "column_name",
            "row_count",
            F.col("missing").alias("missing_count"),
            "total",
        )
        for name, df in tables.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _explode_column_metadata(df: DataFrame) -> Column:
    """Return an expression that explodes a single JSON literal into one metadata row per column."""
    metadata = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema.fields)
    ]
    records = [
        dict(zip(_COLUMN_METADATA_SCHEMA.names, values, strict=True))
        for values in metadata
    ]
    return F.inline(
        F.from_json(F.lit(json.dumps(records)), ArrayType(_COLUMN_METADATA_SCHEMA))
    )


def _control_sum(field: StructField) -> Column:
    match field.dataType:
        case StringType():
            value = F.length(quoted_column(field.name))
        case LongType():
            value = quoted_column(field.name).cast("decimal(20,0)")
        case IntegralType() | DecimalType():
            value = quoted_column(field.name)
        case _:
            return F.lit(None).cast("double")
    return F.coalesce(F.sum(value).cast("double"), F.lit(0.0))
