"""Exact order statistics for columns of any cardinality.

Spark's ``percentile`` collects every distinct value of a group in one task. This module counts the
occurrences of each value first, then ranks the distinct values across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import is_finite
from marketloom.operators.ordered import (
    has_large_group,
    with_window_aggregates,
    sum_preceding,
    sum_over_group,
)


def rank_distinct_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with cumulative counts.

    ``rows`` is the value's frequency and ``rows_below`` the number of rows with a smaller value.
    ``group_rows`` and ``group_sum`` are the count and sum of all values in the group. Group the
    result by ``keys`` again and aggregate it with ``value_at``, ``quantile`` and ``mean``.
    """
    non_null = df.filter(F.isnotnull("value"))
    counts = non_null.groupBy(*keys, "value").agg(F.count("*").alias("rows"))
    aggregates = {
        "rows_below": sum_preceding("rows"),
        "group_rows": sum_over_group("rows"),
        "group_sum": sum_over_group(F.col("value").cast("double") * F.col("rows")),
    }
    return with_window_aggregates(counts, keys, ["value"], aggregates)


def value_at(position: Column) -> Column:
    """Return an aggregate expression for the value at a zero-based position in the sorted group."""
    rows_below = F.col("rows_below")
    return F.max(
        F.when(
            (rows_below <= position) & (position < rows_below + F.col("rows")),
            F.col("value"),
        )
    )


def quantile(fraction: float) -> Column:
    """Return an aggregate expression for the exact quantile, using linear interpolation."""
    position = (F.col("group_rows") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def mean() -> Column:
    """Return an aggregate expression for the group mean, weighted by value frequency."""
    return F.sum(F.col("value") * F.col("rows")) / F.sum("rows")


def compute_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``rows``) and the exact median of each column per key.

    The columns must not contain nulls. If every group is small, this uses a single aggregation
    with Spark's built-in median.
    """
    if not has_large_group(df, key):
        median_exprs = [F.median(column).alias(column) for column in columns]
        return df.groupBy(key).agg(F.count("*").alias("rows"), *median_exprs)

    column_medians = (
        rank_distinct_values(
            df.unpivot(key, list(columns), "column", "value"), [key, "column"]
        )
        .groupBy(key, "column")
        .agg(F.sum("rows").alias("rows"), quantile(0.5).alias("median"))
    )
    return (
        column_medians.groupBy(key, "rows").pivot("column", list(columns)).max("median")
    )


def summarize(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, exact median, sample stddev, min and max of finite ``value`` entries."""
    finite_values = df.filter(is_finite("value")).select(
        *keys, F.col("value").cast("double")
    )
    deviation = F.col("value") - F.col("group_sum") / F.col("group_rows")
    sum_of_squares = F.sum(deviation * deviation * F.col("rows"))
    return (
        rank_distinct_values(finite_values, keys)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("value_count"),
            mean().alias("mean"),
            quantile(0.5).alias("median"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum("rows") - 1)).alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
