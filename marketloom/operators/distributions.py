"""Value counts, percentages, histograms and kernel density estimates for charts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketloom.functions.columns import is_finite, quoted_column
from marketloom.functions.numbers import percent, truncating_divide
from marketloom.runtime import materialize

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
DENSITY_EPSILON = 1e-12
# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Cast ``columns`` to ``value_type`` and unpivot them into ``column_name, value`` rows."""
    cast_df = df.select(
        *[quoted_column(column).cast(value_type).alias(column) for column in columns]
    )
    return cast_df.unpivot([], None, "column_name", "value")


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, count, share_pct`` per value cast to string, including null."""
    row_count = df.agg(F.count("*")).scalar()
    counts = (
        unpivot_columns(df, columns, "string").groupBy("column_name", "value").count()
    )
    return counts.withColumn("share_pct", percent("count", row_count))


def with_percent_of_total(
    df: DataFrame, value_col: str, output_col: str = "share_pct"
) -> DataFrame:
    """Add each row's ``value_col`` as a percentage of the column total."""
    return df.withColumn(
        output_col, percent(value_col, df.agg(F.sum(value_col)).scalar())
    )


def labelled_rows(metrics: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Unpivot the columns in ``labels`` into ``position, label, value`` rows, numbered from 1."""
    structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            F.col(column).alias("value"),
        )
        for position, (column, label) in enumerate(labels.items(), start=1)
    ]
    return metrics.select(F.inline(F.array(*structs)))


def compute_histogram(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return ``bin, lower, upper, count`` for equal-width bins spanning the column's range.

    The last bin includes its upper edge, and empty bins are kept. The range of a constant column
    is widened by 0.5 on each side. Integers and decimals are binned in exact arithmetic.
    """
    counts = _value_counts(df, column)
    stats = counts.agg(_value_stats()).scalar()
    low = F.col("extent.low")
    high = F.col("extent.high")
    scaled = (F.col("value") - low) * bins
    value_range = high - low
    is_float = isinstance(counts.schema["value"].dataType, DoubleType | FloatType)
    raw_index = (
        F.floor(scaled / value_range)
        if is_float
        else truncating_divide(scaled, value_range)
    )
    bin_index = F.when(value_range == 0, bins // 2).otherwise(
        F.least(raw_index, F.lit(bins - 1))
    )
    bin_counts = (
        counts.withColumn("extent", stats)
        .groupBy("extent", bin_index.cast("int").alias("bin"))
        .agg(F.sum("rows").alias("rows"))
        .groupBy("extent")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias(
                "rows_by_bin"
            )
        )
    )
    margin = F.when(value_range == 0, 0.5).otherwise(0.0)
    start = low.cast("double") - margin
    span = value_range.cast("double") + margin * 2
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "bin",
        (start + F.col("bin") * span / bins).alias("lower"),
        (start + (F.col("bin") + 1) * span / bins).alias("upper"),
        F.coalesce(F.try_element_at("rows_by_bin", "bin"), F.lit(0)).alias("count"),
    )


def estimate_kernel_density(
    df: DataFrame, column: str, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return ``point, x, density, scaled_count`` for a Gaussian KDE over the column's range.

    The bandwidth follows Scott's rule. ``scaled_count`` scales the curve to overlay a histogram with
    ``bins`` bins. Each distinct value is evaluated once, weighted by its frequency, and only at
    grid points within the kernel cutoff. A constant or empty column yields an empty DataFrame.
    """
    value = F.col("value").cast("double")
    frequency = F.col("rows")
    counts = materialize(_value_counts(df, column).withColumn("value", value))
    ((low, high, row_count, mean),) = counts.agg(_value_stats()).first()
    if low == high:
        schema = "point int, x double, density double, scaled_count double"
        return df.sparkSession.createDataFrame([], schema)
    (variance,) = counts.agg(
        F.sum(F.pow(value - mean, 2) * frequency / (row_count - 1))
    ).first()
    bandwidth = math.sqrt(variance) * row_count ** (-1 / 5)

    def nearest_grid_index(coordinate: Column) -> Column:
        fraction = F.least(
            F.greatest((coordinate - low) / (high - low), F.lit(0)), F.lit(1)
        )
        return F.round(fraction * (points - 1)).cast("int")

    # Evaluate the minimum value at every grid point so that the output has no gaps.
    radius = F.when(value == low, high - low).otherwise(KERNEL_CUTOFF * bandwidth)
    grid_indices = F.sequence(
        nearest_grid_index(value - radius), nearest_grid_index(value + radius)
    )
    x = low + F.col("point") * (high - low) / (points - 1)
    kernel = F.exp(F.pow((x - value) / bandwidth, 2) / -2) / math.sqrt(2 * math.pi)
    raw_density = F.sum(kernel * frequency / (row_count * bandwidth))
    density = F.when(raw_density < DENSITY_EPSILON, 0.0).otherwise(raw_density)
    scaled_count = density * (row_count * (high - low) / bins)
    return (
        counts.withColumn("point", F.explode(grid_indices))
        .groupBy("point")
        .agg(x.alias("x"), density.alias("density"), scaled_count.alias("scaled_count"))
        .orderBy("point")
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    values = df.select(quoted_column(column).alias("value")).filter(is_finite("value"))
    if values.dtypes[0][1] in ("tinyint", "smallint", "int"):
        values = values.select(F.col("value").cast("bigint"))
    return values.groupBy("value").agg(F.count("*").alias("rows"))


def _value_stats() -> Column:
    return F.struct(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("rows").alias("rows"),
        (F.sum(F.col("value").cast("double") * F.col("rows")) / F.sum("rows")).alias(
            "mean"
        ),
    )
