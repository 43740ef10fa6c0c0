"""Daily and monthly time series. One row per period keeps the unpartitioned windows small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    series: DataFrame, date_column: str, metric_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each missing day between the first and last date, with metrics set to 0."""
    gap_end = F.coalesce(
        F.date_sub(F.lead(date_column).over(Window.orderBy(date_column)), 1),
        date_column,
    )
    is_original = F.col("_offset") == 0
    return (
        series.withColumn("_until", gap_end)
        .select(
            F.posexplode(F.sequence(date_column, "_until")).alias(
                "_offset", date_column
            ),
            *metric_columns
        )
        .withColumns(
            {
                column: F.when(is_original, F.col(column)).otherwise(0)
                for column in metric_columns
            }
        )
        .drop("_offset")
    )


def drop_empty_last_period(
    series: DataFrame, period_column: str, metric_column: str
) -> DataFrame:
    """Sort a series by period and drop the last row if its metric is 0 or null.

    A period that has only just started would otherwise show as a misleading drop in a trend line.
    """
    is_last = F.lead(F.lit(1)).over(Window.orderBy(period_column)).isNull()
    return (
        series.withColumn(
            "_unfinished", is_last & (F.coalesce(metric_column, F.lit(0)) == 0)
        )
        .filter(~F.col("_unfinished"))
        .drop("_unfinished")
        .orderBy(period_column)
    )
