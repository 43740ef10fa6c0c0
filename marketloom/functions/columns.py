"""Helpers for column references and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from a file header."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    column = quoted_column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.when(~F.isnan(column), column)
    return column


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN or infinite values, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(as_column(column).cast("double")) < float("inf")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
