"""Top-k selection and deterministic previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import quoted_column

PREVIEW_ROWS = 5


def get_top_k(
    df: DataFrame, metric_column: str, k: int, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``metric_column`` descending, nulls last, then ``tie_breakers``.

    Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    return df.orderBy(F.desc_nulls_last(metric_column), *tie_breakers).limit(k)


def get_preview_rows(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first rows when sorted by all columns, nulls last."""
    return df.orderBy(
        *[quoted_column(column).asc_nulls_last() for column in df.columns]
    ).limit(num_rows)
