"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw dataset in the directory."""
    connection = duckdb.connect()
    for path in Path(directory).glob("shop_*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_query(directory: str, query: str) -> list[tuple]:
    """Run a query against the raw datasets in the directory and return all rows."""
    return connect(directory).execute(query).fetchall()


def assert_matches_sql(result: DataFrame, directory: str, query: str) -> None:
    """Assert that ``result`` has the same schema and rows as the DuckDB query.

    Row order is checked only if the query ends with ``ORDER BY``, ignoring any ``LIMIT``.
    """
    cursor = connect(directory).execute(query)
    expected_dtypes = [
        (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert result.dtypes == expected_dtypes
    last_clause = [line for line in query.splitlines() if not line.startswith("LIMIT")][
        -1
    ]
    assert_rows_equal(
        result, cursor.fetchall(), ordered=last_clause.startswith("ORDER BY")
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, comparing floats with a small tolerance."""
    actual, expected = rows(actual), rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:8]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float | int):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return mine == theirs


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
