"""Strict parsing of order files whose headers differ from file to file.

The input is a table of ``file_name, line_no, line_text``, which ``read_numbered_lines`` builds from
a directory. Each line is parsed independently against its file's header, so one huge file
parallelizes as well as many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.times import parse_timestamp_ntz
from marketloom.operators.joins import lookup_join
from marketloom.sources.csv_files import MISSING_TOKENS
from marketloom.sources.csv_records import FIELD_PATTERN
from marketloom.sources.schemas import ORDERS, TIMESTAMP

HEADER = "header"
ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"

_NEXT_FIELD_PATTERN = rf"\G({FIELD_PATTERN}),"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_TIMESTAMP_COLUMNS = [
    column for column, dtype in ORDERS.types.items() if dtype == TIMESTAMP
]


def classify_lines(
    lines: DataFrame, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Assign each line an ``outcome`` and, if it is rejected, a ``reason``.

    The result is the input to ``get_accepted_orders``, ``rejected_lines`` and ``audit_files``.
    Files whose ``file_name`` is in ``loaded_files`` are excluded.
    """
    headers = _parse_headers(lines)
    if loaded_files is not None:
        headers = headers.join(loaded_files, "file_name", "left_anti")
    text = F.col("line_text")
    reason = (
        F.when(F.isnull("names"), "malformed_header")
        .when(~_is_well_formed(text, F.col("fields")), "malformed_quoting")
        .when(F.size("fields") != F.size("names"), "wrong_field_count")
    )
    outcome = (
        F.when(F.col("line_no") == F.col("header_no"), HEADER)
        .when((text == "") | (text == F.col("header_text")), SKIPPED)
        .when(F.isnull("reason"), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        lookup_join(lines, headers, "file_name", "inner")
        # A generator expression runs the split once; filter pushdown would otherwise duplicate it.
        .withColumn("fields", F.explode_outer(F.array(_split_fields(text))))
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .drop("header_no", "header_text")
    )


def get_accepted_orders(classified: DataFrame) -> DataFrame:
    """Return accepted lines as typed orders. ``bad_times`` counts invalid timestamps set to null."""
    accepted = _with_parsed_values(classified.filter(F.col("outcome") == ACCEPTED))
    return accepted.select("file_name", "line_no", *ORDERS.types, "bad_times")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, line_text, reason`` for lines that failed to parse."""
    rejected = classified.filter(F.col("outcome") == REJECTED)
    return rejected.select("file_name", "line_no", "line_text", "reason")


def audit_files(classified: DataFrame) -> DataFrame:
    """Report each file's line counts by outcome and how its header differs from the order schema."""
    outcome = F.col("outcome")
    file_stats = (
        _with_parsed_values(classified)
        .groupBy("file_name", "names")
        .agg(
            F.count_if(outcome != HEADER).alias("data_lines"),
            F.count_if(outcome == ACCEPTED).alias("accepted_lines"),
            F.count_if(outcome == SKIPPED).alias("skipped_lines"),
            F.count_if(outcome == REJECTED).alias("rejected_lines"),
            F.sum(F.when(outcome == ACCEPTED, F.col("bad_times")).otherwise(0)).alias(
                "bad_times"
            ),
        )
    )
    expected = F.lit(list(ORDERS.types))
    actual = F.coalesce("names", F.array())

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    return file_stats.withColumns(
        {
            "missing_columns": format_names(F.array_except(expected, actual)),
            "extra_columns": format_names(F.array_except(actual, expected)),
        }
    ).drop("names")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line, its column ``names`` and the order columns' ``positions``."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
    )
    text = F.col("header_text")
    names = F.when(
        _is_well_formed(text, _split_fields(text)),
        F.transform(_split_fields(text), _unquote),
    )
    positions = [
        F.array_position("names", column).cast("int") - 1 for column in ORDERS.types
    ]
    return headers.withColumn("names", names).withColumn(
        "positions", F.array(*positions)
    )


def _with_parsed_values(classified: DataFrame) -> DataFrame:
    null_tokens = [
        variant for token in ("", *MISSING_TOKENS) for variant in (token, f'"{token}"')
    ]
    string_values = {}
    for index, column in enumerate(ORDERS.types):
        field = F.get("fields", F.get("positions", index))
        string_values[column] = F.when(~field.isin(null_tokens), _unquote(field))
    timestamps = {
        column: F.when(
            F.col(column).rlike(_TIMESTAMP_PATTERN),
            parse_timestamp_ntz(column, strict=False),
        )
        for column in _TIMESTAMP_COLUMNS
    }
    non_null_count = sum(flag(F.isnotnull(column)) for column in _TIMESTAMP_COLUMNS)
    return (
        classified.withColumns(string_values)
        .withColumns({"written_times": non_null_count, **timestamps})
        .withColumn("bad_times", F.col("written_times") - non_null_count)
    )


def _split_fields(text: Column) -> Column:
    """Split a line into fields, keeping their quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def _is_well_formed(text: Column, fields: Column) -> Column:
    return F.concat_ws(",", fields) == text


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
