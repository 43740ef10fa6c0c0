"""Read and write CSV files with headers, preserving values across a round trip.

By default, Spark trims whitespace, escapes with backslashes, splits records at quoted line breaks
and applies schemas by position. This module follows RFC 4180 and applies types by column name.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketloom.functions.columns import quoted_column
from marketloom.sources.csv_records import MALFORMED_COLUMN, read_records

logger = logging.getLogger(__name__)

DIALECT = {"escape": '"', "encoding": "UTF-8"}

# Tokens treated as null in raw files, in addition to empty fields.
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "NaN")

# Regex patterns for type inference, narrowest type first.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)",
    "boolean": "true|false",
}


class CsvSource:
    """A CSV file or folder with data types applied by column name.

    Undeclared columns remain strings unless ``infer_others`` is set, which infers their types in
    an extra pass. ``fields`` holds all columns as strings, with empty fields and ``missing``
    tokens converted to null, whether quoted or not.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str] | None = None,
        missing: Sequence[str] = MISSING_TOKENS,
        infer_others: bool = False,
    ):
        self._path = path
        self._records = read_records(spark, path).replace(["", *missing], None)
        self.fields = self._records.drop(MALFORMED_COLUMN)
        types = types or {}
        if infer_others and not types.keys() >= set(self.fields.columns):
            types = dict(
                infer_column_types(self.fields, types)[
                    "column_name", "data_type"
                ].collect()
            )
        self._types = {name: types.get(name, "string") for name in self.fields.columns}

    def rows(self) -> DataFrame:
        """Return the typed rows. Values that cannot be cast become null."""
        return self.fields.select(*self._typed_columns())

    def load(self, write_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write the rows with ``write_fn`` and log counts of malformed records and failed casts."""
        cast_failures = {
            name: quoted_column(name).isNotNull()
            & _cast_column(name, data_type).isNull()
            for name, data_type in self._types.items()
            if data_type != "string"
        }
        error_flags = F.array(MALFORMED_COLUMN, *cast_failures.values()).alias(
            MALFORMED_COLUMN
        )
        error_counts = F.array(
            *[
                F.count_if(F.col(MALFORMED_COLUMN)[i])
                for i in range(1 + len(cast_failures))
            ]
        )
        observation = Observation()
        typed_df = self._records.select(*self._typed_columns(), error_flags)
        written_df = write_fn(
            typed_df.observe(observation, error_counts.alias("counts")).drop(
                MALFORMED_COLUMN
            )
        )
        # Spark optimizes the observation out of the plan when the result is empty.
        if not written_df.isEmpty():
            malformed_count, *failure_counts = observation.get["counts"]
            if malformed_count:
                logger.warning(
                    "%d records of %s are irregular", malformed_count, self._path
                )
            if failures_by_column := {
                name: n
                for name, n in zip(cast_failures, failure_counts, strict=True)
                if n
            }:
                logger.warning(
                    "Malformed values of %s became null: %s",
                    self._path,
                    failures_by_column,
                )
        return written_df

    def _typed_columns(self) -> list[Column]:
        return [
            _cast_column(name, data_type).alias(name)
            for name, data_type in self._types.items()
        ]


def write_csv(table: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``. Part files sorted by name preserve the row order."""
    table.write.options(
        **DIALECT,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # In a single-column file, an unquoted null would be a blank line, which readers skip.
        quoteAll=len(table.columns) == 1,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path, mode="overwrite")


def read_written_csv(table: DataFrame, path: str) -> DataFrame:
    """Read back ``table`` as written by ``write_csv``, except that empty strings become null."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in table.columns]
    )
    reader = table.sparkSession.read.schema(string_schema).options(**DIALECT)
    return reader.csv(path, header=True, multiLine=True, lineSep="\n").select(
        *[
            quoted_column(field.name).cast(field.dataType)
            for field in table.schema.fields
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    missing: Sequence[str] = MISSING_TOKENS,
    infer_others: bool = False,
) -> DataFrame:
    """Read a CSV file or folder into a typed DataFrame using ``CsvSource``."""
    return CsvSource(spark, path, types, missing, infer_others).rows()


def infer_column_types(df: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Profile string columns and infer their data types.

    Returns ``column_name, data_type, inferred, value_count, min_value, max_value``. A column not
    in ``declared_types`` gets the first of bigint, double, boolean and string that matches all its
    values, ignoring case and surrounding spaces. All-null columns default to double.
    """

    def profile_column(name: str) -> Column:
        value = quoted_column(name)
        type_matches = {
            type_name: value.rlike(rf"(?i)\A *+(?:{pattern}) *+\z")
            for type_name, pattern in _TYPE_PATTERNS.items()
        }
        type_matches["bigint"] &= value.isNull() | value.try_cast("bigint").isNotNull()
        candidate_types = [
            F.when(F.bool_and(is_match), type_name)
            for type_name, is_match in type_matches.items()
        ]
        fallback_type = F.when(F.count(value) > 0, "string").otherwise("double")
        data_type = (
            F.lit(declared_types[name])
            if name in declared_types
            else F.coalesce(*candidate_types, fallback_type)
        )
        numeric_value = F.when(type_matches["double"], value.try_cast("double"))
        numeric_types = ("bigint", "double")
        return F.struct(
            F.lit(name).alias("column_name"),
            data_type.alias("data_type"),
            F.lit(name not in declared_types).alias("inferred"),
            F.count(value).alias("value_count"),
            F.when(data_type.isin(*numeric_types), F.min(numeric_value)).alias(
                "min_value"
            ),
            F.when(data_type.isin(*numeric_types), F.max(numeric_value)).alias(
                "max_value"
            ),
        )

    profiles = df.agg(F.array(*map(profile_column, df.columns)).alias("columns"))
    return profiles.select(F.inline("columns"))


def _cast_column(name: str, data_type: str) -> Column:
    value = quoted_column(name)
    if data_type in ("int", "bigint"):
        # Tools without nullable integers write 3 as 3.0.
        value = F.when(
            value.contains("."), F.regexp_replace(value, r"\.0+\z", "")
        ).otherwise(value)
    return value if data_type == "string" else value.try_cast(data_type)
