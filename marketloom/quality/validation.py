"""Validation of stored tables. Bad data yields findings; it never fails a run or modifies a table.

A finding is a row of ``table_name, check_name, subject, value, severity``.
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import quoted_column, nan_to_null
from marketloom.functions.orders import FEATURE_COLUMNS, FLAG_COLUMNS
from marketloom.operators.joins import union_by_name
from marketloom.reports.delivery import count_feature_values, build_summary_aggregates
from marketloom.runtime import new_scratch_path
from marketloom.sources import files, schemas
from marketloom.sources.parquet_files import create_table
from marketloom.sources.shop import Source, open_shop
from marketloom.sources.star_schema import Shop
from marketloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

INFO, WARNING, ERROR = "info", "warning", "error"
WHOLE_TABLE = "*"
LOG_FOLDER = "validation_log"

KEYED_TABLES = (schemas.ORDERS_FACT, schemas.CUSTOMERS_DIM, schemas.SELLERS_DIM)


def make_finding(
    table_name: Column | str,
    check_name: str,
    subject: Column | str,
    value: Column | float,
    severity: Column | str = INFO,
) -> Column:
    """Build a struct column representing one finding."""
    return F.struct(
        F.lit(table_name).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        F.lit(subject).alias("subject"),
        F.lit(value).cast("double").alias("value"),
        F.lit(severity).alias("severity"),
    )


def select_findings(df: DataFrame, finding: Column) -> DataFrame:
    """Evaluate a ``make_finding`` struct for each row and flatten it into columns."""
    return df.select(F.inline(F.array(finding)))


def warn_above_zero(count: Column) -> Column:
    """Return severity ``WARNING`` if ``count`` is positive, otherwise ``INFO``."""
    return F.when(count > 0, WARNING).otherwise(INFO)


def check_missing(table: DataFrame, table_name: str) -> DataFrame:
    """Return a warning per column with nulls or NaN, or one info finding if there are none."""
    counts = F.array(
        *[F.count_if(F.isnull(nan_to_null(field))) for field in table.schema.fields]
    )
    counts_df = table.agg(
        F.map_from_arrays(F.lit(table.columns), counts).alias("counts")
    )
    nonzero_counts = F.map_filter("counts", lambda _, count: count > 0)
    subject = F.coalesce("key", F.lit(WHOLE_TABLE))
    missing_count = F.coalesce("value", F.lit(0))
    finding = make_finding(
        table_name,
        "missing_values",
        subject,
        missing_count,
        warn_above_zero(missing_count),
    )
    return select_findings(counts_df.select(F.explode_outer(nonzero_counts)), finding)


def check_duplicates(
    table: DataFrame, table_name: str, key: Sequence[str] | None = None
) -> DataFrame:
    """Report the number of duplicate rows by ``key``, or by all columns if no key is given.

    The first occurrence is not counted, and nulls compare equal. A key column missing from the
    table is reported as an error instead.
    """
    if missing_columns := [
        column for column in key or () if column not in table.columns
    ]:
        return check_required_columns(table, table_name, missing_columns)
    group_columns = [
        nan_to_null(table.schema[column]) for column in key or table.columns
    ]
    group_counts = table.groupBy(*group_columns).agg(F.count("*").alias("_rows"))
    duplicate_count = F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0))
    subject = ",".join(key) if key else WHOLE_TABLE
    return _aggregate_findings(
        group_counts,
        make_finding(
            table_name,
            "duplicate_rows",
            subject,
            duplicate_count,
            warn_above_zero(duplicate_count),
        ),
    )


def check_required_columns(
    table: DataFrame, table_name: str, required: Sequence[str]
) -> DataFrame:
    """Return a finding per required column: value 1 if present, or an error with value 0 if not."""
    findings = [
        (
            make_finding(table_name, "required_column", column, 1)
            if column in table.columns
            else make_finding(table_name, "required_column", column, 0, ERROR)
        )
        for column in required
    ]
    return table.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*findings))
    )


def count_flags(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_feature_values`` output to ``flag, value, count``, including null values."""
    flags = [
        F.col(name).cast("string") for name in FLAG_COLUMNS if name in counts.columns
    ]
    unpivoted_df = counts.select("rows", *flags).unpivot("rows", None, "flag", "value")
    return unpivoted_df.groupBy("flag", "value").agg(F.sum("rows").alias("count"))


def check_late_orders_delivered(counts: DataFrame, table_name: str) -> DataFrame:
    """Count the rows flagged as late but not delivered, using ``count_feature_values`` output."""
    late = F.col("late_delivery_flag").try_cast("double")
    delivered = F.col("delivered_flag").try_cast("double")
    row_count = F.coalesce(
        F.sum(F.when((late == 1) & (delivered == 0), F.col("rows"))), F.lit(0)
    )
    return _aggregate_findings(
        counts,
        make_finding(
            table_name,
            "late_not_delivered",
            WHOLE_TABLE,
            row_count,
            warn_above_zero(row_count),
        ),
    )


def check_undelivered(
    orders: DataFrame, table_name: str = schemas.ORDERS_FACT.name
) -> DataFrame:
    """Count undelivered rows, whose 0 delivery days bias statistics over all orders downward."""
    row_count = F.count_if(F.col("delivered_flag") == 0)
    return _aggregate_findings(
        orders,
        make_finding(
            table_name,
            "undelivered_orders",
            WHOLE_TABLE,
            row_count,
            warn_above_zero(row_count),
        ),
    )


def check_keyed_tables(shop: Shop) -> DataFrame:
    """Check orders, customers and sellers for missing values and duplicate keys."""
    tables = shop.tables(KEYED_TABLES)
    return union_by_name(
        check_missing(tables[table.name], table.name).unionByName(
            check_duplicates(tables[table.name], table.name, table.dataset.key)
        )
        for table in KEYED_TABLES
    )


def check_features(
    orders: DataFrame, table_name: str = schemas.ORDERS_VIEW
) -> DataFrame:
    """Report the presence, distribution, consistency and summary of the derived order columns.

    A missing column produces an error finding, and only the checks that need it are skipped. All
    checks share one aggregation of the table.
    """
    counts = count_feature_values(orders)
    present_columns = set(orders.columns)
    findings = [check_required_columns(orders, table_name, FEATURE_COLUMNS)]
    if present_columns & set(FLAG_COLUMNS):
        subject = F.concat("flag", F.lit("="), F.coalesce("value", F.lit("null")))
        flag_finding = make_finding(
            table_name, "flag_distribution", subject, F.col("count")
        )
        findings.append(select_findings(count_flags(counts), flag_finding))
    if present_columns >= {"late_delivery_flag", "delivered_flag"}:
        findings.append(check_late_orders_delivered(counts, table_name))
    if aggregates := build_summary_aggregates(orders.columns):
        summary_findings = [
            make_finding(table_name, "summary", subject, value)
            for subject, value in aggregates.items()
        ]
        findings.append(_aggregate_findings(counts, *summary_findings))
    return union_by_name(findings)


def get_log_folder(shop: Shop, log: str | None = None) -> str:
    """Return ``log`` if set, else the warehouse's log folder, or a scratch path for other shops."""
    if log:
        return log
    if isinstance(shop, Warehouse):
        return files.join(shop.folder, LOG_FOLDER)
    return new_scratch_path(shop.spark, LOG_FOLDER)


def log_findings(findings: DataFrame, log: str) -> DataFrame:
    """Append findings to the validation log as a new ``run`` partition and return the stored rows.

    Warnings and errors, of which there are at most a few per column, also go to Python's logging.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}Z-{uuid.uuid4().hex[:8]}"
    stored_df = create_table(findings, files.join(log, f"run={run_id}"))
    for table, check, subject, value, severity in stored_df.filter(
        F.col("severity") != INFO
    ).collect():
        level = logging.ERROR if severity == ERROR else logging.WARNING
        logger.log(level, "%s: %s of %s is %.0f", table, check, subject, value)
    return stored_df


def _aggregate_findings(table: DataFrame, *findings: Column) -> DataFrame:
    return table.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def validate_tables(
    spark: SparkSession, source: Source, log: str | None = None
) -> DataFrame:
    """Check orders, customers and sellers for missing values and duplicate keys; log the findings."""
    shop = open_shop(spark, source)
    return log_findings(check_keyed_tables(shop), get_log_folder(shop, log))


def validate_order_features(
    spark: SparkSession,
    source: Source,
    log: str | None = None,
    table: str = schemas.ORDERS_FACT.name,
) -> DataFrame:
    """Check the derived order columns, and log the findings.

    ``table`` names a warehouse table or view, or any other Parquet table in the source's folder.
    """
    shop = open_shop(spark, source)
    path = files.child_path(shop.folder, table)
    read_from_path = table != schemas.ORDERS_FACT.name and files.exists(spark, path)
    orders = spark.read.parquet(path) if read_from_path else shop.by_name(table)
    return log_findings(check_features(orders), get_log_folder(shop, log))


def missing_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report the columns with missing values in all eight warehouse tables."""
    tables = open_shop(spark, source).tables()
    return union_by_name(check_missing(table, name) for name, table in tables.items())


def required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each derived order column is present and how many rows lack a value for it."""
    orders = open_shop(spark, source).table(schemas.ORDERS_FACT)
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(column in orders.columns).alias("present"),
            F.count_if(
                quoted_column(column).isNull()
                if column in orders.columns
                else F.lit(True)
            ).alias("rows_without_value"),
        )
        for column in FEATURE_COLUMNS
    ]
    return _aggregate_findings(orders, *column_stats)


def flag_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value counts for each order flag."""
    return count_flags(count_feature_values(open_shop(spark, source).orders))


def late_implies_delivered(spark: SparkSession, source: Source) -> DataFrame:
    """Return a finding with the number of orders flagged as late but not delivered."""
    counts = count_feature_values(open_shop(spark, source).orders)
    return check_late_orders_delivered(counts, schemas.ORDERS_VIEW)


def undelivered_count(spark: SparkSession, source: Source) -> DataFrame:
    """The finding on orders that have not been delivered."""
    return check_undelivered(open_shop(spark, source).orders)
