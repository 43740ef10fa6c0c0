"""Publish results for downstream use: CSV exports, analysis tables and dashboard panels."""

import re
from collections.abc import Callable, Mapping
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import reports
from marketloom.operators.joins import union_by_name
from marketloom.operators.ranking import PREVIEW_ROWS
from marketloom.plans.refresh import refresh_and_open_warehouse
from marketloom.runtime import checkpoint, run_concurrently, new_scratch_path
from marketloom.sources import files, schemas
from marketloom.sources.csv_files import read_written_csv, write_csv
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.schemas import QUERYABLE_NAMES
from marketloom.sources.shop import Source, open_shop
from marketloom.sources.star_schema import Shop

# Entries that Spark leaves in the output folder of a completed or interrupted CSV export.
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")

_SQL_COMMENT_PATTERN = r"--[^\n]*+|/\*.*?\*/"
_SQL_QUOTED_PATTERN = r"'(?:[^'\\]|\\.)*+'" + r'|"(?:[^"\\]|\\.)*+"|`[^`]*+`'
# Matches trailing semicolons, even if comments follow. Group 1 preserves quoted text and comments.
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_SQL_QUOTED_PATTERN}|{_SQL_COMMENT_PATTERN})|;(?=(?>[\s;]|{_SQL_COMMENT_PATTERN})*+\Z)",
    re.DOTALL,
)


class Output(NamedTuple):
    """A report function, the column summed as its manifest control total, and its options."""

    report: Callable[..., DataFrame]
    control_column: str
    options: Mapping[str, object] = {}


# Charts have room for fewer categories than the export.
CATEGORY_CHART_REPORT = Output(reports.revenue_by_category, "total_revenue", {"k": 15})

STANDARD_REPORTS = (
    Output(reports.orders_over_time, "total_orders"),
    Output(reports.customer_retention, "num_customers"),
    Output(reports.delivery_performance_by_state, "avg_delivery_days"),
    Output(reports.revenue_by_category, "total_revenue"),
    Output(reports.top_products, "total_revenue"),
    Output(reports.conversion_funnel, "delivered_orders"),
    Output(reports.average_order_value, "avg_order_value"),
    Output(reports.repeat_purchase_rate, "repeat_purchase_rate_pct"),
)

EXPLORATION_TABLES = (
    Output(reports.delivery_time_stats, "mean"),
    Output(reports.delivery_time_histogram, "count"),
    Output(reports.delivery_time_density, "scaled_count"),
    Output(reports.late_delivery_distribution, "count"),
    Output(reports.monthly_payment_revenue, "payment_value"),
    CATEGORY_CHART_REPORT,
    Output(reports.top_products, "total_revenue"),
    Output(reports.funnel_stages, "count"),
    Output(reports.average_order_value, "avg_order_value"),
    Output(reports.repeat_purchase_rate, "repeat_purchase_rate_pct"),
)

INSTALMENT_MIX_SQL = """
SELECT payment_type,
       payment_installments,
       count(*) AS payments,
       count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DOUBLE) AS total_value
FROM payments_fact
WHERE payment_value >= :min_value
GROUP BY payment_type, payment_installments
"""
INSTALMENT_MIX_PARAMETERS = {"min_value": Decimal("0.01")}

PAYMENTS_BY_STATUS_SQL = """
SELECT order_status, count(*) AS orders, CAST(sum(payment_value) AS DOUBLE) AS paid
FROM orders_transformed
GROUP BY order_status
"""


def get_dashboard_panels(start: date | None, end: date | None) -> tuple[Output, ...]:
    """Return the specs for the nine dashboard panels. The dates filter only the monthly trend."""
    date_range = {"start": start, "end": end}
    return (
        CATEGORY_CHART_REPORT,
        Output(reports.funnel_stages, "count"),
        Output(reports.average_paid_order_value, "avg_order_value"),
        Output(reports.repeat_customer_rate, "repeat_purchase_rate"),
        Output(reports.monthly_item_revenue_in_range, "total_revenue", date_range),
        Output(reports.payment_methods, "total_value"),
        Output(reports.top_states, "total_revenue"),
        Output(reports.seller_performance, "total_revenue"),
        Output(reports.top_products_labelled, "total_revenue"),
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, print a preview and return it, checkpointed to avoid recomputation."""
    df = checkpoint(df)
    write_csv(df, path)
    lines = [[f"Wrote {path}"], df.columns, *df.take(PREVIEW_ROWS)]
    print("".join("\t".join(map(str, line)) + "\n" for line in lines) + "\n", end="")
    return df


def build_manifest_row(name: str, df: DataFrame, control_column: str) -> DataFrame:
    """Return the manifest row (``report, row_count, total``) for one stored output."""
    return df.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        F.sum(control_column).cast("double").alias("total"),
    )


def publish_reports(
    shop: Shop,
    specs: tuple[Output, ...],
    folder: str,
    store: Callable[[DataFrame, str], DataFrame] = replace_table,
) -> DataFrame:
    """Write reports concurrently, each under its name in ``folder``, overwriting earlier output.

    Returns the manifest (``report, row_count, total``), computed from the data ``store`` reads back.
    """

    def publish_report(spec: Output) -> DataFrame:
        name = spec.report.__name__
        stored_report = store(
            spec.report(shop.spark, shop, **spec.options), files.join(folder, name)
        )
        return build_manifest_row(name, stored_report, spec.control_column)

    return union_by_name(
        run_concurrently(shop.spark, [partial(publish_report, spec) for spec in specs])
    )


def sql_query(
    spark: SparkSession,
    source: Source,
    statement: str = PAYMENTS_BY_STATUS_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query that refers to warehouse tables by name.

    ``:name`` markers are bound to ``parameters`` as values, which prevents SQL injection.
    """
    referenced_tables = [name for name in QUERYABLE_NAMES if name in statement.lower()]
    open_shop(spark, source).register_views(referenced_tables)
    # Only queries parse inside parentheses, so wrapping the statement rejects DDL and DML.
    query = _TRAILING_SEMICOLON_PATTERN.sub(r"\1", statement)
    return spark.sql(f"(\n{query}\n)", args=dict(parameters or {}))


def export_query(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "instalment_mix",
    statement: str = INSTALMENT_MIX_SQL,
    parameters: Mapping[str, object] | None = INSTALMENT_MIX_PARAMETERS,
) -> DataFrame:
    """Run an ad hoc SQL query, export the result as a named CSV and return it."""
    path = files.child_path(output or new_scratch_path(spark, "exports"), name)
    if not all(map(_EXPORT_FILE_PATTERN.fullmatch, files.list_names(spark, path))):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    return export_csv(sql_query(spark, source, statement, parameters), path)


def export_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the eight standard reports as CSV, and return a manifest of the files."""
    return publish_reports(
        open_shop(spark, source),
        STANDARD_REPORTS,
        output or new_scratch_path(spark, "exports"),
        store=lambda report, path: read_written_csv(export_csv(report, path), path),
    )


def export_reviews_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the reviews, including free-text fields, as CSV and return the rows read back."""
    reviews = open_shop(spark, source).table(schemas.REVIEWS_FACT)
    path = files.join(
        output or new_scratch_path(spark, "exports"), schemas.REVIEWS_FACT.csv_name
    )
    write_csv(reviews, path)
    return read_written_csv(reviews, path)


def exploration_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ten exploratory analysis tables, ready to plot, and return their manifest."""
    folder = output or new_scratch_path(spark, "exploration")
    return publish_reports(open_shop(spark, source), EXPLORATION_TABLES, folder)


def dashboard_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    start: date | None = None,
    end: date | None = None,
    refresh_from: str | None = None,
) -> DataFrame:
    """Write the tables for the nine dashboard panels, and return their manifest.

    If ``refresh_from`` is set, the warehouse at ``source`` is first rebuilt from that extract.
    """
    shop = open_shop(spark, source)
    if refresh_from:
        shop = refresh_and_open_warehouse(spark, refresh_from, shop.folder)
    folder = output or new_scratch_path(spark, "dashboard")
    return publish_reports(
        shop, get_dashboard_panels(start, end), folder
    ).withColumnRenamed("report", "panel")
