"""Batch ingestion of raw order files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.runtime import cached, run_concurrently, new_scratch_path
from marketloom.sources import files, schemas
from marketloom.sources.order_files import (
    get_accepted_orders,
    audit_files,
    classify_lines,
    rejected_lines,
)
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.shop import Source, open_extract

ACCEPTED_TABLE = "ingested_orders"
QUARANTINE_TABLE = "rejected_lines"


def ingest_order_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid lines as typed orders and quarantine rejected lines, overwriting both tables."""
    folder = output or new_scratch_path(spark, "ingest")
    with cached(
        classify_lines(open_extract(spark, source).read(schemas.ORDER_FILES))
    ) as lines:
        orders, _ = run_concurrently(
            spark,
            [
                partial(
                    replace_table,
                    get_accepted_orders(lines),
                    files.join(folder, ACCEPTED_TABLE),
                ),
                partial(
                    replace_table,
                    rejected_lines(lines),
                    files.join(folder, QUARANTINE_TABLE),
                ),
            ],
        )
    return orders


def order_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report header schema drift and the number of accepted lines for each order file."""
    return audit_files(
        classify_lines(open_extract(spark, source).read(schemas.ORDER_FILES))
    )
