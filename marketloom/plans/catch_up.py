"""Incremental run between full refreshes: load new data, validate it and refresh the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.joins import union_by_name
from marketloom.plans.exports import export_reports, build_manifest_row
from marketloom.plans.ingest import QUARANTINE_TABLE
from marketloom.plans.merge import OrderMerger, open_merger
from marketloom.quality.validation import validate_order_features
from marketloom.runtime import materialize, scratch_scope
from marketloom.sources import files, schemas
from marketloom.sources.batch_table import BatchTable
from marketloom.sources.order_files import (
    HEADER,
    get_accepted_orders,
    classify_lines,
    rejected_lines,
)
from marketloom.sources.shop import Source, open_extract

REPORTED_TABLES = (
    schemas.ORDERS_FACT,
    schemas.ORDER_ITEMS_FACT,
    schemas.PAYMENTS_FACT,
    schemas.CUSTOMERS_DIM,
    schemas.PRODUCTS_DIM,
)


def run_incremental_load(
    merger: OrderMerger, lines: DataFrame, updates: DataFrame
) -> None:
    """Merge unprocessed files and updates in a single batch, and quarantine invalid records.

    Files are marked as loaded only in the final step. All earlier steps are idempotent, so a
    restart neither loses nor duplicates records.
    """
    spark = merger.spark
    folder = merger.warehouse.folder
    loaded_files = BatchTable(
        spark, files.join(merger.state_folder, "files"), schema="file_name string"
    )
    quarantine = BatchTable(
        spark, files.join(folder, QUARANTINE_TABLE), schemas.ORDER_FILES.key
    )
    with scratch_scope():
        new_lines = materialize(classify_lines(lines, loaded_files.read()))
        quarantine.append(rejected_lines(new_lines))
        merger.apply(updates, get_accepted_orders(new_lines))
        loaded_files.append(
            new_lines.filter(F.col("outcome") == HEADER).select("file_name")
        )


def catch_up_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    exports: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Merge new order files and updates, validate the orders and overwrite the standard reports.

    For each order, later file lines supersede earlier ones, and updates take precedence over all
    file lines. Validation findings never fail the run. Returns the row count and a control total
    for each stored output.
    """
    extract = open_extract(spark, source)
    lines = extract.read(schemas.ORDER_FILES)
    updates = extract.read(schemas.ORDER_UPDATES)
    merger = open_merger(extract, warehouse, REPORTED_TABLES)
    run_incremental_load(merger, lines, updates)

    shop = merger.warehouse
    findings = validate_order_features(spark, shop, log)
    manifests = [
        build_manifest_row(schemas.ORDERS_FACT.name, shop.orders, "delivery_time_days"),
        build_manifest_row(validate_order_features.__name__, findings, "value"),
        export_reports(spark, shop, exports or files.join(shop.folder, "exports")),
    ]
    return union_by_name(manifests).withColumnRenamed("report", "output_name")
