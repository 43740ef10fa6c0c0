"""Full loads from a raw extract to cleaned CSV files and the star schema, with validation.

Every load opens all of its inputs before writing anything, and fully overwrites its outputs.
Reruns are therefore idempotent, even after a failure, and leave no stale, partial or duplicate rows.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.enrich import ENGLISH_CATEGORY
from marketloom.operators.joins import union_by_name
from marketloom.operators.profiling import compute_control_totals, count_table_rows
from marketloom.quality import validation
from marketloom.runtime import run_concurrently, new_scratch_path
from marketloom.sources import files, schemas
from marketloom.sources.csv_files import CsvSource, read_written_csv, write_csv
from marketloom.sources.extract import Extract
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.schemas import Table
from marketloom.sources.shop import Source, open_extract, open_shop
from marketloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CLEANED_CSV_FOLDER = "cleaned_csv"
TRANSLATION_COLUMN = "product_category_name_translation"
RELOADED_TABLES = {"orders": schemas.ORDERS_FACT, "customers": schemas.CUSTOMERS_DIM}


def load_table(extract: Extract, warehouse: Warehouse, table: Table) -> DataFrame:
    """Overwrite one warehouse table from the extract and return the stored table."""
    write_table = partial(
        warehouse.replace, table, raw_bytes=extract.size(table.dataset)
    )
    return extract.load(table, write_table)


def run_full_refresh(
    extract: Extract, warehouse: Warehouse, csv_folder: str | None
) -> None:
    """Overwrite the eight tables, export them to ``csv_folder`` if set, and register the views.

    Nothing is filtered, trimmed or deduplicated. The tables load concurrently, and each CSV export
    is written from the stored Parquet to avoid parsing the raw text again.
    """
    extract.discover_all()
    extract.tables()

    def load_and_export(table: Table) -> None:
        stored_df = load_table(extract, warehouse, table)
        if csv_folder:
            write_csv(stored_df, files.join(csv_folder, table.csv_name))

    with warehouse.loading():
        run_concurrently(
            extract.spark,
            [partial(load_and_export, table) for table in schemas.WAREHOUSE_TABLES],
        )
    warehouse.register_views()
    if undelivered_count := warehouse.orders.filter(
        F.col("delivered_flag") == 0
    ).count():
        logger.warning("%d orders have not been delivered", undelivered_count)


def refresh_and_open_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None,
    csv_output: str | None = None,
    infer_types: bool = False,
) -> Warehouse:
    """Fully refresh the warehouse at ``output`` from the extract at ``source`` and return it."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    csv_folder = csv_output or files.join(warehouse.folder, CLEANED_CSV_FOLDER)
    extract = open_extract(spark, source)
    run_full_refresh(
        extract.inferring_types() if infer_types else extract, warehouse, csv_folder
    )
    return warehouse


def order_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order row with its delivery days and its approved, delivered and late flags."""
    return open_shop(spark, source).table(schemas.ORDERS_FACT)


def orders_transformed(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order row with its features and total payment, and register the temp view."""
    orders = open_shop(spark, source).by_name(schemas.ORDERS_VIEW)
    orders.createOrReplaceTempView(schemas.ORDERS_VIEW)
    return orders


def translate_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product row with its English category name."""
    return open_shop(spark, source).table(schemas.PRODUCTS_DIM)


def build_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    csv_output: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Refresh the star schema and its cleaned CSV files, and return the stored control totals.

    With ``infer_types``, the types of undeclared CSV columns are inferred from their values.
    """
    warehouse = refresh_and_open_warehouse(
        spark, source, output, csv_output, infer_types
    )
    return compute_control_totals(warehouse.tables())


def build_and_validate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    csv_output: str | None = None,
    log: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Refresh the warehouse, validate its tables and order features, and return all findings.

    Findings never stop the pipeline. A failing step raises, so later steps do not run.
    """
    warehouse = refresh_and_open_warehouse(
        spark, source, output, csv_output, infer_types
    )
    log = validation.get_log_folder(warehouse, log)
    row_count_finding = validation.make_finding(
        F.col("table_name"), "row_count", validation.WHOLE_TABLE, F.col("row_count")
    )
    row_counts = validation.select_findings(
        count_table_rows(warehouse.tables()), row_count_finding
    )
    load_findings = row_counts.unionByName(
        validation.check_undelivered(warehouse.orders)
    )
    return union_by_name(
        [
            validation.log_findings(load_findings, log),
            validation.validate_tables(spark, warehouse, log),
            validation.validate_order_features(spark, warehouse, log),
        ]
    )


def write_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the eight tables without exporting CSVs, and return their row counts."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    run_full_refresh(open_extract(spark, source), warehouse, csv_folder=None)
    return count_table_rows(warehouse.tables())


def write_csv_bundle(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite only the eight cleaned CSV outputs, and return their row counts."""
    shop_tables = open_shop(spark, source).tables()
    folder = output or new_scratch_path(spark, CLEANED_CSV_FOLDER)
    tables = {
        table.csv_name: shop_tables[table.name] for table in schemas.WAREHOUSE_TABLES
    }
    paths = {name: files.join(folder, name) for name in tables}
    run_concurrently(
        spark, [partial(write_csv, tables[name], paths[name]) for name in tables]
    )
    return count_table_rows(
        {name: read_written_csv(tables[name], paths[name]) for name in tables}
    )


def build_product_dimension(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite a standalone translated ``products_dim`` and return its rows.

    Its English category column is named differently from the warehouse's, so the two tables are
    stored separately.
    """
    folder = output or new_scratch_path(spark, "product-store")
    if files.exists(spark, files.join(folder, schemas.ORDERS_FACT.name)):
        raise ValueError(
            f"{folder} is a warehouse; the product dimension needs its own folder"
        )

    def write_products(products: DataFrame) -> DataFrame:
        renamed_df = products.withColumnRenamed(ENGLISH_CATEGORY, TRANSLATION_COLUMN)
        return replace_table(renamed_df, files.join(folder, schemas.PRODUCTS_DIM.name))

    return open_extract(spark, source).load(schemas.PRODUCTS_DIM, write_products)


def load_raw_bundle(spark: SparkSession, source: Source) -> DataFrame:
    """Read the nine raw datasets of a folder with their types, and return their control totals."""
    return compute_control_totals(open_extract(spark, source).discover_all())


def load_cleaned_tables(
    spark: SparkSession, csv_folder: str, output: str
) -> dict[str, DataFrame]:
    """Overwrite ``orders`` and ``customers`` in a separate store from the cleaned CSVs."""

    def open_cleaned_csv(table: Table) -> CsvSource:
        for name in (table.csv_name, f"{table.csv_name}.csv"):
            path = files.join(csv_folder, name)
            if files.exists(spark, path):
                return CsvSource(spark, path, table.types)
        raise FileNotFoundError(f"Input {table.csv_name} is missing from {csv_folder}")

    load_tasks = [
        partial(
            open_cleaned_csv(table).load,
            partial(replace_table, path=files.join(output, name)),
        )
        for name, table in RELOADED_TABLES.items()
    ]
    return dict(zip(RELOADED_TABLES, run_concurrently(spark, load_tasks), strict=True))


def reload_cleaned_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the cleaned orders and customers CSVs into their own store; return control totals."""
    return compute_control_totals(
        load_cleaned_tables(spark, source, output or new_scratch_path(spark, "store"))
    )
