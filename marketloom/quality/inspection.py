"""Exploratory data profiling: schemas, sample rows, value counts and summary statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.distributions import count_values, unpivot_columns
from marketloom.operators.joins import union_by_name
from marketloom.operators.profiling import profile_columns
from marketloom.operators.quantiles import summarize
from marketloom.operators.ranking import PREVIEW_ROWS, get_preview_rows
from marketloom.runtime import run_concurrently
from marketloom.sources import files, schemas
from marketloom.sources.csv_files import CsvSource, infer_column_types
from marketloom.sources.shop import Source, open_extract, open_shop

CATEGORICAL_COLUMNS = {
    schemas.ORDERS: ("order_status",),
    schemas.PAYMENTS: ("payment_type",),
    schemas.CUSTOMERS: ("customer_state", "customer_city"),
    schemas.SELLERS: ("seller_state",),
    schemas.PRODUCTS: ("product_category_name",),
}


def get_declared_type(dataset: str, column: str) -> str | None:
    """Return the declared type that overrides inference for a raw column, if any.

    IDs and zip prefixes are strings to preserve leading zeros. ``order_item_id`` is excluded
    because it is a sequence number.
    """
    if column.endswith(("_id", "_prefix")) and column != "order_item_id":
        return schemas.STRING
    if (
        dataset == schemas.ORDERS.name
        and schemas.ORDERS.types.get(column) == schemas.TIMESTAMP
    ):
        return schemas.TIMESTAMP
    return None


def infer_raw_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the type of every column in a folder's CSV datasets, without sampling."""
    folder = open_extract(spark, source).folder

    def infer_file_schema(file_name: str) -> DataFrame:
        dataset = file_name.removesuffix(".csv")
        raw_df = CsvSource(spark, files.join(folder, file_name)).fields
        declared_types = {
            name: dtype
            for name in raw_df.columns
            if (dtype := get_declared_type(dataset, name))
        }
        return infer_column_types(raw_df, declared_types).select(
            F.lit(dataset).alias("table_name"), "*"
        )

    file_names = sorted(
        name for name in files.list_names(spark, folder) if name.endswith(".csv")
    )
    if not file_names:
        raise FileNotFoundError(
            f"{folder} has no file or folder whose name ends in .csv"
        )
    return union_by_name(
        run_concurrently(
            spark, [partial(infer_file_schema, name) for name in file_names]
        )
    )


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the type, non-null count and missing count of each column in the nine raw datasets."""
    return union_by_name(
        profile_columns(table)
        .drop("nullable")
        .select(F.lit(name).alias("table_name"), "*")
        for name, table in open_extract(spark, source).discover_all().items()
    ).select(
        "table_name",
        "column_name",
        "position",
        "data_type",
        "non_null",
        "missing",
        "row_count",
    )


def table_columns(
    spark: SparkSession, source: Source, table: str = schemas.ORDERS_VIEW
) -> DataFrame:
    """List a warehouse table's columns with position, name, type, nullability and missing count."""
    return profile_columns(open_shop(spark, source).by_name(table)).drop(
        "non_null", "row_count"
    )


def preview_rows(
    spark: SparkSession,
    source: Source,
    table: str = schemas.ORDERS_FACT.name,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return a deterministic preview of the first rows of a warehouse table."""
    return get_preview_rows(open_shop(spark, source).by_name(table), rows)


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each raw categorical value to reveal nulls and inconsistent spellings."""
    extract = open_extract(spark, source)
    return union_by_name(
        count_values(extract.read(dataset), columns)
        for dataset, columns in CATEGORICAL_COLUMNS.items()
    )


def numeric_summary_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact summary statistics for the monetary and coordinate columns."""
    shop = open_shop(spark, source)
    numeric_columns = [
        (shop.items, ["price", "freight_value"]),
        (shop.payments, ["payment_value"]),
        (shop.geolocation, ["geolocation_lat", "geolocation_lng"]),
    ]
    unpivoted_df = union_by_name(
        unpivot_columns(table, columns, "double") for table, columns in numeric_columns
    )
    column_names = F.lit(
        [column for _, columns in numeric_columns for column in columns]
    )
    columns_df = spark.range(1, numPartitions=1).select(
        F.explode(column_names).alias("column_name")
    )
    summaries = summarize(unpivoted_df, ["column_name"])
    return columns_df.join(summaries, "column_name", "left").fillna({"value_count": 0})
