"""Customer dimension for maps and mailings, with one normalized address per ``customer_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.places import clean_city, clean_state, pad_zip_prefix
from marketloom.operators.joins import lookup_join
from marketloom.reports.geography import summarize_zip_prefixes
from marketloom.runtime import new_scratch_path
from marketloom.sources import files
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.shop import Source, open_shop

ADDRESS_TABLE = "customer_addresses"

_ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def select_best_addresses(customers: DataFrame) -> DataFrame:
    """Return each account's most complete address, normalized. All fields come from the same row."""
    completeness = sum(flag(F.isnotnull(column)) for column in _ADDRESS_COLUMNS)
    return (
        customers.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.max(F.struct(completeness, *_ADDRESS_COLUMNS)).alias("best"))
        .select(
            "customer_id",
            pad_zip_prefix("best.customer_zip_code_prefix").alias("zip_prefix"),
            clean_city("best.customer_city").alias("own_city"),
            clean_state("best.customer_state").alias("own_state"),
        )
    )


def enrich_addresses(addresses: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Add coordinates and fill in a missing city or state from the ZIP prefix lookup.

    ``state_conflict`` flags addresses whose state differs from the state of their ZIP prefix.
    """
    has_state_conflict = F.coalesce(F.col("own_state") != F.col("state"), F.lit(False))
    return lookup_join(addresses, zip_lookup, "zip_prefix").select(
        "customer_id",
        "zip_prefix",
        F.coalesce("own_city", "city").alias("city"),
        F.coalesce("own_state", "state").alias("state"),
        "lat",
        "lng",
        has_state_conflict.alias("state_conflict"),
    )


def customer_addresses(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite and return the address table, with one normalized, geocoded address per account."""
    shop = open_shop(spark, source)
    zip_lookup = summarize_zip_prefixes(shop.geolocation)
    path = files.join(output or new_scratch_path(spark, "addresses"), ADDRESS_TABLE)
    return replace_table(
        enrich_addresses(select_best_addresses(shop.customers), zip_lookup), path
    )
