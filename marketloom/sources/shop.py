"""Resolve a job's ``source``, which is either a directory path or an existing ``Shop``."""

from pyspark.sql import SparkSession

from marketloom.sources.extract import Extract
from marketloom.sources.star_schema import Shop
from marketloom.sources.warehouse import Warehouse

Source = str | Shop


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Open the tables at ``source``, which may be a warehouse or a raw extract."""
    if isinstance(source, Shop):
        return source
    warehouse = Warehouse(spark, source)
    return warehouse if warehouse.exists() else Extract(spark, source)


def open_extract(spark: SparkSession, source: Source) -> Extract:
    """Open the raw datasets at ``source``."""
    if isinstance(source, Warehouse):
        raise TypeError("This job reads raw datasets, not a warehouse")
    return source if isinstance(source, Extract) else Extract(spark, source)
