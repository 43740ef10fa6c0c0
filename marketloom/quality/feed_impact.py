"""Dry-run impact analysis of merging the change feed into the orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.quality.validation import WHOLE_TABLE
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.change_feed import ORDER_FIELDS, is_upsert, get_latest_updates
from marketloom.sources.shop import Source, open_extract, open_shop


def count_merge_effects(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the effects of merging updates into orders, as ``column_name, effect, row_count``.

    Row-level effects are ``inserted``, ``replaced`` and ``deleted``. Replaced rows can also have
    the column-level effects ``filled``, ``changed`` and ``cleared``.
    """
    latest_updates = materialize(get_latest_updates(updates))
    incoming_df = latest_updates.select(
        "order_id", "action", F.struct(*ORDER_FIELDS).alias("new")
    )
    effects = {
        WHOLE_TABLE: F.when(is_upsert(), "replaced").otherwise("deleted"),
        **{
            column: F.when(is_upsert(), _classify_column_change(column))
            for column in ORDER_FIELDS
        },
    }
    effect_by_column = F.map_from_arrays(
        F.lit(list(effects)), F.array(*effects.values())
    )
    matched_effects = orders.join(incoming_df, "order_id").select(
        F.explode(effect_by_column).alias("column_name", "effect")
    )
    existing_ids = orders.select("order_id").distinct()
    inserts = latest_updates.filter(is_upsert()).join(
        existing_ids, "order_id", "left_anti"
    )
    return (
        matched_effects.filter(F.isnotnull("effect"))
        .union(inserts.select(F.lit(WHOLE_TABLE), F.lit("inserted")))
        .groupBy("column_name", "effect")
        .agg(F.count("*").alias("row_count"))
    )


def _classify_column_change(column: str) -> Column:
    old, new = F.col(column), F.col("new")[column]
    return (
        F.when(old != new, "changed")
        .when(old.isNull() & new.isNotNull(), "filled")
        .when(old.isNotNull() & new.isNull(), "cleared")
    )


def merge_impact(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Dry-run the change feed at ``source`` to catch updates that would erase stored values.

    The feed is compared with the orders in ``warehouse`` if given, otherwise with the extract's.
    """
    updates = open_extract(spark, source).read(schemas.ORDER_UPDATES)
    return count_merge_effects(open_shop(spark, warehouse or source).orders, updates)
