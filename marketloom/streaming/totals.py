"""Streaming aggregates: revenue per category, the daily funnel and hourly change feed quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.orders import (
    PURCHASED_AT,
    is_approved,
    is_delivered,
    is_late,
    price_with_freight,
)
from marketloom.functions.times import (
    DAY,
    HOUR,
    SECOND,
    date_of,
    period_start,
    floor_periods_between,
)
from marketloom.operators.enrich import get_product_categories
from marketloom.operators.joins import union_by_name
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.change_feed import is_valid
from marketloom.sources.shop import Source, open_extract
from marketloom.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

MAX_ALLOWED_DELAY = DAY
FUNNEL_STAGES = ("placed_orders", "approved_orders", "delivered_orders", "late_orders")


def update_category_totals(
    totals: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``items`` to the running totals per category; unknown products get a null category.

    Items are pre-aggregated by product so that best-sellers do not skew the join.
    """
    product_totals = items.groupBy("product_id").agg(
        F.count("*").alias("items"), F.sum(price_with_freight()).alias("total_revenue")
    )
    return (
        union_by_name([totals, product_totals.join(categories, "product_id", "left")])
        .groupBy("category")
        .agg(
            F.sum("items").alias("items"), F.sum("total_revenue").alias("total_revenue")
        )
    )


def extract_funnel_stages(orders: DataFrame) -> DataFrame:
    """Explode each order row into ``day, order_id, stage``, with the index of each stage reached."""
    stage_flags = F.array(F.lit(True), is_approved(), is_delivered(), is_late())
    return (
        orders.filter(F.isnotnull("order_id") & F.isnotnull(PURCHASED_AT))
        .select(
            date_of(PURCHASED_AT).alias("day"),
            "order_id",
            F.posexplode(stage_flags).alias("stage", "reached"),
        )
        .filter("reached")
        .drop("reached")
    )


def update_funnel(funnel: DataFrame, new_events: DataFrame) -> DataFrame:
    """Add first-seen stage events to the daily funnel counts."""
    counts = new_events.groupBy(F.col("day").alias("purchase_date")).agg(
        *[
            F.count_if(F.col("stage") == i).alias(name)
            for i, name in enumerate(FUNNEL_STAGES)
        ]
    )
    sums = [F.sum(name).alias(name) for name in FUNNEL_STAGES]
    return funnel.unionByName(counts).groupBy("purchase_date").agg(*sums)


def flag_updates(updates: DataFrame) -> DataFrame:
    """Return each update's arrival day and hour, its delay, and its invalid and delayed flags."""
    return updates.select(
        date_of("received_at").alias("day"),
        period_start("received_at", HOUR).alias("window_start"),
        "update_id",
        flag(~is_valid()).alias("invalid"),
        flag(
            F.col("received_at") - F.col("changed_at") > F.lit(MAX_ALLOWED_DELAY)
        ).alias("delayed"),
        floor_periods_between("changed_at", "received_at", SECOND).alias(
            "max_delay_seconds"
        ),
    )


def update_quality_metrics(
    metrics: DataFrame, flagged_updates: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Add ``flagged_updates`` to the hourly quality metrics.

    ``new_updates`` is the subset seen for the first time; the rest count as redeliveries.
    """
    received_deltas = flagged_updates.select(
        "window_start", F.lit(1).alias("redelivered")
    )
    first_seen_deltas = new_updates.withColumns(
        {"updates": F.lit(1), "redelivered": F.lit(-1)}
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("updates", "redelivered", "invalid", "delayed")
    ]
    return (
        union_by_name([metrics, received_deltas, first_seen_deltas])
        .groupBy("window_start")
        .agg(*sums, F.max("max_delay_seconds").alias("max_delay_seconds"))
    )


def stream_category_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain revenue per category as order items arrive."""
    job = StreamJob(spark, "category_revenue", output, pace)
    totals = job.table(
        "totals", [], "category string, items bigint, total_revenue decimal(38,2)"
    )
    # Materialize the category lookup once to avoid re-aggregating products in every batch.
    categories = materialize(
        get_product_categories(open_extract(spark, source).products)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.replace(
            batch_id,
            update_category_totals(totals.read(before=batch_id), batch_df, categories),
        )

    items = job.read(source, schemas.ORDER_ITEMS).select(
        "product_id", "price", "freight_value"
    )
    job.run(items, "append", process_batch)
    return totals.read().withColumn(
        "total_revenue", F.col("total_revenue").cast("double")
    )


def stream_daily_funnel(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain distinct order counts per funnel stage and purchase day as order rows arrive."""
    job = StreamJob(spark, "daily_funnel", output, pace)
    events = extract_funnel_stages(job.read(source, schemas.ORDERS))
    event_log = job.event_log("stages_reached", events)
    counts_ddl = ", ".join(f"{stage} bigint" for stage in FUNNEL_STAGES)
    funnel = job.table("funnel", [], f"purchase_date date, {counts_ddl}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        funnel.replace(
            batch_id,
            update_funnel(
                funnel.read(before=batch_id), event_log.add(batch_id, batch_df)
            ),
        )

    job.run(events, "append", process_batch)
    return funnel.read()


def stream_feed_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly change feed quality metrics, counting invalid updates without failing."""
    job = StreamJob(spark, "feed_quality", output, pace)
    flagged_updates = flag_updates(job.read(source, schemas.ORDER_UPDATES))
    event_log = job.event_log("updates_seen", flagged_updates)
    metrics = job.table(
        "findings",
        [],
        "window_start timestamp_ntz, updates bigint, redelivered bigint, invalid bigint, "
        "delayed bigint, max_delay_seconds bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_updates = event_log.add(batch_id, batch_df)
        metrics.replace(
            batch_id,
            update_quality_metrics(
                metrics.read(before=batch_id), batch_df, new_updates
            ),
        )

    job.run(flagged_updates, "append", process_batch)
    return metrics.read()
