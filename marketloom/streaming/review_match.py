"""Streaming join of deliveries to their subsequent reviews."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.orders import DELIVERED_AT
from marketloom.functions.times import date_of, period_number
from marketloom.operators.joins import SALTS_PER_CORE, lookup_join, union_by_name
from marketloom.sources import schemas
from marketloom.sources.shop import Source
from marketloom.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

REVIEW_WINDOW = timedelta(days=7)
DELIVERIES_PER_TASK = 256

_DELIVERY_COLUMNS = ["order_id", "delivered_at"]
_REVIEW_COLUMNS = ["review_id", "review_score", "answered_at"]


def union_deliveries_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union delivery and review events, filling missing columns with nulls, and add ``day``."""
    deliveries = orders.withColumnRenamed(DELIVERED_AT, "delivered_at").select(
        *_DELIVERY_COLUMNS
    )
    review_events = reviews.withColumnRenamed("review_answer_timestamp", "answered_at")
    return (
        union_by_name([deliveries, review_events.select("order_id", *_REVIEW_COLUMNS)])
        .withColumn("day", date_of(F.coalesce("delivered_at", "answered_at")))
        .filter(F.isnotnull("order_id") & F.isnotnull("day"))
    )


def match_reviews(deliveries: DataFrame, reviews: DataFrame, how: str) -> DataFrame:
    """Join deliveries to the reviews answered within ``REVIEW_WINDOW`` after delivery.

    Both inputs may contain mixed events; each is filtered to its own event type.

    The week is part of the join key, so a hot order id is spread over many keys, and a review is
    compared only with deliveries from the same or the previous week. Keys that are still skewed
    are salted: their deliveries are split across tasks and their reviews are replicated.
    """

    def build_join_key(week: Column) -> Column:
        return F.struct("order_id", week.alias("week"))

    delivery_week, review_week = (
        period_number(column, REVIEW_WINDOW)
        for column in ("delivered_at", "answered_at")
    )
    delivered = deliveries.filter(F.isnotnull("delivered_at")).select(
        build_join_key(delivery_week).alias("key"), *_DELIVERY_COLUMNS
    )
    review_events = reviews.filter(F.isnotnull("answered_at")).select(
        F.explode(
            F.array(build_join_key(review_week - 1), build_join_key(review_week))
        ).alias("key"),
        *_REVIEW_COLUMNS
    )
    delivered, review_events = _salt_skewed_keys(delivered, review_events)
    review_delay = F.col("answered_at") - F.col("delivered_at")
    join_conditions = [
        F.col("key") == F.col("met"),
        review_delay.between(F.lit(timedelta(0)), F.lit(REVIEW_WINDOW)),
    ]
    matched = delivered.join(
        review_events.withColumnRenamed("key", "met"), join_conditions, how
    )
    return matched.select(*_DELIVERY_COLUMNS, *_REVIEW_COLUMNS)


def _salt_skewed_keys(
    delivered: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed join keys. AQE detects skew by byte size, so it misses these small partitions."""
    salts_per_key = F.ceil(F.count("*") / DELIVERIES_PER_TASK).alias("salts")
    skewed_keys = delivered.groupBy("key").agg(salts_per_key).filter("salts > 1")
    if skewed_keys.isEmpty():
        return delivered, reviews
    num_salts = F.coalesce("salts", F.lit(1))
    num_partitions = (
        SALTS_PER_CORE * delivered.sparkSession.sparkContext.defaultParallelism
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = lookup_join(df, skewed_keys, "key").withColumn("salt", salt)
        return salted.withColumn("key", F.struct("key", "salt")).repartition(
            num_partitions, "key"
        )

    delivery_salt = F.pmod(F.xxhash64("delivered_at"), num_salts)
    return add_salt(delivered, delivery_salt), add_salt(
        reviews, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def stream_delivery_review_match(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of deliveries left-joined to their reviews.

    A stream-stream outer join would need a watermark, which drops late rows and delays recent
    ones. Instead, an unmatched delivery is written immediately with null review columns, and that
    row is deleted when a matching review arrives.
    """
    job = StreamJob(spark, "delivery_review_match", output, pace)
    orders = job.read(source, schemas.ORDERS)
    reviews = job.read(source, schemas.REVIEWS)
    events = union_deliveries_and_reviews(orders, reviews)
    event_log = job.event_log("events", events)
    matches = job.table(
        "matches", [*_DELIVERY_COLUMNS, *_REVIEW_COLUMNS], events.drop("day").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = event_log.add(batch_id, batch_df)
        prior_events = event_log.earlier(batch_id, new_events, REVIEW_WINDOW.days)
        new_delivery_matches = match_reviews(
            new_events, new_events.unionByName(prior_events), "left"
        )
        prior_delivery_matches = match_reviews(prior_events, new_events, "inner")
        stale_unmatched = (
            prior_delivery_matches.select(*_DELIVERY_COLUMNS)
            .distinct()
            .to(new_events.schema)
        )
        matches.write(
            batch_id,
            new_delivery_matches.union(prior_delivery_matches),
            stale_unmatched,
        )

    job.run(events, "append", process_batch)
    return matches.read()
