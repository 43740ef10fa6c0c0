"""Purchase sessionization, so that a split checkout is not counted as a repeat purchase."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import DAY, EPOCH, period_number, wall_clock
from marketloom.operators.joins import lookup_join, union_by_name
from marketloom.runtime import cached, materialize
from marketloom.sources import schemas
from marketloom.sources.shop import Source
from marketloom.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEY = ["customer_id", "session_start", "session_end"]
_SESSION_SCHEMA = "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint"


def sessionize(purchases: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group ``customer_id, order_id, moment`` rows into sessions with gaps of at most ``gap``.

    Timestamps are bucketed into intervals of length ``gap``, so a customer's purchases in one
    bucket always share a session. The window runs over buckets rather than purchases, so its size
    is bounded by the time range even for the most active customer.
    """
    bucketed = purchases.withColumn("slot", period_number("moment", gap))
    buckets = bucketed.groupBy("customer_id", "slot").agg(
        *_time_bounds("moment", "moment")
    )
    window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(window) <= F.lit(gap)
    session_starts = buckets.withColumn(
        "opening", F.when(is_same_session, None).otherwise(F.col("first"))
    ).select(
        "customer_id", "slot", F.max("opening").over(window).alias("session_start")
    )
    return (
        bucketed.join(session_starts, ["customer_id", "slot"])
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("moment").alias("session_end"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def recompute_sessions(
    sessions: DataFrame,
    purchases: DataFrame,
    new_purchases: DataFrame,
    gap: timedelta = SESSION_GAP,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored ``sessions`` that ``new_purchases`` may affect, and their replacements.

    ``purchases`` holds all purchases, including the new ones. Only the days covered by the new
    purchases and their sessions are scanned, and only the affected customers are re-sessionized.
    """
    event_time, start, end = map(F.col, ("moment", "session_start", "session_end"))
    customer_days = (
        _explode_by_day(new_purchases, event_time - F.lit(gap), event_time + F.lit(gap))
        .select("visit")
        .distinct()
    )
    candidate_sessions = _explode_by_day(
        sessions.filter(_build_day_overlap_filter(start, end, customer_days)),
        start,
        end,
    )
    affected_sessions = materialize(
        lookup_join(candidate_sessions, customer_days, "visit", "inner")[
            sessions.columns
        ].distinct()
    )

    time_ranges = union_by_name(
        [
            _explode_by_day(new_purchases, event_time, event_time),
            _explode_by_day(affected_sessions, start, end),
        ]
    )
    time_ranges = time_ranges.groupBy("visit").agg(*_time_bounds("first", "last"))
    candidate_purchases = purchases.filter(
        _build_day_overlap_filter(event_time, event_time, time_ranges)
    )
    affected_purchases = lookup_join(
        candidate_purchases.withColumn(
            "visit", _customer_day_key(_day_number(event_time))
        ),
        time_ranges,
        "visit",
    )
    affected_purchases = affected_purchases.filter(
        event_time.between(F.col("first"), F.col("last"))
    )
    return affected_sessions, sessionize(
        affected_purchases.select(*purchases.columns), gap
    )


def _explode_by_day(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per day from ``start`` to ``end``.

    Adds the time bounds as ``first`` and ``last``, and the customer-day key as ``visit``.
    """
    customer_day = F.explode(
        F.transform(F.sequence(_day_number(start), _day_number(end)), _customer_day_key)
    )
    return df.withColumns({"first": start, "last": end}).withColumn(
        "visit", customer_day
    )


def _customer_day_key(day: Column) -> Column:
    return F.struct("customer_id", day.alias("day"))


def _day_number(timestamp: Column) -> Column:
    return period_number(timestamp, DAY)


def _build_day_overlap_filter(
    start: Column, end: Column, customer_days: DataFrame
) -> Column:
    """Build a filter for time ranges that overlap any day in ``customer_days``.

    Days are inlined as literals to allow predicate pushdown. Their number is bounded by the date
    range, and consecutive days are merged into ranges.
    """

    def overlaps_days(days: list[int]) -> Column:
        if days[-1] - days[0] >= len(days):
            return overlaps_days(days[: len(days) // 2]) | overlaps_days(
                days[len(days) // 2 :]
            )
        lower_bound, upper_bound = (
            wall_clock(EPOCH) + F.lit(DAY) * day for day in (days[0], days[-1] + 1)
        )
        return (end >= lower_bound) & (start < upper_bound)

    distinct_days = sorted(
        day for (day,) in customer_days.select("visit.day").distinct().collect()
    )
    return overlaps_days(distinct_days) if distinct_days else F.lit(False)


def _time_bounds(start_column: str, end_column: str) -> tuple[Column, Column]:
    return F.min(start_column).alias("first"), F.max(end_column).alias("last")


def stream_purchase_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's shopping sessions; a late-arriving order may merge two of them.

    Spark's session windows either drop late rows or emit every session in every batch, and they
    sort all of a customer's rows in one task. Here each batch recomputes only affected sessions.
    """
    job = StreamJob(spark, "purchase_sessions", output, pace)
    purchase_stream = (
        job.read(source, schemas.ORDERS)
        .select("customer_id", "order_id", F.col(PURCHASED_AT).alias("moment"))
        .dropna()
    )
    purchases = job.table("purchases", [], purchase_stream.schema)
    sessions = job.table("sessions", _SESSION_KEY, _SESSION_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sorting lets later scans skip irrelevant time ranges using Parquet statistics.
        purchases.write(batch_id, batch_df.sortWithinPartitions("moment"))
        if batch_id == 0:
            sessions.write(batch_id, sessionize(batch_df))
            return
        affected, recomputed = recompute_sessions(
            sessions.read(before=batch_id), purchases.read(), batch_df
        )
        with cached(recomputed):
            sessions.write(
                batch_id,
                recomputed,
                deleted=affected.join(recomputed, _SESSION_KEY, "left_anti"),
            )

    job.run(purchase_stream, "append", process_batch)
    return sessions.read()
