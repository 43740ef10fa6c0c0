"""Deduplicate a stream's events against its full history without using the state store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.sources.batch_table import BatchTable


class EventLog:
    """An append-only table of a stream's distinct rows, which must have a date column ``day``.

    Without a watermark, Spark's built-in deduplication and stream joins keep every row in the state
    store and send all duplicates of a row to one task. Here, duplicates are reduced before the
    shuffle, history is stored in Parquet, and each batch reads only the days its own rows cover.
    """

    def __init__(self, table: BatchTable):
        self._table = table

    def add(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Append and return the batch's distinct events that are not in any earlier batch."""
        new_events = events.distinct()
        if batch_id > 0:
            event_key = F.struct(*events.columns).alias("_event")
            seen_events = self.earlier(batch_id, events).select(event_key)
            new_events = (
                new_events.select("*", event_key)
                .join(seen_events, "_event", "left_anti")
                .drop("_event")
            )
        # Sorting by day lets later scans skip other days using Parquet statistics.
        self._table.write(batch_id, new_events.sortWithinPartitions("day"))
        return self._table.added(batch_id)

    def earlier(
        self, batch_id: int, events: DataFrame, within_days: int = 0
    ) -> DataFrame:
        """Return events from earlier batches that are within ``within_days`` of a day in ``events``."""
        history = self._table.read(before=batch_id)
        if batch_id == 0:
            return history
        return history.filter(_build_day_filter(events, within_days))


def _build_day_filter(events: DataFrame, within_days: int) -> Column:
    """Build a filter on literal dates to enable predicate pushdown.

    Only distinct days are collected, so the date range bounds the size of the list.
    """
    epoch_day = F.unix_date("day")
    nearby_days = F.explode(
        F.sequence(epoch_day - within_days, epoch_day + within_days)
    )
    days = events.select("day").distinct().select(nearby_days).distinct().collect()
    date_literals = ", ".join(f"date_from_unix_date({day})" for (day,) in days)
    return F.expr(f"day IN ({date_literals})") if days else F.lit(False)
