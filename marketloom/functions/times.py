"""Date and time arithmetic on timezone-naive timestamps.

Timestamps are ``timestamp_ntz`` and are never converted to instants, so results are independent
of the session time zone and daylight saving time.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.functions.numbers import floor_divide, truncating_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def wall_clock(moment: date) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime, or from a date at start of day."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_timestamp_ntz(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse an ISO-style timestamp. Malformed input raises if ``strict``, else becomes null."""
    text = as_column(text)
    return text.cast("timestamp_ntz") if strict else text.try_cast("timestamp_ntz")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional units."""
    return _microseconds_between(start, end) / (unit // MICROSECOND)


def floor_periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Count the periods from ``start`` to ``end``, rounding down."""
    return floor_divide(_microseconds_between(start, end), period // MICROSECOND)


def floor_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour periods, rounding down: 23:00 to 01:00 gives 0, minus one hour gives -1."""
    return floor_periods_between(start, end, DAY)


def ceil_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour periods, rounding up: positive if and only if ``end`` is after ``start``."""
    return -floor_days_between(end, start)


def period_number(moment: ColumnOrName, period: timedelta) -> Column:
    """Return the index, from the Unix epoch, of the fixed-length period containing ``moment``."""
    return floor_periods_between(wall_clock(EPOCH), moment, period)


def period_start(moment: ColumnOrName, period: timedelta) -> Column:
    """Round ``moment`` down to a multiple of ``period``, e.g. the start of the hour."""
    return wall_clock(EPOCH) + F.lit(period) * period_number(moment, period)


def date_of(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(date_of(moment), "month")


def format_month(moment: ColumnOrName) -> Column:
    """Format a timestamp as year and month, e.g. ``2024-02``."""
    return F.date_format(month_start(moment), "yyyy-MM")


def month_number(moment: ColumnOrName) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    calendar_date = date_of(moment)
    return F.year(calendar_date) * 12 + F.month(calendar_date)


def within_dates(moment: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check whether ``moment`` is in the inclusive date range; always true if a bound is None.

    Comparing the raw timestamp with literals allows predicate pushdown into Parquet scans.
    """
    if start is None or end is None:
        return F.lit(True)
    lower_bound = datetime.combine(start, datetime.min.time())
    upper_bound = datetime.combine(end, datetime.max.time())
    return as_column(moment).between(wall_clock(lower_bound), wall_clock(upper_bound))


def _microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return truncating_divide(as_column(end) - as_column(start), F.lit(MICROSECOND))
