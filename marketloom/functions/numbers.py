"""Division and rounding helpers that never raise and are independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def truncating_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding down."""
    return truncating_divide(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(as_column(part) * 100, total)


def rounded_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer or monetary total by a count, rounding to two decimal places.

    Ties round away from zero. Rounding uses integer hundredths, because a floating-point or
    limited-scale quotient could round the wrong way near a tie.
    """
    hundredths = as_column(total).cast(MONEY_TOTAL_TYPE) * 100
    count = F.nullif(as_column(count), F.lit(0))
    rounding_offset = F.when(hundredths < 0, -1).otherwise(1) * F.abs(count)
    return truncating_divide(hundredths * 2 + rounding_offset, count * 2) / 100


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast to ``MONEY_TOTAL_TYPE``, replacing null (e.g. a sum over no rows) with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def clamped_log1p(amount: ColumnOrName) -> Column:
    """Compute ``ln(1 + amount)`` to compress long tails, clamping negative amounts to 0."""
    amount = as_column(amount)
    return F.log1p(F.when(amount < 0, 0).otherwise(amount))
