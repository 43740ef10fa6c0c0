"""Column expressions for per-row array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value only once.

    Spark would otherwise re-evaluate an expression at every use, and per element inside a lambda.
    """
    names = [f"value_{i}" for i in range(len(values))]
    bindings = F.struct(
        *[value.alias(name) for value, name in zip(values, names, strict=True)]
    )
    return F.transform(
        F.array(bindings), lambda row: body(*[row[name] for name in names])
    )[0]


def power_of_two(exponent: Column) -> Column:
    """Return ``1 << exponent`` as a 64-bit integer."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima over an array of non-negative numbers.

    Appending to an array copies it, so this uses a Hillis-Steele scan: a logarithmic number of
    passes, with the stride doubling on each pass.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = power_of_two(step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(scan, numbers)
