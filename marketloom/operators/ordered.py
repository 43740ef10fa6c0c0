"""Running totals, ranks and other window aggregates over groups of any size.

A window function sorts a whole group in one task. ``with_window_aggregates`` range-partitions
the rows into roughly equal partitions, applies the window within each partition, and then merges
in the partial aggregates from the group's other partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName
from marketloom.runtime import materialize

LARGE_GROUP_ROWS = 100_000

_SAMPLE_ROWS_PER_LARGE_GROUP = 200
_SLICE_COLUMN = "_slice"


class WindowAggregate(NamedTuple):
    """An aggregate over the preceding rows of a group, or over the whole group.

    ``combine`` merges the nullable value carried across partitions with a partition's local result.
    ``empty`` is the default value for an empty window frame.
    """

    column: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[str, str], Column]
    empty: int | None = None
    whole_group: bool = False


def sum_preceding(column: ColumnOrName) -> WindowAggregate:
    """Sum over strictly preceding rows, giving 0 for the first row."""
    return WindowAggregate(column, F.sum, _add_carry, empty=0)


def count_preceding() -> WindowAggregate:
    """Count the strictly preceding rows."""
    return sum_preceding(F.lit(1))


def max_preceding(column: ColumnOrName) -> WindowAggregate:
    """Take the maximum over strictly preceding rows, or null if there are none."""
    return WindowAggregate(column, F.max, F.greatest)


def min_preceding(column: ColumnOrName) -> WindowAggregate:
    """Take the minimum over strictly preceding rows, or null if there are none."""
    return WindowAggregate(column, F.min, F.least)


def sum_over_group(column: ColumnOrName) -> WindowAggregate:
    """Sum over all rows of the group."""
    return WindowAggregate(column, F.sum, F.coalesce, whole_group=True)


def has_large_group(rows: DataFrame, key: str) -> bool:
    """Estimate whether any key, including null, has too many rows for a single task.

    The result only selects between two exact, equivalent execution strategies, so a random sample
    is sufficient and keeps the shuffle small. The probability of missing a group above the limit
    is below 1e-14.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_LARGE_GROUP / LARGE_GROUP_ROWS)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    return (
        sample_counts.filter(F.col("count") > LARGE_GROUP_ROWS * fraction / 2).count()
        > 0
    )


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, WindowAggregate],
    split: bool = True,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` should break any ties that affect the result. Without keys, all rows form one group.
    Pass ``split=False`` only when ``has_large_group`` has shown that every group is small; it gives
    the same result with one fewer shuffle.
    """
    if not split:
        return _apply_window_aggregates(rows, keys, order_by, aggregates)

    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    repartitioned = rows.repartitionByRange(*keys, *order_by)
    materialized = materialize(
        repartitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    window_keys = [*keys, _SLICE_COLUMN]
    local = _apply_window_aggregates(
        materialized, window_keys, order_by, aggregates
    ).withColumn("_piece", F.struct(*window_keys))

    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    partials = materialized.groupBy(*window_keys).agg(
        *[agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items()]
    )
    carry_aggs = {
        carry_cols[name]: agg._replace(column=name) for name, agg in aggregates.items()
    }
    carried = (
        _apply_window_aggregates(
            partials,
            keys,
            [_SLICE_COLUMN],
            {**carry_aggs, "_pieces": sum_over_group(F.lit(1))},
        )
        .filter(F.col("_pieces") > 1)
        .select(F.struct(*window_keys).alias("_piece"), *carry_cols.values())
    )
    # Broadcast at most two rows per partition: only its first and last groups can cross a boundary.
    return (
        local.join(F.broadcast(carried), "_piece", "left")
        .withColumns(
            {
                name: agg.combine(carry_cols[name], name)
                for name, agg in aggregates.items()
            }
        )
        .drop("_piece", _SLICE_COLUMN, *carry_cols.values())
    )


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    columns = {}
    for name, agg in aggregates.items():
        frame_end = Window.unboundedFollowing if agg.whole_group else -1
        value = agg.aggregate(agg.column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        columns[name] = F.coalesce(value, F.lit(agg.empty))
    return rows.withColumns(columns)


def _add_carry(carried: str, local: str) -> Column:
    return F.col(local) + F.coalesce(carried, F.lit(0))
