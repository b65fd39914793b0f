"""Operators that depend on the order of rows within a group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row with the same keys.

    Equivalent to ``lag``, for groups too large for one task. Rows are evenly range-partitioned, so
    a large group spans many partitions. Each partition is processed independently, then the group's
    first row in each partition is filled from the last row of the preceding partition. Partition
    boundaries do not affect the result. ``order_by`` must be unique within a group.
    """
    ranged = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    values = F.struct(*columns)
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.row_number().over(local_window) == 1
    lagged = ranged.withColumns(
        {
            "previous": F.lag(values).over(local_window),
            "_slice_end": F.when(is_first, F.last(values).over(full_frame)),
        }
    )
    # A group's first rows share a null salt, and so a window. Other rows are salted by partition ID.
    salt = F.when(F.isnotnull("previous"), F.col("_slice"))
    previous_end = F.lag("_slice_end").over(
        Window.partitionBy(*keys, salt).orderBy("_slice")
    )
    previous = F.coalesce("previous", previous_end)
    return lagged.withColumn("previous", previous).drop("_slice", "_slice_end")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_next_start: Callable[[Column], Column],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge overlapping or nearby intervals per key, summing ``sum_columns``.

    Each key's intervals are sorted in one task, so pre-aggregate them to at most one per day to
    keep their count bounded by the date range.

    Args:
        max_next_start: Maps an interval's end to the latest start that can still merge with it.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = F.when(F.col(start) <= max_next_start(previous_max_end), 0).otherwise(1)
    numbered = spans.withColumn("_opens", is_new).withColumn(
        "_span", F.sum("_opens").over(window)
    )
    totals = [F.sum(name).alias(name) for name in sum_columns]
    grouped = numbered.groupBy(*keys, "_span")
    return grouped.agg(F.min(start).alias(start), F.max(end).alias(end), *totals).drop(
        "_span"
    )
