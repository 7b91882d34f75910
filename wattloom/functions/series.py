"""Window expressions for time series with one row per timestamp, so the time range bounds partition size."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import MICROS_PER_HOUR
from wattloom.functions.values import ColumnOrName


def lag_by_hours(
    value: ColumnOrName, hours: int, partition_col: str, epoch_micros_col: str
) -> Column:
    """Return the value exactly `hours` earlier in the same partition, or null if that row is missing.

    `epoch_micros_col` names a column produced by `to_epoch_micros`. Unlike `lag`, this uses a time
    offset, so gaps in the series never cause it to return a value from a different time.
    """
    offset = -hours * MICROS_PER_HOUR
    return F.first(value).over(
        Window.partitionBy(partition_col)
        .orderBy(epoch_micros_col)
        .rangeBetween(offset, offset)
    )


def consecutive_run_id(epoch_hours_col: str, *partition_cols: str) -> Column:
    """Assign an ID to each run of consecutive `to_epoch_hours` values in a partition (gaps and islands)."""
    return F.col(epoch_hours_col) - F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(epoch_hours_col)
    )


def overlap_group_id(partition_col: str, start_col: str, end: ColumnOrName) -> Column:
    """Assign an ID to each group of transitively overlapping intervals in a partition.

    An interval joins the current group if it starts at or before the maximum `end` of the preceding intervals.
    """
    window = Window.partitionBy(partition_col).orderBy(start_col)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.count_if(F.col(start_col) > prev_max_end).over(window)
