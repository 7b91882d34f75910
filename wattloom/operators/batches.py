"""Split a table into batches by arrival time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import wall_time


def filter_time_range(
    df: DataFrame, time_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows from `start` (exclusive) to `end` (inclusive). `None` leaves that side unbounded."""
    if start is not None:
        df = df.where(F.col(time_col) > wall_time(start))
    if end is not None:
        df = df.where(F.isnull(time_col) | (F.col(time_col) <= wall_time(end)))
    return df


def split_into_time_batches(
    df: DataFrame, time_col: str, n_batches: int
) -> list[tuple[datetime | None, DataFrame]]:
    """Split into up to `n_batches` equal intervals of `time_col`, as ordered `(end time, batch)` pairs.

    Every row is in exactly one batch, and rows with a null timestamp go in the first. If no row has a
    timestamp, there is a single batch whose end time is `None`.
    """
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return [(None, df)]
    end_times = sorted(
        {
            max_time - (max_time - min_time) * remaining // n_batches
            for remaining in range(n_batches)
        }
    )
    return [
        (end, filter_time_range(df, time_col, start, end))
        for start, end in zip([None, *end_times], end_times)
    ]
