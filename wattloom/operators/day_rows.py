"""Pivot hourly series into day rows, the compact format used for shuffles and joins.

An hourly row is mostly key and timestamp. A day row stores those once, with a sum and a count for each of
its 24 hours. The pivot is a regular aggregation, so partial aggregation runs before the shuffle, and even a
hot key with millions of rows per hour is reduced to one row per day.

Timestamps are preserved exactly: 14:30 maps to hour 14 of a day row that starts at 00:30.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wattloom.functions.clock import add_hours, floor_day
from wattloom.functions.values import nan_to_null, null_to_zero
from wattloom.schemas import HOUR_COLUMNS, TIME

DAY_START = "day_start"
# A sum is null for an hour with no rows, and 0 if all its values are null. Counts exclude null values.
SUM_COLUMNS = tuple(f"sum_{hour}" for hour in range(24))
COUNT_COLUMNS = tuple(f"count_{hour}" for hour in range(24))


def _group_by_day(
    df: DataFrame, keys: Sequence[str], value: str, *extra_cols: str
) -> GroupedData:
    hour = F.hour(TIME).alias("hour")
    value = nan_to_null(value).alias("value")
    valid_df = df.where(F.isnotnull(TIME)).select(*keys, *extra_cols, TIME, hour, value)
    return valid_df.groupBy(*keys, add_hours(TIME, -F.col("hour")).alias(DAY_START))


def _hourly_aggregates(agg_expr: str) -> list[Column]:
    return [F.expr(f"{agg_expr} FILTER (WHERE hour = {hour})") for hour in range(24)]


def pivot_to_day_rows(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Pivot a feed into day rows grouped by `keys`. Rows with a null timestamp are dropped."""
    agg_exprs = _hourly_aggregates("sum(nvl(value, 0))") + _hourly_aggregates(
        "count(value)"
    )
    return (
        _group_by_day(df, keys, value_col)
        .agg(*agg_exprs)
        .toDF(*keys, DAY_START, *SUM_COLUMNS, *COUNT_COLUMNS)
    )


def pivot_to_weighted_day_rows(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Pivot like `pivot_to_day_rows`, weighting the sums and counts by each row's `weight`."""
    agg_exprs = _hourly_aggregates("sum(nvl(value, 0) * weight)") + _hourly_aggregates(
        "sum(nvl2(value, weight, 0))"
    )
    return (
        _group_by_day(df, keys, value_col, "weight")
        .agg(*agg_exprs)
        .toDF(*keys, DAY_START, *SUM_COLUMNS, *COUNT_COLUMNS)
    )


def aggregate_day_arrays(
    feed: DataFrame, key: str, value_col: str, agg_func: str
) -> DataFrame:
    """Apply the SQL aggregate `agg_func`, such as `max`, to each hour, returning one array per key and day."""
    grouped = _group_by_day(feed.where(F.isnotnull(key)), [key], value_col)
    return grouped.agg(
        F.array(_hourly_aggregates(f"{agg_func}(value)")).alias(value_col)
    )


def from_wide(wide_df: DataFrame, day_col: str, *keys: Column) -> DataFrame:
    """Convert wide-format rows with `day_col` and the columns `h0` to `h23` into day rows."""
    return wide_df.dropna(subset=day_col).select(
        *keys,
        floor_day(day_col).alias(DAY_START),
        *(
            null_to_zero(nan_to_null(hour_col)).alias(name)
            for hour_col, name in zip(HOUR_COLUMNS, SUM_COLUMNS)
        ),
        *(
            nan_to_null(hour_col).isNotNull().cast("long").alias(name)
            for hour_col, name in zip(HOUR_COLUMNS, COUNT_COLUMNS)
        ),
    )


def reaggregate(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regroup day rows by `keys`, weighting the sums and counts by each row's `weight`."""
    return daily_df.groupBy(*keys, DAY_START).agg(
        *(
            F.expr(f"sum({name} * weight) AS {name}")
            for name in SUM_COLUMNS + COUNT_COLUMNS
        )
    )


def sums_array() -> Column:
    """Return a day row's sums as an array indexed by hour."""
    return F.array(*SUM_COLUMNS)


def counts() -> Column:
    """Return a day row's value counts as an array indexed by hour, with null for hours with no rows."""
    return F.array(
        *(
            F.expr(f"nvl2({sum_col}, {count_col}, NULL)")
            for sum_col, count_col in zip(SUM_COLUMNS, COUNT_COLUMNS)
        )
    )


def means() -> Column:
    """Return a day row's means as an array indexed by hour, with null for hours with no values."""
    return F.array(*map(F.try_divide, SUM_COLUMNS, COUNT_COLUMNS))


def explode_to_hours(
    daily_df: DataFrame, keys: Sequence[str], arrays: Mapping[str, Column]
) -> DataFrame:
    """Explode each day row into 24 hourly rows, with one column per entry in `arrays`."""
    hourly_df = daily_df.withColumns(arrays).withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return hourly_df.select(
        add_hours(DAY_START, F.col("hour")).alias(TIME),
        *keys,
        *(F.get(name, "hour").alias(name) for name in arrays),
    )


def aggregate_hourly(
    feed: DataFrame, key: str, value_col: str, agg_func: str
) -> DataFrame:
    """Explode `aggregate_day_arrays` to one row per key and timestamp with a non-null value, partitioned by key."""
    daily_df = aggregate_day_arrays(feed, key, value_col, agg_func).repartition(key)
    return explode_to_hours(daily_df, [key], {value_col: F.col(value_col)}).dropna(
        subset=value_col
    )
