"""Unpivot daily settlement rows with 24 hour columns into hourly series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import add_hours, floor_day
from wattloom.functions.parsing import parse_date
from wattloom.functions.values import nan_to_null
from wattloom.schemas import HOUR_COLUMNS, TABLE_SCHEMAS, TIME, require_columns


def parse_dates_and_drop_invalid(wide_df: DataFrame) -> DataFrame:
    """Parse the date strings of daily rows and replace empty settlement points with null.

    Rows with a null or empty date are kept with a null date. Rows with an unparseable date are dropped.
    """
    require_columns(wide_df, TABLE_SCHEMAS["actuals_wide"], "the daily settlement rows")
    raw_date = F.col("dispatch_date")
    return wide_df.where(
        raw_date.isNull() | (raw_date == "") | parse_date(raw_date).isNotNull()
    ).withColumns(
        {
            "dispatch_date": parse_date(raw_date),
            "settlement_point": F.nullif("settlement_point", F.lit("")),
        }
    )


def unpivot_hours(daily_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each daily row into 24 rows, one per wall-clock hour. Null values and duplicates are kept."""
    exploded_df = daily_df.select(
        floor_day("dispatch_date").alias("day"),
        "settlement_point",
        *passthrough_cols,
        F.posexplode(F.array(*HOUR_COLUMNS)).alias("hour", "cell"),
    )
    return exploded_df.select(
        add_hours("day", F.col("hour")).alias("dispatch_date"),
        "settlement_point",
        nan_to_null("cell").alias("actual"),
        *passthrough_cols,
    )


def sort_by_time(hourly_df: DataFrame) -> DataFrame:
    """Sort an hourly series by time, nulls last. The extra sort keys let one hour span several partitions."""
    return hourly_df.orderBy(
        F.asc_nulls_last("dispatch_date"),
        F.asc_nulls_last("settlement_point"),
        "actual",
    )


def as_readings(hourly_df: DataFrame) -> DataFrame:
    """Rename the columns of an hourly series to those the roll-up expects."""
    return hourly_df.withColumnsRenamed(
        {"dispatch_date": TIME, "settlement_point": "bid_mapping"}
    )
