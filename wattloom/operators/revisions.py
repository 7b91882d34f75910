"""Deduplicate resent, corrected and reissued rows to their latest version.

The latest version is selected as the maximum of a struct, so partial aggregation runs before the shuffle,
and deduplicating incrementally gives the same result as deduplicating all rows at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import floor_day
from wattloom.functions.values import nan_to_null
from wattloom.schemas import TIME

METER_HOUR_KEY = ("meter_id", TIME)


def as_versions(actuals: DataFrame) -> DataFrame:
    """Convert each reading with a non-null timestamp into a standalone version record for its meter-hour."""
    return actuals.dropna(subset=TIME).select(
        "meter_id",
        TIME,
        "bid_mapping",
        nan_to_null("actual").alias("actual"),
        "received_at",
        F.col("received_at").alias("first_received_at"),
    )


def latest_versions(
    versions: DataFrame, keys: Sequence[str] = METER_HOUR_KEY
) -> DataFrame:
    """Keep the last received row per meter and timestamp, breaking ties by greatest value, then greatest bid.

    `keys` may also include columns derived from the meter and timestamp, such as the day.
    """
    return (
        versions.groupBy(*keys)
        .agg(
            F.max(F.struct("received_at", "actual", "bid_mapping")).alias("latest"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("*", "latest.*")
        .select(versions.columns)
    )


def get_latest_readings(actuals: DataFrame) -> DataFrame:
    """Return the latest reading for each meter-hour, after all corrections."""
    return latest_versions(as_versions(actuals))


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the last issued non-null forecast per unit and timestamp, breaking ties by greatest value."""
    return (
        forecasts.dropna(subset=[TIME, "unit_id", "renew_forecast"])
        .groupBy(TIME, "unit_id")
        .agg(F.max(F.struct("issued_at", "renew_forecast")).alias("latest"))
        .select(TIME, "unit_id", "latest.renew_forecast", "latest.issued_at")
    )


def get_day_ahead_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecasts issued before the start of their target day."""
    return get_latest_forecasts(forecasts.where(F.col("issued_at") < floor_day(TIME)))
