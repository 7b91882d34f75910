"""Wall-clock arithmetic on TIMESTAMP_NTZ columns.

Every market day has 24 hours. This module avoids `date_trunc`, `unix_timestamp` and `timestamp_diff`
because they use the session time zone and give incorrect results around daylight saving transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.values import ColumnOrName, column

MICROS_PER_HOUR = 3_600_000_000
HOURS_PER_WEEK = 168
EPOCH = "1970-01-01"

TimeLike = date | str


def wall_time(moment: TimeLike) -> Column:
    """Create a TIMESTAMP_NTZ literal from a date, naive datetime or ISO string."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def floor_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the start of the day."""
    return to_calendar_date(timestamp).cast("timestamp_ntz")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.date_sub(
        to_calendar_date(timestamp), F.weekday(to_calendar_date(timestamp))
    )


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return column(timestamp) + F.expr("INTERVAL 1 HOUR") * hours


def floor_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return add_hours(floor_day(timestamp), F.hour(timestamp))


def is_whole_hour(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp falls exactly on an hour boundary."""
    return column(timestamp) == floor_hour(timestamp)


def to_epoch_hours(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the epoch, so consecutive hours differ by 1."""
    return F.unix_date(to_calendar_date(timestamp)).cast("long") * 24 + F.hour(
        timestamp
    )


def from_epoch_hours(epoch_hours: ColumnOrName) -> Column:
    """Convert hours since the epoch (see `to_epoch_hours`) to a timestamp."""
    return add_hours(wall_time(EPOCH), column(epoch_hours))


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to exact microseconds since the epoch, for range frames and time steps."""
    seconds = (column(timestamp) - wall_time(EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch_micros(epoch_micros: ColumnOrName) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return wall_time(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * column(epoch_micros)
