"""Column helpers for handling missing values and normalizing manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Feeds use both for missing values, but aggregates only ignore null."""
    return F.nanvl(value, F.lit(None))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate: sum the values, ignoring null and NaN. Return 0 if all values are missing."""
    return null_to_zero(F.sum(nan_to_null(value)))


def normalize_name(name: ColumnOrName) -> Column:
    """Uppercase a substation name for case-insensitive comparison, preserving whitespace."""
    return F.upper(name)
