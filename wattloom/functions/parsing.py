"""Strict parsers for string fields. Each returns null unless the input exactly matches its format.

A plain cast is too lenient: it trims whitespace and accepts `2024-03` as a date and `12d` as a number.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.values import ColumnOrName, column

# Strings that upstream feeds use to represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_US_DATE = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\z"
_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def missing_to_null(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~column(text).isin(*tokens), column(text))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd or M/d/yyyy format."""
    text = column(text)
    reordered = F.regexp_replace(text, _US_DATE, "$3-$1-$2")
    return (
        F.when(text.rlike(_ISO_DATE), text)
        .when(text.rlike(_US_DATE), reordered)
        .try_cast("date")
    )


def parse_hour(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format and truncate it to the hour."""
    truncated = F.concat(F.substring(text, 1, len("yyyy-MM-dd HH")), F.lit(":00:00"))
    return F.when(column(text).rlike(_ISO_TIME), truncated).try_cast("timestamp_ntz")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string of digits with an optional sign as a 64-bit integer."""
    return F.when(column(text).rlike(_INTEGER), column(text)).try_cast("bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double."""
    return F.when(column(text).rlike(_DECIMAL), column(text)).try_cast("double")
