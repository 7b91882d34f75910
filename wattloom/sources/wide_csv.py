"""CSV I/O for settled generation: wide daily input with 24 hour columns, and hourly time series output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.sources.deliveries import ValidationResult, validate_files
from wattloom.sources.feeds import FEEDS
from wattloom.sources.storage import Paths

# Don't parse `NA` as null in the key columns: it is a valid settlement point, and as a date it is malformed.
SETTLEMENTS_FEED = replace(FEEDS["actuals_wide"], n_verbatim=2)
SERIES_SCHEMA = "dispatch_date timestamp_ntz, settlement_point string, actual double"

# Standard CSV: a header row, quotes escaped by doubling instead of with a backslash, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_wide_csv(
    spark: SparkSession, paths: Paths, multi_line: bool = False
) -> ValidationResult:
    """Read wide CSV files into accepted daily rows (numeric `h0` to `h23`) and rejected lines with reasons.

    Column order may differ between files, and extra columns are allowed. `multi_line` allows line breaks
    in quoted fields, but makes the files non-splittable, so each is read whole.
    """
    return validate_files(spark, paths, SETTLEMENTS_FEED, multi_line)


def needs_multi_line(df: DataFrame) -> bool:
    """Return whether any settlement point contains a line break, which makes the CSV output non-splittable."""
    return not df.where(F.col("settlement_point").rlike(r"[\r\n]")).isEmpty()


def append_wide(wide: DataFrame, folder: str) -> None:
    """Append `actuals_wide` rows to a directory as CSV, in the layout that `read_wide_csv` expects."""
    renamed_df = wide.select(
        *(F.col(field.name).alias(field.header) for field in SETTLEMENTS_FEED.fields)
    )
    renamed_df.hint("rebalance", "settlement_point").write.options(**CSV_OPTIONS).csv(
        folder, mode="append"
    )


def write_series(series: DataFrame, folder: str) -> None:
    """Write an hourly series as CSV, overwriting existing output. Part files sorted by name preserve row order."""
    series.write.options(**CSV_OPTIONS).csv(folder, mode="overwrite")


def read_series(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Read an hourly series written by `write_series`."""
    return (
        spark.read.schema(SERIES_SCHEMA)
        .options(**CSV_OPTIONS, multiLine=multi_line)
        .csv(folder)
    )
