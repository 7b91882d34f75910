"""Publish daily settlement files as a single hourly series."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from wattloom.operators.reshape import sort_by_time, unpivot_hours
from wattloom.sources import storage, wide_csv


class UnreadableRowError(ValueError):
    """Raised in strict mode when a row cannot be parsed."""


def publish_hourly_series(
    spark: SparkSession,
    input_paths: storage.Paths,
    output_paths: Sequence[str],
    quarantine_path: str | None = None,
    *,
    strict: bool = False,
    multi_line: bool = False,
) -> None:
    """Unpivot wide CSV to 24 rows per input row and write them, sorted by time, to each of `output_paths`.

    Lines with a malformed date or number, or the wrong number of fields, go to the Parquet table at
    `quarantine_path`, which defaults to a sibling of the first output. With `strict`, such a line fails
    the job before anything is written. The input is parsed once and the series is sorted once, regardless
    of the number of outputs.
    """
    input_paths, output_paths = storage.to_path_list(input_paths), storage.to_path_list(
        output_paths
    )
    quarantine_path = quarantine_path or f"{output_paths[0].rstrip('/')}_quarantine"
    storage.check_inputs_not_overwritten(
        spark, input_paths, [*output_paths, quarantine_path]
    )
    parsed = wide_csv.read_wide_csv(spark, input_paths, multi_line)
    with storage.cached(parsed.lines):
        if strict and (row := parsed.rejected.first()):
            raise UnreadableRowError(f"{row.reason} in the line {row.line!r}")
        storage.write_table(parsed.rejected, quarantine_path)
        with storage.cached(sort_by_time(unpivot_hours(parsed.accepted))) as series:
            storage.run_concurrently(
                spark,
                [
                    partial(wide_csv.write_series, series, folder)
                    for folder in output_paths
                ],
            )
