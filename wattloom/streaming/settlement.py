"""Streaming job that unpivots daily settlement files into hourly readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.clock import to_calendar_date
from wattloom.operators.reshape import as_readings, unpivot_hours
from wattloom.schemas import DAY, TIME
from wattloom.sources import deliveries, landing, storage
from wattloom.sources.wide_csv import SETTLEMENTS_FEED
from wattloom.streaming import runner


def read_hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly table written by `start_reshaping`. Filtering on `market_day` enables partition pruning."""
    schema = f"{TIME} timestamp_ntz, bid_mapping string, actual double, {DAY} date"
    return spark.read.schema(schema).parquet(f"{folder}/rows").drop("batch")


def start_reshaping(
    spark: SparkSession,
    inbox: str,
    folder: str,
    trigger_interval: str | None = None,
    multi_line: bool = False,
) -> list[StreamingQuery]:
    """Append 24 readings for each dated row of the wide CSV files in `inbox`, parsed as in `wide_csv.read_wide_csv`.

    Invalid lines and files with missing columns go to `<folder>/quarantine` without blocking valid data.
    Both outputs are partitioned by batch ID, and a retry overwrites its partition.
    """

    def reshape_batch(lines_df: DataFrame, batch_id: int) -> None:
        with storage.cached(lines_df):
            files_df = landing.with_file_ids(
                lines_df.select("path", "modified_at").distinct()
            )
            headers_df = storage.materialize(landing.with_headers(files_df), "headers")
            validation = deliveries.validate_lines(
                lines_df, headers_df, SETTLEMENTS_FEED, ["dispatch_date"]
            )
            with storage.cached(validation.lines):
                storage.write_table(
                    validation.rejected, f"{folder}/quarantine/batch={batch_id}"
                )
                readings_df = as_readings(
                    unpivot_hours(
                        validation.accepted.hint("rebalance", "dispatch_date")
                    )
                )
                storage.write_table(
                    readings_df.withColumn(DAY, to_calendar_date(TIME)),
                    f"{folder}/rows/batch={batch_id}",
                    DAY,
                )

    raw_df = spark.readStream.text(inbox, multi_line, "\n")
    return [
        runner.start_foreach_batch(
            landing.split_lines(raw_df, multi_line),
            reshape_batch,
            folder,
            trigger_interval,
        )
    ]
