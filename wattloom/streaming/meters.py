"""Streaming jobs that clean meter telemetry and detect reporting gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.clock import (
    add_hours,
    to_calendar_date,
    to_epoch_hours,
    wall_time,
)
from wattloom.functions.values import nan_to_null
from wattloom.operators.joins import union_by_name
from wattloom.schemas import TIME
from wattloom.sources import storage
from wattloom.sources.partitioned import NULL_PARTITION, PartitionedTable
from wattloom.streaming import runner

INACTIVITY_THRESHOLD_HOURS = 6
READING_COLUMNS = ["meter_id", TIME, "bid_mapping", "actual"]


def get_clean_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table of `start_cleaning`."""
    schema = f"meter_id bigint, {TIME} timestamp_ntz, bid_mapping string, actual double, received_at timestamp_ntz"
    return PartitionedTable(spark, folder, schema, to_calendar_date(TIME))


def start_cleaning(
    spark: SparkSession, inbox: str, folder: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate and append valid readings, keeping the first received no matter how late a duplicate arrives.

    Rows missing a timestamp, bid or value are written to `<folder>/quarantine` with the rejection reason.
    """
    reason = (
        F.when(F.isnull(TIME), "no time")
        .when(F.isnull("bid_mapping"), "no bid")
        .when(F.isnull(nan_to_null("actual")), "no value")
    )

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        storage.write_table(
            batch_df.dropna(subset="reason"), f"{folder}/quarantine/batch={batch_id}"
        )
        deduped_df = (
            batch_df.where(F.isnull("reason"))
            .groupBy(READING_COLUMNS)
            .agg(F.min("received_at").alias("received_at"))
        )
        get_clean_table(spark, folder).insert_missing(
            batch_id, deduped_df, READING_COLUMNS
        )

    flagged_df = runner.read_inbox_stream(spark, inbox, "actuals").withColumn(
        "reason", reason
    )
    return [
        runner.start_foreach_batch(flagged_df, clean_batch, folder, trigger_interval)
    ]


def _get_gaps_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the gaps table: closed alerts partitioned by end date, and each meter's open gap in the null partition."""
    schema = "meter_id bigint, silent_since timestamp_ntz, back_at timestamp_ntz, is_alert boolean"
    return PartitionedTable(spark, folder, schema, to_calendar_date("back_at"))


def read_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by `start_gap_monitor`. `back_at` is null while the meter is still inactive."""
    return _get_gaps_table(spark, folder).read().where("is_alert").drop("is_alert")


def find_arrival_gaps(
    arrivals_df: DataFrame, now: datetime, threshold_hours: int
) -> DataFrame:
    """Return each meter's gaps between arrivals that exceed `threshold_hours`, plus its open gap up to `now`.

    No such gap fits inside a bucket of `threshold_hours`, so each bucket is pre-aggregated to its first and
    last arrival before applying the window function. This prevents skew from high-volume meters.
    """
    buckets_df = arrivals_df.groupBy(
        "meter_id", F.floor(to_epoch_hours("received_at") / threshold_hours)
    ).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("silent_since")
    )
    is_alert = F.coalesce("back_at", wall_time(now)) > add_hours(
        "silent_since", threshold_hours
    )
    return (
        buckets_df.withColumn(
            "back_at",
            F.lead("first").over(Window.partitionBy("meter_id").orderBy("first")),
        )
        .select("meter_id", "silent_since", "back_at", is_alert.alias("is_alert"))
        .where(F.col("is_alert") | F.isnull("back_at"))
    )


def _compute_gap_updates(
    batch_df: DataFrame, table: PartitionedTable, threshold_hours: int
) -> DataFrame:
    """Recompute the partitions a micro-batch affects: the open gaps, and the dates on which it can close a gap."""
    last_seen_df = table.read([NULL_PARTITION]).select(
        "meter_id", F.col("silent_since").alias("received_at")
    )
    arrivals_df = union_by_name(
        [
            last_seen_df,
            batch_df.withColumn("batch_day", to_calendar_date("received_at")),
        ]
    )
    first_day, now = arrivals_df.agg(F.min("batch_day"), F.max("received_at")).first()
    return table.read(table.days_from(first_day)).unionByName(
        find_arrival_gaps(arrivals_df, now or datetime.min, threshold_hours)
    )


def start_gap_monitor(
    spark: SparkSession,
    inbox: str,
    folder: str,
    trigger_interval: str | None = None,
    threshold_hours: int = INACTIVITY_THRESHOLD_HOURS,
) -> list[StreamingQuery]:
    """Alert on meters inactive for more than `threshold_hours`. Rows must arrive in `received_at` order.

    The current time is the latest `received_at` across all meters, never the system clock, so a replay
    produces the same alerts.
    """
    table = _get_gaps_table(spark, folder)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        table.rewrite(
            batch_id, lambda: _compute_gap_updates(batch_df, table, threshold_hours)
        )

    arrivals_df = runner.read_inbox_stream(spark, inbox, "actuals").select(
        "meter_id", "received_at"
    )
    return [
        runner.start_foreach_batch(arrivals_df, update_alerts, folder, trigger_interval)
    ]
