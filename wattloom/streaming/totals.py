"""Streaming aggregation of substation totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.clock import add_hours, to_epoch_micros
from wattloom.functions.values import null_to_zero, total
from wattloom.operators.joins import join_hourly, join_lookup, union_by_name
from wattloom.operators.register import bid_links, distinct_pairs
from wattloom.operators.revisions import get_latest_forecasts
from wattloom.operators.rollup import forecast_outlook, roll_up
from wattloom.schemas import (
    SUBSTATION,
    SUBSTATION_HOUR,
    TABLE_SCHEMAS,
    TIME,
    TOTAL,
    to_ddl,
)
from wattloom.session import new_session_with_conf
from wattloom.sources import storage
from wattloom.sources.logged import ChangeLogTable
from wattloom.streaming import runner

ALLOWED_LATENESS_HOURS = 48
KEY_SCHEMA = f"{TIME} timestamp_ntz, {SUBSTATION} string"


def get_totals_table(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Return the output table of `start_totals`."""
    schema = f"{KEY_SCHEMA}, {TOTAL} double, last_received_at timestamp_ntz"
    return ChangeLogTable(spark, folder, schema, SUBSTATION_HOUR)


def _with_watermark_time(readings_df: DataFrame, lateness_hours: int) -> DataFrame:
    """Add an `event_time` column whose watermark passes an hour only after its allowed lateness has elapsed.

    A future-dated reading would advance the watermark and close hours that are still open. Spark uses the
    minimum of multiple watermarks, so such readings go through a separate branch where they cannot advance it early.
    """
    events_df = readings_df.withColumn(
        "event_time", F.timestamp_micros(to_epoch_micros(TIME))
    )
    is_future_dated = F.col("event_time") > F.timestamp_micros(
        to_epoch_micros("received_at")
    )
    delay = f"{lateness_hours + 1} hours"
    non_future_df = events_df.where(~is_future_dated).withWatermark("event_time", delay)
    return non_future_df.unionByName(
        events_df.withWatermark("event_time", delay).where(is_future_dated)
    )


def start_totals(
    spark: SparkSession,
    inbox: str,
    register_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Maintain substation totals from telemetry that arrives in `received_at` order.

    Each hour is finalized `lateness_hours` after it starts, and its state is evicted. Readings received after
    that, or without a timestamp, are written to the table `<folder>/set_aside`.

    The first run fixes the number of state store partitions, and each is committed in every micro-batch. Set
    `state_partitions` to roughly the number of cores if the session has far more shuffle partitions.
    """
    # In update mode a no-data micro-batch emits nothing, so state eviction can wait for the next batch with data.
    conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    readings_df = runner.read_inbox_stream(
        new_session_with_conf(spark, conf), inbox, "actuals"
    )
    is_late = F.col("received_at") > add_hours(TIME, lateness_hours)
    reason = F.when(F.isnull(TIME), "no time").when(is_late, "too late")
    on_time_df = _with_watermark_time(readings_df.where(~is_late), lateness_hours)
    totals_df = (
        join_lookup(
            on_time_df,
            bid_links(register_df),
            "bid_mapping",
            null_safe=True,
            spread_by=[TIME, "meter_id"],
        )
        .groupBy("event_time", *SUBSTATION_HOUR)
        .agg(
            total(F.col("actual") * F.col("weight")).alias(TOTAL),
            F.max("received_at").alias("last_received_at"),
        )
        .drop("event_time")
    )

    rejected_df = readings_df.withColumn("reason", reason).dropna(subset="reason")
    return [
        runner.start_foreach_batch(
            totals_df, get_totals_table(spark, folder).append, folder, trigger_interval
        ),
        runner.start_parquet_append(rejected_df, folder, "set_aside", trigger_interval),
    ]


def get_matched_table(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Return the output table of `start_matching`, which includes voltages that have no matching total yet."""
    schema = f"{KEY_SCHEMA}, {TOTAL} double, voltage double, n_voltages bigint"
    return ChangeLogTable(spark, folder, schema, SUBSTATION_HOUR)


def read_totals_with_voltages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals written by `start_matching`, each with the running mean and count of its voltages."""
    return get_matched_table(spark, folder).read().dropna(subset=TOTAL)


def _merge_matches(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming and existing aggregates, returning only the substation-hours with new data."""
    return (
        union_by_name([existing_df, incoming_df.withColumn("has_changed", F.lit(True))])
        .groupBy(SUBSTATION_HOUR)
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            F.try_divide(
                F.sum(F.col("voltage") * F.col("n_voltages")), F.sum("n_voltages")
            ).alias("voltage"),
            null_to_zero(F.sum("n_voltages")).alias("n_voltages"),
            F.bool_or("has_changed").alias("has_changed"),
        )
        .where("has_changed")
        .drop("has_changed")
    )


def start_matching(
    spark: SparkSession,
    actuals_inbox: str,
    voltages_inbox: str,
    register_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Match totals with voltages, regardless of arrival order or lateness.

    Both streams upsert into one row per substation-hour, which avoids buffering rows in a stream-stream join.
    """
    voltages_df = runner.read_inbox_stream(spark, voltages_inbox, "voltages").dropna(
        subset=SUBSTATION_HOUR
    )
    combined_df = union_by_name(
        [runner.read_inbox_stream(spark, actuals_inbox, "actuals"), voltages_df]
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        feeds = {
            TOTAL: batch_df.where(F.isnull(SUBSTATION)),
            "voltage": batch_df.where(F.isnotnull(SUBSTATION)),
        }
        incoming_df = union_by_name(
            roll_up(register_df, {name: feed_df}) for name, feed_df in feeds.items()
        )
        table = get_matched_table(spark, folder)
        existing_df = table.read_hours_of(batch_df, batch_id)
        table.append(
            _merge_matches(
                existing_df, incoming_df.withColumnRenamed("n_voltage", "n_voltages")
            ),
            batch_id,
        )

    return [
        runner.start_foreach_batch(
            combined_df.drop("meter_id", "received_at"),
            upsert_matches,
            folder,
            trigger_interval,
        )
    ]


def get_forecast_totals_table(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Return the output table of `start_forecast_totals`."""
    schema = f"{KEY_SCHEMA}, latest_total double, n_units bigint, last_issued_at timestamp_ntz"
    return ChangeLogTable(spark, folder, schema, SUBSTATION_HOUR)


def start_forecast_totals(
    spark: SparkSession,
    inbox: str,
    register_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain each substation's total of the latest unit forecasts, which may arrive out of order.

    A revision replaces a unit's previous forecast, so the latest forecasts are also stored in `<folder>/units`.
    Each micro-batch reads them only for the affected hours, and writes totals only for the affected substations.
    """
    units_table = ChangeLogTable(
        spark,
        f"{folder}/units",
        to_ddl(TABLE_SCHEMAS["renew_forecast"]),
        [TIME, "unit_id"],
    )

    def upsert_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = units_table.read_hours_of(batch_df, batch_id)
        affected_keys_df = (
            join_lookup(batch_df, distinct_pairs(register_df, "unit_id"), "unit_id")
            .select(SUBSTATION_HOUR)
            .distinct()
        )
        with storage.cached(
            get_latest_forecasts(existing_df.unionByName(batch_df))
        ) as latest_df:
            units_table.append(
                join_hourly(latest_df, batch_df, "left_semi", "unit_id"), batch_id
            )
            updates_df = join_hourly(
                forecast_outlook(latest_df, register_df, "latest_total"),
                affected_keys_df,
                "left_semi",
            )
            get_forecast_totals_table(spark, folder).append(updates_df, batch_id)

    return [
        runner.start_foreach_batch(
            runner.read_inbox_stream(spark, inbox, "renew_forecast"),
            upsert_forecasts,
            folder,
            trigger_interval,
        )
    ]
