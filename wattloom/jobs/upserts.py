"""Upsert restatements, corrections and late-arriving readings into stored tables.

Each job rewrites only the affected partitions and is safe to rerun after a failure. Telemetry jobs resume
from a `received_at` high watermark, so rows must be appended in that order. New rows may tie with the
watermark, so tied rows that were already merged are saved under `<folder>/last_arrivals` to tell them apart.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import to_calendar_date, wall_time
from wattloom.functions.values import nan_to_null, null_to_zero
from wattloom.operators.batches import filter_time_range, split_into_time_batches
from wattloom.operators.joins import join_hourly, join_lookup
from wattloom.operators.reshape import unpivot_hours
from wattloom.operators.revisions import METER_HOUR_KEY, as_versions, latest_versions
from wattloom.operators.rollup import actual_totals
from wattloom.schemas import (
    SUBSTATION,
    SUBSTATION_HOUR,
    TABLE_SCHEMAS,
    TIME,
    TOTAL,
    to_ddl,
)
from wattloom.sources import deliveries, storage
from wattloom.sources.feeds import FEEDS
from wattloom.sources.partitioned import PartitionedTable, estimate_bucket_count
from wattloom.sources.wide_csv import SERIES_SCHEMA

# Register updates are scattered across units, so small buckets limit how much is rewritten.
REGISTER_BUCKET_BYTES = 1 << 20
# A reading batch id is its high watermark plus a sequence number, formatted to sort chronologically.
WATERMARK_FORMAT = "%Y%m%dT%H%M%S%f"


def settled_series_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the hourly settlement table, partitioned by day. Each row records its source delivery, if any."""
    schema = f"{SERIES_SCHEMA}, file_id bigint, delivered_at timestamp_ntz"
    return PartitionedTable(spark, folder, schema, to_calendar_date("dispatch_date"))


def register_history_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the SCD Type 2 register table, with every version of each unit's rows and its validity period."""
    scd_columns = "file_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    if not (layout := storage.read_json(spark, f"{folder}/layout.json")):
        raise FileNotFoundError(f"no register history has been started in {folder}")
    bucket = F.pmod(F.xxhash64("unit_id"), F.lit(layout["n_buckets"]))
    return PartitionedTable(
        spark,
        folder,
        f"{to_ddl(TABLE_SCHEMAS['unit_metadata'])}, {scd_columns}",
        bucket,
        "bucket",
    )


def current_readings_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of the current reading for each meter-hour, partitioned by day."""
    schema = (
        f"meter_id bigint, {TIME} timestamp_ntz, bid_mapping string, actual double, "
        "received_at timestamp_ntz, first_received_at timestamp_ntz"
    )
    return PartitionedTable(spark, folder, schema, to_calendar_date(TIME))


def totals_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the substation totals table, partitioned by day.

    Each row records the refresh that last changed it and its previous value.
    """
    schema = f"{TIME} timestamp_ntz, {SUBSTATION} string, {TOTAL} double, previous_total double, changed_in string"
    return PartitionedTable(spark, folder, schema, to_calendar_date(TIME))


def get_high_watermark(table: PartitionedTable) -> datetime | None:
    """Return the latest `received_at` merged into a readings or totals table."""
    batch_id = table.last_batch()
    return (
        None
        if batch_id is None
        else datetime.strptime(batch_id.partition("-")[0], WATERMARK_FORMAT)
    )


def _filter_received_at(actuals: DataFrame, timestamp: datetime) -> DataFrame:
    return actuals.where(F.col("received_at") == wall_time(timestamp)).select(
        *TABLE_SCHEMAS["actuals"]
    )


def _get_unmerged_readings(actuals: DataFrame, table: PartitionedTable) -> DataFrame:
    """Return the readings not yet merged into the table, including any unmerged copies of duplicate rows."""
    if (watermark := get_high_watermark(table)) is None:
        return actuals.select(*TABLE_SCHEMAS["actuals"])
    at_watermark = _filter_received_at(actuals, watermark)
    merged = table.spark.read.schema(at_watermark.schema).parquet(
        f"{table.folder}/last_arrivals/{table.last_batch()}"
    )
    return (
        filter_time_range(actuals, "received_at", watermark, None)
        .select(at_watermark.columns)
        .union(at_watermark.exceptAll(merged))
    )


def _begin_batch(actuals: DataFrame, table: PartitionedTable, end: datetime) -> str:
    """Return the table's next batch id and save the readings received at `end`, all of which the batch covers."""
    last_batch_id = table.last_batch()
    batch_id = f"{end.strftime(WATERMARK_FORMAT)}-{int(last_batch_id.partition('-')[2]) + 1 if last_batch_id else 1:09d}"
    storage.write_table(
        _filter_received_at(actuals, end), f"{table.folder}/last_arrivals/{batch_id}"
    )
    return batch_id


@contextmanager
def _load_deliveries(
    feed_files: DataFrame, feed: str, keys: Sequence[str], folder: str
) -> Iterator[DataFrame]:
    """Yield a feed's valid lines with their `delivered_at`. Invalid lines and lines missing a key are quarantined."""
    files = feed_files.where(F.col("feed") == feed)
    spark = files.sparkSession
    quarantine_path = f"{folder}/quarantine"
    validated = deliveries.validate_texts(files, FEEDS[feed], keys)
    rejected = validated.rejected
    if storage.exists(spark, quarantine_path):
        rejected = rejected.exceptAll(
            spark.read.schema(rejected.schema).parquet(quarantine_path)
        )
    with storage.cached(validated.lines):
        rejected.write.parquet(quarantine_path, mode="append")
        yield join_lookup(
            validated.accepted,
            files.select("file_id", "delivered_at"),
            "file_id",
            spread_by=keys,
        )


def init_settled_series(series: DataFrame, folder: str) -> None:
    """Create the target table for settlement merges from an hourly series, unless it already exists."""
    valid_df = series.dropna(subset=["dispatch_date", "settlement_point"])
    settled_series_table(series.sparkSession, folder).create(valid_df)


def _upsert_settlement_days(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep the latest delivery's rows for each settlement point and day. Conflicts are resolved before unpivoting."""
    stored, lines = (
        df.withColumn("day", to_calendar_date("dispatch_date"))
        for df in (stored, lines)
    )
    key_cols = ["settlement_point", "day"]
    delivery_cols = ["delivered_at", "file_id"]
    latest_deliveries = (
        lines.select(*key_cols, *delivery_cols, F.lit(True).alias("is_new"))
        .union(
            stored.dropna(subset="file_id").select(
                *key_cols, *delivery_cols, F.lit(False)
            )
        )
        .groupBy(key_cols)
        .agg(F.max(F.struct(*delivery_cols, "is_new")).alias("newest"))
        .select(*key_cols, "newest.*")
        .where("is_new")
    )
    restated = unpivot_hours(
        lines.join(latest_deliveries, [*key_cols, *delivery_cols], "left_semi"),
        *delivery_cols,
    )
    return (
        stored.join(latest_deliveries, key_cols, "left_anti")
        .drop("day")
        .unionByName(restated)
    )


def merge_settlements(feed_files: DataFrame, folder: str) -> DataFrame:
    """Merge delivered `actuals_wide` files into the stored series and return the updated table.

    A file replaces all rows for each settlement point and day it contains, unless they came from a later
    delivery. The merge is therefore idempotent and independent of run order.
    """
    table = settled_series_table(feed_files.sparkSession, folder)
    with _load_deliveries(
        feed_files, "actuals_wide", ["dispatch_date", "settlement_point"], folder
    ) as lines:
        table.merge(uuid.uuid4().hex, lines, _upsert_settlement_days)
    return table.read().drop("delivered_at")


def init_register_history(
    register: DataFrame, folder: str, n_buckets: int | None = None
) -> None:
    """Store a register's distinct rows as the first version of each unit, unless a history already exists.

    Units are hashed into `n_buckets` partitions, estimated from the register's size by default. The
    bucket count is stored with the table.
    """
    if not storage.read_json(register.sparkSession, f"{folder}/layout.json"):
        layout = {
            "n_buckets": n_buckets
            or estimate_bucket_count(register, REGISTER_BUCKET_BYTES)
        }
        storage.write_json(register.sparkSession, f"{folder}/layout.json", layout)
    initial_df = (
        register.select(*TABLE_SCHEMAS["unit_metadata"])
        .withColumn("capacity", nan_to_null("capacity"))
        .distinct()
    )
    register_history_table(register.sparkSession, folder).create(
        initial_df.withColumn("is_current", F.lit(True))
    )


def _apply_scd2_changes(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Close each version at the start of the unit's next version. The window runs over one row per version."""
    incoming = lines.withColumnRenamed("delivered_at", "valid_from")
    versions = stored.drop("valid_to", "is_current").unionByName(incoming).distinct()
    version_key = F.struct("unit_id", "valid_from", "file_id").alias("source")
    unit_window = Window.partitionBy("source.unit_id").orderBy("source")
    end_times = (
        versions.select(version_key)
        .distinct()
        .withColumn("valid_to", F.lead("source.valid_from").over(unit_window))
    )
    history = versions.select("*", version_key).join(end_times, "source").drop("source")
    return history.withColumn("is_current", F.isnull("valid_to"))


def merge_register(feed_files: DataFrame, folder: str) -> DataFrame:
    """Merge delivered `metadata` files into the register history and return the updated table.

    A file supersedes all rows of each unit it contains. Superseded rows are retained with a `valid_to`.
    """
    table = register_history_table(feed_files.sparkSession, folder)
    with _load_deliveries(feed_files, "metadata", ["unit_id"], folder) as lines:
        table.merge(uuid.uuid4().hex, lines, _apply_scd2_changes)
    return table.read()


def merge_reading_batch(readings: DataFrame, folder: str, batch_id: str) -> None:
    """Merge one batch of telemetry into the current readings. Batches may arrive out of order."""
    storage.write_table(
        readings.where(F.isnull(TIME)), f"{folder}/quarantine/batch={batch_id}"
    )
    table = current_readings_table(readings.sparkSession, folder)
    table.merge_by_key(batch_id, as_versions(readings), METER_HOUR_KEY, latest_versions)


def merge_readings(actuals: DataFrame, folder: str, n_batches: int = 1) -> DataFrame:
    """Merge the telemetry received since the last run and return the updated current readings.

    With multiple batches, only the batch in progress has to be reprocessed after a failure.
    """
    table = current_readings_table(actuals.sparkSession, folder)
    for end, readings in split_into_time_batches(
        _get_unmerged_readings(actuals, table), "received_at", n_batches
    ):
        if end is not None:
            merge_reading_batch(readings, folder, _begin_batch(actuals, table, end))
    return table.read()


def _increment_totals(
    stored: DataFrame, arrived: DataFrame, refresh: str | None
) -> DataFrame:
    previous_totals = stored.select(
        *SUBSTATION_HOUR, F.col(TOTAL).alias("previous_total")
    )
    return join_hourly(previous_totals, arrived, "full").select(
        *SUBSTATION_HOUR,
        (null_to_zero("previous_total") + null_to_zero(TOTAL)).alias(TOTAL),
        "previous_total",
        F.when(F.isnotnull(TOTAL), F.lit(refresh).cast("string")).alias("changed_in"),
    )


def _read_with_latest_changes(table: PartitionedTable) -> DataFrame:
    is_changed = F.col("changed_in") == F.lit(table.last_batch())
    change_kind = (
        F.when(is_changed & F.isnull("previous_total"), "inserted")
        .when(is_changed, "updated")
        .otherwise("untouched")
    )
    previous_total = F.when(is_changed, F.col("previous_total")).otherwise(F.col(TOTAL))
    return table.read().select(
        *SUBSTATION_HOUR,
        TOTAL,
        previous_total.alias("previous_total"),
        change_kind.alias("change_kind"),
    )


def refresh_totals(
    actuals: DataFrame,
    register: DataFrame,
    folder: str,
    through: datetime | None = None,
) -> DataFrame:
    """Add the readings received since the last run, up to `through`, to the stored substation totals.

    The first run writes the initial totals. Returns the full table with each row's change in the latest
    refresh: its `previous_total`, and a `change_kind` of `inserted`, `updated` or `untouched`.
    """
    table = totals_table(actuals.sparkSession, folder)
    readings = filter_time_range(
        _get_unmerged_readings(actuals, table), "received_at", None, through
    )
    if end := readings.agg(F.max("received_at")).first()[0]:
        batch_id = _begin_batch(actuals, table, end)
        with storage.cached(actual_totals(readings, register)) as increments:
            table.merge(
                batch_id,
                increments,
                partial(_increment_totals, refresh=table.last_batch() and batch_id),
            )
    return _read_with_latest_changes(table)
