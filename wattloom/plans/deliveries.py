"""File loads and upserts that run end to end in a scratch folder and return the output read back from storage.

The loads unpack the files archived in `feed_files` and run them through the same ingestion jobs as newly
landed files.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.jobs import loading, upserts
from wattloom.jobs.preprocess import publish_hourly_series
from wattloom.operators.reshape import unpivot_hours, parse_dates_and_drop_invalid
from wattloom.plans.totals import (
    ACTUALS_SUBSTATION_TOTAL_SQL,
    CURRENT_READINGS_SQL,
    SETTLED_SERIES_SQL,
    TOTALS_TEMPLATE,
)
from wattloom.sources import wide_csv
from wattloom.sources.landing import unpack_archive
from wattloom.sources.storage import create_scratch_folder
from wattloom.sources.tables import MarketTables

# Default cutoff: the initial load of totals uses readings received before this time, and the refresh adds the rest.
FIRST_REFRESH = datetime(2024, 3, 10)
READING_BATCHES = 3


def preprocess_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily settlement rows from CSV and publish them to two paths as a time-ordered hourly series."""
    scratch_dir = create_scratch_folder(spark, "preprocess")
    wide_df = MarketTables(spark, data_dir).actuals_wide
    wide_csv.append_wide(wide_df, f"{scratch_dir}/wide")
    multi_line = wide_csv.needs_multi_line(wide_df)
    publish_hourly_series(
        spark,
        f"{scratch_dir}/wide",
        [f"{scratch_dir}/series", f"{scratch_dir}/copy"],
        multi_line=multi_line,
    )
    return wide_csv.read_series(spark, f"{scratch_dir}/series", multi_line)


PREPROCESS_ACTUALS_SQL = SETTLED_SERIES_SQL


def _load_feed_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, feed)
    unpack_archive(
        MarketTables(spark, data_dir).feed_files.where(F.col("feed") == feed),
        f"{scratch_dir}/landing",
    )
    return loading.load_feed(
        spark, feed, [f"{scratch_dir}/landing"], f"{scratch_dir}/tables"
    ).table(feed)


def scan_wide_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the settlement files as typed daily rows with 24 hour columns."""
    return _load_feed_table(spark, data_dir, "actuals_wide")


def load_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly actuals files, keyed by hour and bid as the roll-up requires."""
    return _load_feed_table(spark, data_dir, "actuals")


def load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unit register files."""
    return _load_feed_table(spark, data_dir, "metadata")


def load_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the voltage history files."""
    return _load_feed_table(spark, data_dir, "voltages")


def load_lmps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the node price files."""
    return _load_feed_table(spark, data_dir, "node_lmps")


def load_renew_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wind and solar forecast files."""
    return _load_feed_table(spark, data_dir, "renew_forecast")


def load_zonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zonal demand files."""
    return _load_feed_table(spark, data_dir, "zonal_demand")


def load_zonal_lmps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zonal price files."""
    return _load_feed_table(spark, data_dir, "zonal_lmps")


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived files from one landing folder and return the ledger of per-file load statuses."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    archive_df = MarketTables(spark, data_dir).feed_files
    unpack_archive(archive_df, f"{scratch_dir}/landing")
    load_result = loading.ingest_landing_folder(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/tables", manifest=archive_df
    )
    return load_result.ledger().drop("path", "digest")


def upsert_settled_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated days into the stored hourly settlement series and return the result."""
    scratch_dir = create_scratch_folder(spark, "settled")
    tables = MarketTables(spark, data_dir)
    upserts.init_settled_series(
        unpivot_hours(parse_dates_and_drop_invalid(tables.actuals_wide)), scratch_dir
    )
    return upserts.merge_settlements(tables.feed_files, scratch_dir)


def upsert_unit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered updates into the stored unit register and return its full version history."""
    scratch_dir = create_scratch_folder(spark, "register")
    tables = MarketTables(spark, data_dir)
    upserts.init_register_history(tables.unit_metadata, scratch_dir)
    return upserts.merge_register(tables.feed_files, scratch_dir)


def upsert_actuals_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the telemetry in batches and return the latest reading for each meter-hour."""
    actuals = MarketTables(spark, data_dir).actuals
    return upserts.merge_readings(
        actuals, create_scratch_folder(spark, "readings"), READING_BATCHES
    )


UPSERT_ACTUALS_REVISIONS_SQL = CURRENT_READINGS_SQL


def refresh_substation_totals(
    spark: SparkSession, data_dir: str, since: datetime = FIRST_REFRESH
) -> DataFrame:
    """Store totals for readings received before `since`, refresh them with the rest and report each row's change."""
    scratch_dir = create_scratch_folder(spark, "totals")
    tables = MarketTables(spark, data_dir)
    upserts.refresh_totals(
        tables.actuals,
        tables.unit_metadata,
        scratch_dir,
        through=since - timedelta.resolution,
    )
    return upserts.refresh_totals(tables.actuals, tables.unit_metadata, scratch_dir)


ARRIVED_TEMPLATE = TOTALS_TEMPLATE.format(
    actuals="FROM actuals WHERE received_at {} '{}'", register="FROM unit_metadata"
)
REFRESH_SUBSTATION_TOTALS_SQL = f"""
SELECT t.*, early.actuals_substation_total AS previous_total,
       CASE WHEN early.substation IS NULL THEN 'inserted' WHEN late.substation IS NULL THEN 'untouched'
            ELSE 'updated' END AS change_kind
FROM ({ACTUALS_SUBSTATION_TOTAL_SQL}) t
LEFT JOIN ({ARRIVED_TEMPLATE.format("<", FIRST_REFRESH)}) early USING (ts_hour_floor, substation)
LEFT JOIN ({ARRIVED_TEMPLATE.format(">=", FIRST_REFRESH)}) late USING (ts_hour_floor, substation)
"""
