"""Streaming jobs, backfilled from the historical tables.

Each query writes a table to the stream's input directory in batches, restarts its job from the
checkpoint for every batch, and returns the job's output table.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.parsing import parse_date
from wattloom.jobs.forecasting import train_models
from wattloom.operators.studies import is_test
from wattloom.plans.features import train_test_sets
from wattloom.plans.totals import (
    ACTUALS_SUBSTATION_TOTAL_SQL,
    OUTLOOK_TEMPLATE,
    SETTLED_SERIES_SQL,
)
from wattloom.schemas import DAY, TIME
from wattloom.sources.storage import create_scratch_folder
from wattloom.sources.tables import MarketTables
from wattloom.sources.wide_csv import append_wide, needs_multi_line
from wattloom.streaming import meters, prices, scoring, settlement, totals
from wattloom.streaming.runner import append_parquet, await_all, in_time_order, replay


def _create_stream_folders(spark: SparkSession) -> tuple[str, str]:
    """Return paths for the stream's input and the job's own tables, under a new scratch directory."""
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/inbox", f"{scratch_dir}/job"


def stream_preprocess_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot daily settlement files into hourly readings as the files arrive."""
    input_dir, job_dir = _create_stream_folders(spark)
    wide_df = MarketTables(spark, data_dir).actuals_wide
    batches = in_time_order(wide_df.withColumn(DAY, parse_date("dispatch_date")), DAY)
    multi_line = needs_multi_line(wide_df)
    replay(
        batches,
        input_dir,
        lambda: settlement.start_reshaping(spark, input_dir, job_dir, None, multi_line),
        land=append_wide,
    )
    return settlement.read_hourly_readings(spark, job_dir).drop(DAY)


STREAM_PREPROCESS_ACTUALS_SQL = f"""
SELECT dispatch_date AS ts_hour_floor, settlement_point AS bid_mapping, actual
FROM ({SETTLED_SERIES_SQL}) WHERE dispatch_date IS NOT NULL
"""


def stream_substation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the telemetry stream into substation totals, dropping readings more than 48 hours late."""
    (input_dir, job_dir), tables = _create_stream_folders(spark), MarketTables(
        spark, data_dir
    )
    batches = in_time_order(tables.actuals, "received_at")
    unit_metadata = tables.unit_metadata
    parallelism = spark.sparkContext.defaultParallelism
    replay(
        batches,
        input_dir,
        lambda: totals.start_totals(
            spark, input_dir, unit_metadata, job_dir, state_partitions=parallelism
        ),
    )
    return totals.get_totals_table(spark, job_dir).read()


STREAM_SUBSTATION_TOTALS_SQL = """
SELECT ts_hour_floor, substation, coalesce(sum(actual) FILTER (NOT isnan(actual)), 0) AS actuals_substation_total,
       max(received_at) AS last_received_at
FROM actuals a JOIN (SELECT DISTINCT resource_node, substation, bid_mapping FROM unit_metadata) m
  ON a.bid_mapping IS NOT DISTINCT FROM m.bid_mapping
WHERE received_at <= ts_hour_floor + INTERVAL 48 HOUR AND substation IS NOT NULL
GROUP BY ALL
"""


def stream_clean_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid readings from the telemetry stream and deduplicate the rest."""
    input_dir, job_dir = _create_stream_folders(spark)
    batches = in_time_order(MarketTables(spark, data_dir).actuals, "received_at")
    replay(batches, input_dir, lambda: meters.start_cleaning(spark, input_dir, job_dir))
    return meters.get_clean_table(spark, job_dir).read()


STREAM_CLEAN_ACTUALS_SQL = """
SELECT meter_id, ts_hour_floor, bid_mapping, actual, min(received_at) AS received_at
FROM actuals WHERE ts_hour_floor IS NOT NULL AND bid_mapping IS NOT NULL AND NOT isnan(actual)
GROUP BY ALL
"""


def stream_latest_renew_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each substation's latest renewable forecast total as unit forecasts are issued and revised."""
    (input_dir, job_dir), tables = _create_stream_folders(spark), MarketTables(
        spark, data_dir
    )
    batches = in_time_order(tables.renew_forecast, "issued_at")
    replay(
        batches,
        input_dir,
        lambda: totals.start_forecast_totals(
            spark, input_dir, tables.unit_metadata, job_dir
        ),
    )
    return totals.get_forecast_totals_table(spark, job_dir).read()


STREAM_LATEST_RENEW_TOTALS_SQL = OUTLOOK_TEMPLATE.format(
    total="latest_total", issued="true", register="FROM unit_metadata"
)


def stream_totals_with_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming substation totals to streaming voltages, regardless of arrival order."""
    (input_root, job_dir), tables = _create_stream_folders(spark), MarketTables(
        spark, data_dir
    )
    input_dirs = f"{input_root}/actuals", f"{input_root}/voltages"
    for batches in zip_longest(
        in_time_order(tables.actuals, "received_at"),
        in_time_order(tables.voltages, TIME),
    ):
        for batch_df, input_dir in zip(batches, input_dirs):
            if batch_df is not None:
                append_parquet(batch_df, input_dir)
        await_all(
            totals.start_matching(spark, *input_dirs, tables.unit_metadata, job_dir)
        )
    return totals.read_totals_with_voltages(spark, job_dir)


STREAM_TOTALS_WITH_VOLTAGES_SQL = f"""
SELECT t.*, avg(voltage) AS voltage, count(v.voltage) AS n_voltages
FROM ({ACTUALS_SUBSTATION_TOTAL_SQL}) t
LEFT JOIN (FROM voltages WHERE NOT isnan(voltage)) v USING (ts_hour_floor, substation)
GROUP BY ALL
"""


def stream_negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track episodes of consecutive negative-price hours per node as prices arrive."""
    input_dir, job_dir = _create_stream_folders(spark)
    batches = in_time_order(MarketTables(spark, data_dir).node_lmps, TIME)
    replay(
        batches,
        input_dir,
        lambda: prices.start_episode_monitor(spark, input_dir, job_dir),
    )
    return prices.read_negative_price_episodes(spark, job_dir)


STREAM_NEGATIVE_PRICE_EPISODES_SQL = """
WITH steps AS (
    SELECT *, ts_hour_floor > lag(ts_hour_floor) OVER node + INTERVAL 1 HOUR AS starts
    FROM node_lmps WHERE ts_hour_floor IS NOT NULL AND resource_node IS NOT NULL AND lmp < 0 AND NOT isnan(lmp)
    WINDOW node AS (PARTITION BY resource_node ORDER BY ts_hour_floor))
SELECT resource_node, min(ts_hour_floor) AS episode_start, max(ts_hour_floor) AS episode_end,
       count(DISTINCT ts_hour_floor) AS n_hours, min(lmp) AS min_lmp
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY resource_node ORDER BY ts_hour_floor) AS episode
      FROM steps)
GROUP BY resource_node, episode
"""


def stream_silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for meters that sent no data for over six hours, resolved once reporting resumes."""
    input_dir, job_dir = _create_stream_folders(spark)
    batches = in_time_order(MarketTables(spark, data_dir).actuals, "received_at")
    replay(
        batches, input_dir, lambda: meters.start_gap_monitor(spark, input_dir, job_dir)
    )
    return meters.read_gap_alerts(spark, job_dir)


STREAM_SILENT_METERS_SQL = """
SELECT meter_id, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY meter_id ORDER BY received_at) AS back_at
FROM (SELECT DISTINCT meter_id, received_at FROM actuals)
QUALIFY coalesce(back_at, (SELECT max(received_at) FROM actuals)) > silent_since + INTERVAL 6 HOUR
"""


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then use them to score the test rows as a stream."""
    (input_dir, job_dir), model_dir = _create_stream_folders(
        spark
    ), create_scratch_folder(spark, "models")
    train_test_df = train_test_sets(spark, data_dir)
    train_models(train_test_df, model_dir)
    batches = in_time_order(train_test_df.where(is_test()), TIME)
    replay(
        batches,
        input_dir,
        lambda: scoring.start_scoring(spark, input_dir, model_dir, job_dir),
    )
    return scoring.read_streamed_forecasts(spark, job_dir)
