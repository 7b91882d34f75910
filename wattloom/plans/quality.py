"""Query plans for data quality checks on the feeds, unit metadata, sensors and studies."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.clipping import compute_clipped_bands
from wattloom.operators.features import build_hourly_features
from wattloom.operators.reshape import parse_dates_and_drop_invalid
from wattloom.plans.features import SUBSTATION_HOURLY_FEATURES_SQL, TRAIN_TEST_SETS_SQL
from wattloom.plans.totals import (
    CURRENT_READINGS_SQL,
    SETTLED_SERIES_SQL,
    UPPER_TOTALS_SQL,
)
from wattloom.reports import quality, studies, voltage
from wattloom.schemas import FEATURES
from wattloom.sources.tables import MarketTables

ENERGY_TEMPLATE = "coalesce(sum(f.{0}) FILTER (NOT isnan(f.{0})), 0)"
HOURLY_VOLTAGES_SQL = """
SELECT upper(substation) AS substation, date_trunc('hour', ts_hour_floor) AS hour,
       max(voltage) AS greatest, avg(voltage) AS mean
FROM voltages WHERE ts_hour_floor IS NOT NULL AND substation IS NOT NULL AND NOT isnan(voltage)
GROUP BY ALL
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, missing values, off-hour timestamps and duplicates per day in the six keyed hourly feeds."""
    return quality.feed_quality_metrics(MarketTables(spark, data_dir))


FEED_QUALITY_REPORT_SQL = "UNION ALL".join(f"""
    SELECT '{feed}' AS feed, ts_hour_floor::DATE AS market_day, count(*) AS n_rows,
           count(DISTINCT {key_col}) AS n_keys, count(*) - count({key_col}) AS n_null_key,
           count(*) - count(f.{value_col}) FILTER (NOT isnan(f.{value_col})) AS n_no_value,
           count(*) FILTER (ts_hour_floor <> date_trunc('hour', ts_hour_floor)) AS n_off_hour,
           count(*) FILTER (keyed) - count(DISTINCT ({key_col}, ts_hour_floor)) FILTER (keyed) AS n_surplus
    FROM (SELECT *, {key_col} IS NOT NULL AND ts_hour_floor IS NOT NULL AS keyed FROM {feed}) f
    GROUP BY market_day
    """ for feed, (key_col, value_col) in quality.HOURLY_FEEDS.items())


def unmapped_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed keys that the unit metadata does not map to any substation."""
    return quality.find_unmapped_keys(MarketTables(spark, data_dir))


UNMAPPED_FEED_KEYS_SQL = "UNION ALL".join(
    f"""
    SELECT '{feed}' AS feed, {key_col}::VARCHAR AS feed_key, count(*) AS n_rows, min(ts_hour_floor) AS first_time,
           max(ts_hour_floor) AS last_time, {lost_mwh_expr}::DOUBLE AS lost_mwh
    FROM {feed} f ANTI JOIN (FROM unit_metadata WHERE substation IS NOT NULL) m ON f.{key_col} {join_op} m.{key_col}
    GROUP BY feed_key
    """
    for feed, key_col, join_op, lost_mwh_expr in (
        (
            "actuals",
            "bid_mapping",
            "IS NOT DISTINCT FROM",
            ENERGY_TEMPLATE.format("actual"),
        ),
        (
            "renew_forecast",
            "unit_id",
            "IS NOT DISTINCT FROM",
            ENERGY_TEMPLATE.format("renew_forecast"),
        ),
        ("voltages", "substation", "=", "NULL"),
        ("node_lmps", "resource_node", "=", "NULL"),
    )
)


def metadata_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bids and units that the rollups count more than once because the unit metadata join fans out."""
    tables = MarketTables(spark, data_dir)
    return quality.fanout_audit(
        tables.actuals, tables.renew_forecast, tables.unit_metadata
    )


METADATA_FANOUT_AUDIT_SQL = "UNION ALL".join(
    f"""
    SELECT '{kind}' AS kind, m.{key_col}::VARCHAR AS feed_key, times_counted, n_substations,
           {ENERGY_TEMPLATE.format(value_col)} AS feed_mwh, feed_mwh * (times_counted - 1) AS excess_mwh
    FROM (SELECT {key_col}, count({count_expr}) AS times_counted, count(DISTINCT substation) AS n_substations
          FROM unit_metadata WHERE substation IS NOT NULL GROUP BY ALL HAVING times_counted > 1) m
    LEFT JOIN {feed} f ON f.{key_col} IS NOT DISTINCT FROM m.{key_col} AND f.ts_hour_floor IS NOT NULL
    GROUP BY feed_key, times_counted, n_substations
    """
    for kind, feed, key_col, value_col, count_expr in (
        (
            "bid",
            "actuals",
            "bid_mapping",
            "actual",
            "DISTINCT (resource_node, substation)",
        ),
        ("unit", "renew_forecast", "unit_id", "renew_forecast", "*"),
    )
)


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours in which a meter has no valid reading."""
    return quality.find_reading_gaps(MarketTables(spark, data_dir).actuals)


METER_GAPS_SQL = """
SELECT meter_id, lag(hour) OVER (PARTITION BY meter_id ORDER BY hour) + INTERVAL 1 HOUR AS gap_start,
       hour - INTERVAL 1 HOUR AS gap_end, date_diff('hour', gap_start, hour) AS n_hours
FROM (SELECT DISTINCT meter_id, date_trunc('hour', ts_hour_floor) AS hour
      FROM actuals WHERE ts_hour_floor IS NOT NULL AND NOT isnan(actual))
QUALIFY n_hours > 0
"""


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily energy per bid between telemetry and settlement, and flag mismatches."""
    tables = MarketTables(spark, data_dir)
    return quality.reconcile_settlement(
        tables.actuals, parse_dates_and_drop_invalid(tables.actuals_wide)
    )


SETTLEMENT_RECONCILIATION_SQL = f"""
SELECT bid_mapping, market_day, telemetry_mwh, settled_mwh, telemetry_mwh - settled_mwh AS difference_mwh,
       CASE WHEN settled_mwh IS NULL THEN 'telemetry_only' WHEN telemetry_mwh IS NULL THEN 'settled_only'
            WHEN abs(difference_mwh) > 1 AND abs(difference_mwh) > abs(settled_mwh) / 20 THEN 'mismatch'
            ELSE 'match' END AS status
FROM (SELECT bid_mapping, ts_hour_floor::DATE AS market_day, coalesce(sum(actual), 0) AS telemetry_mwh
      FROM ({CURRENT_READINGS_SQL}) GROUP BY ALL)
FULL JOIN (SELECT settlement_point AS bid_mapping, dispatch_date::DATE AS market_day,
                  coalesce(sum(actual), 0) AS settled_mwh
           FROM ({SETTLED_SERIES_SQL}) GROUP BY ALL) USING (bid_mapping, market_day)
WHERE bid_mapping <> '' AND market_day IS NOT NULL
"""


def stuck_voltage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours in which a voltage sensor reports the same value."""
    return voltage.find_stuck_runs(MarketTables(spark, data_dir).voltages)


STUCK_VOLTAGE_RUNS_SQL = f"""
WITH steps AS (
    SELECT *, (lag(hour) OVER w + INTERVAL 1 HOUR = hour AND lag(greatest) OVER w = greatest) IS NOT TRUE AS starts
    FROM ({HOURLY_VOLTAGES_SQL}) WINDOW w AS (PARTITION BY substation ORDER BY hour))
SELECT substation, min(hour) AS run_start, max(hour) AS run_end, count(*) AS n_hours, min(greatest) AS voltage
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY substation ORDER BY hour) AS run FROM steps)
GROUP BY substation, run HAVING n_hours >= 6
"""


def voltage_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each substation's voltage to an hourly series, linearly interpolating gaps of up to six hours."""
    return voltage.fill_gaps(MarketTables(spark, data_dir).voltages)


VOLTAGE_GAP_FILL_SQL = f"""
WITH measured AS ({HOURLY_VOLTAGES_SQL}),
placed AS (
    SELECT g.substation, g.hour, a.mean AS before, b.mean AS after,
           date_diff('hour', a.hour, g.hour) AS step, date_diff('hour', a.hour, b.hour) AS stride
    FROM (SELECT substation, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
          FROM measured GROUP BY substation) g
    ASOF JOIN measured a ON a.substation = g.substation AND g.hour >= a.hour
    ASOF JOIN measured b ON b.substation = g.substation AND g.hour <= b.hour)
SELECT substation, hour AS ts_hour_floor,
       CASE WHEN stride = 0 THEN before WHEN stride <= 7 THEN before + (after - before) * step / stride END
           AS voltage,
       CASE WHEN stride = 0 THEN 'measured' WHEN stride <= 7 THEN 'interpolated' ELSE 'gap' END AS fill_kind
FROM placed
"""


def clipped_voltage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each substation's voltage mean and standard deviation after sigma clipping dips and spurious zeros."""
    return compute_clipped_bands(MarketTables(spark, data_dir).voltages)


CLIPPED_VOLTAGE_BAND_SQL = """
WITH RECURSIVE kept(substation, voltage, n_rounds) AS (
    SELECT upper(substation), voltage, 0 FROM voltages WHERE substation IS NOT NULL AND NOT isnan(voltage)
    UNION ALL
    SELECT substation, voltage, n_rounds + 1
    FROM (SELECT *, abs(voltage - avg(voltage) OVER w) <= 3 * stddev_pop(voltage) OVER w + 1e-9 AS near
          FROM kept WINDOW w AS (PARTITION BY substation))
    QUALIFY near AND NOT bool_and(near) OVER (PARTITION BY substation))
SELECT substation, max(count(*)) OVER (PARTITION BY substation) AS n_values, count(*) AS n_kept, n_rounds,
       avg(voltage) AS mean_kv, stddev_pop(voltage) AS sd_kv
FROM kept GROUP BY substation, n_rounds
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY substation)
"""


def excluded_period_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping exclusion periods and report the hours and energy that each one removes."""
    tables = MarketTables(spark, data_dir)
    totals = build_hourly_features(tables, [], names=tables.exclude_periods)
    return studies.exclusion_impact(totals, tables.exclude_periods)


EXCLUDED_PERIOD_IMPACT_SQL = f"""
WITH periods AS (
    SELECT upper(substation) AS substation, period_start, period_end FROM exclude_periods
    WHERE substation IS NOT NULL AND period_start <= period_end),
openings AS (
    SELECT DISTINCT substation, period_start FROM periods p
    ANTI JOIN periods o
      ON o.substation = p.substation AND o.period_start < p.period_start AND o.period_end >= p.period_start),
merged AS (
    SELECT o.substation, o.period_start, max(period_end) AS period_end, count(*) AS n_periods
    FROM periods p ASOF JOIN openings o ON o.substation = p.substation AND p.period_start >= o.period_start
    GROUP BY ALL)
SELECT m.*, count(ts_hour_floor) AS n_totals, coalesce(sum(actuals_substation_total), 0) AS excluded_mwh
FROM merged m LEFT JOIN ({UPPER_TOTALS_SQL}) t
  ON t.substation = m.substation AND ts_hour_floor BETWEEN period_start AND period_end
GROUP BY ALL
"""


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idle periods of at least 24 hours at study substations, which are candidates for exclusion."""
    tables = MarketTables(spark, data_dir)
    totals = build_hourly_features(tables, [], names=tables.studies)
    return studies.find_idle_periods(totals, tables.studies, tables.exclude_periods)


IDLE_SPELLS_SQL = f"""
WITH idle AS (
    SELECT study_id, t.substation, ts_hour_floor,
           ts_hour_floor - to_hours(row_number() OVER (PARTITION BY study_id ORDER BY ts_hour_floor)) AS spell,
           EXISTS (FROM exclude_periods p WHERE upper(p.substation) = t.substation
                   AND ts_hour_floor BETWEEN period_start AND period_end) AS excluded
    FROM ({UPPER_TOTALS_SQL}) t JOIN studies s ON upper(s.substation) = t.substation
    WHERE ts_hour_floor = date_trunc('hour', ts_hour_floor)
      AND abs(actuals_substation_total) <= coalesce(if(isnan(zero_band), NULL, zero_band), 0))
SELECT study_id, min(ts_hour_floor) AS spell_start, max(ts_hour_floor) AS spell_end, substation,
       count(*) AS n_hours, count(*) FILTER (excluded) AS n_excluded
FROM idle GROUP BY study_id, substation, spell HAVING n_hours >= 24
"""


def study_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each study's configuration and count the rows remaining after each filter."""
    tables = MarketTables(spark, data_dir)
    hourly_features = build_hourly_features(tables, names=tables.studies)
    return studies.row_attrition(
        hourly_features, tables.studies, tables.exclude_periods, tables.unit_metadata
    )


STUDY_ROW_ATTRITION_SQL = f"""
WITH sets AS (SELECT *, {" + ".join(FEATURES)} IS NOT NULL AS complete FROM ({TRAIN_TEST_SETS_SQL}))
SELECT study_id,
       CASE WHEN NOT EXISTS (FROM unit_metadata m WHERE upper(m.substation) = upper(s.substation))
                 THEN 'unknown_substation'
            WHEN (start_date <= end_date) IS NOT TRUE THEN 'bad_window'
            WHEN (cutoff_date > start_date AND cutoff_date <= end_date) IS NOT TRUE THEN 'bad_cutoff'
            ELSE 'none' END AS problem,
       (SELECT count(*) FROM ({SUBSTATION_HOURLY_FEATURES_SQL}) f
        WHERE f.substation = upper(s.substation) AND ts_hour_floor BETWEEN start_date AND end_date) AS n_in_window,
       (SELECT count(*) FROM sets WHERE study_id = s.study_id) AS n_kept,
       (SELECT count(*) FROM sets WHERE study_id = s.study_id AND complete) AS n_complete,
       (SELECT count(*) FROM sets WHERE study_id = s.study_id AND complete AND target <> 0) AS n_nonzero
FROM studies s
"""
