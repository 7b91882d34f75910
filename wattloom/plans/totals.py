"""Substation totals."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import components, register, reshape, rollup
from wattloom.sources.tables import MarketTables

UPPER_REGISTER_SQL = (
    "SELECT * REPLACE (upper(substation) AS substation) FROM unit_metadata"
)

# SQL templates for the actuals and forecast rollups, parameterized by readings and unit metadata subqueries.
TOTALS_TEMPLATE = """
SELECT a.ts_hour_floor, m.substation,
       coalesce(sum(a.actual) FILTER (NOT isnan(a.actual)), 0) AS actuals_substation_total
FROM ({actuals}) a JOIN (SELECT DISTINCT resource_node, substation, bid_mapping FROM ({register})) m
  ON a.bid_mapping IS NOT DISTINCT FROM m.bid_mapping
WHERE a.ts_hour_floor IS NOT NULL AND m.substation IS NOT NULL
GROUP BY ALL
"""
RENEW_TOTALS_TEMPLATE = """
SELECT f.ts_hour_floor, m.substation,
       coalesce(sum(f.renew_forecast) FILTER (NOT isnan(f.renew_forecast)), 0) AS renew_forecast_substation_total
FROM renew_forecast f JOIN ({register}) m ON f.unit_id IS NOT DISTINCT FROM m.unit_id
WHERE f.ts_hour_floor IS NOT NULL AND m.substation IS NOT NULL
GROUP BY ALL
"""
OUTLOOK_TEMPLATE = """
SELECT ts_hour_floor, substation, sum(renew_forecast) AS {total}, count(*) AS n_units,
       max(issued_at) AS last_issued_at
FROM (FROM renew_forecast
      WHERE ts_hour_floor IS NOT NULL AND NOT isnan(renew_forecast) AND {issued}
      QUALIFY row_number() OVER (PARTITION BY unit_id, ts_hour_floor
                                 ORDER BY issued_at DESC, renew_forecast DESC) = 1)
JOIN (SELECT DISTINCT unit_id, substation FROM ({register}) WHERE substation IS NOT NULL) USING (unit_id)
GROUP BY ALL
"""
UPPER_TOTALS_SQL = TOTALS_TEMPLATE.format(
    actuals="FROM actuals", register=UPPER_REGISTER_SQL
)

CURRENT_READINGS_SQL = """
SELECT meter_id, ts_hour_floor, bid_mapping, actual, received_at,
       min(received_at) OVER (PARTITION BY meter_id, ts_hour_floor) AS first_received_at
FROM (SELECT * REPLACE (if(isnan(actual), NULL, actual) AS actual) FROM actuals WHERE ts_hour_floor IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY meter_id, ts_hour_floor
                           ORDER BY received_at DESC, actual DESC NULLS LAST, bid_mapping DESC NULLS LAST) = 1
"""
SETTLED_SERIES_SQL = r"""
SELECT day + to_hours(substr(hour, 2)::INT) AS dispatch_date,
       nullif(settlement_point, '') AS settlement_point, if(isnan(cell), NULL, cell) AS actual
FROM (SELECT * RENAME (dispatch_date AS written),
             CASE WHEN regexp_full_match(dispatch_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
                  THEN try_strptime(dispatch_date, ['%Y-%m-%d', '%m/%d/%Y']) END AS day
      FROM actuals_wide)
UNPIVOT INCLUDE NULLS (cell FOR hour IN (COLUMNS('^h\d+$')))
WHERE day IS NOT NULL OR coalesce(written, '') = ''
"""


def actuals_substation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bid-level telemetry into hourly substation totals."""
    tables = MarketTables(spark, data_dir)
    return rollup.actual_totals(tables.actuals, tables.unit_metadata)


ACTUALS_SUBSTATION_TOTAL_SQL = TOTALS_TEMPLATE.format(
    actuals="FROM actuals", register="FROM unit_metadata"
)


def renew_substation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit-level wind and solar forecasts into hourly substation totals."""
    tables = MarketTables(spark, data_dir)
    return rollup.renew_totals(tables.renew_forecast, tables.unit_metadata)


RENEW_SUBSTATION_TOTAL_SQL = RENEW_TOTALS_TEMPLATE.format(register="FROM unit_metadata")


def settled_substation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly substation totals from the billing meters' daily settlement rows."""
    tables = MarketTables(spark, data_dir)
    return rollup.settled_totals(
        reshape.parse_dates_and_drop_invalid(tables.actuals_wide), tables.unit_metadata
    )


SETTLED_SUBSTATION_TOTAL_SQL = f"""
SELECT dispatch_date AS ts_hour_floor, substation,
       coalesce(sum(actual), 0) AS actuals_substation_total, count(actual) AS n_values
FROM ({SETTLED_SERIES_SQL})
JOIN (SELECT DISTINCT resource_node, substation, bid_mapping FROM unit_metadata)
  ON settlement_point IS NOT DISTINCT FROM bid_mapping
WHERE dispatch_date IS NOT NULL AND substation IS NOT NULL
GROUP BY ALL
"""


def corrected_substation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute substation totals from the latest readings, splitting shared bids to avoid double counting."""
    tables = MarketTables(spark, data_dir)
    return rollup.corrected_totals(tables.actuals, tables.unit_metadata)


CORRECTED_SUBSTATION_TOTAL_SQL = f"""
SELECT ts_hour_floor, substation, coalesce(sum(actual / sharers), 0) AS corrected_total, count(*) AS n_meters
FROM ({CURRENT_READINGS_SQL})
JOIN (SELECT *, count(*) OVER (PARTITION BY bid_mapping) AS sharers
      FROM (SELECT DISTINCT bid_mapping, substation FROM ({UPPER_REGISTER_SQL}) WHERE substation IS NOT NULL))
USING (bid_mapping)
GROUP BY ALL
"""


def day_ahead_renew_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewable totals from the latest forecasts issued before the start of each day."""
    tables = MarketTables(spark, data_dir)
    return rollup.day_ahead_totals(tables.renew_forecast, tables.unit_metadata)


DAY_AHEAD_TEMPLATE = OUTLOOK_TEMPLATE.format(
    total="day_ahead_total",
    issued="issued_at < ts_hour_floor::DATE",
    register="{register}",
)
DAY_AHEAD_RENEW_TOTAL_SQL = DAY_AHEAD_TEMPLATE.format(register="FROM unit_metadata")


def substation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the units, capacity and fuel types of each substation."""
    return register.substation_profiles(MarketTables(spark, data_dir).unit_metadata)


SUBSTATION_PROFILE_SQL = f"""
WITH named AS (FROM ({UPPER_REGISTER_SQL}) WHERE substation IS NOT NULL),
units AS (
    SELECT substation, count(*) AS n_units, string_agg(unit_id, ',' ORDER BY unit_id) AS unit_ids,
           sum(capacity) AS capacity
    FROM (SELECT substation, unit_id, max(capacity) FILTER (NOT isnan(capacity)) AS capacity
          FROM named WHERE unit_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
fuels AS (
    SELECT substation, string_agg(fuel, ',' ORDER BY fuel) AS fuel_types
    FROM (SELECT DISTINCT substation, lower(fuel_type) AS fuel FROM named) GROUP BY ALL)
SELECT substation, coalesce(n_units, 0) AS n_units, coalesce(unit_ids, '') AS unit_ids, capacity,
       coalesce(fuel_types, '') AS fuel_types
FROM fuels LEFT JOIN units USING (substation)
"""


def shared_bid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of substations whose totals overlap through shared bids."""
    return components.find_bid_groups(MarketTables(spark, data_dir).unit_metadata)


SHARED_BID_GROUPS_SQL = """
WITH RECURSIVE listed AS (SELECT DISTINCT substation, bid_mapping FROM unit_metadata WHERE substation IS NOT NULL),
reach(substation, other) AS (
    SELECT substation, substation FROM listed
    UNION
    SELECT r.substation, b.substation
    FROM reach r JOIN listed a ON a.substation = r.other JOIN listed b ON b.bid_mapping = a.bid_mapping)
SELECT r.substation, min(other) AS group_name, count(DISTINCT other) AS n_substations,
       count(DISTINCT bid_mapping) AS n_bids
FROM reach r JOIN listed l ON l.substation = r.other
GROUP BY ALL
"""
