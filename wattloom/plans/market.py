"""Query plans for reports on output, prices and demand."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.features import build_hourly_features
from wattloom.operators.rollup import actual_totals
from wattloom.plans.features import SUBSTATION_HOURLY_FEATURES_SQL
from wattloom.plans.totals import (
    ACTUALS_SUBSTATION_TOTAL_SQL,
    CORRECTED_SUBSTATION_TOTAL_SQL,
    DAY_AHEAD_TEMPLATE,
    UPPER_REGISTER_SQL,
    actuals_substation_total,
)
from wattloom.reports import market, output, sketches
from wattloom.schemas import RENEW_TOTAL
from wattloom.sources.tables import MarketTables


def substation_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy, minimum and peak output, and capacity factor per substation."""
    tables = MarketTables(spark, data_dir)
    return output.daily_summary(
        actual_totals(tables.actuals, tables.unit_metadata), tables.unit_metadata
    )


SUBSTATION_DAILY_SUMMARY_SQL = f"""
SELECT substation, ts_hour_floor::DATE AS market_day, count(*) AS n_hours, sum(mw) AS energy_mwh,
       min(mw) AS min_mw, max(mw) AS peak_mw, first(ts_hour_floor ORDER BY mw DESC, ts_hour_floor) AS peak_time,
       CASE WHEN capacity > 0 THEN energy_mwh / (n_hours * capacity) END AS capacity_factor
FROM ({ACTUALS_SUBSTATION_TOTAL_SQL}) totals(ts_hour_floor, substation, mw)
LEFT JOIN (SELECT substation, sum(capacity) AS capacity
           FROM (SELECT substation, unit_id, max(capacity) FILTER (NOT isnan(capacity)) AS capacity
                 FROM unit_metadata WHERE unit_id IS NOT NULL GROUP BY ALL)
           GROUP BY ALL) USING (substation)
GROUP BY substation, market_day, capacity
"""


def outlier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier totals using the median absolute deviation (MAD) per substation and hour of day."""
    return output.find_outliers(actuals_substation_total(spark, data_dir))


OUTLIER_HOURS_SQL = f"""
SELECT substation, ts_hour_floor, actuals_substation_total,
       median(actuals_substation_total) OVER usual AS median_mw, mad(actuals_substation_total) OVER usual AS mad_mw,
       (actuals_substation_total - median_mw) / mad_mw AS score
FROM ({ACTUALS_SUBSTATION_TOTAL_SQL})
WINDOW usual AS (PARTITION BY substation, hour(ts_hour_floor))
QUALIFY count(*) OVER usual >= 14 AND mad_mw > 0 AND abs(actuals_substation_total - median_mw) > 6 * mad_mw
"""


def largest_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest hourly ramps in each direction (up and down) per substation."""
    return output.steepest_ramps(actuals_substation_total(spark, data_dir))


LARGEST_RAMPS_SQL = f"""
WITH totals(ts_hour_floor, substation, mw) AS ({ACTUALS_SUBSTATION_TOTAL_SQL}),
ramps AS (
    SELECT b.substation, b.ts_hour_floor, a.mw AS from_mw, b.mw AS to_mw, b.mw - a.mw AS ramp_mw
    FROM totals a JOIN totals b
      ON a.substation = b.substation AND a.ts_hour_floor + INTERVAL 1 HOUR = b.ts_hour_floor AND a.mw <> b.mw)
SELECT substation, if(ramp_mw > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY substation, direction ORDER BY abs(ramp_mw) DESC, ts_hour_floor)::INT
           AS rank_no,
       ts_hour_floor, from_mw, to_mw, ramp_mw
FROM ramps QUALIFY rank_no <= 5
"""


def fuel_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily energy by zone and fuel, by zone, by fuel and for the whole market."""
    tables = MarketTables(spark, data_dir)
    return output.fuel_mix(
        actual_totals(tables.actuals, tables.unit_metadata), tables.unit_metadata
    )


FUEL_MIX_ROLLUP_SQL = f"""
WITH labelled AS (
    SELECT ts_hour_floor::DATE AS market_day, *, unnest(['zone_fuel', 'zone', 'fuel', 'market']) AS grain
    FROM ({ACTUALS_SUBSTATION_TOTAL_SQL})
    JOIN (SELECT substation, coalesce(min(zone_id), 'unknown') AS zone,
                 CASE count(DISTINCT lower(fuel_type)) WHEN 0 THEN 'unknown' WHEN 1 THEN min(lower(fuel_type))
                      ELSE 'mixed' END AS fuel
          FROM unit_metadata GROUP BY substation) USING (substation))
SELECT *, energy_mwh / nullif(sum(energy_mwh) FILTER (grain = 'market') OVER (PARTITION BY market_day), 0)
              AS energy_share
FROM (SELECT market_day, grain, if(grain LIKE 'zone%', zone, 'all') AS zone_id,
             if(grain LIKE '%fuel', fuel, 'all') AS fuel_type,
             sum(actuals_substation_total) AS energy_mwh, count(DISTINCT substation) AS n_substations
      FROM labelled GROUP BY ALL)
"""


def renew_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-ahead forecast bias, MAE and RMSE for wind and solar substations, by hour of day."""
    tables = MarketTables(spark, data_dir)
    return output.day_ahead_errors(
        tables.actuals, tables.renew_forecast, tables.unit_metadata
    )


RENEW_FORECAST_ERROR_SQL = f"""
SELECT substation, hour(ts_hour_floor)::INT AS hour_of_day, count(*) AS n_pairs,
       avg(error) AS bias_mw, avg(abs(error)) AS mae_mw, sqrt(avg(error * error)) AS rmse_mw
FROM (SELECT *, day_ahead_total - corrected_total AS error
      FROM ({DAY_AHEAD_TEMPLATE.format(register=UPPER_REGISTER_SQL)})
      JOIN ({CORRECTED_SUBSTATION_TOTAL_SQL}) USING (ts_hour_floor, substation))
WHERE substation IN (SELECT substation FROM ({UPPER_REGISTER_SQL}) WHERE fuel_type IS NOT NULL
                     GROUP BY substation HAVING count(*) FILTER (lower(fuel_type) NOT IN ('wind', 'solar')) = 0)
GROUP BY ALL
"""


def curtailment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily wind and solar curtailment per substation during negative-price hours."""
    return market.curtailment(
        build_hourly_features(MarketTables(spark, data_dir), ["lmp", RENEW_TOTAL])
    )


CURTAILMENT_ESTIMATE_SQL = f"""
SELECT substation, ts_hour_floor::DATE AS market_day, count(*) AS n_hours,
       sum(renew_forecast_substation_total) AS forecast_mwh,
       sum(greatest(renew_forecast_substation_total - greatest(actuals_substation_total, 0), 0)) AS curtailed_mwh,
       min(lmp) AS min_lmp
FROM ({SUBSTATION_HOURLY_FEATURES_SQL})
WHERE round(lmp, 6) < 0 AND renew_forecast_substation_total > 0
GROUP BY ALL
"""


def congestion_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics of each node's basis (nodal LMP minus zonal LMP)."""
    tables = MarketTables(spark, data_dir)
    return market.daily_basis(tables.node_lmps, tables.zonal_lmps, tables.unit_metadata)


CONGESTION_BASIS_SQL = """
SELECT resource_node, zone_id, ts_hour_floor::DATE AS market_day, count(*) AS n_hours,
       avg(node - zone) AS mean_basis, min(node - zone) AS min_basis, max(node - zone) AS max_basis,
       stddev_pop(node - zone) AS basis_sd
FROM (SELECT DISTINCT resource_node, zone_id FROM unit_metadata)
JOIN (SELECT resource_node, ts_hour_floor, avg(lmp) AS node FROM node_lmps WHERE NOT isnan(lmp) GROUP BY ALL)
    USING (resource_node)
JOIN (SELECT zone_id, ts_hour_floor, avg(zonal_lmp) AS zone FROM zonal_lmps WHERE NOT isnan(zonal_lmp)
      GROUP BY ALL) USING (zone_id, ts_hour_floor)
GROUP BY ALL
"""


def substation_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each substation's weekly revenue and capture price, using the nodal LMP or else the zonal LMP."""
    return market.weekly_revenue(
        build_hourly_features(MarketTables(spark, data_dir), ["lmp", "zonal_lmp"])
    )


SUBSTATION_REVENUE_SQL = f"""
SELECT substation, date_trunc('week', ts_hour_floor)::DATE AS week_start, count(price) AS n_priced,
       count(*) - count(price) AS n_unpriced,
       coalesce(sum(actuals_substation_total) FILTER (price IS NOT NULL), 0) AS energy_mwh,
       coalesce(sum(actuals_substation_total * price), 0) AS revenue, avg(price) AS mean_price,
       CASE WHEN energy_mwh > 0 THEN revenue / energy_mwh END AS capture_price
FROM (SELECT *, coalesce(lmp, zonal_lmp) AS price FROM ({SUBSTATION_HOURLY_FEATURES_SQL}))
GROUP BY substation, week_start
"""


def zonal_net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net demand per zone: demand minus the solar and wind forecasts."""
    tables = MarketTables(spark, data_dir)
    return market.net_demand(
        tables.zonal_demand, tables.renew_forecast, tables.unit_metadata
    )


ZONAL_NET_DEMAND_SQL = """
WITH supply AS (
    FROM (SELECT unit_id, ts_hour_floor, first(renew_forecast ORDER BY issued_at DESC, renew_forecast DESC) AS mw
          FROM renew_forecast WHERE NOT isnan(renew_forecast) GROUP BY ALL)
    JOIN (SELECT DISTINCT unit_id, zone_id, lower(fuel_type) AS fuel FROM unit_metadata) USING (unit_id))
SELECT zone_id, ts_hour_floor, demand AS zonal_demand,
       coalesce(sum(mw) FILTER (fuel = 'solar'), 0) AS zonal_solar,
       coalesce(sum(mw) FILTER (fuel = 'wind'), 0) AS zonal_wind, demand - zonal_solar - zonal_wind AS net_demand
FROM (SELECT zone_id, ts_hour_floor, avg(zonal_demand) AS demand FROM zonal_demand
      WHERE zone_id IS NOT NULL AND ts_hour_floor IS NOT NULL AND NOT isnan(zonal_demand) GROUP BY ALL)
LEFT JOIN supply USING (zone_id, ts_hour_floor)
GROUP BY zone_id, ts_hour_floor, demand
"""


def coincident_peak_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each substation's output during its zone's five highest daily demand peaks."""
    tables = MarketTables(spark, data_dir)
    totals = actual_totals(tables.actuals, tables.unit_metadata)
    return market.output_at_peaks(totals, tables.zonal_demand, tables.unit_metadata)


COINCIDENT_PEAK_OUTPUT_SQL = f"""
WITH daily AS (
    FROM zonal_demand WHERE ts_hour_floor IS NOT NULL AND NOT isnan(zonal_demand)
    QUALIFY row_number() OVER (PARTITION BY zone_id, ts_hour_floor::DATE
                               ORDER BY zonal_demand DESC, ts_hour_floor) = 1),
peaks AS (
    FROM daily QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY zonal_demand DESC, ts_hour_floor) <= 5)
SELECT substation, zone_id, count(*) AS n_peaks, count(actuals_substation_total) AS n_reported,
       avg(actuals_substation_total) AS mean_mw, min(actuals_substation_total) AS min_mw
FROM (SELECT DISTINCT substation, zone_id FROM unit_metadata WHERE substation IS NOT NULL)
JOIN peaks USING (zone_id)
LEFT JOIN ({ACTUALS_SUBSTATION_TOTAL_SQL}) USING (substation, ts_hour_floor)
GROUP BY ALL
"""


def approx_zone_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of nodal prices per zone and week."""
    tables = MarketTables(spark, data_dir)
    return sketches.price_quantiles(tables.node_lmps, tables.unit_metadata)


def approx_output_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of bid utilization (output relative to capacity) per fuel type."""
    tables = MarketTables(spark, data_dir)
    return sketches.duration_curves(tables.actuals, tables.unit_metadata)


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and cumulative distinct counts of reporting meters and meter-hours."""
    return sketches.reporting_coverage(MarketTables(spark, data_dir).actuals)
