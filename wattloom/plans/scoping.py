"""Query plans that filter the unit metadata and feeds to the substations referenced by the studies."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.align import join_totals_with_node_prices
from wattloom.operators.scope import Scope
from wattloom.plans.totals import TOTALS_TEMPLATE, UPPER_REGISTER_SQL
from wattloom.sources.tables import MarketTables


def _study_scope(tables: MarketTables) -> Scope:
    return Scope(tables.unit_metadata, tables.studies)


def scope_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the unit metadata to the study substations."""
    return _study_scope(MarketTables(spark, data_dir)).register


SCOPE_METADATA_SQL = f"""
SELECT * REPLACE (if(isnan(capacity), NULL, capacity) AS capacity)
FROM ({UPPER_REGISTER_SQL}) WHERE substation IN (SELECT upper(substation) FROM studies)
"""
SCOPED_TOTALS_SQL = TOTALS_TEMPLATE.format(
    actuals="FROM actuals", register=SCOPE_METADATA_SQL
)


def scope_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter meter readings to those mapped to a study substation, without join fan-out."""
    tables = MarketTables(spark, data_dir)
    return _study_scope(tables).actuals(tables.actuals)


SCOPE_ACTUALS_SQL = f"""
SELECT * REPLACE (if(isnan(actual), NULL, actual) AS actual)
FROM actuals a SEMI JOIN ({SCOPE_METADATA_SQL}) m ON a.bid_mapping IS NOT DISTINCT FROM m.bid_mapping
"""


def scope_renew_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter renewable forecasts to the units at study substations, without join fan-out."""
    tables = MarketTables(spark, data_dir)
    return _study_scope(tables).renew_forecast(tables.renew_forecast)


SCOPE_RENEW_FORECAST_SQL = f"""
SELECT * REPLACE (if(isnan(f.renew_forecast), NULL, f.renew_forecast) AS renew_forecast)
FROM renew_forecast f SEMI JOIN ({SCOPE_METADATA_SQL}) m ON f.unit_id IS NOT DISTINCT FROM m.unit_id
"""


def scope_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter voltage readings to the study substations."""
    tables = MarketTables(spark, data_dir)
    return _study_scope(tables).voltages(tables.voltages)


SCOPE_VOLTAGES_SQL = f"""
SELECT ts_hour_floor, upper(substation) AS substation, if(isnan(voltage), NULL, voltage) AS voltage
FROM voltages v SEMI JOIN ({SCOPE_METADATA_SQL}) m ON upper(v.substation) = m.substation
"""


def scope_zonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zonal demand history for each study substation."""
    tables = MarketTables(spark, data_dir)
    return _study_scope(tables).zonal_demand(tables.zonal_demand)


SCOPE_ZONAL_DEMAND_SQL = f"""
SELECT substation, zone_id, ts_hour_floor, if(isnan(z.zonal_demand), NULL, z.zonal_demand) AS zonal_demand
FROM zonal_demand z JOIN (SELECT DISTINCT substation, zone_id FROM ({SCOPE_METADATA_SQL})) USING (zone_id)
"""


def scope_zonal_lmps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zonal LMP history for each study substation."""
    tables = MarketTables(spark, data_dir)
    return _study_scope(tables).zonal_lmps(tables.zonal_lmps)


SCOPE_ZONAL_LMPS_SQL = f"""
SELECT substation, zone_id, ts_hour_floor, if(isnan(zonal_lmp), NULL, zonal_lmp) AS zonal_lmp
FROM zonal_lmps JOIN (SELECT DISTINCT substation, zone_id FROM ({SCOPE_METADATA_SQL})) USING (zone_id)
"""


def scope_lmps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly LMP for each study substation, averaged over its nodes."""
    tables = MarketTables(spark, data_dir)
    return _study_scope(tables).lmps(tables.node_lmps)


SCOPE_LMPS_SQL = f"""
SELECT substation, ts_hour_floor, avg(lmp) FILTER (NOT isnan(lmp)) AS lmp,
       count(p.lmp) FILTER (NOT isnan(p.lmp)) AS n_prices
FROM node_lmps p JOIN (SELECT DISTINCT substation, resource_node FROM ({SCOPE_METADATA_SQL})) USING (resource_node)
WHERE ts_hour_floor IS NOT NULL
GROUP BY ALL
"""


def join_site_lmps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the hourly totals and nodal LMPs of the study substations."""
    tables = MarketTables(spark, data_dir)
    return join_totals_with_node_prices(
        tables.actuals, tables.node_lmps, _study_scope(tables).register
    )


JOIN_SITE_LMPS_SQL = f"""
SELECT substation, ts_hour_floor, actuals_substation_total, lmp,
       CASE WHEN t.substation IS NULL THEN 'prices' WHEN p.substation IS NULL THEN 'actuals' ELSE 'both' END
           AS found_in
FROM ({SCOPED_TOTALS_SQL}) t FULL JOIN ({SCOPE_LMPS_SQL}) p USING (substation, ts_hour_floor)
"""
