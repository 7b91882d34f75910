"""Correlation queries for substation output."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import correlation, similarity
from wattloom.operators.features import build_hourly_features
from wattloom.operators.joins import estimate_task_count
from wattloom.operators.rolling import ROWS_PER_TASK, rolling_correlation
from wattloom.operators.rollup import actual_totals
from wattloom.plans.features import (
    SUBSTATION_FEATURE_TABLE_SQL,
    SUBSTATION_HOURLY_FEATURES_SQL,
    substation_feature_table,
)
from wattloom.plans.totals import ACTUALS_SUBSTATION_TOTAL_SQL
from wattloom.schemas import FEATURES, TOTAL
from wattloom.sources.tables import MarketTables

R_UNLESS_CONSTANT = "CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END"
R_UNLESS_FLAT = (
    "CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END"
)


def most_correlated_feature(
    spark: SparkSession, data_dir: str, target: str = TOTAL
) -> DataFrame:
    """For each substation, find the feature table column most strongly correlated with `target`."""
    return correlation.find_most_correlated(
        substation_feature_table(spark, data_dir), target
    )


MOST_CORRELATED_FEATURE_SQL = f"""
WITH usable AS (
    FROM (SELECT *, count(renew_forecast_substation_total) OVER (PARTITION BY substation) AS n_forecasts
          FROM ({SUBSTATION_FEATURE_TABLE_SQL}) WHERE substation IS NOT NULL)
    WHERE actuals_substation_total <> 0 AND voltage IS NOT NULL AND lmp IS NOT NULL
      AND (n_forecasts = 0 OR renew_forecast_substation_total IS NOT NULL)),
scores AS (
    SELECT substation, place, feature, {R_UNLESS_CONSTANT} AS r, count(*) AS n_rows
    FROM (SELECT substation, actuals_substation_total AS y, unnest([1, 2, 3]) AS place,
                 unnest(['voltage', 'lmp', 'renew_forecast_substation_total']) AS feature,
                 unnest([voltage, lmp, renew_forecast_substation_total]) AS x
          FROM usable)
    GROUP BY ALL)
SELECT substation, feature, r, n_rows FROM scores WHERE r IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY substation ORDER BY round(abs(r), 9) DESC, place) = 1
"""


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate output and price with the other measures in the feature table, per substation and pooled."""
    return correlation.target_correlations(substation_feature_table(spark, data_dir))


TARGET_CORRELATIONS_SQL = f"""
WITH usable AS (
    SELECT *, unnest([false, true]) AS pooled FROM ({SUBSTATION_FEATURE_TABLE_SQL})
    WHERE COLUMNS(*) IS NOT NULL AND actuals_substation_total <> 0),
targets AS (
    SELECT *, unnest(['actuals_substation_total', 'lmp']) AS target_col, unnest([actuals_substation_total, lmp]) AS y
    FROM usable),
pairs AS (
    SELECT pooled, if(pooled, '', substation) AS substation, target_col, y,
           unnest(['actuals_substation_total', 'voltage', 'lmp', 'renew_forecast_substation_total']) AS feature,
           unnest([actuals_substation_total, voltage, lmp, renew_forecast_substation_total]) AS x
    FROM targets)
SELECT pooled, substation, target_col, feature, {R_UNLESS_CONSTANT} AS r, abs(r) AS abs_r, count(*) AS n_rows
FROM pairs WHERE feature <> target_col
GROUP BY pooled, substation, target_col, feature
"""


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of measures in the modelling table to identify redundant features."""
    return correlation.correlation_matrix(
        build_hourly_features(MarketTables(spark, data_dir))
    )


FEATURE_CORRELATION_MATRIX_SQL = (
    f"WITH hourly AS MATERIALIZED ({SUBSTATION_HOURLY_FEATURES_SQL})"
    + "UNION ALL".join(f"""
    SELECT substation, '{x}' AS measure_a, '{y}' AS measure_b, count(x) AS n_rows, {R_UNLESS_FLAT} AS r
    FROM (SELECT substation, {x} + 0 * {y} AS x, {y} + 0 * {x} AS y FROM hourly) GROUP BY substation
    """ for x, y in combinations((TOTAL, *FEATURES), 2))
)


def lagged_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate output with each feature at lags from 0 to 168 hours to show the feature's lead time."""
    return correlation.lagged_correlations(
        build_hourly_features(MarketTables(spark, data_dir))
    )


LAGGED_CORRELATIONS_SQL = f"""
WITH hourly AS MATERIALIZED ({SUBSTATION_HOURLY_FEATURES_SQL}),
pairs AS (
    SELECT now.substation, lag_hours, now.total,
           unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS x
    FROM (SELECT substation, ts_hour_floor, actuals_substation_total AS total,
                 unnest([0, 1, 2, 3, 6, 12, 24, 168]) AS lag_hours FROM hourly) now
    LEFT JOIN hourly past
      ON past.substation = now.substation AND past.ts_hour_floor = now.ts_hour_floor - to_hours(lag_hours))
SELECT substation, feature, lag_hours, count(x) AS n_pairs, {R_UNLESS_FLAT} AS r
FROM (SELECT *, total + 0 * x AS y FROM pairs)
GROUP BY ALL
"""


def rolling_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each substation's output with its own price over a trailing one-week window, at every hour."""
    tables = MarketTables(spark, data_dir)
    hourly_df = build_hourly_features(tables, ["lmp"])
    return rolling_correlation(
        hourly_df,
        TOTAL,
        "lmp",
        n_tasks=estimate_task_count(tables.actuals, ROWS_PER_TASK),
    )


ROLLING_PRICE_CORRELATION_SQL = f"""
SELECT substation, ts_hour_floor, count(x) OVER week AS n_pairs,
       CASE WHEN count(x) OVER week >= 24 AND max(x) OVER week - min(x) OVER week >= 1e-9
             AND max(y) OVER week - min(y) OVER week >= 1e-9 THEN corr(x, y) OVER week END AS r
FROM (SELECT substation, ts_hour_floor, lmp AS x, actuals_substation_total + 0 * lmp AS y
      FROM ({SUBSTATION_HOURLY_FEATURES_SQL}))
WINDOW week AS (PARTITION BY substation ORDER BY epoch_us(ts_hour_floor)
                RANGE BETWEEN 168 * 3600000000 - 1 PRECEDING AND CURRENT ROW)
"""


def most_correlated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three same-zone nodes whose prices correlate most strongly with each substation's output."""
    tables = MarketTables(spark, data_dir)
    totals_df = actual_totals(tables.actuals, tables.unit_metadata)
    return similarity.find_correlated_nodes(
        totals_df, tables.node_lmps, tables.unit_metadata
    )


MOST_CORRELATED_NODES_SQL = f"""
WITH scores AS (
    SELECT substation, resource_node, {R_UNLESS_FLAT} AS r, count(*) AS n_pairs
    FROM (SELECT DISTINCT a.substation, b.resource_node FROM unit_metadata a JOIN unit_metadata b USING (zone_id))
    JOIN (SELECT *, actuals_substation_total AS y FROM ({ACTUALS_SUBSTATION_TOTAL_SQL})) USING (substation)
    JOIN (SELECT resource_node, ts_hour_floor, avg(lmp) AS x FROM node_lmps WHERE NOT isnan(lmp) GROUP BY ALL)
        USING (resource_node, ts_hour_floor)
    WHERE y <> 0
    GROUP BY ALL)
SELECT substation,
       row_number() OVER (PARTITION BY substation ORDER BY round(abs(r), 9) DESC, resource_node)::INT AS rank_no,
       resource_node, r, n_pairs
FROM scores WHERE n_pairs >= 48 AND r IS NOT NULL
QUALIFY rank_no <= 3
"""


def most_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each substation's three most correlated same-zone peers, for use as proxies when its meters fail."""
    tables = MarketTables(spark, data_dir)
    return similarity.find_correlated_peers(
        actual_totals(tables.actuals, tables.unit_metadata), tables.unit_metadata
    )


MOST_CORRELATED_PEERS_SQL = f"""
WITH running AS (FROM ({ACTUALS_SUBSTATION_TOTAL_SQL}) WHERE actuals_substation_total <> 0),
scores AS (
    SELECT substation, peer, {R_UNLESS_CONSTANT} AS r, count(*) AS n_pairs
    FROM (SELECT DISTINCT a.substation, b.substation AS peer
          FROM unit_metadata a JOIN unit_metadata b USING (zone_id) WHERE a.substation <> b.substation)
    JOIN running own(ts_hour_floor, substation, x) USING (substation)
    JOIN running other(ts_hour_floor, peer, y) USING (peer, ts_hour_floor)
    GROUP BY ALL)
SELECT substation, row_number() OVER (PARTITION BY substation ORDER BY round(r, 9) DESC, peer)::INT AS rank_no,
       peer, r, n_pairs
FROM scores WHERE n_pairs >= 48 AND r IS NOT NULL
QUALIFY rank_no <= 3
"""
