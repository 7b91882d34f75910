"""Query plans for hourly calendars, the merged table, the feature table and the train/test sets."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import TimeLike
from wattloom.jobs import datasets
from wattloom.operators import align, calendar
from wattloom.plans.scoping import SCOPE_METADATA_SQL, SCOPED_TOTALS_SQL
from wattloom.plans.totals import (
    ACTUALS_SUBSTATION_TOTAL_SQL,
    RENEW_SUBSTATION_TOTAL_SQL,
    RENEW_TOTALS_TEMPLATE,
    UPPER_REGISTER_SQL,
    UPPER_TOTALS_SQL,
)
from wattloom.schemas import FEATURES
from wattloom.sources.storage import create_scratch_folder
from wattloom.sources.tables import MarketTables

# Default time ranges: the date spine that voltages are joined to, and the full history.
SPINE_START = "2024-02-13 00:00:00"
SPINE_END = "2024-03-16 12:00:00"
HISTORY_START = "2024-02-12 00:00:00"
HISTORY_END = "2024-03-17 23:00:00"

SPINE_TEMPLATE = "SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR)) AS ts_hour_floor"
MEAN_TEMPLATE = """
SELECT ts_hour_floor, substation, avg(f.{value}) FILTER (NOT isnan(f.{value})) AS {value}
FROM {feed} f JOIN (SELECT DISTINCT substation, {key} FROM register) USING ({key})
GROUP BY ALL
"""
ZONAL_JOINS = f"""
LEFT JOIN ({MEAN_TEMPLATE.format(feed="zonal_demand", key="zone_id", value="zonal_demand")})
    USING (ts_hour_floor, substation)
LEFT JOIN ({MEAN_TEMPLATE.format(feed="zonal_lmps", key="zone_id", value="zonal_lmp")})
    USING (ts_hour_floor, substation)
"""
TOTALS_WITH_VOLTAGES_SQL = f"""
SELECT ts_hour_floor, substation, actuals_substation_total, if(isnan(voltage), NULL, voltage) AS voltage
FROM ({ACTUALS_SUBSTATION_TOTAL_SQL})
LEFT JOIN (FROM ({SPINE_TEMPLATE.format(start=SPINE_START, end=SPINE_END)}) LEFT JOIN voltages USING (ts_hour_floor))
USING (ts_hour_floor, substation)
"""
TOTALS_WITH_PRICES_SQL = f"""
SELECT ts_hour_floor, substation, actuals_substation_total, voltage, if(isnan(lmp), NULL, lmp) AS lmp
FROM ({TOTALS_WITH_VOLTAGES_SQL}) FULL JOIN lmps USING (ts_hour_floor)
"""
STUDY_SPINES_SQL = """
SELECT study_id, unnest(generate_series(start_date, end_date, INTERVAL 1 HOUR)) AS ts_hour_floor,
       upper(substation) AS substation
FROM studies
"""


def substation_feature_table(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = SPINE_START,
    end: TimeLike = SPINE_END,
) -> DataFrame:
    """Join substation totals with every matching voltage, market price and renewable forecast total."""
    return align.build_merged_table(MarketTables(spark, data_dir), start, end)


SUBSTATION_FEATURE_TABLE_SQL = f"""
FROM ({TOTALS_WITH_PRICES_SQL}) LEFT JOIN ({RENEW_SUBSTATION_TOTAL_SQL}) USING (ts_hour_floor, substation)
"""


def join_spine_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join voltage readings onto each study's hourly date spine."""
    tables = MarketTables(spark, data_dir)
    return calendar.voltages_on_spines(tables.studies, tables.voltages)


JOIN_SPINE_VOLTAGES_SQL = f"""
SELECT study_id, s.ts_hour_floor, upper(v.substation) AS substation, if(isnan(voltage), NULL, voltage) AS voltage
FROM ({STUDY_SPINES_SQL}) s
LEFT JOIN voltages v ON v.ts_hour_floor = s.ts_hour_floor AND upper(v.substation) = s.substation
"""


def substation_hour_grid(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = HISTORY_START,
    end: TimeLike = HISTORY_END,
) -> DataFrame:
    """Return one row per substation and hour, including hours with no output or voltage readings."""
    tables = MarketTables(spark, data_dir)
    return calendar.hour_grid(
        tables.actuals, tables.voltages, tables.unit_metadata, start, end
    )


SUBSTATION_HOUR_GRID_SQL = f"""
SELECT substation, ts_hour_floor, actuals_substation_total, count(voltage) FILTER (NOT isnan(voltage)) AS n_voltages
FROM ({SPINE_TEMPLATE.format(start=HISTORY_START, end=HISTORY_END)}, substation
      FROM (SELECT DISTINCT substation FROM unit_metadata WHERE substation IS NOT NULL))
LEFT JOIN ({ACTUALS_SUBSTATION_TOTAL_SQL}) USING (substation, ts_hour_floor)
LEFT JOIN voltages USING (substation, ts_hour_floor)
GROUP BY ALL
"""


def training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write output, zonal demand and zonal price for the study substations, partitioned by substation."""
    return datasets.write_training_inputs_from_files(
        spark,
        MarketTables(spark, data_dir).studies,
        create_scratch_folder(spark, "inputs"),
        metadata=[f"{data_dir}/unit_metadata.parquet"],
        actuals=[f"{data_dir}/actuals.parquet"],
        zonal_demand=[f"{data_dir}/zonal_demand.parquet"],
        zonal_lmps=[f"{data_dir}/zonal_lmps.parquet"],
    )


TRAINING_INPUTS_SQL = f"""
WITH register AS ({SCOPE_METADATA_SQL})
FROM ({SCOPED_TOTALS_SQL}) {ZONAL_JOINS}
"""


def substation_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the feature table, which holds output and five features per substation-hour."""
    return datasets.write_features(
        MarketTables(spark, data_dir), create_scratch_folder(spark, "features")
    )


SUBSTATION_HOURLY_FEATURES_SQL = f"""
WITH register AS ({UPPER_REGISTER_SQL})
FROM ({UPPER_TOTALS_SQL})
LEFT JOIN (SELECT ts_hour_floor, upper(substation) AS substation, avg(voltage) FILTER (NOT isnan(voltage)) AS voltage
           FROM voltages GROUP BY ALL) USING (ts_hour_floor, substation)
LEFT JOIN ({MEAN_TEMPLATE.format(feed="node_lmps", key="resource_node", value="lmp")})
    USING (ts_hour_floor, substation)
{ZONAL_JOINS}
LEFT JOIN ({RENEW_TOTALS_TEMPLATE.format(register="FROM register")}) USING (ts_hour_floor, substation)
"""


def train_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each study's feature rows into train and test sets, write them and read them back."""
    return datasets.write_train_test_sets(
        MarketTables(spark, data_dir), create_scratch_folder(spark, "sets")
    )


TRAIN_TEST_SETS_SQL = f"""
SELECT study_id, ts_hour_floor, f.substation,
       CASE WHEN ts_hour_floor >= cutoff_date THEN 'test' ELSE 'train' END AS set_name,
       CASE WHEN abs(actuals_substation_total) <= if(isnan(zero_band), NULL, zero_band) THEN 0
            ELSE actuals_substation_total END AS target,
       {", ".join(FEATURES)}
FROM ({SUBSTATION_HOURLY_FEATURES_SQL}) f
JOIN studies s ON upper(s.substation) = f.substation AND ts_hour_floor BETWEEN start_date AND end_date
ANTI JOIN exclude_periods p
  ON upper(p.substation) = f.substation AND ts_hour_floor BETWEEN period_start AND period_end
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert train and test features to z-scores using the saved training set statistics."""
    return datasets.standardize(
        train_test_sets(spark, data_dir), create_scratch_folder(spark, "scaling")
    )


Z_SCORE_TEMPLATE = """
({0} - avg({0}) FILTER (set_name = 'train') OVER study)
/ CASE WHEN stddev_pop({0}) FILTER (set_name = 'train') OVER study < 1e-9 THEN 1
       ELSE stddev_pop({0}) FILTER (set_name = 'train') OVER study END AS z_{0}
"""
STANDARDIZE_FEATURES_SQL = f"""
SELECT study_id, ts_hour_floor, set_name, {", ".join(map(Z_SCORE_TEMPLATE.format, FEATURES))}
FROM ({TRAIN_TEST_SETS_SQL})
WINDOW study AS (PARTITION BY study_id)
"""
