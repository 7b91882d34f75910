"""Intermediate DataFrames of the larger queries, for tracing row lineage and debugging dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import add_hours
from wattloom.functions.parsing import parse_date
from wattloom.functions.values import normalize_name, nan_to_null
from wattloom.operators import (
    align,
    calendar,
    correlation,
    register,
    reshape,
    rollup,
    studies,
)
from wattloom.operators.features import build_hourly_features
from wattloom.operators.joins import union_by_name
from wattloom.operators.periods import drop_excluded
from wattloom.plans.correlations import TARGET_CORRELATIONS_SQL
from wattloom.plans.features import (
    SPINE_END,
    SPINE_START,
    STUDY_SPINES_SQL,
    SUBSTATION_FEATURE_TABLE_SQL,
    TOTALS_WITH_PRICES_SQL,
    TOTALS_WITH_VOLTAGES_SQL,
    substation_feature_table,
)
from wattloom.plans.scoping import SCOPED_TOTALS_SQL
from wattloom.plans.totals import (
    ACTUALS_SUBSTATION_TOTAL_SQL,
    RENEW_SUBSTATION_TOTAL_SQL,
    SETTLED_SERIES_SQL,
    UPPER_TOTALS_SQL,
    actuals_substation_total,
    renew_substation_total,
)
from wattloom.schemas import STUDY, SUBSTATION, TIME, TOTAL
from wattloom.sources import wide_csv
from wattloom.sources.storage import create_scratch_folder
from wattloom.sources.tables import MarketTables

NAMING_TABLES = ("unit_metadata", "voltages", "studies", "exclude_periods")


def parse_dispatch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the settlement data with its parsed date and row count."""
    by_raw_date = MarketTables(spark, data_dir).actuals_wide.groupBy(
        F.col("dispatch_date").alias("written")
    )
    return by_raw_date.agg(F.count("*").alias("n_rows")).withColumn(
        "dispatch_date", parse_date("written")
    )


PARSE_DISPATCH_DATE_SQL = r"""
SELECT written, count(*) AS n_rows,
       CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(written, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS dispatch_date
FROM (SELECT dispatch_date AS written FROM actuals_wide)
GROUP BY written
"""


def unpivot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide settlement table into an unsorted hourly series."""
    return reshape.unpivot_hours(
        reshape.parse_dates_and_drop_invalid(MarketTables(spark, data_dir).actuals_wide)
    )


UNPIVOT_HOURS_SQL = SETTLED_SERIES_SQL


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the hourly settlement series by time and settlement point, the order used for publishing."""
    return reshape.sort_by_time(unpivot_hours(spark, data_dir))


SORT_BY_TIME_SQL = f"FROM ({SETTLED_SERIES_SQL}) ORDER BY dispatch_date NULLS LAST, settlement_point NULLS LAST"


def sink_long_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly settlement series to CSV and read it back as a downstream consumer would."""
    output_dir = create_scratch_folder(spark, "series")
    wide_csv.write_series(sort_by_time(spark, data_dir), output_dir)
    return wide_csv.read_series(
        spark,
        output_dir,
        wide_csv.needs_multi_line(MarketTables(spark, data_dir).actuals_wide),
    )


SINK_LONG_ACTUALS_SQL = SETTLED_SERIES_SQL


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the settlement series columns to the hour and bid columns that the rollup expects."""
    return reshape.as_readings(unpivot_hours(spark, data_dir))


PROJECT_RENAME_SQL = (
    f"FROM ({SETTLED_SERIES_SQL}) series(ts_hour_floor, bid_mapping, actual)"
)


def add_hour_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the wall-clock hour-ending timestamp, which many markets use to label hours, to settled readings."""
    return project_rename(spark, data_dir).withColumn("hour_ending", add_hours(TIME, 1))


ADD_HOUR_OFFSET_SQL = f"SELECT *, ts_hour_floor + INTERVAL 1 HOUR AS hour_ending FROM ({PROJECT_RENAME_SQL})"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union telemetry and settled readings by name. Settled rows have null `meter_id` and `received_at`."""
    telemetry = MarketTables(spark, data_dir).actuals.withColumn(
        "actual", nan_to_null("actual")
    )
    return union_by_name([telemetry, project_rename(spark, data_dir)])


UNION_BATCHES_SQL = f"""
SELECT * REPLACE (if(isnan(actual), NULL, actual) AS actual) FROM actuals
UNION ALL BY NAME
{PROJECT_RENAME_SQL}
"""


def normalize_substation_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw substation name per source table with its normalized join key and row count."""
    tables = MarketTables(spark, data_dir)
    raw_names = union_by_name(
        tables[name].select(
            F.lit(name).alias("source"), F.col(SUBSTATION).alias("written")
        )
        for name in NAMING_TABLES
    )
    name_counts = raw_names.groupBy("source", "written").agg(
        F.count("*").alias("n_rows")
    )
    return name_counts.withColumn(SUBSTATION, normalize_name("written"))


NORMALIZE_SUBSTATION_NAME_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS source, written, count(*) AS n_rows, upper(written) AS substation
    FROM (SELECT substation AS written FROM {name}) GROUP BY written
    """ for name in NAMING_TABLES)


def hourly_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an hourly time spine for each study window, anchored at the window start."""
    return calendar.study_spines(MarketTables(spark, data_dir).studies)


HOURLY_SPINE_SQL = STUDY_SPINES_SQL


def distinct_bid_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (node, substation, bid) mappings used to roll up readings."""
    return register.distinct_bid_triples(MarketTables(spark, data_dir).unit_metadata)


DISTINCT_BID_MAPPING_SQL = (
    "SELECT DISTINCT resource_node, substation, bid_mapping FROM unit_metadata"
)


def join_actuals_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to every node and substation its bid maps to, keeping unmapped readings."""
    tables = MarketTables(spark, data_dir)
    return rollup.join_actuals_to_register(tables.actuals, tables.unit_metadata)


JOIN_ACTUALS_METADATA_SQL = f"""
SELECT a.* REPLACE (if(isnan(actual), NULL, actual) AS actual), resource_node, substation
FROM actuals a LEFT JOIN ({DISTINCT_BID_MAPPING_SQL}) m ON a.bid_mapping IS NOT DISTINCT FROM m.bid_mapping
"""


def join_renew_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each forecast to every metadata row for its unit, keeping forecasts for unknown units."""
    tables = MarketTables(spark, data_dir)
    return rollup.join_forecasts_to_register(
        tables.renew_forecast, tables.unit_metadata
    )


JOIN_RENEW_METADATA_SQL = """
SELECT f.* REPLACE (if(isnan(f.renew_forecast), NULL, f.renew_forecast) AS renew_forecast),
       m.* EXCLUDE (unit_id) REPLACE (if(isnan(capacity), NULL, capacity) AS capacity)
FROM renew_forecast f LEFT JOIN unit_metadata m ON f.unit_id IS NOT DISTINCT FROM m.unit_id
"""


def join_actuals_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join substation totals to the voltages whose timestamps fall on the hourly spine."""
    totals = actuals_substation_total(spark, data_dir)
    return align.attach_voltages(
        totals, MarketTables(spark, data_dir).voltages, SPINE_START, SPINE_END
    )


JOIN_ACTUALS_VOLTAGES_SQL = TOTALS_WITH_VOLTAGES_SQL


def join_lmps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join totals and voltages to the market-wide price, keeping hours that have only a price."""
    return align.attach_prices(
        join_actuals_voltages(spark, data_dir), MarketTables(spark, data_dir).lmps
    )


JOIN_LMPS_SQL = TOTALS_WITH_PRICES_SQL


def join_renew_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join substation totals to renewable forecast totals on substation and hour."""
    return align.attach_renew_totals(
        actuals_substation_total(spark, data_dir),
        renew_substation_total(spark, data_dir),
    )


JOIN_RENEW_TOTALS_SQL = f"""
FROM ({ACTUALS_SUBSTATION_TOTAL_SQL}) LEFT JOIN ({RENEW_SUBSTATION_TOTAL_SQL}) USING (ts_hour_floor, substation)
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feature table rows that contain any null value."""
    return correlation.drop_incomplete_rows(substation_feature_table(spark, data_dir))


DROP_INCOMPLETE_ROWS_SQL = (
    f"FROM ({SUBSTATION_FEATURE_TABLE_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)


def filter_nonzero_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete feature table rows with nonzero substation output."""
    return correlation.drop_zero_totals(drop_incomplete_rows(spark, data_dir))


FILTER_NONZERO_ACTUALS_SQL = (
    f"FROM ({DROP_INCOMPLETE_ROWS_SQL}) WHERE actuals_substation_total <> 0"
)


def drop_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact input to `target_correlations`: complete, nonzero rows without the time column."""
    return correlation.drop_time_key(filter_nonzero_actuals(spark, data_dir))


DROP_TIME_KEY_SQL = (
    f"SELECT * EXCLUDE (ts_hour_floor) FROM ({FILTER_NONZERO_ACTUALS_SQL})"
)


def absolute_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature with the highest absolute correlation with output, over complete rows market-wide."""
    top_feature = correlation.find_most_correlated(
        substation_feature_table(spark, data_dir), by=(), optional=()
    )
    return top_feature.withColumn("abs_r", F.abs("r"))


ABSOLUTE_CORRELATION_SQL = f"""
SELECT feature, r, n_rows, abs_r FROM ({TARGET_CORRELATIONS_SQL})
WHERE pooled AND target_col = 'actuals_substation_total' AND r IS NOT NULL
ORDER BY round(abs_r, 9) DESC, feature <> 'voltage', feature LIMIT 1
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the totals in each study window as train or test, before applying exclusions and the zero band."""
    tables = MarketTables(spark, data_dir)
    study_rows = studies.filter_to_study_windows(
        build_hourly_features(tables, [], names=tables.studies), tables.studies
    )
    return study_rows.select(STUDY, TIME, SUBSTATION, studies.set_name(), TOTAL)


SPLIT_TRAIN_TEST_SQL = f"""
SELECT study_id, ts_hour_floor, t.substation, if(ts_hour_floor >= cutoff_date, 'test', 'train') AS set_name,
       actuals_substation_total
FROM ({SCOPED_TOTALS_SQL}) t
JOIN studies s ON upper(s.substation) = t.substation AND ts_hour_floor BETWEEN start_date AND end_date
"""


def exclude_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all substation totals outside the exclusion periods, with uppercased substation names."""
    tables = MarketTables(spark, data_dir)
    return drop_excluded(build_hourly_features(tables, []), tables.exclude_periods)


EXCLUDE_PERIODS_SQL = f"""
FROM ({UPPER_TOTALS_SQL}) t ANTI JOIN exclude_periods p
  ON upper(p.substation) = t.substation AND ts_hour_floor BETWEEN period_start AND period_end
"""


def apply_zero_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's totals with a target column that sets values within the zero band to 0."""
    tables = MarketTables(spark, data_dir)
    study_rows = studies.join_studies(
        build_hourly_features(tables, [], names=tables.studies), tables.studies
    )
    return study_rows.select(STUDY, TIME, SUBSTATION, TOTAL, studies.banded_target())


APPLY_ZERO_BAND_SQL = f"""
SELECT study_id, ts_hour_floor, t.substation, actuals_substation_total,
       if(abs(actuals_substation_total) <= zero_band AND NOT isnan(zero_band), 0, actuals_substation_total) AS target
FROM ({SCOPED_TOTALS_SQL}) t JOIN studies s ON upper(s.substation) = t.substation
"""
