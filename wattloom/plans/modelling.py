"""Query plans that train and evaluate models of each study's output on its train and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import TimeLike
from wattloom.jobs import forecasting
from wattloom.jobs.chain import forecast_from_settlements
from wattloom.jobs.daily import forecast_from_deliveries
from wattloom.jobs.datasets import write_train_test_sets
from wattloom.jobs.drift import aggregate_log_hourly, replace_drifted_models
from wattloom.jobs.scenarios import simulate_scenarios
from wattloom.models import baselines, evaluation, forests
from wattloom.models.clusters import cluster_daily_profiles
from wattloom.models.pooled import PooledForest, search_forest_size
from wattloom.operators.batches import filter_time_range, split_into_time_batches
from wattloom.operators.joins import union_by_name
from wattloom.operators.studies import is_test, is_train, build_study_sets
from wattloom.plans.correlations import R_UNLESS_FLAT
from wattloom.plans.features import TRAIN_TEST_SETS_SQL, train_test_sets
from wattloom.plans.totals import actuals_substation_total
from wattloom.schemas import FEATURES, STUDY, TARGET, TIME
from wattloom.sources.landing import unpack_archive
from wattloom.sources.storage import materialize, create_scratch_folder
from wattloom.sources.tables import MarketTables
from wattloom.sources.wide_csv import append_wide, needs_multi_line

# Default forecast origins (Mondays) for backtesting weekly retraining.
BACKTEST_ORIGINS = ("2024-02-26", "2024-03-04", "2024-03-11")
# Default first and last hour of the daily forecast, covering the two days after the history ends.
FORECAST_HOURS = ("2024-03-18 00:00:00", "2024-03-19 23:00:00")
SERVICE_CHECKS = 4


def _prepare_sets_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    """Write the train/test sets, train the models, and return the sets and the model directory."""
    tables = MarketTables(spark, data_dir)
    model_dir = create_scratch_folder(spark, "models")
    study_sets = write_train_test_sets(tables, create_scratch_folder(spark, "sets"))
    forecasting.train_models(study_sets, model_dir, studies=tables.studies)
    return study_sets, model_dir


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest per study, and compare its test error with a mean baseline."""
    study_sets, model_dir = _prepare_sets_and_models(spark, data_dir)
    return forecasting.holdout_errors(
        study_sets, forecasting.load_models(spark, model_dir)
    )


def forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly output from each study's cutoff onward, using saved and reloaded random forests."""
    study_sets, model_dir = _prepare_sets_and_models(spark, data_dir)
    return forecasting.forecast(
        study_sets, model_dir, create_scratch_folder(spark, "forecasts")
    )


def settled_actuals_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable job that forecasts settled output from the wide-format CSV files."""
    tables = MarketTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "chain")
    append_wide(tables.actuals_wide, f"{scratch_dir}/wide")
    multi_line = needs_multi_line(tables.actuals_wide)
    return forecast_from_settlements(
        spark, f"{scratch_dir}/wide", tables, f"{scratch_dir}/work", multi_line
    )


def deliveries_to_forecast(
    spark: SparkSession, data_dir: str, hours: Sequence[TimeLike] = FORECAST_HOURS
) -> DataFrame:
    """Run the daily job: forecast every hour of the horizon with each saved model, using only delivered files."""
    tables = MarketTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "daily")
    _, model_dir = _prepare_sets_and_models(spark, data_dir)
    archive = tables.feed_files
    landing_dir = f"{scratch_dir}/landing"
    unpack_archive(archive, landing_dir)
    return forecast_from_deliveries(
        landing_dir,
        tables.unit_metadata,
        model_dir,
        *hours,
        f"{scratch_dir}/work",
        manifest=archive,
    )


def simulate_market_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's output over the test period under tight-market and low-renewables scenarios."""
    study_sets, model_dir = _prepare_sets_and_models(spark, data_dir)
    return simulate_scenarios(
        study_sets.where(is_test()),
        MarketTables(spark, data_dir).unit_metadata,
        model_dir,
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved model drifted after its cutoff and whether a retrained model replaced it."""
    study_sets, model_dir = _prepare_sets_and_models(spark, data_dir)
    return replace_drifted_models(study_sets, model_dir)


def retrain_in_service(
    spark: SparkSession, data_dir: str, n_checks: int = SERVICE_CHECKS
) -> DataFrame:
    """Run periodic drift checks on the production monitoring log and return the retraining decisions.

    Each check uses the models left by the previous one.
    """
    _, model_dir = _prepare_sets_and_models(spark, data_dir)
    hourly_log = materialize(
        aggregate_log_hourly(MarketTables(spark, data_dir).monitored_hours), "log"
    )
    check_results = []
    for batch_end, _ in split_into_time_batches(hourly_log, TIME, n_checks):
        decisions = replace_drifted_models(
            filter_time_range(hourly_log, TIME, None, batch_end), model_dir
        )
        checked_at = F.lit(batch_end and str(batch_end)).cast("timestamp_ntz")
        check_results.append(
            materialize(decisions.withColumn("checked_at", checked_at), "decisions")
        )
    return union_by_name(check_results)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the five features in each study's random forest."""
    train_df = train_test_sets(spark, data_dir).where(is_train())
    return forests.feature_importances(forests.fit_forests(train_df, FEATURES))


def rolling_backtest(
    spark: SparkSession, data_dir: str, origins: Sequence[TimeLike] = BACKTEST_ORIGINS
) -> DataFrame:
    """Run a rolling-origin backtest: retrain at each origin and forecast the following week."""
    return evaluation.backtest(train_test_sets(spark, data_dir), origins)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 10th, 50th and 90th percentiles of output for each test hour."""
    return evaluation.predict_intervals(train_test_sets(spark, data_dir))


def idle_hour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a study's substation is idle in each test hour."""
    return evaluation.predict_idle_probabilities(train_test_sets(spark, data_dir))


def train_pooled_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one random forest across all studies and score the test sets, even for studies with little history."""
    study_sets = train_test_sets(spark, data_dir)
    model_dir = create_scratch_folder(spark, "pooled")
    PooledForest.train(study_sets.where(is_train()), model_dir)
    return (
        PooledForest.load(spark, model_dir)
        .predict(study_sets.where(is_test()))
        .select(STUDY, TIME, TARGET, "prediction")
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four sizes of the pooled forest with five-fold cross-validation on the training set."""
    return search_forest_size(
        train_test_sets(spark, data_dir).where(is_train()),
        create_scratch_folder(spark, "pooled"),
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster substations by average daily profile into at most six groups that could each share a model."""
    return cluster_daily_profiles(actuals_substation_total(spark, data_dir))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward feature selection for each study's linear model and report the fit after each step."""
    return baselines.forward_selection(
        build_study_sets(MarketTables(spark, data_dir)).where(is_train())
    )


def best_feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate linear regression on each study's most correlated feature and report its test error."""
    return baselines.fit_univariate_baselines(train_test_sets(spark, data_dir))


BEST_FEATURE_REGRESSION_SQL = f"""
WITH points AS MATERIALIZED (
    FROM (SELECT study_id, set_name, target AS y, unnest(range(5)) AS place, unnest({list(FEATURES)}) AS feature,
                 unnest([{", ".join(FEATURES)}]) AS x
          FROM ({TRAIN_TEST_SETS_SQL}))
    WHERE x IS NOT NULL),
lines AS (
    SELECT study_id, feature, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n_train
    FROM points WHERE set_name = 'train'
    GROUP BY study_id, place, feature HAVING n_train >= 48 AND {R_UNLESS_FLAT} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY round(abs(corr(x, y)), 9) DESC, place) = 1)
SELECT lines.*, count(x) AS n_test, avg(abs(intercept + slope * x - y)) AS test_mae
FROM lines LEFT JOIN (FROM points WHERE set_name = 'test') USING (study_id, feature)
GROUP BY ALL
"""


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's test error for persistence forecasts with one-day and one-week lags."""
    return baselines.persistence_errors(
        build_study_sets(MarketTables(spark, data_dir), features=())
    )


PERSISTENCE_BASELINE_SQL = f"""
WITH sets AS MATERIALIZED ({TRAIN_TEST_SETS_SQL})
SELECT now.study_id, lag_hours, count(*) AS n_test, count(past.target) AS n_scored,
       avg(past.target - now.target) AS bias, avg(abs(past.target - now.target)) AS mae,
       sqrt(avg((past.target - now.target) ** 2)) AS rmse
FROM (SELECT *, unnest([24, 168]) AS lag_hours FROM sets WHERE set_name = 'test') now
LEFT JOIN sets past ON past.study_id = now.study_id AND past.ts_hour_floor = now.ts_hour_floor - to_hours(lag_hours)
GROUP BY ALL
"""
