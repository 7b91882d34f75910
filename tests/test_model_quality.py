"""Tests for the modelling queries on the sample tables: row coverage and accuracy on held-out hours."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import make_arrow_table, open_duckdb
from wattloom.operators.rollup import MEASURES
from wattloom.plans.catalog import QUERIES
from wattloom.plans.features import SUBSTATION_HOURLY_FEATURES_SQL, TRAIN_TEST_SETS_SQL
from wattloom.plans.modelling import BACKTEST_ORIGINS
from wattloom.plans.totals import ACTUALS_SUBSTATION_TOTAL_SQL, SETTLED_SERIES_SQL
from wattloom.schemas import FEATURES, STUDY, TABLE_SCHEMAS, TIME, TOTAL

MODEL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.topic == "modelling" and not query.sql
]
pytestmark = pytest.mark.queries("stream_forecast_scoring", *MODEL_QUERIES)


@pytest.fixture(scope="module")
def result(sample):
    return lambda name: sample[name].to_pandas()


@pytest.fixture(scope="module")
def sets(sample_dir) -> pd.DataFrame:
    return open_duckdb(sample_dir).execute(TRAIN_TEST_SETS_SQL).df()


def _get_train_rows(sets: pd.DataFrame, min_rows: int = 48) -> pd.DataFrame:
    return (
        sets[sets.set_name == "train"]
        .groupby(STUDY)
        .filter(lambda rows: len(rows) >= min_rows)
    )


def _validate_scored_rows(
    predictions: pd.DataFrame, sets: pd.DataFrame, min_rows: int = 48
) -> pd.DataFrame:
    """Assert that exactly the test rows of trainable studies were scored, and return them with training statistics."""
    train_stats = (
        _get_train_rows(sets, min_rows)
        .groupby(STUDY)
        .target.agg(["mean", "min", "max"])
    )
    expected = sets[sets.set_name == "test"].join(train_stats, STUDY, how="inner")
    scored = expected.merge(
        predictions,
        on=[column for column in predictions if column in expected],
        validate="1:1",
    )
    assert len(scored) == len(expected) == len(predictions) > 0
    assert predictions.notna().all(axis=None)
    return scored


def _error_ratio(scored: pd.DataFrame) -> float:
    return (scored.prediction - scored.target).abs().sum() / (
        scored["mean"] - scored.target
    ).abs().sum()


def test_forecasts_beat_mean_baseline_and_stay_within_training_range(result, sets):
    scored = _validate_scored_rows(result("forecast_actuals"), sets)
    assert _error_ratio(scored) < 0.6
    assert scored.prediction.between(scored["min"], scored["max"]).all()


def test_reported_mae_matches_forecast_errors(result, sets):
    scored = _validate_scored_rows(result("forecast_actuals"), sets)
    report = result("train_random_forest").set_index(STUDY)
    assert (
        report.n_train.to_dict()
        == _get_train_rows(sets).groupby(STUDY).size().to_dict()
    )
    assert report.n_test.sum() == len(scored)
    for metric_col, prediction_col in [
        ("test_mae", "prediction"),
        ("baseline_mae", "mean"),
    ]:
        expected_mae = (
            (scored[prediction_col] - scored.target).abs().groupby(scored[STUDY]).mean()
        )
        assert report[metric_col].dropna().to_dict() == pytest.approx(
            expected_mae.to_dict(), abs=1e-9
        )


def test_streaming_forecasts_match_batch(result, sets):
    streamed, batch = (
        _validate_scored_rows(result(name), sets)
        for name in ("stream_forecast_scoring", "forecast_actuals")
    )
    np.testing.assert_allclose(streamed.prediction, batch.prediction, rtol=0, atol=1e-9)


def test_settled_output_forecasts_beat_mean_baseline(result, sample_dir):
    conn = open_duckdb(sample_dir)
    conn.execute(
        f"CREATE OR REPLACE VIEW actuals(ts_hour_floor, bid_mapping, actual) AS {SETTLED_SERIES_SQL}"
    )
    settled_sets = conn.execute(TRAIN_TEST_SETS_SQL).df()
    assert (
        _error_ratio(
            _validate_scored_rows(result("settled_actuals_to_forecast"), settled_sets)
        )
        < 0.6
    )


def test_pooled_forest_also_scores_studies_with_few_training_rows(result, sets):
    assert (
        _error_ratio(
            _validate_scored_rows(result("train_pooled_forest"), sets, min_rows=1)
        )
        < 0.7
    )


def test_backtest_trains_only_on_rows_before_each_origin(result, sets):
    backtest = result("rolling_backtest")
    scored_weeks = []
    for origin in map(pd.Timestamp, BACKTEST_ORIGINS):
        fold = sets[sets[TIME] < origin + pd.Timedelta(weeks=1)]
        fold = fold.assign(set_name=np.where(fold[TIME] < origin, "train", "test"))
        scored_weeks.append(
            week := _validate_scored_rows(backtest[backtest.origin == origin], fold)
        )
        assert week.n_train.equals(
            week[STUDY].map(_get_train_rows(fold).groupby(STUDY).size())
        )
    assert sum(map(len, scored_weeks)) == len(backtest)
    assert _error_ratio(pd.concat(scored_weeks)) < 0.6


def test_prediction_intervals_cover_80_percent_and_beat_baseline_pinball_loss(
    result, sets
):
    scored = _validate_scored_rows(result("forecast_intervals"), sets)
    quantiles = {"lower_mw": 0.1, "median_mw": 0.5, "upper_mw": 0.9}

    def pinball_loss(estimate, q):
        return np.maximum(
            q * (scored.target - estimate), (q - 1) * (scored.target - estimate)
        ).sum()

    train_targets = _get_train_rows(sets).groupby(STUDY).target
    baseline_loss = sum(
        pinball_loss(scored[STUDY].map(train_targets.quantile(q)), q)
        for q in quantiles.values()
    )
    assert scored.median_mw.between(scored.lower_mw, scored.upper_mw).all()
    assert 0.7 < scored.target.between(scored.lower_mw, scored.upper_mw).mean() < 0.9
    assert (
        sum(pinball_loss(scored[column], q) for column, q in quantiles.items())
        < 0.7 * baseline_loss
    )


def test_idle_classifier_beats_base_rate_brier_score(result, sets):
    scored = _validate_scored_rows(result("idle_hour_classifier"), sets)
    train = _get_train_rows(sets)
    base_rate = scored[STUDY].map((train.target == 0).groupby(train[STUDY]).mean())
    assert (scored.is_idle == (scored.target == 0)).all() and scored.p_idle.between(
        0, 1
    ).all()
    assert ((scored.p_idle - scored.is_idle) ** 2).mean() < 0.5 * (
        (base_rate - scored.is_idle) ** 2
    ).mean()


def test_single_strongly_correlated_feature_ranks_high_in_importance(result, sets):
    report = (
        result("forest_feature_importance").set_index([STUDY, "feature"]).sort_index()
    )
    hits = []
    assert len(report) == len(FEATURES) * _get_train_rows(sets)[STUDY].nunique()
    for study, rows in _get_train_rows(sets).groupby(STUDY):
        importances = report.importance[study]
        counts = report.n_values[study]
        assert counts.to_dict() == rows[list(FEATURES)].count().to_dict()
        assert (
            round(importances.sum(), 9) in (0, 1)
            and (importances >= 0).all()
            and not importances[counts == 0].any()
        )
        abs_corr = rows[[*FEATURES, "target"]].corr().target.drop("target").abs()
        if (abs_corr > 0.8).sum() == 1:
            hits.append((importances < importances[abs_corr.idxmax()]).sum() >= 3)
    assert np.mean(hits) >= 0.9


def test_grid_search_scores_every_candidate_on_contiguous_folds(result, sets):
    cv_results = result("grid_search")
    train_sizes = _get_train_rows(sets, 1).groupby(STUDY).size()
    fold_sizes = sum(
        np.bincount(5 * np.arange(n) // n, minlength=5) for n in train_sizes
    )
    assert (
        len(cv_results.drop_duplicates(["max_depth", "n_trees", "fold_no"]))
        == len(cv_results)
        == 20
    )
    assert (cv_results.n_valid == fold_sizes[cv_results.fold_no - 1]).all() and (
        cv_results.n_fit + cv_results.n_valid == train_sizes.sum()
    ).all()
    np.testing.assert_allclose(
        cv_results.mean_r2,
        cv_results.groupby(["max_depth", "n_trees"]).r2.transform("mean"),
    )
    assert (
        cv_results.is_best == (cv_results.mean_r2 == cv_results.mean_r2.max())
    ).all() and cv_results.mean_r2.max() > 0.45


def test_daily_shapes_cluster_tightly_around_nearest_centroid(result, sample_dir):
    totals = open_duckdb(sample_dir).execute(ACTUALS_SUBSTATION_TOTAL_SQL).df()
    hourly_means = totals.pivot_table(TOTAL, "substation", totals[TIME].dt.hour)
    shapes = hourly_means.div(hourly_means.abs().max(axis=1), axis=0).dropna()
    clusters = result("daily_shape_clusters").set_index("substation").sort_index()
    assert list(clusters.index) == list(shapes.index) and list(
        clusters.cluster_no.unique()
    ) == [1, 2, 3, 4, 5, 6]
    assert (
        clusters.n_totals == totals.groupby("substation").size()[clusters.index]
    ).all()
    centroids = shapes.groupby(clusters.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(clusters.distance, distances.min(axis=1), atol=1e-9)
    assert (clusters.distance**2).sum() < 0.25 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()


def test_model_is_replaced_only_after_drift_and_challenger_win(result, sets):
    models = result("retrain_on_drift")
    should_replace = (models.n_trial_hours >= 24) & (
        models.successor_mae < models.incumbent_mae
    )
    should_replace &= models.incumbent_mae > 1.5 * models.expected_mae
    assert sorted(models[STUDY]) == sorted(_get_train_rows(sets)[STUDY].unique())
    assert ((models.decision == "steady") == models.drift_day.isna()).all()
    assert (models.n_bad_days[models.drift_day.notna()] >= 2).all()
    assert ((models.decision == "replaced") == should_replace).all()


def test_replacing_deployed_models_at_least_halves_mae(result, sets):
    checks = result("retrain_in_service")
    replaced = checks[checks.decision == "replaced"]
    assert (
        len(checks)
        == 4 * _get_train_rows(sets)[STUDY].nunique()
        == len(checks.drop_duplicates([STUDY, "checked_at"]))
    )
    assert 0.15 < replaced[STUDY].nunique() / checks[STUDY].nunique() < 0.6
    assert replaced.successor_mae.sum() < 0.5 * replaced.incumbent_mae.sum()


def test_scenarios_shift_output_from_baseline_forecast(result):
    scenario_totals = (
        result("simulate_market_scenarios").groupby("scenario").sum(numeric_only=True)
    )
    baseline = (
        result("forecast_actuals")
        .sort_values(STUDY)
        .drop_duplicates(["substation", TIME])
    )
    assert scenario_totals.loc["base"].tolist() == pytest.approx(
        [len(baseline), baseline.target.sum(), baseline.prediction.sum(), 0]
    )
    assert (
        min(
            scenario_totals.change_mw["tight"],
            -scenario_totals.change_mw["low_renewables"],
        )
        > 0.02 * scenario_totals.simulated_mw["base"]
    )


def test_daily_forecast_builds_features_from_ingested_files(result, sets, sample_dir):
    files = pq.read_table(f"{sample_dir}/feed_files.parquet").to_pylist()
    conn = open_duckdb(sample_dir)
    loaded_ids = {
        file_id
        for file_id, _, status, *_ in brute_force.ledger(files)
        if status == "loaded"
    }
    for feed in (measure.table for measure in MEASURES.values()):
        feed_files = (
            file
            for file in files
            if file["feed"] == feed and file["file_id"] in loaded_ids
        )
        schema = ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in list(TABLE_SCHEMAS[feed].items())[:3]
        )
        feed_table = make_arrow_table(
            schema,
            (row for file in feed_files for row in brute_force.accepted_rows(file)),
        )
        conn.from_arrow(feed_table).create_view(feed)
    forecast = result("deliveries_to_forecast").join(
        _get_train_rows(sets).groupby(STUDY).target.mean(), STUDY, how="outer"
    )
    assert len(forecast) == 48 * forecast[STUDY].nunique() and forecast[
        ["prediction", "target"]
    ].notna().all(axis=None)

    expected = conn.execute(SUBSTATION_HOURLY_FEATURES_SQL).df()
    metered = forecast.merge(
        expected, on=[TIME, "substation"], suffixes=("", "_expected")
    )
    assert len(metered) == forecast[TOTAL].count() < len(forecast)
    for name in (TOTAL, *FEATURES):
        np.testing.assert_allclose(
            metered[name], metered[f"{name}_expected"], atol=1e-9
        )
    errors = metered[["prediction", "target"]].sub(metered[TOTAL], axis=0).abs().sum()
    assert errors.prediction < 0.8 * errors.target
