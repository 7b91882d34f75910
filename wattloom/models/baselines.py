"""Baselines for the random forests: persistence, univariate linear regression and forward feature selection."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_WEEK, to_epoch_micros
from wattloom.functions.moments import (
    RANKING_DECIMALS,
    safe_corr,
    correlation_strength,
    has_variation,
)
from wattloom.functions.series import lag_by_hours
from wattloom.functions.values import null_to_zero
from wattloom.models.forests import MIN_TRAIN_ROWS
from wattloom.operators.studies import SET_NAME, is_test, is_train
from wattloom.schemas import FEATURES, STUDY, TARGET, TIME

# A feature is skipped as collinear if the selected features leave at most this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def persistence_errors(
    train_test: DataFrame, lags: Sequence[int] = (24, HOURS_PER_WEEK)
) -> DataFrame:
    """Compute per-study test metrics for a persistence forecast, which uses the target exactly `lag_hours` earlier."""
    errors = F.array(
        *(lag_by_hours(TARGET, lag, STUDY, "clock") - F.col(TARGET) for lag in lags)
    )
    return (
        train_test.select(STUDY, SET_NAME, TARGET, to_epoch_micros(TIME).alias("clock"))
        .withColumn("errors", errors)
        .where(is_test())
        .select(STUDY, F.posexplode("errors").alias("place", "error"))
        .groupBy(STUDY, F.get(F.lit(list(lags)), "place").alias("lag_hours"))
        .agg(
            F.count("*").alias("n_test"),
            F.count("error").alias("n_scored"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        )
    )


def fit_univariate_baselines(
    train_test: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit a least-squares regression on each study's most correlated feature and compute its test error.

    `train_test` is read twice, so it should be materialized.
    """
    regression = F.struct(
        correlation_strength(safe_corr("x", TARGET)).alias("strength"),
        -F.col("place"),
        "place",
        F.regr_slope(TARGET, "x").alias("slope"),
        F.regr_intercept(TARGET, "x").alias("intercept"),
        F.count("*").alias("n_train"),
    )
    best_fits = (
        train_test.where(is_train())
        .select(STUDY, TARGET, F.posexplode(F.array(*features)).alias("place", "x"))
        .dropna(subset="x")
        .groupBy(STUDY, "place")
        .agg(regression.alias("line"))
        .where((F.col("line.n_train") >= MIN_TRAIN_ROWS) & F.isnotnull("line.strength"))
        .groupBy(STUDY)
        .agg(F.max("line").alias("line"))
        .select(STUDY, "line.place", "line.slope", "line.intercept", "line.n_train")
    )
    error = (
        F.col("intercept")
        + F.col("slope") * F.get(F.array(*features), "place")
        - F.col(TARGET)
    )
    return (
        best_fits.join(train_test.where(is_test()), STUDY, "left")
        .groupBy(
            STUDY,
            F.get(F.lit(list(features)), "place").alias("feature"),
            "slope",
            "intercept",
            "n_train",
        )
        .agg(F.count(error).alias("n_test"), F.avg(F.abs(error)).alias("test_mae"))
    )


def _select_features_greedily(covariance: np.ndarray, min_gain: float) -> list[dict]:
    """Run forward selection on a covariance matrix whose last column is the target.

    Each step regresses the selected feature out of every column, so the target's remaining variance
    is the residual variance of the current least-squares fit.
    """
    variances = covariance.diagonal().copy()
    steps = []
    r2 = 0.0
    while (
        remaining := np.flatnonzero(
            covariance.diagonal()[:-1] > COLLINEARITY_TOLERANCE * variances[:-1]
        )
    ).size:
        gains = (
            covariance[remaining, -1] ** 2
            / covariance[remaining, remaining]
            / variances[-1]
        )
        best = np.argmax(np.round(r2 + gains, RANKING_DECIMALS))
        if gains[best] < min_gain:
            break
        feature_idx = remaining[best]
        r2 = r2 + gains[best]
        steps.append({"step_no": len(steps) + 1, "place": feature_idx, "r2": r2})
        covariance = (
            covariance
            - np.outer(covariance[feature_idx], covariance[feature_idx])
            / covariance[feature_idx, feature_idx]
        )
    return steps


def forward_selection(
    train: DataFrame, features: Sequence[str] = FEATURES, min_gain: float = 0.001
) -> DataFrame:
    """Greedily add the feature that most improves each study's linear R-squared, until the gain is below `min_gain`.

    Candidates are the features that are non-null in more than half of the study's rows. Rows missing any
    candidate are dropped. Spark aggregates each study to a covariance matrix, on which the selection runs.
    """

    @F.pandas_udf("array<struct<step_no: int, place: int, r2: double>>")
    def select_features(upper_triangles: pd.Series) -> pd.Series:
        return upper_triangles.map(
            lambda triangle: _select_features_greedily(
                triangle[triangle_index], min_gain
            )
        )

    columns = [*features, TARGET]
    triangle_index = np.zeros((len(columns), len(columns)), int)
    upper_indices = np.triu_indices(len(columns))
    triangle_index[upper_indices] = triangle_index.T[upper_indices] = np.arange(
        len(upper_indices[0])
    )

    # Replace non-candidate features with a constant, so they cause no rows to be dropped and are never selected.
    study_window = Window.partitionBy(STUDY)
    candidates = {
        name: F.when(
            2 * F.count(name).over(study_window) > F.count("*").over(study_window),
            F.col(name),
        ).otherwise(0.0)
        for name in features
    }
    has_variance = {name: has_variation(name) for name in features} | {
        TARGET: has_variation(TARGET, min_span=0)
    }
    covariances = (
        null_to_zero(
            F.when(
                has_variance[columns[i]] & has_variance[columns[j]],
                F.covar_pop(columns[i], columns[j]),
            )
        )
        for i, j in zip(*upper_indices)
    )
    return (
        train.select(STUDY, *columns)
        .withColumns(candidates)
        .dropna()
        .groupBy(STUDY)
        .agg(
            F.count("*").alias("n_rows"),
            has_variance[TARGET].alias("varies"),
            F.array(*covariances).alias("triangle"),
        )
        .where((F.col("n_rows") >= MIN_TRAIN_ROWS) & F.col("varies"))
        .select(STUDY, "n_rows", F.inline(select_features("triangle")))
        .select(
            STUDY,
            "step_no",
            F.get(F.lit(list(features)), "place").alias("feature"),
            "r2",
            "n_rows",
        )
    )
