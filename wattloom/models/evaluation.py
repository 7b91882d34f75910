"""Backtests, prediction intervals and idle-hour probabilities based on the per-study random forests.

The `train_test` inputs hold the train and test sets. They are read several times and should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_WEEK, TimeLike, wall_time
from wattloom.models.forests import (
    Z_QUANTIZATION_STEPS,
    fit_and_predict,
    fit_forests,
    model_summaries,
    out_of_bag_predictions,
    predict,
    clip_to_train_range,
)
from wattloom.operators.studies import is_test, is_train
from wattloom.schemas import STUDY, TARGET, TIME
from wattloom.sources.storage import materialize

INTERVAL_QUANTILES = {"lower_mw": 0.1, "median_mw": 0.5, "upper_mw": 0.9}
# Residuals are binned by predicted value. These set the maximum number of bins and the minimum rows per bin.
MAX_LEVELS = 8
MIN_LEVEL_ROWS = 40


def backtest(
    df: DataFrame, origins: Sequence[TimeLike], horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Run a rolling-origin backtest: at each origin, fit each study on earlier rows and forecast `horizon_hours`.

    All origins are fitted in the same job.
    """
    return fit_and_predict(
        df, F.array_distinct(F.array(*map(wall_time, origins))), horizon_hours
    )


def predict_idle_probabilities(train_test: DataFrame) -> DataFrame:
    """Return whether each test row's target is 0, and the probability of that from a forest fitted on 0/1 labels."""
    labelled = train_test.withColumn("is_idle", F.col(TARGET) == 0)
    train = labelled.where(is_train()).withColumn(
        "idleness", F.col("is_idle").cast("double")
    )
    models = materialize(fit_forests(train, target="idleness"), "idle")
    scored = predict(labelled.where(is_test()), models)
    return scored.select(STUDY, TIME, "is_idle", F.col("prediction").alias("p_idle"))


def _error_quantiles_by_level(models: DataFrame) -> DataFrame:
    """Return each study's prediction bins, sorted by `level`, with the `INTERVAL_QUANTILES` of their residuals."""
    study_window = Window.partitionBy(STUDY)
    n_rows = F.count("*").over(study_window)
    n_bins = F.least(
        F.greatest(F.floor(n_rows / MIN_LEVEL_ROWS), F.lit(1)), F.lit(MAX_LEVELS)
    )
    residual_quantiles = F.percentile(
        F.col(TARGET) - F.col("prediction"), list(INTERVAL_QUANTILES.values())
    )
    return (
        out_of_bag_predictions(models)
        .withColumn(
            "level_no",
            F.floor(
                (F.rank().over(study_window.orderBy("prediction")) - 1)
                * n_bins
                / n_rows
            ),
        )
        .groupBy(STUDY, "level_no")
        .agg(
            F.struct(
                F.min("prediction").alias("level"), residual_quantiles.alias("errors")
            ).alias("band")
        )
        .groupBy(STUDY)
        .agg(F.sort_array(F.collect_list("band")).alias("bands"))
    )


def predict_intervals(train_test: DataFrame) -> DataFrame:
    """Return a nominal 80% prediction interval and a median for each test row.

    The bounds are the prediction plus quantiles of the forest's out-of-bag residuals for similar predicted
    values. For example, a solar plant gets a narrow interval at night and a wide one at noon.
    """
    models = materialize(fit_forests(train_test.where(is_train())), "ranges")
    bin_number = F.size(
        F.filter("bands", lambda band: band["level"] <= F.col("prediction"))
    )
    # Widen the bounds by one target quantization step, so that a constant output falls inside the interval.
    quantization_step = F.col("target_scaling.scale") / Z_QUANTIZATION_STEPS
    bounds = (
        clip_to_train_range(
            F.col("prediction") + F.col("errors")[i] + (i - 1) * quantization_step
        ).alias(name)
        for i, name in enumerate(INTERVAL_QUANTILES)
    )
    return (
        predict(train_test.where(is_test()), models)
        .join(
            _error_quantiles_by_level(models).join(model_summaries(models), STUDY),
            STUDY,
        )
        .withColumn(
            "errors", F.element_at("bands", F.greatest(bin_number, F.lit(1)))["errors"]
        )
        .select(STUDY, TIME, TARGET, *bounds)
    )
