"""Monitor the daily error of saved models and replace drifted models when a retrained one performs better."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import to_calendar_date, floor_hour
from wattloom.functions.values import nan_to_null
from wattloom.jobs.forecasting import load_models, save_models
from wattloom.models import forests
from wattloom.models.trees import ForestSettings
from wattloom.operators.scaling import scaled_columns
from wattloom.schemas import DAY, FEATURES, STUDY, TARGET, TIME
from wattloom.sources import storage

# Minimum hours of data for a daily error or a holdout evaluation to be meaningful.
MIN_DAY_HOURS = 12
MIN_HOLDOUT_HOURS = 24
# Fraction of the days since drift onset used to train the challenger model. The rest are held out.
TRAIN_FRACTION = 2 / 3


def aggregate_log_hourly(log_df: DataFrame) -> DataFrame:
    """Aggregate the production log to one row per study and hour with a non-null target.

    Values within the same hour are averaged. Rows with a null study or time are dropped.
    """
    avg_exprs = (F.avg(nan_to_null(name)).alias(name) for name in (TARGET, *FEATURES))
    return (
        log_df.groupBy(STUDY, floor_hour(TIME).alias(TIME))
        .agg(*avg_exprs)
        .dropna(subset=[STUDY, TIME, TARGET])
    )


def _absolute_error() -> Column:
    return F.abs(F.col("prediction") - F.col(TARGET))


def _filter_unseen_rows(df: DataFrame, models: DataFrame) -> DataFrame:
    """Keep the rows after the training cutoff of their study's model."""
    cutoffs = forests.model_summaries(models).select(STUDY, "trained_through")
    return (
        df.join(cutoffs, STUDY)
        .where(F.col(TIME) > F.col("trained_through"))
        .drop("trained_through")
    )


def _compute_daily_errors(df: DataFrame, models: DataFrame) -> DataFrame:
    return (
        forests.predict(_filter_unseen_rows(df, models), models)
        .groupBy(STUDY, to_calendar_date(TIME).alias(DAY))
        .agg(F.count("*").alias("n_hours"), F.avg(_absolute_error()).alias("mae"))
    )


def _detect_drift(
    daily_errors: DataFrame, models: DataFrame, tolerance: float, patience: int
) -> DataFrame:
    """Return each model's out-of-bag error, its number of bad days, and the day its latest drift was detected."""
    baseline = (
        forests.out_of_bag_predictions(models)
        .groupBy(STUDY)
        .agg(F.avg(_absolute_error()).alias("expected_mae"))
    )
    is_bad = F.when(
        F.col("n_hours") >= MIN_DAY_HOURS,
        F.col("mae") > tolerance * F.col("expected_mae"),
    )
    cumulative_window = Window.partitionBy(STUDY).orderBy(F.unix_date(DAY))
    trailing_window = cumulative_window.rangeBetween(1 - patience, 0)
    latest_drift_start_key = F.when(
        F.col("has_drifted"), F.struct("spell", -F.unix_date(DAY))
    )
    return (
        baseline.join(daily_errors, STUDY, "left")
        .withColumn("has_drifted", F.count_if(is_bad).over(trailing_window) == patience)
        .withColumn(
            "has_recovered", F.count_if(~is_bad).over(trailing_window) == patience
        )
        .withColumn("spell", F.count_if("has_recovered").over(cumulative_window))
        .groupBy(STUDY, "expected_mae")
        .agg(
            F.count(DAY).alias("n_days"),
            F.count_if(is_bad).alias("n_bad_days"),
            F.max_by(DAY, latest_drift_start_key).alias("drift_day"),
            F.max(DAY).alias("last_day"),
        )
    )


def _filter_post_drift_rows(
    df: DataFrame, drift_status: DataFrame, patience: int
) -> DataFrame:
    """Select the challengers' training rows. Pre-drift rows no longer reflect the plant's behaviour."""
    onset = F.date_sub("drift_day", patience - 1)
    n_train_days = F.greatest(
        F.floor(TRAIN_FRACTION * (F.date_diff("last_day", onset) + 1)), F.lit(patience)
    )
    return df.join(drift_status, STUDY).where(
        F.date_diff(to_calendar_date(TIME), onset).between(0, n_train_days - 1)
    )


def _compare_holdout_errors(
    challenger_errors: DataFrame, champion_errors: DataFrame
) -> DataFrame:
    """Compute both models' MAE per study over the hours that neither was trained on."""
    hours = F.col("n_hours")
    return (
        challenger_errors.join(
            champion_errors.select(STUDY, DAY, F.col("mae").alias("old_mae")),
            [STUDY, DAY],
        )
        .groupBy(STUDY)
        .agg(
            F.sum(hours).alias("n_trial_hours"),
            (F.sum(F.col("old_mae") * hours) / F.sum(hours)).alias("incumbent_mae"),
            (F.sum(F.col("mae") * hours) / F.sum(hours)).alias("successor_mae"),
        )
    )


def replace_drifted_models(
    df: DataFrame,
    folder: str,
    tolerance: float = 1.5,
    patience: int = 2,
    settings: ForestSettings = forests.DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Evaluate the saved `target` models on the stored study data and replace those that have degraded.

    A day after the training cutoff is bad if its mean absolute error exceeds `tolerance` times the
    model's out-of-bag error. A model has drifted after `patience` consecutive bad days and has recovered
    after as many good ones. Only the latest drift is considered, so an outage never masks a later change.

    A challenger is trained on the first two thirds of the days since drift onset, and both models are
    evaluated on the remaining holdout days. The challenger is saved only if the current model still
    exceeds the tolerance on the holdout and the challenger has a lower error.

    Returns the table `<folder>/decisions`, which marks each model as `steady`, `awaiting_trial`, `kept`
    or `replaced`. The underlying errors are written to `<folder>/daily_errors`.
    """
    models = load_models(df.sparkSession, folder)
    daily_errors = storage.write_table(
        _compute_daily_errors(df, models), f"{folder}/daily_errors"
    )
    drift_status = storage.materialize(
        _detect_drift(daily_errors, models, tolerance, patience), "drift"
    )

    retrained = forests.fit_forests(
        _filter_post_drift_rows(df, drift_status, patience),
        scaled_columns(models),
        settings=settings,
    )
    challengers = storage.materialize(retrained, "successors")
    decision = (
        F.when(F.isnull("drift_day"), "steady")
        .when(F.col("n_trial_hours") < MIN_HOLDOUT_HOURS, "awaiting_trial")
        .when(
            F.col("incumbent_mae")
            > F.greatest("successor_mae", tolerance * F.col("expected_mae")),
            "replaced",
        )
        .otherwise("kept")
    )
    evaluated = drift_status.join(
        _compare_holdout_errors(_compute_daily_errors(df, challengers), daily_errors),
        STUDY,
        "left",
    ).fillna(0, "n_trial_hours")
    decisions = storage.write_table(
        evaluated.withColumn("decision", decision), f"{folder}/decisions"
    )

    replaced = decisions.where(F.col("decision") == "replaced")
    if not replaced.isEmpty():
        retained_models = models.join(replaced, STUDY, "left_anti")
        model_metadata = models.select(
            STUDY, *(name for name in models.columns if name not in challengers.columns)
        )
        save_models(
            retained_models.unionByName(
                challengers.join(replaced, STUDY, "left_semi").join(
                    model_metadata, STUDY
                )
            ),
            folder,
        )
    return decisions
