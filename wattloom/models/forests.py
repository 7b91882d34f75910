"""Fit and score one random forest per study, all in a single Spark job.

Spark computes each study's scaling statistics, imputes and standardizes its rows, and partitions the data by
study. A study has one row per timestamp, so its time span bounds task size: twenty years is about 5 MB.
Models are stored as a regular table with one row per study, containing the input names with their means and
scales, the target statistics, and the trees.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import add_hours
from wattloom.functions.values import nan_to_null, null_to_zero
from wattloom.models import trees
from wattloom.models.trees import ForestSettings
from wattloom.operators.joins import repartition_for_parallelism, estimate_task_count
from wattloom.operators.scaling import (
    mean_and_scale,
    scaled_columns,
    scaling_of,
    z_score,
)
from wattloom.schemas import FEATURES, STUDY, TARGET, TIME, to_ddl, require_columns
from wattloom.sources.storage import materialize

MIN_TRAIN_ROWS = 48
CALENDAR_INPUTS = ("hour_of_day", "weekday")
INPUTS = (*FEATURES, *CALENDAR_INPUTS)
DEFAULT_FOREST_SETTINGS = ForestSettings()
# Number of a study's rows scored per batch.
SCORING_BATCH_ROWS = 4096
# Approximate input rows per task when fitting at multiple origins. Each task sorts its rows once per origin.
FIT_ROWS_PER_TASK = 120_000
# Z-scores are quantized to this many steps per standard deviation. The low-order bits of a mean depend on
# summation order, and would otherwise produce different trees from run to run.
Z_QUANTIZATION_STEPS = 4096
# Output schema of each study's fit. The last two columns hold z-scores for the out-of-bag rows.
FOREST_COLUMNS = {
    "n_trees": "bigint",
    "nodes": "binary",
    "gains": "array<double>",
    "held_out_fit": "array<float>",
    "held_out_target": "array<float>",
}


def with_calendar_features(rows: DataFrame) -> DataFrame:
    """Add the `CALENDAR_INPUTS` columns, derived from each row's timestamp."""
    return rows.withColumns({"hour_of_day": F.hour(TIME), "weekday": F.weekday(TIME)})


def quantize_and_impute(z: Column) -> Column:
    """Quantize a z-score and impute missing values with the training mean."""
    return F.rint(null_to_zero(z) * Z_QUANTIZATION_STEPS) / Z_QUANTIZATION_STEPS


def _model_inputs(inputs: Sequence[str]) -> Column:
    return F.array(
        *(quantize_and_impute(z_score(name)).cast("float") for name in inputs)
    ).alias("x")


def _model_target(target: str) -> Column:
    return quantize_and_impute(z_score(target, F.col("target_scaling"))).alias("y")


def _compute_train_stats(
    train: DataFrame, inputs: Sequence[str], target: str, keys: list[str]
) -> DataFrame:
    """Compute and materialize training statistics for each group with enough rows to fit a model."""
    train_stats = train.groupBy(keys).agg(
        F.count("*").alias("n_train"),
        F.max(TIME).alias("trained_through"),
        F.lit(target).alias("target_column"),
        mean_and_scale(target).alias("target_scaling"),
        F.min(nan_to_null(target)).alias("target_min"),
        F.max(nan_to_null(target)).alias("target_max"),
        scaling_of(inputs),
    )
    return materialize(train_stats.where(F.col("n_train") >= MIN_TRAIN_ROWS), "scaling")


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _fit_group(rows: pa.Table, keys: list[str], settings: ForestSettings) -> pa.Table:
    rows = rows.sort_by(TIME)
    y = rows["y"].to_numpy()
    nodes, gains, oob_predictions = trees.grow_forest(
        _to_feature_matrix(rows), y, settings
    )
    oob_mask = ~np.isnan(oob_predictions)
    forest = {
        "n_trees": settings.n_trees,
        "nodes": nodes.tobytes(),
        "gains": gains,
        "held_out_fit": oob_predictions[oob_mask].astype(np.float32),
        "held_out_target": y[oob_mask].astype(np.float32),
    }
    return pa.table(
        {
            **{key: rows[key][:1] for key in keys},
            **{name: [value] for name, value in forest.items()},
        }
    )


def fit_forests(
    train: DataFrame,
    inputs: Sequence[str] = INPUTS,
    target: str = TARGET,
    keys: Sequence[str] = (STUDY,),
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Fit a forest for each group of `keys` with at least `MIN_TRAIN_ROWS` target values and return the model table.

    Each group must have at most one row per timestamp. `train` is read twice, so it should be materialized.
    """
    if not inputs:
        raise ValueError("a model needs at least one input")
    keys = list(keys)
    train = require_columns(
        with_calendar_features(train), [*keys, target, *inputs], "the train rows"
    ).dropna(subset=target)
    train_stats = _compute_train_stats(train, inputs, target, keys)
    prepared = train.join(train_stats, keys).select(
        *keys, TIME, _model_inputs(inputs), _model_target(target)
    )
    schema = to_ddl(dict(prepared.select(keys).dtypes) | FOREST_COLUMNS)

    def fit(rows: pa.Table) -> pa.Table:
        return _fit_group(rows, keys, settings)

    return train_stats.join(
        repartition_for_parallelism(prepared, *keys)
        .groupBy(keys)
        .applyInArrow(fit, schema),
        keys,
    )


def model_summaries(models: DataFrame) -> DataFrame:
    """Return the model table without the `FOREST_COLUMNS`."""
    return models.drop(*FOREST_COLUMNS)


def clip_to_train_range(value: Column) -> Column:
    """Clip a value to the minimum and maximum training target of the row's model."""
    return F.least(F.greatest(value, "target_min"), "target_max")


def _to_target_units(z_col: str) -> Column:
    return clip_to_train_range(
        F.col("target_scaling.mean") + F.col("target_scaling.scale") * F.col(z_col)
    )


def _average_tree_predictions(
    nodes: np.ndarray, n_trees: int, x: np.ndarray
) -> np.ndarray:
    batches = np.split(x, range(SCORING_BATCH_ROWS, len(x), SCORING_BATCH_ROWS))
    return np.concatenate(
        [trees.leaf_values(nodes, n_trees, batch).mean(axis=0) for batch in batches]
    )


def _score_group(rows: pa.Table, models: pa.Table) -> pa.Table:
    prediction = np.empty(0)
    if len(rows):
        (model,) = models.to_pylist()
        z_pred = _average_tree_predictions(
            np.frombuffer(model["nodes"], trees.NODE),
            model["n_trees"],
            _to_feature_matrix(rows),
        )
        prediction = np.clip(
            model["mean"] + model["scale"] * z_pred,
            model["target_min"],
            model["target_max"],
        )
    return rows.drop_columns("x").append_column("prediction", pa.array(prediction))


def predict(
    rows: DataFrame, models: DataFrame, keys: Sequence[str] = (STUDY,)
) -> DataFrame:
    """Score the rows that have a matching model, replacing the input columns with `prediction`.

    Predictions are never null and are clipped to the model's training target range. A missing input
    column raises an error. Both DataFrames are read twice, so they should be materialized.
    """
    keys, inputs = list(keys), scaled_columns(models)
    passthrough_cols = [name for name in rows.columns if name not in inputs]
    require_columns(
        rows,
        [*keys, TIME, *(name for name in inputs if name not in CALENDAR_INPUTS)],
        "the rows to score",
    )
    # The joins and the cogroup use the same keys, so rows and forests are each shuffled only once.
    prepared = (
        with_calendar_features(rows)
        .join(models.select(*keys, "scaling"), keys)
        .select(*passthrough_cols, _model_inputs(inputs))
    )
    target_stat_cols = [
        "target_scaling.mean",
        "target_scaling.scale",
        "target_min",
        "target_max",
    ]
    forests = models.select(*keys, "n_trees", "nodes", *target_stat_cols).join(
        rows.select(keys).distinct(), keys, "left_semi"
    )
    schema = (
        prepared.drop("x").withColumn("prediction", F.lit(None).cast("double")).schema
    )
    return (
        prepared.groupBy(keys)
        .cogroup(forests.groupBy(keys))
        .applyInArrow(_score_group, schema)
    )


def _fit_and_score_group(rows: pa.Table) -> pa.Table:
    horizon_rows = rows.filter(rows["is_ahead"])
    z_pred = np.empty(0)
    if len(horizon_rows):
        train = rows.filter(pc.invert(rows["is_ahead"])).sort_by(TIME)
        nodes, _, _ = trees.grow_forest(
            _to_feature_matrix(train), train["y"].to_numpy(), DEFAULT_FOREST_SETTINGS
        )
        z_pred = _average_tree_predictions(
            nodes, DEFAULT_FOREST_SETTINGS.n_trees, _to_feature_matrix(horizon_rows)
        )
    return horizon_rows.drop_columns(["is_ahead", "x", "y"]).append_column(
        "fit", pa.array(z_pred)
    )


def fit_and_predict(rows: DataFrame, origins: Column, horizon_hours: int) -> DataFrame:
    """For each study and `origin` in the `origins` array, fit on earlier rows and score the next `horizon_hours`.

    The forests match those of `fit_forests`. They are larger than their training data, so each is used in the
    task that fits it and then discarded. Rows are replicated per origin only after the shuffle. `rows` should
    be materialized.
    """
    keys = [STUDY, "origin"]
    columns = [STUDY, TIME, TARGET, *FEATURES]
    rows = require_columns(rows, columns, "the train rows").select(columns)
    is_train_row = (F.col(TIME) < F.col("origin")) & nan_to_null(TARGET).isNotNull()
    is_in_horizon = (F.col(TIME) >= F.col("origin")) & (
        F.col(TIME) < add_hours("origin", horizon_hours)
    )
    train = (
        with_calendar_features(rows)
        .withColumn("origin", F.explode(origins))
        .where(is_train_row)
    )
    passthrough_cols = [
        "origin",
        "n_train",
        "target_scaling",
        "target_min",
        "target_max",
    ]
    origin_stats = F.collect_list(F.struct(*passthrough_cols, "scaling")).alias("fits")
    prepared = (
        with_calendar_features(
            rows.repartition(estimate_task_count(rows, FIT_ROWS_PER_TASK), STUDY)
        )
        .join(
            _compute_train_stats(train, INPUTS, TARGET, keys)
            .groupBy(STUDY)
            .agg(origin_stats),
            STUDY,
        )
        .select(STUDY, TIME, TARGET, *INPUTS, F.inline("fits"))
        .where(is_train_row | is_in_horizon)
        .select(
            STUDY,
            TIME,
            TARGET,
            *passthrough_cols,
            is_in_horizon.alias("is_ahead"),
            _model_inputs(INPUTS),
            _model_target(TARGET),
        )
    )
    schema = prepared.drop("is_ahead", "x", "y").withColumn("fit", F.lit(0.0)).schema
    scored = prepared.groupBy(keys).applyInArrow(_fit_and_score_group, schema)
    return scored.select(
        STUDY,
        TIME,
        "origin",
        "n_train",
        TARGET,
        _to_target_units("fit").alias("prediction"),
    )


def out_of_bag_predictions(
    models: DataFrame, keys: Sequence[str] = (STUDY,)
) -> DataFrame:
    """Return each training row's `target` and its `prediction` from the trees that did not sample that row."""
    oob_pairs = F.inline(F.arrays_zip("held_out_target", "held_out_fit"))
    return models.select(
        *keys, "target_scaling", "target_min", "target_max", oob_pairs
    ).select(
        *keys,
        _to_target_units("held_out_target").alias(TARGET),
        _to_target_units("held_out_fit").alias("prediction"),
    )


def feature_importances(models: DataFrame) -> DataFrame:
    """Return each feature's share of the squared-error reduction per study, or all 0 if the forest has no splits."""
    inputs = scaled_columns(models)
    feature_gains = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col("scaling")[name]["n_values"].alias("n_values"),
            F.col("gains")[i].alias("gain"),
        )
        for i, name in enumerate(inputs)
    )
    total_gain = F.aggregate("gains", F.lit(0.0), lambda acc, gain: acc + gain)
    return models.select(
        STUDY, total_gain.alias("all_gains"), F.inline(F.array(*feature_gains))
    ).select(
        STUDY,
        "feature",
        "n_values",
        null_to_zero(F.try_divide("gain", "all_gains")).alias("importance"),
    )
