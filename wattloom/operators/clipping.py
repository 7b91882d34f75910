"""Sigma clipping: estimate a sensor's mean and standard deviation, excluding outliers such as dips and false zeros."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.moments import NOISE_TOLERANCE
from wattloom.operators.joins import join_lookup, union_by_name
from wattloom.operators.register import normalize_names
from wattloom.schemas import SUBSTATION
from wattloom.sources.storage import materialize

# A substation with more values than this is clipped with distributed passes instead of in a single task.
MAX_VALUES_PER_TASK = 1_000_000
BAND_SCHEMA = (
    "n_values bigint, n_kept bigint, n_rounds int, mean_kv double, sd_kv double"
)


def _sigma_clip(
    values: np.ndarray, n_sigma: float
) -> tuple[int, int, int, float, float]:
    inliers, n_rounds = values, 0
    while not (
        is_inlier := np.abs(inliers - inliers.mean())
        <= n_sigma * inliers.std() + NOISE_TOLERANCE
    ).all():
        inliers = inliers[is_inlier]
        n_rounds = n_rounds + 1
    return len(values), len(inliers), n_rounds, inliers.mean(), inliers.std()


def _clip_locally(df: DataFrame, n_sigma: float) -> DataFrame:
    @F.pandas_udf(BAND_SCHEMA)
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(voltages, n_sigma) for voltages in series])

    grouped_df = df.groupBy(SUBSTATION).agg(F.collect_list("voltage").alias("voltages"))
    return grouped_df.select(
        SUBSTATION, sigma_clip_udf("voltages").alias("band")
    ).select(SUBSTATION, "band.*")


def _compute_band_stats(inliers_df: DataFrame) -> DataFrame:
    """Compute band statistics from the remaining histogram rows, centred on the previous mean for precision."""
    n = F.col("n")
    offset = F.col("voltage") - F.col("mean_kv")
    mean_shift = F.sum(n * offset) / F.sum(n)
    variance = F.sum(n * offset * offset) / F.sum(n) - mean_shift * mean_shift
    return inliers_df.groupBy(SUBSTATION, "n_values", "n_rounds").agg(
        F.sum(n).alias("n_kept"),
        (F.first("mean_kv") + mean_shift).alias("mean_kv"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("sd_kv"),
        F.min("voltage").alias("least"),
        F.max("voltage").alias("greatest"),
    )


def _is_within_band(value_col: str, n_sigma: float) -> Column:
    return (
        F.abs(F.col(value_col) - F.col("mean_kv"))
        <= n_sigma * F.col("sd_kv") + NOISE_TOLERANCE
    )


def _clip_distributed(df: DataFrame, n_sigma: float) -> DataFrame:
    """Sigma-clip using one histogram aggregation per iteration.

    A substation's inliers always form a contiguous range, so the iteration state is one row per substation.
    """
    histogram = materialize(
        df.groupBy(SUBSTATION, "voltage").agg(F.count("*").alias("n")), "histogram"
    )
    initial_stats = histogram.groupBy(SUBSTATION).agg(
        F.sum("n").alias("n_values"),
        F.lit(0).alias("n_rounds"),
        (F.sum(F.col("n") * F.col("voltage")) / F.sum("n")).alias("mean_kv"),
    )
    is_converged = _is_within_band("least", n_sigma) & _is_within_band(
        "greatest", n_sigma
    )
    is_inlier = F.col("voltage").between(
        F.col("least"), F.col("greatest")
    ) & _is_within_band("voltage", n_sigma)

    bands = materialize(
        _compute_band_stats(
            join_lookup(histogram, initial_stats, SUBSTATION, spread_by=["voltage"])
        ),
        "bands",
    )
    while not bands.where(~is_converged).isEmpty():
        unconverged_df = bands.where(~is_converged).withColumn(
            "n_rounds", F.col("n_rounds") + 1
        )
        inliers_df = join_lookup(
            histogram,
            unconverged_df,
            SUBSTATION,
            where=is_inlier,
            spread_by=["voltage"],
        )
        bands = materialize(
            bands.where(is_converged).unionByName(_compute_band_stats(inliers_df)),
            "bands",
        )
    return bands.drop("least", "greatest")


def compute_clipped_bands(
    voltages: DataFrame, n_sigma: float = 3.0, task_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Per substation, drop values over `n_sigma` standard deviations from the mean until convergence.

    Clipping can take dozens of iterations. A typical substation runs all of them in one task after a
    single shuffle; only those with more than `task_values` values need a distributed pass per iteration.
    """
    if n_sigma < 1:
        raise ValueError(
            "clipping at less than one deviation could discard every value"
        )
    values_df = normalize_names(voltages).select(SUBSTATION, "voltage").dropna()
    hot_keys = materialize(
        values_df.groupBy(SUBSTATION).count().where(F.col("count") > task_values),
        "large",
    )
    regular_df = join_lookup(
        values_df, hot_keys, SUBSTATION, "left_anti", spread_by=["voltage"]
    )
    band_dfs = [_clip_locally(regular_df, n_sigma)]
    if not hot_keys.isEmpty():
        skewed_df = join_lookup(
            values_df, hot_keys, SUBSTATION, "left_semi", spread_by=["voltage"]
        )
        band_dfs.append(_clip_distributed(skewed_df, n_sigma))
    return union_by_name(band_dfs)
