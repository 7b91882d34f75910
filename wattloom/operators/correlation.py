"""Correlations between a substation's measures, with all column pairs computed in a single aggregation."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattloom.functions.clock import to_epoch_micros
from wattloom.functions.moments import (
    NOISE_TOLERANCE,
    pairwise_complete,
    safe_corr,
    correlation_strength,
)
from wattloom.functions.series import lag_by_hours
from wattloom.functions.values import ColumnOrName, column, nan_to_null
from wattloom.schemas import (
    FEATURES,
    RENEW_TOTAL,
    SUBSTATION,
    TIME,
    TOTAL,
    require_columns,
)

LAGS = (0, 1, 2, 3, 6, 12, 24, 168)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with null or NaN in any column."""
    return df.dropna()


def drop_zero_totals(df: DataFrame) -> DataFrame:
    """Keep rows with a non-zero total, meaning the substation was running. Negative totals are kept."""
    return df.where(F.col(TOTAL) != 0)


def drop_time_key(df: DataFrame) -> DataFrame:
    """Drop the ordering column: the timestamp if present, otherwise a column named `index`."""
    return df.drop(TIME if TIME in df.columns else "index")


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding the time key."""
    return [
        field.name
        for field in drop_time_key(df).schema
        if isinstance(field.dataType, NumericType)
    ]


def correlate(
    df: DataFrame,
    keys: Sequence[str],
    pairs: Sequence[tuple[ColumnOrName, ColumnOrName]],
    min_span: float = NOISE_TOLERANCE,
) -> DataFrame:
    """Compute the correlation `r` and pairwise-complete count `n_rows` per group and `pair` (index in `pairs`)."""
    values = F.array(
        *(F.struct(column(x).alias("x"), column(y).alias("y")) for x, y in pairs)
    )
    values = values.cast("array<struct<x: double, y: double>>")
    x, y = pairwise_complete("values.x", "values.y")
    return (
        df.select(*keys, F.posexplode(values).alias("pair", "values"))
        .select(*keys, "pair", x.alias("x"), y.alias("y"))
        .groupBy(*keys, "pair")
        .agg(F.count("x").alias("n_rows"), safe_corr("x", "y", min_span).alias("r"))
    )


def _pair_labels(labels: Sequence[tuple], *names: str) -> list[Column]:
    """Look up each row's `pair` index in `labels` and unpack the tuple into columns called `names`."""
    return [
        F.get(F.lit(list(values)), "pair").alias(name)
        for name, values in zip(names, zip(*labels))
    ]


def _presence_bitmask(measures: Sequence[str]) -> Column:
    """Return a bitmask with one bit per measure, set where the value is neither null nor NaN."""
    return sum(
        (
            F.isnotnull(nan_to_null(name)).cast("long") * 2**bit
            for bit, name in enumerate(measures)
        ),
        F.lit(0),
    )


def _counts(df: DataFrame) -> Column:
    """Return a predicate for the rows that `drop_incomplete_rows` and `drop_zero_totals` would keep."""
    values = (
        nan_to_null(name) if dtype in ("double", "float") else name
        for name, dtype in df.dtypes
    )
    return reduce(and_, map(F.isnotnull, values), F.col(TOTAL) != 0)


def find_most_correlated(
    merged_df: DataFrame,
    target: str = TOTAL,
    by: Sequence[str] = (SUBSTATION,),
    optional: Sequence[str] = (RENEW_TOTAL,),
) -> DataFrame:
    """Find the measure with the highest absolute correlation with `target` in each group.

    Only complete rows with a non-zero total are used, regardless of the target. An `optional` measure that
    is always missing in a group is ignored there and excludes no rows (a gas plant has no wind forecast).
    Ties are broken by column order, and groups without a defined correlation are omitted.
    """
    require_columns(merged_df, [*by, target, TOTAL], "the merged table")
    candidates = [
        name for name in get_measure_columns(merged_df) if name not in (target, *by)
    ]
    optional = [name for name in optional if name in candidates]
    if not candidates:
        raise ValueError(f"there is no measure to correlate with {target}")

    # Score each combination of optional measures separately and keep only the most complete one per group.
    # Invalid rows still show which measures the group has, so null their target instead of dropping them.
    masked_df = (merged_df.dropna(subset=list(by)) if by else merged_df).withColumns(
        {
            "has": _presence_bitmask(optional),
            target: F.when(_counts(merged_df.drop(*optional)), F.col(target)),
        }
    )
    correlations = correlate(
        masked_df,
        [*by, "has"],
        [(target, nan_to_null(name)) for name in candidates],
        min_span=0,
    )

    feature = F.get(F.lit(candidates), "pair").alias("feature")
    sort_key = F.struct(
        "has", correlation_strength("r"), -F.col("pair"), feature, "r", "n_rows"
    )
    return (
        correlations.groupBy(*by)
        .agg(F.max(sort_key).alias("best"), F.bit_or("has").alias("seen"))
        .where((F.col("best.has") == F.col("seen")) & F.col("best.r").isNotNull())
        .select(*by, "best.feature", "best.r", "best.n_rows")
    )


def target_correlations(
    merged_df: DataFrame, targets: Sequence[str] = (TOTAL, "lmp")
) -> DataFrame:
    """Correlate each target with every other measure, per substation and `pooled` over the whole market.

    Only complete rows with a non-zero total are used. The pooled group's name is the empty string.
    """
    measures = get_measure_columns(
        require_columns(merged_df, [SUBSTATION, TOTAL, *targets], "the merged table")
    )
    pairs = [
        (target, name) for target in targets for name in measures if name != target
    ]
    exploded_df = (
        drop_zero_totals(drop_incomplete_rows(merged_df))
        .withColumn("pooled", F.explode(F.lit([False, True])))
        .withColumn(
            SUBSTATION, F.when(F.col("pooled"), "").otherwise(F.col(SUBSTATION))
        )
    )
    return correlate(exploded_df, ["pooled", SUBSTATION], pairs, min_span=0).select(
        "pooled",
        SUBSTATION,
        *_pair_labels(pairs, "target_col", "feature"),
        "r",
        F.abs("r").alias("abs_r"),
        "n_rows",
    )


def correlation_matrix(hourly_df: DataFrame) -> DataFrame:
    """Correlate every pair of measures per substation, using the rows where both are present."""
    pairs = list(combinations(get_measure_columns(hourly_df), 2))
    return correlate(hourly_df, [SUBSTATION], pairs).select(
        SUBSTATION, *_pair_labels(pairs, "measure_a", "measure_b"), "n_rows", "r"
    )


def lagged_correlations(
    hourly_df: DataFrame, features: Sequence[str] = FEATURES, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Correlate output with each feature lagged by `lag_hours`. All lags share one sort per series."""
    lag_columns = {
        f"lag_{lag}": lag_by_hours(F.struct(*features), lag, SUBSTATION, "clock")
        for lag in lags
    }
    lagged_df = hourly_df.withColumn("clock", to_epoch_micros(TIME)).withColumns(
        lag_columns
    )
    labels = [(name, lag) for name in features for lag in lags]
    correlations = correlate(
        lagged_df,
        [SUBSTATION],
        [(TOTAL, F.col(f"lag_{lag}")[name]) for name, lag in labels],
    )
    return correlations.select(
        SUBSTATION,
        *_pair_labels(labels, "feature", "lag_hours"),
        F.col("n_rows").alias("n_pairs"),
        "r",
    )
