"""Correlation aggregates that return null when undefined, instead of returning NaN or raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.values import ColumnOrName, column

# Values with a smaller range are treated as constant, to ignore floating-point error from upstream averages.
NOISE_TOLERANCE = 1e-9
# Scores are rounded to this many decimals before ranking, so summation order never breaks a tie.
RANKING_DECIMALS = 9


def pairwise_complete(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Return `x` and `y`, with both set to null wherever either is null."""
    x, y = column(x), column(y)
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def has_variation(value: ColumnOrName, min_span: float = NOISE_TOLERANCE) -> Column:
    """Aggregate: check whether the range of the values is nonzero and at least `min_span`."""
    span = F.max(value) - F.min(value)
    return (span > 0) & (span >= min_span)


def safe_corr(
    x: ColumnOrName, y: ColumnOrName, min_span: float = NOISE_TOLERANCE
) -> Column:
    """Aggregate: return the Pearson correlation of two `pairwise_complete` columns, or null unless both vary.

    The built-in `corr` divides by zero on a constant column, which fails the job in ANSI mode.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x, min_span) & has_variation(y, min_span), correlation)


def correlation_strength(correlation: ColumnOrName) -> Column:
    """Return the absolute value of a correlation, rounded for ranking."""
    return F.round(F.abs(correlation), RANKING_DECIMALS)
