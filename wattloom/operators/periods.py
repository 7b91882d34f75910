"""Exclusion periods: closed time intervals that models must exclude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.series import overlap_group_id
from wattloom.operators.joins import join_lookup
from wattloom.operators.register import normalize_names
from wattloom.schemas import SUBSTATION, TIME


def merge_periods(periods: DataFrame) -> DataFrame:
    """Merge each substation's overlapping or touching periods; `n_periods` counts the rows merged.

    Names are upper-cased. Periods with a null name, a null bound or reversed bounds are ignored.
    Pre-aggregating to the longest period per start time limits the window's input for hot substations.
    """
    longest_periods = (
        normalize_names(periods)
        .where(
            F.col(SUBSTATION).isNotNull()
            & (F.col("period_start") <= F.col("period_end"))
        )
        .groupBy(SUBSTATION, "period_start")
        .agg(F.max("period_end").alias("period_end"), F.count("*").alias("n_periods"))
    )
    return (
        longest_periods.withColumn(
            "chain", overlap_group_id(SUBSTATION, "period_start", "period_end")
        )
        .groupBy(SUBSTATION, "chain")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.sum("n_periods").alias("n_periods"),
        )
        .drop("chain")
    )


def join_periods(df: DataFrame, merged_periods: DataFrame, how: str) -> DataFrame:
    """Range join each substation-hour to the merged period that contains it. At most one period matches."""
    is_in_period = F.col(TIME).between(F.col("period_start"), F.col("period_end"))
    return join_lookup(df, merged_periods, SUBSTATION, how, where=is_in_period)


def drop_excluded(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Drop rows within an exclusion period of their substation. Names in `df` must already be upper-cased."""
    return join_periods(df, merge_periods(periods), "left_anti")


def flag_excluded(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add an `is_excluded` column that is true for the rows `drop_excluded` would remove."""
    joined_df = join_periods(df, merge_periods(periods), "left")
    return joined_df.select(
        *df.columns, F.col("period_start").isNotNull().alias("is_excluded")
    )
