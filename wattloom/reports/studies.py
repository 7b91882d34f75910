"""Reports on how study settings affect each study's data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import to_epoch_hours, is_whole_hour
from wattloom.functions.series import consecutive_run_id
from wattloom.functions.values import nan_to_null, null_to_zero
from wattloom.operators.joins import join_lookup
from wattloom.operators.periods import flag_excluded, join_periods, merge_periods
from wattloom.operators.register import normalize_names
from wattloom.operators.studies import (
    banded_target,
    filter_to_study_windows,
    join_studies,
)
from wattloom.schemas import FEATURES, STUDY, SUBSTATION, TIME, TOTAL


def exclusion_impact(totals: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each merged exclusion period with the count and sum of the totals it excludes.

    Substation names in `totals` must already be upper-cased.
    """
    merged_periods = merge_periods(periods)
    excluded_totals = (
        join_periods(totals, merged_periods, "inner")
        .groupBy(SUBSTATION, "period_start")
        .agg(F.count("*").alias("n_totals"), F.sum(TOTAL).alias("excluded_mwh"))
    )
    return merged_periods.join(
        excluded_totals, [SUBSTATION, "period_start"], "left"
    ).fillna(0, ["n_totals", "excluded_mwh"])


def find_idle_periods(
    totals: DataFrame, studies: DataFrame, periods: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Find runs of consecutive hours within a study's zero band, and count the hours already excluded.

    Study date ranges are ignored. Substation names in `totals` must already be upper-cased.
    """
    idle_hours = (
        join_studies(totals.where(is_whole_hour(TIME)), studies)
        .where(F.abs(TOTAL) <= null_to_zero(nan_to_null("zero_band")))
        .select(STUDY, SUBSTATION, TIME, to_epoch_hours(TIME).alias("hour"))
    )
    return (
        flag_excluded(idle_hours, periods)
        .withColumn("spell", consecutive_run_id("hour", STUDY))
        .groupBy(STUDY, SUBSTATION, "spell")
        .agg(
            F.min(TIME).alias("spell_start"),
            F.max(TIME).alias("spell_end"),
            F.count("*").alias("n_hours"),
            F.count_if("is_excluded").alias("n_excluded"),
        )
        .where(F.col("n_hours") >= min_hours)
        .select(STUDY, "spell_start", "spell_end", SUBSTATION, "n_hours", "n_excluded")
    )


def validate_studies(studies: DataFrame, register: DataFrame) -> DataFrame:
    """Return the first validation error in each study's settings, or `none` if they are valid."""
    known_substations = (
        normalize_names(register)
        .select(SUBSTATION, F.lit(True).alias("is_known"))
        .distinct()
    )
    start = F.col("start_date")
    cutoff = F.col("cutoff_date")
    end = F.col("end_date")
    problem = (
        F.when(F.isnull("is_known"), "unknown_substation")
        .when(start.isNull() | end.isNull() | (start > end), "bad_window")
        .when(cutoff.isNull() | (cutoff <= start) | (cutoff > end), "bad_cutoff")
        .otherwise("none")
    )
    joined_df = join_lookup(
        normalize_names(studies),
        known_substations,
        SUBSTATION,
        "left",
        spread_by=[STUDY],
    )
    return joined_df.select(STUDY, problem.alias("problem"))


def row_attrition(
    hourly: DataFrame, studies: DataFrame, periods: DataFrame, register: DataFrame
) -> DataFrame:
    """Return each study's `problem` and its row count after each successive filter.

    The filters are: within the study window, not excluded, no null features, and non-zero target.
    """
    is_included = ~F.col("is_excluded")
    is_complete = F.least(is_included, *(F.isnotnull(name) for name in FEATURES))
    counts = (
        filter_to_study_windows(flag_excluded(hourly, periods), studies)
        .groupBy(STUDY)
        .agg(
            F.count("*").alias("n_in_window"),
            F.count_if(is_included).alias("n_kept"),
            F.count_if(is_complete).alias("n_complete"),
            F.count_if(is_complete & (banded_target() != 0)).alias("n_nonzero"),
        )
    )
    return validate_studies(studies, register).join(counts, STUDY, "left").fillna(0)
