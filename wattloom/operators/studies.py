"""Apply each study's settings to the modelling table: date window, exclusions, zero band and train/test cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.values import ColumnOrName, column, nan_to_null
from wattloom.operators.features import build_hourly_features
from wattloom.operators.joins import join_lookup
from wattloom.operators.periods import drop_excluded
from wattloom.operators.register import normalize_names
from wattloom.schemas import (
    FEATURES,
    STUDY,
    SUBSTATION,
    TABLE_SCHEMAS,
    TARGET,
    TIME,
    TOTAL,
    require_columns,
)
from wattloom.sources.tables import MarketTables

SET_NAME = "set_name"
TRAIN = "train"
TEST = "test"


def is_train() -> Column:
    """Return whether a row belongs to its study's train set."""
    return F.col(SET_NAME) == TRAIN


def is_test() -> Column:
    """Return whether a row belongs to its study's test set."""
    return F.col(SET_NAME) == TEST


def set_name(cutoff: ColumnOrName = "cutoff_date") -> Column:
    """Label rows `test` at or after the cutoff and `train` before it. A null cutoff labels every row `train`."""
    return F.when(F.col(TIME) >= column(cutoff), TEST).otherwise(TRAIN).alias(SET_NAME)


def banded_target(band: ColumnOrName = "zero_band") -> Column:
    """Return the total, set to 0 when within `band` MW of zero. A null or NaN band leaves it unchanged."""
    return (
        F.when(F.abs(TOTAL) <= nan_to_null(band), 0.0)
        .otherwise(F.col(TOTAL))
        .alias(TARGET)
    )


def join_studies(hourly_df: DataFrame, studies: DataFrame) -> DataFrame:
    """Join each substation-hour to the settings of every study of its substation, giving one row per study."""
    settings_df = require_columns(
        studies, TABLE_SCHEMAS["studies"], "the studies"
    ).select(*TABLE_SCHEMAS["studies"])
    return join_lookup(hourly_df, normalize_names(settings_df), SUBSTATION)


def filter_to_study_windows(hourly_df: DataFrame, studies: DataFrame) -> DataFrame:
    """Filter the result of `join_studies` to rows between each study's start and end, inclusive."""
    return join_studies(hourly_df, studies).where(
        F.col(TIME).between(F.col("start_date"), F.col("end_date"))
    )


def split_study_sets(
    hourly_df: DataFrame,
    studies: DataFrame,
    excluded_periods: DataFrame,
    split: bool = True,
) -> DataFrame:
    """Return each study's rows of the modelling table outside excluded periods, with a `target` column.

    The `set_name` column labels rows as train or test. With `split=False` the same rows are returned without it.
    """
    require_columns(hourly_df, [TIME, SUBSTATION, TOTAL], "the modelling table")
    feature_cols = [
        name for name in hourly_df.columns if name not in (TIME, SUBSTATION, TOTAL)
    ]
    filtered_df = filter_to_study_windows(
        drop_excluded(hourly_df, excluded_periods), studies
    )
    sets_df = filtered_df.select(
        STUDY, TIME, SUBSTATION, set_name(), banded_target(), *feature_cols
    )
    return sets_df if split else sets_df.drop(SET_NAME)


def build_study_sets(
    tables: MarketTables, features: Sequence[str] = FEATURES, split: bool = True
) -> DataFrame:
    """Build features from the feeds and apply `split_study_sets`. Substations with no study are dropped before the roll-up."""
    studies, excluded_periods = tables.open("studies", "exclude_periods")
    return split_study_sets(
        build_hourly_features(tables, features, names=studies),
        studies,
        excluded_periods,
        split,
    )
