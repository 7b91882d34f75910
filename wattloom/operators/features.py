"""Build the feature table for modelling: exactly one row per substation and hour with output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.operators.joins import fits_broadcast, semi_join
from wattloom.operators.register import normalize_names
from wattloom.operators.rollup import MEASURES, roll_up
from wattloom.operators.scope import SubstationNames, Scope
from wattloom.schemas import FEATURES, SUBSTATION_HOUR, TOTAL
from wattloom.sources.tables import MarketTables


def build_hourly_features(
    tables: MarketTables,
    features: Sequence[str] = FEATURES,
    names: SubstationNames = None,
) -> DataFrame:
    """Return output and `features` per upper-cased substation and hour, for the substations in `names`.

    Voltage, own price, zonal demand and zonal price are averaged, and the renewable forecast is summed.
    A feature is null in hours with no data and never changes the row count. Feeds that no requested
    feature needs are not read.
    """
    return build_hourly_measures(tables, features, names).dropna(subset=TOTAL)


def build_hourly_measures(
    tables: MarketTables,
    features: Sequence[str] = FEATURES,
    names: SubstationNames = None,
) -> DataFrame:
    """Build the same table as `build_hourly_features`, including hours that have features but no output yet."""
    unknown_features = sorted(set(features) - set(FEATURES))
    if unknown_features:
        raise ValueError(f"unknown features: {', '.join(unknown_features)}")
    measures = [TOTAL, *features]
    register, *feed_dfs = tables.open(
        "unit_metadata", *(MEASURES[name].table for name in measures)
    )
    register, feeds = Scope(register, names).register, dict(zip(measures, feed_dfs))
    if "voltage" in feeds:
        feeds["voltage"] = normalize_names(feeds["voltage"])
    if features and names is not None and fits_broadcast(register):
        # Filter out the other substations during the scan, before the pivot and shuffle.
        feeds = {
            name: semi_join(feed, register, MEASURES[name].key)
            for name, feed in feeds.items()
        }
    return roll_up(register, feeds).select(*SUBSTATION_HOUR, *measures)
