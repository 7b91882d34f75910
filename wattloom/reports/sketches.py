"""Approximate statistics for large groups (zone, fuel type, whole market) using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import to_calendar_date, week_start
from wattloom.operators.joins import join_lookup
from wattloom.operators.register import compute_capacities, distinct_pairs, fuel_label
from wattloom.schemas import DAY, TIME

PRICE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
LOADING_PERCENTILES = tuple(range(5, 100, 5))
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Theta sketches retain 2**14 hashes: distinct counts are exact up to that size, with a 0.8% standard error above it.
SKETCH_BITS = 14


def _approx_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("curve"),
        )
        .select(*keys, "n_values", F.explode("curve").alias("pct", value_col))
        .select(*keys, "pct", "n_values", value_col)
    )


def price_quantiles(
    node_prices: DataFrame,
    register: DataFrame,
    percentiles: Sequence[int] = PRICE_PERCENTILES,
) -> DataFrame:
    """Compute approximate node price percentiles per zone and week."""
    prices = node_prices.dropna(subset=[TIME, "lmp"])
    prices_with_zone = join_lookup(
        prices, distinct_pairs(register, "resource_node", "zone_id"), "resource_node"
    )
    prices_with_week = prices_with_zone.withColumn("week_start", week_start(TIME))
    return _approx_percentiles(
        prices_with_week, ["zone_id", "week_start"], "lmp", percentiles
    )


def duration_curves(
    actuals: DataFrame,
    register: DataFrame,
    percentiles: Sequence[int] = LOADING_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of hourly bid output as a fraction of capacity, per fuel type."""
    rated_units = register.dropna(subset=["unit_id", "bid_mapping", "capacity"]).where(
        F.col("capacity") > 0
    )
    fuel_types = rated_units.groupBy("bid_mapping").agg(fuel_label().alias("fuel_type"))
    output = (
        actuals.dropna(subset=[TIME, "actual"])
        .groupBy(TIME, "bid_mapping")
        .agg(F.sum("actual").alias("mw"))
    )
    loadings = join_lookup(
        join_lookup(output, fuel_types, "bid_mapping"),
        compute_capacities(rated_units, "bid_mapping"),
        "bid_mapping",
    )
    loadings = loadings.withColumn("loading", F.col("mw") / F.col("capacity"))
    return _approx_percentiles(loadings, ["fuel_type"], "loading", percentiles)


def reporting_coverage(actuals: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of meters and meter-hours with a non-null reading.

    The cumulative counts use a window over one row per day. Meters recur across days, so their sketches
    are unioned; a meter-hour belongs to a single day, so those estimates can be summed.
    """
    daily_sketches = (
        actuals.dropna(subset=[TIME, "actual"])
        .groupBy(to_calendar_date(TIME).alias(DAY))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("meter_id", SKETCH_BITS).alias("meters"),
            F.theta_sketch_agg(F.xxhash64("meter_id", TIME), SKETCH_BITS).alias(
                "meter_hours"
            ),
        )
    )
    # A sketch retains extra hashes that depend on row order. A self-union trims them, making the estimate deterministic.
    meters, meter_hours = (
        F.theta_sketch_estimate(F.theta_union(name, name, SKETCH_BITS))
        for name in ("meters", "meter_hours")
    )
    cumulative_window = Window.orderBy(DAY)
    return daily_sketches.select(
        DAY,
        "n_rows",
        meters.alias("meters"),
        meter_hours.alias("meter_hours"),
        F.theta_sketch_estimate(
            F.theta_union_agg("meters", SKETCH_BITS).over(cumulative_window)
        ).alias("meters_to_date"),
        F.sum(meter_hours).over(cumulative_window).alias("meter_hours_to_date"),
    )
