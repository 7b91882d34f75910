"""Substation output reports. Each `totals` argument must have one row per substation and timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import add_hours, to_calendar_date, to_epoch_micros
from wattloom.functions.series import lag_by_hours
from wattloom.operators.day_rows import DAY_START, aggregate_day_arrays
from wattloom.operators.joins import join_lookup, semi_join
from wattloom.operators.register import compute_capacities, normalize_names, fuel_label
from wattloom.operators.rollup import corrected_totals, day_ahead_totals
from wattloom.schemas import DAY, SUBSTATION, SUBSTATION_HOUR, TIME, TOTAL

RENEWABLE_FUELS = ("solar", "wind")
# Aggregation levels of the fuel mix, indexed by Spark's grouping ID for (zone_id, fuel_type).
GRAINS = ["zone_fuel", "zone", "fuel", "market"]


def daily_summary(totals: DataFrame, unit_metadata: DataFrame) -> DataFrame:
    """Compute energy, min and max output, earliest peak time and capacity factor per substation and day.

    Taking the min of a struct forces a sort-based aggregation, so the peak is first found within each
    daily array to reduce the number of rows sorted.
    """
    values = F.array_compact(TOTAL)
    peak = F.array_max(TOTAL)
    partial_stats = aggregate_day_arrays(totals, SUBSTATION, TOTAL, "max").select(
        SUBSTATION,
        to_calendar_date(DAY_START).alias(DAY),
        F.size(values).alias("n_hours"),
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x).alias("energy_mwh"),
        F.array_min(TOTAL).alias("min_mw"),
        peak.alias("peak_mw"),
        add_hours(DAY_START, F.array_position(TOTAL, peak) - 1).alias(TIME),
    )
    daily_stats = partial_stats.groupBy(SUBSTATION, DAY).agg(
        F.sum("n_hours").alias("n_hours"),
        F.sum("energy_mwh").alias("energy_mwh"),
        F.min("min_mw").alias("min_mw"),
        F.max("peak_mw").alias("peak_mw"),
        F.min(F.struct(-F.col("peak_mw"), TIME))[TIME].alias("peak_time"),
    )
    capacity_factor = F.when(
        F.col("capacity") > 0,
        F.col("energy_mwh") / (F.col("n_hours") * F.col("capacity")),
    )
    with_capacity = daily_stats.join(
        compute_capacities(unit_metadata, SUBSTATION), SUBSTATION, "left"
    )
    return with_capacity.withColumn("capacity_factor", capacity_factor).drop("capacity")


def find_outliers(
    totals: DataFrame, threshold: float = 6.0, min_samples: int = 14
) -> DataFrame:
    """Return totals more than `threshold` median absolute deviations from the median for their hour of day.

    Medians are exact. Each window partition is one substation and hour of day, so it holds about one
    row per day.
    """
    hour_window = Window.partitionBy(SUBSTATION, "hour_of_day")
    deviation = F.col(TOTAL) - F.col("median_mw")
    return (
        totals.withColumn("hour_of_day", F.hour(TIME))
        .withColumns(
            {
                "median_mw": F.median(TOTAL).over(hour_window),
                "n_totals": F.count("*").over(hour_window),
            }
        )
        .withColumn("mad_mw", F.median(F.abs(deviation)).over(hour_window))
        .where((F.col("n_totals") >= min_samples) & (F.col("mad_mw") > 0))
        .where(F.abs(deviation) > threshold * F.col("mad_mw"))
        .select(
            SUBSTATION,
            TIME,
            TOTAL,
            "median_mw",
            "mad_mw",
            (deviation / F.col("mad_mw")).alias("score"),
        )
    )


def steepest_ramps(totals: DataFrame, top: int = 5) -> DataFrame:
    """Return each substation's `top` largest hourly ramps in each direction, ignoring changes across gaps."""
    ramp = F.col("ramp_mw")
    rank_window = Window.partitionBy(SUBSTATION, "direction").orderBy(
        F.abs(ramp).desc(), TIME
    )
    return (
        totals.select(
            SUBSTATION,
            TIME,
            F.col(TOTAL).alias("to_mw"),
            to_epoch_micros(TIME).alias("clock"),
        )
        .withColumn("from_mw", lag_by_hours("to_mw", 1, SUBSTATION, "clock"))
        .withColumn("ramp_mw", F.col("to_mw") - F.col("from_mw"))
        .where(ramp != 0)
        .withColumn("direction", F.when(ramp > 0, "up").otherwise("down"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top)
        .select(SUBSTATION, "direction", "rank_no", TIME, "from_mw", "to_mw", "ramp_mw")
    )


def fuel_mix(totals: DataFrame, unit_metadata: DataFrame) -> DataFrame:
    """Aggregate daily energy by zone and fuel, with subtotals. Columns rolled up at a `grain` are set to `all`.

    Each substation is assigned its lowest zone ID and one fuel label, so every grain sums to the market total.
    """
    labels = unit_metadata.groupBy(SUBSTATION).agg(
        F.coalesce(F.min("zone_id"), F.lit("unknown")).alias("zone_id"),
        fuel_label().alias("fuel_type"),
    )
    daily_energy = totals.groupBy(SUBSTATION, to_calendar_date(TIME).alias(DAY)).agg(
        F.sum(TOTAL).alias("energy_mwh")
    )
    grouping_sets = [
        [DAY, "zone_id", "fuel_type"],
        [DAY, "zone_id"],
        [DAY, "fuel_type"],
        [DAY],
    ]
    mix = (
        daily_energy.join(labels, SUBSTATION)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.get(F.lit(GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("energy_mwh").alias("energy_mwh"),
            F.count("*").alias("n_substations"),
        )
    )
    # The join is null-safe only to stop Spark inferring a not-null filter, so both sides reuse one aggregation.
    market_totals = daily_energy.groupBy(DAY).agg(
        F.sum("energy_mwh").alias("market_mwh")
    )
    return join_lookup(
        mix, market_totals, DAY, null_safe=True, spread_by=["zone_id"]
    ).select(
        DAY,
        "grain",
        *(
            F.coalesce(name, F.lit("all")).alias(name)
            for name in ("zone_id", "fuel_type")
        ),
        "energy_mwh",
        "n_substations",
        F.try_divide("energy_mwh", "market_mwh").alias("energy_share"),
    )


def day_ahead_errors(
    actuals: DataFrame, forecasts: DataFrame, unit_metadata: DataFrame
) -> DataFrame:
    """Compute day-ahead forecast bias, MAE and RMSE by hour of day for substations with only wind and solar.

    The error is the day-ahead forecast minus the corrected output.
    """
    unit_metadata = normalize_names(unit_metadata)
    renewable_substations = (
        unit_metadata.groupBy(SUBSTATION)
        .agg(
            F.bool_and(F.lower("fuel_type").isin(*RENEWABLE_FUELS)).alias(
                "is_renewable"
            )
        )
        .where("is_renewable")
    )
    renewable_units = semi_join(
        unit_metadata, renewable_substations, SUBSTATION, spread_by=["unit_id"]
    )
    error = F.col("day_ahead_total") - F.col("corrected_total")
    return (
        day_ahead_totals(forecasts, renewable_units)
        .join(corrected_totals(actuals, unit_metadata), SUBSTATION_HOUR)
        .groupBy(SUBSTATION, F.hour(TIME).alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("bias_mw"),
            F.avg(F.abs(error)).alias("mae_mw"),
            F.sqrt(F.avg(error * error)).alias("rmse_mw"),
        )
    )
