"""Data quality reports on issues in the feeds and unit metadata, and their impact on the totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import (
    to_calendar_date,
    to_epoch_hours,
    from_epoch_hours,
    is_whole_hour,
)
from wattloom.functions.values import nan_to_null, null_to_zero, total
from wattloom.operators.joins import union_by_name
from wattloom.operators.register import bid_links, unit_links
from wattloom.operators.revisions import get_latest_readings
from wattloom.schemas import DAY, HOUR_COLUMNS, SUBSTATION, TIME
from wattloom.sources.tables import MarketTables

# The (key column, value column) of each hourly feed. Each key should have one row per hour.
HOURLY_FEEDS = {
    "actuals": ("meter_id", "actual"),
    "renew_forecast": ("unit_id", "renew_forecast"),
    "voltages": (SUBSTATION, "voltage"),
    "node_lmps": ("resource_node", "lmp"),
    "zonal_demand": ("zone_id", "zonal_demand"),
    "zonal_lmps": ("zone_id", "zonal_lmp"),
}
# The join key that maps each feed to substations in the unit metadata.
REGISTER_KEYS = {
    "actuals": "bid_mapping",
    "renew_forecast": "unit_id",
    "voltages": SUBSTATION,
    "node_lmps": "resource_node",
}
# The feeds that are summed into totals. Only these use null-safe key matching.
ENERGY_FEEDS = ("actuals", "renew_forecast")


def _hours_bitmask() -> Column:
    """Aggregate the hours of day present into a bitmask, so each series shuffles as one row per day."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(TIME)))


def _daily_quality_metrics(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    has_key = F.col(key_col).isNotNull()
    off_hour = F.when(~is_whole_hour(TIME), F.col(TIME)).alias("off_hour")
    key_counts = df.groupBy(to_calendar_date(TIME).alias(DAY), key_col, off_hour).agg(
        F.count("*").alias("n"),
        F.count_if(nan_to_null(value_col).isNull()).alias("n_no_value"),
        F.bit_count(_hours_bitmask()).alias("n_times"),
    )
    return key_counts.select(
        DAY,
        F.col(key_col).cast("string").alias("key"),
        F.col("n").alias("n_rows"),
        F.when(~has_key, F.col("n")).alias("n_null_key"),
        "n_no_value",
        F.when(F.col("off_hour").isNotNull(), F.col("n")).alias("n_off_hour"),
        F.when(has_key, F.col("n") - F.col("n_times")).alias("n_surplus"),
    )


def feed_quality_metrics(tables: MarketTables) -> DataFrame:
    """Count rows, distinct keys, null keys, missing values, off-hour timestamps and duplicates per feed and day."""
    metrics = union_by_name(
        _daily_quality_metrics(df, *HOURLY_FEEDS[feed_name]).withColumn(
            "feed", F.lit(feed_name)
        )
        for feed_name, df in zip(HOURLY_FEEDS, tables.open(*HOURLY_FEEDS))
    )
    return metrics.groupBy("feed", DAY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("key").alias("n_keys"),
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in ("n_null_key", "n_no_value", "n_off_hour", "n_surplus")
        ),
    )


def _find_unmapped_feed_keys(tables: MarketTables, feed_name: str) -> DataFrame:
    key_col = REGISTER_KEYS[feed_name]
    is_energy_feed = feed_name in ENERGY_FEEDS
    mapped_keys = (
        tables.unit_metadata.dropna(subset=SUBSTATION)
        .select(F.col(key_col).alias("known"))
        .distinct()
    )
    lost_energy = (
        total(HOURLY_FEEDS[feed_name][1])
        if is_energy_feed
        else F.lit(None).cast("double")
    )
    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        lost_energy.alias("lost_mwh"),
    ]
    return (
        tables[feed_name]
        .groupBy(F.lit(feed_name).alias("feed"), F.col(key_col).alias("feed_key"))
        .agg(*agg_exprs)
        .join(
            mapped_keys if is_energy_feed else mapped_keys.dropna(),
            F.col("feed_key").eqNullSafe(F.col("known")),
            "left_anti",
        )
        .withColumn("feed_key", F.col("feed_key").cast("string"))
    )


def find_unmapped_keys(tables: MarketTables) -> DataFrame:
    """Return the bids, units, substation names and nodes not mapped to any substation, with the energy lost."""
    tables.open("unit_metadata", *REGISTER_KEYS)
    return union_by_name(
        _find_unmapped_feed_keys(tables, feed_name) for feed_name in REGISTER_KEYS
    )


def _compute_fanout(
    kind: str, mappings: DataFrame, feed_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    fanout_keys = (
        mappings.groupBy(F.col(key_col).alias("feed_key"))
        .agg(
            F.sum("weight").alias("times_counted"), F.count("*").alias("n_substations")
        )
        .where(F.col("times_counted") > 1)
    )
    energy_by_key = (
        feed_df.dropna(subset=TIME)
        .groupBy(key_col)
        .agg(total(value_col).alias("feed_mwh"))
    )
    return fanout_keys.join(
        energy_by_key, F.col("feed_key").eqNullSafe(F.col(key_col)), "left"
    ).select(
        F.lit(kind).alias("kind"),
        F.col("feed_key").cast("string"),
        "times_counted",
        "n_substations",
        null_to_zero("feed_mwh").alias("feed_mwh"),
        (null_to_zero("feed_mwh") * (F.col("times_counted") - 1)).alias("excess_mwh"),
    )


def fanout_audit(
    actuals: DataFrame, forecasts: DataFrame, unit_metadata: DataFrame
) -> DataFrame:
    """Return the bids and units that join fan-out overcounts in the uncorrected rollups, with the excess energy."""
    bid_fanout = _compute_fanout(
        "bid", bid_links(unit_metadata), actuals, "bid_mapping", "actual"
    )
    return bid_fanout.unionByName(
        _compute_fanout(
            "unit", unit_links(unit_metadata), forecasts, "unit_id", "renew_forecast"
        )
    )


def find_reading_gaps(actuals: DataFrame) -> DataFrame:
    """Return each run of consecutive missing hours between two valid readings from the same meter.

    To reduce the rows passed to the window function, a complete day is kept as a single interval and
    only incomplete days are exploded into hours.
    """
    daily_coverage = (
        actuals.dropna(subset=[TIME, "actual"])
        .groupBy("meter_id", to_calendar_date(TIME).alias(DAY))
        .agg(_hours_bitmask().alias("seen"))
    )
    is_full_day = F.bit_count("seen") == 24
    covered_hours = F.filter(
        F.sequence(F.lit(0), F.lit(23)), lambda hour: F.getbit("seen", hour) == 1
    )
    intervals = (
        daily_coverage.withColumn(
            "hour", F.explode(F.when(is_full_day, F.lit([0])).otherwise(covered_hours))
        )
        .withColumn(
            "first", to_epoch_hours(F.col(DAY).cast("timestamp_ntz")) + F.col("hour")
        )
        .withColumn("last", F.col("first") + F.when(is_full_day, 23).otherwise(0))
    )
    gaps = intervals.select(
        "meter_id",
        (F.lag("last").over(Window.partitionBy("meter_id").orderBy("first")) + 1).alias(
            "from"
        ),
        (F.col("first") - 1).alias("to"),
    )
    return gaps.where(F.col("from") <= F.col("to")).select(
        "meter_id",
        from_epoch_hours("from").alias("gap_start"),
        from_epoch_hours("to").alias("gap_end"),
        (F.col("to") - F.col("from") + 1).alias("n_hours"),
    )


def reconcile_settlement(
    actuals: DataFrame,
    settled_days: DataFrame,
    tolerance_mwh: float = 1.0,
    tolerance_divisor: int = 20,
) -> DataFrame:
    """Reconcile the latest telemetry with settled energy for every bid and day present in either source.

    A row is a `mismatch` if the absolute difference exceeds both `tolerance_mwh` and the absolute settled
    energy divided by `tolerance_divisor`.
    """
    telemetry = get_latest_readings(actuals).select(
        "bid_mapping",
        to_calendar_date(TIME).alias(DAY),
        null_to_zero("actual").alias("telemetry_mwh"),
    )
    settled = settled_days.select(
        F.col("settlement_point").alias("bid_mapping"),
        F.col("dispatch_date").alias(DAY),
        sum(null_to_zero(nan_to_null(hour_col)) for hour_col in HOUR_COLUMNS).alias(
            "settled_mwh"
        ),
    )
    difference = F.col("telemetry_mwh") - F.col("settled_mwh")
    status = (
        F.when(F.isnull("settled_mwh"), "telemetry_only")
        .when(F.isnull("telemetry_mwh"), "settled_only")
        .when(
            F.abs(difference)
            > F.greatest(
                F.lit(tolerance_mwh), F.abs("settled_mwh") / tolerance_divisor
            ),
            "mismatch",
        )
        .otherwise("match")
    )
    return (
        union_by_name([telemetry, settled])
        .where(F.col(DAY).isNotNull() & (F.col("bid_mapping") != ""))
        .groupBy("bid_mapping", DAY)
        .agg(
            F.sum("telemetry_mwh").alias("telemetry_mwh"),
            F.sum("settled_mwh").alias("settled_mwh"),
        )
        .withColumns({"difference_mwh": difference, "status": status})
    )
