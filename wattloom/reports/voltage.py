"""Stuck sensor detection and gap filling for voltage time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import (
    add_hours,
    floor_hour,
    to_epoch_hours,
    from_epoch_hours,
)
from wattloom.operators.calendar import with_each_hour
from wattloom.operators.day_rows import (
    DAY_START,
    aggregate_day_arrays,
    aggregate_hourly,
)
from wattloom.operators.register import normalize_names
from wattloom.schemas import SUBSTATION, TIME


def _normalize_voltage_keys(voltages: DataFrame) -> DataFrame:
    return normalize_names(voltages).withColumn(TIME, floor_hour(TIME))


def _aggregate_hourly_voltages(voltages: DataFrame, agg_func: str) -> DataFrame:
    """Aggregate to one row per substation and `hour`, which bounds the size of window partitions."""
    return aggregate_hourly(
        _normalize_voltage_keys(voltages), SUBSTATION, "voltage", agg_func
    ).withColumn("hour", to_epoch_hours(TIME))


def _runs_within_days(voltages: DataFrame, min_hours: int) -> DataFrame:
    """Find each day's constant-voltage runs that last at least `min_hours` or touch a day boundary.

    Short runs at a boundary are kept because they may continue in the adjacent day.
    """

    def is_run_boundary(hour: Column) -> Column:
        return ~F.equal_null(F.get("voltage", hour - 1), F.get("voltage", hour))

    start = F.col("start")
    end = F.get("edges", F.col("place") + 1)
    return (
        aggregate_day_arrays(
            _normalize_voltage_keys(voltages), SUBSTATION, "voltage", "max"
        )
        .withColumn("edges", F.filter(F.sequence(F.lit(0), F.lit(24)), is_run_boundary))
        .select("*", F.posexplode_outer("edges").alias("place", "start"))
        .where(
            F.get("voltage", start).isNotNull()
            & ((end - start >= min_hours) | (start == 0) | (end == 24))
        )
        .select(
            SUBSTATION,
            F.get("voltage", start).alias("voltage"),
            (to_epoch_hours(DAY_START) + start).alias("hour"),
            (end - start).alias("length"),
        )
    )


def find_stuck_runs(voltages: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with an identical hourly maximum voltage.

    Runs are first detected within daily arrays, so merging them across midnight sorts only about two rows per day.
    """
    end = F.col("hour") + F.col("length")
    return (
        _runs_within_days(voltages, min_hours)
        .withColumn(
            "run",
            end
            - F.sum("length").over(
                Window.partitionBy(SUBSTATION, "voltage").orderBy("hour")
            ),
        )
        .groupBy(SUBSTATION, "voltage", "run")
        .agg(
            F.min("hour").alias("first"),
            F.max(end - 1).alias("last"),
            F.sum("length").alias("n_hours"),
        )
        .where(F.col("n_hours") >= min_hours)
        .select(
            SUBSTATION,
            from_epoch_hours("first").alias("run_start"),
            from_epoch_hours("last").alias("run_end"),
            "n_hours",
            "voltage",
        )
    )


def fill_gaps(voltages: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Build a continuous hourly series per substation, from its first measured hour to its last.

    Gaps of up to `max_gap_hours` are linearly interpolated. Longer gaps stay null, and their rows are
    generated in chunks so that a mistyped year cannot overload a single task.
    """
    substation_window = Window.partitionBy(SUBSTATION).orderBy("hour")
    measured = _aggregate_hourly_voltages(voltages, "avg").withColumns(
        {
            "stride": F.coalesce(
                F.lead("hour").over(substation_window) - F.col("hour"), F.lit(1)
            ),
            "rise": F.lead("voltage").over(substation_window) - F.col("voltage"),
        }
    )
    step, stride = F.col("step"), F.col("stride")
    is_short_gap = stride - 1 <= max_gap_hours
    interpolated_voltage = F.col("voltage") + F.col("rise") * step / stride
    steps = F.sequence(F.lit(0), F.when(is_short_gap, stride - 1).otherwise(0))
    filled = measured.withColumn("step", F.explode(steps)).select(
        SUBSTATION,
        add_hours(TIME, step).alias(TIME),
        F.when(step == 0, F.col("voltage"))
        .otherwise(interpolated_voltage)
        .alias("voltage"),
        F.when(step == 0, "measured").otherwise("interpolated").alias("fill_kind"),
    )
    long_gaps = measured.where(~is_short_gap).select(
        SUBSTATION,
        add_hours(TIME, 1).alias("first"),
        add_hours(TIME, stride - 1).alias("last"),
    )
    return filled.union(
        with_each_hour(long_gaps, "first", "last").select(
            SUBSTATION, TIME, F.lit(None), F.lit("gap")
        )
    )
