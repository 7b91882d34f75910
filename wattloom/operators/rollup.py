"""Roll-ups from bids, units, nodes and zones to substation-hours.

The plain totals keep the fan-out of the register join: a bid with two nodes at a substation counts twice,
a shared bid counts in full at each substation, a unit listed twice counts twice, and join keys are
null-safe. `corrected_totals` and `forecast_outlook` deduplicate to avoid double counting, and
`reports.quality.fanout_audit` shows where the two approaches differ.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.values import nan_to_null, null_to_zero
from wattloom.operators import day_rows
from wattloom.operators.day_rows import DAY_START
from wattloom.operators.joins import fits_broadcast, join_lookup, union_by_name
from wattloom.operators.register import (
    bid_links,
    distinct_bid_triples,
    distinct_pairs,
    normalize_names,
    unit_links,
)
from wattloom.operators.revisions import get_latest_readings, get_day_ahead_forecasts
from wattloom.schemas import (
    RENEW_TOTAL,
    SUBSTATION,
    SUBSTATION_HOUR,
    TIME,
    TOTAL,
    require_columns,
)


@dataclass(frozen=True)
class Measure:
    """How to aggregate the `value` column of a market `table` by substation, joining the register on `key`.

    If `summed_by` is set, it builds the weighted links and the measure is a sum. Otherwise the measure is
    the mean over all rows of the substation's distinct keys, and null keys never match.
    """

    table: str
    key: str
    value: str
    summed_by: Callable[[DataFrame], DataFrame] | None = None

    def rows(self, feed_df: DataFrame) -> DataFrame:
        """Project the feed to its timestamp, `key` and `value` columns."""
        require_columns(feed_df, [TIME, self.key, self.value], self.table)
        return feed_df.selectExpr(
            TIME, f"string({self.key}) AS key", f"double({self.value}) AS value"
        )

    def links(self, register: DataFrame) -> DataFrame:
        """Return the `key`-to-substation mapping, with the multiplicity of each pair as `weight`."""
        key_expr = f"string({self.key}) AS key"
        if self.summed_by:
            return self.summed_by(register).selectExpr(key_expr, SUBSTATION, "weight")
        require_columns(register, [self.key, SUBSTATION], "the register")
        return (
            register.selectExpr(key_expr, SUBSTATION)
            .dropna()
            .distinct()
            .withColumn("weight", F.lit(1))
        )


MEASURES = {
    TOTAL: Measure("actuals", "bid_mapping", "actual", summed_by=bid_links),
    RENEW_TOTAL: Measure(
        "renew_forecast", "unit_id", "renew_forecast", summed_by=unit_links
    ),
    "voltage": Measure("voltages", SUBSTATION, "voltage"),
    "lmp": Measure("node_lmps", "resource_node", "lmp"),
    "zonal_demand": Measure("zonal_demand", "zone_id", "zonal_demand"),
    "zonal_lmp": Measure("zonal_lmps", "zone_id", "zonal_lmp"),
}


def _union_with_measure_index(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("measure", F.lit(idx)) for idx, df in enumerate(dfs)
    )


def _hourly_values(measures: Sequence[Measure]) -> Column:
    """Select a day row's sums or means by its `measure`. If no measure is a mean, Spark can skip the counts."""
    mean_indices = [
        idx for idx, measure in enumerate(measures) if not measure.summed_by
    ]
    if not mean_indices:
        return day_rows.sums_array()
    return F.when(F.col("measure").isin(mean_indices), day_rows.means()).otherwise(
        day_rows.sums_array()
    )


def _roll_up_single_measure(
    register: DataFrame, name: str, feed_df: DataFrame
) -> DataFrame:
    """Roll up one measure, in a single shuffle if its links can be broadcast and by pre-aggregating otherwise.

    In both cases tasks hold day rows, which use a fraction of the memory of one sum per key and hour.
    """
    measure = MEASURES[name]
    values_df = measure.rows(feed_df)
    links_df = measure.links(register)
    if fits_broadcast(links_df):
        daily_df = day_rows.pivot_to_weighted_day_rows(
            join_lookup(values_df, links_df, "key", null_safe=True),
            [SUBSTATION],
            "value",
        )
    else:
        joined_df = join_lookup(
            day_rows.pivot_to_day_rows(values_df, ["key"], "value"),
            links_df,
            "key",
            null_safe=True,
            spread_by=[DAY_START],
        )
        daily_df = day_rows.reaggregate(joined_df, [SUBSTATION])
    values = day_rows.sums_array() if measure.summed_by else day_rows.means()
    count_col = f"n_{name}"
    hourly_df = day_rows.explode_to_hours(
        daily_df, [SUBSTATION], {name: values, count_col: day_rows.counts()}
    )
    return hourly_df.where(F.isnotnull(name if measure.summed_by else count_col))


def roll_up(register: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate feeds, keyed by their names in `MEASURES`, to one row per substation and timestamp.

    Each measure adds a value column and a count column, `n_<name>`. Both are null where the feed has no
    row. The result may include hours with no data in any feed, so callers should filter to those they need.

    Multiple feeds are unioned into one plan as `day_rows`, with a single join to the register and no joins
    between feeds. That result is partitioned by substation, which downstream windows and aggregations reuse.
    """
    if len(feeds) == 1:
        return _roll_up_single_measure(register, *next(iter(feeds.items())))
    measures = [MEASURES[name] for name in feeds]
    join_keys = ["measure", "key"]
    values_df = _union_with_measure_index(
        measure.rows(feed_df) for measure, feed_df in zip(measures, feeds.values())
    )
    links_df = _union_with_measure_index(
        measure.links(register) for measure in measures
    )
    joined_df = join_lookup(
        day_rows.pivot_to_day_rows(values_df, join_keys, "value"),
        links_df,
        join_keys,
        null_safe=True,
        spread_by=[DAY_START],
    )
    pivoted_df = (
        day_rows.reaggregate(joined_df, [SUBSTATION, "measure"])
        .withColumns({"values": _hourly_values(measures), "counts": day_rows.counts()})
        .repartition(SUBSTATION)
        .groupBy(SUBSTATION, DAY_START)
        .pivot("measure", list(range(len(feeds))))
        .agg(F.first("values").alias("values"), F.first("counts").alias("counts"))
    )
    array_cols = {name: F.col(f"{idx}_values") for idx, name in enumerate(feeds)}
    array_cols |= {
        f"n_{name}": F.col(f"{idx}_counts") for idx, name in enumerate(feeds)
    }
    return day_rows.explode_to_hours(pivoted_df, [SUBSTATION], array_cols)


def totals_with_measures(
    register: DataFrame, actuals: DataFrame, **feeds: DataFrame
) -> DataFrame:
    """Sum output per substation and timestamp, with a column per extra feed. Extra feeds never add or drop rows."""
    return (
        roll_up(register, {TOTAL: actuals, **feeds})
        .dropna(subset=TOTAL)
        .select(*SUBSTATION_HOUR, TOTAL, *feeds)
    )


def actual_totals(actuals: DataFrame, register: DataFrame) -> DataFrame:
    """Sum output per substation and timestamp. Resent and corrected readings are not deduplicated."""
    return totals_with_measures(register, actuals)


def renew_totals(forecasts: DataFrame, register: DataFrame) -> DataFrame:
    """Sum wind and solar forecasts per substation and timestamp. Reissued forecasts are not deduplicated."""
    return (
        roll_up(register, {RENEW_TOTAL: forecasts})
        .select(*SUBSTATION_HOUR, RENEW_TOTAL)
        .dropna()
    )


def settled_totals(
    wide_df: DataFrame, register: DataFrame, match_on: str = "bid_mapping"
) -> DataFrame:
    """Compute hourly totals from dated settlement rows, joining settlement points to register bids or nodes."""
    points_df = day_rows.from_wide(
        wide_df, "dispatch_date", F.col("settlement_point").alias(match_on)
    )
    points_df = day_rows.reaggregate(
        points_df.withColumn("weight", F.lit(1)), [match_on]
    )
    joined_df = join_lookup(
        points_df,
        bid_links(register, match_on),
        match_on,
        null_safe=True,
        spread_by=[DAY_START],
    )
    array_cols = {TOTAL: day_rows.sums_array(), "n_values": day_rows.counts()}
    return day_rows.explode_to_hours(
        day_rows.reaggregate(joined_df, [SUBSTATION]), [SUBSTATION], array_cols
    )


def corrected_totals(actuals: DataFrame, register: DataFrame) -> DataFrame:
    """Sum output without double counting: latest readings only, split equally among a bid's substations."""
    pairs_df = distinct_pairs(normalize_names(register), "bid_mapping")
    substation_counts_df = pairs_df.groupBy("bid_mapping").agg(
        F.count("*").alias("n_substations")
    )
    bid_totals_df = (
        get_latest_readings(actuals)
        .groupBy(TIME, "bid_mapping")
        .agg(
            null_to_zero(F.sum("actual")).alias("actual"),
            F.count("*").alias("n_meters"),
        )
    )
    return (
        join_lookup(
            join_lookup(bid_totals_df, substation_counts_df, "bid_mapping"),
            pairs_df,
            "bid_mapping",
        )
        .groupBy(SUBSTATION_HOUR)
        .agg(
            F.sum(F.col("actual") / F.col("n_substations")).alias("corrected_total"),
            F.sum("n_meters").alias("n_meters"),
        )
    )


def forecast_outlook(
    latest_forecasts: DataFrame, register: DataFrame, total_col: str
) -> DataFrame:
    """Sum forecasts (one per unit and timestamp) by substation-hour, counting each unit once per substation."""
    return (
        join_lookup(latest_forecasts, distinct_pairs(register, "unit_id"), "unit_id")
        .groupBy(SUBSTATION_HOUR)
        .agg(
            F.sum("renew_forecast").alias(total_col),
            F.count("*").alias("n_units"),
            F.max("issued_at").alias("last_issued_at"),
        )
    )


def day_ahead_totals(forecasts: DataFrame, register: DataFrame) -> DataFrame:
    """Sum the forecasts as known before each day began, so that later reissues cannot leak into a model."""
    return forecast_outlook(
        get_day_ahead_forecasts(forecasts), register, "day_ahead_total"
    )


def join_actuals_to_register(actuals: DataFrame, register: DataFrame) -> DataFrame:
    """Left join each reading to every node and substation of its bid. Unmapped readings get nulls."""
    readings_df = actuals.withColumn("actual", nan_to_null("actual"))
    return join_lookup(
        readings_df,
        distinct_bid_triples(register),
        "bid_mapping",
        "left",
        null_safe=True,
    )


def join_forecasts_to_register(forecasts: DataFrame, register: DataFrame) -> DataFrame:
    """Left join each forecast to every register row of its unit. Unknown units get nulls."""
    forecasts = forecasts.withColumn("renew_forecast", nan_to_null("renew_forecast"))
    units_df = register.withColumn("capacity", nan_to_null("capacity"))
    return join_lookup(forecasts, units_df, "unit_id", "left", null_safe=True)
