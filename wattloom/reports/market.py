"""Reports comparing substation output with prices and demand."""

import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import to_calendar_date, week_start
from wattloom.functions.values import total
from wattloom.operators import day_rows
from wattloom.operators.day_rows import DAY_START
from wattloom.operators.joins import join_hourly, join_lookup, union_by_name
from wattloom.operators.register import distinct_pairs
from wattloom.operators.revisions import get_latest_forecasts
from wattloom.reports.output import RENEWABLE_FUELS
from wattloom.schemas import DAY, RENEW_TOTAL, SUBSTATION, TIME, TOTAL

# Round mean prices to this precision before checking the sign, so floating-point error is not read as negative.
PRICE_DECIMALS = 6
NODES_PER_BUCKET = 4096


def _select_non_null(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return df.select(TIME, key_col, value_col).dropna()


def curtailment(hourly_features: DataFrame) -> DataFrame:
    """Sum the shortfall against wind and solar forecasts in negative-price hours, per substation and day."""
    shortfall = F.greatest(
        F.col(RENEW_TOTAL) - F.greatest(TOTAL, F.lit(0.0)), F.lit(0.0)
    )
    return (
        hourly_features.where(
            (F.col("lmp") < 0)
            & (F.round("lmp", PRICE_DECIMALS) < 0)
            & (F.col(RENEW_TOTAL) > 0)
        )
        .groupBy(SUBSTATION, to_calendar_date(TIME).alias(DAY))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum(RENEW_TOTAL).alias("forecast_mwh"),
            F.sum(shortfall).alias("curtailed_mwh"),
            F.min("lmp").alias("min_lmp"),
        )
    )


def weekly_revenue(hourly_features: DataFrame) -> DataFrame:
    """Compute weekly revenue per substation, falling back to the zonal price in hours with no nodal price."""
    price = F.coalesce("lmp", "zonal_lmp")
    weekly_totals = hourly_features.groupBy(
        SUBSTATION, week_start(TIME).alias("week_start")
    ).agg(
        F.count(price).alias("n_priced"),
        F.count_if(price.isNull()).alias("n_unpriced"),
        total(F.when(price.isNotNull(), F.col(TOTAL))).alias("energy_mwh"),
        total(F.col(TOTAL) * price).alias("revenue"),
        F.avg(price).alias("mean_price"),
    )
    energy = F.col("energy_mwh")
    return weekly_totals.withColumn(
        "capture_price", F.when(energy > 0, F.col("revenue") / energy)
    )


def daily_basis(
    node_prices: DataFrame, zone_prices: DataFrame, unit_metadata: DataFrame
) -> DataFrame:
    """Summarize each node's daily basis (nodal minus zonal price). A wide basis indicates congestion."""
    node_zones = distinct_pairs(unit_metadata, "resource_node", "zone_id")
    node_days = day_rows.aggregate_day_arrays(
        node_prices, "resource_node", "lmp", "avg"
    )
    zone_days = day_rows.aggregate_day_arrays(
        zone_prices, "zone_id", "zonal_lmp", "avg"
    )
    # Salt the join to avoid skew: hash a large zone's nodes into buckets and replicate its prices to each one.
    bucket_counts = node_zones.groupBy("zone_id").agg(
        F.ceil(F.count("*") / NODES_PER_BUCKET).alias("n_lots")
    )
    node_lookup = join_lookup(
        node_zones, bucket_counts, "zone_id", spread_by=["resource_node"]
    )
    node_days = join_lookup(
        node_days, node_lookup, "resource_node", spread_by=[DAY_START]
    )
    zone_days = join_lookup(zone_days, bucket_counts, "zone_id", spread_by=[DAY_START])
    joined_days = node_days.withColumn(
        "lot", F.pmod(F.xxhash64("resource_node"), "n_lots")
    ).join(
        zone_days.withColumn(
            "lot", F.explode(F.sequence(F.lit(0), F.col("n_lots") - 1))
        ).hint("merge"),
        ["zone_id", DAY_START, "lot"],
    )
    basis = F.col("basis")
    return (
        day_rows.explode_to_hours(
            joined_days,
            ["resource_node", "zone_id"],
            {"basis": F.zip_with("lmp", "zonal_lmp", operator.sub)},
        )
        .dropna(subset="basis")
        .groupBy("resource_node", "zone_id", to_calendar_date(TIME).alias(DAY))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(basis).alias("mean_basis"),
            F.min(basis).alias("min_basis"),
            F.max(basis).alias("max_basis"),
            F.stddev_pop(basis).alias("basis_sd"),
        )
    )


def net_demand(
    demand: DataFrame, forecasts: DataFrame, unit_metadata: DataFrame
) -> DataFrame:
    """Return each zone's hourly demand, its latest solar and wind forecasts, and demand net of both."""
    renewable_units = (
        unit_metadata.select("unit_id", "zone_id", F.lower("fuel_type").alias("fuel"))
        .where(F.col("zone_id").isNotNull() & F.col("fuel").isin(*RENEWABLE_FUELS))
        .distinct()
    )
    supply = join_lookup(get_latest_forecasts(forecasts), renewable_units, "unit_id")
    fuel_aggs = (
        total(F.when(F.col("fuel") == fuel, F.col("renew_forecast"))).alias(
            f"zonal_{fuel}"
        )
        for fuel in RENEWABLE_FUELS
    )
    return (
        union_by_name([_select_non_null(demand, "zone_id", "zonal_demand"), supply])
        .groupBy("zone_id", TIME)
        .agg(F.avg("zonal_demand").alias("zonal_demand"), *fuel_aggs)
        .dropna(subset="zonal_demand")
        .withColumn(
            "net_demand",
            F.col("zonal_demand") - F.col("zonal_solar") - F.col("zonal_wind"),
        )
    )


def peak_times(demand: DataFrame, n_peaks: int) -> DataFrame:
    """Return the timestamps of each zone's top `n_peaks` daily demand peaks, breaking ties by earliest time."""
    daily_peaks = (
        _select_non_null(demand, "zone_id", "zonal_demand")
        .groupBy("zone_id", to_calendar_date(TIME))
        .agg(F.min(F.struct(-F.col("zonal_demand"), TIME)).alias("peak"))
    )
    ranked = daily_peaks.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy("zone_id").orderBy("peak"))
    )
    return ranked.where(F.col("rank_no") <= n_peaks).select("zone_id", f"peak.{TIME}")


def output_at_peaks(
    totals: DataFrame, demand: DataFrame, unit_metadata: DataFrame, n_peaks: int = 5
) -> DataFrame:
    """Summarize each substation's output at the `peak_times` of every zone it belongs to."""
    substation_zones = distinct_pairs(unit_metadata, "zone_id")
    peak_hours = join_lookup(
        substation_zones, peak_times(demand, n_peaks), "zone_id", spread_by=[SUBSTATION]
    )
    return (
        join_hourly(peak_hours, totals, "left")
        .groupBy(SUBSTATION, "zone_id")
        .agg(
            F.count("*").alias("n_peaks"),
            F.count(TOTAL).alias("n_reported"),
            F.avg(TOTAL).alias("mean_mw"),
            F.min(TOTAL).alias("min_mw"),
        )
    )
