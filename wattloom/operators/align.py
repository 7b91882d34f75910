"""Build the merged table by joining substation totals with voltages, prices and forecasts.

Nothing is averaged here, so two voltages or prices for one hour produce two rows. For exactly one row per
substation-hour, see `operators.features`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import TimeLike
from wattloom.functions.values import nan_to_null
from wattloom.operators.calendar import on_spine
from wattloom.operators.joins import join_hourly, join_lookup, union_by_name
from wattloom.operators.rollup import totals_with_measures, roll_up
from wattloom.schemas import (
    RENEW_TOTAL,
    SUBSTATION,
    SUBSTATION_HOUR,
    TIME,
    TOTAL,
    require_columns,
)
from wattloom.sources.tables import MarketTables


def _prepare_join_sides(
    df: DataFrame, feed: DataFrame, join_keys: Sequence[str], feed_name: str
) -> tuple[DataFrame, DataFrame]:
    """Replace NaN with null in the feed, and suffix non-key columns on both sides with `_x` and `_y` if shared."""
    require_columns(feed, join_keys, feed_name)
    feed = feed.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in feed.dtypes
            if dtype in ("double", "float")
        }
    )
    shared_columns = set(df.columns).intersection(feed.columns).difference(join_keys)
    return (
        df.withColumnsRenamed({name: f"{name}_x" for name in shared_columns}),
        feed.withColumnsRenamed({name: f"{name}_y" for name in shared_columns}),
    )


def attach_voltages(
    df: DataFrame, voltages: DataFrame, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Left join the voltages on the hourly spine. Unmatched rows are kept, including those off the spine."""
    df, voltages = _prepare_join_sides(df, voltages, SUBSTATION_HOUR, "the voltages")
    return join_hourly(df, voltages.where(on_spine(start, end)), "left")


def attach_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join with prices on the hour, and also on the substation if the prices have that column.

    Market-wide prices have so few distinct join keys that a full outer join would shuffle the whole table
    into a few tasks. They use a left lookup join instead, and the unmatched prices are appended.
    """
    if SUBSTATION in prices.columns:
        df, prices = _prepare_join_sides(df, prices, SUBSTATION_HOUR, "the prices")
        return join_hourly(df, prices, "full")
    df, prices = _prepare_join_sides(df, prices, [TIME], "the prices")
    joined_df = join_lookup(df, prices, TIME, "left", spread_by=[SUBSTATION])
    return union_by_name(
        [joined_df, prices.join(df.select(TIME).distinct(), TIME, "left_anti")]
    )


def attach_renew_totals(df: DataFrame, renew_totals: DataFrame) -> DataFrame:
    """Left join the renewable totals on substation and hour."""
    df, renew_totals = _prepare_join_sides(
        df, renew_totals, SUBSTATION_HOUR, "the renewable totals"
    )
    return join_hourly(df, renew_totals, "left")


def build_merged_table(
    tables: MarketTables, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Join totals with market prices, renewable totals and the voltages on the spine from `start` to `end`.

    Any additional measure columns in the voltages and prices are passed through.
    """
    register, actuals, voltages, prices, forecasts = tables.open(
        "unit_metadata", "actuals", "voltages", "lmps", "renew_forecast"
    )
    totals_df = totals_with_measures(register, actuals, **{RENEW_TOTAL: forecasts})
    merged_df = attach_prices(attach_voltages(totals_df, voltages, start, end), prices)
    return merged_df.select(
        sorted(merged_df.columns, key=lambda name: name == RENEW_TOTAL)
    )


def join_totals_with_node_prices(
    actuals: DataFrame, node_prices: DataFrame, register: DataFrame
) -> DataFrame:
    """Return each substation's totals and the mean price of its own nodes, for hours that have either."""
    rollup_df = roll_up(register, {TOTAL: actuals, "lmp": node_prices}).dropna(
        how="all", subset=[TOTAL, "n_lmp"]
    )
    found_in = (
        F.when(F.isnull(TOTAL), "prices")
        .when(F.isnull("n_lmp"), "actuals")
        .otherwise("both")
    )
    return rollup_df.select(SUBSTATION, TIME, TOTAL, "lmp", found_in.alias("found_in"))
