"""Filter market feeds to selected substations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.values import nan_to_null
from wattloom.operators.joins import join_lookup, semi_join
from wattloom.operators.register import distinct_pairs, normalize_names
from wattloom.operators.rollup import roll_up
from wattloom.schemas import SUBSTATION, TABLE_SCHEMAS, TIME, require_columns
from wattloom.sources.storage import create_string_df

SubstationNames = DataFrame | Sequence[str] | None


class Scope:
    """A selection of substations, with methods that filter each feed to it.

    `names` is a list or a DataFrame with a `substation` column, matched case-insensitively. `None` selects
    every substation and an empty list selects none. Returned feeds have NaN replaced with null and are
    not deduplicated.

    Attributes:
        register: the register rows of the selected substations, with upper-cased names. Use these rows for
            roll-ups instead of the full register, or a shared bid will pull in unselected substations.
    """

    def __init__(self, register: DataFrame, names: SubstationNames = None) -> None:
        if isinstance(names, str):
            raise TypeError(
                "names must be a list of substation names, not a single name"
            )
        require_columns(register, TABLE_SCHEMAS["unit_metadata"], "the register")
        selected_df = normalize_names(register).dropna(subset=SUBSTATION)
        if names is not None:
            if not isinstance(names, DataFrame):
                names = create_string_df(register.sparkSession, SUBSTATION, names)
            selected_df = semi_join(
                selected_df, normalize_names(names), SUBSTATION, spread_by=["unit_id"]
            )
        self.register = selected_df.withColumn("capacity", nan_to_null("capacity"))

    def actuals(self, actuals: DataFrame) -> DataFrame:
        """Filter readings to the bids of the selected substations."""
        return self._keep(actuals, "bid_mapping", "actual")

    def renew_forecast(self, forecasts: DataFrame) -> DataFrame:
        """Filter forecasts to the units of the selected substations."""
        return self._keep(forecasts, "unit_id", "renew_forecast")

    def voltages(self, voltages: DataFrame) -> DataFrame:
        """Filter voltages to the selected substations, upper-casing their names."""
        return self._keep(normalize_names(voltages), SUBSTATION, "voltage")

    def zonal_demand(self, demand: DataFrame) -> DataFrame:
        """Join each selected substation to the demand rows of every zone it belongs to."""
        return self._hand_out(demand, "zonal_demand")

    def zonal_lmps(self, prices: DataFrame) -> DataFrame:
        """Join each selected substation to the price rows of every zone it belongs to."""
        return self._hand_out(prices, "zonal_lmp")

    def lmps(self, node_prices: DataFrame) -> DataFrame:
        """Return the mean node price and the price count per selected substation and timestamp."""
        prices_df = roll_up(self.register, {"lmp": node_prices}).dropna(subset="n_lmp")
        return prices_df.select(
            SUBSTATION, TIME, "lmp", F.col("n_lmp").alias("n_prices")
        )

    def _keep(self, feed_df: DataFrame, join_key: str, value_col: str) -> DataFrame:
        require_columns(feed_df, [TIME, join_key, value_col], f"the {value_col} feed")
        return semi_join(feed_df, self.register, join_key).withColumn(
            value_col, nan_to_null(value_col)
        )

    def _hand_out(self, feed_df: DataFrame, value_col: str) -> DataFrame:
        require_columns(feed_df, [TIME, "zone_id", value_col], f"the {value_col} feed")
        joined_df = join_lookup(
            feed_df, distinct_pairs(self.register, "zone_id"), "zone_id"
        )
        return joined_df.select(
            SUBSTATION, "zone_id", TIME, nan_to_null(value_col).alias(value_col)
        )
