"""Views of the unit register, which maps units, bids, price nodes and zones to substations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.values import normalize_name, nan_to_null
from wattloom.schemas import SUBSTATION, require_columns


def normalize_names(df: DataFrame) -> DataFrame:
    """Upper-case the substation names."""
    return df.withColumn(SUBSTATION, normalize_name(SUBSTATION))


def distinct_pairs(
    register: DataFrame, first_col: str, second_col: str = SUBSTATION
) -> DataFrame:
    """Return the distinct pairs of two register columns where neither value is null."""
    return (
        require_columns(register, [first_col, second_col], "the register")
        .select(first_col, second_col)
        .dropna()
        .distinct()
    )


def distinct_bid_triples(register: DataFrame) -> DataFrame:
    """Return the distinct combinations of node, substation and bid, including those with nulls."""
    columns = ["resource_node", SUBSTATION, "bid_mapping"]
    return require_columns(register, columns, "the register").select(columns).distinct()


def _weighted_links(df: DataFrame, key: str) -> DataFrame:
    return (
        df.dropna(subset=SUBSTATION)
        .groupBy(key, SUBSTATION)
        .agg(F.count("*").alias("weight"))
    )


def bid_links(register: DataFrame, key: str = "bid_mapping") -> DataFrame:
    """Map bids to substations, with a reading's `weight` equal to the bid's number of nodes at the substation.

    With `key="resource_node"`, readings are keyed by node instead and weighted by the number of bids.
    """
    if key not in ("bid_mapping", "resource_node"):
        raise ValueError(f"readings match bid_mapping or resource_node, not {key}")
    return _weighted_links(distinct_bid_triples(register), key)


def unit_links(register: DataFrame) -> DataFrame:
    """Map units to substations, with a forecast's `weight` equal to the number of register rows for the pair."""
    return _weighted_links(
        require_columns(register, ["unit_id", SUBSTATION], "the register"), "unit_id"
    )


def compute_capacities(register: DataFrame, group_col: str) -> DataFrame:
    """Sum capacity per substation or bid. Duplicate units count once, at their maximum capacity."""
    grouped = register.dropna(subset=[group_col, "unit_id"]).groupBy(
        group_col, "unit_id"
    )
    unit_capacities = grouped.agg(F.max(nan_to_null("capacity")).alias("capacity"))
    return unit_capacities.groupBy(group_col).agg(F.sum("capacity").alias("capacity"))


def fuel_label() -> Column:
    """Aggregate register rows to their lower-cased fuel type: `mixed` if there are several, `unknown` if none."""
    min_fuel = F.min(F.lower("fuel_type"))
    max_fuel = F.max(F.lower("fuel_type"))
    return (
        F.when(min_fuel == max_fuel, min_fuel)
        .when(min_fuel < max_fuel, "mixed")
        .otherwise("unknown")
    )


def substation_profiles(register: DataFrame) -> DataFrame:
    """Summarize each substation's units, capacity and fuel types, with lists sorted and comma-separated."""
    units = (
        normalize_names(register)
        .dropna(subset=SUBSTATION)
        .groupBy(SUBSTATION, "unit_id")
        .agg(
            F.max(nan_to_null("capacity")).alias("capacity"),
            F.collect_set(F.lower("fuel_type")).alias("fuels"),
        )
    )
    fuels = F.array_distinct(F.flatten(F.collect_set("fuels")))
    return units.groupBy(SUBSTATION).agg(
        F.count("unit_id").alias("n_units"),
        F.array_join(
            F.sort_array(F.collect_list("unit_id")).cast("array<string>"), ","
        ).alias("unit_ids"),
        F.sum(F.when(F.col("unit_id").isNotNull(), F.col("capacity"))).alias(
            "capacity"
        ),
        F.array_join(F.sort_array(fuels), ",").alias("fuel_types"),
    )
