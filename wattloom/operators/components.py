"""Connected components of substations linked by shared bids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.values import null_to_zero
from wattloom.operators.joins import join_large_lookup
from wattloom.operators.register import distinct_pairs
from wattloom.schemas import SUBSTATION
from wattloom.sources.storage import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_large_lookup(
        edges, min_neighbours, "low", "left", spread_by=["high"]
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_large_lookup(
        edges, _min_neighbours(edges), "high", spread_by=["low"]
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges `(high, low)` with `high > low` to one edge from each node to its component's minimum node.

    Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so the number of iterations for a chain is logarithmic in its length.
    """
    edges = materialize(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges


def find_bid_groups(register: DataFrame) -> DataFrame:
    """Return each substation with its group's name (the minimum member name), substation count and bid count.

    A bid links its substations to the one with the minimum name rather than pairwise, so the number of
    edges is linear in the number of substations sharing the bid.
    """
    pairs = distinct_pairs(register, "bid_mapping")
    min_substations = pairs.groupBy("bid_mapping").agg(F.min(SUBSTATION).alias("low"))
    edges = (
        join_large_lookup(pairs, min_substations, "bid_mapping", spread_by=[SUBSTATION])
        .select(F.col(SUBSTATION).alias("high"), "low")
        .where(F.col("high") != F.col("low"))
    )
    roots = connected_components(edges).toDF(SUBSTATION, "root")
    bid_counts = min_substations.groupBy(F.col("low").alias(SUBSTATION)).agg(
        F.count("*").alias("n_anchored")
    )
    members = (
        register.select(SUBSTATION)
        .dropna()
        .distinct()
        .join(bid_counts, SUBSTATION, "left")
        .join(roots, SUBSTATION, "left")
        .withColumn("group_name", F.coalesce("root", SUBSTATION))
    )
    groups = members.groupBy("group_name").agg(
        F.count("*").alias("n_substations"),
        null_to_zero(F.sum("n_anchored")).alias("n_bids"),
    )
    return join_large_lookup(
        members, groups, "group_name", spread_by=[SUBSTATION]
    ).select(SUBSTATION, *groups.columns)
