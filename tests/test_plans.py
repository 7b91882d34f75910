"""Tests for the physical plan properties that let queries scale to very large markets."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, hour, get_physical_plan
from wattloom import MarketTables
from wattloom.operators import day_rows
from wattloom.operators.features import build_hourly_features
from wattloom.operators.joins import NUM_SALTS_CONF_KEY, join_large_lookup, join_lookup
from wattloom.plans.catalog import QUERIES
from wattloom.sources.storage import create_scratch_folder


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_small_unit_metadata_is_broadcast_and_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(QUERIES["actuals_substation_total"].run(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert (
        "ReadSchema: struct<ts_hour_floor:timestamp_ntz,bid_mapping:string,actual:double>"
        in plan
    )


def test_readings_are_aggregated_before_joining_large_unit_metadata(
    large_market_spark, sample_dir
):
    operators = get_plan_operators(
        get_physical_plan(
            QUERIES["actuals_substation_total"].run(large_market_spark, sample_dir)
        )
    )
    assert "BroadcastExchange" not in operators
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )


def test_skewed_bid_is_preaggregated_to_daily_rows(table):
    readings = [
        (hour(h), "POOL", 1.0, meter_id, hour(99))
        for meter_id in range(100)
        for h in (*range(48), 14.5)
    ]
    daily_df = day_rows.pivot_to_day_rows(
        table("actuals", readings), ["bid_mapping"], "actual"
    )
    assert row_multiset(daily_df.select("day_start", "sum_14")) == row_multiset(
        [(hour(0), 100), (hour(0.5), 100), (hour(24), 100)]
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"), [("actuals_substation_total", 1), ("largest_ramps", 2)]
)
def test_totals_shuffle_once_and_window_adds_one_shuffle(
    spark, sample_dir, name, n_shuffles
):
    operators = get_plan_operators(
        get_physical_plan(QUERIES[name].run(spark, sample_dir))
    )
    assert "SortAggregate" not in operators
    assert "Exchange" not in operators[: operators.index("Scan", 1)]
    assert (
        operators[operators.index("BroadcastHashJoin") :].count("Exchange")
        == n_shuffles
    )


def test_feeds_are_filtered_to_studies_before_first_shuffle(spark, sample_dir):
    tables = MarketTables(spark, sample_dir)
    plan = get_physical_plan(
        build_hourly_features(tables, ["lmp"], tables.studies.where("study_id = 1"))
    )
    join_keys = re.findall(
        r"Left keys \[\d\]: \[coalesce\((\w+)#", plan[: plan.index("partial_sum(")]
    )
    assert {"bid_mapping", "resource_node"} <= set(join_keys)


def test_unpivot_uses_one_scan_and_no_shuffle(spark, sample_dir):
    operators = get_plan_operators(
        get_physical_plan(QUERIES["unpivot_hours"].run(spark, sample_dir))
    )
    assert operators.count("Scan") == 1 and "Exchange" not in operators


def test_unused_feeds_are_not_scanned(spark, sample_dir):
    plan = get_physical_plan(
        QUERIES["rolling_price_correlation"].run(spark, sample_dir)
    )
    assert set(re.findall(r"(\w+)\.parquet", plan)) == {
        "actuals",
        "node_lmps",
        "unit_metadata",
    }


@pytest.mark.parametrize(
    "name",
    [
        "substation_hour_grid",
        "most_correlated_feature",
        "lagged_correlations",
        "most_correlated_nodes",
        "study_row_attrition",
        "fuel_mix_rollup",
        "renew_forecast_error",
        "coincident_peak_output",
    ],
)
def test_large_market_plans_avoid_cross_join_broadcast_single_partition_and_python_udf(
    large_market_spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name].run(large_market_spark, sample_dir))
    assert not re.search("Cartesian|Broadcast|SinglePartition|BatchEvalPython", plan)


@pytest.mark.parametrize("join", [join_lookup, join_large_lookup])
@pytest.mark.parametrize("salts", [32, 200])
def test_salting_spreads_skewed_join_key_across_partitions(spark, join, salts):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(NUM_SALTS_CONF_KEY, salts)
    facts_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = join(facts_df, session.range(1000).toDF("key"), "key", spread_by=["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert second_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
