"""Tests for the partitioning of the rolling correlation."""

import re

from tests.support import hour, get_physical_plan, make_unit
from wattloom.operators.rolling import ROWS_PER_TASK
from wattloom.plans.correlations import rolling_price_correlation


def test_window_partition_count_scales_with_input_size(spark, table, tmp_path):
    n_partitions = spark.sparkContext.defaultParallelism + 3
    readings_df = spark.range(n_partitions * ROWS_PER_TASK).crossJoin(
        table("actuals", [(hour(0), "B", 1.0, 1, hour(1))])
    )
    readings_df.drop("id").write.parquet(f"{tmp_path}/actuals.parquet")
    table("unit_metadata", [make_unit(1, "N", "S", "B")]).write.parquet(
        f"{tmp_path}/unit_metadata.parquet"
    )
    table("node_lmps", [(hour(0), "N", 30.0)]).write.parquet(
        f"{tmp_path}/node_lmps.parquet"
    )
    plan = get_physical_plan(rolling_price_correlation(spark, str(tmp_path)))
    assert re.findall(r"hashpartitioning\(.*, (\d+)\), (\w+)", plan)[-1] == (
        str(n_partitions),
        "REPARTITION_BY_NUM",
    )
