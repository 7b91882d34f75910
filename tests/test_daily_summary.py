"""Tests for the daily summary, with and without broadcasting the unit metadata."""

import re

import pytest

from tests.support import NAN, row_multiset, hour, get_physical_plan, make_unit
from wattloom.plans.market import substation_daily_summary


@pytest.mark.parametrize("session", ["spark", "large_market_spark"])
def test_aggregates_by_day_without_grouping_by_hour(request, table, tmp_path, session):
    readings = [
        (hour(offset), "B", mw, 1, hour(99))
        for offset, mw in [(1, NAN), (5, 20.0), (5, 30.0), (2.5, 50.0), (9, 50.0)]
    ]
    table("actuals", readings).write.parquet(f"{tmp_path}/actuals.parquet")
    units_df = table(
        "unit_metadata", [make_unit(1, "N1", "S", "B"), make_unit(2, "N2", "S", "B")]
    )
    units_df.write.parquet(f"{tmp_path}/unit_metadata.parquet")
    summary_df = substation_daily_summary(
        request.getfixturevalue(session), str(tmp_path)
    )
    assert not re.search(
        r"^Keys \[\d\]: .*ts_hour_floor", get_physical_plan(summary_df), re.MULTILINE
    )
    assert row_multiset(summary_df) == row_multiset(
        [("S", hour(0).date(), 4, 300, 0, 100, hour(2.5), 0.375)]
    )
