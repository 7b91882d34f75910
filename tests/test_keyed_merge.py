"""Tests for the shuffle and sort cost of upserting readings."""

import re
from unittest import mock

from tests.support import row_multiset, hour, get_physical_plan
from wattloom.jobs import upserts
from wattloom.sources import storage


def test_upsert_shuffles_and_sorts_batch_once(spark, table, tmp_path):
    early_batch = [
        (hour(h), "B", 1.0, meter_id, hour(50))
        for h in (0, 24)
        for meter_id in range(20)
    ]
    late_batch = [
        (hour(h), "B", 2.0, meter_id, hour(60))
        for h in (24, 48)
        for meter_id in range(10)
    ]
    upserts.merge_reading_batch(table("actuals", early_batch), str(tmp_path), "early")
    with mock.patch.object(
        storage, "write_table", wraps=storage.write_table
    ) as write_spy:
        upserts.merge_reading_batch(table("actuals", late_batch), str(tmp_path), "late")
    (staged_df,) = (
        call.args[0]
        for call in write_spy.call_args_list
        if f"{tmp_path}/staged" in call.args[1]
    )
    assert re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", get_physical_plan(staged_df), re.MULTILINE
    ) == ["Exchange", "Sort"]
    stored_df = (
        upserts.current_readings_table(spark, str(tmp_path))
        .read()
        .select("actual", "first_received_at")
    )
    assert row_multiset(stored_df) == {
        (1, hour(50)): 30,
        (2, hour(50)): 10,
        (2, hour(60)): 10,
    }
