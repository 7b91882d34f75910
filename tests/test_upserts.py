"""Tests for upserts: merge results, unmodified partitions and recovery after a failure."""

from collections import defaultdict
from datetime import date, datetime, time
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.odd_market import REGISTER_HEADER, make_wide_csv
from tests.support import (
    NAN,
    row_multiset,
    get_file_mtimes,
    hour,
    open_duckdb,
    stopped_at,
    make_unit,
    without_nan,
)
from wattloom.jobs import upserts
from wattloom.plans.totals import SETTLED_SERIES_SQL
from wattloom.sources import storage
from wattloom.sources.partitioned import PartitionedTable
from wattloom.sources.wide_csv import SERIES_SCHEMA


def _rows(results, table_name: str) -> list[dict]:
    return pq.read_table(f"{results.data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.queries("upsert_settled_actuals")
def test_settlement_upsert_matches_applying_files_sequentially(results):
    rows_by_point_day = defaultdict(list)
    for ts, point, actual in (
        open_duckdb(results.data_dir).execute(SETTLED_SERIES_SQL).fetchall()
    ):
        if ts and point:
            rows_by_point_day[point, ts.date()].append((ts, point, actual, None))
    for file in brute_force.sort_by_delivery(
        _rows(results, "feed_files"), "actuals_wide"
    ):
        updates = defaultdict(list)
        for day, point, *values in brute_force.accepted_rows(file):
            if day and point:
                timestamps = (datetime.combine(day, time(h)) for h in range(24))
                updates[point, day] += [
                    (ts, point, value, file["file_id"])
                    for ts, value in zip(timestamps, values)
                ]
        rows_by_point_day.update(updates)
    merged = row_multiset(
        row.values() for row in results["upsert_settled_actuals"].to_pylist()
    )
    assert merged == row_multiset(
        row for rows in rows_by_point_day.values() for row in rows
    )


@pytest.mark.queries("upsert_unit_metadata")
def test_register_history_matches_applying_files_sequentially(results):
    initial_rows = {
        tuple(map(without_nan, row.values())) for row in _rows(results, "unit_metadata")
    }
    current, expired = {(*row, None, None) for row in initial_rows}, []
    for file in brute_force.sort_by_delivery(_rows(results, "feed_files"), "metadata"):
        rows = {
            (*row, file["file_id"], file["delivered_at"])
            for row in brute_force.accepted_rows(file)
        }
        updated_ids = {row[0] for row in rows} - {None}
        expired += [
            (*row, file["delivered_at"], False)
            for row in current
            if row[0] in updated_ids
        ]
        current = {row for row in current if row[0] not in updated_ids} | {
            row for row in rows if row[0] in updated_ids
        }
    history = row_multiset(
        row.values() for row in results["upsert_unit_metadata"].to_pylist()
    )
    assert history == row_multiset(expired + [(*row, None, True) for row in current])


def test_duplicate_and_out_of_order_settlements_merge_without_rewriting_other_partitions(
    spark, table, tmp_path
):
    table_path = str(tmp_path)
    upserts.init_settled_series(
        table(SERIES_SCHEMA, [(hour(0), "B", 1.0), (hour(24), "B", 1.0)]), table_path
    )
    mtimes_before = get_file_mtimes(tmp_path / "rows" / "market_day=2024-03-09")
    newer = (
        1,
        "actuals_wide",
        hour(99),
        make_wide_csv(("2024-03-10", "B", "3"), ("", "B", "9")),
    )
    older = (2, "actuals_wide", hour(98), make_wide_csv(("2024-03-10", "B", "2")))
    for delivery in (newer, older, newer):
        merged = upserts.merge_settlements(table("feed_files", [delivery]), table_path)
    assert row_multiset(merged.select("actual", "file_id")) == {
        (1, None): 1,
        (3, 1): 24,
    }
    assert mtimes_before and mtimes_before == get_file_mtimes(
        tmp_path / "rows" / "market_day=2024-03-09"
    )
    assert row_multiset(
        spark.read.parquet(f"{table_path}/quarantine").select("reason")
    ) == {("no dispatch_date",): 1}


@pytest.mark.parametrize("n_buckets", [None, 1000])
def test_merge_register_is_idempotent(table, tmp_path, n_buckets):
    register = table("unit_metadata", [make_unit(1, "N", "S", "B", capacity=NAN)])
    upserts.init_register_history(register, str(tmp_path), n_buckets)
    upserts.init_register_history(register, str(tmp_path), 3)
    files = table(
        "feed_files",
        [(7, "metadata", hour(1), f"{REGISTER_HEADER}\n1,N,S,B,Z1,5,wind")],
    )
    upserts.merge_register(files, str(tmp_path))
    history = upserts.merge_register(files, str(tmp_path)).select(
        "capacity", "valid_from", "valid_to", "is_current"
    )
    assert row_multiset(history) == row_multiset(
        [(None, None, hour(1), False), (5, hour(1), None, True)]
    )


def test_merge_reading_batch_is_order_independent(spark, table, tmp_path):
    early = [
        (hour(0), "B", 5.0, 1, hour(1)),
        (hour(0), "B", 5.0, 2, hour(1)),
        (None, "B", 1.0, 3, hour(1)),
    ]
    late = [(hour(0), "B", NAN, 1, hour(9)), (hour(0), "C", 5.0, 2, hour(1))]
    for batch_id, rows in [("late", late), ("early", early), ("early", early)]:
        upserts.merge_reading_batch(table("actuals", rows), str(tmp_path), batch_id)
    assert row_multiset(
        upserts.current_readings_table(spark, str(tmp_path)).read()
    ) == row_multiset(
        [
            (1, hour(0), "B", None, hour(9), hour(1)),
            (2, hour(0), "C", 5, hour(1), hour(1)),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_last_batch_lookup_avoids_directory_listing(spark, table, tmp_path):
    readings = table("actuals", [(hour(0), "B", 5.0, 1, hour(1))])
    table_path = str(tmp_path)
    readings_table = upserts.current_readings_table(spark, table_path)
    for batch_id in ("2", "1"):
        upserts.merge_reading_batch(readings, table_path, batch_id)
    with mock.patch.object(storage, "list_names", side_effect=AssertionError):
        assert readings_table.last_applied() == "2"
    with stopped_at(storage, "touch", table_path):
        upserts.merge_reading_batch(readings, table_path, "3")
    assert (readings_table.last_applied(), readings_table.last_batch()) == ("2", "3")


def test_readings_tied_with_latest_arrival_time_are_merged_exactly_once(
    spark, table, tmp_path
):
    register = table("unit_metadata", [make_unit(1, "N", "S", "B")])
    tied_readings = [
        (hour(0), 1.0, 1),
        (None, 5.0, 4),
        (hour(0), 10.0, 2),
        (hour(0), 1.0, 1),
        (hour(0), 100.0, 3),
    ]
    rows = [(ts, "B", actual, meter, hour(1)) for ts, actual, meter in tied_readings]
    for n_received, expected in [(2, 1), (4, 12), (5, 112), (5, 112)]:
        actuals = table("actuals", rows[:n_received])
        current = upserts.merge_readings(actuals, str(tmp_path / "readings"))
        assert (
            upserts.refresh_totals(actuals, register, str(tmp_path / "totals")).first()[
                2
            ]
            == expected
        )
    assert row_multiset(current.select("meter_id", "actual")) == row_multiset(
        [(1, 1), (2, 10), (3, 100)]
    )
    assert spark.read.parquet(str(tmp_path / "readings" / "quarantine")).count() == 1


def test_refresh_with_future_cutoff_does_not_skip_later_readings(table, tmp_path):
    register = table("unit_metadata", [make_unit(1, "N", "S", "B")])
    rows = [(hour(0), "B", 1.0, 1, hour(1)), (hour(0), "B", 10.0, 2, hour(2))]
    upserts.refresh_totals(
        table("actuals", rows[:1]), register, str(tmp_path), through=hour(99)
    )
    assert upserts.refresh_totals(
        table("actuals", rows), register, str(tmp_path)
    ).first()[2:] == (11, 1, "updated")


@pytest.mark.parametrize(
    ("owner", "step"),
    [(storage, "write_table"), (PartitionedTable, "_publish"), (storage, "touch")],
    ids=["before staging", "before publishing", "before the batch is noted"],
)
def test_retrying_interrupted_refresh_does_not_double_count(
    spark, table, tmp_path, owner, step
):
    register = table("unit_metadata", [make_unit(1, "N", "S", "B")])
    table_path = str(tmp_path)
    arrivals = [(-24, -23), (0, 1), (1, 2), (0, 30), (24, 31)]
    actuals = table(
        "actuals", [(hour(h), "B", 1.0, 1, hour(received)) for h, received in arrivals]
    )
    upserts.refresh_totals(actuals, register, table_path, through=hour(10))
    mtimes_before = get_file_mtimes(
        tmp_path / "rows" / f"market_day={date(2024, 3, 8)}"
    )
    with stopped_at(owner, step, table_path):
        upserts.refresh_totals(actuals, register, table_path)
    assert upserts.totals_table(spark, table_path).read().count() >= 3

    upserts.refresh_totals(actuals, register, table_path)
    assert row_multiset(
        upserts.refresh_totals(actuals, register, table_path).drop("substation")
    ) == row_multiset(
        [
            (hour(-24), 1, 1, "untouched"),
            (hour(0), 2, 1, "updated"),
            (hour(1), 1, 1, "untouched"),
            (hour(24), 1, None, "inserted"),
        ]
    )
    assert mtimes_before and mtimes_before == get_file_mtimes(
        tmp_path / "rows" / f"market_day={date(2024, 3, 8)}"
    )
