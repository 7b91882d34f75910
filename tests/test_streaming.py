"""Tests for streaming jobs across micro-batches: late data, out-of-order data and failure recovery."""

import pytest

from tests.odd_market import make_wide_csv
from tests.support import (
    NAN,
    row_multiset,
    get_file_mtimes,
    hour,
    stopped_at,
    make_unit,
)
from wattloom.sources import storage
from wattloom.sources.logged import COMPACTION_SETTING
from wattloom.streaming import meters, prices, settlement, totals
from wattloom.streaming.runner import append_parquet, await_all


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture(params=[1, 32], ids=["compacted at once", "never compacted"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set(COMPACTION_SETTING, request.param)
    return session


@pytest.fixture
def register(table):
    return table(
        "unit_metadata", [make_unit(1, "N", "S", "B"), make_unit(2, "N", "S", "B")]
    )


def make_reading(event_hour, received_hour, actual=1.0, meter=1) -> tuple:
    return (
        None if event_hour is None else hour(event_hour),
        "B",
        actual,
        meter,
        hour(received_hour),
    )


def test_settlement_files_are_reshaped_once_and_invalid_input_is_quarantined(
    spark, tmp_path, inbox, folder
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "odd.csv").write_text("dispatch_date,0\n2024-03-09,1")
    (tmp_path / "inbox" / "wider.csv").write_text(
        make_wide_csv(("2024-03-11", "B", "1")).replace("\n", ",note\n") + ",x"
    )
    for name, date in [("a", "3/10/2024"), ("b", "2024-03-09")]:
        (tmp_path / "inbox" / f"{name}.csv").write_text(
            make_wide_csv((date, "B", "1"), ("", "B", "1"))
        )
        await_all(settlement.start_reshaping(spark, inbox, folder))
    assert row_multiset(
        settlement.read_hourly_readings(spark, folder).select("ts_hour_floor")
    ) == row_multiset(zip(map(hour, range(72))))
    reasons_df = spark.read.parquet(f"{folder}/quarantine").selectExpr(
        "left(reason, 16)"
    )
    assert row_multiset(reasons_df) == {
        ("no dispatch_date",): 2,
        ("absent or repeat",): 1,
    }


def test_totals_are_finalized_by_arrival_time_and_recover_from_failure(
    session, table, register, inbox, folder
):
    def run_and_count_state_rows():
        await_all(queries := totals.start_totals(session, inbox, register, folder))
        return queries[0].lastProgress["stateOperators"][0]["numRowsTotal"]

    append_parquet(
        table(
            "actuals",
            [make_reading(0, 1), make_reading(47, 47), make_reading(1000, 47)],
        ),
        inbox,
    )
    run_and_count_state_rows()
    append_parquet(
        table(
            "actuals",
            [
                make_reading(0, 48),
                make_reading(0, 48.01),
                make_reading(None, 49),
                make_reading(60, 61),
            ],
        ),
        inbox,
    )
    with stopped_at(
        storage,
        "touch" if session.conf.get(COMPACTION_SETTING) == "1" else "write_table",
        folder,
    ):
        run_and_count_state_rows()
    run_and_count_state_rows()
    append_parquet(table("actuals", [make_reading(60, 62, NAN)]), inbox)
    assert run_and_count_state_rows() == 3
    assert row_multiset(
        totals.get_totals_table(session, folder).read().drop("substation")
    ) == row_multiset(
        [
            (hour(0), 2, hour(48)),
            (hour(47), 1, hour(47)),
            (hour(60), 1, hour(62)),
            (hour(1000), 1, hour(47)),
        ]
    )
    assert row_multiset(
        session.read.parquet(f"{folder}/set_aside").select("reason")
    ) == row_multiset([("too late",), ("no time",)])


def test_duplicates_are_dropped_regardless_of_lateness_and_across_restarts(
    spark, table, inbox, folder
):
    append_parquet(
        table(
            "actuals", [make_reading(0, 2), make_reading(0, 1), make_reading(0, 2, NAN)]
        ),
        inbox,
    )
    await_all(meters.start_cleaning(spark, inbox, folder))
    append_parquet(
        table("actuals", [make_reading(0, 9000), make_reading(0, 9000, 2.0)]), inbox
    )
    with stopped_at(storage, "touch", folder):
        await_all(meters.start_cleaning(spark, inbox, folder))
    await_all(meters.start_cleaning(spark, inbox, folder))
    clean_df = (
        meters.get_clean_table(spark, folder).read().select("actual", "received_at")
    )
    assert row_multiset(clean_df) == row_multiset([(1, hour(1)), (2, hour(9000))])
    assert row_multiset(
        spark.read.parquet(f"{folder}/quarantine").select("reason")
    ) == {("no value",): 1}


def test_gap_alert_opens_during_gap_and_closes_when_readings_resume(
    spark, table, inbox, folder
):
    def ingest_and_read_alerts(*arrivals):
        append_parquet(
            table(
                "actuals",
                [make_reading(None, h, meter=meter_id) for meter_id, h in arrivals],
            ),
            inbox,
        )
        await_all(meters.start_gap_monitor(spark, inbox, folder))
        return row_multiset(meters.read_gap_alerts(spark, folder))

    assert ingest_and_read_alerts((1, 22), (2, 22), (2, 28)) == row_multiset([])
    assert ingest_and_read_alerts((2, 28.5)) == row_multiset([(1, hour(22), None)])
    assert ingest_and_read_alerts((1, 29)) == row_multiset([(1, hour(22), hour(29))])
    assert ingest_and_read_alerts((2, 35)) == row_multiset(
        [(1, hour(22), hour(29)), (2, hour(28.5), hour(35))]
    )


def test_out_of_order_forecast_does_not_overwrite_newer_version(
    session, table, register, inbox, folder
):
    for forecasts in (
        [(1, 10.0, -5), (2, 1.0, -5)],
        [(1, 99.0, -9), (2, 2.0, -4), (2, NAN, -1)],
    ):
        append_parquet(
            table(
                "renew_forecast",
                [
                    (hour(0), unit_id, mw, hour(issued_hour))
                    for unit_id, mw, issued_hour in forecasts
                ],
            ),
            inbox,
        )
        await_all(totals.start_forecast_totals(session, inbox, register, folder))
    assert row_multiset(
        totals.get_forecast_totals_table(session, folder).read()
    ) == row_multiset([(hour(0), "S", 12, 2, hour(-4))])


def test_totals_and_voltages_join_in_either_arrival_order(
    session, table, register, inbox, folder
):
    def ingest_and_read_joined(actuals_hour, voltages):
        append_parquet(
            table("actuals", [make_reading(actuals_hour, 500)]), f"{inbox}/a"
        )
        append_parquet(
            table("voltages", [(hour(h), "S", kv) for h, kv in voltages]), f"{inbox}/v"
        )
        await_all(
            totals.start_matching(session, f"{inbox}/a", f"{inbox}/v", register, folder)
        )
        return row_multiset(
            totals.read_totals_with_voltages(session, folder).drop("substation")
        )

    assert ingest_and_read_joined(0, [(400, 10.0)]) == row_multiset(
        [(hour(0), 1, None, 0)]
    )
    assert ingest_and_read_joined(400, [(0, 7.0), (400, 20.0)]) == row_multiset(
        [(hour(0), 1, 7, 1), (hour(400), 1, 15, 2)]
    )


def test_late_price_merges_episodes_across_days(session, table, inbox, folder):
    def ingest_and_read_episodes(*rows):
        append_parquet(
            table("node_lmps", [(hour(h), "N", lmp) for h, lmp in rows]), inbox
        )
        await_all(prices.start_episode_monitor(session, inbox, folder))
        return row_multiset(
            prices.read_negative_price_episodes(session, folder).drop("resource_node")
        )

    separate_episodes = row_multiset(
        [(hour(22), hour(23), 2, -5), (hour(25), hour(26), 2, -2)]
    )
    assert (
        ingest_and_read_episodes((22, -5.0), (23, -1.0), (25, -1.0), (26, -2.0))
        == separate_episodes
    )
    assert ingest_and_read_episodes((24, 3.0)) == separate_episodes
    assert ingest_and_read_episodes((24, -1.0), (25, -9.0)) == row_multiset(
        [(hour(22), hour(26), 5, -9)]
    )


def test_micro_batch_writes_only_changed_rows(spark, table, tmp_path):
    metadata_df = table(
        "unit_metadata", [make_unit(i, "N", f"S{i}", f"B{i}") for i in range(20)]
    )
    history = [(hour(24 * day), f"B{i}", -1.0) for day in range(30) for i in range(20)]
    for rows in (history, [(hour(24 * 29 + 1), "B7", -2.0), (hour(1), "B7", -2.0)]):
        mtimes_before = get_file_mtimes(tmp_path / "jobs")
        append_parquet(table("node_lmps", rows), f"{tmp_path}/prices")
        append_parquet(
            table("actuals", [(*row, 1, hour(24 * 30)) for row in rows]),
            f"{tmp_path}/actuals",
        )
        await_all(
            prices.start_episode_monitor(
                spark, f"{tmp_path}/prices", f"{tmp_path}/jobs/episodes"
            )
        )
        await_all(
            totals.start_totals(
                spark, f"{tmp_path}/actuals", metadata_df, f"{tmp_path}/jobs/totals"
            )
        )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "jobs").items()
    assert spark.read.parquet(f"{tmp_path}/jobs/totals/changes/1").count() == 1
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/jobs/episodes/changes/1").select("n_hours")
    ) == {(2,): 2, (None,): 2}
