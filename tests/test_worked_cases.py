"""Boundary tests for the catalog queries, using small datasets and hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import NAN, make_arrow_table, row_multiset, hour, make_unit
from wattloom.plans.catalog import QUERIES
from wattloom.schemas import RENEW_TOTAL, TABLE_SCHEMAS, TOTAL

SATURDAY = date(2024, 3, 9)
SUNDAY = date(2024, 3, 10)
SINGLE_SUBSTATION_TABLES = {
    "unit_metadata": [make_unit(1, "N", "S", "B")],
    "studies": [(1, "s", hour(0), hour(48), hour(999), None)],
}
# Alder matches two studies with different casing and spans two zones. Birch matches no study.
SCOPED_TABLES = {
    "unit_metadata": [
        *[make_unit(1, "N1", "Alder", "B1")] * 2,
        make_unit(None, "N2", "ALDER", None, zone="Z2"),
        make_unit(3, "N3", "Birch", "B3", zone="Z3"),
    ],
    "studies": [
        (study_id, name, *[None] * 4)
        for study_id, name in enumerate(["alder", "aLDER", "birch ", "Elm", None])
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given tables and rounds floats in the result.

    The default tables contain a single substation with one study.
    """

    def run_query(query_name: str, condition: str = "true", **tables: list[tuple]):
        for table_name in TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(
                    table_name, (SINGLE_SUBSTATION_TABLES | tables).get(table_name, [])
                ),
                tmp_path / f"{table_name}.parquet",
            )
        rows = QUERIES[query_name].run(spark, str(tmp_path)).where(condition).collect()
        return row_multiset(
            [round(value, 9) if isinstance(value, float) else value for value in row]
            for row in rows
        )

    return run_query


def make_feed_rows(key, values) -> list[tuple]:
    """Build (timestamp, key, value) rows from a dict keyed by hour offset or a list starting at hour 0."""
    pairs = values.items() if isinstance(values, dict) else enumerate(values)
    return [(None if h is None else hour(h), key, value) for h, value in pairs]


def make_readings(values, bid="B", meter=1, received=99) -> list[tuple]:
    return [(*row, meter, hour(received)) for row in make_feed_rows(bid, values)]


def make_forecasts(values, unit_id=1, issued=-10) -> list[tuple]:
    return [(*row, hour(issued)) for row in make_feed_rows(unit_id, values)]


def test_scope_actuals(ask):
    actuals = [
        row
        for bid in ("B1", "B1", None, "b1", "B3")
        for row in make_readings([NAN], bid)
    ]
    expected = [(hour(0), bid, None, 1, hour(99)) for bid in ("B1", "B1", None)]
    assert ask("scope_actuals", actuals=actuals, **SCOPED_TABLES) == row_multiset(
        expected
    )


def test_scope_renew_forecast(ask):
    in_scope = (
        make_forecasts([1])
        + make_forecasts([2], issued=5)
        + make_forecasts({None: 3}, None)
    )
    assert ask(
        "scope_renew_forecast",
        renew_forecast=in_scope + make_forecasts([4], 3),
        **SCOPED_TABLES,
    ) == row_multiset(in_scope)


def test_scope_voltages(ask):
    voltages = (
        make_feed_rows("alder", {0.5: 1, None: NAN})
        + make_feed_rows("Elm", [2])
        + make_feed_rows("Birch", [3])
        + make_feed_rows("Alder ", [4])
    )
    assert ask("scope_voltages", voltages=voltages, **SCOPED_TABLES) == row_multiset(
        [(hour(0.5), "ALDER", 1), (None, "ALDER", None)]
    )


@pytest.mark.parametrize("table", ["zonal_demand", "zonal_lmps"])
def test_scope_zonal_feed(ask, table):
    rows = (
        make_feed_rows("Z1", [1]) * 2
        + make_feed_rows("Z2", [NAN])
        + make_feed_rows("Z3", [3])
        + make_feed_rows("z1", [4])
        + make_feed_rows(None, [5])
    )
    expected = {("ALDER", "Z1", hour(0), 1): 2, ("ALDER", "Z2", hour(0), None): 1}
    assert ask(f"scope_{table}", **{table: rows}, **SCOPED_TABLES) == expected


def test_scope_lmps(ask):
    prices = (
        make_feed_rows("N1", [10, NAN]) * 2
        + make_feed_rows("N2", {0: 40, None: 7})
        + make_feed_rows("N3", [99])
    )
    expected = [("ALDER", hour(0), 20, 3), ("ALDER", hour(1), None, 0)]
    assert ask("scope_lmps", node_lmps=prices, **SCOPED_TABLES) == row_multiset(
        expected
    )


def test_join_site_lmps(ask):
    result = ask(
        "join_site_lmps",
        actuals=make_readings([5, 6], "B1"),
        node_lmps=make_feed_rows("N1", {1: NAN, 2: 30}),
        **SCOPED_TABLES,
    )
    expected = [
        (hour(0), 5, None, "actuals"),
        (hour(1), 6, None, "both"),
        (hour(2), None, 30, "prices"),
    ]
    assert result == row_multiset(("ALDER", *row) for row in expected)


def test_join_spine_voltages(ask):
    studies = [
        (1, "s", hour(25.5), None, hour(27), None),
        (2, "s", hour(1), None, hour(0), None),
    ]
    result = ask(
        "join_spine_voltages",
        studies=studies,
        voltages=make_feed_rows("S", {25.5: 1, 26: 2})
        + make_feed_rows("s", {25.5: NAN}),
    )
    assert result == row_multiset(
        [
            (1, hour(25.5), "S", 1),
            (1, hour(25.5), "S", None),
            (1, hour(26.5), None, None),
        ]
    )


def test_substation_hour_grid(ask):
    voltages = make_feed_rows("S", {0: 1, 1: NAN}) * 2 + make_feed_rows("s", [1])
    result = ask(
        "substation_hour_grid",
        actuals=make_readings({0.5: 1, 215: 2, 216: 3}),
        voltages=voltages,
    )
    assert result == row_multiset(
        ("S", hour(h), {215: 2}.get(h), {0: 2}.get(h, 0)) for h in range(-624, 216)
    )


def test_day_ahead_excludes_forecast_issued_at_midnight_of_target_day(ask):
    revisions = [(1, -2), (2, -1), (3, -1), (NAN, -0.5), (9, 0)]
    rows = [
        row
        for value, issued in revisions
        for row in make_forecasts({23: value}, issued=issued)
    ]
    result = ask(
        "day_ahead_renew_total",
        renew_forecast=rows + make_forecasts({5: 9, 24: 8}, issued=0),
    )
    assert result == row_multiset(
        [(hour(23), "S", 3, 1, hour(-1)), (hour(24), "S", 8, 1, hour(0))]
    )


def test_substation_profile(ask):
    units = [(10, 5, "Wind"), (10, 7, "wind"), (9, NAN, "gas"), (None, 100, "coal")]
    register = [
        make_unit(unit_id, "N", "s", "B", "Z1", *rest) for unit_id, *rest in units
    ] + [make_unit(None, "N", "T", "B", fuel=None)]
    expected = [("S", 2, "9,10", 7, "coal,gas,wind"), ("T", 0, "", None, "")]
    assert ask("substation_profile", unit_metadata=register) == row_multiset(expected)


def test_target_correlations(ask):
    tables = {
        "actuals": make_readings([-1, 1, 3, 0, 7]),
        "voltages": make_feed_rows("S", [1, 3, 2, 50, NAN]),
        "lmps": [(hour(h), lmp) for h, lmp in enumerate([30, 20, 10, 50, 50])],
        "renew_forecast": make_forecasts([5, 5, 5, 50, 50]),
    }
    pairs = [
        (TOTAL, "voltage", 0.5, 0.5),
        (TOTAL, "lmp", -1, 1),
        (TOTAL, RENEW_TOTAL, None, None),
    ]
    pairs += [
        ("lmp", "voltage", -0.5, 0.5),
        ("lmp", TOTAL, -1, 1),
        ("lmp", RENEW_TOTAL, None, None),
    ]
    groups = [(False, "S"), (True, "")]
    assert ask("target_correlations", **tables) == row_multiset(
        (*group, *pair, 3) for group in groups for pair in pairs
    )


def test_feature_correlation_matrix(ask):
    tables = {
        "actuals": make_readings([0, 1, 2, 9]),
        "voltages": make_feed_rows("s", [1, 3, 2]),
        "node_lmps": make_feed_rows("N", {2: 5, 3: 5}),
    }
    expected = [
        ("S", TOTAL, "voltage", 3, 0.5),
        ("S", TOTAL, "lmp", 2, None),
        ("S", "voltage", "lmp", 1, None),
    ]
    result = ask("feature_correlation_matrix", **tables)
    assert result.total() == 15 and row_multiset(
        row for row in result if row[3:] != (0, None)
    ) == row_multiset(expected)


def test_lagged_correlations_use_exact_time_offsets(ask):
    tables = {
        "actuals": make_readings({0: 0, 1: 1, 2: 2, 4: 9}),
        "node_lmps": make_feed_rows("N", [10, 30, 20, 99]),
    }
    result = ask("lagged_correlations", "n_pairs > 0", **tables)
    assert result == row_multiset(
        ("S", "lmp", *row) for row in [(0, 3, 0.5), (1, 2, 1), (2, 2, 1), (3, 1, None)]
    )


def test_best_feature_regression_requires_48_training_rows(ask):
    tables = {
        "actuals": make_readings([2 * h + 1 for h in range(48)] + [100, 0]),
        "voltages": make_feed_rows("S", range(47)),
        "node_lmps": make_feed_rows("N", range(49)),
        "zonal_lmps": make_feed_rows("Z1", range(0, -50, -1)),
    }
    assert ask("best_feature_regression", **tables) == row_multiset(
        [(1, "lmp", 2, 1, 48, 1, 3)]
    )


def test_persistence_baseline(ask):
    actuals = make_readings({24: 17, 25: 9, 26: 5, 48: 10, 49: 10, 50: 10, 51: 10})
    result = ask(
        "persistence_baseline",
        actuals=actuals,
        exclude_periods=[("S", hour(26), hour(26))],
    )
    assert result == row_multiset(
        [(1, 24, 4, 2, 3, 4, 5), (1, 168, 4, 0, None, None, None)]
    )


def test_feed_quality_report(ask):
    voltages = (
        make_feed_rows("S", {0: 1, 0.5: NAN, None: 1}) * 2
        + make_feed_rows("s", [1])
        + make_feed_rows(None, [None]) * 2
    )
    expected = [
        ("voltages", SATURDAY, 7, 2, 2, 4, 2, 2),
        ("voltages", None, 2, 1, 0, 0, 0, 0),
    ]
    assert ask("feed_quality_report", voltages=voltages) == row_multiset(expected)


def test_unmapped_feed_keys(ask):
    tables = {
        "unit_metadata": [make_unit(1, None, "S", None), make_unit(2, "N", None, "B")],
        "actuals": make_readings({1: 2, 3: NAN, None: 5}) + make_readings([9], None),
        "renew_forecast": make_forecasts([NAN], 2),
        "node_lmps": make_feed_rows(None, {None: 1}),
    }
    expected = [
        ("actuals", "B", 3, hour(1), hour(3), 7),
        ("renew_forecast", "2", 1, hour(0), hour(0), 0),
    ]
    assert ask("unmapped_feed_keys", **tables) == row_multiset(
        [*expected, ("node_lmps", None, 1, None, None, None)]
    )


def test_metadata_fanout_audit(ask):
    register = [
        *[make_unit(1, "N", "S", "B")] * 2,
        make_unit(2, None, "S", "B"),
        make_unit(3, "N", "T", "B"),
        make_unit(3, "N", None, "B"),
    ]
    result = ask(
        "metadata_fanout_audit",
        unit_metadata=register,
        actuals=make_readings({0: 4, 1: 1, None: 99}),
    )
    assert result == row_multiset(
        [("bid", "B", 3, 2, 5, 10), ("unit", "1", 2, 1, 0, 0)]
    )


def test_meter_gaps(ask):
    result = ask(
        "meter_gaps",
        actuals=make_readings(
            {**dict.fromkeys(range(24), 0), 24: NAN, 27.5: 1, 29: 1, 40: None}
        ),
    )
    assert result == row_multiset(
        [(1, hour(24), hour(26), 3), (1, hour(28), hour(28), 1)]
    )


def test_settlement_mismatch_requires_difference_over_one_mwh_and_five_percent(ask):
    telemetry = {"A": 105, "B": 106, "C": 3, "D": 3.5, "E": NAN}
    settled = {"A": 100, "B": 100, "C": 2, "D": 2, "F": 1}
    actuals = [
        row
        for meter, (bid, mwh) in enumerate(telemetry.items())
        for row in make_readings([mwh], bid, meter)
    ]
    wide_rows = [("3/9/2024", bid, mwh, *[None] * 23) for bid, mwh in settled.items()]
    expected = [
        ("A", 105, 100, 5, "match"),
        ("B", 106, 100, 6, "mismatch"),
        ("C", 3, 2, 1, "match"),
    ]
    expected += [("D", 3.5, 2, 1.5, "mismatch"), ("E", 0, None, None, "telemetry_only")]
    expected += [("F", None, 1, None, "settled_only")]
    result = ask(
        "settlement_reconciliation",
        actuals=actuals + make_readings([7], "A", 0, received=1),
        actuals_wide=wide_rows,
    )
    assert result == row_multiset((bid, SATURDAY, *rest) for bid, *rest in expected)


def test_stuck_voltage_runs_require_at_least_six_hours(ask):
    voltages = make_feed_rows(
        "S", [1] * 5 + [2] * 6 + [NAN] + [2] * 5
    ) + make_feed_rows("s", {7.5: 1})
    assert ask("stuck_voltage_runs", voltages=voltages) == row_multiset(
        [("S", hour(5), hour(10), 6, 2)]
    )


def test_voltage_gap_fill_interpolates_gaps_up_to_six_hours(ask):
    measured = {0: 0, 7: 14, 15: 1, 9000: 1}
    expected = [(h, kv, "measured") for h, kv in measured.items()]
    expected += [(h, 2 * h, "interpolated") for h in range(1, 7)]
    expected += [(h, None, "gap") for h in range(8, 9000) if h != 15]
    result = ask(
        "voltage_gap_fill",
        voltages=make_feed_rows("s", measured | {7: 13, 7.5: 15, 8: NAN}),
    )
    assert result == row_multiset(("S", hour(h), *rest) for h, *rest in expected)


def test_excluded_period_impact(ask):
    periods = [
        ("s", hour(start), hour(end))
        for start, end in [(0, 1), (1, 2), (1, 2), (3, 3), (5, 4), (9, 9)]
    ]
    expected = [
        ("S", hour(0), hour(2), 3, 3, 7),
        ("S", hour(3), hour(3), 1, 1, 8),
        ("S", hour(9), hour(9), 1, 0, 0),
    ]
    assert ask(
        "excluded_period_impact",
        actuals=make_readings([1, 2, 4, 8, 16]),
        exclude_periods=periods,
    ) == row_multiset(expected)


def test_idle_spells_require_at_least_24_hours(ask):
    tables = {
        "actuals": make_readings([0] * 23 + [1.5] + [-1] * 24),
        "studies": [(1, "s", None, None, None, 1.0)],
        "exclude_periods": [("S", hour(20), hour(25)), ("S", hour(25), hour(26))],
    }
    assert ask("idle_spells", **tables) == row_multiset(
        [(1, hour(24), hour(47), "S", 24, 3)]
    )


def test_study_row_attrition(ask):
    settings = [("s", 0, 3, 3), ("s", 0, 0, 3), ("s", 3, 1, 0), ("s ", 0, 1, 3)]
    tables = {
        "studies": [
            (study_id, name, *map(hour, offsets), 1.0)
            for study_id, (name, *offsets) in enumerate(settings)
        ],
        "actuals": make_readings([5, 1, 5, 5, 5]),
        "renew_forecast": make_forecasts([1, 1]),
        "exclude_periods": [("S", hour(3), hour(3))],
        **{
            name: make_feed_rows(key, [1] * 5)
            for name, key in [("voltages", "S"), ("node_lmps", "N")]
        },
        **dict.fromkeys(["zonal_demand", "zonal_lmps"], make_feed_rows("Z1", [1] * 5)),
    }
    expected = [
        (0, "none", 4, 3, 2, 1),
        (1, "bad_cutoff", 4, 3, 2, 1),
        (2, "bad_window", 0, 0, 0, 0),
    ]
    assert ask("study_row_attrition", **tables) == row_multiset(
        [*expected, (3, "unknown_substation", 0, 0, 0, 0)]
    )


def test_daily_summary_breaks_peak_ties_by_earliest_hour(ask):
    expected = [
        ("S", SATURDAY, 4, 100, -10, 50, hour(1), 0.25),
        ("S", SUNDAY, 1, 0, 0, 0, hour(24), 0),
    ]
    assert ask(
        "substation_daily_summary",
        actuals=make_readings({0: 10, 1: 50, 2: -10, 23: 50, 24: NAN}),
    ) == row_multiset(expected)


def test_outliers_require_14_samples_and_more_than_six_deviations(ask):
    daily_values = [17, 4, *[9, 11] * 6]
    values = {
        24 * day + h: mw
        for h, n_days in [(0, 14), (1, 13)]
        for day, mw in enumerate(daily_values[:n_days])
    }
    assert ask(
        "outlier_hours", actuals=make_readings(values | {1: 500})
    ) == row_multiset([("S", hour(0), 17, 10, 1, 7)])


def test_largest_ramps(ask):
    result = ask(
        "largest_ramps",
        actuals=make_readings({**dict(enumerate([0, 1, 2, 3, 4, 5, 9, 9, 7])), 10: 99}),
    )
    up_ramps = [
        ("up", 1, hour(6), 5, 9, 4),
        *(("up", h + 1, hour(h), h - 1, h, 1) for h in range(1, 5)),
    ]
    assert result == row_multiset(
        ("S", *row) for row in [*up_ramps, ("down", 1, hour(8), 9, 7, -2)]
    )


def test_fuel_mix_rollup(ask):
    register = [
        make_unit(1, "N", "S", "B"),
        make_unit(2, "N", "S", "B", "Z2", fuel="gas"),
        make_unit(3, "N", "T", "C", fuel=None),
    ]
    result = ask(
        "fuel_mix_rollup",
        unit_metadata=register,
        actuals=make_readings([10, 20]) + make_readings([10], "C"),
    )
    fuels = [("mixed", 30, 1, 0.75), ("unknown", 10, 1, 0.25)]
    all_fuels = ("all", 40, 2, 1)
    expected = [
        (*grain, *fuel)
        for grain in [("zone_fuel", "Z1"), ("fuel", "all")]
        for fuel in fuels
    ]
    assert result == row_multiset(
        (SATURDAY, *row)
        for row in [
            *expected,
            ("zone", "Z1", *all_fuels),
            ("market", "all", *all_fuels),
        ]
    )


def test_renew_forecast_error(ask):
    tables = {
        "unit_metadata": [
            make_unit(1, "N", "s", "B", fuel="WIND"),
            make_unit(2, "N", "T", "B", fuel="gas"),
        ],
        "actuals": make_readings({5: 0, 29: 20, 53: 8}),
        "renew_forecast": make_forecasts({5: 7, 29: 9}) + make_forecasts({5: 1}, 2),
    }
    assert ask("renew_forecast_error", **tables) == row_multiset([("S", 5, 2, 3, 4, 5)])


def test_curtailment_estimate(ask):
    tables = {
        "actuals": make_readings([4, -3, 20, 0, 0]),
        "renew_forecast": make_forecasts([10, 10, 10, 10, 0]),
        "node_lmps": make_feed_rows("N", [-1, -5, -1, -4e-7, -9]),
    }
    assert ask("curtailment_estimate", **tables) == row_multiset(
        [("S", SATURDAY, 3, 30, 16, -5)]
    )


def test_congestion_basis(ask):
    node_prices = make_feed_rows("N", {0: 10, 1: 15, 2: 9, 24: 1}) + make_feed_rows(
        "N", [12]
    )
    zone_prices = make_feed_rows("Z1", {0: 10, 1: 10, 2: NAN, 24: 3})
    expected = [
        ("N", "Z1", SATURDAY, 2, 3, 1, 5, 2),
        ("N", "Z1", SUNDAY, 1, -2, -2, -2, 0),
    ]
    assert ask(
        "congestion_basis", node_lmps=node_prices, zonal_lmps=zone_prices
    ) == row_multiset(expected)


def test_revenue_week_ends_on_sunday(ask):
    tables = {
        "actuals": make_readings({45: 7, 46: 1, 47: 3, 48: -2}),
        "node_lmps": make_feed_rows("N", {47: 30, 48: -5}),
        "zonal_lmps": make_feed_rows("Z1", {46: 10, 47: 99}),
    }
    expected = [
        ("S", date(2024, 3, 4), 2, 1, 4, 100, 20, 25),
        ("S", date(2024, 3, 11), 1, 0, -2, 10, -5, None),
    ]
    assert ask("substation_revenue", **tables) == row_multiset(expected)


def test_zonal_net_demand(ask):
    tables = {
        "unit_metadata": [
            *[make_unit(1, "N", "S", "B")] * 2,
            make_unit(2, "N", "S", "B", fuel="Solar"),
        ],
        "zonal_demand": make_feed_rows("Z1", [10, 50, NAN])
        + make_feed_rows("Z1", [20]),
        "renew_forecast": make_forecasts({0: 99, 2: 1})
        + make_forecasts([12], issued=1)
        + make_forecasts([8], 2),
    }
    assert ask("zonal_net_demand", **tables) == row_multiset(
        [("Z1", hour(0), 15, 8, 12, -5), ("Z1", hour(1), 50, 0, 0, 50)]
    )


def test_coincident_peak_breaks_ties_by_earliest_hour_and_day(ask):
    demand = make_feed_rows(
        "Z1", {24 * day + h: 900 for day in range(6) for h in (1, 2)}
    )
    actuals = make_readings({1: 2, 2: 99, 97: 4, 121: 99})
    assert ask(
        "coincident_peak_output", zonal_demand=demand, actuals=actuals
    ) == row_multiset([("S", "Z1", 5, 2, 3, 2)])
