"""Tests for rollups, substation filtering, time spines and the merged table, using hand-computed results."""

import pytest

from tests.support import NAN, row_multiset, hour, make_unit
from wattloom import MarketTables
from wattloom.operators import align, rollup
from wattloom.operators.features import build_hourly_features
from wattloom.operators.scope import Scope
from wattloom.schemas import MissingColumnsError

READINGS_SCHEMA = "ts_hour_floor timestamp_ntz, bid_mapping string, actual double"
TOTALS_SCHEMA = (
    "ts_hour_floor timestamp_ntz, substation string, actuals_substation_total double"
)


@pytest.fixture
def register(table):
    return table(
        "unit_metadata",
        [
            make_unit(1, "N1", "S1", "B1"),
            make_unit(1, "N1", "S1", "B1"),
            make_unit(2, "N1", "S1", "B1"),
            make_unit(3, "N2", "S1", "B2"),
            make_unit(4, "N3", "S1", "B2"),
            make_unit(5, "N4", "S2", "B3"),
            make_unit(6, "N5", "S3", None),
        ],
    )


def test_actual_totals_count_bid_once_per_node_and_match_null_keys(table, register):
    first_hour_readings = [
        ("B1", 10.0),
        ("B2", 5.0),
        ("B3", None),
        ("B9", 7.0),
        (None, 2.0),
    ]
    rows = [(hour(0), *reading) for reading in first_hour_readings] + [
        (hour(1), "B1", -4.0),
        (hour(1), "B2", NAN),
        (None, "B1", 1.0),
    ]
    assert row_multiset(
        rollup.actual_totals(table(READINGS_SCHEMA, rows), register)
    ) == row_multiset(
        [
            (hour(0), "S1", 20),
            (hour(0), "S2", 0),
            (hour(0), "S3", 2),
            (hour(1), "S1", -4),
        ]
    )


def test_renew_totals_count_unit_once_per_metadata_row(table, register):
    rows = [
        (hour(0), unit_id, mw, hour(-9))
        for unit_id, mw in [(1, 3.0), (2, 4.0), (5, None), (9, 8.0)]
    ]
    totals_df = rollup.renew_totals(table("renew_forecast", rows), register)
    assert row_multiset(totals_df) == row_multiset(
        [(hour(0), "S1", 10), (hour(0), "S2", 0)]
    )


def test_corrected_totals_allocate_only_latest_reading(table):
    metadata_df = table(
        "unit_metadata",
        [
            make_unit(1, "N1", "a", "B"),
            make_unit(2, "N2", "A", "B"),
            make_unit(3, "N3", "C", "B"),
        ],
    )
    versions = [
        (9.0, 1, hour(1)),
        (6.0, 1, hour(2)),
        (4.0, 2, hour(1)),
        (NAN, 2, hour(3)),
    ]
    totals_df = rollup.corrected_totals(
        table("actuals", [(hour(0), "B", *row) for row in versions]), metadata_df
    )
    assert row_multiset(totals_df) == row_multiset(
        [(hour(0), "A", 3, 2), (hour(0), "C", 3, 2)]
    )


def test_rejects_input_with_missing_columns(table, register, tmp_path, spark):
    with pytest.raises(MissingColumnsError, match="actuals: bid_mapping"):
        rollup.actual_totals(table(READINGS_SCHEMA, []).drop("bid_mapping"), register)
    register.drop("zone_id").write.parquet(str(tmp_path / "unit_metadata.parquet"))
    with pytest.raises(MissingColumnsError, match="unit_metadata: zone_id"):
        build_hourly_features(MarketTables(spark, str(tmp_path)))


@pytest.mark.parametrize(
    ("names", "chosen"),
    [
        (None, {"STRASSE", "OTHER"}),
        ([], set()),
        (["strasse", "Straße", " other", None], {"STRASSE"}),
    ],
)
def test_shared_bid_yields_only_selected_substations(spark, table, names, chosen):
    metadata_df = table(
        "unit_metadata",
        [make_unit(1, "N1", "Straße", "B"), make_unit(2, "N2", "Other", "B")],
    )
    tables = MarketTables(
        spark,
        unit_metadata=metadata_df,
        actuals=table(READINGS_SCHEMA, [(hour(0), "B", 1.0)]),
    )
    assert row_multiset(build_hourly_features(tables, [], names)) == row_multiset(
        (hour(0), name, 1) for name in chosen
    )


def test_scope_rejects_bare_string(register):
    with pytest.raises(TypeError):
        Scope(register, "S1")


def test_time_spine_filters_only_voltages_and_prices_use_full_outer_join(table):
    totals_df = table(
        TOTALS_SCHEMA,
        [(hour(0), "S1", 20.0), (hour(1), "S1", -4.0), (hour(3), "S1", 6.0)],
    )
    voltages_df = table("voltages", [(hour(0), "S1", 138.0), (hour(3), "S1", 139.0)])
    prices_df = table("lmps", [(hour(0), 30.0), (hour(4), 50.0), (None, NAN)])
    assert row_multiset(
        align.attach_prices(
            align.attach_voltages(totals_df, voltages_df, hour(0), hour(2)), prices_df
        )
    ) == row_multiset(
        [
            (hour(0), "S1", 20, 138, 30),
            (hour(1), "S1", -4, None, None),
            (hour(3), "S1", 6, None, None),
            (hour(4), None, None, None, 50),
            (None, None, None, None, None),
        ]
    )


def test_price_join_key_includes_substation_when_present(table):
    prices_df = table(
        "ts_hour_floor timestamp_ntz, substation string, lmp double",
        [(hour(0), "S2", 30.0)],
    )
    merged_df = align.attach_prices(
        table(TOTALS_SCHEMA, [(hour(0), "S1", 20.0)]), prices_df
    )
    assert row_multiset(merged_df) == row_multiset(
        [(hour(0), "S1", 20, None), (hour(0), "S2", None, 30)]
    )


def test_extra_columns_pass_through_and_name_collisions_get_suffixes(
    spark, table, register
):
    tables = MarketTables(
        spark,
        unit_metadata=register,
        actuals=table(READINGS_SCHEMA, [(hour(0), "B1", 1.0)]),
        renew_forecast=table("renew_forecast", []),
        voltages=table("voltages", [(hour(0), "S1", 138.0)]).selectExpr(
            "*", "2d AS loss"
        ),
        lmps=table("lmps", [(hour(0), 30.0)]).selectExpr(
            "*", "3d AS loss", "double('NaN') AS congestion"
        ),
    )
    (row,) = align.build_merged_table(tables, hour(0), hour(1)).collect()
    assert (row.voltage, row.loss_x, row.lmp, row.loss_y, row.congestion) == (
        138,
        2,
        30,
        3,
        None,
    )
