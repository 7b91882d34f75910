"""Tests for the correlation searches, checked against hand-computed cases and brute-force pairwise computation."""

import numpy as np
import pytest

from tests.support import NAN, hour, make_unit
from wattloom.operators import correlation, similarity
from wattloom.operators.rolling import rolling_correlation
from wattloom.schemas import TOTAL

MEASURES_SCHEMA = f"{TOTAL} double, flat double, weak double, neg double, neg2 double"
ROWS = [
    (1, 5, 1, -2, -2),
    (2, 5, 3, -4, -4),
    (3, 5, 2, -6, -6),
    (0, 5, 0, 100, 100),
    (4, NAN, 4, 100, 100),
]
HOURLY_SCHEMA = f"ts_hour_floor timestamp_ntz, substation string, {TOTAL} double"


def test_selects_first_column_with_highest_absolute_correlation(table):
    (best,) = correlation.find_most_correlated(
        table(MEASURES_SCHEMA, ROWS), by=()
    ).collect()
    assert tuple(best) == ("neg", pytest.approx(-1), 3)


def test_drops_zero_totals_regardless_of_target(table):
    (best,) = correlation.find_most_correlated(
        table(MEASURES_SCHEMA, ROWS), "weak", by=()
    ).collect()
    assert tuple(best) == (TOTAL, pytest.approx(0.5), 3)


def test_constant_target_returns_no_rows(table):
    assert correlation.find_most_correlated(
        table(MEASURES_SCHEMA, ROWS), "flat", by=()
    ).isEmpty()


def test_forecast_present_only_at_zero_output_is_still_a_candidate(table):
    rows = [
        (name, mw, 2 * mw, None) for name in ("gas", "wind") for mw in (1, 2, 3)
    ] + [("wind", 0, 1, 7)]
    merged_df = table(
        f"substation string, {TOTAL} double, lmp double, renew_forecast_substation_total double",
        rows,
    )
    assert [
        row[:2] for row in correlation.find_most_correlated(merged_df).collect()
    ] == [("gas", "lmp")]


def test_index_is_a_measure_only_when_hour_column_is_present(table):
    assert correlation.get_measure_columns(table("index bigint, x double", [])) == ["x"]
    assert correlation.get_measure_columns(
        table("ts_hour_floor timestamp_ntz, index bigint", [])
    ) == ["index"]


def test_rolling_correlation_is_numerically_stable_when_variance_drops(table):
    rng = np.random.default_rng(0)
    offsets = np.sort(rng.choice(np.arange(0, 800, 0.5), 700, replace=False))
    x = np.where(offsets < 200, 1e7, np.where(offsets < 550, 1e-3, 0)) * rng.normal(
        size=700
    )
    y = np.where(rng.random(700) < 0.1, np.nan, rng.normal(size=700))
    rows = [
        (hour(offset), "S", total, None if np.isnan(lmp) else lmp)
        for offset, total, lmp in zip(offsets, x, y)
    ]
    actual = sorted(
        rolling_correlation(
            table(f"{HOURLY_SCHEMA}, lmp double", rows), TOTAL, "lmp"
        ).collect()
    )
    for offset, row in zip(offsets, actual, strict=True):
        in_window = (offsets <= offset) & (offsets > offset - 168) & ~np.isnan(y)
        is_defined = in_window.sum() >= 24 and np.ptp(x[in_window]) > 0
        assert row.n_pairs == in_window.sum()
        assert row.r == (
            pytest.approx(np.corrcoef(x[in_window], y[in_window])[0, 1], abs=1e-10)
            if is_defined
            else None
        )


@pytest.mark.parametrize(
    ("block_size", "chunk_hours"), [(3, 2048), (512, 2048), (512, 7), (3, 50)]
)
def test_peers_are_independent_of_block_and_chunk_size(table, block_size, chunk_hours):
    rng = np.random.default_rng(1)
    series = rng.normal(size=(20, 3)) @ rng.normal(size=(3, 120)) + rng.normal(
        size=(20, 120)
    )
    series[rng.random(series.shape) < 0.15] = 0
    series[1] = series[2] = series[3]
    series[4] = 7.0
    series[5] = np.where(np.arange(120) < 70, 0.1, 1e6)
    series[6, 70:] = 0
    series[7, 40:] = 0
    names = [f"S{i:02}" for i in range(20)]
    totals_df = table(
        HOURLY_SCHEMA,
        [
            (hour(offset), name, mw)
            for name, row in zip(names, series)
            for offset, mw in enumerate(row)
        ],
    )
    zones = [(name, "Z1") for name in names] + [(name, "Z2") for name in names[:9]]
    units_df = table(
        "unit_metadata", [make_unit(1, "N", name, "B", zone) for name, zone in zones]
    )

    expected = []
    for name, values in zip(names, series):
        scores = []
        for peer, peer_values in zip(names, series):
            both_nonzero = (values != 0) & (peer_values != 0)
            if (
                peer != name
                and both_nonzero.sum() >= 48
                and np.ptp(values[both_nonzero]) > 0
                and np.ptp(peer_values[both_nonzero]) > 0
            ):
                scores.append(
                    (
                        peer,
                        np.corrcoef(values[both_nonzero], peer_values[both_nonzero])[
                            0, 1
                        ],
                        both_nonzero.sum(),
                    )
                )
        scores.sort(key=lambda score: (-round(score[1], 9), score[0]))
        expected += [
            (name, rank, peer, pytest.approx(r, abs=1e-10), n)
            for rank, (peer, r, n) in enumerate(scores[:3], 1)
        ]
    peers_df = similarity.find_correlated_peers(
        totals_df, units_df, block_size=block_size, chunk_hours=chunk_hours
    )
    assert sorted(map(tuple, peers_df.collect())) == expected


def test_zone_without_nodes_or_output_returns_no_rows(table):
    units_df = table(
        "unit_metadata",
        [make_unit(1, None, "A", "B", "Z1"), make_unit(2, "N", "C", "B", "Z2")],
    )
    totals_df = table(
        HOURLY_SCHEMA, [(hour(offset), "A", offset) for offset in range(60)]
    )
    prices_df = table(
        "node_lmps", [(hour(offset), "N", offset) for offset in range(60)]
    )
    assert (
        similarity.find_correlated_nodes(totals_df, prices_df, units_df).collect() == []
    )
