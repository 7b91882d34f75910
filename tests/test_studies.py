"""Tests for study boundary conditions and scaling with training set statistics."""

import pytest

from tests.support import NAN, row_multiset, hour
from wattloom.operators.periods import merge_periods
from wattloom.operators.studies import split_study_sets
from wattloom.sources.storage import write_table

TOTALS_SCHEMA = (
    "ts_hour_floor timestamp_ntz, substation string, actuals_substation_total double"
)


@pytest.fixture
def inputs(table):
    totals = table(
        TOTALS_SCHEMA,
        [(hour(h), "S", mw) for h, mw in enumerate([9, -2, 2.5, 9, 9, 2, -9, 9])],
    )
    studies = table(
        "studies",
        [
            (1, "s", hour(1), hour(5), hour(6), 2.0),
            (2, "S", hour(5), None, hour(5), NAN),
        ],
    )
    return (
        totals,
        studies,
        table("exclude_periods", [("s", hour(3), hour(4)), ("S", hour(7), hour(0))]),
    )


def test_split_uses_inclusive_bounds_and_assigns_cutoff_to_test_set(inputs):
    assert row_multiset(split_study_sets(*inputs).drop("substation")) == row_multiset(
        [
            (1, hour(1), "train", 0),
            (1, hour(2), "train", 2.5),
            (1, hour(5), "test", 0),
            (1, hour(6), "test", -9),
            (2, hour(5), "train", 2),
        ]
    )


def test_disabling_split_returns_same_rows_without_set_name(inputs):
    assert row_multiset(split_study_sets(*inputs, split=False)) == row_multiset(
        split_study_sets(*inputs).drop("set_name")
    )


def test_merge_periods_merges_overlapping_but_not_adjacent_periods(table):
    periods = table(
        "exclude_periods",
        [
            ("s", hour(start), hour(end))
            for start, end in [(0, 9), (1, 2), (9, 10), (11, 11)]
        ],
    )
    assert row_multiset(merge_periods(periods)) == row_multiset(
        [("S", hour(0), hour(10), 3), ("S", hour(11), hour(11), 1)]
    )
