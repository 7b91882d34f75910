"""Tests for operators that iterate until convergence."""

import random

import numpy as np
import pytest

from tests.support import NAN, row_multiset, make_unit
from wattloom.operators.clipping import compute_clipped_bands
from wattloom.operators.components import find_bid_groups


def test_long_chain_and_high_degree_bid_each_form_one_component(table):
    chain_substations = random.Random(0).sample([f"C{i:03}" for i in range(200)], 200)
    pool_substations = [f"P{i:02}" for i in range(50)]
    edges = [
        (name, f"L{i + offset}")
        for i, name in enumerate(chain_substations)
        for offset in (0, 1)
    ]
    edges += [(name, "POOL") for name in pool_substations] + [
        ("X", None),
        ("Y", None),
        (None, "POOL"),
    ]
    groups_df = find_bid_groups(
        table(
            "unit_metadata", [make_unit(1, "N", name, bid) for name, bid in edges * 2]
        )
    )
    expected = [(name, "C000", 200, 201) for name in chain_substations] + [
        (name, "P00", 50, 1) for name in pool_substations
    ]
    assert row_multiset(groups_df) == row_multiset(
        [*expected, ("X", "X", 1, 0), ("Y", "Y", 1, 0)]
    )


@pytest.mark.parametrize(
    "task_values", [10, 100, 1000], ids=["across tasks", "mixed", "in tasks"]
)
def test_clipping_removes_outliers_iteratively(table, task_values):
    inliers = np.round(np.random.default_rng(0).uniform(137, 139, 200), 1)
    rows = [(None, "a", kv) for kv in [*inliers, 0.0, 120.0, 135.0, NAN, None]] + [
        (None, "B", 69.1)
    ] * 30
    faulty_band, constant_band = sorted(
        compute_clipped_bands(
            table("voltages", rows), task_values=task_values
        ).collect()
    )
    assert tuple(faulty_band) == (
        "A",
        203,
        200,
        3,
        pytest.approx(inliers.mean()),
        pytest.approx(inliers.std()),
    )
    assert tuple(constant_band) == (
        "B",
        30,
        30,
        0,
        pytest.approx(69.1),
        pytest.approx(0, abs=1e-9),
    )
