"""Tests for forward feature selection against a least-squares refit of every candidate at every step."""

import numpy as np
import pandas as pd
import pytest

from tests.support import open_duckdb
from wattloom.plans.features import TRAIN_TEST_SETS_SQL
from wattloom.schemas import FEATURES, STUDY


def _r_squared(rows: pd.DataFrame, features: list[str]) -> float:
    x = (rows[features] - rows[features].mean()).to_numpy()
    y = (rows.target - rows.target.mean()).to_numpy()
    return 1 - ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum() / (y**2).sum()


@pytest.mark.queries("forward_feature_selection")
def test_forward_selection_matches_brute_force_refit(results):
    sets = open_duckdb(results.data_dir).execute(TRAIN_TEST_SETS_SQL).df()
    expected = []
    for study, rows in sets[sets.set_name == "train"].groupby(STUDY):
        candidates = [name for name in FEATURES if rows[name].count() > len(rows) / 2]
        rows, selected, r2 = rows.dropna(subset=candidates), [], 0
        candidates = [
            name for name in candidates if rows[name].max() - rows[name].min() >= 1e-9
        ]
        while candidates and len(rows) >= 48 and rows.target.nunique() > 1:
            r2_scores = {
                name: _r_squared(rows, [*selected, name]) for name in candidates
            }
            best = max(candidates, key=lambda name: round(r2_scores[name], 9))
            if r2_scores[best] - r2 < 0.001:
                break
            candidates.remove(best)
            selected.append(best)
            expected.append(
                (
                    study,
                    len(selected),
                    best,
                    pytest.approx(r2 := r2_scores[best], abs=1e-9),
                    len(rows),
                )
            )
    assert expected
    assert (
        sorted(
            tuple(row.values())
            for row in results["forward_feature_selection"].to_pylist()
        )
        == expected
    )
