"""Tests comparing backtests with forests fitted and saved separately for each forecast origin."""

import pytest

from tests.support import hour, get_physical_plan
from tests.test_forecasting import SETS_SCHEMA, collect_predictions, make_study_rows
from wattloom.models import evaluation, forests
from wattloom.sources.storage import materialize


def test_backtest_matches_saved_forests_without_serializing_trees(table):
    def target_with_nulls(offset, lmp):
        return None if offset % 7 == 0 else lmp

    studies_df = materialize(
        table(
            SETS_SCHEMA,
            make_study_rows(1, 150, 0, target_with_nulls)
            + make_study_rows(2, 60, 0)
            + make_study_rows(None, 150, 0),
        ),
        "rows",
    )
    backtest_df = evaluation.backtest(
        studies_df, [hour(40), hour(100)], horizon_hours=30
    )
    assert "nodes#" not in get_physical_plan(backtest_df)
    models_df = materialize(
        forests.fit_forests(studies_df.where(f"ts_hour_floor < '{hour(100)}'")),
        "models",
    )
    horizon_df = studies_df.where(
        f"ts_hour_floor BETWEEN '{hour(100)}' AND '{hour(129)}'"
    )
    expected = collect_predictions(forests.predict(horizon_df, models_df))
    assert len(expected) == 30 and collect_predictions(backtest_df) == pytest.approx(
        expected, abs=1e-9
    )
