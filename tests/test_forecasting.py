"""Tests for model training, persistence and scoring on synthetic studies with a known signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import hour
from wattloom.models import evaluation
from wattloom.schemas import FEATURES
from wattloom.sources.wide_csv import append_wide
from wattloom.streaming import scoring

SETS_SCHEMA = (
    "study_id bigint, ts_hour_floor timestamp_ntz, substation string, set_name string, target double, "
    + ", ".join(f"{name} double" for name in FEATURES)
)


def make_study_rows(
    study_id: int,
    n_train: int,
    n_test: int,
    target_fn=lambda offset, lmp: 100.0 * (lmp > 30),
) -> list[tuple]:
    """Generate study rows, by default for a plant that runs when LMP exceeds 30. Voltage is noise; other features are constant or null."""
    rng = np.random.default_rng(study_id)
    return [
        (
            study_id,
            hour(offset),
            "S",
            "train" if offset < n_train else "test",
            target_fn(offset, lmp),
            voltage,
            lmp,
            900.0,
            None,
            None,
        )
        for offset, (lmp, voltage) in enumerate(
            zip(
                rng.uniform(0, 60, n_train + n_test),
                rng.normal(138, 1, n_train + n_test),
            )
        )
    ]


@pytest.fixture(scope="module")
def sets(table):
    null_features_row = (1, hour(9999), "S", "test", 0.0, *[None] * 5)
    short_study = make_study_rows(2, 47, 5)
    constant_study = make_study_rows(3, 48, 5, lambda *_: 7.0)
    train_only_study = make_study_rows(4, 60, 0)
    return table(
        SETS_SCHEMA,
        [
            *make_study_rows(1, 400, 100),
            null_features_row,
            *short_study,
            *constant_study,
            *train_only_study,
        ],
    )


def collect_predictions(predictions_df) -> dict:
    return {
        (row.study_id, row.ts_hour_floor): row.prediction
        for row in predictions_df.collect()
    }


def test_backtest_does_not_leak_future_targets(sets):
    modified_df = sets.withColumn(
        "target", F.expr(f"if(ts_hour_floor >= '{hour(200)}', -1, target)")
    )
    baseline_predictions, modified_predictions = (
        collect_predictions(evaluation.backtest(df, [hour(200)]))
        for df in (sets, modified_df)
    )
    assert len(baseline_predictions) == 168
    assert baseline_predictions == pytest.approx(modified_predictions, abs=1e-9)
