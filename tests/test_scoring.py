"""Tests for the shuffle cost of scoring with saved random forests."""

import re

from tests.support import row_multiset, get_physical_plan
from tests.test_forecasting import SETS_SCHEMA, make_study_rows
from wattloom.models import forests
from wattloom.sources.storage import write_table


def test_rows_and_models_are_each_shuffled_once(large_market_spark, table, tmp_path):
    paths = [str(tmp_path / name) for name in ("sets", "models")]
    n_test = forests.SCORING_BATCH_ROWS + 1
    sets_df = write_table(
        table(
            SETS_SCHEMA,
            make_study_rows(1, 48, n_test, lambda *_: 7.0)
            + make_study_rows(2, 48, 0)
            + make_study_rows(3, 0, 5),
        ),
        paths[0],
    )
    write_table(forests.fit_forests(sets_df.where("set_name = 'train'")), paths[1])
    features_df, models_df = map(large_market_spark.read.parquet, paths)
    scored_df = forests.predict(features_df.where("set_name = 'test'"), models_df)
    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", get_physical_plan(scored_df))
    )
    assert (shuffled_columns.count("nodes#"), shuffled_columns.count("target#")) == (
        1,
        1,
    )
    assert row_multiset(scored_df.select("study_id", "prediction")) == {(1, 7): n_test}
