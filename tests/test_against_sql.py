"""Tests that every query with reference SQL returns the same result as that SQL in DuckDB."""

import pytest

from tests.support import assert_same_rows, open_duckdb
from wattloom.plans.catalog import QUERIES

WITH_SQL = [
    pytest.param(name, marks=pytest.mark.queries(name))
    for name, query in QUERIES.items()
    if query.sql
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, name):
    with open_duckdb(results.data_dir) as connection:
        expected = connection.sql(QUERIES[name].sql).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(results[name], expected)
