"""Tests that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pytest

from tests.support import row_multiset, open_duckdb
from wattloom.reports.sketches import reporting_coverage

PRICES_SQL = """
SELECT zone_id, date_trunc('week', ts_hour_floor)::DATE, list(lmp)
FROM node_lmps JOIN (SELECT DISTINCT resource_node, zone_id FROM unit_metadata) USING (resource_node)
WHERE ts_hour_floor IS NOT NULL AND zone_id IS NOT NULL AND NOT isnan(lmp) GROUP BY ALL
"""
LOADINGS_SQL = """
WITH rated AS (FROM unit_metadata WHERE unit_id IS NOT NULL AND capacity > 0 AND NOT isnan(capacity))
SELECT fuel, list(mw / capacity)
FROM (SELECT bid_mapping, ts_hour_floor, sum(actual) AS mw FROM actuals
      WHERE ts_hour_floor IS NOT NULL AND NOT isnan(actual) GROUP BY ALL)
JOIN (SELECT bid_mapping, sum(capacity) AS capacity
      FROM (SELECT bid_mapping, unit_id, max(capacity) AS capacity FROM rated GROUP BY ALL) GROUP BY ALL)
    USING (bid_mapping)
JOIN (SELECT bid_mapping, CASE count(DISTINCT lower(fuel_type)) WHEN 0 THEN 'unknown'
                          WHEN 1 THEN min(lower(fuel_type)) ELSE 'mixed' END AS fuel
      FROM rated GROUP BY bid_mapping) USING (bid_mapping)
GROUP BY ALL
"""
COVERAGE_SQL = """
WITH reported AS (SELECT ts_hour_floor::DATE AS day, * FROM actuals WHERE NOT isnan(actual))
SELECT d.day, count(*) FILTER (r.day = d.day), count(DISTINCT meter_id) FILTER (r.day = d.day),
       count(DISTINCT (meter_id, ts_hour_floor)) FILTER (r.day = d.day),
       count(DISTINCT meter_id), count(DISTINCT (meter_id, ts_hour_floor))
FROM (SELECT DISTINCT day FROM reported) d JOIN reported r ON r.day <= d.day GROUP BY d.day
"""


@pytest.mark.queries("approx_zone_price_quantiles", "approx_output_duration_curve")
@pytest.mark.parametrize(
    ("name", "exact", "n_percentiles"),
    [
        ("approx_zone_price_quantiles", PRICES_SQL, 7),
        ("approx_output_duration_curve", LOADINGS_SQL, 19),
    ],
    ids=["prices", "loadings"],
)
def test_percentile_rank_error_is_within_half_a_percent(
    results, name, exact, n_percentiles
):
    values_by_key = {
        tuple(key): np.array(values)
        for *key, values in open_duckdb(results.data_dir).execute(exact).fetchall()
    }
    assert len(results[name]) == n_percentiles * len(values_by_key)
    for *key, percentile, n_values, estimate in (
        row.values() for row in results[name].to_pylist()
    ):
        values = values_by_key[tuple(key)]
        assert n_values == len(values)
        assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
        assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - 0.5
        assert 100 * np.mean(values < estimate - 1e-9) <= percentile + 0.5


@pytest.mark.queries("approx_reporting_coverage")
def test_coverage_is_exact_below_sketch_capacity(results):
    actual = row_multiset(
        row.values() for row in results["approx_reporting_coverage"].to_pylist()
    )
    assert actual == row_multiset(
        open_duckdb(results.data_dir).execute(COVERAGE_SQL).fetchall()
    )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    readings_df = spark.range(240_000).selectExpr(
        "id % 60000 + 30000 * (id div 120000) AS meter_id",
        "TIMESTAMP_NTZ '2024-03-09' + INTERVAL 12 HOURS * (id div 60000) AS ts_hour_floor",
        "1d AS actual",
    )
    coverage = sorted(reporting_coverage(readings_df.coalesce(1)).collect())
    coverage_with_duplicates = sorted(
        reporting_coverage(readings_df.union(readings_df).repartition(5)).collect()
    )
    assert coverage[0][2:] == pytest.approx(
        (60_000, 120_000, 60_000, 120_000), rel=0.05
    )
    assert coverage[1][2:] == pytest.approx(
        (60_000, 120_000, 90_000, 240_000), rel=0.05
    )
    assert [(2 * row.n_rows, *row[2:]) for row in coverage] == [
        row[1:] for row in coverage_with_duplicates
    ]
