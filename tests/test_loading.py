"""Tests for feed file ingestion: row validation and exactly-once loading."""

import gzip
import os

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.odd_market import REGISTER_HEADER
from tests.support import row_multiset, hour, get_physical_plan
from wattloom.jobs import datasets
from wattloom.schemas import MissingColumnsError
from wattloom.sources import storage
from wattloom.sources.deliveries import validate_lines
from wattloom.sources.feeds import FEEDS
from wattloom.sources.landing import TextFiles, with_headers

LOAD_QUERY_FEEDS = {
    "scan_wide_actuals": "actuals_wide",
    "load_actuals": "actuals",
    "load_metadata": "metadata",
    "load_voltages": "voltages",
    "load_lmps": "node_lmps",
    "load_renew_forecast": "renew_forecast",
    "load_zonal_demand": "zonal_demand",
    "load_zonal_lmps": "zonal_lmps",
}
DEMAND_CSV_TEMPLATE = (
    "ts_hour_floor,zone_id,zonal_demand\n2024-03-09 00:00:00,Z1,{}\nbroken\n"
)


@pytest.fixture
def files(results) -> list[dict]:
    return pq.read_table(f"{results.data_dir}/feed_files.parquet").to_pylist()


@pytest.mark.queries(*LOAD_QUERY_FEEDS)
@pytest.mark.parametrize(("name", "feed"), LOAD_QUERY_FEEDS.items())
def test_loaded_rows_match_reference_reader(results, files, name, feed):
    feed_files = brute_force.sort_by_delivery(files, feed)
    expected = row_multiset(
        (file["file_id"], *row)
        for file in feed_files
        for row in brute_force.accepted_rows(file)
    )
    assert expected
    assert row_multiset(row.values() for row in results[name].to_pylist()) == expected


@pytest.mark.queries("ingest_feed_files")
def test_ingestion_ledger_records_every_file(results, files):
    assert row_multiset(
        row.values() for row in results["ingest_feed_files"].to_pylist()
    ) == row_multiset(brute_force.ledger(files))


def test_headers_are_detected_when_partitioning_changes_between_scans(spark, tmp_path):
    session = spark.newSession()
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(DEMAND_CSV_TEMPLATE.format(1))
    text_files = TextFiles.open(session, str(tmp_path))
    headers_df = storage.materialize(with_headers(text_files.filled()), "headers")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    validated = validate_lines(text_files.lines(), headers_df, FEEDS["zonal_demand"])
    assert row_multiset(validated.rejected.select("line")) == {("broken",): 3}


@pytest.mark.parametrize("n_buckets", [None, 1000])
def test_training_inputs_are_built_from_files_and_read_by_substation(
    spark, table, tmp_path, n_buckets
):
    csv_by_feed = {
        "metadata": f"{REGISTER_HEADER}\n1,N1,Alder,B1,Z1,1,gas\n2,N2,Birch,B1,Z1,1,gas\n3,N3,Cedar,B1,Z1,1,gas",
        "actuals": "dispatch_date,settlement_point,actual\n2024-03-09 00:20:00,B1,4",
        "zonal_demand": DEMAND_CSV_TEMPLATE.format(900),
    }
    for feed, text in csv_by_feed.items():
        (tmp_path / f"{feed}.csv").write_text(text)
    feed_paths = {feed: [str(tmp_path / f"{feed}.csv")] for feed in csv_by_feed} | {
        "zonal_lmps": str(tmp_path / "z.parquet")
    }
    table("zonal_lmps", [(hour(0), "Z1", 30.0)]).write.parquet(feed_paths["zonal_lmps"])
    output_path = str(tmp_path / "inputs")
    assert (
        datasets.write_training_inputs_from_files(
            spark, ["alder", "BIRCH"], output_path, n_buckets=n_buckets, **feed_paths
        ).count()
        == 2
    )
    alder_df = datasets.read_substation(spark, output_path, "Alder")
    assert row_multiset(alder_df) == row_multiset([(hour(0), "ALDER", 4, 900, 30)])
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(alder_df)
    with pytest.raises(MissingColumnsError, match="dispatch_date"):
        datasets.write_training_inputs_from_files(
            spark, None, output_path, **feed_paths | {"actuals": feed_paths["metadata"]}
        )
