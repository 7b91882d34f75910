"""Shared fixtures: the Spark session, test tables and cached results of the catalog queries."""

import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.odd_market import write_edge_case_market
from tests.support import make_arrow_table
from wattloom import build_session
from wattloom.plans.catalog import QUERIES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Shared session. Its time zone has a DST transition within the test data, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_market_spark(spark) -> SparkSession:
    """Session with automatic broadcast joins disabled, so query plans match those for a very large market."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from rows and either a market table name or a DDL schema."""

    def build(schema: str, rows: Iterable[tuple]) -> DataFrame:
        data = make_arrow_table(schema, rows)
        return spark.createDataFrame(
            data, from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
        )

    return build


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd_market"))


class QueryResultCache:
    """Runs each query once against a data directory and caches the result.

    Queries run concurrently because planning dominates Spark's runtime on small tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, pool: ThreadPoolExecutor
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._pool = pool
        self._runs: dict[str, Future] = {}

    def start(self, names: Iterable[str]) -> None:
        for name in names:
            if name not in self._runs:
                self._runs[name] = self._pool.submit(self._run, name)

    def __getitem__(self, name: str) -> pa.Table:
        self.start([name])
        return self._runs[name].result()

    def _run(self, name: str) -> pa.Table:
        return QUERIES[name].run(self.spark, self.data_dir).toArrow()


@pytest.fixture(scope="session")
def pool() -> Iterable[ThreadPoolExecutor]:
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark, sample_dir, pool) -> QueryResultCache:
    """Query results on the sample tables."""
    return QueryResultCache(spark, sample_dir, pool)


@pytest.fixture(scope="session")
def odd(large_market_spark, odd_dir, pool) -> QueryResultCache:
    """Query results on the edge-case market, with automatic broadcast joins disabled."""
    return QueryResultCache(large_market_spark, odd_dir, pool)


@pytest.fixture(params=["odd", "sample"])
def results(request) -> QueryResultCache:
    """Query results, parametrized over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


def _get_marked_queries(test: pytest.Item) -> list[str]:
    return [name for mark in test.iter_markers("queries") for name in mark.args]


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Move tests that need query results to the end, so their queries run in the background during other tests."""
    items.sort(key=lambda test: bool(_get_marked_queries(test)))


@pytest.fixture(scope="session", autouse=True)
def start_queries(request) -> None:
    """Submit the queries listed in the selected tests' `queries` markers."""
    for test in filter(_get_marked_queries, request.session.items):
        fixture_name = (
            test.callspec.params["results"]
            if "results" in test.fixturenames
            else "sample"
        )
        request.getfixturevalue(fixture_name).start(_get_marked_queries(test))
