"""Fixtures for building corpus DataFrames."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, TEXTS_SCHEMA
from wattloom.llm.documents import ddl_to_arrow_schema


@pytest.fixture(scope="session")
def corpus(large_market_spark) -> Callable[..., DataFrame]:
    """Return a factory for two-partition DataFrames, with any missing `CONFLICTING_COLUMNS` added as strings.

    The session has automatic broadcast joins disabled, so query plans match those for a very large corpus.
    """

    def build(rows: Iterable[tuple], schema: str = TEXTS_SCHEMA) -> DataFrame:
        arrow_schema = ddl_to_arrow_schema(schema)
        data = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        )
        extra_columns = {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        }
        return (
            large_market_spark.createDataFrame(data, schema)
            .withColumns(extra_columns)
            .repartition(2)
        )

    return build
