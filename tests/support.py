"""Test helpers for building small tables and comparing results."""

import io
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wattloom.schemas import TABLE_SCHEMAS

NAN = float("nan")
START = datetime(2024, 3, 9)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after `START`, the day before DST begins in the test session's time zone."""
    return START + timedelta(hours=offset)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, where `schema` is either a market table name or a DDL string."""
    column_types = TABLE_SCHEMAS.get(schema) or dict(
        field.split() for field in schema.split(",")
    )
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], arrow_schema
    )


def make_unit(
    unit_id, node, substation, bid, zone="Z1", capacity=100.0, fuel="wind"
) -> tuple:
    """Build a row of the `unit_metadata` table."""
    return unit_id, node, substation, bid, zone, capacity, fuel


def without_nan(value):
    """Return `None` if the value is NaN, otherwise the value itself."""
    return None if pd.isna(value) else value


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each market table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(integer_object_nulls=True)
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    non_float_cols = [name for name in pdf.columns if name not in float_cols]
    sort_keys = pdf.assign(
        **{name: (pdf[name] + np.pi).round(5) for name in float_cols}
    )
    return pdf.loc[
        sort_keys.sort_values(non_float_cols + float_cols).index
    ].reset_index(drop=True)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows in any order, comparing doubles within `tolerance` and disallowing NaN in place of null."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=1e-12,
        atol=tolerance,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under the folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


class SimulatedFailure(Exception):
    """Raised to simulate an arbitrary job failure."""


@contextmanager
def stopped_at(owner: object, name: str, path: Path | str) -> Iterator[None]:
    """Patch `owner.name` to fail when called with `path`, and assert that the block raises that failure."""
    original = getattr(owner, name)

    def fail_on_path(*args, **kwargs):
        if str(path) in repr(args):
            raise SimulatedFailure("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_path), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
