"""Shared helpers for operators on document tables, which have at least `doc_id` and `text` columns.

Ids may be null or duplicated, so they are never the only join key. Operators that add columns overwrite
any input column of the same name and leave the others unchanged.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.arrays import lengths_to_offsets

DOC_ID = "doc_id"
TEXT = "text"
ROW_KEY = "row_key"
# Bytes of text that a task processes at a time, independent of Spark's Arrow batch size.
SLICE_BYTES = 4 << 20

ColumnBatch = Mapping[str, Any]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"work_{uuid.uuid4().hex}"


def row_key() -> Column:
    """Return a 128-bit hash key that identifies a row by its id and text."""
    key_json = F.to_json(F.struct(F.col(DOC_ID).alias("id"), F.md5(TEXT).alias("text")))
    return F.unhex(F.md5(key_json))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _release_memory() -> None:
    """Release memory freed by Arrow, NumPy and other native code to the OS. An idle worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield slices of whole texts within `max_bytes` and `max_rows`.

    An oversized text gets its own slice. Unused memory is released after the last slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
    _release_memory()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_text_udf(
    func: Callable[[pa.Array], ColumnBatch], schema: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Compute a struct column by applying `func` to `text` one slice at a time. No other column leaves the JVM."""
    arrow_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(texts[chunk]), arrow_schema)
            for chunk in iter_text_slices(texts, max_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return process_texts(F.col(TEXT).cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to lists or NumPy or Arrow arrays."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a function that returns columns by name. The caller must keep group sizes bounded."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(func(group), arrow_schema)
        _release_memory()
        return result

    return df.groupBy(key).applyInArrow(process_group, schema)
