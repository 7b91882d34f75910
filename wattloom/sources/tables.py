"""Access to the market input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.schemas import TABLE_SCHEMAS, require_columns
from wattloom.sources.storage import run_concurrently


def _cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast columns to their declared types. Timezone-aware timestamps become local time in the session time zone."""
    schema = TABLE_SCHEMAS[name]
    mismatched_cols = [
        column for column, dtype in df.dtypes if schema.get(column, dtype) != dtype
    ]
    return df.withColumns(
        {column: F.col(column).cast(schema[column]) for column in mismatched_cols}
    )


class MarketTables:
    """A job's input tables, exposed as attributes named after the keys of `schemas.TABLE_SCHEMAS`.

    Each table is either passed as a keyword argument, or loaded lazily from `<folder>/<name>.parquet`
    (a file or a directory) and checked for required columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        unknown = sorted(tables.keys() - TABLE_SCHEMAS.keys())
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        self._spark = spark
        self._folder = folder
        self._frames = {
            name: _cast_to_declared_schema(df, name) for name, df in tables.items()
        }

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                raise ValueError(
                    f"table {name} was not given, and there is no folder to read it from"
                )
            df = self._spark.read.parquet(f"{self._folder}/{name}.parquet")
            self._frames[name] = _cast_to_declared_schema(
                require_columns(df, TABLE_SCHEMAS[name], name), name
            )
        return self._frames[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load several tables, running their file listing and schema checks concurrently."""
        return run_concurrently(
            self._spark, [partial(self.__getitem__, name) for name in names]
        )

    def replace(self, **tables: DataFrame) -> "MarketTables":
        """Return a copy with the given tables replaced."""
        return MarketTables(self._spark, self._folder, **{**self._frames, **tables})
