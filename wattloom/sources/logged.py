"""A keyed merge-on-read table for streaming jobs, where each batch appends only its changed rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import to_calendar_date
from wattloom.operators.joins import filter_to_batch_hours
from wattloom.sources import storage
from wattloom.sources.partitioned import PartitionedTable

COMPACTION_SETTING = "spark.wattloom.stream.batchesPerCompaction"
BATCHES_PER_COMPACTION = 32


@dataclass(frozen=True, eq=False)
class ChangeLogTable:
    """A day-partitioned base table in `<folder>/rows`, with a change log in `<folder>/changes/<batch>`.

    Reads return the latest row for each key. Once `spark.wattloom.stream.batchesPerCompaction` batches
    of changes have accumulated, the next batch first compacts them into the base table. Batch IDs must
    be consecutive, starting at 0.

    Attributes:
        schema: the row schema, as a DDL string.
        keys: the non-null primary key columns. The first is the timestamp that determines the day partition.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    def read(
        self, days: Collection[str] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read all rows, or only those of the given `days`.

        A batch passes its own ID as `before_batch`, so that a retry does not see the earlier attempt's changes.
        """
        changes = self._changes(before_batch)
        if days is not None:
            changes = changes.where(
                self._days.partition_value.cast("string").isin(list(days))
            )
        return self._updated(self._days.read(days), changes)

    def read_from(
        self, start_date: date | None, before_batch: int | None = None
    ) -> DataFrame:
        """Like `read`, for the days on or after `start_date`. Return no rows if it is `None`."""
        changes = self._changes(before_batch).where(
            self._days.partition_value >= F.lit(start_date)
        )
        return self._updated(self._days.read(self._days.days_from(start_date)), changes)

    def read_hours_of(self, batch_df: DataFrame, before_batch: int) -> DataFrame:
        """Like `read`, for the hours present in `batch_df`."""
        return filter_to_batch_hours(
            self.read(
                self._days.touched_by(batch_df) if before_batch else (), before_batch
            ),
            batch_df,
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's new and updated rows (one per key), overwriting any earlier attempt at that batch."""
        if len(self._pending(batch_id)) >= int(
            self.spark.conf.get(COMPACTION_SETTING, str(BATCHES_PER_COMPACTION))
        ):
            self._days.merge(
                f"{batch_id - 1:012d}", self._changes(batch_id), self._updated
            )
        storage.write_table(
            df.withColumn("batch", F.lit(batch_id).cast("long")),
            f"{self.folder}/changes/{batch_id}",
        )

    @cached_property
    def _days(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.folder, self.schema, to_calendar_date(self.keys[0])
        )

    def _pending(self, before_batch: int | None) -> list[str]:
        first_batch_id = int(self._days.last_applied() or -1) + 1
        batch_ids = (
            count(first_batch_id)
            if before_batch is None
            else range(first_batch_id, before_batch)
        )
        folders = (f"{self.folder}/changes/{batch_id}" for batch_id in batch_ids)
        return list(
            takewhile(
                lambda folder: storage.is_write_complete(self.spark, folder), folders
            )
        )

    def _changes(self, before_batch: int | None) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        folders = self._pending(before_batch)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else storage.empty_table(self.spark, schema)
        )

    def _updated(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "batch").alias(name)
            for name in changes.columns
            if name not in self.keys
        )
        latest_df = (
            changes.groupBy(*self.keys).agg(*latest_values).select(base_df.columns)
        )
        return latest_df.unionByName(
            base_df.join(changes, list(self.keys), "left_anti")
        )
