"""A partitioned Parquet table that applies each batch of changes exactly once."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.operators.joins import (
    estimated_bytes,
    estimate_task_count,
    filter_to_batch_hours,
)
from wattloom.schemas import DAY
from wattloom.session import new_session_with_conf
from wattloom.sources import storage

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MIN_BUCKETS, MAX_BUCKETS = 16, 1 << 16
# Target rows per task in `merge_by_key`, small enough to sort in memory.
MERGE_TASK_ROWS = 1_000_000
# A task copying staged rows keeps up to this many partition files open before it falls back to sorting.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}

BatchId = str | int


def estimate_bucket_count(df: DataFrame, bucket_bytes: int) -> int:
    """Estimate how many buckets of about `bucket_bytes` are needed, clamped to keep directory listing fast."""
    return min(max(estimated_bytes(df) // bucket_bytes, MIN_BUCKETS), MAX_BUCKETS)


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A single-writer Parquet table in `<folder>/rows`, updated by dynamic partition overwrite.

    An interrupted overwrite would leave only some partitions merged. New partitions are therefore
    written to `<folder>/staged` first, and a batch's commit marker is added to `<folder>/applied` only
    once they are all published. The next writer completes a staged batch and skips an applied one.

    Attributes:
        schema: the row schema, as a DDL string.
        partition_value: the expression that computes a row's partition, either a day or a bucket. Its
            cardinality must be low enough to list the partitions.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_value: Column
    partition: str = DAY

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the files of the others."""
        return self._scan(partitions).drop(self.partition, "batch")

    def partitions(self) -> list[str]:
        """List the stored partition values."""
        return [
            name.partition("=")[2]
            for name in storage.list_names(self.spark, self._rows)
        ]

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the distinct non-null partition values of the rows in `df`."""
        values = df.select(self.partition_value.alias("value")).dropna().distinct()
        return {name for (name,) in values.selectExpr("string(value)").collect()}

    def days_from(self, start_date: date | None) -> set[str]:
        """Return the stored day partitions on or after `start_date`, or an empty set if it is `None`."""
        return {
            name
            for name in self.partitions()
            if start_date and name != NULL_PARTITION and name >= str(start_date)
        }

    def last_applied(self) -> str | None:
        """Return the lexicographically greatest applied batch ID.

        The ID is recorded in `_latest.json` just before each commit marker is written, so the markers only
        need to be listed after a failure between the two writes.
        """
        if (
            recorded_id := storage.read_json(self.spark, self._latest)
        ) and self._is_applied(recorded_id):
            return recorded_id
        return max(
            storage.list_names(self.spark, f"{self.folder}/applied"), default=None
        )

    def last_batch(self) -> str | None:
        """Recover any interrupted batch, then return `last_applied()`. For use by the writer only."""
        self._finish_staged()
        return self.last_applied()

    def create(self, df: DataFrame) -> None:
        """Write the initial rows unless the table already exists. Missing columns are filled with null."""
        if self._is_new():
            self.rewrite(
                "start", lambda: self.read().unionByName(df, allowMissingColumns=True)
            )

    def merge(
        self, batch_id: BatchId, changes: DataFrame, merge_fn: Callable[..., DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`."""
        self.rewrite(
            batch_id, lambda: merge_fn(self.read(self._to_read_for(changes)), changes)
        )

    def merge_by_key(
        self,
        batch_id: BatchId,
        changes: DataFrame,
        keys: Sequence[str],
        aggregate_fn: Callable[..., DataFrame],
    ) -> None:
        """Merge in a single shuffle, where `aggregate_fn(df, keys)` combines each key's existing and new rows.

        The partition column must be determined by the keys, and is prepended to them. Range partitioning
        spreads a large table partition over many tasks and leaves the rows ordered for writing.
        """
        keys = [self.partition, *keys]

        def build_merged_df() -> DataFrame:
            df = self.read(self._to_read_for(changes)).unionByName(changes)
            df = df.withColumn(self.partition, self.partition_value)
            return aggregate_fn(
                df.repartitionByRange(estimate_task_count(df, MERGE_TASK_ROWS), *keys),
                keys,
            )

        self._replace(batch_id, build_merged_df)

    def rewrite(self, batch_id: BatchId, build_df: Callable[[], DataFrame]) -> None:
        """Overwrite every partition present in `build_df()`, unless the batch is already applied."""
        self._replace(batch_id, lambda: self._arranged(build_df()))

    def insert_missing(self, batch_id: BatchId, df: DataFrame, keys: list[str]) -> None:
        """Insert the hourly rows whose keys are not yet stored. For append-only tables.

        Each batch writes its own subdirectory in each partition, which a retry overwrites, so no staging is needed.
        """
        if not self._is_applied(batch_id):
            existing_df = self._scan(self._to_read_for(df)).where(
                F.col("batch") != str(batch_id)
            )
            new_df = self._arranged(
                df.join(
                    filter_to_batch_hours(existing_df, df).hint("merge"),
                    keys,
                    "left_anti",
                )
            )
            self._publish(
                batch_id, new_df.withColumn("batch", F.lit(batch_id)), "batch"
            )

    @property
    def _rows(self) -> str:
        return f"{self.folder}/rows"

    @property
    def _latest(self) -> str:
        return f"{self.folder}/_latest.json"

    def _to_read_for(self, df: DataFrame) -> set[str]:
        return set() if self._is_new() else self.touched_by(df)

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        schema = f"{self.schema}, {self.partition} string, batch string"
        stored_partitions = [] if self._is_new() else self.partitions()
        selected_partitions = [
            name
            for name in stored_partitions
            if partitions is None or name in partitions
        ]
        if not selected_partitions:
            return storage.empty_table(self.spark, schema)
        paths = (
            f"{self._rows}/{self.partition}={name}" for name in selected_partitions
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._rows)
            .parquet(*paths)
        )

    def _is_new(self) -> bool:
        return not storage.exists(self.spark, f"{self.folder}/applied")

    def _is_applied(self, batch_id: BatchId) -> bool:
        return storage.exists(self.spark, f"{self.folder}/applied/{batch_id}")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return storage.cluster_for_write(
            df.withColumn(self.partition, self.partition_value), self.partition
        )

    def _replace(
        self, batch_id: BatchId, build_clustered_df: Callable[[], DataFrame]
    ) -> None:
        self._finish_staged()
        if self._is_applied(batch_id):
            return
        df = build_clustered_df()
        if self._is_new():
            self._publish(batch_id, df)
            return
        with storage.folder_kept_on_failure(
            self.spark, f"{self.folder}/staged/{batch_id}"
        ) as staging_path:
            storage.write_table(df, staging_path)
            self._publish(
                batch_id,
                new_session_with_conf(self.spark, CONCURRENT_WRITERS_CONF)
                .read.schema(df.schema)
                .parquet(staging_path),
            )

    def _publish(self, batch_id: BatchId, df: DataFrame, *subpartitions: str) -> None:
        """Write and commit a batch. The first batch uses static overwrite to clear any output of a failed attempt."""
        writer = df.write.option(
            "partitionOverwriteMode", "static" if self._is_new() else "dynamic"
        )
        writer.partitionBy(self.partition, *subpartitions).parquet(
            self._rows, mode="overwrite"
        )
        storage.write_json(
            self.spark, self._latest, max(str(batch_id), self.last_applied() or "")
        )
        storage.touch(self.spark, f"{self.folder}/applied/{batch_id}")

    def _finish_staged(self) -> None:
        for name in storage.list_names(self.spark, f"{self.folder}/staged"):
            batch_id = name.rpartition(".")[0]
            staging_path = f"{self.folder}/staged/{name}"
            if storage.is_write_complete(
                self.spark, staging_path
            ) and not self._is_applied(batch_id):
                self._publish(batch_id, self.spark.read.parquet(staging_path))
