"""Helpers for starting streaming queries and backfilling them from historical data."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.operators.batches import split_into_time_batches
from wattloom.schemas import TABLE_SCHEMAS, to_ddl
from wattloom.sources.storage import ensure_folder

REPLAY_BATCHES = 3
POLL_SECONDS = 5


def read_inbox_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream the Parquet files in `inbox` using the declared schema of a market table.

    The directory is created if it does not exist yet.
    """
    ensure_folder(spark, inbox)
    return spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(inbox)


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as `"5 minutes"`. If `None`, process the available data and stop."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `batch_fn` with each micro-batch's new or updated rows and its batch ID, which is stable across retries."""
    return _start_query(
        rows.writeStream.outputMode("update").foreachBatch(batch_fn),
        f"{folder}/checkpoint/rows",
        trigger_interval,
    )


def start_parquet_append(
    rows: DataFrame,
    folder: str,
    name: str,
    trigger_interval: str | None,
    *partition_by: str,
) -> StreamingQuery:
    """Append a stream to the Parquet table `<folder>/<name>` with exactly-once semantics."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", f"{folder}/{name}")
        .partitionBy(*partition_by)
    )
    return _start_query(writer, f"{folder}/checkpoint/{name}", trigger_interval)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def in_time_order(
    history_df: DataFrame, time_col: str, n_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into batches for `replay`, ordered by `time_col`."""
    return [
        batch_df
        for _, batch_df in split_into_time_batches(history_df, time_col, n_batches)
    ]


def append_parquet(rows: DataFrame, inbox: str) -> None:
    """Append rows as Parquet files to a stream's input directory."""
    rows.write.parquet(inbox, mode="append")


def replay(
    batches: Iterable[DataFrame],
    inbox: str,
    start_job: Callable[[], list[StreamingQuery]],
    land: Callable[[DataFrame, str], None] = append_parquet,
) -> None:
    """Backfill a job: write each batch to `inbox`, then run the job from its checkpoint until it has caught up."""
    for batch_df in batches:
        land(batch_df, inbox)
        await_all(start_job())
