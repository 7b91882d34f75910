"""Streaming detection of negative price episodes, with support for out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.clock import add_hours, to_calendar_date
from wattloom.functions.series import overlap_group_id
from wattloom.operators.joins import union_by_name
from wattloom.schemas import TIME
from wattloom.sources import storage
from wattloom.sources.logged import ChangeLogTable
from wattloom.streaming import runner

NODE = "resource_node"
START = "episode_start"
END = "episode_end"


def _get_episodes_table(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Return the episodes table, keyed by end time and node. Superseded keys remain as tombstones (null `n_hours`)."""
    schema = f"{NODE} string, {START} timestamp_ntz, {END} timestamp_ntz, n_hours bigint, min_lmp double"
    return ChangeLogTable(spark, folder, schema, [END, NODE])


def read_negative_price_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the episodes written by `start_episode_monitor`, including ongoing ones."""
    return _get_episodes_table(spark, folder).read().dropna(subset="n_hours")


def _prices_to_episodes(prices_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Convert each node and timestamp in a micro-batch to its own episode, with `n_hours` 0 if already counted."""
    return (
        union_by_name([prices_df, seen_df])
        .groupBy(NODE, TIME)
        .agg(
            F.min("lmp").alias("min_lmp"),
            F.every(F.isnotnull("lmp")).cast("long").alias("n_hours"),
        )
        .dropna(subset="min_lmp")
        .withColumns({START: F.col(TIME), END: F.col(TIME)})
    )


def _merge_episodes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the merged episodes containing new prices, plus a tombstone (null `n_hours`) for each superseded key."""
    bounds_df = incoming_df.groupBy(F.col(NODE).alias("node")).agg(
        F.min(TIME).alias("first"), F.max(TIME).alias("last")
    )
    in_range = (F.col(START) <= add_hours("last", 1)) & (
        F.col(END) >= add_hours("first", -1)
    )
    candidates_df = existing_df.dropna(subset="n_hours").join(
        bounds_df, (F.col(NODE) == F.col("node")) & in_range, "left_semi"
    )
    merged_df = (
        union_by_name([candidates_df, incoming_df])
        .withColumn("chain", overlap_group_id(NODE, START, add_hours(END, 1)))
        .groupBy(NODE, "chain")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias("new_end"),
            F.sum("n_hours").alias("n_hours"),
            F.min("min_lmp").alias("min_lmp"),
            F.count(TIME).alias("n_arrived"),
            F.collect_list(F.when(F.isnull(TIME), F.col(END))).alias("old_ends"),
        )
    )
    end_times = F.explode(F.array_union("old_ends", F.array("new_end")))
    n_hours = F.when(F.col(END) == F.col("new_end"), F.col("n_hours")).alias("n_hours")
    return (
        merged_df.where(F.col("n_arrived") > 0)
        .withColumn(END, end_times)
        .select(NODE, START, END, n_hours, "min_lmp")
    )


def start_episode_monitor(
    spark: SparkSession, inbox: str, folder: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain a table of negative price episodes per node. A late price can extend an episode or merge two.

    Each micro-batch writes only the affected episodes. Timestamps already counted are tracked in
    `<folder>/seen`, so that duplicate prices are counted once.
    """
    episodes_table = _get_episodes_table(spark, folder)
    seen_table = ChangeLogTable(
        spark, f"{folder}/seen", f"{TIME} timestamp_ntz, {NODE} string", [TIME, NODE]
    )

    def upsert_episodes(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(
            _prices_to_episodes(batch_df, seen_table.read_hours_of(batch_df, batch_id))
        ) as incoming_df:
            start_date = incoming_df.agg(
                to_calendar_date(add_hours(F.min(TIME), -1))
            ).first()[0]
            episodes_table.append(
                _merge_episodes(
                    episodes_table.read_from(start_date, batch_id), incoming_df
                ),
                batch_id,
            )
            seen_table.append(
                incoming_df.where(F.col("n_hours") > 0).select(TIME, NODE), batch_id
            )

    negative_prices_df = (
        runner.read_inbox_stream(spark, inbox, "node_lmps")
        .dropna()
        .where(F.col("lmp") < 0)
    )
    return [
        runner.start_foreach_batch(
            negative_prices_df, upsert_episodes, folder, trigger_interval
        )
    ]
