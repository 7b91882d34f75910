"""Join and union helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import to_calendar_date
from wattloom.schemas import SUBSTATION, TIME

NUM_SALTS_CONF_KEY = "spark.wattloom.join.salts"
# A lookup has one row per key and a feed one per key and hour, so replicating the lookup this often is cheap.
DEFAULT_NUM_SALTS = 32


def shuffle_partitions(rows: DataFrame) -> int:
    """Return `spark.sql.shuffle.partitions` for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate from the source files (very large if unknown). Runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark sizes the rows within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def _get_num_salts(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(NUM_SALTS_CONF_KEY, str(DEFAULT_NUM_SALTS)))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
    spread_by: Sequence[str] = (TIME,),
) -> DataFrame:
    """Join facts to a much smaller lookup table: `inner`, `left`, `left_semi` or `left_anti`.

    The register, the studies and the exclusion periods all grow with the market, so the lookup is
    broadcast only if it is within the threshold. Otherwise the join is salted: each key's facts are split
    across `spark.wattloom.join.salts` tasks by a hash of the `spread_by` columns, which is deterministic
    across task retries. Adaptive query execution splits any partitions that are still skewed. `where` is an
    additional join condition that can reference both sides.
    """
    key_aliases = {
        key: f"lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    lookup = lookup.withColumnsRenamed(key_aliases)
    condition = F.lit(True) if where is None else where
    for fact_key, lookup_key in key_aliases.items():
        condition &= (
            F.equal_null(fact_key, lookup_key)
            if null_safe
            else F.col(fact_key) == F.col(lookup_key)
        )
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        n_salts = _get_num_salts(facts)
        lookup = lookup.withColumn(
            "lookup_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        condition &= F.pmod(F.hash(*spread_by), F.lit(n_salts)) == F.col("lookup_salt")
    return facts.join(lookup, condition, how).drop(*key_aliases.values(), "lookup_salt")


def join_large_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join (`inner` or `left`) to a lookup table that has one row per key and may be as large as the facts.

    The join is salted, but a lookup row is replicated only for the salts present in its key's facts. A rare
    key needs one copy, while a hot key is spread over all shuffle partitions. The facts are read twice.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, how)
    n_salts = max(_get_num_salts(facts), shuffle_partitions(facts))
    facts = facts.withColumn(
        "lookup_salt", F.pmod(F.xxhash64(*spread_by), F.lit(n_salts))
    )
    salts_per_key = facts.groupBy(on).agg(
        F.collect_set("lookup_salt").alias("lookup_salt")
    )
    salted_lookup = lookup.join(salts_per_key, on).withColumn(
        "lookup_salt", F.explode("lookup_salt")
    )
    return facts.join(salted_lookup, [on, "lookup_salt"], how).drop("lookup_salt")


def semi_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str] = (TIME,)
) -> DataFrame:
    """Keep the facts whose `key` is in `lookup`. The match is null-safe, and duplicate keys add no rows."""
    keys_df = lookup.select(key)
    keys_df = keys_df if fits_broadcast(keys_df) else keys_df.distinct()
    return join_lookup(
        facts, keys_df, key, "left_semi", null_safe=True, spread_by=spread_by
    )


def join_hourly(
    left: DataFrame, right: DataFrame, how: str, key: str = SUBSTATION
) -> DataFrame:
    """Join two hourly tables on the timestamp and `key`, which partitions a hot key by hour.

    Neither side is broadcast: hourly feeds compress so well that Spark can estimate millions of rows as small.
    """
    return left.join(right.hint("merge"), [TIME, key], how)


def filter_to_batch_hours(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter the stored rows to the hours present in the batch. Only one bitmask per day is broadcast."""
    hour_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(TIME))).alias(
        "batch_hours"
    )
    batch_days = batch_df.groupBy(to_calendar_date(TIME).alias("batch_day")).agg(
        hour_bitmask
    )
    is_batch_hour = (to_calendar_date(TIME) == F.col("batch_day")) & (
        F.getbit("batch_hours", F.hour(TIME)) == 1
    )
    return stored_df.join(F.broadcast(batch_days), is_batch_hour, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive relative to its input size.

    Adaptive query execution coalesces partitions by input size and would otherwise run it in a few tasks.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def estimate_task_count(rows: DataFrame, rows_per_task: int) -> int:
    """Return a task count that uses all cores with at most about `rows_per_task` each. Triggers a count."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // rows_per_task),
    )
