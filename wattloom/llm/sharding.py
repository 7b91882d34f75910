"""Partition a corpus into size-bounded shards using extendible hashing.

Based on Fagin et al., "Extendible Hashing", 1979. A shard holds the rows whose hashes start with its
prefix, and only shards over the size limit are split on the next bit. A shard id is its prefix with a
leading 1 bit, so as the corpus grows, rows keep their shard unless that shard has to split.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.documents import DOC_ID, TEXT, ddl_to_arrow_schema
from wattloom.llm.files import create_output_dir
from wattloom.sources.storage import cluster_for_write, materialize, write_table

SHARD_BYTES = 64 << 20
MAX_SHARDS = 1 << 23
HASH_BITS = 62
# Each pass aggregates SPARE_BITS deeper than a uniform distribution would need, over at most MAX_CELLS prefixes.
SPARE_BITS, MAX_CELLS = 3, 1 << 20
DIRECTORY_SCHEMA = (
    "shard long, depth long, prefix long, n_rows long, n_bytes long, oversized boolean"
)


def row_hash() -> Column:
    """Hash both the id and the text, so that duplicate texts and null ids do not cause skew."""
    return F.shiftrightunsigned(
        F.xxhash64(DOC_ID, F.col(TEXT).isNull(), TEXT), 64 - HASH_BITS
    )


def row_bytes() -> Column:
    """Return the row size counted towards the shard limit: the text's UTF-8 bytes plus eight for the id."""
    return F.coalesce(F.octet_length(TEXT), F.lit(0)).cast("long") + 8


def _aggregate_prefix_stats(sizes_df: DataFrame, depth: int) -> pa.Table:
    """Collect the row count, total bytes, and min and max hash for each prefix of `depth` bits."""
    aggregations = [F.count("*"), F.sum("n_bytes"), F.min("hash"), F.max("hash")]
    stats_df = sizes_df.groupBy(
        F.shiftright("hash", HASH_BITS - depth).alias("prefix")
    ).agg(*aggregations)
    return (
        stats_df.drop("prefix").toDF("n_rows", "n_bytes", "least", "greatest").toArrow()
    )


def _classify_buckets(
    prefix_stats: pa.Table, depth: int, max_bytes: int
) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Return the final shards at `depth` bits, the buckets that must split, and those buckets' prefix stats."""
    prefixes = pc.shift_right(prefix_stats["least"], HASH_BITS - depth)
    aggregations = [
        ("n_rows", "sum"),
        ("n_bytes", "sum"),
        ("least", "min"),
        ("greatest", "max"),
    ]
    buckets = (
        prefix_stats.append_column("prefix", prefixes)
        .group_by("prefix")
        .aggregate(aggregations)
    )
    needs_split = (pc.field("n_bytes_sum") > max_bytes) & (
        pc.field("least_min") < pc.field("greatest_max")
    )
    final_buckets = buckets.filter(~needs_split)
    buckets_to_split = buckets.filter(needs_split)
    shards = {
        "shard": pc.add(final_buckets["prefix"], 1 << depth),
        "depth": np.full(len(final_buckets), depth),
        "prefix": final_buckets["prefix"],
        "n_rows": final_buckets["n_rows_sum"],
        "n_bytes": final_buckets["n_bytes_sum"],
        "oversized": pc.greater(final_buckets["n_bytes_sum"], max_bytes),
    }
    return (
        pa.table(shards),
        buckets_to_split,
        prefix_stats.filter(
            pc.is_in(prefixes, buckets_to_split["prefix"].combine_chunks())
        ),
    )


def build_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, max_shards: int = MAX_SHARDS
) -> pa.Table:
    """Return one row per shard: `shard`, its local `depth` and `prefix`, `n_rows`, `n_bytes` and `oversized`.

    Spark aggregates bytes by prefix, several bits ahead and only within buckets that must split. The driver
    holds only those aggregates and the directory. Raises `ValueError` if more than `max_shards` are needed.

    Rows with the same hash cannot be split, so a row over the limit, or duplicate rows that together exceed
    it, get their own shard, marked `oversized`. Empty buckets are omitted, so empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes_df = materialize(
        docs.select(row_hash().alias("hash"), row_bytes().alias("n_bytes")),
        "shard-sizes",
    )
    directory = ddl_to_arrow_schema(DIRECTORY_SCHEMA).empty_table()
    prefix_stats = _aggregate_prefix_stats(sizes_df, 0)
    stats_depth = 0
    for depth in range(HASH_BITS + 1):
        shards, buckets_to_split, prefix_stats = _classify_buckets(
            prefix_stats, depth, max_bytes
        )
        directory = pa.concat_tables([directory, shards.cast(directory.schema)])
        if len(directory) + 2 * len(buckets_to_split) > max_shards:
            raise ValueError(
                f"shards of {max_bytes} bytes would be more than {max_shards}"
            )
        if not len(buckets_to_split):
            break
        if depth == stats_depth:
            needed_bits = (
                pc.max(buckets_to_split["n_bytes_sum"]).as_py() // max_bytes
            ).bit_length() + SPARE_BITS
            allowed_bits = max((MAX_CELLS // len(buckets_to_split)).bit_length() - 1, 1)
            stats_depth = min(depth + min(needed_bits, allowed_bits), HASH_BITS)
            prefixes_df = F.broadcast(
                docs.sparkSession.createDataFrame(buckets_to_split.select(["prefix"]))
            )
            join_condition = F.shiftright("hash", HASH_BITS - depth) == F.col("prefix")
            prefix_stats = _aggregate_prefix_stats(
                sizes_df.join(prefixes_df, join_condition, "left_semi"), stats_depth
            )
    return directory.sort_by("shard")


def shard_id_column(spark: SparkSession, directory: pa.Table) -> Column:
    """Return a column with the shard id of each row that the directory was built from.

    Each shard covers a contiguous hash range, so only the start of each range is stored.
    """
    starts = directory["prefix"].to_numpy() << HASH_BITS - directory["depth"].to_numpy()
    order = np.argsort(starts)
    ranges_broadcast = spark.sparkContext.broadcast(
        (starts[order], directory["shard"].to_numpy()[order])
    )

    @F.arrow_udf("long")
    def lookup_shard_id(hashes: pa.Array) -> pa.Array:
        range_starts, shard_ids = ranges_broadcast.value
        return pa.array(
            shard_ids[np.searchsorted(range_starts, hashes.to_numpy(), "right") - 1]
        )

    return lookup_shard_id(row_hash())


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int = SHARD_BYTES,
    max_shards: int = MAX_SHARDS,
) -> tuple[DataFrame, DataFrame]:
    """Write all rows to `<folder>/shards/shard=<number>`, then write `<folder>/directory`, and read both back.

    `folder` must be empty or new. All columns are preserved, except that an existing `shard` column is replaced.
    Null ids and texts are hashed like any other value, and duplicate rows go to the same shard.
    """
    spark = docs.sparkSession
    create_output_dir(spark, folder)
    directory = build_directory(docs, max_bytes, max_shards)
    clustered_df = cluster_for_write(
        docs.withColumn("shard", shard_id_column(spark, directory)), "shard", DOC_ID
    )
    shards_df = write_table(clustered_df, f"{folder}/shards", "shard")
    return shards_df, write_table(
        spark.createDataFrame(directory), f"{folder}/directory"
    )
