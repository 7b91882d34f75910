"""Best-fit packing of documents into training sequences, keeping related documents in separate sequences.

Based on Ding et al., "Fewer Truncations Improve Language Modeling", 2024: only documents longer than a
sequence are split, and pieces are placed longest first. In addition, no sequence contains two pieces from the
same source or duplicate cluster, since a model could otherwise copy between them within its context window.
"""

from bisect import bisect_left, insort
from collections.abc import Hashable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from wattloom.llm.documents import DOC_ID, TEXT, ColumnBatch, map_groups
from wattloom.llm.tokenizing import token_count, token_ids
from wattloom.operators.joins import repartition_for_parallelism
from wattloom.sources.storage import materialize

SEQUENCE_TOKENS = 2048
POOL_PIECES = 4096
MAX_SEQUENCE_LENGTH_PER_ARRAY = 1 << 16


def _label_bitmasks(labels: Sequence[Hashable]) -> Iterator[int]:
    """Map each distinct label to a unique single-bit mask, and null to 0."""
    bit_positions: dict[Hashable, int] = {}
    return (
        0 if label is None else 1 << bit_positions.setdefault(label, len(bit_positions))
        for label in labels
    )


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield the bin and offset of each piece, choosing the tightest conflict-free bin and the oldest on ties.

    Open bins are sorted by remaining capacity and track their sources and clusters in two bitmasks.
    The search starts at the first bin with enough capacity and scans forward until one has no conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins = 0
    for length, source_bit, cluster_bit in zip(
        lengths, _label_bitmasks(sources), _label_bitmasks(clusters)
    ):
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, capacity - remaining


def _pack_pool(pool: pa.Table, capacity: int) -> ColumnBatch:
    pool = pool.sort_by([("n_tokens", "descending"), ("lot", "ascending")])
    placements = best_fit(
        *(pool[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
        capacity,
    )
    bin_ids, offsets = np.array(list(placements)).T
    pieces = dict(zip(pool.column_names, pool.columns))
    return {
        **pieces,
        "sequence_id": pool["pool"].to_numpy() << 32 | bin_ids,
        "offset": offsets,
    }


def _fill_pool(pool: pa.Table, capacity: int) -> ColumnBatch:
    packed = pa.table(_pack_pool(pool, capacity)).sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    )
    sequence_ids, n_pieces = np.unique(
        packed["sequence_id"].to_numpy(), return_counts=True
    )
    piece_offsets = lengths_to_offsets(n_pieces)
    ids, token_offsets = from_list_array(packed["ids"])
    pieces = (
        packed.select([DOC_ID, "token_start", "n_tokens", "offset"])
        .to_struct_array()
        .combine_chunks()
    )
    return {
        "sequence_id": sequence_ids,
        "ids": to_list_array(ids, token_offsets[piece_offsets]),
        "pieces": to_list_array(pieces, piece_offsets),
    }


def _repeat_with_index(df: DataFrame, count: Column, index_column: str) -> DataFrame:
    """Repeat each row `count` times with a zero-based index, exploding in chunks to bound the array size."""
    chunk_start = F.explode(
        F.sequence(F.lit(0), count - 1, F.lit(MAX_SEQUENCE_LENGTH_PER_ARRAY))
    )
    indices = F.sequence(
        F.col(index_column),
        F.least(F.col(index_column) + MAX_SEQUENCE_LENGTH_PER_ARRAY, count) - 1,
    )
    return df.withColumn(index_column, chunk_start).withColumn(
        index_column, F.explode(indices)
    )


def _split_into_pools(
    items: DataFrame, capacity: int, pool_pieces: int, **extra_columns: Column
) -> DataFrame:
    """Split items into pieces and hash-partition them into pools.

    `extra_columns` maps each additional column to an expression that extracts a piece's portion of it.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    labels = [F.col(name).cast("string") for name in ("source", "cluster")]
    items = items.select(
        DOC_ID, F.col("n_tokens").cast("long").alias("length"), *labels, *extra_columns
    )
    distinct_items = materialize(items.groupBy(items.columns).count(), "lengths").where(
        F.col("length") > 0
    )
    n_pieces = F.ceil(F.col("length") / capacity)
    n_pools = -(
        -(distinct_items.agg(F.sum(n_pieces * F.col("count"))).first()[0] or 1)
        // pool_pieces
    )
    pieces = (
        _repeat_with_index(
            _repeat_with_index(distinct_items, F.col("count"), "copy"),
            n_pieces,
            "piece",
        )
        .withColumn("token_start", F.col("piece") * capacity)
        .withColumns(
            {
                "n_tokens": F.least(
                    F.col("length") - F.col("token_start"), F.lit(capacity)
                ),
                **extra_columns,
            }
        )
        .withColumn(
            "lot",
            F.xxhash64(
                F.to_json(
                    F.struct(DOC_ID, "length", "source", "cluster", "copy", "piece")
                )
            ),
        )
        .withColumn("pool", F.pmod("lot", F.lit(n_pools)))
    )
    return repartition_for_parallelism(pieces, "pool")


def _get_doc_id_type(items: DataFrame) -> str:
    return items.select(DOC_ID).dtypes[0][1]


def pack_sequences(
    items: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Pack items with `doc_id`, `n_tokens`, `source` and `cluster` columns into sequences of `capacity` tokens.

    Returns one row per piece: the `n_tokens` tokens starting at `token_start` in the document are placed at
    `offset` in sequence `sequence_id`. Every token is placed exactly once. Pieces are hash-partitioned into
    independently packed pools of about `pool_pieces`, so a large source or cluster is spread across all pools.

    A null source or cluster never conflicts. Items with a null or non-positive length produce no pieces.
    Duplicate rows are each packed and are distinguished by `copy`. Ties in length are broken by hash, so the
    result does not depend on input partitioning. Empty input gives empty output. Other columns are ignored.
    """
    return map_groups(
        _split_into_pools(items, capacity, pool_pieces),
        "pool",
        partial(_pack_pool, capacity=capacity),
        f"doc_id {_get_doc_id_type(items)}, copy long, token_start long, n_tokens long, sequence_id long, offset long, "
        "source string, cluster string",
    )


def _to_packing_items(
    docs: DataFrame, cluster: str | None, tokens: Column
) -> DataFrame:
    cluster_key = (
        F.col(cluster)
        if cluster
        else F.md5(F.lower(F.regexp_replace(TEXT, r"\s+", "")))
    )
    return docs.select(DOC_ID, "source", tokens, cluster_key.alias("cluster"))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    cluster: str | None = None,
) -> DataFrame:
    """Apply `pack_sequences` to rows with `doc_id`, `text` and `source` columns, without shuffling the text.

    A document's length is its token count plus an end-of-document token, so a null or blank text has length 1.
    `cluster` names the column that identifies duplicates, such as `component_id` from the similarity join.
    By default, texts that differ only in case and whitespace belong to the same cluster.
    """
    n_tokens = token_count(docs.sparkSession, tokenizer_path) + 1
    return pack_sequences(
        _to_packing_items(docs, cluster, n_tokens.alias("n_tokens")), capacity
    )


def fill_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    cluster: str | None = None,
) -> DataFrame:
    """Return the `pack_documents` packing as training rows: `sequence_id`, `ids` and `pieces` for each sequence.

    `ids` are not padded. `pieces` lists the `doc_id`, `token_start`, `n_tokens` and `offset` of each piece
    in order, for masking attention between pieces. A null or blank text produces only `end_id`, duplicate
    rows are each packed, and empty input gives empty output. Other columns are ignored. Each task holds the
    token ids of one pool in memory.
    """
    ids = F.array_append(token_ids(docs.sparkSession, tokenizer_path), end_id)
    items = _to_packing_items(docs, cluster, ids.alias("ids")).withColumn(
        "n_tokens", F.size("ids")
    )
    piece_token_ids = F.slice("ids", F.col("token_start").cast("int") + 1, capacity)
    return map_groups(
        _split_into_pools(items, capacity, POOL_PIECES, ids=piece_token_ids),
        "pool",
        partial(_fill_pool, capacity=capacity),
        "sequence_id long, ids array<int>, "
        f"pieces array<struct<doc_id: {_get_doc_id_type(items)}, token_start: long, n_tokens: long, offset: long>>",
    )
