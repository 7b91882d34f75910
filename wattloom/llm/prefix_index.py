"""Inverted index for the similarity join, mapping each token to the families whose prefix contains it.

Each posting list is split into blocks by set size and ordered by token position within a block, so a scan
can skip the rest of a block at the first entry that fails the positional filter.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import lengths_to_offsets
from wattloom.llm.documents import ColumnBatch, map_batches
from wattloom.operators.joins import join_large_lookup


def scan_posting_list(entries: Sequence[Sequence[int]]) -> Iterator[tuple[int, int]]:
    """Yield the pairs of families in a posting list that pass the positional filter in both directions.

    Entries are `(size, reach, family)`, where `reach` is the largest set size that the entry can match. They
    must be sorted by size and then by position, i.e. by descending `reach`. Each entry probes the blocks of
    earlier entries and is then appended to the block for its own size.
    """
    blocks: dict[int, list[tuple[int, int]]] = {}
    for size, max_match_size, family in entries:
        for block_size, block in list(blocks.items()):
            if block_size > max_match_size:
                break
            if block[0][0] < size:
                del blocks[block_size]
            for other_max_match_size, other_family in block:
                if other_max_match_size < size:
                    break
                yield min(family, other_family), max(family, other_family)
        if max_match_size >= size:
            blocks.setdefault(size, []).append((max_match_size, family))


def _scan_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        entries = np.column_stack(batch["entries"].flatten().flatten())
        entries[:, 1] *= -1
        offsets = lengths_to_offsets(batch["entries"].value_lengths().to_numpy())
        pairs: set[tuple[int, int]] = set()
        for start, end in zip(offsets[:-1], offsets[1:]):
            pairs.update(scan_posting_list(entries[start:end].tolist()))
            if pairs and (len(pairs) >= 1 << 16 or end == len(entries)):
                yield dict(zip(("left_family", "right_family"), zip(*pairs)))
                pairs = set()


def candidate_pairs(families: DataFrame, entries_per_segment: int) -> DataFrame:
    """Return candidate pairs of similar families. Long posting lists are split into segments and scanned pairwise.

    Families with the same `circle` are already known to be connected. If a posting list has only one distinct
    `circle`, its members go into separate segments that are paired only with the segments of the other entries.
    """
    entries = families.select(
        "family", "circle", "size", F.inline(F.arrays_zip("token", "reach"))
    )
    n_connected = F.when(
        F.min("circle") == F.max("circle"), F.count("circle")
    ).otherwise(0)
    token_stats = entries.groupBy("token").agg(
        F.count("*").alias("length"),
        F.ceil(n_connected / entries_per_segment).alias("settled_segments"),
        F.ceil((F.count("*") - n_connected) / entries_per_segment).alias(
            "open_segments"
        ),
    )
    n_connected_segments = F.col("settled_segments")
    n_unresolved_segments = F.col("open_segments")
    family_hash = F.xxhash64("family")
    token_stats = token_stats.where((F.col("length") > 1) & (n_unresolved_segments > 0))
    is_connected = F.col("circle").isNotNull() & (n_connected_segments > 0)
    segment_id = F.when(
        is_connected, -1 - F.pmod(family_hash, n_connected_segments)
    ).otherwise(F.pmod(family_hash, n_unresolved_segments))
    paired_segment_ids = F.sequence(
        F.when(is_connected, 0).otherwise(-n_connected_segments),
        n_unresolved_segments - 1,
    )
    segment_pairs = (
        join_large_lookup(entries, token_stats, "token", spread_by=["family"])
        .withColumns({"own": segment_id, "other": F.explode(paired_segment_ids)})
        .groupBy("token", F.least("own", "other"), F.greatest("own", "other"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("size", -F.col("reach"), "family"))
            ).alias("entries")
        )
    )
    return map_batches(
        segment_pairs.select("entries"),
        _scan_posting_lists,
        "left_family long, right_family long",
    ).distinct()
