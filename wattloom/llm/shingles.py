"""Compute each document's shingle set, filtered to shingles shared with another document and sorted rarest first.

Counting shingles is the only step of the similarity join that processes corpus-sized data, so it shuffles
eight bytes per shingle and no text. Documents are processed in *chunks*. A chunk sends each distinct
shingle once to the *bucket* that counts it, and buckets respond only for shared shingles. Even a passage
found in a third of all documents costs one posting per shingle and chunk, so group sizes stay bounded.
"""

import hashlib
import zlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    from_list_array,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_row_indices,
    sorted_unique,
    take_rows,
    to_list_array,
)
from wattloom.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    ColumnBatch,
    map_batches,
    map_groups,
    row_key,
    iter_text_slices,
)
from wattloom.llm.words import split_words, window_hashes
from wattloom.operators.joins import shuffle_partitions

# A posting packs a 52-bit shingle hash in the high bits and a chunk row index or a count in the low 12 bits.
ROW_BITS = 12
ROW_MASK = (1 << ROW_BITS) - 1
# A token packs a shingle's frequency class above its hash, so sorting tokens gives the global order.
HASH_BITS = 64 - ROW_BITS
HASH_MASK = (1 << HASH_BITS) - 1
# Below this limit, the frequency class is the exact document count. From here on it grows logarithmically.
EXACT_FREQUENCIES = 64
BUCKETS_PER_PARTITION = 4
# A task holds one bucket in memory at a time, so use at least one bucket per this many bytes of text.
BUCKET_TEXT_BYTES = 16 << 20
SIGNATURE_HASHES = 3


def _build_postings(texts: pa.Array, width: int) -> np.ndarray:
    """Return a chunk's sorted, distinct postings. A text with fewer than `width` words is a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes, lengths = words.hashes(), words.lengths
    shingles = [window_hashes(hashes, words.offsets, width)[0]]
    rows = [lengths_to_row_indices(np.maximum(lengths - width + 1, 0))]
    for length in np.unique(lengths[(lengths > 0) & (lengths < width)]):
        rows.append(np.flatnonzero(lengths == length))
        positions, offsets = take_rows(words.offsets, rows[-1])
        shingles.append(window_hashes(hashes[positions], offsets, length)[0])
    return sorted_unique(
        np.concatenate(shingles).view(np.int64) & ~ROW_MASK | np.concatenate(rows)
    )


def _emit_frequency_requests(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[ColumnBatch]:
    """Yield each chunk's per-bucket frequency requests, plus a metadata row (`note`) for reassembling the chunk.

    The cost of a chunk depends only on its own shingles, not on the number of buckets.
    """

    def get_bucket_ids(postings: np.ndarray) -> np.ndarray:
        return ((postings >> 32) + (1 << 31)) * n_buckets >> 32

    def split_by_bucket(postings: np.ndarray, buckets: np.ndarray) -> pa.ListArray:
        return to_list_array(
            postings,
            np.append(
                np.searchsorted(get_bucket_ids(postings), buckets), len(postings)
            ),
        )

    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[TEXT], max_rows=1 << ROW_BITS)
    )
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        postings = _build_postings(chunk[TEXT], width)
        shingles, counts = np.unique(postings & ~ROW_MASK, return_counts=True)
        is_single = np.repeat(counts == 1, counts)
        bucket_ids = sorted_unique(get_bucket_ids(shingles))
        yield {
            "chunk": np.full(len(bucket_ids), chunk_id),
            "bucket": bucket_ids,
            "single": split_by_bucket(postings[is_single], bucket_ids),
            "repeated": split_by_bucket(
                (shingles | counts - 1)[counts > 1], bucket_ids
            ),
            "note": [None] * len(bucket_ids),
        }
        metadata = {
            DOC_ID: chunk[DOC_ID].to_pylist(),
            ROW_KEY: chunk[ROW_KEY].to_pylist(),
            "size": np.bincount(postings & ROW_MASK, minlength=len(chunk)),
            "repeated": postings[~is_single],
        }
        # Metadata rows are routed through separate buckets with negative ids.
        metadata_bucket = ~(zlib.crc32(chunk_id.to_bytes(8)) >> 1)
        yield {
            "chunk": [chunk_id],
            "bucket": [metadata_bucket],
            "single": [[]],
            "repeated": [[]],
            "note": [metadata],
        }


def _count_shingle_frequencies(questions: pa.Table) -> ColumnBatch:
    """Count a bucket's shingles and return the frequency classes of each chunk's shared shingles."""
    single, single_offsets = from_list_array(questions["single"])
    repeated, repeated_offsets = from_list_array(questions["repeated"])
    shingles, counts = np.unique(
        np.concatenate([single, repeated]) & ~ROW_MASK, return_counts=True
    )
    repeated_indices = np.searchsorted(shingles, repeated & ~ROW_MASK)
    np.add.at(counts, repeated_indices, repeated & ROW_MASK)
    classes = np.minimum(counts, EXACT_FREQUENCIES + np.frexp(counts)[1])
    is_shared, shared_indices = lookup_sorted(shingles[counts > 1], single & ~ROW_MASK)
    shared_offsets = lengths_to_offsets(is_shared)[single_offsets]
    return {
        "chunk": questions["chunk"],
        "single": to_list_array(single[is_shared], shared_offsets),
        "single_classes": to_list_array(
            classes[counts > 1][shared_indices].astype(np.int8), shared_offsets
        ),
        "repeated": to_list_array(
            repeated & ~ROW_MASK | classes[repeated_indices], repeated_offsets
        ),
        "note": questions["note"],
    }


def _assemble_documents(answers: pa.Table, threshold: Fraction) -> ColumnBatch:
    """Reassemble a chunk's documents with their shared tokens from the bucket responses."""
    metadata_rows = answers["note"].drop_null().combine_chunks()
    metadata = {
        name: metadata_rows.field(name).flatten() for name in metadata_rows.type.names
    }
    sizes = metadata["size"].to_numpy()
    repeated = metadata["repeated"].to_numpy()
    class_lookup = np.sort(from_list_array(answers["repeated"])[0])
    repeated_classes = (
        class_lookup[np.searchsorted(class_lookup, repeated & ~ROW_MASK)] & ROW_MASK
    )
    postings = np.concatenate([from_list_array(answers["single"])[0], repeated])
    classes = np.concatenate(
        [from_list_array(answers["single_classes"])[0], repeated_classes]
    )

    rows = postings & ROW_MASK
    tokens = (classes << HASH_BITS | postings >> ROW_BITS & HASH_MASK)[
        np.argsort(rows.astype(np.int16), stable=True)
    ]
    n_shared = np.bincount(rows, minlength=len(sizes))
    offsets = lengths_to_offsets(n_shared)
    set_keys = metadata[ROW_KEY].to_pylist()
    token_sets = [None] * len(sizes)
    signatures = [None] * len(sizes)
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared * threshold.denominator >= sizes * threshold.numerator)
    ):
        token_sets[row] = np.sort(tokens[offsets[row] : offsets[row + 1]])
        signatures[row] = np.sort(token_sets[row] & HASH_MASK)[:SIGNATURE_HASHES]
        if n_shared[row] == sizes[row]:
            set_keys[row] = hashlib.blake2b(token_sets[row], digest_size=16).digest()
    return {
        **metadata,
        "set_key": set_keys,
        "tokens": token_sets,
        "signature": signatures,
    }


def bucket_count(docs: DataFrame) -> int:
    """Return a multiple of the shuffle partition count that bounds bucket size even with few partitions."""
    n_bytes = (
        docs.agg(F.sum(F.octet_length(F.col(TEXT).cast("string")))).first()[0] or 0
    )
    n_partitions = shuffle_partitions(docs)
    return n_partitions * max(
        BUCKETS_PER_PARTITION, -(-n_bytes // (BUCKET_TEXT_BYTES * n_partitions))
    )


def find_shared_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per input row: `doc_id`, `row_key`, `size`, `set_key`, `tokens` and `signature`.

    `size` counts all shingles in the set, and identical non-empty sets have the same `set_key`.
    `tokens` holds the shared shingles, or null if there are too few to reach a similarity of `threshold`
    with any other set. `signature` holds their smallest hashes, which tend to match for similar sets.

    Shingles are compared by 52-bit hashes, so for two sets of 10,000 shingles, the probability that a
    hash collision overcounts their overlap by one is 2 in 10^8.
    """
    id_type = docs.select(DOC_ID).dtypes[0][1]
    metadata_ddl = f"note struct<doc_id: array<{id_type}>, row_key: array<binary>, size: array<long>, repeated: array<long>>"
    # Sort so that a retried task produces the same chunks.
    texts_df = docs.select(
        DOC_ID, row_key().alias(ROW_KEY), F.col(TEXT).cast("string")
    ).sortWithinPartitions(ROW_KEY)
    requests_df = map_batches(
        texts_df,
        partial(_emit_frequency_requests, width=width, n_buckets=bucket_count(docs)),
        f"chunk long, bucket int, single array<long>, repeated array<long>, {metadata_ddl}",
    )
    responses_df = map_groups(
        requests_df.repartitionById(shuffle_partitions(docs), "bucket"),
        "bucket",
        _count_shingle_frequencies,
        f"chunk long, single array<long>, single_classes array<byte>, repeated array<long>, {metadata_ddl}",
    )
    return map_groups(
        responses_df,
        "chunk",
        partial(_assemble_documents, threshold=threshold),
        f"doc_id {id_type}, row_key binary, size long, set_key binary, tokens array<long>, signature array<long>",
    )
