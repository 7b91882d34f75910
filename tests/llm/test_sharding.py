"""Tests for extendible hash sharding, checked against a reference that splits one bucket at a time."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset
from wattloom.llm.sharding import (
    HASH_BITS,
    build_directory,
    row_bytes,
    row_hash,
    write_shards,
)

MAX_SHARD_BYTES = 3000
ROWS = [
    (doc_id, prose(doc_id if doc_id % 3 else 0, 1 + doc_id % 40))
    for doc_id in range(400)
]


def split(rows: list[tuple], depth: int = 0) -> list[tuple]:
    """Append a shard ID to each (hash, size) row by recursively splitting oversized buckets."""
    if (
        sum(size for _, size in rows) <= MAX_SHARD_BYTES
        or len({hash_value for hash_value, _ in rows}) == 1
    ):
        return [
            (hash_value, size, 1 << depth | hash_value >> HASH_BITS - depth)
            for hash_value, size in rows
        ]
    child_buckets = (
        [row for row in rows if row[0] >> HASH_BITS - depth - 1 & 1 == bit]
        for bit in (0, 1)
    )
    return [
        assignment
        for bucket in child_buckets
        for assignment in split(bucket, depth + 1)
    ]


def test_splits_only_oversized_buckets_and_writes_all_rows(corpus, tmp_path):
    docs_df = corpus(ROWS + EDGE_CASE_TEXTS)
    shards_df, directory_df = write_shards(docs_df, str(tmp_path), MAX_SHARD_BYTES)
    assert row_multiset(shards_df.drop("shard")) == row_multiset(docs_df.drop("shard"))
    assignments_df = shards_df.select(row_hash(), row_bytes().alias("size"), "shard")
    assert row_multiset(assignments_df) == row_multiset(
        split(docs_df.select(row_hash(), row_bytes()).collect())
    )
    assert row_multiset(directory_df.select("shard", "n_bytes")) == row_multiset(
        assignments_df.groupBy("shard").sum("size")
    )
    assert row_multiset(
        directory_df.where(f"n_bytes > {MAX_SHARD_BYTES} OR oversized").select(
            "n_rows", "oversized"
        )
    ) == {(1, True): 2}
    assert len(list((tmp_path / "shards").glob("shard=*"))) == directory_df.count()


def test_adding_rows_only_splits_existing_shards(corpus):
    before, after = (
        set(build_directory(corpus(rows), MAX_SHARD_BYTES)["shard"].to_pylist())
        for rows in (ROWS[:300], ROWS)
    )
    assert before & after and after - before
    assert all(
        any(shard >> bits in before for bits in range(HASH_BITS)) for shard in after
    )


def test_bucket_at_exact_size_limit_is_not_split(corpus):
    docs_df = corpus([(1, "é"), (2, None)])
    assert [len(build_directory(docs_df, limit)) for limit in (18, 17)] == [1, 2]


def test_rejects_too_many_shards_and_existing_output(corpus, tmp_path):
    with pytest.raises(ValueError, match="more than 4"):
        build_directory(corpus(ROWS), MAX_SHARD_BYTES, max_shards=4)
    assert all(df.isEmpty() for df in write_shards(corpus([]), str(tmp_path)))
    with pytest.raises(FileExistsError):
        write_shards(corpus([]), str(tmp_path))
