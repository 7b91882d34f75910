"""WARC round trips, and salvage of archives with damage that is made up for the tests."""

import base64
import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import prose
from tests.support import row_multiset
from wattloom.llm.warc import read_warc, salvage_warc, write_warc
from wattloom.llm.warc_records import READ_BYTES, format_record, salvage_records

PAGES_SCHEMA = "page_id long, url string, html string"
URL = "http://a.example/"


def make_record(block: bytes) -> bytes:
    return format_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:x>",
            "WARC-Date": "2024-03-09",
        },
        block,
    )


def recover_records(data: bytes, max_bytes: int = 1 << 20) -> list:
    entries = list(salvage_records(io.BytesIO(data), max_bytes))
    byte_ranges = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [offset for offset, _ in byte_ranges] + [len(data)] == [0] + [
        offset + length for offset, length in byte_ranges
    ]
    return [entry.problem or entry.block for entry in entries]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, corpus, tmp_path, compress
):
    nested_record = make_record(b"inner").decode()
    long_text = prose(1, 200_000, "lé")
    expected = {
        (1, URL, "é"): ("revisit", 9),
        (9, None, "é"): ("response", None),
        (None, URL, "é"): ("revisit", 9),
        (2, "a b\r\nWARC-Type: x", None): ("revisit", 3),
        (3, URL, ""): ("response", None),
        (4, URL, nested_record): ("response", None),
        (None, "", long_text): ("response", None),
    }
    pages = [*expected, (9, None, "é")]
    output_dir = tmp_path / "with space"
    files_df = write_warc(
        corpus(pages, PAGES_SCHEMA), str(output_dir), compress=compress, file_bytes=600
    )
    assert files_df.count() == len(list(output_dir.glob("*.warc*"))) > 2
    rows = read_warc(spark, str(output_dir)).collect()

    def summarize_page(page_id, _, html):
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    actual = row_multiset(
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in rows
    )
    assert actual == row_multiset(
        (*summarize_page(*page), *expected[page]) for page in pages
    )
    assert {row.payload for row in rows} == {
        None,
        b"",
        "é".encode(),
        nested_record.encode(),
        long_text.encode(),
    }
    assert {row.url for row in rows} == {
        URL,
        "about:blank",
        "a%20b%0D%0AWARC-Type:%20x",
    }
    page_id_by_record_id = {
        row.fields["warc-record-id"]: row.page_id
        for row in rows
        if row.record_type == "response"
    }
    assert all(
        page_id_by_record_id[row.fields["warc-refers-to"]] == row.refers_to
        for row in rows
        if row.refers_to
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, corpus, tmp_path):
    pages_df = corpus(
        [(1, URL, "ab"), (2, URL, "ab"), (3, URL, "abc"), (4, URL, "abc")], PAGES_SCHEMA
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    references_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert row_multiset(references_df) == row_multiset(
        [(1, None), (2, None), (3, 4), (4, None)]
    )


def test_empty_input_writes_no_records(spark, corpus, tmp_path):
    assert write_warc(corpus([], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 3),
    st.floats(0, 0.999),
    st.integers(0, 300),
    st.binary(max_size=30),
)
def test_corrupt_record_does_not_affect_other_records(
    compress, corrupt_index, relative_offset, n_deleted, noise
):
    blocks = [prose(i, 30).encode() for i in range(4)]
    records = [
        gzip.compress(make_record(block)) if compress else make_record(block)
        for block in blocks
    ]
    start = int(relative_offset * len(records[corrupt_index]))
    records[corrupt_index] = (
        records[corrupt_index][:start]
        + noise
        + records[corrupt_index][start + n_deleted :]
    )
    recovered = [
        entry
        for entry in recover_records(b"".join(records))
        if isinstance(entry, bytes)
    ]
    assert recovered in (blocks, blocks[:corrupt_index] + blocks[corrupt_index + 1 :])


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_record(b"12345").replace(b"Length: 5", b"Length: 50"), "bad_length"),
        (make_record(b"12345").replace(b"Length: 5", b"Length: 5000"), "truncated"),
        (make_record(b"12345").replace(b"12345", b"54321"), "bad_digest"),
        (make_record(b"12345")[:25], "bad_header"),
        (gzip.compress(make_record(b"12345"))[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(make_record(bytes(1 << 21))), "too_large"),
        (b"xWARC/1.0\r\n\x1f\x8b\x08".ljust(READ_BYTES + 8), "bad_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_validation_check(damaged, problem):
    assert recover_records(make_record(b"first") + damaged + make_record(b"last")) == [
        b"first",
        problem,
        b"last",
    ]


def test_gzip_member_can_contain_multiple_records():
    assert recover_records(
        gzip.compress(make_record(b"a") + make_record(b"b")) + make_record(b"c")[:-1]
    ) == [b"a", b"b", "truncated"]


def test_salvage_returns_recovered_records_and_gaps(spark, tmp_path):
    (tmp_path / "in").mkdir()
    member = gzip.compress(make_record(b"kept"))
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        member + b"noise" + member + member[:20]
    )
    (tmp_path / "in" / "b.warc").touch()
    records_df, gaps_df = salvage_warc(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert row_multiset(records_df.select("offset", "payload")) == row_multiset(
        [(0, b"kept"), (len(member) + 5, b"kept")]
    )
    assert row_multiset(gaps_df.drop("path")) == row_multiset(
        [(len(member), 5, "bad_version_line"), (2 * len(member) + 5, 20, "truncated")]
    )


@pytest.mark.parametrize("split_bytes", [97, 1500])
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    plain_records = [make_record(prose(i, 5 + 7 * i).encode()) for i in range(12)]
    gzipped_records = list(map(gzip.compress, plain_records))
    nested_archives = {
        "a.warc": make_record(b"".join(plain_records)),
        "b c.warc.gz": gzip.compress(make_record(b"".join(gzipped_records)), 0),
    }
    for (name, archive), records in zip(
        nested_archives.items(), (plain_records, gzipped_records)
    ):
        chunks = [
            b"noise",
            *records[:4],
            archive,
            bytes(4000),
            *records[4:8],
            records[8][:-30],
            archive,
            *records[9:],
            b"W",
        ]
        (tmp_path / name).write_bytes(b"".join(chunks))
    (tmp_path / "noise.warc").write_bytes(bytes(5000))
    (tmp_path / "small.warc").write_bytes(make_record(b""))

    columns = ["path", "offset", "length", "problem", "payload_digest"]
    whole_file_rows = read_warc(spark, str(tmp_path)).select(columns).collect()
    split_rows = (
        read_warc(spark, str(tmp_path), split_bytes=split_bytes)
        .select(*columns, F.spark_partition_id())
        .collect()
    )
    assert row_multiset(row[:-1] for row in split_rows) == row_multiset(whole_file_rows)
    assert row_multiset((row.problem is None,) for row in whole_file_rows) == {
        (True,): 2 * 13 + 1,
        (False,): 2 * 4 + 1,
    }
    assert len({row[-1] for row in split_rows if row.path.endswith("/a.warc")}) > 1


def test_split_read_fails_when_forged_record_misaligns_split_boundary(spark, tmp_path):
    second_record = make_record(b"\r\n\r\n" + bytes(2000))
    forged_length = len(b"\r\n\r\n") + second_record.index(b"\r\n\r\n\x00")
    forged_header = (
        b"WARC/1.1\r\nWARC-Type: a\r\nWARC-Record-ID: b\r\nWARC-Date: c\r\nContent-Length: %d\r\n\r\n"
        % forged_length
    )
    first_record = make_record(bytes(5000) + forged_header)
    (tmp_path / "a.warc").write_bytes(first_record + second_record)
    assert read_warc(spark, str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="intact records overlap"):
        read_warc(spark, str(tmp_path), split_bytes=len(first_record) // 3).collect()
