"""Write and read WARC archives of web pages, with payload deduplication and recovery from corrupt files."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.llm.documents import (
    SLICE_BYTES,
    ColumnBatch,
    map_batches,
    iter_text_slices,
)
from wattloom.llm.files import create_output_dir, open_file, publishing
from wattloom.llm.warc_records import (
    BLANK_LINE,
    GZIP_WINDOW,
    WarcEntry,
    format_record,
    salvage_records,
    sha1_base32,
)
from wattloom.operators.joins import (
    fits_broadcast,
    shuffle_partitions,
    repartition_for_parallelism,
)
from wattloom.sources.storage import materialize, write_table

FILE_BYTES = 1 << 30
MAX_RECORD_BYTES = 1 << 30
COMPRESSION_LEVEL = 3
# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
ENTRY_COLUMNS = {
    "path": "string",
    "offset": "long",
    "length": "long",
    "problem": "string",
    "record_type": "string",
    "fields": "map<string, string>",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return format_record(
        fields,
        HTTP_HEADER.format(len(payload)).encode() + (b"" if original else payload),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    file_bytes: int,
) -> Iterator[ColumnBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    records = (_format_page_record(page, date) for page in pages)
    if compress:
        records = (
            zlib.compress(record, COMPRESSION_LEVEL, GZIP_WINDOW) for record in records
        )
    for file_index, first_record in enumerate(records):
        file_name = f"part-{TaskContext.get().partitionId():08d}-{file_index:04d}.warc{'.gz' if compress else ''}"
        n_records = n_bytes = 0
        with publishing(f"{folder}/{file_name}") as stream:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                if n_bytes >= file_bytes:
                    break
        yield {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}


def _with_revisit_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the payload digest as `content` and, for duplicate payloads, the id and URL of the `original` page.

    If the originals are too large to broadcast, the join is salted to spread a hot payload across all tasks.
    Each original is replicated only to the salts its pages use, which are collected in the same aggregation.
    """
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(shuffle_partitions(pages)))
    pages = pages.withColumns(
        {"content": F.unhex(F.sha2("payload", 256)), "salt": salt}
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            original, F.count("*").alias("copies"), F.collect_set("salt").alias("salts")
        )
        .where(F.col("copies") > 1)
    )
    originals = materialize(duplicates, "originals")
    if fits_broadcast(originals):
        return pages.join(
            F.broadcast(originals.select("content", "original")), "content", "left"
        )
    salted_originals = originals.select(
        "content", "original", F.explode("salts").alias("salt")
    )
    return pages.join(salted_originals, ["content", "salt"], "left")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return a manifest of the files written.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes the
    response record and the others become revisit records. Only digests are shuffled to find duplicates,
    and if the duplicates are few enough to broadcast, pages are written without a shuffle.

    Each record is a separate gzip member, and files roll over at `file_bytes`. `folder` must be empty or
    not yet exist. Null HTML is written as an empty payload and a null URL as `about:blank`. Control
    characters in URLs are percent-encoded. Null ids sort lowest. Rows tied for the highest id are all
    written as responses, and duplicate rows share a record id. Empty input produces no archives. Other
    columns are ignored.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = _with_revisit_refs(pages, min_revisit_bytes)
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    # Sort so that a retried task writes identical files.
    pages = pages.sortWithinPartitions("page_id", "url", "content")
    manifest = map_batches(
        pages.select("page_id", "url", "payload", original.alias("original")),
        partial(
            _write_files,
            folder=folder,
            date=date,
            compress=compress,
            file_bytes=file_bytes,
        ),
        "file string, n_records long, n_bytes long",
    )
    return write_table(manifest, f"{folder}/files")


def _describe_entry(entry: WarcEntry) -> dict:
    """Extract a record's type and payload. Revisits have no payload, so their size and digest come from headers."""
    fields = entry.fields
    http_header = b""
    payload = entry.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = entry.block.partition(BLANK_LINE)
    metadata = {"record_type": fields["warc-type"], "fields": list(fields.items())}
    if fields["warc-type"] != "revisit":
        return metadata | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }
    size_match = re.search(rb"(?im)^content-length: *(\d{1,18})\s*$", http_header)
    digest_match = re.fullmatch(
        r"(?i)sha1:([a-z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    return metadata | {
        "payload_bytes": size_match and int(size_match[1]),
        "payload_digest": digest_match and digest_match[1].upper(),
    }


def _iter_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
    return chain.from_iterable(
        zip(*batch.select(["uri", "start", "stop"]).to_pydict().values())
        for batch in batches
    )


def _find_record_boundaries(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[ColumnBatch]:
    for uri, start, stop in _iter_splits(batches):
        with open_file(unquote(uri)) as stream:
            records = (
                entry
                for entry in salvage_records(stream, max_record_bytes, start, stop)
                if entry.fields
            )
            boundary = max(
                (record.offset + record.length for record in records), default=0
            )
        yield {"uri": [uri], "cut": [stop], "seam": [boundary]}


def _split_at_record_boundaries(
    files: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split files into byte ranges aligned to record boundaries, so that no record or gap spans two splits.

    Each task scans a fixed-size chunk for the end of its last record. A chunk inside a record may find only
    records of an archive nested in that payload. These end before a boundary found earlier and are ignored.
    """
    chunk_bytes = F.lit(split_bytes).cast("long")
    chunks = files.select(
        "uri",
        F.explode(
            F.sequence(chunk_bytes, F.col("length") - chunk_bytes, chunk_bytes)
        ).alias("stop"),
    )
    boundaries = map_batches(
        repartition_for_parallelism(
            chunks.withColumn("start", F.col("stop") - chunk_bytes)
        ),
        partial(_find_record_boundaries, max_record_bytes=max_record_bytes),
        "uri string, cut long, seam long",
    )
    file_window = Window.partitionBy("uri").orderBy("cut")
    return (
        boundaries.union(files.select("uri", "length", "length"))
        .withColumn("stop", F.max("seam").over(file_window))
        .select(
            "uri", F.lag("stop", default=0).over(file_window).alias("start"), "stop"
        )
        .where(F.col("start") < F.col("stop"))
    )


def _read_splits(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[ColumnBatch]:
    rows, n_bytes = [], 0
    for uri, start, stop in _iter_splits(batches):
        with open_file(path := unquote(uri)) as stream:
            for entry in salvage_records(stream, max_record_bytes, start, stop):
                if entry.offset + entry.length > stop:
                    raise ValueError(
                        f"intact records overlap at byte {stop} of {path}: read it without splitting"
                    )
                rows.append(
                    {
                        "path": path,
                        **entry._asdict(),
                        **(_describe_entry(entry) if entry.fields else {}),
                    }
                )
                n_bytes += entry.length + len(entry.block or b"")
                if n_bytes >= SLICE_BYTES:
                    yield {
                        name: [row.get(name) for row in rows] for name in ENTRY_COLUMNS
                    }
                    rows, n_bytes = [], 0
    yield {name: [row.get(name) for row in rows] for name in ENTRY_COLUMNS}


def read_warc(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder`, returning one row per valid record or corrupt gap.

    All rows have `path`, `offset` and `length`, and together they cover every byte. For a gap, `problem` is
    the first error found. Records have a null `problem`, plus `record_type`, the header `fields`, `payload`,
    `payload_bytes`, the base32 SHA-1 `payload_digest` and `url`. Records written by `write_warc` also have
    `page_id` and `refers_to`.

    Each task streams one file at a time, record by record. A record or gzip member larger than
    `max_record_bytes`, such as a decompression bomb, is reported as a gap. Empty files produce no rows.

    Files of at least twice `split_bytes` are split across tasks, which costs an extra pass to find record
    boundaries but returns the same rows. If a payload contains a forged record that extends past the
    enclosing record and misaligns a split, the job fails rather than returning any byte twice.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    read_options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = (
        spark.read.format("binaryFile")
        .options(**read_options)
        .load(folder)
        .selectExpr("path AS uri", "length")
    )
    is_large = F.col("length") >= 2 * split_bytes
    small_files = files.where(~is_large).selectExpr(
        "uri", "0L AS start", "length AS stop"
    )
    splits = small_files.union(
        repartition_for_parallelism(
            _split_at_record_boundaries(
                files.where(is_large), split_bytes, max_record_bytes
            )
        )
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in ENTRY_COLUMNS.items())
    fields = F.col("fields")
    return map_batches(
        splits, partial(_read_splits, max_record_bytes=max_record_bytes), schema
    ).withColumns(
        {
            "url": fields["warc-target-uri"],
            "page_id": fields["warc-page-id"].try_cast("long"),
            "refers_to": fields["warc-refers-to-page-id"].try_cast("long"),
        }
    )


def salvage_warc(
    spark: SparkSession, archive_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read archives once and write them to `<folder>/status=recovered` and `<folder>/status=quarantined`.

    Returns the recovered records and a log of the unrecoverable byte ranges.
    """
    create_output_dir(spark, folder)
    status = F.when(F.col("problem").isNull(), "recovered").otherwise("quarantined")
    entries = write_table(
        read_warc(spark, archive_dir).withColumn("status", status), folder, "status"
    )
    gaps = entries.where(F.col("status") == "quarantined").select(
        "path", "offset", "length", "problem"
    )
    return entries.where(F.col("status") == "recovered").drop("status", "problem"), gaps
