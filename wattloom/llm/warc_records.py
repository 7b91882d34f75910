"""Serialize and parse WARC records (ISO 28500), including recovery of valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
RECORD_START_BYTES = len(b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
MAX_HEADER_BYTES = 1 << 24
READ_BYTES = 1 << 14


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


class WarcEntry(NamedTuple):
    """A byte range of a file: a record with fields keyed by lowercase name, or a corrupt gap with its first error."""

    offset: int
    length: int
    fields: dict[str, str] | None = None
    block: bytes | None = None
    problem: str | None = None


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + BLANK_LINE


def digest_matches(expected_digest: str | None, data: bytes) -> bool:
    """Check a base32 or hex digest field against the data. Missing digests and unknown algorithms always pass."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not line.endswith(b"\r\n") or (
            ":" not in text and not (name and text[0] in " \t")
        ):
            raise CorruptRecordError("bad_header")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as a duplicate required field.
        if name in fields and name in REQUIRED_FIELDS:
            raise CorruptRecordError("bad_header")
        fields[name] = value.strip(" \t\r\n")
    if not fields.keys() >= REQUIRED_FIELDS or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _read_record(
    stream: BinaryIO, stream_size: int, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    if not VERSION_LINE.fullmatch(stream.read(RECORD_START_BYTES)):
        raise CorruptRecordError("bad_version_line")
    fields = _read_fields(stream)
    length = int(fields["content-length"])
    if stream.tell() + length + len(BLANK_LINE) > stream_size:
        raise CorruptRecordError("truncated")
    if length > max_bytes:
        raise CorruptRecordError("too_large")
    block = stream.read(length)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("bad_length")
    if not digest_matches(fields.get("warc-block-digest"), block):
        raise CorruptRecordError("bad_digest")
    return fields, block


def _read_gzip_member(
    stream: BinaryIO, max_bytes: int
) -> list[tuple[dict[str, str], bytes]]:
    """Read all records in one gzip member. zlib verifies the member's checksum and length."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    member = io.BytesIO()
    while not decompressor.eof:
        if not (data := stream.read(READ_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            member.write(decompressor.decompress(data))
        except zlib.error as exc:
            raise CorruptRecordError("bad_gzip") from exc
        if member.tell() > max_bytes:
            raise CorruptRecordError("too_large")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    member_size = member.tell()
    member.seek(0)
    records = [_read_record(member, member_size, max_bytes)]
    while member.tell() < member_size:
        records.append(_read_record(member, member_size, max_bytes))
    return records


def _find_next_record_start(stream: BinaryIO, offset: int, stop: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or `stop` if there is none."""
    for start in range(offset, stop, READ_BYTES):
        stream.seek(start)
        match = RECORD_START.search(stream.read(READ_BYTES + RECORD_START_BYTES))
        if match and match.start() < READ_BYTES:
            return min(start + match.start(), stop)
    return stop


def salvage_records(
    stream: BinaryIO, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[WarcEntry]:
    """Yield the valid records of a plain or gzipped file and the corrupt gaps between them, covering every byte.

    After a validation failure, scanning resumes at the record's second byte, so an incorrect length cannot
    skip later records. Consecutive failures are merged into one gap. If `start` and `stop` are given, only
    records that begin in that range are read, and the last one is read in full.
    """
    stream_size = stream.seek(0, io.SEEK_END)
    offset, stop, gap = start, stream_size if stop is None else stop, None
    while offset < stop:
        stream.seek(offset)
        is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        stream.seek(offset)
        try:
            if is_gzip:
                records = _read_gzip_member(stream, max_record_bytes)
            else:
                records = [_read_record(stream, stream_size, max_record_bytes)]
        except CorruptRecordError as exc:
            gap = gap or WarcEntry(offset, 0, problem=str(exc))
            offset = _find_next_record_start(stream, offset + 1, stop)
            continue
        end = stream.tell()
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from (WarcEntry(offset, end - offset, *record) for record in records)
        offset, gap = end, None
    if gap:
        yield gap._replace(length=stop - gap.offset)
