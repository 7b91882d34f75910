"""Listing and reading delivered files in the landing zone.

A file under a `file_id=<n>` directory takes that ID. Any other file's ID is a hash of its path and
modification time, so a file that is resent under the same name counts as a new delivery.
"""

import codecs
import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import from_epoch_micros
from wattloom.operators.joins import repartition_for_parallelism, union_by_name
from wattloom.session import new_session_with_conf
from wattloom.sources import storage
from wattloom.sources.task_files import resolve_arrow_path

# An archive is unpacked into this many directories so that Spark can list them in parallel.
NUM_FILE_GROUPS = 40
READ_CHUNK_BYTES = 1 << 16
# Most deliveries are a few kilobytes. With the default open cost, Spark would create a task for every 32 files.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}
# A record ends at the first line feed outside quotes.
_CSV_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"|")++'


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]


def with_file_ids(files: DataFrame) -> DataFrame:
    """Derive `file_id` and `file_key` from `path` and `modified_at`. Scans filter files by `file_key`."""
    file_key = F.xxhash64("path", "modified_at")
    id_from_path = F.regexp_extract("path", r"/file_id=(-?\d+)/", 1).try_cast("bigint")
    return files.withColumns(
        {"file_id": F.coalesce(id_from_path, file_key), "file_key": file_key}
    )


def is_hidden_file() -> Column:
    """Check whether a file name starts with `_` or `.`, which marks an incomplete file that Spark skips."""
    return F.col("path").rlike(r"/[_.][^/]*$")


def split_lines(text_df: DataFrame, multi_line: bool = False) -> DataFrame:
    """Return each non-empty `line` of a text scan, with its file's `path` and `modified_at`.

    With `multi_line`, each input row is a whole file and a line may contain quoted line breaks.
    """
    value = F.col("value")
    records = F.explode(
        F.regexp_extract_all(
            F.regexp_replace(value, r"\A\ufeff", ""), F.lit(_CSV_RECORD_PATTERN), 0
        )
    )
    stripped_line = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    lines = text_df.select(
        *_file_metadata_columns(), (records if multi_line else value).alias("value")
    )
    return lines.select("path", "modified_at", stripped_line.alias("line")).where(
        F.col("line") != ""
    )


def _read_header_and_digest(
    path: str, compute_digest: bool
) -> tuple[bytes | None, str | None]:
    file_system, location = resolve_arrow_path(unquote(path))
    header, digest = None, hashlib.sha256()
    with io.BufferedReader(
        file_system.open_input_stream(location), READ_CHUNK_BYTES
    ) as stream:
        for line_number, line in enumerate(stream):
            digest.update(line)
            if (
                header := line.removeprefix(b"" if line_number else codecs.BOM_UTF8)
                .removesuffix(b"\n")
                .removesuffix(b"\r")
            ):
                break
        while compute_digest and (chunk := stream.read(READ_CHUNK_BYTES)):
            digest.update(chunk)
    return header or None, digest.hexdigest() if compute_digest else None


def with_headers(files: DataFrame, compute_digest: bool = False) -> DataFrame:
    """Add each file's first non-empty line, if any, as `header`.

    Tasks stop reading at the header unless `compute_digest` is set, in which case they stream the rest
    of the file to compute its SHA-256 `digest`. Hidden files are not opened.
    """

    @F.arrow_udf("header binary, digest string")
    def read_headers_udf(paths: pa.Array) -> pa.Array:
        results = [
            _read_header_and_digest(path, compute_digest) if path else (None, None)
            for path in paths.to_pylist()
        ]
        return pa.array(
            results, pa.struct({"header": pa.binary(), "digest": pa.string()})
        )

    header_info = read_headers_udf.asNondeterministic()(
        F.when(~is_hidden_file(), F.col("path"))
    )
    headers_df = repartition_for_parallelism(files, "path").withColumn(
        "found", header_info
    )
    return headers_df.select(
        *files.columns,
        F.col("found.header").cast("string").alias("header"),
        "found.digest",
    )


def with_feed_metadata(
    files: DataFrame, manifest: DataFrame | None = None
) -> DataFrame:
    """Add each file's `feed` and `delivered_at`.

    These default to the file's directory name and its modification time in UTC. A `manifest` row with
    the same `file_id` overrides them.
    """
    defaults = {
        "feed": F.regexp_extract("path", r"([^/]*)/(?:file_id=[^/]*/)?[^/]*$", 1),
        "delivered_at": from_epoch_micros(F.unix_micros("modified_at")),
    }
    if manifest is None:
        return files.withColumns(defaults)
    manifest_values = manifest.select("file_id", F.struct(*defaults).alias("stated"))
    overrides = {
        name: F.coalesce(f"stated.{name}", value) for name, value in defaults.items()
    }
    return (
        files.join(manifest_values, "file_id", "left")
        .withColumns(overrides)
        .drop("stated")
    )


@dataclass(frozen=True)
class TextFiles:
    """Text files read line by line. Large files are split across tasks, and compressed files are decompressed."""

    paths: list[str]
    listing: DataFrame
    scan: DataFrame
    multi_line: bool

    @classmethod
    def open(
        cls, spark: SparkSession, paths: storage.Paths, multi_line: bool = False
    ) -> "TextFiles":
        """List the given files, directories or globs. Files that arrive later are left for the next run."""
        spark = new_session_with_conf(spark, SMALL_FILES_CONF)
        paths = storage.to_path_list(paths)
        listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return cls(
            paths,
            listing,
            spark.read.text(paths, multi_line, "\n", recursiveFileLookup=True),
            multi_line,
        )

    def filled(self) -> DataFrame:
        """Return the non-empty files visible to Spark, with IDs from `with_file_ids`. No file is opened."""
        return with_file_ids(self.listing.select(_file_metadata_columns()))

    def all_files(self) -> DataFrame:
        """Like `filled`, but also include empty files, and hidden files in the paths and their subdirectories."""
        spark = self.scan.sparkSession
        patterns = (
            f"{path}{suffix}" for path in self.paths for suffix in ("", "/*", "/*/*")
        )
        hidden_paths = [
            path
            for pattern in patterns
            for path in storage.list_hidden_files(spark, pattern)
        ]
        listings = [
            self.listing.select(_file_metadata_columns()),
            storage.listed_files(self.listing),
        ]
        files = union_by_name(
            [*listings, storage.create_string_df(spark, "path", hidden_paths)]
            if hidden_paths
            else listings
        )
        return with_file_ids(
            files.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
        )

    def lines(self, file_keys: Iterable[int] | None = None) -> DataFrame:
        """Apply `split_lines` to all files, or only to `file_keys`. Spark prunes the others without opening them."""
        if file_keys is None:
            return split_lines(self.scan, self.multi_line)
        key_literals = ", ".join(f"{key}L" for key in file_keys)
        predicate = (
            f"xxhash64(_metadata.file_path, _metadata.file_modification_time) IN ({key_literals})"
            if key_literals
            else "false"
        )
        return split_lines(self.scan.where(predicate), self.multi_line)


def _write_text_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the CSV texts to one file per `place` subdirectory. Idempotent: a retried task rewrites the same files."""
    file_system, root = resolve_arrow_path(folder)
    rows = (
        row
        for batch in batches
        for row in zip(batch["place"].to_pylist(), batch["csv_text"])
    )
    for subdir, group in groupby(rows, itemgetter(0)):
        file_system.create_dir(f"{root}/{subdir}")
        with file_system.open_output_stream(
            f"{root}/{subdir}/delivery.csv", buffer_size=READ_CHUNK_BYTES
        ) as stream:
            for _, text in group:
                stream.write(text.as_buffer() or b"")
                stream.write(b"\n")
    yield from ()


def unpack_archive(feed_files: DataFrame, folder: str) -> None:
    """Write each `csv_text` of an archive table to its own file, under its `file_id` in a new directory.

    Tasks write directly to the final paths. Spark's writer would stage the files and then move them one by one.
    """
    spark = feed_files.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    storage.ensure_folder(spark, folder)
    subdir = F.format_string(
        "lot=%s/file_id=%s",
        F.pmod(F.xxhash64("file_id"), F.lit(NUM_FILE_GROUPS)),
        "file_id",
    )
    files = repartition_for_parallelism(
        feed_files.select(subdir.alias("place"), "csv_text"), "place"
    ).sortWithinPartitions("place")
    files.mapInArrow(
        partial(_write_text_files, storage.qualify_path(spark, folder)), "place string"
    ).collect()
