"""Task-side file I/O on the cluster's shared storage, for formats that Spark has no writer for."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from wattloom.sources.storage import list_names, ensure_folder, qualify_path
from wattloom.sources.task_files import resolve_arrow_path

BUFFER_BYTES = 1 << 20


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raises `FileExistsError` if it is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ensure_folder(spark, folder)
    return qualify_path(spark, folder)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path`, so a failed task leaves no partial file there."""
    file_system, final_path = resolve_arrow_path(path)
    temp_path = posixpath.join(
        posixpath.dirname(final_path), f".{uuid.uuid4().hex}.tmp"
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, final_path)


def open_file(path: str) -> io.BufferedReader:
    """Open a file for buffered, seekable reading."""
    file_system, resolved_path = resolve_arrow_path(path)
    return io.BufferedReader(file_system.open_input_file(resolved_path), BUFFER_BYTES)
