"""Utilities for tables and scratch directories on any Hadoop-compatible shared file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import product
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.session import new_session_with_conf

Result = TypeVar("Result")
Paths = str | Sequence[str]

CONCURRENT_ACTIONS = 8
# Override cluster defaults: overwrite all partitions and write the _SUCCESS marker that `is_write_complete` checks.
WHOLE_TABLE = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list. Raise if it is empty, since nothing would be loaded."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if not path_list:
        raise ValueError("the list of files is empty")
    return path_list


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves to the same location on executors."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _normalize_uri(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        ":///", ":/", file_system.makeQualified(hadoop_path).toUri().toString()
    ).rstrip("/")


def check_inputs_not_overwritten(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an input path equals or is nested under an output path, comparing normalized URIs."""
    for path, folder in product(inputs, outputs):
        if f"{_normalize_uri(spark, path)}/".startswith(
            f"{_normalize_uri(spark, folder)}/"
        ):
            raise ValueError(f"writing to {folder} would replace the input {path}")


def listed_files(rows: DataFrame) -> DataFrame:
    """Return the `path` of each input file of a DataFrame, using Spark's file listing without leaving the JVM.

    Zero-byte files are included, even though they produce no rows.
    """
    spark = rows.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    paths = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths.toDF(), spark).selectExpr(
        "replace(value, ':///', ':/') AS path"
    )


def list_hidden_files(spark: SparkSession, pattern: str) -> list[str]:
    """List files matching a glob that Spark's readers skip as hidden, excluding `_SUCCESS` and checksum files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = (
        file_system.globStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("[_.]*")
        )
        or []
    )
    paths = (status.getPath().toString() for status in statuses if status.isFile())
    return [path for path in paths if not path.endswith(("/_SUCCESS", ".crc"))]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def write_json(spark: SparkSession, path: str, note: object) -> None:
    """Write a small object to a JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    stream.write(json.dumps(note).encode())
    stream.close()


def read_json(spark: SparkSession, path: str) -> object:
    """Read a file written by `write_json`. Return `None` if it is missing or empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    content = stream.readAllBytes()
    stream.close()
    return json.loads(content or "null")


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the highest fully written version under `<folder>/versions`, or 0 if there is none."""
    versions = sorted(
        (int(name) for name in list_names(spark, f"{folder}/versions")), reverse=True
    )
    return next(
        (
            version
            for version in versions
            if is_write_complete(spark, f"{folder}/versions/{version}")
        ),
        0,
    )


def _remove_at_exit(spark: SparkSession, folder: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to a temporary directory."""
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(
        _remove_at_exit(spark, f"file:{tempfile.mkdtemp(prefix='wattloom-')}")
    )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`. It is removed when the application ends."""
    folder = f"{_get_scratch_root(spark)}/wattloom-{label}-{uuid.uuid4().hex}"
    ensure_folder(spark, folder)
    return _remove_at_exit(spark, folder)


@contextmanager
def folder_kept_on_failure(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create the directory `<prefix>.<random>` and delete it only if the `with` block succeeds."""
    folder = f"{prefix}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    yield folder
    file_system.delete(hadoop_path, True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    return spark.createDataFrame([], schema).limit(0)


def create_string_df(
    spark: SparkSession, name: str, values: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame with a single string column and size statistics known to Spark."""
    return spark.createDataFrame(pa.table({name: pa.array(values, pa.string())}))


def cluster_for_write(
    rows: DataFrame, partition_col: str, *sort_cols: str
) -> DataFrame:
    """Rebalance and sort for a partitioned write: small partitions get one file, large ones are split across tasks."""
    return rows.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, *sort_cols
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    rows.write.options(**WHOLE_TABLE).parquet(path, "overwrite", partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written_df.select([f"`{name.replace('`', '``')}`" for name in rows.columns])
        if partition_by
        else written_df
    )


def write_output(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Call `write_table` on a user-supplied path, raising if that would overwrite an input file of `rows`."""
    is_overwritten = F.concat("path", F.lit("/")).startswith(
        f"{_normalize_uri(rows.sparkSession, path)}/"
    )
    if source := listed_files(rows).where(is_overwritten).first():
        raise ValueError(f"writing to {path} would replace the input {source.path}")
    return write_table(rows, path, partition_by)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to a scratch table, so it is computed once and survives executor loss."""
    return write_table(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_and_release(rows: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but delete the shuffle files immediately instead of waiting for garbage collection."""
    spark = rows.sparkSession
    view = f"wattloom_{uuid.uuid4().hex}"
    folder = create_scratch_folder(spark, label)
    cleanup_session = new_session_with_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    rows.createGlobalTempView(view)
    try:
        write_table(
            cleanup_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
            ),
            folder,
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_most: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool to keep the cluster utilized."""
    with ThreadPoolExecutor(min(max(at_most, 1), CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
