"""Run pipeline stages over a corpus, checkpointing each one so that an interrupted run can resume."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.files import create_output_dir
from wattloom.operators.joins import estimated_bytes
from wattloom.sources import storage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def fingerprint_files(df: DataFrame) -> list[int]:
    """Return a hash of a table's file paths and their total size, without opening any file."""
    return [
        storage.listed_files(df).agg(F.bit_xor(F.xxhash64("path"))).first()[0],
        estimated_bytes(df),
    ]


def ensure_input_manifest(spark: SparkSession, folder: str, inputs: dict) -> None:
    """Write a manifest of `inputs` to an empty or new folder, or validate them against the existing manifest."""
    manifest_path = f"{folder}/_inputs.json"
    if (manifest := storage.read_json(spark, manifest_path)) is None:
        create_output_dir(spark, folder)
        storage.write_json(spark, manifest_path, inputs)
    elif changed_inputs := [
        name for name in inputs if manifest.get(name) != inputs[name]
    ]:
        raise ValueError(
            f"{folder} was begun with other {' and '.join(changed_inputs)}; that needs a new folder"
        )


def resolve_stage_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a stage's completed table, or else the first unused path: `<name>`, `<name>.1` and so on.

    Partial output from an interrupted write is neither read nor deleted.
    """
    attempt_paths = (
        f"{folder}/{name}.{attempt}" if attempt else f"{folder}/{name}"
        for attempt in count()
    )
    return next(
        path
        for path in attempt_paths
        if storage.is_write_complete(spark, path) or not storage.exists(spark, path)
    )


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], data_dir: str, folder: str
) -> DataFrame:
    """Run and write each incomplete stage using the previous stage's output, and return the final table."""
    spark = docs.sparkSession
    for name, stage in stages:
        path = resolve_stage_folder(spark, folder, name)
        if storage.is_write_complete(spark, path):
            docs = spark.read.parquet(path)
        else:
            docs = storage.write_table(stage(spark, docs, data_dir), path)
    return docs
