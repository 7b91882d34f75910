"""Restartable end-to-end pipeline from settlement files to forecasts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.jobs import datasets, forecasting
from wattloom.operators.joins import estimated_bytes, union_by_name
from wattloom.operators.reshape import as_readings, unpivot_hours
from wattloom.operators.rollup import MEASURES
from wattloom.operators.studies import split_study_sets
from wattloom.schemas import FEATURES
from wattloom.sources import storage, wide_csv
from wattloom.sources.landing import TextFiles
from wattloom.sources.tables import MarketTables

INPUT_TABLES = (
    "unit_metadata",
    "studies",
    "exclude_periods",
    *(MEASURES[name].table for name in FEATURES),
)


def _check_inputs_unchanged(
    spark: SparkSession, wide_files: storage.Paths, tables: MarketTables, folder: str
) -> None:
    """Save a fingerprint of the inputs on the first run, and raise if it differs on a later run.

    The fingerprint covers the paths and modification times of the settlement files, and the file paths
    and sizes of the input tables.
    """
    input_dfs = tables.open(*INPUT_TABLES)
    files = union_by_name(
        [
            TextFiles.open(spark, wide_files).filled(),
            *map(storage.listed_files, input_dfs),
        ]
    )
    fingerprint = [
        files.agg(F.bit_xor(F.xxhash64("path", "modified_at"))).first()[0],
        *map(estimated_bytes, input_dfs),
    ]
    if (saved_fingerprint := storage.read_json(spark, f"{folder}/inputs.json")) is None:
        storage.write_json(spark, f"{folder}/inputs.json", fingerprint)
    elif saved_fingerprint != fingerprint:
        raise ValueError(
            f"{folder} holds the work on other inputs; new inputs need a new folder"
        )


def forecast_from_settlements(
    spark: SparkSession,
    wide_files: storage.Paths,
    tables: MarketTables,
    folder: str,
    multi_line: bool = False,
) -> DataFrame:
    """Write `series`, `features`, `sets`, `models` and `forecasts` under `folder`, and return the forecasts.

    Settled output from `wide_files` replaces telemetry; the other inputs come from `tables`.
    Malformed rows are written to `quarantine`. A rerun on the same folder skips completed stages and
    recomputes incomplete ones. Raises ValueError if the input files have changed since the first run.
    """
    storage.check_inputs_not_overwritten(
        spark, storage.to_path_list(wide_files), [folder]
    )
    _check_inputs_unchanged(spark, wide_files, tables, folder)

    def load_or_run_stage(name: str, write_fn: Callable[[str], DataFrame]) -> DataFrame:
        path = f"{folder}/{name}"
        return (
            spark.read.parquet(path)
            if storage.is_write_complete(spark, path)
            else write_fn(path)
        )

    def write_series(path: str) -> DataFrame:
        parsed = wide_csv.read_wide_csv(spark, wide_files, multi_line)
        with storage.cached(parsed.lines):
            storage.write_table(parsed.rejected, f"{folder}/quarantine")
            return storage.write_table(
                as_readings(unpivot_hours(parsed.accepted)), path
            )

    def write_sets(path: str) -> DataFrame:
        return storage.write_table(
            split_study_sets(
                hourly_features, *tables.open("studies", "exclude_periods")
            ),
            path,
        )

    series = load_or_run_stage("series", write_series)
    hourly_features = load_or_run_stage(
        "features",
        lambda path: datasets.write_features(tables.replace(actuals=series), path),
    )
    study_sets = load_or_run_stage("sets", write_sets)
    if not forecasting.has_models(spark, f"{folder}/models"):
        forecasting.train_models(study_sets, f"{folder}/models")
    return load_or_run_stage(
        "forecasts",
        lambda path: forecasting.forecast(study_sets, f"{folder}/models", path),
    )
