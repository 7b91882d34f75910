"""Write the input datasets for the modelling jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.values import ColumnOrName, normalize_name
from wattloom.operators.features import build_hourly_features
from wattloom.operators.scaling import apply_scaling, fit_scaling
from wattloom.operators.scope import SubstationNames
from wattloom.operators.studies import SET_NAME, is_train, build_study_sets
from wattloom.schemas import FEATURES, STUDY, SUBSTATION, TIME, TOTAL
from wattloom.sources import storage
from wattloom.sources.deliveries import validate_files
from wattloom.sources.feeds import FEEDS
from wattloom.sources.partitioned import estimate_bucket_count
from wattloom.sources.storage import Paths, to_path_list
from wattloom.sources.tables import MarketTables

# Partitioning by substation would create millions of small files, so substations are hashed into buckets.
BUCKET_BYTES = 256 << 20
TRAINING_INPUT_SCHEMA = f"{TIME} timestamp_ntz, {SUBSTATION} string, {TOTAL} double, zonal_demand double, zonal_lmp double, bucket bigint"


def _bucket_id(substation: ColumnOrName, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(substation), F.lit(n_buckets))


def write_training_inputs(
    tables: MarketTables,
    names: SubstationNames,
    path: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write output, zonal demand and zonal price for the given substations, for use by `read_substation`.

    Substations are hashed into `n_buckets` partitions. By default, the bucket count is estimated from
    the size of the telemetry. It is saved with the table in `_layout.json`.
    """
    n_buckets = n_buckets or estimate_bucket_count(tables.actuals, BUCKET_BYTES)
    df = build_hourly_features(tables, ["zonal_demand", "zonal_lmp"], names)
    df = storage.cluster_for_write(
        df.withColumn("bucket", _bucket_id(SUBSTATION, n_buckets)), "bucket", SUBSTATION
    )
    written_df = storage.write_output(df, path, "bucket")
    storage.write_json(
        df.sparkSession, f"{path}/_layout.json", {"n_buckets": n_buckets}
    )
    return written_df.drop("bucket")


def read_substation(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one substation's training inputs, pruning the scan to its bucket partition and row groups."""
    if not (layout := storage.read_json(spark, f"{path}/_layout.json")):
        raise FileNotFoundError(f"{path} holds no finished training inputs")
    normalized_name = normalize_name(F.lit(name))
    df = (
        spark.read.schema(TRAINING_INPUT_SCHEMA)
        .parquet(path)
        .where(F.col(SUBSTATION) == normalized_name)
    )
    return df.where(
        F.col("bucket") == _bucket_id(normalized_name, layout["n_buckets"])
    ).drop("bucket")


def _read_feed_files(spark: SparkSession, feed: str, paths: Paths) -> DataFrame:
    paths = to_path_list(paths)
    if all(path.rstrip("/").endswith(".parquet") for path in paths):
        return spark.read.parquet(*paths)
    return validate_files(spark, paths, FEEDS[feed]).accepted


def write_training_inputs_from_files(
    spark: SparkSession,
    names: SubstationNames,
    path: str,
    *,
    metadata: Paths,
    actuals: Paths,
    zonal_demand: Paths,
    zonal_lmps: Paths,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load each feed from CSV files or `.parquet` tables and call `write_training_inputs`."""
    tables = MarketTables(
        spark,
        unit_metadata=_read_feed_files(spark, "metadata", metadata),
        actuals=_read_feed_files(spark, "actuals", actuals),
        zonal_demand=_read_feed_files(spark, "zonal_demand", zonal_demand),
        zonal_lmps=_read_feed_files(spark, "zonal_lmps", zonal_lmps),
    )
    return write_training_inputs(tables, names, path, n_buckets)


def write_features(tables: MarketTables, path: str) -> DataFrame:
    """Overwrite the hourly feature table at `path` and return it as read back from storage."""
    return storage.write_output(build_hourly_features(tables), path)


def write_train_test_sets(
    tables: MarketTables, path: str, split: bool = True
) -> DataFrame:
    """Write the rows for each study, partitioned into train and test sets if `split` is true."""
    return storage.write_output(
        build_study_sets(tables, split=split), path, SET_NAME if split else None
    )


def standardize(study_sets: DataFrame, statistics_path: str) -> DataFrame:
    """Fit and save feature scaling statistics on each study's training set, and return all rows scaled.

    To scale new data, use `apply_scaling(df, spark.read.parquet(statistics_path))`.
    """
    statistics = storage.write_output(
        fit_scaling(study_sets.where(is_train()), FEATURES), statistics_path
    )
    return apply_scaling(
        study_sets.select(STUDY, TIME, SET_NAME, *FEATURES), statistics
    )
