"""Cluster substations by their normalized average daily profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.schemas import SUBSTATION, TIME, TOTAL
from wattloom.sources import storage

# K-means converges to a local optimum, so fit with several seeds and keep the model with the lowest cost.
SEEDS = (1, 2, 3)


def build_daily_profiles(totals: DataFrame) -> DataFrame:
    """Compute each substation's mean total by hour of day, normalized by the largest absolute mean.

    Substations that are missing any of the 24 hours, or whose means are all 0, are dropped.
    """
    hourly_means = totals.groupBy(SUBSTATION, F.hour(TIME).alias("hour")).agg(
        F.avg(TOTAL).alias("mean"), F.count("*").alias("n")
    )
    return (
        hourly_means.groupBy(SUBSTATION)
        .agg(
            F.sum("n").alias("n_totals"),
            F.max(F.abs("mean")).alias("peak"),
            F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias(
                "means"
            ),
        )
        .where((F.size("means") == 24) & (F.col("peak") > 0))
        .select(
            SUBSTATION,
            "n_totals",
            F.transform("means", lambda mean: mean / F.col("peak")).alias("shape"),
        )
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("shape"))
    estimators = (
        KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster")
        for seed in SEEDS
    )
    models = storage.run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def cluster_daily_profiles(totals: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Return each substation's `cluster_no` and the Euclidean `distance` from its profile to the cluster centroid.

    Clusters are numbered in order of their minimum substation name. There are at most `n_clusters`
    centroids, so they are numbered in a single partition and broadcast.
    """
    assignments = _assign_clusters(
        storage.materialize(build_daily_profiles(totals), "shapes"), n_clusters
    )
    centroid = F.array(*(F.avg(F.col("shape")[hour]) for hour in range(24)))
    centroids = (
        assignments.groupBy("cluster")
        .agg(centroid.alias("centre"), F.min(SUBSTATION).alias("least_name"))
        .withColumn("cluster_no", F.row_number().over(Window.orderBy("least_name")))
    )
    diffs = F.zip_with("shape", "centre", lambda value, mean: value - mean)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return assignments.join(F.broadcast(centroids), "cluster").select(
        SUBSTATION, "n_totals", "cluster_no", distance.alias("distance")
    )
