"""Clustering of stations by the time-of-day distribution of their anomalies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.columns import all_not_null
from latewatch.operators.ranking import top
from latewatch.workspace import checkpoint

_BLOCK_HOURS = 4
_BLOCKS = range(24 // _BLOCK_HOURS)
_MAX_INIT_ATTEMPTS = 10
_MAX_ITERATIONS = 500


def anomaly_profiles(scored_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return each mapped station's anomaly count and the fraction in each four-hour block."""
    block = F.floor(F.hour("ts") / _BLOCK_HOURS)
    fractions = F.array(*(F.count_if(block == i) / F.count("*") for i in _BLOCKS))
    return (
        scored_df.filter("is_anomaly")
        .filter(all_not_null("ts"))
        .groupBy("station")
        .agg(F.count("*").alias("anomalies"), fractions.alias("profile"))
        .join(stations_df.select("station"), "station")
    )


def cluster_profiles(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each station's k-means ``cluster`` and its Euclidean ``distance`` from the centroid."""
    clustered_df = _assign_clusters(checkpoint(profiles_df), num_clusters)
    centroid = F.array(*(F.avg(F.col("profile")[i]) for i in _BLOCKS))
    centroids_df = clustered_df.groupBy("cluster").agg(centroid.alias("centre"))
    distance = F.sqrt(
        sum((F.col("profile")[i] - F.col("centre")[i]) ** 2 for i in _BLOCKS)
    )
    return clustered_df.join(centroids_df, "cluster").select(
        *profiles_df.columns, "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    distinct_df = profiles_df.select("profile").distinct()
    if distinct_df.count() <= num_clusters:
        labels_df = top(distinct_df, num_clusters, ["profile"]).withColumn(
            "cluster", F.col("rank") - 1
        )
        return profiles_df.join(labels_df, "profile")

    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    features_df = features_df.sortWithinPartitions("station")
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for seed in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS)
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        nonempty_sizes = [size for size in model.summary.clusterSizes if size]
        if (
            len(nonempty_sizes) == num_clusters
            and model.summary.numIter < _MAX_ITERATIONS
        ):
            return checkpoint(model.transform(features_df).drop("features"))
    raise RuntimeError(
        f"k-means did not settle on {num_clusters} clusters in {_MAX_INIT_ATTEMPTS} starts."
    )
