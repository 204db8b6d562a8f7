"""Cluster zones by their daily demand profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.errors import ConvergenceError
from hailfare.session import run_concurrently
from hailfare.storage.scratch import cached, materialize

# Seeded k-means is reproducible only if each partition gets the same rows in the same order.
_PARTITIONS = 4
_MAX_STEPS = 500


def build_daily_profiles(trips: DataFrame, min_trips: int = 24) -> DataFrame:
    """Compute the share of pickups in each hour of the day for zones with at least ``min_trips``."""
    hour = F.hour("pickup_time").alias("hour")
    hourly_counts = (
        trips.filter("pulocationid IS NOT NULL").groupBy("pulocationid", hour).count()
    )
    zones = hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trip_count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.coalesce(F.try_element_at("by_hour", h), F.lit(0))
        / F.col("trip_count"),
    )
    eligible_zones = zones.filter(F.col("trip_count") >= min_trips)
    return eligible_zones.select("pulocationid", "trip_count", shares.alias("profile"))


def cluster_zones(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Return each zone's cluster, labelled by its smallest zone id, and distance to the centroid.

    Uses the best of ``n_init`` seeded k-means runs, so the result is deterministic.
    """
    profiles = materialize(profiles)
    if profiles.select("profile").distinct().count() <= n_clusters:
        assigned = profiles.withColumn("centre", F.col("profile"))
    else:
        assigned = _with_nearest_centroid(profiles, n_clusters, n_init)

    labels = assigned.groupBy("centre").agg(F.min("pulocationid").alias("cluster"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    labelled = assigned.join(labels, "centre")
    return labelled.select(
        "pulocationid", "trip_count", "cluster", distance.alias("distance")
    )


def _with_nearest_centroid(
    profiles: DataFrame, n_clusters: int, n_init: int
) -> DataFrame:
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    training_df = features_df.repartition(
        _PARTITIONS, "pulocationid"
    ).sortWithinPartitions("pulocationid")
    with cached(training_df):
        make_kmeans = partial(KMeans, k=n_clusters, tol=0.0, maxIter=_MAX_STEPS)
        estimators = (make_kmeans(seed=seed) for seed in range(n_init))
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(kmeans.fit, training_df) for kmeans in estimators),
        )
        models.sort(key=lambda model: model.summary.trainingCost)
        best_model = next(
            (
                model
                for model in models
                if _count_nonempty_clusters(model) == n_clusters
            ),
            models[0],
        )
    if best_model.summary.numIter >= _MAX_STEPS:
        raise ConvergenceError(
            f"The clusters have not settled after {_MAX_STEPS} steps"
        )
    centroids = F.array(
        *(F.lit(centroid.tolist()) for centroid in best_model.clusterCenters())
    )
    return best_model.transform(features_df).withColumn(
        "centre", centroids[F.col("prediction")]
    )


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
