"""Cluster symbols by their intraday trading activity."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    sqrt,
    transform,
    when,
    zip_with,
)

from tapeline.session import run_concurrently
from tapeline.storage.scratch import materialize

HOURS = range(24)


def activity_profiles(ticks: DataFrame, min_ticks: int = 50) -> DataFrame:
    """Return ``tick_count`` and ``profile`` (share of ticks by hour of day) for symbols with at least ``min_ticks``."""
    counts = array(
        *(F.sum(when(col("hour") == hour, col("count")).otherwise(0)) for hour in HOURS)
    )
    return (
        ticks.groupBy("symbol", F.hour("event_time").alias("hour"))
        .count()
        .groupBy("symbol")
        .agg(F.sum("count").alias("tick_count"), counts.alias("counts"))
        .filter(col("tick_count") >= min_ticks)
        .select(
            "symbol",
            "tick_count",
            transform("counts", lambda count: count / col("tick_count")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, restarts: int = 8
) -> DataFrame:
    """Return each symbol's ``cluster`` and its Euclidean ``distance`` from the cluster centroid."""
    assigned = _assign_clusters(materialize(profiles), num_clusters, restarts)
    mean = array(*(avg(col("profile")[hour]) for hour in HOURS))
    centroids = broadcast(assigned.groupBy("cluster").agg(mean.alias("mean")))
    squared_diffs = zip_with("profile", "mean", lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.join(centroids, "cluster").select(
        "symbol", "tick_count", "cluster", distance.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    """Assign clusters using the best k-means fit of several seeds, as outliers easily cause a poor local minimum."""
    distinct_profiles = profiles.select("profile").distinct().limit(num_clusters + 1)
    if distinct_profiles.count() <= num_clusters:
        centroids = distinct_profiles.agg(collect_list("profile").alias("profiles"))
        return profiles.join(
            centroids.select(posexplode("profiles").alias("cluster", "profile")),
            "profile",
        )

    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        # If initSteps is less than k, outliers can cause initialization to produce fewer than k centroids.
        return KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, predictionCol="cluster"
        ).fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit_kmeans, seed) for seed in range(restarts))
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
