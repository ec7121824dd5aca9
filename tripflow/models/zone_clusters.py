"""Clustering zones into types, such as residential or nightlife, by their hourly pickup profile."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    get,
    lit,
    sqrt,
    when,
    zip_with,
)

from tripflow.storage.scratch import materialize
from tripflow.trips.routes import filter_known_zones

_HOURS = range(24)
_SEEDS = range(20)


@dataclass(frozen=True)
class ZoneClusters:
    """`zones` with their cluster and distance to its centre, and each cluster's hourly `centre`."""

    zones: DataFrame
    centres: DataFrame


def hourly_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return `trip_count` and each hour's share (`profile`) per zone with timestamped pickups."""
    hourly_counts = (
        filter_known_zones(trips, zones, "pulocationid")
        .groupBy(
            col("pulocationid").alias("location_id"), F.hour("pickup_at").alias("hour")
        )
        .count()
    )
    total = F.sum(when(col("hour").isNotNull(), col("count")))
    hour_totals = (
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) for hour in _HOURS
    )
    return (
        hourly_counts.groupBy("location_id")
        .agg(
            total.alias("trip_count"),
            array(*(n / total for n in hour_totals)).alias("profile"),
        )
        .dropna(subset="trip_count")
    )


def _assign_cluster_labels(profiles: DataFrame, k: int) -> DataFrame:
    """Add `label` from k-means run to convergence, retrying with a new seed on an empty cluster."""
    if k < 2:
        return profiles.withColumn("label", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, tol=1e-9, maxIter=1_000, predictionCol="label"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
    )


def cluster_zones(trips: DataFrame, zones: DataFrame, k: int = 4) -> ZoneClusters:
    """Group zones into `k` clusters, or one per distinct profile if there are fewer.

    Zones are weighted equally regardless of trip volume. A cluster's id is its smallest zone id.
    """
    profiles = materialize(hourly_profiles(trips, zones), "hourly-profiles")
    labelled = _assign_cluster_labels(
        profiles, min(k, profiles.select("profile").distinct().count())
    )
    centres = materialize(
        labelled.groupBy("label").agg(
            F.min("location_id").alias("cluster"),
            count("*").alias("zone_count"),
            array(*(avg(get("profile", hour)) for hour in _HOURS)).alias("centre"),
        ),
        "cluster-centres",
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    assignments = labelled.join(centres, "label").select(
        "location_id", "trip_count", "cluster", distance.alias("distance")
    )
    return ZoneClusters(assignments, centres.drop("label"))
