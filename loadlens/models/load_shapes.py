"""Cluster regions by their normalized daily load shape in local time."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from loadlens.functions.clock import HOURS_PER_DAY
from loadlens.operators.cleaning import usable_readings
from loadlens.operators.peaks import with_local_time
from loadlens.storage import materialize

CLUSTERS = 4
# K-means converges when no centroid moves farther than this. A region's distance to its own centroid
# then exceeds its distance to any other centroid by at most twice this value.
CONVERGENCE_TOLERANCE = 0.001

Centroids = dict[int, list[float]]


def compute_load_shapes(hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each region's ``shape``: mean demand for the 24 local hours, normalized by their average."""
    loads = sort_array(collect_list(struct("hour_local", "load_mw")))["load_mw"]
    # Round so that proportional regions get identical shapes and all hours of a flat profile tie exactly.
    shape = transform("loads", lambda load: F.round(load / col("average"), 12))
    return (
        with_local_time(usable_readings(hourly), areas)
        .groupBy("region_code", "hour_local")
        .agg(avg("demand_mwh").alias("load_mw"))
        .groupBy("region_code")
        .agg(loads.alias("loads"), avg("load_mw").alias("average"))
        .filter(size("loads") == HOURS_PER_DAY)
        .select("region_code", shape.alias("shape"))
        .withColumn("peak_ratio", array_max("shape"))
        .withColumn(
            "peak_hour_local",
            (array_position("shape", col("peak_ratio")) - 1).cast("int"),
        )
    )


def cluster_load_shapes(
    hourly: DataFrame, areas: DataFrame, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Return each region's cluster and its distance to the cluster centroid.

    Runs k-means initialized by bucketing regions on peak hour; Spark ML does not support custom initialization.
    This makes the result deterministic and at least as compact as the initial buckets. Each iteration
    is one aggregation, and only the centroids are collected to the driver.
    """
    shapes = materialize(compute_load_shapes(hourly, areas))
    cluster = floor(col("peak_hour_local") * num_clusters / HOURS_PER_DAY).cast("int")
    means = _compute_centroids(shapes, cluster)
    converged = not means
    while not converged:
        centroids = _reseed_empty_cluster(shapes, means, num_clusters)
        cluster = _nearest_centroid(centroids)["cluster"]
        means = _compute_centroids(shapes, cluster)
        max_shift = max(
            np.linalg.norm(np.subtract(mean, centroids[label]))
            for label, mean in means.items()
        )
        converged = (
            max_shift <= CONVERGENCE_TOLERANCE
            and _reseed_empty_cluster(shapes, means, num_clusters) == means
        )

    distance_exprs = [
        when(col("cluster") == label, _distance_to_centroid(mean))
        for label, mean in means.items()
    ]
    return shapes.withColumn("cluster", cluster).select(
        "region_code",
        "peak_hour_local",
        "peak_ratio",
        "cluster",
        coalesce(*distance_exprs, lit(0.0)).alias("distance"),
    )


def _distance_to_centroid(centroid: list[float]) -> Column:
    squared_diffs = zip_with("shape", lit(centroid), lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = [
        struct(_distance_to_centroid(c).alias("distance"), lit(i).alias("cluster"))
        for i, c in centroids.items()
    ]
    return array_min(array(*candidates))


def _compute_centroids(shapes: DataFrame, cluster: Column) -> Centroids:
    mean = array(*[avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)])
    return dict(shapes.groupBy(cluster.alias("cluster")).agg(mean).collect())


def _reseed_empty_cluster(
    shapes: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed one empty cluster with the shape farthest from its centroid, unless all are within tolerance."""
    empty_clusters = set(range(num_clusters)) - set(centroids)
    if not empty_clusters:
        return centroids
    distances = shapes.withColumn("distance", _nearest_centroid(centroids)["distance"])
    farthest = distances.orderBy(desc("distance"), "region_code").first()
    return (
        {**centroids, min(empty_clusters): farthest["shape"]}
        if farthest["distance"] > CONVERGENCE_TOLERANCE
        else centroids
    )
