"""Cluster normalized daily profiles across all meters."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from sunledger.conventions import SERIES_KEYS
from sunledger.functions.arrays import array_sum, literal_matrix
from sunledger.operators.energy import filter_full_days
from sunledger.operators.profiles import day_curves
from sunledger.session import repartition_for_parallelism
from sunledger.sources.folders import materialize

DEFAULT_NUM_CLUSTERS = 6

# Distances to the cluster mean up to this value are treated as floating-point error.
_SHAPE_TOLERANCE = 1e-12

Shape = list[float]


class Clustering(NamedTuple):
    """``days`` with their ``cluster, distance``, and ``clusters`` with ``n_days, mean_shape``."""

    days: DataFrame
    clusters: DataFrame


def compute_day_shapes(readings: DataFrame) -> DataFrame:
    """Return ``shape``, each hour's share of the positive energy, per full day with output."""
    hourly_kwh = transform("curve", lambda kwh: coalesce(kwh, lit(0.0)))
    return (
        filter_full_days(day_curves(readings, "sum(greatest(kwh, 0))"))
        .withColumn("curve", hourly_kwh)
        .withColumn("total", array_sum("curve"))
        .filter(col("total") > 0)
        .withColumn("shape", zip_with("curve", array_repeat("total", 24), try_divide))
        .select(*SERIES_KEYS, "reading_date", "shape")
    )


def cluster_daily_profiles(
    readings: DataFrame, k: int = DEFAULT_NUM_CLUSTERS, seed: int = 7
) -> Clustering:
    """Cluster daily shapes with k-means and compute each day's distance to its cluster mean."""
    shapes = materialize(compute_day_shapes(readings))
    centroids = [[0.0] * 24]
    if not shapes.isEmpty():
        # Seeded initialization samples rows by position, so the row order must be deterministic.
        day_keys = [*SERIES_KEYS, "reading_date"]
        sorted_shapes = repartition_for_parallelism(
            shapes, day_keys
        ).sortWithinPartitions(day_keys)
        features = sorted_shapes.select(array_to_vector(col("shape")).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=200).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # k-means may leave clusters empty. Reseed each with the shape farthest from its cluster mean.
    while True:
        days = materialize(shapes.withColumn("cluster", _nearest_cluster(centroids)))
        clusters = days.groupBy("cluster").agg(
            count("*").alias("n_days"),
            array(*(avg(col("shape")[hour]) for hour in range(24))).alias("mean_shape"),
        )
        means = {row.cluster: row.mean_shape for row in clusters.collect()}
        mean_matrix = literal_matrix(
            [means.get(cluster) for cluster in range(len(centroids))]
        )
        days = days.withColumn(
            "distance", _euclidean_distance(mean_matrix[col("cluster")])
        )
        farthest_shape = _find_farthest_shape(days) if len(means) < k else None
        if farthest_shape is None:
            return Clustering(days.drop("shape"), clusters)
        centroids = [*means.values(), farthest_shape]


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("shape", centroid, lambda a, b: (a - b) * (a - b))
    return sqrt(array_sum(squared_diffs))


def _nearest_cluster(centroids: list[Shape]) -> Column:
    def build_candidate(centroid: Column, cluster: Column) -> Column:
        return struct(_euclidean_distance(centroid), cluster.alias("cluster"))

    return array_min(transform(literal_matrix(centroids), build_candidate))["cluster"]


def _find_farthest_shape(days: DataFrame) -> Shape | None:
    candidates = days.filter(col("distance") > _SHAPE_TOLERANCE)
    return candidates.agg(max_by("shape", "distance")).first()[0]
