"""K-means segmentation of the catalogue by stock, demand and branch coverage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    col,
    expr,
    greatest,
    lit,
    log1p,
    struct,
)

from shelfstats.schemas import RECORD_COUNTS, RECORD_LISTS, RECORD_VALUES
from shelfstats.workspace import materialize

Point = Sequence[float]


def _build_features(records: DataFrame) -> DataFrame:
    """Apply ln(1 + n) to each title's three counts and two array lengths, keeping the column names."""
    counts = {name: col(name) for name in RECORD_COUNTS} | {
        name: array_size(name) for name in RECORD_LISTS
    }
    return records.select(
        "biblionumber",
        *(log1p(greatest(n, lit(0))).alias(k) for k, n in counts.items()),
    )


def _squared_distance_to(centre: Point) -> Column:
    diffs = (
        f"({name} - {float(value)!r}D)"
        for name, value in zip(RECORD_VALUES, centre, strict=True)
    )
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the squared ``distance`` to it."""
    with_distances = points.withColumn(
        "distances", array(*map(_squared_distance_to, centroids)).cast("array<double>")
    )
    distance = array_min("distances")
    cluster_id = (array_position("distances", distance) - 1).cast("int")
    return with_distances.withColumns({"cluster_id": cluster_id, "distance": distance})


def _fit_centroids(weighted_points: DataFrame, k: int) -> list[Point]:
    """Fit the centroids of ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct points."""
    if weighted_points.isEmpty():
        return []
    # The default block solver fails if there are fewer than k points.
    estimator = KMeans(
        k=k, weightCol="count", solver="row", maxIter=100, tol=0.005, seed=1
    )
    centroids = estimator.fit(
        weighted_points.withColumn("features", array_to_vector(array(*RECORD_VALUES)))
    ).clusterCenters()
    # K-means may leave a cluster empty. Reseed it with the point farthest from its assigned centroid.
    while True:
        farthest = F.max(struct("distance", *RECORD_VALUES))
        clusters = sorted(
            _assign_clusters(weighted_points, centroids)
            .groupBy("cluster_id")
            .agg(farthest)
            .collect()
        )
        centroids = [centroids[cluster_id] for cluster_id, _ in clusters]
        distance, *point = max(candidate for _, candidate in clusters)
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(point)


def cluster_titles(records: DataFrame, path: str, k: int = 8) -> DataFrame:
    """Assign each title a ``cluster_id``, and write cluster centroids and sizes to ``path``, which must not exist.

    Most titles have the same few small counts, so k-means runs on the distinct points, weighted by title count.
    """
    points = _build_features(records)
    weighted_points = materialize(points.groupBy(*RECORD_VALUES).count())
    centroids = _fit_centroids(weighted_points, k)
    size = F.sum("count")
    centroid = array(
        *(F.sum(col(name) * col("count")) / size for name in RECORD_VALUES)
    ).alias("centre")
    _assign_clusters(weighted_points, centroids).groupBy("cluster_id").agg(
        centroid, size.alias("n_titles")
    ).write.parquet(path)
    return _assign_clusters(points, centroids).select("biblionumber", "cluster_id")
