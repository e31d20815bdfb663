"""K-means on the full dataset, with k-means|| initialization and restarts, run to convergence.

Lloyd's algorithm converges to a local optimum, and each restart on the full dataset costs many
passes. MLlib therefore first overclusters the points into many more than k clusters. The restarts
run only on those cluster centres, and the best result is then refined on the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberscope.models.moments import double
from emberscope.plans.staging import materialize

OVERCLUSTERING_FACTOR = 20
RESTARTS = 40
MOST_PASSES = 100


def _squared_distances_sql(centres: np.ndarray) -> str:
    def squared_distance_sql(centre: np.ndarray) -> str:
        return " + ".join(
            f"pow(point[{i}] - {double(coord)}, 2)" for i, coord in enumerate(centre)
        )

    return f"array({', '.join(map(squared_distance_sql, centres))})"


def _with_nearest_centre(
    points: DataFrame, name: str, centres: np.ndarray
) -> DataFrame:
    with_distances = points.selectExpr(
        "*", f"{_squared_distances_sql(centres)} AS _squares"
    )
    nearest_sql = f"int(array_position(_squares, array_min(_squares))) - 1 AS {name}"
    return with_distances.selectExpr(*points.columns, nearest_sql)


def _fit_weighted_kmeans(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm with k-means++ initialization; return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centres) ** 2).sum(axis=2)

    centres, sample_weights = means[:0], weights
    while len(centres) < k and sample_weights.any():
        centres = np.vstack(
            [centres, rng.choice(means, p=sample_weights / sample_weights.sum())]
        )
        sample_weights = weights * squared_distances(centres).min(axis=1)
    cost = np.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
        cost = new_cost
        labels = squared_distances(centres).argmin(axis=1)
        for cluster in np.unique(labels):
            centres[cluster] = np.average(
                means, axis=0, weights=weights * (labels == cluster)
            )
    return cost, centres


def _init_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    distinct_points = materialize(
        points.groupBy("point").agg(expr("double(count(*)) AS copies"))
    )
    if len(first_rows := distinct_points.take(k + 1)) <= k:
        return np.array(sorted(row.point for row in first_rows))
    vectors = distinct_points.select(
        array_to_vector("point").alias("features"), "copies"
    )
    estimator = KMeans(
        k=k * OVERCLUSTERING_FACTOR,
        weightCol="copies",
        initSteps=4,
        maxIter=5,
        seed=seed,
    )
    model = estimator.fit(vectors)
    cluster_sizes = (
        model.transform(vectors).groupBy("prediction").sum("copies").collect()
    )
    cluster_ids, weights = map(np.array, zip(*sorted(cluster_sizes)))
    means = np.array(model.clusterCenters())[cluster_ids]
    rng = np.random.default_rng(seed)
    runs = (_fit_weighted_kmeans(means, weights, k, rng) for _ in range(RESTARTS))
    centres = min(runs, key=lambda run: run[0])[1]
    # If MLlib finds fewer than k centres, pad with duplicates; these empty clusters get reseeded.
    return np.resize(centres, (k, len(centres[0])))


def _refine_centres(points: DataFrame, centres: np.ndarray, tolerance: float):
    """Run Lloyd's algorithm; return the centres used for assignment and the cluster means."""
    mean_sql = ", ".join(f"avg(point[{axis}])" for axis in range(centres.shape[1]))
    means = centres
    for _ in range(MOST_PASSES):
        centres = means
        assigned = _with_nearest_centre(points, "cluster", centres)
        clusters = (
            assigned.groupBy("cluster")
            .agg(expr(f"array({mean_sql}) AS mean"))
            .collect()
        )
        means = centres.copy()
        means[[row.cluster for row in clusters]] = [row.mean for row in clusters]
        if empty_clusters := set(range(len(centres))) - {
            row.cluster for row in clusters
        }:
            farthest_sql = f"max_by(point, array_min({_squared_distances_sql(means)}))"
            means[min(empty_clusters)] = points.selectExpr(farthest_sql).first()[0]
            continue
        reassigned_fraction = _with_nearest_centre(assigned, "next", means).selectExpr(
            "avg(int(next != cluster))"
        )
        if reassigned_fraction.first()[0] <= tolerance:
            return centres, means
    raise RuntimeError(f"k-means has not settled after {MOST_PASSES} passes")


def kmeans(
    points: DataFrame, k: int, seed: int = 0, tolerance: float = 0.002
) -> DataFrame:
    """Add each ``point``'s ``cluster`` and its ``distance`` to that cluster's mean.

    All ``k`` clusters are non-empty if there are at least ``k`` distinct points. Converges when the
    fraction of points closer to another cluster's mean is at most ``tolerance``, and raises
    ``RuntimeError`` if it fails to converge. Scans ``points`` many times.
    """
    centres = _init_centres(points, k, seed)
    if not len(centres):
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    centres, means = _refine_centres(points, centres, tolerance)
    return _with_nearest_centre(points, "cluster", centres).withColumn(
        "distance", expr(f"sqrt({_squared_distances_sql(means)}[cluster])")
    )
