"""Similarity search, clustering and anomaly detection on query cost profiles.

A *profile* is a five-dimensional feature vector: ln(1 + x) of a query's task count, run time,
input bytes, shuffle bytes written and bytes spilled to disk.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, row_number, sort_array, struct

from emberscope.models.kmeans import kmeans
from emberscope.models.moments import centred_dot_sql, compute_moments
from emberscope.operators.attribution import EXECUTION_KEY, aggregate_by_execution
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.neighbours import nearest_neighbours
from emberscope.plans.staging import materialize
from emberscope.schema import TASK_END

_TASK_COST_EXPRESSIONS = {
    "tasks": "1",
    "run_ms": "executor_run_time",
    "input_bytes": "bytes_read",
    "shuffle_write_bytes": "shuffle_bytes_written",
    "spilled_bytes": "disk_bytes_spilled",
}

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.5
_RIDGE = 0.001


def build_cost_profiles(logs: DataFrame) -> DataFrame:
    """Build the feature vector (``point``) for each execution that has tasks.

    Null and negative metric values are treated as 0.
    """
    measures = {
        name: (TASK_END, f"double(greatest({expr}, 0))")
        for name, expr in _TASK_COST_EXPRESSIONS.items()
    }
    features_sql = ", ".join(f"log1p({name})" for name in _TASK_COST_EXPRESSIONS)
    return materialize(
        aggregate_by_execution(logs, **measures)
        .filter("execution_id IS NOT NULL AND tasks IS NOT NULL")
        .selectExpr(*EXECUTION_KEY, f"array({features_sql}) AS point")
    )


def find_similar_executions(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each query, excluding the query itself.

    Profiles are deduplicated before the search. Duplicates are equidistant from any point, so
    keeping ``k + 1`` executions per profile is enough even after removing the self-match.
    """
    profile_window = Window.partitionBy("point").orderBy(*EXECUTION_KEY)
    distinct_profiles = (
        profiles.withColumn("copy", row_number().over(profile_window))
        .filter(f"copy <= {k + 1}")
        .groupBy("point")
        .agg(sort_array(collect_list(struct(*EXECUTION_KEY))).alias("id"))
    )
    neighbours_sql = """flatten(transform(nearest, hit -> transform(hit.id, other -> named_struct(
        'other_log_id', other.log_id, 'other_execution_id', other.execution_id,
        'distance', hit.distance))))"""
    candidates = nearest_neighbours(distinct_profiles, k + 1).selectExpr(
        "point", f"slice({neighbours_sql}, 1, {k + 1}) AS candidates"
    )
    exclude_self_sql = """filter(candidates, other ->
        other.other_log_id != log_id OR other.other_execution_id != execution_id)"""
    return (
        lookup_join(profiles, candidates, ["point"], hash_salt(*EXECUTION_KEY))
        .selectExpr(
            *EXECUTION_KEY,
            f"posexplode(slice({exclude_self_sql}, 1, {k})) AS (place, other)",
        )
        .selectExpr(*EXECUTION_KEY, "place + 1 AS place", "other.*")
    )


def cluster_executions(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster queries with k-means into workload types, such as scan-heavy or spill-heavy."""
    return kmeans(profiles, num_clusters).select(*EXECUTION_KEY, "cluster", "distance")


def score_execution_anomalies(
    profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each query by its squared Mahalanobis distance from the mean profile.

    This detects both extreme values and unusual combinations, such as a long run time on a
    small input. Ridge regularization prevents division by zero for zero-variance metrics.
    """
    features = [f"point[{i}]" for i in range(len(_TASK_COST_EXPRESSIONS))]
    _, mean, covariance = compute_moments(profiles, features)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(len(features)))
    )
    score_sql = " + ".join(
        f"pow({centred_dot_sql(features, mean, row)}, 2)" for row in whitening
    )
    scored = profiles.selectExpr(*EXECUTION_KEY, f"{score_sql} AS score")
    return scored.selectExpr("*", f"score > {threshold} AS unusual")
