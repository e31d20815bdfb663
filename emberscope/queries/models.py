"""Query, stage and task models, trained and scored on the same logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.models import profiles, stage_duration, task_failure
from emberscope.sources.tables import read_table


def similar_executions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each query's five nearest neighbours by cost profile."""
    logs = read_table(spark, sf_dir, "log_lines")
    return profiles.find_similar_executions(profiles.build_cost_profiles(logs))


def cluster_executions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster queries into five workload types by cost profile."""
    logs = read_table(spark, sf_dir, "log_lines")
    return profiles.cluster_executions(profiles.build_cost_profiles(logs))


def unusual_executions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score for each query's cost profile."""
    logs = read_table(spark, sf_dir, "log_lines")
    return profiles.score_execution_anomalies(profiles.build_cost_profiles(logs))


def predict_stage_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual durations for a holdout set of every fifth stage."""
    return stage_duration.predict_stage_duration(read_table(spark, sf_dir, "log_lines"))


def predict_task_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted failure risk and actual outcome for a holdout set of every fifth task."""
    return task_failure.predict_task_failure(read_table(spark, sf_dir, "log_lines"))
