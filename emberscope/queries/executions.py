"""Cost analysis of SQL executions, with jobs, stages and tasks attributed by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.operators import (
    attribution,
    benchmarks,
    critical_path,
    executions,
    slowdowns,
)
from emberscope.sources.tables import read_table


def attribute_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each job, stage and task to its execution."""
    return attribution.attribute_events(read_table(spark, sf_dir, "log_lines"))


def attribution_disagreements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stages and tasks that position-based log splitting attributes to the wrong query."""
    return attribution.find_attribution_mismatches(
        read_table(spark, sf_dir, "log_lines")
    )


def execution_stage_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each stage metric per execution."""
    return executions.execution_stage_totals(read_table(spark, sf_dir, "log_lines"))


def execution_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stage time, task count, run time, CPU time and shuffle volume per execution."""
    return executions.execution_costs(read_table(spark, sf_dir, "log_lines"))


def root_execution_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up nested execution costs to the root statement submitted by the user."""
    return executions.root_execution_costs(read_table(spark, sf_dir, "log_lines"))


def execution_wall_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare total stage time with wall-clock, busy and idle time per execution."""
    return executions.execution_wall_clock(read_table(spark, sf_dir, "log_lines"))


def top_shuffle_executions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten executions per day by shuffle write volume."""
    return executions.top_shuffle_executions(read_table(spark, sf_dir, "log_lines"))


def retry_waste(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the task time lost to failed and killed attempts per execution."""
    return executions.retry_waste(read_table(spark, sf_dir, "log_lines"))


def stage_critical_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the critical path through each execution's stage DAG."""
    return critical_path.stage_critical_path(read_table(spark, sf_dir, "log_lines"))


def benchmark_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect regressions by comparing each benchmark run with recent runs of the same query."""
    return benchmarks.detect_benchmark_regressions(
        read_table(spark, sf_dir, "log_lines")
    )


def benchmark_version_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each benchmark query's stage metrics across Spark versions."""
    return benchmarks.benchmark_version_comparison(
        read_table(spark, sf_dir, "log_lines")
    )


def explain_slowdowns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the likely causes of each benchmark regression."""
    return slowdowns.explain_slowdowns(read_table(spark, sf_dir, "log_lines"))
