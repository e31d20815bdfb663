"""Execution spans: the range of log lines covered by each SQL execution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.jobs import split_logs
from emberscope.operators import spans
from emberscope.plans.staging import scratch_folder
from emberscope.sources.tables import read_table


def execution_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every execution start event with the names used for it in reports."""
    return spans.execution_catalog(read_table(spark, sf_dir, "log_lines"))


def execution_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each execution's line range and how its span ended."""
    return spans.execution_spans(read_table(spark, sf_dir, "log_lines"))


def executions_with_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans included in per-execution reports."""
    return spans.executions_with_stages(read_table(spark, sf_dir, "log_lines"))


def executions_without_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans excluded from per-execution reports."""
    return spans.executions_without_stages(read_table(spark, sf_dir, "log_lines"))


def first_execution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines of each log's first execution."""
    return spans.first_execution(read_table(spark, sf_dir, "log_lines"))


def drop_first_execution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each log with its first execution removed."""
    return spans.drop_first_execution(read_table(spark, sf_dir, "log_lines"))


def split_logs_by_execution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one log per execution and return the lines read back from those files."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "split")
    return split_logs.split_logs_by_execution(spark, logs_df, output_dir).lines()
