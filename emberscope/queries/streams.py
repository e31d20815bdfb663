"""Queries that run the streaming jobs until all available feed data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.plans.staging import scratch_folder
from emberscope.sources.tables import read_feed_table
from emberscope.streaming import ingest, monitors
from emberscope.streaming.runner import Monitor


def _run_monitor_to_completion(
    monitor: Monitor, spark: SparkSession, sf_dir: str
) -> DataFrame:
    output_dir = scratch_folder(spark, "monitor")
    monitor.start(read_feed_table(spark, sf_dir), output_dir).awaitTermination()
    return monitor.read(spark, output_dir)


def stream_ingest_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the feed and return deduplicated lines with their target table and shipped day."""
    output_dir = scratch_folder(spark, "ingest")
    ingest.ingest_logs(read_feed_table(spark, sf_dir), output_dir).awaitTermination()
    return ingest.read_ingested_lines(spark, output_dir).selectExpr(
        "log_id",
        "line_no",
        "target",
        "event",
        "shipped_day",
        "bigint(octet_length(line)) AS line_bytes",
    )


def stream_stage_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stage report for running applications."""
    return _run_monitor_to_completion(monitors.STAGE_TOTALS, spark, sf_dir)


def stream_execution_elapsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sum of stage durations for each running query."""
    return _run_monitor_to_completion(monitors.EXECUTION_ELAPSED, spark, sf_dir)


def stream_execution_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status of each query: finished or still open."""
    return _run_monitor_to_completion(monitors.EXECUTION_STATUS, spark, sf_dir)


def stream_task_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate task throughput, failures and shuffle output over ten-minute sliding windows."""
    return _run_monitor_to_completion(monitors.TASK_WINDOWS, spark, sf_dir)


def stream_latest_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest rule timings for each query tag."""
    return _run_monitor_to_completion(monitors.LATEST_RULES, spark, sf_dir)


def stream_query_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each application's queries into activity sessions."""
    return _run_monitor_to_completion(monitors.QUERY_SESSIONS, spark, sf_dir)


def stream_missing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line number ranges that have not been received."""
    return _run_monitor_to_completion(monitors.MISSING_LINES, spark, sf_dir)
