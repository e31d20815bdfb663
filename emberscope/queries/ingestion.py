"""Ingestion of logs and historical reports into tables, and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.jobs import archives, stored_tables
from emberscope.operators import quality
from emberscope.plans.staging import scratch_folder
from emberscope.sources.tables import read_table


def decode_lz4_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompress LZ4 logs, then store and return their lines."""
    files = read_table(spark, sf_dir, "lz4_logs")
    output_dir = scratch_folder(spark, "decoded")
    return archives.decode_lz4_logs(spark, files, output_dir)


def read_rolling_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines of each rolling log in order, recording corrupt files separately."""
    files = read_table(spark, sf_dir, "rolling_logs")
    output_dir = scratch_folder(spark, "rolling")
    return archives.read_rolling_logs(spark, files, output_dir)


def load_event_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the event and quarantine tables and return each line's target and ids."""
    logs = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "events")
    rows = stored_tables.load_event_tables(spark, logs, output_dir).rows()
    return rows.selectExpr(
        "log_id",
        "line_no",
        "target",
        "event",
        "execution_id",
        "job_id",
        "coalesce(task_stage_id, info_stage_id) AS stage_id",
        "task_id",
    )


def load_task_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the rows of all historical task reports with a unified schema."""
    files = read_table(spark, sf_dir, "report_files")
    output_dir = scratch_folder(spark, "tasks")
    return stored_tables.load_task_reports(spark, files, output_dir)


def merge_feed_into_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the log table, merge the log feed into it, and return the result."""
    table = stored_tables.LogTable(spark, scratch_folder(spark, "logs"))
    table.start_from(read_table(spark, sf_dir, "log_lines"))
    return table.merge(read_table(spark, sf_dir, "log_feed"))


def refresh_stage_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the stage totals table, refresh it from the log feed, and return the changes."""
    logs = read_table(spark, sf_dir, "log_lines")
    table = stored_tables.StageTotalsTable(spark, scratch_folder(spark, "totals"))
    table.start_from(logs)
    return table.refresh(logs, read_table(spark, sf_dir, "log_feed"))


def event_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines and bytes per event type in each log."""
    return quality.count_event_types(read_table(spark, sf_dir, "log_lines"))


def validate_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each log for corruption and missing events."""
    return quality.validate_logs(read_table(spark, sf_dir, "log_lines"))


def stage_task_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile task-level totals with the totals reported by each stage."""
    return quality.stage_task_reconciliation(read_table(spark, sf_dir, "log_lines"))
