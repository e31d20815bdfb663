"""Stage, task and elapsed time reports, per log and per SQL execution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.jobs import execution_reports, log_reports
from emberscope.operators import stages
from emberscope.plans.staging import scratch_folder
from emberscope.sources.tables import read_table


def analyze_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all three reports for each log and list them with their row counts."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "reports")
    return log_reports.analyze_logs(spark, logs_df, output_dir, task=True)


def log_stage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the total of every stage metric in each log."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    return log_reports.write_stage_report(logs_df, scratch_folder(spark, "reports"))


def log_task_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the shuffle metrics, timings and locality of every task."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    return log_reports.write_task_report(logs_df, scratch_folder(spark, "reports"))


def log_elapsed_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the sum of stage durations for each log."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    return log_reports.write_elapsed_report(logs_df, scratch_folder(spark, "reports"))


def preview_stage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 rows of the stage report."""
    report_df = stages.stage_report(read_table(spark, sf_dir, "log_lines"))
    return stages.preview(report_df, ["log_id", "name"])


def analyze_executions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all three reports for each execution span and return the stage report rows."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "reports")
    return execution_reports.analyze_executions(spark, logs_df, output_dir).stage_totals


def analyze_tagged_executions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each execution span's reports under its tagged name and return a summary."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "reports")
    return execution_reports.analyze_executions(
        spark, logs_df, output_dir, naming="tagged"
    ).summary()


def completed_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every completed stage attempt with its timings."""
    return stages.completed_stages(read_table(spark, sf_dir, "log_lines"))


def stage_accumulables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the metric values of every completed stage."""
    return stages.stage_accumulables(read_table(spark, sf_dir, "log_lines"))


def shared_accumulator_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much the stage report overcounts accumulators shared across stages."""
    return stages.shared_accumulator_totals(read_table(spark, sf_dir, "log_lines"))
