"""Query comparisons. Each writes its comparison matrices and returns one row per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.jobs import comparisons, split_logs
from emberscope.plans.staging import scratch_folder
from emberscope.sources.tables import read_table


def compare_queries_from_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare stage metrics across the queries in each log, attributing stages by id."""
    logs = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "matrices")
    cells = comparisons.compare_queries(spark, logs, output_dir).cells()
    return cells.select(
        "log_id", "name", "execution_id", "column_no", "heading", "value"
    )


def compare_elapsed_from_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare total stage time across the queries in each log, attributing stages by id."""
    logs = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "matrices")
    matrices = comparisons.compare_queries(
        spark, logs, output_dir, "final_elapse.csv", elapsed=True
    )
    return matrices.columns.select(
        "log_id", "execution_id", "column_no", "heading", "elapse"
    )


def compare_from_lz4(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare stage metrics across the queries in each LZ4-compressed log."""
    archives = read_table(spark, sf_dir, "lz4_logs")
    output_dir = scratch_folder(spark, "matrices")
    cells = comparisons.compare_from_lz4(spark, archives, output_dir).cells()
    return cells.selectExpr("log_id AS path", "name", "ordinal", "label", "value")


def compare_stage_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare stage metrics across the stage reports of each historical run."""
    files = read_table(spark, sf_dir, "report_files")
    output_dir = scratch_folder(spark, "matrices")
    cells = comparisons.compare_reports(
        spark, files, output_dir, quoting="plain"
    ).cells()
    return cells.select("run", "name", "path", "label", "value")


def compare_elapsed_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare totals across the elapsed-time reports of each historical run."""
    files = read_table(spark, sf_dir, "report_files")
    output_dir = scratch_folder(spark, "matrices")
    matrices = comparisons.compare_reports(spark, files, output_dir, elapsed=True)
    return matrices.columns.select("run", "path", "column_no", "label", "elapse")


def elapsed_from_split_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare total stage time across the split logs in each folder."""
    lines = read_table(spark, sf_dir, "split_logs")
    output_dir = scratch_folder(spark, "matrices")
    matrices = split_logs.elapsed_from_split_logs(
        spark, lines, output_dir, reports=False
    ).matrices
    return matrices.columns.selectExpr(
        "folder", "path", "column_no", "label AS heading", "elapse"
    )


def report_split_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an elapsed-time report per split log and return each file's processing status."""
    lines = read_table(spark, sf_dir, "split_logs")
    output_dir = scratch_folder(spark, "matrices")
    return split_logs.elapsed_from_split_logs(spark, lines, output_dir).inputs
