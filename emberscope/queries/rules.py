"""Time spent in analyzer and optimizer rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.jobs import rule_reports
from emberscope.operators import rules
from emberscope.plans.staging import scratch_folder
from emberscope.sources.tables import read_table


def extract_rule_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return four series of rule timings per query tag."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "rules")
    return rule_reports.extract_rule_metrics(spark, logs_df, output_dir)


def repair_rule_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the rule series files with trailing garbage removed."""
    files_df = read_table(spark, sf_dir, "rule_files")
    output_dir = scratch_folder(spark, "rules")
    return rule_reports.repair_rule_files(spark, files_df, output_dir)


def compare_rule_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write rule-by-query matrices for each previous run and return one row per cell."""
    files_df = read_table(spark, sf_dir, "rule_files")
    output_dir = scratch_folder(spark, "rules")
    cells_df = rule_reports.compare_rule_files(
        spark, files_df, output_dir, quoting="plain"
    ).cells()
    return cells_df.selectExpr(
        "run", "measure", "name AS rule", "path", "label", "value"
    )


def profile_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write rule-by-query matrices for each log and return one row per rule and tag."""
    logs_df = read_table(spark, sf_dir, "log_lines")
    output_dir = scratch_folder(spark, "rules")
    cells_df = rule_reports.profile_rules(spark, logs_df, output_dir).cells()
    return cells_df.selectExpr("log_id", "name AS rule", "tag", "label", "value.*")


def tagged_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every adaptive plan update with its tag, flagging the latest update per tag."""
    return rules.tagged_updates(read_table(spark, sf_dir, "log_lines"))


def rule_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the incremental time spent in each rule per plan update."""
    return rules.rule_history(read_table(spark, sf_dir, "log_lines"))


def rule_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank rules by time spent across all logs."""
    return rules.rule_ranking(read_table(spark, sf_dir, "log_lines"))


def planning_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each query's rule time with its stage time."""
    return rules.planning_share(read_table(spark, sf_dir, "log_lines"))
