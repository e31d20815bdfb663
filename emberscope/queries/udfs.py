"""Usage and dependency analysis for a family of UDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.jobs.udf_reports import report_udf_usage
from emberscope.operators import udfs
from emberscope.plans.staging import scratch_folder
from emberscope.sources.tables import read_table


def udf_usage_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one line per script with call counts by function and arguments."""
    scripts_df = read_table(spark, sf_dir, "sql_files")
    output_dir = scratch_folder(spark, "usage")
    return report_udf_usage(spark, scripts_df, output_dir, mode="full")


def udf_usage_short(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one line per script with call counts by function."""
    scripts_df = read_table(spark, sf_dir, "sql_files")
    output_dir = scratch_folder(spark, "usage")
    return report_udf_usage(spark, scripts_df, output_dir, mode="short")


def udf_call_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of each UDF call per script, in both full and short modes."""
    return udfs.udf_call_counts(read_table(spark, sf_dir, "sql_files"))


def frequent_udf_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent UDF calls across all scripts, with exact counts."""
    return udfs.frequent_udf_calls(read_table(spark, sf_dir, "sql_files"))


def udf_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every UDF with its usage in scripts and logged queries."""
    scripts_df = read_table(spark, sf_dir, "sql_files")
    return udfs.udf_inventory(scripts_df, read_table(spark, sf_dir, "log_lines"))


def udf_execution_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cluster resource usage of the queries that call each UDF."""
    return udfs.udf_execution_cost(read_table(spark, sf_dir, "log_lines"))


def udf_downstream_scripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every script that could be affected by a change to the UDF family."""
    return udfs.udf_downstream_scripts(read_table(spark, sf_dir, "sql_files"))


def udf_migration_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group scripts that share UDFs and must be migrated together."""
    return udfs.udf_migration_groups(read_table(spark, sf_dir, "sql_files"))
