"""Read the Parquet tables that store collected logs, archives, historical reports and scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.storage import escape_glob

_BINARY_FILES = "path string, modified_at timestamp, content binary"
_TEXT_FILES = "path string, modified_at timestamp, content string"

SCHEMAS = {
    "log_lines": "log_id string, line_no bigint, line string",
    "log_feed": "log_id string, line_no bigint, shipped_at timestamp, line string",
    "split_logs": "path string, line_no bigint, line string",
    "lz4_logs": _BINARY_FILES,
    "rolling_logs": _BINARY_FILES,
    "report_files": _TEXT_FILES,
    "rule_files": _TEXT_FILES,
    "sql_files": _TEXT_FILES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream shipped log lines from the Parquet files that arrive at ``path``."""
    reader = spark.readStream.schema(SCHEMAS["log_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def read_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``log_feed`` table in ``folder``."""
    # The streaming file source accepts a single file only when its path is a glob pattern.
    return read_feed(spark, f"{escape_glob(folder)}/{{log_feed.parquet}}")
