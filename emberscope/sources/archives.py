"""Read LZ4 archives and rolling logs as ordered lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract

from emberscope.plans.ordered import block_index, with_running_aggregates
from emberscope.plans.staging import materialize
from emberscope.sources.codecs import decode_lines, inspect_files

ROLLING_FILE = r"(?:\A|/)eventlog_v2_([^/]*)/events_(\d{1,18})_[^/]*\z"


def lz4_lines(files: DataFrame, with_ends: bool = False) -> DataFrame:
    """Return ``path``, ``line_no`` and ``line`` for complete lines before a file's first corrupt block."""
    return decode_lines(files.withColumn("codec", lit("lz4")), with_ends).drop("codec")


def lz4_logs(files: DataFrame) -> DataFrame:
    """Read each archive as a log with its path as ``log_id``, followed by a ``file_end`` row."""
    return lz4_lines(files, with_ends=True).withColumnRenamed("path", "log_id")


class RollingLogs(NamedTuple):
    """The decoded lines of rolling logs, and the corrupt files that were skipped."""

    lines: DataFrame
    unreadable: DataFrame


def rolling_logs(files: DataFrame) -> RollingLogs:
    """Concatenate the numbered files of each ``eventlog_v2_<log>`` folder into one log.

    Files are ordered by number, then path, and lines are numbered consecutively across files.
    Status markers and other files are skipped. Files ending in ``.zstd`` are read as Zstandard,
    and all others as plain text. A file that cannot be fully decoded contributes no lines.

    The first pass only counts lines, so the decoded text is never sorted or materialized.
    """
    codec = expr("if(endswith(path, '.zstd'), 'zstd', 'plain')")
    part_files = files.filter(col("path").rlike(ROLLING_FILE)).withColumn(
        "codec", codec
    )
    file_stats = materialize(inspect_files(part_files))
    readable_files = file_stats.filter("problem IS NULL").select(
        "path",
        "lines",
        regexp_extract("path", ROLLING_FILE, 1).alias("log_id"),
        regexp_extract("path", ROLLING_FILE, 2).cast("bigint").alias("file_no"),
    )
    offsets = with_running_aggregates(
        readable_files,
        ["log_id"],
        ["file_no", "path"],
        block_index("file_no"),
        earlier_lines=(F.sum, col("lines")),
    )
    lines = decode_lines(part_files.join(offsets.drop("lines"), "path")).selectExpr(
        "log_id", "coalesce(earlier_lines, 0) + line_no AS line_no", "file_no", "line"
    )
    return RollingLogs(
        lines, file_stats.filter("problem IS NOT NULL").select("path", "problem")
    )
