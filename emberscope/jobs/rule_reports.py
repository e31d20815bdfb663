"""Jobs for extracting, repairing and comparing the rule timings of tagged queries.

Analysts tag a query by starting it with a comment such as ``--tag_12``; ``marker`` is the
word after the dashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from emberscope.functions.delimited import QUOTING_MODES
from emberscope.functions.names import DEFAULT_MARKER
from emberscope.jobs.arguments import (
    Source,
    load,
    load_logs,
    require_source_and_output,
    require_choice,
)
from emberscope.operators import comparisons, rules
from emberscope.operators.matrices import Matrices
from emberscope.plans.staging import materialize
from emberscope.sinks.reports import format_name_value_line, write_matrices
from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import (
    FileLayout,
    safe_name,
    safe_path,
    write_text_files,
)
from emberscope.sources.folders import read_texts
from emberscope.sources.report_files import strip_trailing_junk, filter_by_marker

# Comparison matrix file name for each measure.
MATRIX_FILES = {
    "effectivetime": "effective_time.csv",
    "totaltime": "total_time.csv",
    "effectiverun": "effective_run.csv",
    "totalrun": "total_run.csv",
}


def _series_path(file: dict) -> str:
    name = f"{file['measure']}_{file['tag']}.csv"
    return f"{safe_name(file['log_id'])}/{safe_name(name)}"


def extract_rule_metrics(spark: SparkSession, logs: Source, output: str) -> DataFrame:
    """Write four series per tag to ``<output>/<log_id>/<measure>_<tag>.csv``; return their rows.

    Only the latest update for each tag is used. Reruns overwrite existing files. If the latest
    update has no rule table, header-only files are written so that no stale metrics remain.
    """
    require_source_and_output(logs, output)
    updates = rules.last_update_per_execution(load_logs(spark, logs, output))
    latest_updates = materialize(rules.last_update_per_tag(updates))
    series = rules.rule_series(latest_updates)
    placeholders = latest_updates.select(
        "log_id", "tag", explode(lit([*MATRIX_FILES])).alias("measure")
    )
    rows = series.withColumn("text", format_name_value_line("rule", "value"))
    rows = rows.unionByName(placeholders, allowMissingColumns=True)
    layout = FileLayout(
        ["log_id", "tag", "measure"], _series_path, ["row_no"], lambda _: "Name|Value"
    )
    with Run(spark, output, "extract_rule_metrics") as run:
        write_text_files(rows, run, layout, replace=True)
    return series


def repair_rule_files(
    spark: SparkSession, series: Source, output: str, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Copy series files to ``<output>/<path>`` with trailing junk removed; return the copies."""
    require_source_and_output(series, output)
    files = filter_by_marker(load(spark, series, read_texts), marker)
    repaired_files = strip_trailing_junk(files).select(
        "path", "content", "dropped_lines"
    )
    rows = repaired_files.filter("content IS NOT NULL").withColumnRenamed(
        "content", "text"
    )
    layout = FileLayout(["path"], lambda file: safe_path(file["path"]), line_end="")
    with Run(spark, output, "repair_rule_files") as run:
        write_text_files(rows, run, layout)
    return repaired_files


def compare_rule_files(
    spark: SparkSession,
    series: Source,
    output: str,
    marker: str = DEFAULT_MARKER,
    effective_time: bool = False,
    per_run: bool = True,
    quoting: str = "standard",
) -> Matrices:
    """Merge series files into a rule-by-query matrix per measure, under ``<output>/<run>/``.

    Effective runs, total time and total runs are always compared; set ``effective_time`` to
    include effective time. For ``per_run`` and ``quoting``, see
    :func:`emberscope.jobs.comparisons.compare_reports`.
    """
    require_source_and_output(series, output)
    require_choice("quoting", quoting, QUOTING_MODES)
    measures = [
        name for name in MATRIX_FILES if effective_time or name != "effectivetime"
    ]
    files = load(spark, series, read_texts)
    matrices = comparisons.rule_file_matrices(files, measures, marker, per_run, quoting)
    with Run(spark, output, "compare_rule_files") as run:
        write_matrices(
            matrices,
            run,
            lambda file: f"{safe_path(file['run'])}/{MATRIX_FILES[file['measure']]}",
        )
    return matrices


def profile_rules(
    spark: SparkSession, logs: Source, output: str, marker: str = DEFAULT_MARKER
) -> Matrices:
    """Write four rule-by-query matrices to ``<output>/<log_id>/`` directly from logs.

    No files are written for logs without rule tables.
    """
    require_source_and_output(logs, output)
    with Run(spark, output, "profile_rules") as run:
        matrices = comparisons.rule_matrices(load_logs(spark, logs, output), marker)
        write_matrices(
            matrices.without_empty().per_field("measure", rules.SERIES_NAMES),
            run,
            lambda file: f"{safe_name(file['log_id'])}/{MATRIX_FILES[file['measure']]}",
        )
    return matrices
