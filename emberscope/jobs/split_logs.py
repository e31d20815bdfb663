"""Split history logs into one log per SQL execution and compare the resulting logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from emberscope.functions import paths
from emberscope.functions.names import NAMING_STRATEGIES
from emberscope.jobs.arguments import (
    Source,
    load,
    load_logs,
    report_aside,
    require_source_and_output,
    require_choice,
)
from emberscope.operators.comparisons import split_log_matrices, split_log_totals
from emberscope.operators.matrices import Matrices
from emberscope.operators.spans import (
    NAME_COLUMNS,
    block_offset_in_span,
    events_by_span,
    lines_by_span,
)
from emberscope.plans.staging import materialize, repartition_across_cores
from emberscope.schema import EXECUTION_START
from emberscope.sinks.log_files import verbatim_layout
from emberscope.sinks.reports import format_elapsed_lines, show_reports, write_matrices
from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import (
    FileLayout,
    check_no_existing_files,
    safe_name,
    safe_path,
    write_text_files,
)
from emberscope.sources.codecs import decode_lines
from emberscope.sources.events import read_events
from emberscope.sources.folders import read_lines

_SPLIT_LOG_KEY = ["log_id", "ordinal", "file_name"]


@dataclass(frozen=True)
class SplitLogs:
    """Output files of a split job, each with its span, ``part`` and ``uri``."""

    files: DataFrame

    def lines(self) -> DataFrame:
        """Read the files back, with each line's ``position`` in its split log."""
        preceding_parts_window = (
            Window.partitionBy("log_id", "ordinal")
            .orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        parts = self.files.select(
            *_SPLIT_LOG_KEY,
            F.sum("data_rows").over(preceding_parts_window).alias("earlier"),
            "uri",
        )
        return decode_lines(
            repartition_across_cores(parts, "uri").withColumn("codec", lit("text"))
        ).selectExpr(
            *_SPLIT_LOG_KEY, "coalesce(earlier, 0) + line_no AS position", "line"
        )


@dataclass(frozen=True)
class SplitLogReports:
    """Per-folder comparison matrices and each input's ``status``, ``report`` and ``elapse``."""

    matrices: Matrices
    inputs: DataFrame


def _split_path(file: dict) -> str:
    return f"{safe_name(file['log_id'])}/{safe_name(file['file_name'].removesuffix('.txt'))}.txt"


def _report_path(file: dict) -> str:
    name = safe_name(file["path"].rpartition("/")[2])
    return f"{safe_path(file['folder'])}/{safe_path(file['report'])}/{name}.csv"


def split_logs_by_execution(
    spark: SparkSession, logs: Source, output: str, naming: str = "default"
) -> SplitLogs:
    """Write each span verbatim to ``<output>/<log_id>/single_event<ordinal>_<name>.txt``.

    Each path is a directory of numbered part files that together contain the span. Spans without
    stages and unclosed spans are included; lines outside any span are dropped. Completed output
    is never overwritten.
    """
    require_source_and_output(logs, output)
    require_choice("naming", naming, NAMING_STRATEGIES)
    layout = verbatim_layout([*_SPLIT_LOG_KEY, "block"], _split_path)
    file_columns = {
        "file_name": expr(
            "concat('single_event', ordinal, '_', execution_name, '.txt')"
        ),
        "part": block_offset_in_span(),
    }
    with Run(spark, output, "split_logs_by_execution") as run:
        logs = load_logs(spark, logs, output)
        if not run.is_new_folder:
            start_events = events_by_span(
                read_events(logs, [EXECUTION_START], NAME_COLUMNS), naming
            )
            check_no_existing_files(start_events.withColumns(file_columns), run, layout)
        lines = (
            lines_by_span(logs, naming)
            .withColumns(file_columns)
            .withColumnRenamed("line", "text")
        )
        return SplitLogs(
            write_text_files(lines, run, layout, replace=True, in_place=True)
        )


def elapsed_from_split_logs(
    spark: SparkSession,
    split_logs: Source,
    output: str,
    reports: bool = True,
    show: bool = False,
) -> SplitLogReports:
    """Write ``<output>/<folder>/final_elapse.csv`` for each folder of split logs.

    With ``reports``, each split log also gets an elapsed report of its own beside that, in
    ``<label>/elapse<file stem>/``; ``show`` prints them. Files in which no stage appears are
    ``skipped`` and listed under ``_skipped``. Files with other names are ``ignored``.
    """
    require_source_and_output(split_logs, output)
    totals = materialize(split_log_totals(load(spark, split_logs, read_lines)))
    report_name = when(
        col("has_stages"), concat("label", lit("/elapse"), paths.file_stem("path"))
    )
    status = "CASE has_stages WHEN true THEN 'written' WHEN false THEN 'skipped' ELSE 'ignored' END"
    inputs = totals.withColumns({"status": expr(status), "report": report_name})
    matrices = split_log_matrices(totals)
    with Run(spark, output, "elapsed_from_split_logs") as run:
        write_matrices(
            matrices, run, lambda file: f"{safe_path(file['folder'])}/final_elapse.csv"
        )
        report_aside(totals.filter("NOT has_stages").select("path"), output, "skipped")
        if reports:
            layout = FileLayout(
                ["folder", "report", "path"], _report_path, header=lambda _: "elapse"
            )
            files = write_text_files(
                format_elapsed_lines(inputs.filter("has_stages")), run, layout
            )
    if reports and show:
        show_reports(files)
    return SplitLogReports(
        matrices, inputs.select("path", "status", "report", "elapse")
    )
