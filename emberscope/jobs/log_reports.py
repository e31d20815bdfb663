"""Per-log stage, task and elapsed reports, written to ``<output>/<kind><log_id>/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from emberscope.jobs.arguments import (
    Source,
    load_logs_with_eof_markers,
    report_damaged_files,
    require_source_and_output,
)
from emberscope.operators import stages, tasks
from emberscope.plans.staging import materialize
from emberscope.schema import STAGE_COMPLETED, TASK_END, is_event
from emberscope.sinks import reports
from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import safe_name
from emberscope.sources.codecs import select_eof_rows
from emberscope.sources.events import read_events
from emberscope.sources.folders import open_history

REPORT_KINDS = ("stage", "task", "elapse")


def _report_folder(report: dict) -> str:
    return safe_name(report["kind"] + report["log_id"])


def _distinct_log_ids(logs: DataFrame) -> DataFrame:
    return logs.select("log_id").distinct()


def _write_single_report(
    log_ids: DataFrame, kind: str, lines: DataFrame, output: str
) -> None:
    with Run(log_ids.sparkSession, output, f"{kind}_report") as run:
        reports.write_reports(log_ids, {kind: lines}, run, _report_folder)


def write_stage_report(logs: DataFrame, output: str) -> DataFrame:
    """Write each log's stage report and return its rows."""
    report = materialize(stages.stage_report(logs))
    _write_single_report(
        _distinct_log_ids(logs), "stage", reports.format_stage_lines(report), output
    )
    return report


def write_task_report(logs: DataFrame, output: str) -> DataFrame:
    """Write each log's task report and return its rows."""
    report = materialize(tasks.task_report(logs))
    _write_single_report(
        _distinct_log_ids(logs),
        "task",
        reports.format_task_lines(report, reports.task_line()),
        output,
    )
    return report


def write_elapsed_report(logs: DataFrame, output: str) -> DataFrame:
    """Write each log's elapsed report and return its rows."""
    report = materialize(stages.elapsed_report(logs))
    _write_single_report(
        report.select("log_id"), "elapse", reports.format_elapsed_lines(report), output
    )
    return report


def _parse_report_events(logs: DataFrame, kinds: list[str]) -> DataFrame:
    """Parse report events in a single scan, reducing each task to its formatted report line."""
    columns = ["duration_ms", "accumulables"]
    event_types = [STAGE_COMPLETED]
    if "task" not in kinds:
        return materialize(read_events(logs, event_types, columns, or_file_ends=True))
    events = read_events(
        logs,
        [*event_types, TASK_END],
        [*columns, *tasks.TASK_REPORT_COLUMNS],
        or_file_ends=True,
    )
    task_line = when(expr(is_event(TASK_END)), reports.task_line())
    return materialize(
        events.withColumn("task_line", task_line).drop(*tasks.TASK_REPORT_COLUMNS)
    )


def _analyze(logs: DataFrame, output: str, kinds: list[str], show: bool):
    """Write the requested report kinds; return the parsed events and the output files."""
    is_file_source = "file_end" in logs.columns
    # Materialize tasks from files to avoid decoding twice. Tables are cheap to rescan instead.
    events = _parse_report_events(logs, kinds if is_file_source else [])
    log_ids = _distinct_log_ids(events if is_file_source else logs)
    lines_by_kind = {
        "stage": reports.format_stage_lines(stages.stage_report(events)),
        "elapse": reports.format_elapsed_lines(
            stages.summed_durations(log_ids, events)
        ),
    }
    if "task_line" in events.columns:
        lines_by_kind["task"] = reports.format_task_lines(
            events.filter(is_event(TASK_END)), col("task_line")
        )
    elif "task" in kinds:
        lines_by_kind["task"] = reports.format_task_lines(
            tasks.task_report(logs), reports.task_line()
        )
    with Run(logs.sparkSession, output, "analyze_logs") as run:
        files = reports.write_reports(
            log_ids, {kind: lines_by_kind[kind] for kind in kinds}, run, _report_folder
        )
        if is_file_source:
            report_damaged_files(select_eof_rows(events), output)
    if show:
        reports.show_reports(files)
    return events, files


def analyze_logs(
    spark: SparkSession,
    logs: Source,
    output: str,
    stage: bool = True,
    task: bool = False,
    elapse: bool = True,
    show: bool = False,
) -> DataFrame:
    """Write the selected reports for each log; return each report's ``data_rows`` count.

    ``show`` prints the first 100 rows of each report. Damaged files are listed under ``_damaged``.
    Raises ``FileExistsError`` without writing anything if any of the reports is already complete.
    """
    require_source_and_output(logs, output)
    kinds = [
        kind
        for kind, is_enabled in zip(REPORT_KINDS, (stage, task, elapse))
        if is_enabled
    ]
    if not kinds:
        return spark.createDataFrame(
            [], "log_id string, kind string, report string, data_rows bigint"
        )
    _, files = _analyze(load_logs_with_eof_markers(spark, logs), output, kinds, show)
    report = expr("concat(kind, log_id) AS report")
    return files.groupBy("log_id", "kind", report).agg(
        expr("sum(data_rows) AS data_rows")
    )


def analyze_history_folder(
    spark: SparkSession, history: str, output: str, show: bool = False
) -> DataFrame:
    """Write stage, task and elapsed reports for every application in a history folder.

    Logs may be in any format. Returns each log's ``name``, ``format``, ``stage_rows``,
    ``task_rows``, ``elapse`` and a ``damaged`` flag, set if any of its files is corrupt or empty.
    Damaged files are read up to the point of corruption and listed under ``_damaged``.
    """
    require_source_and_output(history, output)
    history_source = open_history(spark, str(history))
    events, files = _analyze(
        history_source.lines_and_ends(), output, list(REPORT_KINDS), show
    )
    combined_df = events.select("log_id", "duration_ms", "file_end.problem")
    for df in (history_source.logs(), files.select("log_id", "kind", "data_rows")):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy("log_id").agg(
        expr("max(name) AS name"),
        expr("max(format) AS format"),
        expr("count(problem) > 0 AS damaged"),
        expr("sum(if(kind = 'stage', data_rows, 0)) AS stage_rows"),
        expr("sum(if(kind = 'task', data_rows, 0)) AS task_rows"),
        expr("try_sum(duration_ms) AS elapse"),
    )
