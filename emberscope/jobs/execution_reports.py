"""Stage, task and elapsed reports for each SQL execution.

Reports are written to ``<output>/<log_id>/<ordinal>_<execution name>/<kind>/``. The ordinal
disambiguates executions with the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from emberscope.functions.names import NAMING_STRATEGIES
from emberscope.jobs import arguments
from emberscope.jobs.arguments import Source, require_source_and_output, require_choice
from emberscope.operators.attribution import OWNER_COLUMNS, events_by_owner
from emberscope.operators.spans import (
    BOUNDARY_EVENTS,
    NAME_COLUMNS,
    block_offset_in_span,
    events_by_span,
)
from emberscope.operators.stages import metric_totals
from emberscope.operators.tasks import TASK_REPORT_COLUMNS
from emberscope.plans.joins import lookup_join
from emberscope.plans.staging import materialize
from emberscope.schema import STAGE_COMPLETED, TASK_END, is_event
from emberscope.sinks import reports
from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import (
    check_no_existing_files,
    safe_name,
    write_text_files,
)
from emberscope.sources.codecs import select_eof_rows
from emberscope.sources.events import read_events

ASSIGNMENT_STRATEGIES = {"position": events_by_span, "id": events_by_owner}

_SPAN_KEY = ["log_id", "ordinal"]
_REPORT_KEY = [*_SPAN_KEY, "execution_name"]


@dataclass(frozen=True)
class ExecutionReports:
    """Results of a run: reported and skipped executions, stage totals and output files."""

    executions: DataFrame
    skipped: DataFrame
    stage_totals: DataFrame
    files: DataFrame

    def summary(self) -> DataFrame:
        """Return the stage and task row counts and elapsed time of each reported execution."""
        row_counts = self.files.groupBy(*_SPAN_KEY).agg(
            expr("sum(if(kind = 'stage', data_rows, 0)) AS stage_rows"),
            expr("sum(if(kind = 'task', data_rows, 0)) AS task_rows"),
        )
        joined_df = self.executions.join(row_counts, _SPAN_KEY)
        return joined_df.select(*_REPORT_KEY, "stage_rows", "task_rows", "elapse")


def _report_folder(report: dict) -> str:
    execution_folder = f"{report['ordinal']}_{report['execution_name']}"
    return (
        f"{safe_name(report['log_id'])}/{safe_name(execution_folder)}/{report['kind']}"
    )


def _parse_report_events(logs: DataFrame, assign: str) -> DataFrame:
    """Parse all report events in a single scan, reducing each task to its formatted report line."""
    columns = [
        *NAME_COLUMNS,
        *OWNER_COLUMNS * (assign == "id"),
        "duration_ms",
        "accumulables",
    ]
    event_types = [*BOUNDARY_EVENTS, STAGE_COMPLETED, TASK_END]
    events = read_events(
        logs,
        event_types,
        [*columns, *TASK_REPORT_COLUMNS],
        or_with_stages=True,
        or_file_ends=True,
    )
    task_line = when(expr(is_event(TASK_END)), reports.task_line())
    task_only_columns = (name for name in TASK_REPORT_COLUMNS if name not in columns)
    return materialize(
        events.withColumn("task_line", task_line).drop(*task_only_columns)
    )


def _write_task_reports(
    assigned_events: DataFrame, skipped: DataFrame, run: Run
) -> DataFrame:
    """Write task reports, reusing the block partitioning that matched tasks to Start events.

    Each execution's Start event creates the first part file of its report.
    """
    rows = assigned_events.filter("task_line IS NOT NULL OR line_no = first_line_no")
    # A span with no stages of its own can still contain late tasks from an earlier query.
    rows = lookup_join(
        rows, skipped.select(*_SPAN_KEY), _SPAN_KEY, col("block"), "left_anti"
    )
    rows = reports.format_task_lines(rows, col("task_line"), block_offset_in_span())
    rows = rows.selectExpr("*", "'task' AS kind", "string(NULL) AS name")
    layout = reports.report_layout([*_REPORT_KEY, "block"], _report_folder)
    return write_text_files(rows, run, layout, replace=True, in_place=True).drop(
        "block"
    )


def write_execution_reports(
    logs: DataFrame, run: Run, naming: str = "default", assign: str = "position"
) -> ExecutionReports:
    """Write per-execution reports within an existing run. See :func:`analyze_executions`."""
    parsed_df = _parse_report_events(logs, assign)
    events = parsed_df.filter("event IS NOT NULL").drop("file_end")
    assign_events = ASSIGNMENT_STRATEGIES[assign]
    non_task_events = events.filter("task_line IS NULL OR has_stages").drop("task_line")
    stage_events = materialize(assign_events(non_task_events, naming))
    executions = materialize(
        stage_events.groupBy(*_REPORT_KEY).agg(
            expr("any(has_stages) AS has_stages"),
            expr("try_sum(duration_ms) AS elapse"),
        )
    )
    reported = executions.filter("has_stages").drop("has_stages")
    report_keys = reported.select(*_REPORT_KEY)
    skipped = executions.filter("NOT has_stages").select(*_REPORT_KEY)
    stage_totals = metric_totals(stage_events, _REPORT_KEY)

    lines_by_kind = {
        "stage": reports.format_stage_lines(stage_totals),
        "elapse": reports.format_elapsed_lines(reported),
    }
    placeholders = reports.first_part_placeholders(
        report_keys, [*lines_by_kind, "task"]
    )
    check_no_existing_files(
        placeholders, run, reports.report_layout(_REPORT_KEY, _report_folder)
    )
    files = reports.write_reports(
        report_keys, lines_by_kind, run, _report_folder, replace=True
    )
    task_files = _write_task_reports(
        assign_events(events.drop("accumulables"), naming), skipped, run
    )
    arguments.report_aside(skipped, run.folder, "skipped")
    if "file_end" in parsed_df.columns:
        arguments.report_damaged_files(select_eof_rows(parsed_df), run.folder)
    return ExecutionReports(
        reported, skipped, stage_totals, files.unionByName(task_files)
    )


def analyze_executions(
    spark: SparkSession,
    logs: Source,
    output: str,
    naming: str = "default",
    assign: str = "position",
    show: bool = False,
) -> ExecutionReports:
    """Write stage, task and elapsed reports for every execution with at least one stage.

    ``naming`` is ``default`` or ``tagged``. ``assign`` is ``position``, which splits logs into
    spans, or ``id``, which also handles nested and concurrent queries. ``show`` prints the
    first 100 rows of each report. Executions without stages are listed under ``_skipped``; those
    whose stages never completed get empty reports. Completed reports are never overwritten.
    """
    require_source_and_output(logs, output)
    require_choice("naming", naming, NAMING_STRATEGIES)
    require_choice("assign", assign, ASSIGNMENT_STRATEGIES)
    with Run(spark, output, "analyze_executions") as run:
        lines = arguments.load_logs_with_eof_markers(spark, logs)
        result = write_execution_reports(lines, run, naming, assign)
    if show:
        reports.show_reports(result.files)
    return result
