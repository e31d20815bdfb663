"""Query comparison matrices, built from event logs or previously generated reports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, substring_index, try_sum, when

from emberscope.functions import names, numbers, paths
from emberscope.functions.sql_text import RULE_MEASURES
from emberscope.operators import rules
from emberscope.operators.attribution import (
    EXECUTION_KEY,
    OWNER_COLUMNS,
    get_first_starts,
    attribute_to_executions,
)
from emberscope.operators.executions import compute_execution_costs
from emberscope.operators.matrices import (
    Matrices,
    fill_matrices,
    matrix_columns,
    single_row_matrices,
)
from emberscope.operators.spans import execution_name
from emberscope.plans.staging import materialize
from emberscope.schema import EXECUTION_START, JOB_START, STAGE_COMPLETED
from emberscope.sources import report_files
from emberscope.sources.events import read_events


def _execution_columns(executions: DataFrame, naming: str) -> DataFrame:
    labelled = executions.withColumn(
        "label", names.extract_report_label(execution_name(naming))
    )
    return matrix_columns(
        labelled.drop("description"), ["log_id"], "execution_id", "execution_id"
    )


def stage_matrices(logs: DataFrame, naming: str = "default") -> Matrices:
    """Build a matrix of stage metrics by execution for each log, attributing stages by id."""
    events = materialize(
        read_events(
            logs,
            [EXECUTION_START, JOB_START, STAGE_COMPLETED],
            [*OWNER_COLUMNS, "execution_id", "description", "accumulables"],
        )
    )
    # explode_outer keeps completed stages without metrics, so their executions still get a column.
    totals = materialize(
        attribute_to_executions(events, STAGE_COMPLETED)
        .selectExpr(*EXECUTION_KEY, "explode_outer(accumulables) AS entry")
        .groupBy(*EXECUTION_KEY, "entry.name", expr("entry IS NOT NULL AS is_metric"))
        .agg(expr("sum(entry.value) AS value"))
    )
    executions = get_first_starts(events, "description").join(
        totals, EXECUTION_KEY, "semi"
    )
    columns = _execution_columns(executions, naming)
    return fill_matrices(
        columns, totals.filter("is_metric"), ["log_id"], "execution_id"
    )


def elapsed_matrices(logs: DataFrame, naming: str = "default") -> Matrices:
    """Build a single-row stage time matrix per log, for executions with a completed stage."""
    executions = (
        compute_execution_costs(logs, "completions", "elapse")
        .filter("start IS NOT NULL AND completions > 0")
        .select(*EXECUTION_KEY, "start.description", "elapse")
    )
    return single_row_matrices(
        _execution_columns(executions, naming), ["log_id"], "elapse"
    )


def span_matrices(spans: DataFrame, totals: DataFrame) -> Matrices:
    """Build a matrix of stage metric ``totals`` by span for each log."""
    queries = spans.select(
        "log_id", "ordinal", names.extract_report_label("execution_name").alias("label")
    )
    columns = matrix_columns(queries, ["log_id"], "ordinal")
    return fill_matrices(columns, totals, ["log_id"], "ordinal")


def rule_matrices(logs: DataFrame, marker: str = names.DEFAULT_MARKER) -> Matrices:
    """Build a matrix of rules by query tag for each log.

    Only tags starting with ``--<marker>`` (case-insensitive) are included. Each cell is a
    struct of the four measures from the tag's latest update.
    """
    latest_updates = rules.last_update_per_tag(rules.last_update_per_execution(logs))
    matching_updates = materialize(
        latest_updates.filter(col("tag").rlike(rf"(?i)\A--{re.escape(marker)}"))
    )
    queries = matching_updates.select(
        "log_id", "tag", names.extract_rule_label("tag", marker).alias("label")
    )
    values = rules.rule_totals(matching_updates, ["log_id", "tag"]).selectExpr(
        "log_id", "tag", "rule AS name", f"struct({', '.join(RULE_MEASURES)}) AS value"
    )
    return fill_matrices(
        matrix_columns(queries, ["log_id"], "tag"), values, ["log_id"], "tag"
    )


def _run_column(per_run: bool) -> Column:
    return (
        paths.extract_run_path("path") if per_run else substring_index("path", "/", 1)
    ).alias("run")


def stage_report_matrices(
    files: DataFrame, per_run: bool = True, quoting: str = "standard"
) -> Matrices:
    """Build a matrix of stage metrics by stage report, per run or for the whole folder."""
    reports = report_files.reports_of_kind(files, "stage")
    values = (
        report_files.name_value_rows(reports, quoting)
        .groupBy("path", "name")
        .agg(F.sum(numbers.parse_metric_value("text")).alias("value"))
        .select("*", _run_column(per_run))
    )
    columns = matrix_columns(
        reports.select(_run_column(per_run), "path", "label"), ["run"], "path"
    )
    return fill_matrices(columns, values, ["run"], "path")


def elapsed_report_matrices(files: DataFrame, per_run: bool = True) -> Matrices:
    """Build a single-row matrix of elapsed report totals, per run or for the whole folder."""
    reports = report_files.reports_of_kind(files, "elapse").select(
        _run_column(per_run),
        "path",
        "label",
        report_files.parse_elapsed_total().alias("elapse"),
    )
    return single_row_matrices(
        matrix_columns(reports, ["run"], "path"), ["run"], "elapse"
    )


def rule_file_matrices(
    files: DataFrame,
    series: Sequence[str],
    marker: str = names.DEFAULT_MARKER,
    per_run: bool = True,
    quoting: str = "standard",
) -> Matrices:
    """Build a matrix of rules by series file per run and ``measure``, ignoring trailing junk."""
    group_cols = ["run", "measure"]
    series_files = report_files.filter_by_series(files, series, marker)
    queries = series_files.select(
        _run_column(per_run),
        "measure",
        "path",
        names.extract_rule_label("path", marker).alias("label"),
    )
    totals = (
        report_files.name_value_rows(
            report_files.strip_trailing_junk(series_files), quoting
        )
        .filter("name IS NOT NULL")
        .groupBy("path", "name")
        .agg(try_sum(numbers.parse_counter("text")).alias("value"))
    )
    values = report_files.filter_by_series(totals, series, marker).select(
        "*", _run_column(per_run)
    )
    return fill_matrices(
        matrix_columns(queries, group_cols, "path"), values, group_cols, "path"
    )


def split_log_totals(lines: DataFrame) -> DataFrame:
    """Return ``folder``, ``label``, ``has_stages`` and ``elapse`` for each ``path`` in ``lines``.

    Only files named ``single_event*execId*`` are parsed; ``has_stages`` is null for the others.
    """
    is_split_log = paths.file_name("log_id").rlike(r"(?s)\Asingle_event.*execId")
    logs = lines.selectExpr("path AS log_id", "0L AS line_no", "line")
    events = read_events(
        logs.filter(is_split_log), [STAGE_COMPLETED], ["duration_ms"], True
    )
    return (
        events.unionByName(logs.select("log_id"), allowMissingColumns=True)
        .groupBy("log_id")
        .agg(
            when(is_split_log, count_if("has_stages") > 0).alias("has_stages"),
            expr("try_sum(duration_ms) AS elapse"),
            paths.parent_folder("log_id").alias("folder"),
            names.extract_split_file_label(paths.file_name("log_id")).alias("label"),
        )
        .withColumnRenamed("log_id", "path")
    )


def split_log_matrices(totals: DataFrame) -> Matrices:
    """Build a single-row stage time matrix per folder, for split logs that have stages."""
    queries = totals.filter("has_stages").select("folder", "path", "label", "elapse")
    return single_row_matrices(
        matrix_columns(queries, ["folder"], "path"), ["folder"], "elapse"
    )
