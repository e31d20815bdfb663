"""Data quality checks to run on event logs before relying on their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberscope.operators.stages import sum_named_metric
from emberscope.schema import STAGE_COMPLETED, TASK_END, is_event, kind_of_event
from emberscope.sources.events import parse_lines, read_events


def count_event_types(lines: DataFrame) -> DataFrame:
    """Count lines and bytes per log and event type; malformed lines have a null type."""
    lines_with_size = lines.withColumn("size", expr("bigint(octet_length(line))"))
    return (
        parse_lines(lines_with_size)
        .groupBy("log_id", "event")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(size) AS bytes"),
            expr("max(size) AS longest"),
        )
    )


def validate_logs(lines: DataFrame) -> DataFrame:
    """Count malformed lines, duplicate events and unmatched events in each log.

    Each line is keyed by its content hash and by every execution or stage id it references.
    A single aggregation then finds duplicates and matches Starts to Ends and jobs to completions.
    """
    events = parse_lines(lines, ["execution_id", "stage_id", "stage_ids"]).selectExpr(
        "*", f"{kind_of_event()} AS kind"
    )
    referenced_ids_sql = """array_compact(CASE WHEN kind IN ('start', 'end') THEN array(execution_id)
                                      WHEN kind = 'stage' THEN array(stage_id)
                                      WHEN kind = 'job' THEN stage_ids END)"""
    keyed_events = events.selectExpr(
        "log_id",
        "kind",
        "if(event IS NULL, NULL, unhex(sha2(line, 256))) AS digest",
        f"explode(concat(array(bigint(NULL)), coalesce({referenced_ids_sql}, array()))) AS id",
    )
    key_stats = keyed_events.groupBy(
        "log_id",
        "id",
        expr("if(id IS NULL, digest, NULL) AS text"),
        expr("id IS NOT NULL AND kind IN ('start', 'end') AS is_execution"),
    ).agg(
        expr("count(*) AS copies"),
        expr("any(kind = 'application_end') AS finishes"),
        expr("any(kind IN ('start', 'job')) AS opened"),
        expr("any(kind IN ('end', 'stage')) AS closed"),
    )
    return key_stats.groupBy("log_id").agg(
        expr("sum(if(id IS NULL, copies, 0)) AS lines"),
        expr("sum(if(id IS NULL AND text IS NULL, copies, 0)) AS broken_lines"),
        expr("sum(if(text IS NULL, 0, copies - 1)) AS repeated_events"),
        expr("any(finishes) AS finished"),
        expr("count_if(is_execution AND NOT closed) AS unclosed_executions"),
        expr("count_if(is_execution AND NOT opened) AS orphan_ends"),
        expr(
            "count_if(id IS NOT NULL AND NOT is_execution AND NOT opened) AS unlisted_stages"
        ),
    )


def stage_task_reconciliation(logs: DataFrame) -> DataFrame:
    """Reconcile each stage attempt's reported run time with the sum of its task run times.

    A mismatch indicates task events that are missing, duplicated or logged after their stage.
    """
    events = read_events(
        logs,
        [STAGE_COMPLETED, TASK_END],
        ["stage_id", "attempt", "num_tasks", "accumulables", "executor_run_time"],
    ).withColumn("reported_ms", sum_named_metric("internal.metrics.executorRunTime"))
    is_task = is_event(TASK_END)
    completion_line = f"if({is_task}, NULL, line_no)"
    return (
        events.filter("stage_id IS NOT NULL AND attempt IS NOT NULL")
        .groupBy("log_id", "stage_id", "attempt")
        .agg(
            expr(f"max_by(num_tasks, {completion_line}) AS declared_tasks"),
            expr(f"max_by(reported_ms, {completion_line}) AS stage_run_ms"),
            expr(f"count_if({is_task}) AS tasks"),
            expr(
                f"try_sum(if({is_task}, coalesce(executor_run_time, 0), 0)) AS task_run_ms"
            ),
        )
        .selectExpr(
            "*",
            """CASE WHEN stage_run_ms IS NULL THEN 'no_completion' WHEN tasks = 0 THEN 'no_tasks'
                    WHEN stage_run_ms = task_run_ms THEN 'match' ELSE 'mismatch' END AS status""",
        )
    )
