"""Cost metrics per SQL execution, with stages and tasks attributed by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    row_number,
    try_divide,
    try_subtract,
    try_sum,
)

from emberscope.functions.names import default_name
from emberscope.functions.numbers import to_utc_date
from emberscope.operators.attribution import (
    EXECUTION_KEY,
    OWNER_COLUMNS,
    aggregate_by_execution,
    attribute_to_executions,
    aggregate_with_owner,
)
from emberscope.operators.spans import IS_START, BOUNDARY_EVENTS
from emberscope.plans.ordered import interval_overlap
from emberscope.plans.staging import materialize
from emberscope.schema import JOB_START, STAGE_COMPLETED, TASK_END, is_event
from emberscope.sources.events import read_events

MEASURES = {
    "completions": (STAGE_COMPLETED, "1"),
    "elapse": (STAGE_COMPLETED, "duration_ms"),
    "tasks": (TASK_END, "1"),
    "run_ms": (TASK_END, "executor_run_time"),
    "cpu_ns": (TASK_END, "executor_cpu_time"),
    "shuffle_read_bytes": (TASK_END, "shuffle_read_bytes"),
    "shuffle_write_bytes": (TASK_END, "shuffle_bytes_written"),
    "spilled_bytes": (TASK_END, "disk_bytes_spilled"),
}


def compute_execution_costs(logs: DataFrame, *measures: str) -> DataFrame:
    """Sum the selected ``MEASURES`` with :func:`aggregate_by_execution`.

    Null totals are filled with 0, except for ``elapse``.
    """
    totals = aggregate_by_execution(logs, **{name: MEASURES[name] for name in measures})
    return totals.fillna(0, [name for name in measures if name != "elapse"])


def _with_execution_name(totals: DataFrame) -> DataFrame:
    name = default_name("execution_id", "start.description")
    return totals.filter("start IS NOT NULL").withColumn("execution_name", name)


def execution_stage_totals(logs: DataFrame) -> DataFrame:
    """Sum each stage metric per execution. Non-SQL stages have a null execution id."""
    events = read_events(
        logs, [JOB_START, STAGE_COMPLETED], [*OWNER_COLUMNS, "accumulables"]
    )
    entries = (
        events.selectExpr("*", "explode_outer(accumulables) AS entry")
        .filter(f"entry IS NOT NULL OR {is_event(JOB_START)}")
        .select("*", "entry.name", "entry.value")
    )
    total = expr("sum(value) AS value")
    stages = aggregate_with_owner(entries, STAGE_COMPLETED, ["name"], total)
    return stages.groupBy(*EXECUTION_KEY, "name").agg(total)


def execution_costs(logs: DataFrame) -> DataFrame:
    """Return stage time, task count, run time, CPU time and shuffle volume per execution."""
    measures = [name for name in MEASURES if name != "spilled_bytes"]
    return _with_execution_name(compute_execution_costs(logs, *measures)).select(
        *EXECUTION_KEY, "execution_name", *measures
    )


def root_execution_costs(logs: DataFrame) -> DataFrame:
    """Roll up nested execution costs to the root execution (the user-submitted statement)."""
    return (
        compute_execution_costs(logs, "completions", "elapse")
        .filter("execution_id IS NOT NULL AND (start IS NOT NULL OR completions > 0)")
        .withColumn("root_id", coalesce("start.root_execution_id", "execution_id"))
        .groupBy("log_id", "root_id")
        .agg(
            expr("count(*) AS members"),
            expr("sum(completions) AS completions"),
            expr("try_sum(elapse) AS elapse"),
            expr("try_sum(if(execution_id != root_id, elapse, NULL)) AS nested_elapse"),
        )
    )


def top_shuffle_executions(logs: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top ``per_day`` executions by shuffle bytes written."""
    costs = _with_execution_name(
        compute_execution_costs(logs, "shuffle_write_bytes", "spilled_bytes")
    )
    # The rank filter below is pushed down, so each task keeps only its top N before the shuffle.
    rank_window = Window.partitionBy("day").orderBy(
        desc("shuffle_write_bytes"), *EXECUTION_KEY
    )
    return (
        costs.filter("start.time_ms IS NOT NULL AND shuffle_write_bytes > 0")
        .withColumn("day", to_utc_date("start.time_ms"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {per_day}")
        .select(
            "day",
            "place",
            *EXECUTION_KEY,
            "execution_name",
            "shuffle_write_bytes",
            "spilled_bytes",
        )
    )


def first_start_and_end(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of each execution's first Start and End as ``start`` and ``end``."""
    struct_sql = f"struct(line_no, {', '.join(columns)})"
    return (
        events.filter(f"{is_event(*BOUNDARY_EVENTS)} AND execution_id IS NOT NULL")
        .groupBy(*EXECUTION_KEY)
        .agg(
            expr(f"min(if({IS_START}, {struct_sql}, NULL)) AS start"),
            expr(f"min(if({IS_START}, NULL, {struct_sql})) AS `end`"),
        )
    )


def execution_wall_clock(logs: DataFrame) -> DataFrame:
    """Compare total stage time with wall-clock time for each execution.

    ``busy_ms`` is the time with at least one stage running, so ``elapse > busy_ms`` indicates
    parallel stages. ``idle_ms`` is time spent planning, listing files or waiting.
    """
    events = materialize(
        read_events(
            logs,
            [*BOUNDARY_EVENTS, JOB_START, STAGE_COMPLETED],
            [*OWNER_COLUMNS, "execution_id", "time_ms", "submission_ms", "duration_ms"],
        )
    )
    stages = attribute_to_executions(events, STAGE_COMPLETED)
    elapsed = stages.groupBy(*EXECUTION_KEY).agg(try_sum("duration_ms").alias("elapse"))
    overlap = interval_overlap(
        stages.filter("duration_ms > 0"),
        EXECUTION_KEY,
        "submission_ms",
        "submission_ms + duration_ms",
    )
    return (
        first_start_and_end(events, "time_ms")
        .filter("start IS NOT NULL")
        .join(elapsed, EXECUTION_KEY, "left")
        .join(overlap, EXECUTION_KEY, "left")
        .selectExpr(
            *EXECUTION_KEY,
            "try_subtract(`end`.time_ms, start.time_ms) AS wall_ms",
            "elapse",
            "coalesce(covered, 0) AS busy_ms",
        )
        .withColumn("idle_ms", try_subtract("wall_ms", "busy_ms"))
    )


def retry_waste(logs: DataFrame) -> DataFrame:
    """Compute slot time wasted on failed and killed tasks, per execution and end reason."""
    events = read_events(
        logs, [JOB_START, TASK_END], [*OWNER_COLUMNS, "reason", "slot_ms"]
    )
    stages = aggregate_with_owner(
        events,
        TASK_END,
        ["reason"],
        expr("count(*) AS tasks"),
        expr("try_sum(slot_ms) AS ms"),
    )
    by_reason = stages.groupBy(*EXECUTION_KEY, "reason").agg(
        expr("sum(tasks) AS tasks"),
        expr("count(stage) AS stages"),
        expr("try_sum(ms) AS wasted_ms"),
    )
    total_slot_ms = try_sum("wasted_ms").over(Window.partitionBy(*EXECUTION_KEY))
    shares = by_reason.withColumn(
        "wasted_share", try_divide("wasted_ms", total_slot_ms)
    )
    return shares.filter("reason != 'Success'")
