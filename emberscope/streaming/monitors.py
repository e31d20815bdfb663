"""Live reports on running applications, independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from emberscope.functions.numbers import METRIC_TYPE, floor_div
from emberscope.functions.sql_text import RULE_MEASURES
from emberscope.operators import rules
from emberscope.operators.attribution import (
    EXECUTION_KEY,
    OWNER_COLUMNS,
    aggregate_by_stage,
)
from emberscope.operators.executions import first_start_and_end
from emberscope.operators.spans import BOUNDARY_EVENTS, NAME_COLUMNS, execution_name
from emberscope.operators.stages import completions
from emberscope.operators.tasks import tasks
from emberscope.plans.joins import lookup_join
from emberscope.plans.ordered import block_index, with_running_aggregates
from emberscope.plans.staging import materialize
from emberscope.schema import EXECUTION_START, JOB_START, STAGE_COMPLETED, is_event
from emberscope.sinks.keyed_table import KeyedTable
from emberscope.sources.events import read_events
from emberscope.streaming.runner import DerivedMonitor, Monitor, Step, deduplicate_lines

WINDOW_SLIDE_MS = 5 * 60_000
SLIDES_PER_WINDOW = 2
SESSION_GAP_MS = 30 * 60_000
LINES_PER_MASK = 62

_UNBOUNDED_END = 2**63 - 1


def stage_totals(feed: DataFrame) -> DataFrame:
    """Sum the stage metrics of each log and count the ``entries`` in each total."""
    return (
        deduplicate_lines(completions(feed, "accumulables"))
        .selectExpr("log_id", "inline(accumulables)")
        .groupBy("log_id", "name")
        .agg(expr("sum(value) AS value"), expr("count(*) AS entries"))
    )


def task_windows(feed: DataFrame) -> DataFrame:
    """Aggregate tasks, failures, run time and shuffle writes in sliding windows of finish time."""
    tasks_df = tasks(
        feed, "finish_time", "failed", "executor_run_time", "shuffle_bytes_written"
    )
    slide = f"finish_time div {WINDOW_SLIDE_MS}"
    return (
        deduplicate_lines(tasks_df.filter("finish_time > 0"))
        .selectExpr(
            "*",
            f"explode(sequence({slide} - {SLIDES_PER_WINDOW - 1}, {slide})) AS slide",
        )
        .groupBy("log_id", expr(f"slide * {WINDOW_SLIDE_MS} AS window_start_ms"))
        .agg(
            expr("count(*) AS tasks"),
            expr("count_if(failed) AS failed"),
            expr("try_sum(coalesce(executor_run_time, 0)) AS run_ms"),
            expr("try_sum(coalesce(shuffle_bytes_written, 0)) AS shuffle_write_bytes"),
        )
    )


def execution_status(feed: DataFrame) -> DataFrame:
    """Classify each execution as ``finished``, ``open`` or ``end_only`` (no Start event).

    Only the Start and End with the lowest line numbers are used, so no deduplication is needed.
    """
    events_df = read_events(feed, BOUNDARY_EVENTS, [*NAME_COLUMNS, "time_ms"])
    paired_df = first_start_and_end(
        events_df.withColumn("name", execution_name()), "time_ms", "name"
    )
    return paired_df.selectExpr(
        *EXECUTION_KEY,
        """CASE WHEN start IS NULL THEN 'end_only' WHEN `end` IS NULL THEN 'open'
                ELSE 'finished' END AS status""",
        "start.name AS execution_name",
        "start.time_ms AS start_ms",
        "`end`.time_ms AS end_ms",
        "try_subtract(`end`.time_ms, start.time_ms) AS wall_ms",
    )


def stage_times(feed: DataFrame) -> DataFrame:
    """Return each stage's completion count, total duration and owning execution, if known yet."""
    events_df = read_events(
        feed, [JOB_START, STAGE_COMPLETED], [*OWNER_COLUMNS, "duration_ms"]
    )
    stages_df = aggregate_by_stage(
        deduplicate_lines(events_df),
        [],
        expr(f"count_if({is_event(STAGE_COMPLETED)}) AS completions"),
        expr("try_sum(duration_ms) AS elapse"),
    )
    return stages_df.withColumnRenamed("owner_id", "execution_id")


def execution_elapsed(stages: DataFrame) -> DataFrame:
    """Sum stage durations per execution. A late job start reassigns its stages to their query."""
    return (
        stages.filter("completions > 0")
        .groupBy(*EXECUTION_KEY)
        .agg(expr("sum(completions) AS completions"), expr("try_sum(elapse) AS elapse"))
    )


def latest_rules(executions: DataFrame) -> DataFrame:
    """Return the rule timings from each tag's latest update, by line number."""
    return rules.rule_totals(
        rules.last_update_per_tag(executions), ["log_id", "tag", "line_no"]
    )


def start_slots(feed: DataFrame) -> DataFrame:
    """Aggregate Starts by time slot. Slots are one session gap long, so none spans two sessions."""
    starts_df = read_events(feed, [EXECUTION_START], ["time_ms"]).filter(
        "time_ms IS NOT NULL"
    )
    return (
        deduplicate_lines(starts_df)
        .groupBy("log_id", floor_div("time_ms", SESSION_GAP_MS).alias("slot"))
        .agg(
            expr("min(time_ms) AS first_ms"),
            expr("max(time_ms) AS last_ms"),
            expr("count(*) AS starts"),
        )
    )


def query_sessions(slots: DataFrame) -> DataFrame:
    """Sessionize queries, splitting where consecutive Starts are more than the session gap apart.

    A log has at most 48 slots per day regardless of volume, so they all fit in one task.
    """
    over_clause = "OVER (PARTITION BY log_id ORDER BY slot)"
    is_same_session = (
        f"try_subtract(first_ms, lag(last_ms) {over_clause}) <= {SESSION_GAP_MS}"
    )
    return (
        slots.selectExpr("*", f"{is_same_session} AS continues")
        .selectExpr(
            "*", f"max(if(continues, NULL, first_ms)) {over_clause} AS first_start_ms"
        )
        .groupBy("log_id", "first_start_ms")
        .agg(expr("max(last_ms) AS last_start_ms"), expr("sum(starts) AS starts"))
    )


def arrived_lines(feed: DataFrame) -> DataFrame:
    """Encode received line numbers as bitmasks, where bit 0 of ``mask`` is ``first_line``."""
    bit_index = f"line_no % {LINES_PER_MASK}"
    return (
        feed.filter("line_no > 0")
        .groupBy("log_id", expr(f"line_no - {bit_index} AS first_line"))
        .agg(expr(f"bit_or(shiftleft(1L, int({bit_index}))) AS mask"))
    )


def subtract_arrived_lines(gaps_df: DataFrame, masks_df: DataFrame) -> DataFrame:
    """Return the gaps that remain after subtracting the received lines in ``masks_df``.

    Uses a sweep line over line numbers: a running ``level`` is incremented on entering a gap and
    decremented on entering a run of received lines. Lines at level 1 are still missing.
    """
    bits_df = masks_df.selectExpr("*", f"explode(sequence(0, {LINES_PER_MASK})) AS bit")
    run_bounds_df = bits_df.filter(
        "getbit(mask ^ shiftleft(mask, 1), bit) = 1"
    ).selectExpr(
        "log_id", "first_line + (bit - 1) AS after", "1 - 2 * getbit(mask, bit) AS step"
    )
    gap_bounds_df = gaps_df.selectExpr(
        "log_id", "stack(2, first_missing - 1, 1, last_missing, -1)"
    )
    deltas_df = (
        run_bounds_df.union(gap_bounds_df)
        .groupBy("log_id", "after")
        .agg(F.sum("step").alias("step"))
    )
    levels_df = with_running_aggregates(
        materialize(deltas_df.filter("step != 0")),
        ["log_id"],
        ["after"],
        block_index("after"),
        level=(F.sum, col("step")),
        since=(F.max, col("after")),
    )
    return levels_df.filter("level = 1").selectExpr(
        "log_id", "since + 1 AS first_missing", "after AS last_missing"
    )


class GapMonitor(Monitor):
    """Track ranges of missing lines between line 1 and the highest line received.

    Only gaps are stored, including the unbounded gap after each log's highest line. Each batch
    updates the gaps that overlap its line range, without rereading previously received lines.
    """

    def store(self, spark: SparkSession, folder: str, updates_df: DataFrame) -> None:
        table = self._gaps(spark, folder)
        masks_df = materialize(updates_df)
        ranges_df = masks_df.groupBy("log_id").agg(
            expr("min(first_line) AS low"), expr("max(first_line) AS high")
        )
        old_gaps_df = table.read()
        new_logs_df = ranges_df
        if table.version():
            stored_df = table.read_matching(ranges_df.select("log_id"))
            new_logs_df = ranges_df.join(
                stored_df.filter(f"last_missing = {_UNBOUNDED_END}"), "log_id", "anti"
            )
            overlaps_batch = (
                f"last_missing >= low AND first_missing - {LINES_PER_MASK} < high"
            )
            joined_df = lookup_join(
                stored_df, ranges_df, ["log_id"], block_index("first_missing")
            )
            old_gaps_df = materialize(
                joined_df.filter(overlaps_batch).select(*stored_df.columns)
            )
        gaps_df = old_gaps_df.union(
            new_logs_df.selectExpr("log_id", "1L", str(_UNBOUNDED_END))
        )
        table.replace(
            old_gaps_df, materialize(subtract_arrived_lines(gaps_df, masks_df))
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        gaps_df = (
            self._gaps(spark, folder).read().filter(f"last_missing < {_UNBOUNDED_END}")
        )
        return gaps_df.selectExpr("*", "last_missing - first_missing + 1 AS lines")

    @staticmethod
    def _gaps(spark: SparkSession, folder: str) -> KeyedTable:
        schema = "log_id string, first_missing bigint, last_missing bigint"
        return KeyedTable(
            spark, f"{folder}/result", schema, ["log_id", "first_missing"]
        )


STAGE_TOTALS = Monitor(
    Step(
        stage_totals,
        "log_id string, name string",
        f"value {METRIC_TYPE}, entries bigint",
    )
)
TASK_WINDOWS = Monitor(
    Step(
        task_windows,
        "log_id string, window_start_ms bigint",
        "tasks bigint, failed bigint, run_ms bigint, shuffle_write_bytes bigint",
    )
)
EXECUTION_STATUS = Monitor(
    Step(
        execution_status,
        "log_id string, execution_id bigint",
        "status string, execution_name string, start_ms bigint, end_ms bigint, wall_ms bigint",
    )
)
EXECUTION_ELAPSED = DerivedMonitor(
    Step(
        stage_times,
        "log_id string, stage bigint",
        "execution_id bigint, completions bigint, elapse bigint",
    ),
    Step(
        execution_elapsed,
        "log_id string, execution_id bigint",
        "completions bigint, elapse bigint",
    ),
    scope=EXECUTION_KEY,
)
LATEST_RULES = DerivedMonitor(
    Step(
        rules.last_update_per_execution,
        "log_id string, execution_id bigint",
        "tag string, last_update struct<line_no: bigint, rule_lines: array<string>>",
    ),
    Step(
        latest_rules,
        "log_id string, tag string, rule string",
        ", ".join(f"{name} bigint" for name in ("line_no", *RULE_MEASURES)),
    ),
    scope=["log_id", "tag"],
)
QUERY_SESSIONS = DerivedMonitor(
    Step(
        start_slots,
        "log_id string, slot bigint",
        "first_ms bigint, last_ms bigint, starts bigint",
    ),
    Step(
        query_sessions,
        "log_id string, first_start_ms bigint",
        "last_start_ms bigint, starts bigint",
    ),
    scope=["log_id"],
)
MISSING_LINES = GapMonitor(
    Step(arrived_lines, "log_id string, first_line bigint", "mask bigint")
)

MONITORS = {
    "stage_totals": STAGE_TOTALS,
    "task_windows": TASK_WINDOWS,
    "execution_status": EXECUTION_STATUS,
    "execution_elapsed": EXECUTION_ELAPSED,
    "latest_rules": LATEST_RULES,
    "query_sessions": QUERY_SESSIONS,
    "missing_lines": MISSING_LINES,
}
