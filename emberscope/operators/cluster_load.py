"""How busy the cluster was, when, and on whose behalf."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, when

from emberscope.functions.numbers import DAY_MS, HOUR_MS, floor_div, to_utc_date
from emberscope.operators.tasks import tasks
from emberscope.plans.ordered import interval_overlap
from emberscope.plans.staging import repartition_across_cores
from emberscope.schema import APPLICATION_START, EXECUTION_START, TASK_END, is_event
from emberscope.sources.events import read_events

HOURS_PER_BLOCK = 4096
_YEAR_10000_MS = 253_402_300_800_000


def _tasks_with_valid_times(logs: DataFrame) -> DataFrame:
    rows = tasks(logs, "launch_time", "finish_time")
    return rows.filter("0 < launch_time AND launch_time < finish_time")


def hourly_task_load(logs: DataFrame) -> DataFrame:
    """Tasks, logs and task time per UTC hour; a task is spread over the hours it ran in.

    A task that finishes after the year 9999 has a time in another unit. No table could hold its
    hours, so the query fails and names the log.
    """
    impossible = (
        "concat('impossible Finish Time ', finish_time, ' in the log ', log_id)"
    )
    finish = (
        f"if(finish_time <= {_YEAR_10000_MS}, finish_time, raise_error({impossible}))"
    )
    # Tasks with the same first and last hour are added up before they are spread out.
    bundles = (
        _tasks_with_valid_times(logs)
        .groupBy(
            "log_id",
            expr(f"launch_time div {HOUR_MS} AS first_hour"),
            expr(f"({finish} - 1) div {HOUR_MS} AS last_hour"),
        )
        .agg(
            expr("count(*) AS tasks"),
            expr(f"sum(launch_time % {HOUR_MS}) AS before_launch"),
            expr(f"sum(pmod(-finish_time, {HOUR_MS})) AS after_finish"),
        )
    )
    busy = (
        f"tasks * {HOUR_MS} - if(hour = first_hour, before_launch, 0)"
        " - if(hour = last_hour, after_finish, 0)"
    )
    blocks = f"explode(sequence(first_hour, last_hour, {HOURS_PER_BLOCK})) AS block"
    hours = f"explode(sequence(block, least(block + {HOURS_PER_BLOCK - 1}, last_hour))) AS hour"
    return (
        repartition_across_cores(bundles.selectExpr("*", blocks), "log_id", "block")
        .selectExpr("*", hours)
        .groupBy(expr(f"hour * {HOUR_MS} AS hour_start_ms"))
        .agg(
            expr("sum(tasks) AS tasks"),
            expr("count(DISTINCT log_id) AS logs"),
            expr(f"sum({busy}) AS busy_ms"),
        )
        .selectExpr("*", f"busy_ms / {HOUR_MS} AS mean_running")
    )


def peak_task_concurrency(logs: DataFrame) -> DataFrame:
    """How many task slots each application used at most, and on average while active."""
    swept = interval_overlap(
        _tasks_with_valid_times(logs), ["log_id"], "launch_time", "finish_time"
    )
    return swept.selectExpr(
        "log_id",
        "peak AS peak_tasks",
        "peak_at AS peak_at_ms",
        "covered AS active_ms",
        "double(summed) / covered AS mean_running",
    )


def cost_rollup(logs: DataFrame) -> DataFrame:
    """Task time by user, application and day, with subtotals.

    ``level`` says how many of the three a row is grouped by, which tells a subtotal from a
    missing name.
    """
    events = read_events(
        logs,
        [APPLICATION_START, TASK_END],
        [
            "user_name",
            "app_name",
            "finish_time",
            "executor_run_time",
            "executor_cpu_time",
        ],
    )
    is_task = is_event(TASK_END)
    # Application starts form groups of their own, which keeps the tasks in a hash aggregate.
    per_day = events.groupBy(
        "log_id",
        when(expr("finish_time > 0"), to_utc_date("finish_time")).alias("day"),
        expr(f"if({is_task}, NULL, struct(user_name, app_name)) AS start"),
    ).agg(
        expr("min(line_no) AS first_line"),
        expr("count(*) AS tasks"),
        expr("sum(CAST(coalesce(executor_run_time, 0) AS decimal(20,0))) AS run_ms"),
        expr("sum(double(coalesce(executor_cpu_time, 0))) AS cpu_ns"),
    )
    first_start = expr("min_by(start, if(start IS NULL, NULL, first_line))")
    charged = (
        per_day.withColumn(
            "first_start", first_start.over(Window.partitionBy("log_id"))
        )
        .filter("start IS NULL")
        .select("*", "first_start.user_name", "first_start.app_name")
    )
    return (
        charged.rollup("user_name", "app_name", "day")
        .agg(
            expr("3 - bit_count(grouping_id()) AS level"),
            expr("count(DISTINCT log_id) AS logs"),
            expr("sum(tasks) AS tasks"),
            expr("try_cast(sum(run_ms) AS bigint) AS run_ms"),
            expr("sum(cpu_ns) / 1e9 AS cpu_seconds"),
        )
        .select(
            "level",
            "user_name",
            "app_name",
            "day",
            "logs",
            "tasks",
            "run_ms",
            "cpu_seconds",
        )
    )


def estimate_distinct_statements(logs: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimates of how many different statements and applications ran each day and week.

    Each day is reduced to HyperLogLog sketches, and a trailing week is the union of seven.
    With 14 bits the standard error is below one percent.
    """
    starts = read_events(logs, [EXECUTION_START], ["description", "time_ms"])
    # Hashed first, because a sketch ignores empty strings.
    statement = "if(description IS NULL, NULL, xxhash64(description))"
    days = (
        starts.filter("time_ms IS NOT NULL")
        .groupBy(floor_div("time_ms", DAY_MS).alias("day_no"))
        .agg(
            expr("count(*) AS starts"),
            expr(f"hll_sketch_agg({statement}, {sketch_bits}) AS statements"),
            expr(f"hll_sketch_agg(xxhash64(log_id), {sketch_bits}) AS logs"),
        )
    )
    own_day = "FILTER (WHERE day_no = week_end)"
    return (
        days.selectExpr("*", "explode(sequence(day_no, day_no + 6)) AS week_end")
        .groupBy(expr("date_from_unix_date(try_cast(week_end AS int)) AS day"))
        .agg(
            expr(f"sum(starts) {own_day} AS starts"),
            expr(f"max(hll_sketch_estimate(statements)) {own_day} AS statements"),
            expr(f"max(hll_sketch_estimate(logs)) {own_day} AS logs"),
            expr("hll_sketch_estimate(hll_union_agg(statements)) AS week_statements"),
        )
        .filter("starts IS NOT NULL")
    )
