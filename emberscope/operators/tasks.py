"""Task metrics, data locality, skew and host health.

A *task* is a TaskEnd event. Failed, killed and duplicate tasks are included unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from emberscope.plans.joins import lookup_join
from emberscope.plans.medians import exact_medians
from emberscope.plans.ordered import block_index
from emberscope.plans.staging import materialize
from emberscope.schema import TASK_END, TASK_REPORT_HEADINGS, column_name
from emberscope.sources.events import read_events

STAGE_ATTEMPT = ["log_id", "stage_id", "attempt"]
TASK_REPORT_COLUMNS = [
    "stage_id",
    "stage_attempt_id",
    "task_id",
    *map(column_name, TASK_REPORT_HEADINGS),
]

# Maps each Spark locality level to its count column.
_LOCALITIES = {
    "PROCESS_LOCAL": "process_local",
    "NODE_LOCAL": "node_local",
    "RACK_LOCAL": "rack_local",
    "NO_PREF": "no_pref",
    "ANY": "any_host",
}

# Selects the tasks that are comparable within a stage attempt.
IS_SUCCESSFUL_TASK = (
    "reason = 'Success' AND executor_run_time IS NOT NULL"
    " AND stage_id IS NOT NULL AND attempt IS NOT NULL"
)


def tasks(logs: DataFrame, *columns: str) -> DataFrame:
    """Read the given columns from all TaskEnd events."""
    return read_events(logs, [TASK_END], columns)


def task_report(logs: DataFrame) -> DataFrame:
    """Return shuffle metrics, run time, CPU time, finish time and locality for each task."""
    return tasks(logs, *TASK_REPORT_COLUMNS).drop("event")


def locality_profile(logs: DataFrame) -> DataFrame:
    """Summarize task locality, remote read share and fetch wait share per log."""
    task_events = tasks(
        logs,
        "locality",
        "remote_bytes_read",
        "local_bytes_read",
        "fetch_wait_time",
        "executor_run_time",
    )

    def build_sum_sql(column: str) -> str:
        return f"sum(double(coalesce({column}, 0)))"

    remote_bytes = build_sum_sql("remote_bytes_read")
    local_bytes = build_sum_sql("local_bytes_read")
    wait_time = build_sum_sql("fetch_wait_time")
    run_time = build_sum_sql("executor_run_time")
    return task_events.groupBy("log_id").agg(
        *(
            expr(f"count_if(locality = '{level}') AS {alias}")
            for level, alias in _LOCALITIES.items()
        ),
        expr(
            f"count(*) - count_if(locality IN {tuple(_LOCALITIES)}) AS other_locality"
        ),
        expr(
            f"try_divide({remote_bytes}, {remote_bytes} + {local_bytes}) AS remote_share"
        ),
        expr(f"try_divide({wait_time}, {run_time}) AS fetch_wait_share"),
    )


def task_quantiles(logs: DataFrame, sketch_size: int = 10_000) -> DataFrame:
    """Compute p50, p90, p99 and max of run time, CPU time and shuffle output per locality level.

    Quantiles are observed values selected by mergeable KLL sketches. At the default size they
    are exact up to 10,000 values; beyond that the rank error is at most about ``0.0003 * n``.
    """
    metric_values = tasks(
        logs,
        "locality",
        "executor_run_time",
        "executor_cpu_time",
        "shuffle_bytes_written",
    ).selectExpr(
        "locality",
        """stack(3, 'run_ms', executor_run_time, 'cpu_ns', executor_cpu_time,
                 'shuffle_write_bytes', shuffle_bytes_written) AS (measure, value)""",
    )
    return (
        metric_values.filter("value IS NOT NULL")
        .groupBy("locality", "measure")
        .agg(
            expr("count(*) AS n"),
            expr(f"kll_sketch_agg_bigint(value, {sketch_size}) AS sketch"),
            expr("max(value) AS max_value"),
        )
        .selectExpr(
            "locality",
            "measure",
            "n",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, 0.{p}D) AS p{p}"
                for p in (50, 90, 99)
            ),
            "max_value",
        )
    )


def _read_successful_tasks(logs: DataFrame, *columns: str) -> DataFrame:
    task_events = tasks(
        logs, "stage_id", "attempt", "reason", "executor_run_time", *columns
    )
    successful_tasks = task_events.filter(IS_SUCCESSFUL_TASK).withColumnRenamed(
        "executor_run_time", "run_ms"
    )
    return materialize(successful_tasks.drop("event", "reason"))


def stage_task_skew(logs: DataFrame) -> DataFrame:
    """Measure run time and shuffle read skew across each stage attempt's successful tasks."""
    successful_tasks = _read_successful_tasks(logs, "shuffle_read_bytes")
    stage_stats = successful_tasks.groupBy(*STAGE_ATTEMPT).agg(
        expr("count(*) AS tasks"),
        expr("max(run_ms) AS max_ms"),
        expr(
            "try_divide(max(shuffle_read_bytes), sum(double(shuffle_read_bytes))) AS top_share"
        ),
    )
    medians = exact_medians(successful_tasks, STAGE_ATTEMPT, ["run_ms"], block_index())
    return stage_stats.join(medians, STAGE_ATTEMPT).selectExpr(
        *STAGE_ATTEMPT,
        "tasks",
        "double(median_run_ms) AS median_ms",
        "max_ms",
        "try_divide(max_ms, double(median_run_ms)) AS time_skew",
        "top_share AS top_read_share",
    )


def straggler_tasks(logs: DataFrame, factor: float = 2) -> DataFrame:
    """Find successful tasks whose run time exceeds ``factor`` times their stage attempt's median.

    ``more_data`` flags stragglers that also read more than ``factor`` times the median bytes.
    """
    successful_tasks = _read_successful_tasks(logs, "task_id", "host", "read_bytes")
    medians = exact_medians(
        successful_tasks, STAGE_ATTEMPT, ["run_ms", "read_bytes"], block_index()
    )
    return (
        lookup_join(successful_tasks, medians, STAGE_ATTEMPT, block_index())
        .filter(f"run_ms > {factor} * median_run_ms")
        .selectExpr(
            "log_id",
            "line_no",
            "stage_id",
            "task_id",
            "host",
            "run_ms",
            "double(median_run_ms) AS median_ms",
            "read_bytes",
            f"read_bytes > {factor} * median_read_bytes AS more_data",
        )
    )


def host_health(logs: DataFrame) -> DataFrame:
    """Summarize task failures, CPU utilization and relative speed per host across all logs.

    ``slowdown`` is the mean ratio of a task's run time to the mean of its stage attempt, so
    a host is not penalized for running expensive stages.
    """
    task_events = tasks(
        logs,
        "stage_id",
        "attempt",
        "host",
        "failed",
        "reason",
        "executor_run_time",
        "executor_cpu_time",
    ).selectExpr(
        "*",
        f"if({IS_SUCCESSFUL_TASK} AND executor_run_time > 0, double(executor_run_time), NULL) AS peer_ms",
        "executor_run_time IS NOT NULL AND executor_cpu_time IS NOT NULL AS timed",
    )
    # Pre-aggregate so each stage's window partition has one row per host, regardless of task count.
    stage_host_stats = task_events.groupBy(*STAGE_ATTEMPT, "host").agg(
        expr("count(*) AS tasks"),
        expr("count_if(failed) AS failed"),
        expr("sum(double(executor_cpu_time)) FILTER (WHERE timed) AS cpu_ns"),
        expr("sum(double(executor_run_time)) FILTER (WHERE timed) AS run_ms"),
        expr("count(peer_ms) AS peers"),
        expr("sum(peer_ms) AS peer_ms"),
    )
    stage_window = Window.partitionBy(*STAGE_ATTEMPT)
    with_stage_totals = stage_host_stats.withColumns(
        {
            "all_peers": F.sum("peers").over(stage_window),
            "all_ms": F.sum("peer_ms").over(stage_window),
        }
    )
    return with_stage_totals.groupBy("host").agg(
        expr("sum(tasks) AS tasks"),
        expr("sum(failed) AS failed"),
        expr("try_divide(sum(cpu_ns), 1e6 * sum(run_ms)) AS cpu_share"),
        expr(
            """try_divide(sum(peer_ms * all_peers / all_ms) FILTER (WHERE all_peers > 1),
                          sum(peers) FILTER (WHERE all_peers > 1)) AS slowdown"""
        ),
    )
