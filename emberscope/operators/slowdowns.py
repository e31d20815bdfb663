"""Root cause analysis for benchmark performance regressions.

Each candidate cause has an *indicator*, a metric expected to be roughly proportional to
a run's total time:

``more_data``      input and shuffle bytes read by successful tasks
``skew``           ratio of max to mean task time, each summed across stages
``slow_hosts``     average slowdown of the hosts that ran the tasks, weighted by run time
``retries``        ratio of total slot time to the slot time of successful tasks
``planning_time``  time in analyzer and optimizer rules, added to the baseline stage time
``spark_upgrade``  ratio of time per byte on the run's Spark version to that on the previous one,
                   estimated across all queries with the run itself excluded (leave-one-out)

A run's total time is its stage time plus its rule time. The total and each indicator are
compared with their medians over the same window of recent runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    row_number,
    struct,
    try_divide,
)

from emberscope import schema
from emberscope.operators.attribution import (
    EXECUTION_KEY,
    OWNER_COLUMNS,
    attribute_to_executions,
)
from emberscope.operators.benchmarks import (
    RECENT_RUNS,
    REGRESSION_RATIO,
    RUN_ORDER,
    get_benchmark_runs,
    with_spark_version,
)
from emberscope.operators.rules import final_rule_totals
from emberscope.operators.tasks import host_health
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.medians import array_median
from emberscope.plans.ordered import block_index, with_previous_values
from emberscope.plans.staging import materialize
from emberscope.sources.events import read_events

CAUSES = (
    "more_data",
    "skew",
    "slow_hosts",
    "retries",
    "planning_time",
    "spark_upgrade",
)
LIKELY_CAUSE_SHARE = 0.25


def _parse_indicator_events(logs: DataFrame) -> DataFrame:
    """Parse and materialize the events needed by all indicators in a single pass."""
    event_types = [
        schema.LOG_START,
        schema.EXECUTION_START,
        schema.PLAN_UPDATE,
        schema.JOB_START,
        schema.STAGE_COMPLETED,
        schema.TASK_END,
    ]
    query_cols = [
        "spark_version",
        "execution_id",
        "root_execution_id",
        "description",
        "time_ms",
    ]
    task_cols = ["attempt", "host", "reason", "failed", "slot_ms", "read_bytes"]
    timing_cols = ["plan_text", "duration_ms", "executor_run_time", "executor_cpu_time"]
    events = read_events(
        logs, event_types, [*OWNER_COLUMNS, *query_cols, *task_cols, *timing_cols]
    )
    updated_plan = F.expr(f"if({schema.is_event(schema.PLAN_UPDATE)}, plan_text, NULL)")
    return materialize(events.withColumn("plan_text", updated_plan))


def _compute_task_indicators(events: DataFrame) -> DataFrame:
    hosts = host_health(events).select("host", "slowdown")
    tasks = lookup_join(
        attribute_to_executions(events, schema.TASK_END), hosts, ["host"], block_index()
    )
    success_filter = "FILTER (WHERE reason = 'Success')"
    stage_stats = tasks.groupBy(*EXECUTION_KEY, "stage_id", "attempt").agg(
        F.expr(f"sum(double(read_bytes)) {success_filter} AS read_bytes"),
        F.expr(f"max(double(executor_run_time)) {success_filter} AS longest_ms"),
        F.expr(f"avg(executor_run_time) {success_filter} AS mean_ms"),
        F.expr(f"sum(double(executor_run_time)) {success_filter} AS run_ms"),
        F.expr(
            f"sum(executor_run_time * coalesce(slowdown, 1)) {success_filter} AS weighted_ms"
        ),
        F.expr(f"sum(double(slot_ms)) {success_filter} AS useful_ms"),
        F.expr("sum(double(slot_ms)) AS slot_ms"),
    )
    return stage_stats.groupBy(*EXECUTION_KEY).agg(
        F.expr("sum(read_bytes) AS more_data"),
        F.expr("try_divide(sum(longest_ms), sum(mean_ms)) AS skew"),
        F.expr("try_divide(sum(weighted_ms), sum(run_ms)) AS slow_hosts"),
        F.expr("try_divide(sum(slot_ms), sum(useful_ms)) AS retries"),
    )


def _runs_with_indicators(events: DataFrame) -> DataFrame:
    planning_times = (
        final_rule_totals(events)
        .groupBy(*EXECUTION_KEY)
        .agg(F.expr("sum(total_time / 1e6) AS planning_time"))
    )
    return (
        with_spark_version(get_benchmark_runs(events), events)
        .join(_compute_task_indicators(events), EXECUTION_KEY, "left")
        .join(planning_times, EXECUTION_KEY, "left")
        .withColumn("total_ms", F.expr("elapse + coalesce(planning_time, 0)"))
    )


def _with_version_effect(runs: DataFrame) -> DataFrame:
    """Add ``spark_upgrade``, the estimated slowdown factor from a Spark version change.

    The run's version is compared with the most common version among its recent runs. Each query
    that ran on both contributes its difference in mean log time per byte, with equal weight.
    """
    versions_sql = "array_compact(previous.spark_version)"
    most_common_sql = f"""array_max(transform({versions_sql},
        one -> struct(size(filter({versions_sql}, other -> other = one)), one AS version))).version"""
    log_ms_per_byte = (
        "if(more_data IS NOT NULL, ln(total_ms / greatest(more_data, 1)), NULL)"
    )
    runs = materialize(
        runs.withColumns(
            {"before": F.expr(most_common_sql), "pace": F.expr(log_ms_per_byte)}
        )
    )
    version_stats = (
        runs.dropna(subset=["spark_version", "pace"])
        .groupBy("label", "spark_version")
        .agg(F.expr("sum(pace) AS paces"), F.expr("count(*) AS runs"))
    )
    baselines = version_stats.selectExpr(
        "label", "spark_version AS before", "paces / runs AS pace_before"
    )
    version_pair = ["before", "spark_version"]
    deltas = materialize(
        runs.filter("before != spark_version")
        .select(*version_pair)
        .distinct()
        .join(version_stats, "spark_version")
        .join(baselines, ["label", "before"])
        .withColumn("vote", F.expr("paces / runs - pace_before"))
    )
    totals = deltas.groupBy(*version_pair).agg(
        F.expr("sum(vote) AS total"), F.expr("count(*) AS voters")
    )
    salt = hash_salt(*EXECUTION_KEY)
    joined = lookup_join(
        lookup_join(runs, deltas, ["label", *version_pair], salt),
        totals,
        version_pair,
        salt,
    )
    leave_one_out_mean = (
        "try_divide(paces - coalesce(pace, 0), runs - int(pace IS NOT NULL))"
    )
    log_effect = """try_divide(total - coalesce(vote, 0) + coalesce(fair_vote, 0),
                           voters - int(vote IS NOT NULL) + int(fair_vote IS NOT NULL))"""
    return joined.selectExpr(
        "*", f"{leave_one_out_mean} - pace_before AS fair_vote"
    ).selectExpr(
        *runs.columns,
        f"if(before = spark_version, 1, exp({log_effect})) AS spark_upgrade",
    )


def explain_slowdowns(
    logs: DataFrame,
    lookback_runs: int = RECENT_RUNS,
    threshold: float = REGRESSION_RATIO,
) -> DataFrame:
    """Return one row per regressed benchmark run and cause, ranked from most to least likely.

    ``factor`` is the ratio of the ``observed`` indicator to its baseline (``usual``), or null
    if the logs lack the data. ``explained_share`` is the fraction of the slowdown that the
    factor accounts for, on a log scale and capped at 1. Causes overlap (a slow host also
    appears as skew), so shares need not sum to 1. A run may have no ``likely`` cause.
    """
    measured_causes = [cause for cause in CAUSES if cause != "spark_upgrade"]
    history = struct(
        F.expr("double(elapse) AS elapse"),
        "total_ms",
        "spark_version",
        *measured_causes,
    )
    runs = _runs_with_indicators(_parse_indicator_events(logs))
    runs = _with_version_effect(
        with_previous_values(runs, ["label"], RUN_ORDER, history, lookback_runs)
    )
    run_cols = [
        *EXECUTION_KEY,
        "label",
        "start_ms",
        "elapse",
        "total_ms",
        "baseline",
        "ratio",
    ]
    # The version effect is already a ratio, so its baseline is 1.
    history_exprs = {name: f"previous.{name}" for name in measured_causes} | {
        "spark_upgrade": "array(1D, NULL)"
    }
    stack_args = ", ".join(
        f"'{cause}', {cause}, {expr}" for cause, expr in history_exprs.items()
    )
    unpivot_sql = f"stack({len(CAUSES)}, {stack_args})"
    cause_factors = (
        runs.withColumn("baseline", array_median(col("previous.total_ms")))
        .withColumn("usual_elapse", array_median(col("previous.elapse")))
        .withColumn("ratio", try_divide("total_ms", "baseline"))
        .filter(f"baseline > 0 AND ratio > {threshold}")
        .selectExpr(
            *run_cols, "usual_elapse", f"{unpivot_sql} AS (cause, observed, history)"
        )
        .withColumn("usual", array_median(array_compact("history")))
        .withColumn("base", F.expr("if(cause = 'planning_time', usual_elapse, 0)"))
        # Round to nine decimals so floating-point summation order does not affect tie-breaking.
        .withColumn(
            "factor", F.expr("round(try_divide(base + observed, base + usual), 9)")
        )
    )
    share_sql = "if(factor > 1, least(try_divide(ln(factor), ln(ratio)), 1), 0)"
    rank_window = Window.partitionBy(*EXECUTION_KEY).orderBy(desc("factor"), "cause")
    return cause_factors.withColumn("place", row_number().over(rank_window)).selectExpr(
        *run_cols,
        "place",
        "cause",
        "observed",
        "usual",
        "factor",
        f"{share_sql} AS explained_share",
        f"{share_sql} >= {LIKELY_CAUSE_SHARE} AS likely",
    )
