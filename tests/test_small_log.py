"""Check queries against hand-computed results for small logs, independently of the reference SQL."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from emberscope import schema
from emberscope.functions.numbers import HOUR_MS
from emberscope.operators import (
    attribution,
    benchmarks,
    cluster_load,
    critical_path,
    executions,
    quality,
    rules,
    spans,
    stages,
    tasks,
    udfs,
)
from emberscope.streaming import monitors
from tests.builders import (
    SMALL_LOG,
    end,
    files,
    job,
    line,
    log_lines,
    stage,
    start,
    task,
    update,
)
from tests.results import assert_same_rows, rows

FIRST = "execId1-sqlq1_aselect1"
SECOND = "execId2-showtables"
THIRD = "execId3-sqlq2_bselect2"

EXPECTED_ROWS = {
    stages.stage_report: {("rows", 10), ("runTime", 1190), ("spill", 8)},
    stages.elapsed_report: {(1450,)},
    stages.completed_stages: {
        (5, 0, 0, 1, 1000, 1400, 400, None, 2),
        (6, 1, 0, 1, 1200, 1500, 300, None, 1),
        (8, 2, 0, 1, 1600, 1650, 50, None, 1),
        (13, 3, 0, 1, 2000, 2700, 700, None, 2),
    },
    stages.stage_accumulables: {
        (5, 1, 0, 0, 0, "runTime", 300),
        (5, 2, 0, 0, 1, "rows", 10),
        (6, 1, 1, 0, 0, "runTime", 200),
        (8, 1, 2, 0, 0, "runTime", 40),
        (13, 1, 3, 0, 0, "runTime", 650),
        (13, 2, 3, 0, 1, "spill", 8),
    },
    stages.shared_accumulator_totals: {
        ("runTime", 1, 1190, 650, 540),
        ("rows", 1, 10, 10, 0),
        ("spill", 1, 8, 8, 0),
    },
    executions.execution_stage_totals: {
        (1, "runTime", 500),
        (1, "rows", 10),
        (None, "runTime", 40),
        (3, "runTime", 650),
        (3, "spill", 8),
    },
    attribution.attribute_events: {
        (2, "start", None, 1),
        (3, "job", None, 1),
        (4, "task", 0, 1),
        (5, "stage", 0, 1),
        (6, "stage", 1, 1),
        (7, "end", None, 1),
        (8, "stage", 2, None),
        (9, "start", None, 2),
        (10, "end", None, 2),
        (11, "start", None, 3),
        (12, "job", None, 3),
        (13, "stage", 3, 3),
    },
    spans.execution_spans: {
        (0, 1, 2, 7, 6, "own_end"),
        (1, 2, 9, 10, 2, "own_end"),
        (2, 3, 11, 13, 3, "log_end"),
    },
    spans.execution_catalog: {
        (
            2,
            0,
            1,
            "/*sqlq1_a*/ select 1",
            FIRST,
            "execId1-sqla*/",
            "/*sqlq1_a*/",
            "sqlq1",
        ),
        (9, 1, 2, "show tables", SECOND, "execId2-sql", "show", "showtables"),
        (
            11,
            2,
            3,
            "/*sqlq2_b*/ select 2",
            THIRD,
            "execId3-sqlb*/",
            "/*sqlq2_b*/",
            "sqlq2",
        ),
    },
    spans.executions_with_stages: {(0, 1, FIRST), (2, 3, THIRD)},
    spans.executions_without_stages: {(1, 2, SECOND)},
    spans.first_execution: {(n, SMALL_LOG[n - 1]) for n in (2, 3, 4, 5, 6, 7)},
    spans.drop_first_execution: {
        (n, SMALL_LOG[n - 1]) for n in (1, 8, 9, 10, 11, 12, 13)
    },
    cluster_load.peak_task_concurrency: {(1, 1000, 300, 1.0)},
}


@pytest.mark.parametrize(
    "analysis", EXPECTED_ROWS, ids=lambda analysis: analysis.__name__
)
def test_small_log_produces_expected_rows(spark, analysis):
    assert (
        rows(analysis(log_lines(spark, app=SMALL_LOG)).drop("log_id"))
        == EXPECTED_ROWS[analysis]
    )


# One query with two plan updates, a straggler, a failed task and two overlapping stages.
ONE_QUERY_LOG = [
    line(schema.LOG_START, {"Spark Version": "4.1.2"}),
    start(1, "/*sqlq1*/ l.soj_a(x)", time=900),
    update(1, "r 1 / 1000000 1 / 2"),
    update(1, "r 2 / 75000000 1 / 5", "s 0 / 25000000 0 / 3"),
    job(0, [0, 1], 1),
    task(0, 0, run_ms=10, host="a", read=1, written=5),
    task(0, 1, run_ms=20, host="a", read=1, written=6),
    task(0, 2, run_ms=90, host="b", read=9),
    task(0, 3, run_ms=40, host="b", failed=True),
    stage(0, 1000, 1200, {"internal.metrics.executorRunTime": 160}, tasks=3),
    stage(1, 1150, 1250),
    end(1, time=1300),
]
NAME = "execId1-sqlq1l.soj_ax"
RUN_TIME = "internal.metrics.executorRunTime"

ONE_QUERY_EXPECTED_ROWS = {
    executions.execution_costs: [(1, NAME, 2, 300, 4, 160, 0, 0, 11)],
    executions.root_execution_costs: [(1, 1, 2, 300, None)],
    executions.execution_wall_clock: [(1, 400, 300, 250, 150)],
    executions.top_shuffle_executions: [(date(1970, 1, 1), 1, 1, NAME, 11, 0)],
    executions.retry_waste: [(1, "ExceptionFailure", 1, 1, 40, 0.25)],
    benchmarks.benchmark_version_comparison: [
        ("sqlq1", RUN_TIME, "4.1.2", 1, 160, 160, 160, 1)
    ],
    rules.rule_history: [
        (3, 1, "r", 1, 1_000_000, 1, 2, None),
        (4, 1, "r", 2, 75_000_000, 1, 5, 74_000_000),
        (4, 1, "s", 0, 25_000_000, 0, 3, None),
    ],
    rules.rule_ranking: [
        ("r", 1, 2, 75_000_000, 1, 5, 0.75, 1, False),
        ("s", 1, 0, 25_000_000, 0, 3, 0.25, 2, True),
    ],
    rules.planning_share: [(1, 100_000_000, "r", 300, 0.25)],
    udfs.udf_execution_cost: [("l.soj_a", 1, 1, 4, 160, 0)],
    tasks.stage_task_skew: [(0, 0, 3, 20.0, 90, 4.5, None)],
    tasks.straggler_tasks: [(8, 0, 2, "b", 90, 20.0, 9, True)],
    tasks.locality_profile: [(0, 4, 0, 0, 0, 0, None, 0.0)],
    tasks.host_health: [("a", 2, 0, None, 0.375), ("b", 2, 1, None, 2.25)],
    quality.validate_logs: [(12, 0, 0, False, 0, 0, 0)],
    quality.stage_task_reconciliation: [
        (0, 0, 3, 160, 4, 160, "match"),
        (1, 0, 1, 0, 0, 0, "no_tasks"),
    ],
    monitors.stage_totals: [(RUN_TIME, 160, 1)],
    monitors.task_windows: [(-300_000, 4, 1, 160, 11), (0, 4, 1, 160, 11)],
    monitors.execution_status: [(1, "finished", NAME, 900, 1300, 400)],
}


@pytest.mark.parametrize(
    "analysis", ONE_QUERY_EXPECTED_ROWS, ids=lambda analysis: analysis.__name__
)
def test_single_query_log_produces_expected_rows(spark, analysis):
    actual = analysis(log_lines(spark, app=ONE_QUERY_LOG)).drop("log_id").collect()
    assert_same_rows(actual, ONE_QUERY_EXPECTED_ROWS[analysis])


def test_event_counts_group_malformed_lines_and_measure_size_in_bytes(spark):
    result_df = quality.count_event_types(
        log_lines(spark, a=['{"Event":"é"}', "", "{cut"])
    )
    assert rows(result_df) == {("a", "é", 1, 14, 14), ("a", None, 2, 4, 4)}


def test_counts_udf_calls_in_scripts_and_logs(spark):
    scripts = files(spark, "sql_files", {"q": " l.soj_a(x) l.soj_a(x) l.soj_b()"})
    assert rows(udfs.udf_call_counts(scripts)) == {
        ("q", "full", "l.soj_a(x)", 2),
        ("q", "short", "l.soj_a", 2),
        ("q", "short", "l.soj_b", 1),
    }
    assert rows(udfs.frequent_udf_calls(scripts)) == {("l.soj_a(x)", 2, 2)}
    assert rows(udfs.udf_inventory(scripts, log_lines(spark, app=ONE_QUERY_LOG))) == {
        ("l.soj_a", 1, 2, 1, 900, "used"),
        ("l.soj_b", 1, 1, 0, None, "never_run"),
    }


def test_preview_returns_first_rows_in_sort_order(spark):
    report = stages.stage_report(log_lines(spark, b=SMALL_LOG, a=SMALL_LOG[:5]))
    assert rows(stages.preview(report, ["log_id", "name"], 3)) == {
        (1, "a", "rows", 10),
        (2, "a", "runTime", 300),
        (3, "b", "rows", 10),
    }


def test_flags_latest_update_per_tag_across_executions(spark):
    lines = [
        start(1, "--tag_1 a"),
        update(1, "r 1 / 2 3 / 4"),
        start(2, "--tag_1|b"),
        update(2),
    ]
    result_df = rules.tagged_updates(log_lines(spark, a=[*lines, update(9)]))
    assert rows(result_df.drop("log_id", "plan_chars")) == {
        (2, 1, "--tag_1", 1, False),
        (4, 2, "--tag_1", 0, True),
        (5, 9, "", 0, True),
    }


def test_full_udf_usage_counts_calls_with_arguments(spark):
    scripts = {
        "db/q.1.sql": "select l.soj_b(y), l.soj_a(x), l.soj_b(y), l.soj_c()",
        "db/r": "x",
    }
    result_df = udfs.udf_usage(files(spark, "sql_files", scripts), "full")
    assert rows(result_df, "path", "usage_line") == {
        ("db/q.1.sql", "q.1|3|l.soj_a(x):1|l.soj_b(y):2")
    }


def test_position_and_id_attribution_differ_for_overlapping_queries(spark):
    lines = [start(1), job(0, [0], 1), start(2), stage(0), end(2), task(0)]
    assert rows(attribution.find_attribution_mismatches(log_lines(spark, a=lines))) == {
        ("a", 4, "stage", 0, 2, 1),
        ("a", 6, "task", 0, None, 1),
    }


def test_critical_path_is_chosen_by_duration_not_depth(spark, tiny_limits):
    chain = [stage(1, 0, 1), *(stage(n, 0, 1, parents=[n - 1]) for n in range(2, 14))]
    lines = [
        job(0, list(range(15)), 1),
        stage(0, 0, 50),
        *chain,
        stage(14, 0, 2, parents=[0, 13]),
    ]
    result_df = critical_path.stage_critical_path(log_lines(spark, a=lines))
    assert rows(result_df) == {("a", 1, 15, 65, 52, 14)}


def test_regression_baseline_is_median_of_previous_runs(spark):
    logs = {
        f"run{n}": [
            start(1, "/*sqlq1*/", time=n),
            job(0, [0], 1),
            stage(0, 0, elapsed_ms),
        ]
        for n, elapsed_ms in enumerate([100, 140, 181])
    }
    result_df = benchmarks.detect_benchmark_regressions(log_lines(spark, **logs))
    assert rows(result_df, "elapse", "baseline", "regressed") == {
        (100, None, False),
        (140, 100, False),
        (181, 120, True),
    }


def make_timed_task(launch_time, finish_time, executor_id="1"):
    return task(
        0,
        **{
            "Launch Time": launch_time,
            "Finish Time": finish_time,
            "Executor ID": executor_id,
        },
    )


def test_cost_rollup_aggregates_task_time_with_subtotals(spark):
    lines = [
        line(schema.APPLICATION_START, {"App Name": "etl", "User": "kim"}),
        task(0, run_ms=5),
    ]
    result_df = cluster_load.cost_rollup(log_lines(spark, a=lines, b=lines))
    assert rows(result_df.drop("cpu_seconds")) == {
        (0, None, None, None, 2, 2, 10),
        (1, "kim", None, None, 2, 2, 10),
        (2, "kim", "etl", None, 2, 2, 10),
        (3, "kim", "etl", date(1970, 1, 1), 2, 2, 10),
    }


def test_task_duration_is_split_across_hourly_buckets(spark):
    logs = log_lines(
        spark,
        a=[make_timed_task(HOUR_MS // 2, 2 * HOUR_MS)],
        b=[make_timed_task(1, 1 + HOUR_MS // 4)],
    )
    assert rows(cluster_load.hourly_task_load(logs)) == {
        (0, 2, 2, 2_700_000, 0.75),
        (HOUR_MS, 1, 1, HOUR_MS, 1.0),
    }


def test_nanosecond_finish_time_raises_error_with_log_id(spark):
    logs = log_lines(
        spark,
        sound=[make_timed_task(1, 2)],
        odd=[make_timed_task(1, 1_767_571_200 * 10**9)],
    )
    with pytest.raises(
        PySparkException, match="impossible Finish Time .* in the log odd"
    ):
        cluster_load.hourly_task_load(logs).collect()
