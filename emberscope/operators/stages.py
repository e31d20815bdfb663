"""Metrics and durations of completed stages.

A *completion* is a StageCompleted event. Failed attempts, retries and duplicate events are
all included, because each of them reports work. ``logs`` may be raw lines or typed events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct, try_sum

from emberscope.functions.numbers import METRIC_TYPE
from emberscope.plans.staging import explode_once
from emberscope.schema import STAGE_COMPLETED, is_event
from emberscope.sources.events import read_events


def completions(logs: DataFrame, *columns: str) -> DataFrame:
    """Read the given columns from all StageCompleted events."""
    return read_events(logs, [STAGE_COMPLETED], columns)


def completed_stages(logs: DataFrame) -> DataFrame:
    """Return one row per completion with its timings, failure reason and metric count."""
    columns = [
        "stage_id",
        "attempt",
        "num_tasks",
        "submission_ms",
        "completion_ms",
        "duration_ms",
        "failure_reason",
    ]
    return completions(logs, *columns, "accumulables").selectExpr(
        "log_id",
        "line_no",
        *columns,
        "coalesce(array_size(accumulables), 0L) AS accumulables",
    )


def stage_accumulables(logs: DataFrame) -> DataFrame:
    """Return one row per completion and metric; ``value`` is null for non-numeric metrics."""
    stages = completions(logs, "stage_id", "attempt", "accumulables")
    return explode_once(stages, "accumulables", "entry").select(
        "log_id", "line_no", "position", "stage_id", "attempt", "entry.*"
    )


def metric_totals(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact sum per ``by`` group and metric ``name`` over completions in ``events``.

    All metrics are summed, including peaks and averages. ``value`` is null if no value is numeric.
    """
    entries = explode_once(
        events.filter(is_event(STAGE_COMPLETED)), "accumulables", "entry"
    )
    return entries.groupBy(*by, "entry.name").agg(expr("sum(entry.value) AS value"))


def sum_named_metric(metric_name: str) -> Column:
    """Sum a completion's numeric values for ``metric_name``, defaulting to 0."""
    zero = f"CAST(0 AS {METRIC_TYPE})"
    return expr(f"""coalesce(aggregate(
            filter(accumulables, entry -> entry.name = {metric_name!r} AND entry.value IS NOT NULL),
            {zero}, (total, entry) -> total + entry.value), {zero})""")


def stage_report(logs: DataFrame) -> DataFrame:
    """Sum each stage metric per log."""
    return metric_totals(completions(logs, "accumulables"), ["log_id"])


def summed_durations(groups: DataFrame, events: DataFrame) -> DataFrame:
    """Sum the events' ``duration_ms`` as ``elapse`` for each key in ``groups``.

    This is stage time, not wall-clock time: overlapping stages each count and gaps do not.
    It is null where no stage has a duration.
    """
    return (
        events.select(*groups.columns, "duration_ms")
        .unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(try_sum("duration_ms").alias("elapse"))
    )


def elapsed_report(logs: DataFrame) -> DataFrame:
    """Sum stage durations per log."""
    return summed_durations(logs.select("log_id"), completions(logs, "duration_ms"))


def preview(report: DataFrame, order_by: Sequence[str], limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows of the sorted report, numbered by ``row_no``."""
    top_rows = report.orderBy(*order_by).limit(limit)
    row_struct = struct(
        *order_by, *(column for column in report.columns if column not in order_by)
    )
    return (
        top_rows.agg(sort_array(collect_list(row_struct)).alias("page"))
        .selectExpr("posexplode(page) AS (place, entry)")
        .selectExpr("place + 1L AS row_no", "entry.*")
    )


def shared_accumulator_totals(logs: DataFrame) -> DataFrame:
    """Measure how much the stage report overcounts accumulators shared across stages.

    A shared accumulator reports its running total in each stage, so only its last value is
    correct. ``excess`` is the overcount caused by summing all reported values.
    """
    accumulators = (
        stage_accumulables(logs)
        .filter("accumulator_id IS NOT NULL AND value IS NOT NULL")
        .groupBy("log_id", "name", "accumulator_id")
        .agg(
            expr("sum(value) AS summed"),
            expr("max_by(value, struct(line_no, position)) AS last_value"),
        )
    )
    return accumulators.groupBy("log_id", "name").agg(
        expr("count(*) AS accumulators"),
        expr("sum(summed) AS summed"),
        expr("sum(last_value) AS counted_once"),
        expr("sum(summed) - sum(last_value) AS excess"),
    )
