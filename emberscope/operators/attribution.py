"""Assigning stages and tasks to SQL executions by id.

Stage and task events carry no execution id. A stage's *owner* is the execution named by the
lowest-numbered job that lists it, wherever that job's start lies in the log. Work outside
SQL has a null owner. This stays right when queries are nested or run at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, min_by, struct

from emberscope.operators.spans import BOUNDARY_EVENTS, execution_name, assign_spans
from emberscope.plans.joins import lookup_join
from emberscope.plans.ordered import block_index, number_rows
from emberscope.plans.staging import materialize
from emberscope.schema import (
    EXECUTION_START,
    JOB_START,
    PLAN_UPDATE,
    STAGE_COMPLETED,
    TASK_END,
    referenced_columns,
    is_event,
    kind_of_event,
)
from emberscope.sources.events import read_events

EXECUTION_KEY = ["log_id", "execution_id"]
OWNER_COLUMNS = ["stage_id", "stage_ids", "job_id", "job_execution_id"]

_IS_JOB = is_event(JOB_START)
_IS_START = is_event(EXECUTION_START)
_IS_WORK = is_event(STAGE_COMPLETED, TASK_END)

# The stages that an event concerns: those a job lists, or a completion's or task's own.
_EXPLODE_STAGES_SQL = (
    f"explode(if({_IS_JOB}, stage_ids, array(if({_IS_WORK}, stage_id, NULL)))) AS stage"
)
# The least claim on a stage wins: by job id, missing ones last, then by line. As one number
# rather than a struct, it keeps the aggregations that see every task hash-based.
_JOB_PRECEDENCE_SQL = (
    f"if({_IS_JOB}, coalesce(job_id, 9.3e18BD) * 1e19BD + line_no, NULL) AS claim"
)

Measure = tuple[str, str]


def aggregate_by_stage(
    events: DataFrame, by: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate events by log, ``stage`` and ``by``, each job start with the stages it lists.

    ``owner_id`` is the owner according to the job starts that fell into a group. ``events``
    needs ``OWNER_COLUMNS``.
    """
    return (
        events.selectExpr("*", _EXPLODE_STAGES_SQL, _JOB_PRECEDENCE_SQL)
        .groupBy("log_id", "stage", *by)
        .agg(expr("min_by(job_execution_id, claim) AS owner_id"), *aggregates)
    )


def aggregate_with_owner(
    events: DataFrame, work: str, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate completions or tasks by stage and ``by``; add the owner as ``execution_id``.

    The work is reduced before it meets its job, so a stage with a great many events is no
    burden as long as ``by`` has few values.
    """
    groups = aggregate_by_stage(
        events.filter(is_event(JOB_START, work)),
        ["event", *by],
        expr("min(claim) AS claim"),
        *aggregates,
    )
    owner = min_by("owner_id", "claim").over(Window.partitionBy("log_id", "stage"))
    return groups.withColumn("execution_id", owner).filter(is_event(work))


def with_owner(work: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``owner_id`` to rows that have a ``stage_id``, from the jobs among ``events``."""
    owners = aggregate_by_stage(events.filter(_IS_JOB), []).withColumnRenamed(
        "stage", "stage_id"
    )
    return lookup_join(work, owners, ["log_id", "stage_id"], block_index())


def attribute_to_executions(events: DataFrame, work: str) -> DataFrame:
    """Each completion or task among ``events``, with its owner as ``execution_id``."""
    rows = events.filter(is_event(work)).drop("execution_id")
    return with_owner(rows, events).withColumnRenamed("owner_id", "execution_id")


def get_first_starts(events: DataFrame, *columns: str) -> DataFrame:
    """One row per *execution*, an id that has a Start, with ``columns`` of its first Start."""
    return (
        events.filter(f"{_IS_START} AND execution_id IS NOT NULL")
        .groupBy(*EXECUTION_KEY)
        .agg(min_by(struct(*columns), "line_no").alias("start"))
        .select(*EXECUTION_KEY, "start.*")
    )


def aggregate_by_execution(logs: DataFrame, **measures: Measure) -> DataFrame:
    """Sum measures over the work that each execution owns, in one pass and without a join.

    A measure is ``name=(event type, SQL expression)``; its sum is null without any value.
    There is a row for every execution and every owner, the null owner included. ``start``
    holds the first Start's ``description``, ``time_ms`` and ``root_execution_id``, and is
    null for an owner that has no Start.
    """
    from_start = ["description", "time_ms", "root_execution_id", "execution_id"]
    events = read_events(
        logs,
        [
            EXECUTION_START,
            JOB_START,
            *dict.fromkeys(event for event, _ in measures.values()),
        ],
        [
            *OWNER_COLUMNS,
            *from_start,
            *referenced_columns(*(value for _, value in measures.values())),
        ],
    )
    is_execution = f"{_IS_START} AND execution_id IS NOT NULL"
    stages = aggregate_by_stage(
        events,
        [
            expr(
                f"if({is_execution}, struct(line_no, {', '.join(from_start)}), NULL) AS start"
            )
        ],
        *(
            expr(f"try_sum(if({is_event(event)}, {value}, NULL)) AS {name}")
            for name, (event, value) in measures.items()
        ),
    )
    execution_id = expr("coalesce(start.execution_id, owner_id) AS execution_id")
    return stages.groupBy("log_id", execution_id).agg(
        expr("min(start) AS start"),
        *(expr(f"try_sum({name}) AS {name}") for name in measures),
    )


def _with_execution_id(events: DataFrame) -> DataFrame:
    staged = events.withColumn("stage_id", expr(f"if({_IS_WORK}, stage_id, NULL)"))
    belongs_to = f"""CASE WHEN {_IS_WORK} THEN owner_id WHEN {_IS_JOB} THEN job_execution_id
                          ELSE execution_id END"""
    return with_owner(staged, events).withColumn("execution_id", expr(belongs_to))


def attribute_events(logs: DataFrame) -> DataFrame:
    """The execution that each SQL event, job start, completion and task belongs to."""
    types = [*BOUNDARY_EVENTS, PLAN_UPDATE, JOB_START, STAGE_COMPLETED, TASK_END]
    events = materialize(read_events(logs, types, ["execution_id", *OWNER_COLUMNS]))
    return _with_execution_id(events).selectExpr(
        "log_id", "line_no", f"{kind_of_event()} AS kind", "stage_id", "execution_id"
    )


def events_by_owner(events: DataFrame, naming: str = "default") -> DataFrame:
    """The counterpart of :func:`~emberscope.operators.spans.events_by_span`, assigned by id.

    An execution's ``ordinal``, name and ``first_line_no`` are those of its first Start.
    ``events`` needs ``OWNER_COLUMNS`` as well, and is read several times.
    """
    starts = number_rows(
        events.filter(_IS_START), ["log_id"], ["line_no"], "place", block_index()
    )
    identity = {
        "ordinal": expr("place - 1"),
        "execution_name": execution_name(naming),
        "first_line_no": expr("line_no"),
    }
    executions = get_first_starts(starts.withColumns(identity), *identity)
    placed = lookup_join(
        _with_execution_id(events), executions, EXECUTION_KEY, block_index(), "inner"
    )
    return placed.withColumn("block", block_index())


def find_attribution_mismatches(logs: DataFrame) -> DataFrame:
    """The completions and tasks that a split by position gives to the wrong query."""
    types = [*BOUNDARY_EVENTS, JOB_START, STAGE_COMPLETED, TASK_END]
    events = materialize(read_events(logs, types, ["execution_id", *OWNER_COLUMNS]))
    placed = assign_spans(events, execution_id=col("execution_id"))
    return (
        with_owner(placed.filter(_IS_WORK), events)
        .filter("NOT span.execution_id <=> owner_id")
        .selectExpr(
            "log_id",
            "line_no",
            f"{kind_of_event()} AS kind",
            "stage_id",
            "span.execution_id AS span_execution_id",
            "owner_id",
        )
    )
