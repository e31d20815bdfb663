"""Split logs into SQL executions by line position.

A *span* runs from an execution's Start through the next End, regardless of id. Another Start
closes it early and opens a new span; an unclosed span runs to the end of the log. Its ``ordinal``
is the number of preceding Starts. Positional splitting assumes queries run sequentially;
:mod:`emberscope.operators.attribution` also handles nested and concurrent queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when

from emberscope.functions import names
from emberscope.plans.joins import lookup_join
from emberscope.plans.ordered import block_index, number_rows, with_running_aggregates
from emberscope.plans.staging import materialize
from emberscope.schema import EXECUTION_END, EXECUTION_START, is_event
from emberscope.sources.events import parse_lines, read_events

BOUNDARY_EVENTS = [EXECUTION_START, EXECUTION_END]
NAME_COLUMNS = ["execution_id", "description"]
IS_START = f"event <=> '{EXECUTION_START}'"
_IS_END = is_event(EXECUTION_END)


def assign_spans(events: DataFrame, **start_fields: Column) -> DataFrame:
    """Add the ``ordinal`` of the span containing each row, or null for rows outside any span.

    ``events`` must include all Starts and Ends, and is read twice. ``span`` is a struct of
    the Start's ``line_no`` and the ``start_fields`` expressions, evaluated on the Start.
    ``interrupts`` flags a Start that closes an open span. The result is partitioned by log and
    ``block`` of line numbers.
    """
    start_struct = when(
        expr(IS_START),
        struct("line_no", *(value.alias(name) for name, value in start_fields.items())),
    )
    with_span_state = with_running_aggregates(
        events.withColumn("_start", start_struct),
        ["log_id"],
        ["line_no"],
        block_index(),
        block_as="block",
        _starts=(F.sum, expr(f"bigint({IS_START})")),
        _opened=(F.max, expr("_start")),
        _closed=(F.max, expr(f"if({_IS_END}, line_no, NULL)")),
    )
    is_open = "(_opened IS NOT NULL AND (_closed IS NULL OR _closed < _opened.line_no))"
    return with_span_state.selectExpr(
        *events.columns,
        "block",
        f"CASE WHEN {IS_START} THEN coalesce(_starts, 0) WHEN {is_open} THEN _starts - 1 END"
        " AS ordinal",
        f"coalesce(_start, if({is_open}, _opened, NULL)) AS span",
        f"{IS_START} AND {is_open} AS interrupts",
    )


def execution_name(naming: str = "default") -> Column:
    """Derive an execution's name from its Start event using the ``naming`` strategy."""
    return names.NAMING_STRATEGIES[naming]("execution_id", "description")


def events_by_span(events: DataFrame, naming: str = "default") -> DataFrame:
    """Return rows inside spans, with span identifiers. ``events`` must include ``NAME_COLUMNS``.

    The identifiers are ``ordinal``, ``execution_id``, ``execution_name`` and ``first_line_no``.
    """
    with_spans = assign_spans(
        events, execution_id=col("execution_id"), name=execution_name(naming)
    )
    return with_spans.filter("ordinal IS NOT NULL").selectExpr(
        "log_id",
        "ordinal",
        "span.execution_id",
        "span.name AS execution_name",
        "span.line_no AS first_line_no",
        "block",
        *(name for name in events.columns if name not in ("log_id", *NAME_COLUMNS)),
    )


def block_offset_in_span() -> Column:
    """Return a row's block index relative to the block containing its span's Start."""
    return col("block") - block_index("first_line_no")


def lines_by_span(lines: DataFrame, naming: str = "default") -> DataFrame:
    """Return all lines inside spans, including malformed lines, with their span identifiers."""
    return events_by_span(
        parse_lines(lines, NAME_COLUMNS, BOUNDARY_EVENTS), naming
    ).drop("event")


def execution_catalog(logs: DataFrame) -> DataFrame:
    """List every Start event, numbered in log order, with all the names used in reports."""
    starts = materialize(read_events(logs, [EXECUTION_START], NAME_COLUMNS))
    return (
        number_rows(starts, ["log_id"], ["line_no"], "place", block_index())
        .select(
            "log_id",
            "line_no",
            expr("place - 1 AS ordinal"),
            "execution_id",
            "description",
            execution_name("default").alias("default_name"),
            execution_name("tagged").alias("tagged_name"),
            names.extract_query_tag("description").alias("tag"),
        )
        .withColumn("label", names.extract_report_label("default_name"))
    )


def execution_spans(lines: DataFrame) -> DataFrame:
    """Return each span's line range and the reason it ended."""
    events = materialize(
        parse_lines(lines, ["execution_id"], BOUNDARY_EVENTS).drop("line")
    )
    with_spans = assign_spans(events, execution_id=col("execution_id"))
    # Duplicate an interrupting Start into the span it closes, only to determine closed_by.
    exploded = with_spans.filter("ordinal IS NOT NULL").selectExpr(
        "*", "explode(sequence(ordinal - int(interrupts), ordinal)) AS seen_by"
    )
    in_span_filter = "FILTER (WHERE seen_by = ordinal)"
    return (
        exploded.groupBy("log_id", "seen_by")
        .agg(
            expr(f"max(span.execution_id) {in_span_filter} AS execution_id"),
            expr(f"min(line_no) {in_span_filter} AS first_line_no"),
            expr(f"max(line_no) {in_span_filter} AS last_line_no"),
            expr(f"count(*) {in_span_filter} AS lines"),
            expr(
                f"""CASE WHEN any({_IS_END} AND execution_id = span.execution_id) THEN 'own_end'
                     WHEN any({_IS_END}) THEN 'other_end'
                     WHEN any(seen_by != ordinal) THEN 'next_start'
                     ELSE 'log_end' END AS closed_by"""
            ),
        )
        .withColumnRenamed("seen_by", "ordinal")
    )


def _spans_by_stage_presence(logs: DataFrame, has_stages: bool) -> DataFrame:
    return (
        events_by_span(
            materialize(
                read_events(logs, BOUNDARY_EVENTS, NAME_COLUMNS, or_with_stages=True)
            )
        )
        .groupBy("log_id", "ordinal", "execution_id", "execution_name")
        .agg(bool_or("has_stages").alias("has_stages"))
        .filter(f"has_stages = {has_stages}")
        .drop("has_stages")
    )


def executions_with_stages(logs: DataFrame) -> DataFrame:
    """Return spans in which at least one event references a stage, completed or not."""
    return _spans_by_stage_presence(logs, True)


def executions_without_stages(logs: DataFrame) -> DataFrame:
    """Return spans with no stages, which are excluded from per-execution reports."""
    return _spans_by_stage_presence(logs, False)


def _filter_by_first_span(lines: DataFrame, inside: bool) -> DataFrame:
    """Filter on the line range of each log's first span to avoid sorting the raw text."""
    boundaries = materialize(read_events(lines, BOUNDARY_EVENTS, []))
    start_line = expr(f"if({IS_START}, line_no, NULL)")
    line_ranges = (
        with_running_aggregates(
            boundaries,
            ["log_id"],
            ["line_no"],
            block_index(),
            opened=(F.min, start_line),
        )
        .groupBy("log_id")
        .agg(
            F.min(start_line).alias("first_line"),
            expr(
                f"min(if(opened IS NULL, NULL, line_no - int({IS_START}))) AS last_line"
            ),
        )
    )
    in_span = (
        "coalesce(line_no BETWEEN first_line AND coalesce(last_line, line_no), false)"
    )
    return (
        lookup_join(lines, line_ranges, ["log_id"], block_index())
        .filter(f"{in_span} = {inside}")
        .select(*lines.columns)
    )


def first_execution(lines: DataFrame) -> DataFrame:
    """Return the lines in each log's first span."""
    return _filter_by_first_span(lines, inside=True)


def drop_first_execution(lines: DataFrame) -> DataFrame:
    """Remove each log's first span, for example to exclude a warm-up query."""
    return _filter_by_first_span(lines, inside=False)
