"""Time spent in analyzer and optimizer rules.

An *update* is an adaptive plan update. Its plan text may end in a table with each rule's
effective and total time (nanoseconds) and run counts. That table is extracted during the
scan, so the much larger plan text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, try_divide

from emberscope.functions.names import extract_query_tag
from emberscope.functions.sql_text import RULE_MEASURES, parse_rule_measures, rule_lines
from emberscope.operators.attribution import EXECUTION_KEY
from emberscope.operators.executions import compute_execution_costs
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.ordered import (
    block_index,
    assign_range_blocks,
    with_running_aggregates,
)
from emberscope.plans.staging import explode_once, materialize
from emberscope.schema import EXECUTION_START, PLAN_UPDATE, is_event
from emberscope.sources.events import read_events

# Series file name prefix for each measure.
SERIES_NAMES = {
    "effective_time": "effectivetime",
    "total_time": "totaltime",
    "effective_runs": "effectiverun",
    "total_runs": "totalrun",
}

_IS_UPDATE = is_event(PLAN_UPDATE)


def _select_updates_and_starts(logs: DataFrame) -> DataFrame:
    events = read_events(
        logs,
        [EXECUTION_START, PLAN_UPDATE],
        ["execution_id", "description", "plan_text"],
    )
    return events.select(
        "log_id",
        "line_no",
        "event",
        "execution_id",
        extract_query_tag("description").alias("tag"),
        expr("bigint(char_length(plan_text)) AS plan_chars"),
        rule_lines("plan_text").alias("rule_lines"),
    )


def _get_tag_and_last_update(events: DataFrame, update_sql: str) -> DataFrame:
    start_line = f"if({_IS_UPDATE} OR execution_id IS NULL, NULL, line_no)"
    return events.groupBy(*EXECUTION_KEY).agg(
        expr(f"coalesce(min_by(tag, {start_line}), '') AS tag"),
        expr(f"max_by({update_sql}, if({_IS_UPDATE}, line_no, NULL)) AS last_update"),
    )


def last_update_per_execution(logs: DataFrame) -> DataFrame:
    """Return each execution id's ``tag`` (empty without a Start) and ``last_update``, if any."""
    return _get_tag_and_last_update(
        _select_updates_and_starts(logs), "struct(line_no, rule_lines)"
    )


def last_update_per_tag(execution_updates: DataFrame) -> DataFrame:
    """Return the latest update per log and tag across executions, even if it has no rule lines."""
    return (
        execution_updates.filter("last_update IS NOT NULL")
        .groupBy("log_id", "tag")
        .agg(expr("max_by(last_update, last_update.line_no) AS winner"))
        .select("log_id", "tag", "winner.*")
    )


def rule_totals(updates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the four measures per ``by`` group and ``rule``, including duplicate rule entries."""
    return (
        explode_once(updates, "rule_lines", "rule_line")
        .select(*by, *parse_rule_measures("rule_line"))
        .groupBy(*by, "rule")
        .agg(*(expr(f"try_sum({measure}) AS {measure}") for measure in RULE_MEASURES))
    )


def rule_series(latest_updates: DataFrame) -> DataFrame:
    """Unpivot each tag's update into four name/value series, numbered in rule table order."""
    return (
        explode_once(latest_updates, "rule_lines", "rule_line")
        .select(
            "log_id",
            "tag",
            expr("position AS row_no"),
            *parse_rule_measures("rule_line"),
        )
        .withColumnsRenamed(SERIES_NAMES)
        .unpivot(
            ["log_id", "tag", "row_no", "rule"],
            [*SERIES_NAMES.values()],
            "measure",
            "value",
        )
        .select("log_id", "tag", "measure", "row_no", "rule", "value")
    )


def tagged_updates(logs: DataFrame) -> DataFrame:
    """Return every update with its execution's tag, flagging the latest per log and tag."""
    events = _select_updates_and_starts(logs).selectExpr(
        "*", "bigint(size(rule_lines)) AS rule_rows"
    )
    events = materialize(events.drop("rule_lines"))
    executions = materialize(_get_tag_and_last_update(events, "struct(line_no)"))
    latest_updates = last_update_per_tag(executions).selectExpr(
        "log_id", "line_no", "true AS wins"
    )
    updates = events.filter(_IS_UPDATE).drop("tag")
    return (
        lookup_join(
            updates,
            executions.select(*EXECUTION_KEY, "tag"),
            EXECUTION_KEY,
            block_index(),
        )
        .join(latest_updates, ["log_id", "line_no"], "left")
        .selectExpr(
            "log_id",
            "line_no",
            "execution_id",
            "tag",
            "plan_chars",
            "rule_rows",
            "wins IS NOT NULL AS latest",
        )
    )


def _extract_rule_tables(logs: DataFrame) -> DataFrame:
    updates = read_events(logs, [PLAN_UPDATE], ["execution_id", "plan_text"])
    return updates.filter("execution_id IS NOT NULL").select(
        *EXECUTION_KEY, "line_no", rule_lines("plan_text").alias("rule_lines")
    )


def final_rule_totals(logs: DataFrame) -> DataFrame:
    """Return per-rule totals from each execution's latest update that contains a rule table."""
    last_table = expr(
        "max_by(rule_lines, if(size(rule_lines) > 0, line_no, NULL)) AS rule_lines"
    )
    return rule_totals(
        _extract_rule_tables(logs).groupBy(*EXECUTION_KEY).agg(last_table),
        EXECUTION_KEY,
    )


def rule_history(logs: DataFrame) -> DataFrame:
    """Return rule totals per update, with the time delta since the execution last reported the rule."""
    rules = materialize(
        rule_totals(_extract_rule_tables(logs), ["log_id", "line_no", "execution_id"])
    )
    return with_running_aggregates(
        rules,
        [*EXECUTION_KEY, "rule"],
        ["line_no"],
        block_index(),
        earlier=(F.max, struct("line_no", "total_time")),
    ).selectExpr(*rules.columns, "total_time - earlier.total_time AS added_time")


def rule_ranking(logs: DataFrame) -> DataFrame:
    """Rank rules by total time across all logs, flagging those that never change a plan."""
    rules = materialize(
        final_rule_totals(logs)
        .groupBy("rule")
        .agg(
            expr("count(*) AS executions"),
            *(expr(f"try_sum({measure}) AS {measure}") for measure in RULE_MEASURES),
        )
    )
    slowest_first = [desc("total_time")]
    tie_counts, block = assign_range_blocks(
        rules.groupBy(lit("all").alias("scope"), "total_time").count(), slowest_first
    )
    ranks = with_running_aggregates(
        tie_counts, ["scope"], slowest_first, block, slower=(F.sum, col("count"))
    )
    total_rule_time = rules.selectExpr("sum(double(total_time))").scalar()
    return lookup_join(rules, ranks, ["total_time"], hash_salt("rule")).select(
        *rules.columns,
        try_divide("total_time", total_rule_time).alias("time_share"),
        expr("coalesce(slower, 0) + 1 AS time_rank"),
        expr("effective_runs = 0 AS never_effective"),
    )


def planning_share(logs: DataFrame) -> DataFrame:
    """Compare each query's rule time with its stage time and identify its slowest rule."""
    planning_stats = (
        final_rule_totals(logs)
        .groupBy(*EXECUTION_KEY)
        .agg(
            expr("try_sum(total_time) AS rule_ns"),
            expr("min_by(rule, struct(-total_time, rule)) AS top_rule"),
        )
    )
    return planning_stats.join(
        compute_execution_costs(logs, "elapse"), EXECUTION_KEY, "left"
    ).selectExpr(
        *planning_stats.columns,
        "elapse",
        "if(elapse >= 0, try_divide(rule_ns, rule_ns + 1e6 * elapse), NULL) AS planning_share",
    )
