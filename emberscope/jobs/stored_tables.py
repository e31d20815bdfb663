"""Load logs and existing reports into tables and update those tables incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberscope import storage
from emberscope.functions.numbers import METRIC_TYPE
from emberscope.jobs.arguments import Source, load, load_logs, require_source_and_output
from emberscope.operators import stages
from emberscope.plans.joins import where_in
from emberscope.plans.ordered import block_index
from emberscope.plans.staging import materialize
from emberscope.sinks.event_table import EventTable
from emberscope.sinks.keyed_table import KeyedTable
from emberscope.sources.folders import read_texts
from emberscope.sources.report_files import is_report, task_report_rows

_LINE_KEY = ["log_id", "line_no"]


def load_event_tables(spark: SparkSession, logs: Source, output: str) -> EventTable:
    """Parse logs into the event table and quarantine at ``output``."""
    require_source_and_output(logs, output)
    table = EventTable(spark, output)
    table.load(load_logs(spark, logs, output))
    return table


def load_task_reports(spark: SparkSession, reports: Source, output: str) -> DataFrame:
    """Write task reports from any Spark version to a new Parquet table and return it."""
    require_source_and_output(reports, output)
    report_rows = task_report_rows(load(spark, reports, read_texts, is_report("task")))
    report_rows.write.parquet(str(output))
    return spark.read.schema(report_rows.schema).parquet(storage.escape_glob(output))


def _deduplicate_lines(feed: DataFrame) -> DataFrame:
    return feed.select(*_LINE_KEY, "line").dropDuplicates(_LINE_KEY)


def _filter_to_feed_logs(feed: DataFrame, lines: DataFrame) -> DataFrame:
    return where_in(lines, feed.select("log_id"), block_index())


class LogTable:
    """A table of log lines that supports upserts from an incoming feed."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "log_id string, line_no bigint, line string, action string"
        self._table = KeyedTable(spark, folder, schema, _LINE_KEY)

    def start_from(self, lines: DataFrame) -> None:
        """Initialize the table with ``lines``. Do nothing if it is already initialized."""
        if not self._table.version():
            self._table.upsert(
                lines.selectExpr(*_LINE_KEY, "line", "'inserted' AS action")
            )

    def lines(self) -> DataFrame:
        """Return the lines as of the last committed merge."""
        return self._table.read().drop("action")

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert ``feed``, replacing stored text on conflict. Write only new or changed lines.

        Returns the whole table with this merge's ``action``: inserted, updated or kept.
        """
        stored_lines = _filter_to_feed_logs(feed, self.lines()).withColumnRenamed(
            "line", "stored"
        )
        self._table.upsert(
            _deduplicate_lines(feed)
            .join(stored_lines, _LINE_KEY, "left")
            .filter("NOT line <=> stored")
            .selectExpr(
                *_LINE_KEY,
                "line",
                "if(stored IS NULL, 'inserted', 'updated') AS action",
            )
        )
        action_expr = (
            f"if(_version = {self._table.version()}, action, 'kept') AS action"
        )
        return self._table.read(with_version=True).selectExpr(
            *_LINE_KEY, "line", action_expr
        )


class StageTotalsTable:
    """A stage report table, refreshed incrementally for logs that received new lines."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"log_id string, name string, value {METRIC_TYPE}"
        self._table = KeyedTable(spark, folder, schema, ["log_id", "name"])

    def start_from(self, lines: DataFrame) -> None:
        """Initialize the table with totals from ``lines``. Do nothing if already initialized."""
        if not self._table.version():
            self._table.upsert(stages.stage_report(lines))

    def totals(self) -> DataFrame:
        """Return the totals as of the last committed refresh."""
        return self._table.read()

    def refresh(self, lines: DataFrame, feed: DataFrame) -> DataFrame:
        """Recompute totals for the logs in ``feed`` and return the changes.

        Totals come from ``lines`` merged with ``feed``, which takes precedence. ``change`` is
        added, removed or changed. Recomputing instead of applying deltas means that a line in
        both inputs counts once and the refresh is idempotent.
        """
        completed_stages = (
            stages.completions(_filter_to_feed_logs(feed, lines), "accumulables")
            .join(feed, _LINE_KEY, "left_anti")
            .unionByName(
                stages.completions(feed, "accumulables").dropDuplicates(_LINE_KEY)
            )
        )
        old_totals = self._table.read_matching(feed.select("log_id")).selectExpr(
            "*", "true AS was"
        )
        new_totals = stages.stage_report(completed_stages).selectExpr(
            "*", "false AS was"
        )
        changes = materialize(
            old_totals.unionByName(new_totals)
            .groupBy("log_id", "name")
            .agg(
                expr(
                    """CASE WHEN every(was) THEN 'removed' WHEN NOT any(was) THEN 'added'
                            ELSE 'changed' END AS change"""
                ),
                expr("max(if(was, value, NULL)) AS old_value"),
                expr("max(if(was, NULL, value)) AS new_value"),
            )
            .filter("change != 'changed' OR NOT old_value <=> new_value")
        )
        updates = changes.withColumnRenamed("new_value", "value")
        self._table.upsert(
            updates.filter("change != 'removed'").select("log_id", "name", "value"),
            removed=updates.filter("change = 'removed'"),
        )
        return changes
