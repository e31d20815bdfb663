"""Streaming ingestion of log lines shipped by running applications."""

from __future__ import annotations

from pyspark.sql import SparkSession

from emberscope.jobs.arguments import (
    Source,
    load,
    require_source_and_output,
    require_choice,
)
from emberscope.sources.tables import read_feed
from emberscope.streaming.ingest import ingest_logs
from emberscope.streaming.monitors import MONITORS


def follow_feed(
    spark: SparkSession,
    feed: Source,
    output: str,
    table: str = "events",
    every: str | None = None,
) -> None:
    """Stream log lines from a feed folder into a table, resuming from the last checkpoint.

    ``table`` is ``events`` or the name of a monitor. If ``every`` is a trigger interval such as
    ``"1 minute"``, the query runs until stopped; otherwise it processes available data and exits.
    """
    require_source_and_output(feed, output)
    stream_starters = {"events": ingest_logs} | {
        name: monitor.start for name, monitor in MONITORS.items()
    }
    require_choice("table", table, stream_starters)
    stream_starters[table](
        load(spark, feed, read_feed), output, every
    ).awaitTermination()
