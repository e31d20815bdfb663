"""Exactly-once ingestion of log lines as typed events, with malformed lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberscope.functions.numbers import to_utc_date
from emberscope.sinks.event_table import ROUTED_SCHEMA, route_lines
from emberscope.streaming.runner import deduplicate_lines, start_stream


def ingest_logs(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each line to ``<folder>/tables/target=<events|quarantine>/shipped_day=<date>``.

    The raw text is stored alongside the parsed fields because the feed is not an archive.
    """
    routed_df = route_lines(deduplicate_lines(feed))
    writer = (
        routed_df.withColumn("shipped_day", to_utc_date("unix_millis(shipped_at)"))
        .writeStream.format("parquet")
        .partitionBy("target", "shipped_day")
        .option("path", f"{folder}/tables")
    )
    return start_stream(feed.sparkSession, writer, folder, every)


def read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read both tables as of the last committed batch; filter on ``target`` to read only one."""
    schema = f"{ROUTED_SCHEMA}, shipped_at timestamp, shipped_day date"
    return spark.read.schema(schema).parquet(f"{folder}/tables")
