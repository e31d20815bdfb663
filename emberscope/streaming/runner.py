"""Start streaming jobs and incrementally maintain their result tables.

The feed has at-least-once delivery and unbounded lateness, so no job sets a watermark and
state is retained for the lifetime of the checkpoint. State is stored off-heap in RocksDB,
with keys fine-grained enough to spread even the busiest log across all partitions.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberscope.plans.joins import join_null_safe
from emberscope.plans.staging import materialize
from emberscope.session import get_unset_defaults, settings, default_partition_count
from emberscope.sinks.keyed_table import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Streams started from different threads must not see each other's temporary config overrides.
_START_LOCK = threading.Lock()


def deduplicate_lines(df: DataFrame) -> DataFrame:
    """Drop redelivered lines, however late. Identical text at different line numbers is kept."""
    return df.dropDuplicates(["log_id", "line_no"])


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start or resume a stream that is checkpointed in ``folder``.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the stream processes all
    available data and stops. Existing session settings are not overridden.
    """
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A stream captures its config at startup, so the caller's settings can be restored afterwards.
    shuffle_conf = {"spark.sql.shuffle.partitions": default_partition_count(spark)}
    with _START_LOCK, settings(
        spark, get_unset_defaults(spark, _STATE_SETTINGS | shuffle_conf)
    ):
        return writer.start()


@dataclass(frozen=True)
class Step:
    """A transformation and its output schema, split into key and value columns."""

    apply: Callable[[DataFrame], DataFrame]
    key: str
    values: str

    def table(self, spark: SparkSession, folder: str) -> KeyedTable:
        """Return the table at ``folder`` that stores this step's output."""
        key_columns = [column.split()[0] for column in self.key.split(",")]
        return KeyedTable(spark, folder, f"{self.key}, {self.values}", key_columns)


@dataclass(frozen=True)
class Monitor:
    """A result table that is incrementally updated from the feed.

    ``summary`` is a streaming aggregation whose updated rows are upserted in every batch. All
    monitors write absolute values, so replaying a batch after a restart is idempotent.
    """

    summary: Step

    def start(
        self, feed: DataFrame, folder: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query on ``feed``, with its tables and checkpoint in ``folder``."""
        spark = feed.sparkSession
        update_writer = self.summary.apply(feed).writeStream.outputMode("update")
        writer = update_writer.foreachBatch(
            lambda batch_df, _: self.store(spark, folder, batch_df)
        )
        return start_stream(spark, writer, folder, every)

    def store(self, spark: SparkSession, folder: str, updates_df: DataFrame) -> None:
        """Apply one batch of updated summary rows to the stored tables."""
        self.summary.table(spark, f"{folder}/result").upsert(updates_df)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the result as of the last completed batch."""
        return self.summary.table(spark, f"{folder}/result").read()


@dataclass(frozen=True)
class DerivedMonitor(Monitor):
    """A monitor whose result rows can be reassigned or deleted by late-arriving lines.

    ``report`` derives the result from stored summaries grouped by the ``scope`` columns. Each
    batch recomputes only the old and new scopes of its updated summaries.
    """

    report: Step
    scope: Sequence[str]

    def store(self, spark: SparkSession, folder: str, updates_df: DataFrame) -> None:
        summary_table = self.summary.table(spark, f"{folder}/summary")
        report_table = self.report.table(spark, f"{folder}/result")
        updates_df = materialize(updates_df)
        if not summary_table.version():
            report_table.upsert(self.report.apply(updates_df))
        else:
            keys_df = updates_df.select(*summary_table.key)
            old_and_new_df = summary_table.read_matching(keys_df).unionByName(
                updates_df
            )
            scopes_df = materialize(old_and_new_df.select(*self.scope).distinct())
            unchanged_df = join_null_safe(
                summary_table.read_matching(scopes_df),
                keys_df,
                summary_table.key,
                "left_anti",
            )
            report_df = self.report.apply(unchanged_df.unionByName(updates_df))
            report_table.replace(
                materialize(report_table.read_matching(scopes_df)),
                materialize(report_df),
            )
        # Upsert the summaries last, so a replayed batch can still look up their previous scopes.
        summary_table.upsert(updates_df)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.report.table(spark, f"{folder}/result").read()
