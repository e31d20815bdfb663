"""Streaming tests for out-of-order, duplicate and late lines, and mid-batch failure recovery."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from emberscope.jobs.live import follow_feed
from emberscope.queries import load_reference_sql
from emberscope.sources.tables import SCHEMAS
from emberscope.streaming import ingest, monitors
from emberscope.streaming.monitors import MONITORS
from tests import builders
from tests.limits import shrunk_limits
from tests.odd_tables import write_table
from tests.results import assert_matches_sql, rows
from tests.work import measured


class StreamHarness:
    """Manages an input directory and restarts a streaming query on it for each batch."""

    def __init__(self, spark, base_dir, table):
        self.spark, self.table = spark, table
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.inbox.mkdir()
        self.batches = 0

    def deliver(self, feed_rows):
        write_table(self.inbox, "log_feed", feed_rows, f"{self.batches}.parquet")
        follow_feed(self.spark, self.inbox, self.output, self.table)
        self.batches += 1

    def deliver_lines(self, lines):
        self.deliver(
            [("a", num, builders.MODIFIED_AT, text) for num, text in lines.items()]
        )

    def forget_last_commit(self):
        """Delete the last commit to simulate a crash after writing output and force a replay."""
        for commit_file in (self.output / "checkpoint/commits").glob(
            f"*{self.batches - 1}*"
        ):
            commit_file.unlink()

    def deliver_shuffled(self, feed_path):
        feed_rows = [
            tuple(row.values()) for row in pq.read_table(feed_path).to_pylist()
        ]
        random.Random(0).shuffle(feed_rows)
        self.deliver(feed_rows[:200])
        self.deliver(feed_rows[200:400])
        self.forget_last_commit()
        self.deliver(feed_rows[400:] + feed_rows[:100])


@pytest.fixture(scope="module")
def monitor_runs(spark, odd_dir, tmp_path_factory):
    """Check all monitors against their reference SQL, running concurrently to save time."""

    def run_monitor(name, base_dir):
        stream = StreamHarness(spark, base_dir, name)
        stream.deliver_shuffled(odd_dir / "log_feed.parquet")
        result_df = MONITORS[name].read(spark, stream.output)
        return assert_matches_sql(
            result_df, load_reference_sql(f"stream_{name}"), odd_dir
        )

    with shrunk_limits(spark), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_monitor, name, tmp_path_factory.mktemp(name))
            for name in MONITORS
        }


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_match_batch_result(monitor_runs, name):
    assert monitor_runs[name].result() > 0


def test_ingestion_stores_every_line_once_and_verbatim(spark, odd_dir, tmp_path):
    stream = StreamHarness(spark, tmp_path, "events")
    stream.deliver_shuffled(odd_dir / "log_feed.parquet")
    feed_df = spark.read.parquet(str(odd_dir / "log_feed.parquet")).distinct()
    assert rows(
        ingest.read_ingested_lines(spark, stream.output), *feed_df.columns
    ) == rows(feed_df)


def test_late_job_start_reassigns_stage_to_its_query(spark, tmp_path):
    monitor = monitors.EXECUTION_ELAPSED
    stream = StreamHarness(spark, tmp_path, "execution_elapsed")
    events = [
        builders.stage(5, 0, 30),
        builders.job(9, [5], 2),
        builders.job(8, [5], 1),
    ]
    for line_no, (line, execution_id) in enumerate(zip(events, [None, 2, 1]), 1):
        stream.deliver_lines({line_no: line})
        assert rows(monitor.read(spark, stream.output)) == {("a", execution_id, 1, 30)}


@pytest.mark.parametrize("name", ["execution_elapsed", "latest_rules"])
def test_incremental_update_recomputes_only_affected_query(spark, tmp_path, name):
    def summarize_batch(lines, first_line_no=1):
        log_rows = [
            ("a", line_no, text) for line_no, text in enumerate(lines, first_line_no)
        ]
        return base_monitor.summary.apply(
            spark.createDataFrame(log_rows, SCHEMAS["log_lines"])
        )

    def build_query_lines(n, duration_ms):
        rule_update = builders.update(n, f"rule 0 / {duration_ms} 0 / 1")
        job_events = [builders.job(n, [n], n), builders.stage(n, 0, duration_ms)]
        return [builders.start(n, f"--tag_{n}"), rule_update, *job_events]

    def report_spy(summary_df):
        report_inputs.append(summary_df)
        return base_monitor.report.apply(summary_df)

    base_monitor, report_inputs = MONITORS[name], []
    monitor = replace(
        base_monitor, report=replace(base_monitor.report, apply=report_spy)
    )
    monitor.store(
        spark,
        tmp_path,
        summarize_batch([text for n in range(50) for text in build_query_lines(n, 1)]),
    )
    monitor.store(spark, tmp_path, summarize_batch(build_query_lines(7, 9), 29))

    assert [summary_df.count() for summary_df in report_inputs] == [50, 1]
    metric = {"execution_elapsed": "elapse", "latest_rules": "total_time"}[name]
    assert sorted(row[metric] for row in monitor.read(spark, tmp_path).collect()) == [
        1
    ] * 49 + [9]


def test_late_line_updates_gaps_without_rescanning_earlier_batches(spark, tmp_path):
    def store_batch(line_numbers_df):
        lines_df = line_numbers_df.selectExpr("'a' AS log_id", "id AS line_no")
        monitors.MISSING_LINES.store(spark, tmp_path, monitors.arrived_lines(lines_df))

    store_batch(spark.range(3, 500_000).filter("id NOT BETWEEN 1000 AND 1200"))
    with measured(spark) as metrics:
        store_batch(spark.range(1100, 1101))
    assert metrics.rows_read < 100
    assert rows(monitors.MISSING_LINES.read(spark, tmp_path)) == {
        ("a", 1, 2, 2),
        ("a", 1000, 1099, 100),
        ("a", 1101, 1200, 100),
    }


def test_late_query_start_merges_two_sessions(spark, tmp_path):
    monitor = monitors.QUERY_SESSIONS
    gap = monitors.SESSION_GAP_MS
    stream = StreamHarness(spark, tmp_path, "query_sessions")
    stream.deliver_lines(
        {1: builders.start(1, time=-gap), 3: builders.start(3, time=gap)}
    )
    assert rows(monitor.read(spark, stream.output)) == {
        ("a", -gap, -gap, 1),
        ("a", gap, gap, 1),
    }
    stream.deliver_lines({2: builders.start(2, time=0)})
    assert rows(monitor.read(spark, stream.output)) == {("a", -gap, gap, 3)}


def test_state_is_stored_off_heap_without_changing_session_conf(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "stage_totals")
    original_conf = spark.conf.getAll
    stream.deliver_lines({1: builders.stage(1, metrics={"rows": 1})})
    assert list((stream.output / "checkpoint/state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
