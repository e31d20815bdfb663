"""Tests for physical plan properties that affect performance at scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from emberscope.jobs import (
    archives,
    comparisons,
    execution_reports,
    log_reports,
    split_logs,
)
from emberscope.operators import cluster_load, executions, stages, tasks
from emberscope.plans import joins, ordered, staging
from emberscope.session import settings
from emberscope.sinks.event_table import EventTable
from emberscope.sources import codecs
from emberscope.sources.archives import lz4_lines
from emberscope.sources.tables import read_table
from tests.builders import SMALL_LOG, as_bytes, files, log_lines, lz4_file, task
from tests.results import rows
from tests.work import measured, record_calls


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("analysis", "shuffles"),
    [
        (tasks.task_report, 0),
        (stages.stage_accumulables, 0),
        (stages.stage_report, 1),
        (executions.execution_costs, 2),
        (executions.execution_stage_totals, 3),
        (tasks.host_health, 3),
    ],
)
def test_plan_has_single_scan_and_no_joins_or_python_udfs(
    spark, data_dir, plan_of, analysis, shuffles
):
    plan = plan_of(analysis(read_table(spark, data_dir / "sf0.001", "log_lines")))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert sum("from_json" in step for step in plan.splitlines()) == 1
    assert not any(keyword in plan for keyword in ("Join", "Python", "Arrow"))


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    logs = read_table(spark, data_dir / "sf0.001", "log_lines")
    assert "10, Partial" in plan_of(executions.top_shuffle_executions(logs))


def test_event_table_scan_prunes_partitions_and_skips_json_parsing(
    spark, tmp_path, plan_of
):
    table = EventTable(spark, tmp_path)
    table.load(log_lines(spark, a=SMALL_LOG))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = plan_of(stages.stage_report(table.events()))
    assert "from_json" not in plan
    assert "= stage)" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


@pytest.fixture
def one_hot_key(spark):
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, shuffle_conf):
        yield spark.range(30_000).selectExpr(
            "if(id < 10000, NULL, id div 10) key", "id line_no"
        )


def max_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_broadcasts_only_below_size_threshold(
    one_hot_key, monkeypatch, plan_of
):
    lookup_df = one_hot_key.groupBy("key").agg(F.max("line_no"))
    salt = joins.hash_salt("line_no")
    broadcast_df = joins.lookup_join(one_hot_key, lookup_df, ["key"], salt, "inner")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    salted_df = joins.lookup_join(one_hot_key, lookup_df, ["key"], salt, "inner")

    assert "Broadcast" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        salted_df
    )
    assert rows(salted_df) == rows(broadcast_df)
    assert max_partition_share(salted_df) < 0.1


def test_row_numbering_distributes_hot_key_across_partitions(one_hot_key):
    numbered_df = ordered.number_rows(
        one_hot_key, ["key"], ["line_no"], "n", expr("line_no div 64")
    )
    valid_df = numbered_df.filter("n = 1 + if(key IS NULL, line_no, line_no % 10)")
    assert valid_df.count() == 30_000
    assert max_partition_share(valid_df) < 0.1


def test_large_archive_lines_are_distributed_across_partitions(spark, tiny_limits):
    archive = files(spark, "lz4_logs", {"a.lz4": lz4_file(as_bytes(SMALL_LOG * 50))})
    assert max_partition_share(lz4_lines(archive)) < 0.35


def test_hourly_load_distributes_multi_year_task_across_partitions(spark, monkeypatch):
    repartitioned_dfs = record_calls(monkeypatch, spark, "repartition")
    hourly_df = cluster_load.hourly_task_load(
        log_lines(spark, a=[task(0, run_ms=10**12)])
    )
    assert hourly_df.selectExpr("count(*)", "sum(busy_ms)").first() == (277_778, 10**12)
    assert max_partition_share(repartitioned_dfs[0]) < 0.5


BUSY_LOG = [*SMALL_LOG[:3], *[task(0)] * 5000, *SMALL_LOG[4:]]


def test_default_reports_from_path_do_not_checkpoint_raw_lines(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "app").write_bytes(as_bytes(BUSY_LOG))
    checkpointed_dfs = record_calls(monkeypatch, spark, "checkpoint")
    with measured(spark) as metrics:
        log_reports.analyze_logs(spark, tmp_path / "app", tmp_path / "out")
    assert not any("line" in df.columns for df in checkpointed_dfs)
    assert metrics.rows_read + metrics.rows_shuffled < 100


@pytest.mark.parametrize(
    "job", [execution_reports.analyze_executions, split_logs.split_logs_by_execution]
)
def test_task_lines_are_shuffled_once_and_checkpointed_at_most_once(
    spark, tmp_path, monkeypatch, job
):
    checkpointed_dfs = record_calls(monkeypatch, spark, "checkpoint")
    with measured(spark) as metrics:
        job(spark, log_lines(spark, app=BUSY_LOG), tmp_path)
    assert 5000 < metrics.rows_shuffled < 5200
    assert sum(df.count() for df in checkpointed_dfs) < 5200


@pytest.mark.parametrize(
    "job",
    [comparisons.compare_from_lz4, archives.decode_lz4_logs, archives.report_archives],
)
def test_archive_is_decoded_once(spark, tmp_path, monkeypatch, job):
    open_count = spark.sparkContext.accumulator(0)
    original_open = codecs._open
    monkeypatch.setattr(
        codecs, "_open", lambda file: open_count.add(1) or original_open(file)
    )
    job(
        spark,
        files(spark, "lz4_logs", {"a.lz4": lz4_file(as_bytes(SMALL_LOG))}),
        tmp_path,
    )
    assert open_count.value == 1


def test_read_table_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, data_dir / "sf0.001", "log_lines")
    assert session.conf.getAll == original_conf


def test_staging_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
