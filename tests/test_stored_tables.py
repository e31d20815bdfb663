"""Tests for loading, merging and refreshing stored tables, including failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from emberscope import storage
from emberscope.jobs import archives, stored_tables
from emberscope.operators import executions, stages
from emberscope.sinks.keyed_table import KeyedTable
from tests.builders import SMALL_LOG, as_bytes, files, log_lines, lz4_file, stage
from tests.results import rows, read_output_files


@pytest.mark.parametrize(
    ("bulk", "compacted_to", "unused"),
    [(0, "snapshot", [1, 2, 3]), (50, "merged", [2, 3])],
)
def test_keyed_table_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, tiny_limits, bulk, compacted_to, unused
):
    table, expected = KeyedTable(spark, tmp_path, "k string, v int", ["k"]), {}
    assert table.read().isEmpty()
    initial_rows = {"a": 1, None: 2} | {str(n): n for n in range(bulk)}
    changes = [
        (initial_rows, []),
        ({None: 3, "b": 4}, ["a"]),
        ({"a": 5}, [None]),
        ({}, ["b"]),
    ]
    for upserts, deletes in changes:
        table.upsert(
            spark.createDataFrame(list(upserts.items()), table.schema),
            spark.createDataFrame([(key,) for key in deletes], "k string"),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert rows(table.read()) == set(expected.items())
    assert table.version() == 4
    assert [
        int(Path(folder).name.split("-")[0]) for folder in table.unused_folders()
    ] == unused
    assert list(tmp_path.glob(f"*3-{compacted_to}-*"))


def test_version_lookup_does_not_list_full_table_history(spark, tmp_path, monkeypatch):
    # Create commit markers to simulate a table that has been compacted 500 times.
    for generation in range(1, 501):
        (tmp_path / f"_finished/{generation}").mkdir(parents=True)
        (tmp_path / f"_finished/{generation}/{16 * generation:010d}-snapshot-x").touch()
    (tmp_path / "_finished/501").mkdir()
    list_calls = []
    original_list_names = storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: list_calls.append(args) or original_list_names(*args),
    )

    assert KeyedTable(spark, tmp_path, "k string", ["k"]).version() == 8000
    assert len(list_calls) < 20


def test_reloading_log_replaces_only_its_rows(spark, tmp_path):
    initial_logs = log_lines(spark, a=[*SMALL_LOG, "stray text"], b=[*SMALL_LOG, " "])
    stored_tables.load_event_tables(spark, initial_logs, tmp_path)
    table = stored_tables.load_event_tables(
        spark, log_lines(spark, a=SMALL_LOG[:5]), tmp_path
    )

    expected_logs = log_lines(spark, a=SMALL_LOG[:5], b=SMALL_LOG)
    assert rows(table.quarantine()) == {("b", 14, " ")}
    assert rows(table.events(), "log_id", "line_no") == rows(
        expected_logs, "log_id", "line_no"
    )
    for analysis in (stages.stage_report, executions.execution_costs):
        assert rows(analysis(table.events())) == rows(analysis(expected_logs))


def test_returns_latest_rows_when_load_count_exceeds_limit(
    spark, tmp_path, tiny_limits
):
    for log_id, text in (("a", "old"), ("b", "kept"), ("a", "new")):
        table = stored_tables.load_event_tables(
            spark, log_lines(spark, **{log_id: [text]}), tmp_path
        )
    assert rows(table.quarantine()) == {("a", 1, "new"), ("b", 1, "kept")}


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    existing_df = log_lines(spark, a=["one", "tw"])
    updates_df = log_lines(spark, a=["one", "two", "three"])
    table = stored_tables.LogTable(spark, tmp_path)
    table.start_from(existing_df)

    failing_df = updates_df.withColumn(
        "line", expr("if(line_no = 3, raise_error('stopped'), line)")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(failing_df)
    assert rows(table.lines()) == rows(existing_df)

    merged_df = table.merge(updates_df.union(updates_df))
    assert rows(merged_df, "line", "action") == {
        ("one", "kept"),
        ("two", "updated"),
        ("three", "inserted"),
    }
    table.start_from(existing_df)
    assert rows(table.merge(updates_df)) == {(*row, "kept") for row in rows(updates_df)}


def test_incremental_refresh_changes_only_updated_logs(spark, tmp_path):
    unchanged_stage = stage(1, metrics={"same": 1, "up": 1})
    replaced_stage = stage(2, metrics={"gone": 5})
    existing_df = log_lines(
        spark, a=[unchanged_stage, replaced_stage], other=[replaced_stage]
    )
    updates_df = log_lines(
        spark, a=[unchanged_stage, stage(2, metrics={"up": 2, None: "NaN"})]
    )
    table = stored_tables.StageTotalsTable(spark, tmp_path)
    table.start_from(existing_df)

    assert rows(table.refresh(existing_df, updates_df.union(updates_df))) == {
        ("a", "up", "changed", 1, 3),
        ("a", "gone", "removed", 5, None),
        ("a", None, "added", None, None),
    }
    expected_totals = {
        ("a", "same", 1),
        ("a", "up", 3),
        ("a", None, None),
        ("other", "gone", 5),
    }
    assert rows(table.totals()) == expected_totals
    assert table.refresh(existing_df, updates_df).isEmpty()
    assert rows(table.totals()) == expected_totals


def test_archives_are_reported_exactly_once_across_interrupted_runs(
    spark, tmp_path, monkeypatch
):
    archive_bytes = lz4_file(as_bytes(SMALL_LOG))
    initial_archives = {"a.lz4": archive_bytes, "lost.lz4": None}
    all_archives_df = files(
        spark, "lz4_logs", initial_archives | {"open.lz4": archive_bytes[:-1]}
    )
    archives.report_archives(
        spark, files(spark, "lz4_logs", initial_archives), tmp_path
    )
    first_report = tmp_path / "reports/a.lz4/stage/part-00000.csv"
    original_mtime = first_report.stat().st_mtime_ns

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        archives.report_archives(spark, all_archives_df, tmp_path)

    for _ in range(2):
        assert rows(archives.report_archives(spark, all_archives_df, tmp_path)) == {
            ("a.lz4", 1, "complete", 13, 1450),
            ("lost.lz4", 1, "damaged", 0, None),
            ("open.lz4", 2, "damaged", 13, 1450),
        }
    assert len(read_output_files(tmp_path / "reports")) == 6
    assert first_report.stat().st_mtime_ns == original_mtime
