"""Tests for reading plain, compressed and rolling logs. The corrupt files are synthetic."""

import gzip
import subprocess
import sys

import pytest
import zstandard

from emberscope.jobs import archives
from emberscope.jobs.log_reports import analyze_history_folder, analyze_logs
from emberscope.operators import executions, quality
from emberscope.sinks.log_files import write_log_files
from emberscope.sources import folders
from emberscope.sources.archives import lz4_logs
from emberscope.sources.codecs import select_eof_rows
from tests.builders import (
    BOM,
    as_bytes,
    files,
    log_lines,
    lz4_block,
    lz4_file,
    stage,
    zstd_file,
)
from tests.results import read_rejected_inputs, rows

LINES = ["first", "", "größe 数 😀" * 20, "first", " spaced "]
TEXT = as_bytes(LINES)


def numbered(**logs):
    return {
        (name, line_no, text)
        for name, lines in logs.items()
        for line_no, text in enumerate(lines, 1)
    }


def test_lz4_decoding_recovers_complete_lines_before_corruption(
    spark, tmp_path, tiny_limits
):
    head = lz4_block(b"a\nb")
    tail = lz4_block(b"c\n" * 30)
    end_marker = lz4_block(b"", 1)
    valid_cases = {
        "tiny_blocks": (lz4_file(TEXT, block_size=3), LINES),
        "reopened": (
            head + end_marker + lz4_block(b"\r\n", 1) + end_marker,
            ["a", "b\r"],
        ),
        "bad_bytes": (
            lz4_file(b"\xff\xe6\x95\nrest"),
            ["\N{REPLACEMENT CHARACTER}" * 2],
        ),
        "huge_block": (
            lz4_file(b"x" * 5_000_000 + b"\n", 6_000_000),
            ["x" * 5_000_000],
        ),
        "only_closed": (end_marker, []),
    }
    corrupt_cases = {
        "unclosed": (head, ["a"]),
        "cut_body": (head + tail[:-1], ["a"]),
        "cut_header": (head + tail[:10], ["a"]),
        "padded": (head + end_marker + bytes(64), ["a"]),
        "unknown_method": (head + lz4_block(b"c\n", 3) + tail, ["a"]),
        "stated_too_long": (
            head + lz4_block(b"c\n" * 30, stated_size=61) + end_marker,
            ["a"],
        ),
        "stated_too_short": (
            head + lz4_block(b"c\n" * 30, stated_size=59) + end_marker,
            ["a"],
        ),
        "stated_negative": (
            head + lz4_block(b"c\n", stated_size=-1) + end_marker,
            ["a"],
        ),
        "stored_wrongly": (
            head + lz4_block(b"c\n", 1, stated_size=3) + end_marker,
            ["a"],
        ),
        "plain": (TEXT, []),
        "empty": (b"", []),
        "unreadable": (None, []),
    }
    cases = valid_cases | corrupt_cases
    files_df = files(
        spark, "lz4_logs", {path: content for path, (content, _) in cases.items()}
    )

    decoded_df = archives.decode_lz4_logs(spark, files_df, tmp_path)

    assert rows(decoded_df) == numbered(
        **{path: lines for path, (_, lines) in cases.items()}
    )
    assert {
        row.split("|")[0] for row in read_rejected_inputs(tmp_path, "damaged")
    } == set(corrupt_cases)
    line_counts = {(path, len(lines)) for path, (_, lines) in cases.items()}
    assert rows(select_eof_rows(lz4_logs(files_df)), "path", "lines") == line_counts


def test_rolling_files_are_concatenated_in_numeric_order(spark, tmp_path, tiny_limits):
    unreadable = {
        "r/eventlog_v2_a/events_3_a.zstd": zstd_file(TEXT * 9000)[:-5],
        "r/eventlog_v2_a/events_4_a.zstd": TEXT,
        "r/eventlog_v2_a/events_5_a": None,
    }
    readable = {
        "r/eventlog_v2_a/events_10_a.zstd": zstd_file(b"ten\n\n") + zstd_file(b"cut"),
        "r/eventlog_v2_a/events_2_a": b"two\r\nunended",
        "s/eventlog_v2_a/events_02_a": b"same number\n",
        "r/eventlog_v2_a/events_6_a": b"",
        "eventlog_v2_b/events_7_b": b"\xff\n",
    }
    ignored = [
        "r/eventlog_v2_a/appstatus_a",
        "r/eventlog_v2_a/events_x_a",
        "r/a/events_1_a",
    ]
    files_df = files(
        spark, "rolling_logs", unreadable | readable | dict.fromkeys(ignored, TEXT)
    )

    assert rows(archives.read_rolling_logs(spark, files_df, tmp_path)) == {
        ("a", 1, 2, "two\r"),
        ("a", 2, 2, "unended"),
        ("a", 3, 2, "same number"),
        ("a", 4, 10, "ten"),
        ("a", 5, 10, ""),
        ("a", 6, 10, "cut"),
        ("b", 1, 7, "\N{REPLACEMENT CHARACTER}"),
    }
    assert {
        row.split("|")[0] for row in read_rejected_inputs(tmp_path, "damaged")
    } == set(unreadable)


@pytest.mark.parametrize("split_bytes", [7, 150, 1_000_000])
def test_plain_logs_round_trip(spark, tmp_path, tiny_limits, monkeypatch, split_bytes):
    logs = {
        "long": LINES * 13,
        "_a b+%/é.1": ["x"],
        "": [""],
        "marked": [BOM + "x"] * 6,
    }
    logs["数" * 80] = LINES * 2
    write_log_files(log_lines(spark, **logs), tmp_path)
    monkeypatch.setattr(folders, "RANGE_BYTES", split_bytes)
    assert rows(folders.read_logs(spark, tmp_path)) == numbered(**logs)


def test_reads_history_folder_with_mixed_formats(spark, tmp_path):
    history_dir = tmp_path / "spark history"
    contents = {
        "plain": TEXT,
        "_running.inprogress": TEXT,
        "old.gz": gzip.compress(TEXT),
        "queue/packed.lz4": lz4_file(TEXT),
        "dense.zstd.inprogress": zstd_file(TEXT),
        "eventlog_v2_rolled/events_9_rolled.lz4": lz4_file(as_bytes(LINES[:2])),
        "eventlog_v2_rolled/events_10_rolled.zstd": zstd_file(as_bytes(LINES[2:])),
        "eventlog_v2_rolled/appstatus_rolled": b"",
    }
    for path, content in contents.items():
        (history_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (history_dir / path).write_bytes(content)

    log_ids = ["plain", "_running", "old", "packed", "dense", "rolled"]
    assert rows(folders.read_logs(spark, history_dir)) == numbered(
        **dict.fromkeys(log_ids, LINES)
    )

    (history_dir / "packed.txt").write_bytes(TEXT)
    log_ids[3:4] = ["spark history/packed.txt", "spark history/queue/packed.lz4"]
    assert rows(folders.read_logs(spark, history_dir)) == numbered(
        **dict.fromkeys(log_ids, LINES)
    )

    (history_dir / "old.lzf").write_bytes(TEXT)
    with pytest.raises(ValueError, match="old.lzf is compressed with a codec"):
        folders.read_logs(spark, history_dir)


def test_truncated_files_yield_decodable_lines_and_are_reported(spark, tmp_path):
    lines = [stage(stage_id, 0, 1) for stage_id in range(2000)]
    chunks = [as_bytes(lines[offset : offset + 100]) for offset in range(0, 2000, 100)]
    unclosed_lz4 = lz4_file(as_bytes(lines), 32_768)[:-21]
    truncated_zstd = b"".join(map(zstd_file, chunks))[:-5]
    compressor = zstandard.ZstdCompressor().compressobj()
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = (
        compressor.compress(chunk) + compressor.flush(flush_mode) for chunk in chunks
    )
    contents = {
        "a.lz4.inprogress": unclosed_lz4,
        "b.zstd.inprogress": truncated_zstd,
        "eventlog_v2_c/events_1_c.zstd": truncated_zstd,
        "eventlog_v2_d/events_1_d.lz4": unclosed_lz4,
        "e.zstd": b"".join(blocks) + b"\xff" * 50,
        "f": b"",
    }
    for path, content in contents.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(content)
    (tmp_path / "in/sound").write_bytes(chunks[0])

    line_counts = {"a": 2000, "b": 1900, "c": 1900, "d": 2000, "e": 2000, "sound": 100}
    expected = numbered(**{name: lines[:count] for name, count in line_counts.items()})
    assert rows(folders.read_logs(spark, tmp_path / "in")) == expected
    analyze_logs(spark, tmp_path / "in", tmp_path / "out")
    reported_paths = {
        row.split("|")[0] for row in read_rejected_inputs(tmp_path / "out", "damaged")
    }
    assert reported_paths == {f"in/{path}" for path in contents}
    assert rows(
        analyze_history_folder(spark, tmp_path / "in", tmp_path / "all").drop("name")
    ) == {
        ("a", "lz4", True, 0, 0, 2000),
        ("b", "zstd", True, 0, 0, 1900),
        ("c", "rolling", True, 0, 0, 1900),
        ("d", "rolling", True, 0, 0, 2000),
        ("e", "zstd", True, 0, 0, 2000),
        ("f", "plain", True, 0, 0, None),
        ("sound", "plain", False, 0, 0, 100),
    }


def test_empty_archive_is_recorded_in_ledger(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/empty.lz4").touch()
    ledger_df = archives.report_archives(spark, tmp_path / "in", tmp_path / "out")
    assert rows(ledger_df) == {("in/empty.lz4", 1, "damaged", 0, None)}
    with pytest.raises(ValueError, match="does not exist"):
        archives.report_archives(spark, tmp_path / "missing", tmp_path / "out")


EVENT_LOG_SCRIPT = """
import sys
from pyspark.sql import SparkSession

for compress, codec, rolling in [(False, "lz4", False), (True, "lz4", False), (True, "zstd", True)]:
    spark = SparkSession.builder.master("local[1]").config(map={
        "spark.ui.enabled": False,
        "spark.eventLog.enabled": True,
        "spark.eventLog.dir": sys.argv[1],
        "spark.eventLog.compress": compress,
        "spark.eventLog.compression.codec": codec,
        "spark.eventLog.rolling.enabled": rolling,
    }).getOrCreate()
    spark.sparkContext.setJobDescription("/*sqlq1*/ count")
    spark.range(0, 100, 1, 3).count()
    spark.stop()
"""


def test_reads_real_spark_event_logs(spark, tmp_path):
    command = [sys.executable, "-c", EVENT_LOG_SCRIPT, str(tmp_path)]
    subprocess.run(command, check=True, capture_output=True, timeout=300)
    logs_df = folders.read_logs(spark, tmp_path)

    validation_df = quality.validate_logs(logs_df).select(
        "broken_lines", "finished", "unlisted_stages"
    )
    assert [tuple(row) for row in validation_df.collect()] == [(0, True, 0)] * 3
    costs_df = executions.execution_costs(logs_df).select(
        "execution_name", "completions", "tasks"
    )
    assert rows(costs_df) == {(f"execId{i}-sqlq1count", 2, 4) for i in range(3)}
    assert {
        row.status for row in quality.stage_task_reconciliation(logs_df).collect()
    } == {"match"}
