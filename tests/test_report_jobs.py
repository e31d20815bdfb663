"""Tests for report job output files and their use as input to downstream jobs."""

import csv

import pytest

from emberscope.__main__ import main
from emberscope.jobs import (
    arguments,
    comparisons,
    rule_reports,
    split_logs,
    stored_tables,
)
from emberscope.jobs.execution_reports import analyze_executions
from emberscope.jobs.log_reports import analyze_logs
from emberscope.jobs.udf_reports import report_udf_usage
from emberscope.operators.comparisons import span_matrices
from emberscope.sinks.runs import unfinished_runs
from emberscope.sources.tables import SCHEMAS
from tests.builders import (
    BOM,
    SMALL_LOG,
    as_bytes,
    end,
    files,
    job,
    log_lines,
    lz4_file,
    stage,
    start,
    task,
    update,
)
from tests.odd_tables import EdgeCaseGenerator
from tests.results import (
    read_rejected_inputs,
    rows,
    read_merged_outputs,
    read_output_files,
)

STAGE_MATRIX = "Name|sqlq1|sqlq2\nrows|10|\nrunTime|500|650\nspill||8\n"


def test_writes_stage_and_elapsed_reports_by_default(spark, tmp_path):
    analyze_logs(
        spark, log_lines(spark, app=SMALL_LOG, idle=["not an event"]), tmp_path
    )
    assert read_output_files(tmp_path) == {
        "stageapp/part-00000.csv": "Name|value\nrows|10\nrunTime|1190\nspill|8\n",
        "elapseapp/part-00000.csv": "elapse\n1450\n",
        "stageidle/part-00000.csv": "Name|value\n",
        "elapseidle/part-00000.csv": 'elapse\n""\n',
    }


def test_existing_report_is_not_overwritten(spark, tmp_path):
    analyze_logs(spark, log_lines(spark, a=SMALL_LOG), tmp_path)
    initial_files = read_output_files(tmp_path)
    with pytest.raises(FileExistsError):
        analyze_logs(spark, log_lines(spark, a=[""], b=SMALL_LOG), tmp_path)
    assert read_output_files(tmp_path) == initial_files

    analyze_logs(spark, log_lines(spark, b=SMALL_LOG), tmp_path, stage=False)
    assert read_output_files(tmp_path) == initial_files | {
        "elapseb/part-00000.csv": "elapse\n1450\n"
    }


def test_disabled_reports_and_invalid_arguments_write_no_output(spark, tmp_path):
    logs = log_lines(spark, a=SMALL_LOG)
    assert analyze_logs(spark, logs, tmp_path, stage=False, elapse=False).isEmpty()
    for invalid_args in [(None, tmp_path), ("", tmp_path), (logs, None), (logs, "")]:
        with pytest.raises(ValueError, match="is required"):
            analyze_logs(spark, *invalid_args)
    for option in ("naming", "assign"):
        with pytest.raises(ValueError, match=f"{option} must be one of"):
            analyze_executions(spark, logs, tmp_path, **{option: "other"})
    with pytest.raises(ValueError, match="mode must be one of"):
        report_udf_usage(spark, files(spark, "sql_files", {}), tmp_path, mode="other")
    assert not list(tmp_path.iterdir())


def test_large_task_report_round_trips_through_part_files(spark, tmp_path, tiny_limits):
    logs = log_lines(
        spark, a=[task(0, task_id, run_ms=task_id, written=64) for task_id in range(12)]
    )
    summary = analyze_logs(
        spark, logs, tmp_path / "reports", stage=False, task=True, elapse=False
    )

    assert rows(summary) == {("a", "task", "taska", 12)}
    part_files = read_output_files(tmp_path / "reports")
    assert len(part_files) == 3
    header, first_row = part_files["taska/part-00000.csv"].splitlines()[:2]
    assert header.endswith("|Executor Run Time|Executor CPU Time|Finish Time|Locality")
    assert first_row == "0|0|0" + "|" * 18 + "64|||0||1000|NODE_LOCAL"
    loaded_df = stored_tables.load_task_reports(
        spark, tmp_path / "reports", tmp_path / "table"
    )
    assert rows(
        loaded_df, "executor_run_time", "shuffle_bytes_written", "local_bytes_read"
    ) == {(run_ms, 64, None) for run_ms in range(12)}


def test_execution_reports_can_be_written_and_compared(spark, tmp_path):
    reports_dir = tmp_path / "reports"
    analyze_executions(spark, log_lines(spark, app=SMALL_LOG), reports_dir)

    output_files = read_output_files(reports_dir)
    assert len(output_files) == 6
    assert (
        output_files["app/2_execId3-sqlq2_bselect2/elapse/part-00000.csv"]
        == "elapse\n700\n"
    )
    assert read_rejected_inputs(reports_dir, "skipped") == {"app|1|execId2-showtables"}

    comparisons.compare_reports(spark, reports_dir, tmp_path / "out")
    comparisons.compare_reports(
        spark, reports_dir, tmp_path / "out", "times.csv", elapsed=True, per_run=False
    )
    assert read_merged_outputs(tmp_path / "out") == {
        "reports/app/stage_metrics.csv": STAGE_MATRIX,
        "reports/times.csv": "Name|sqlq1|sqlq2\nelapse|700|700\n",
    }


def test_unfinished_stages_yield_empty_reports_and_task_only_executions_are_skipped(
    spark, tmp_path
):
    lines = [
        start(7, "--tag_../1 x"),
        job(0, [0], 7),
        end(7),
        start(8, "Stage Info"),
        task(0),
    ]
    reports = analyze_executions(
        spark, log_lines(spark, a=lines), tmp_path, naming="tagged"
    )

    assert rows(reports.summary()) == {("a", 0, "execId7-sql../1", 0, 0, None)}
    assert {
        path: text.count("\n") for path, text in read_output_files(tmp_path).items()
    } == {
        "a/0_execId7-sql..%2F1/stage/part-00000.csv": 1,
        "a/0_execId7-sql..%2F1/task/part-00000.csv": 1,
        "a/0_execId7-sql..%2F1/elapse/part-00000.csv": 2,
    }


def test_assign_by_id_attributes_overlapping_queries_correctly(spark, tmp_path):
    lines = [start(1, "a"), job(0, [0], 1), start(2, "b"), job(1, [0, 1], 2)]
    lines += [task(0), stage(0, 0, 10), end(1), stage(1, 0, 7), end(2)]
    logs = log_lines(spark, app=lines)
    columns = ("execution_name", "task_rows", "elapse")

    by_position = analyze_executions(spark, logs, tmp_path / "position").summary()
    assert rows(by_position, *columns) == {("execId1-a", 0, None), ("execId2-b", 1, 10)}
    by_id = analyze_executions(spark, logs, tmp_path / "id", assign="id").summary()
    assert rows(by_id, *columns) == {("execId1-a", 1, 10), ("execId2-b", 0, 7)}


def test_rerun_completes_interrupted_job(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(arguments, "report_aside", raise_interrupted)
        analyze_executions(
            spark, log_lines(spark, app=SMALL_LOG[:5]), tmp_path / "stopped"
        )
    assert unfinished_runs(spark, tmp_path / "stopped") == ["analyze_executions.1"]

    for folder in ("stopped", "fresh"):
        analyze_executions(spark, log_lines(spark, app=SMALL_LOG), tmp_path / folder)
    assert read_output_files(tmp_path / "stopped") == read_output_files(
        tmp_path / "fresh"
    )
    with pytest.raises(FileExistsError):
        analyze_executions(spark, log_lines(spark, app=SMALL_LOG), tmp_path / "stopped")
    assert unfinished_runs(spark, tmp_path / "stopped") == []


def test_metric_names_with_special_characters_round_trip(spark, tmp_path):
    metrics = {'a"b': 1, "two\nlines": 2, "x|y\r\n": 3, '"': 4, '"q"': 5, "": 6}
    logs = log_lines(spark, a=[start(1), stage(0, 0, 1, metrics)])
    analyze_executions(spark, logs, tmp_path / "r")
    cells = comparisons.compare_reports(spark, tmp_path / "r", tmp_path / "out").cells()

    assert rows(cells, "name", "value") == set(metrics.items())
    with open(
        tmp_path / "out/r/a/stage_metrics.csv/part-00000.csv", newline=""
    ) as matrix_file:
        _, *data_rows = csv.reader(matrix_file, delimiter="|")
    assert {name: int(value) for name, value in data_rows} == metrics


def test_comparison_includes_column_for_empty_report(spark, tmp_path):
    for query, text in (("execId1-a", "Name|value\nrows|1\n"), ("execId2-b", "")):
        (tmp_path / "in/run" / query / "stage").mkdir(parents=True)
        (tmp_path / "in/run" / query / "stage/part.csv").write_text(text)
    comparisons.compare_reports(spark, tmp_path / "in", tmp_path / "out")
    assert read_merged_outputs(tmp_path / "out") == {
        "in/run/stage_metrics.csv": "Name|a|b\nrows|1|\n"
    }


def test_splits_logs_and_builds_elapsed_reports(spark, tmp_path, tiny_limits, capsys):
    split_dir = tmp_path / "split"
    output_dir = tmp_path / "out"
    first = "single_event0_execId1-sqlq1_aselect1"
    second = "single_event1_execId2-showtables"
    third = "single_event2_execId3-sqlq2_bselect2"
    split_logs.split_logs_by_execution(
        spark, log_lines(spark, app=SMALL_LOG), split_dir
    )
    assert {
        path: text.splitlines() for path, text in read_merged_outputs(split_dir).items()
    } == {
        f"app/{first}.txt": SMALL_LOG[1:7],
        f"app/{second}.txt": SMALL_LOG[8:10],
        f"app/{third}.txt": SMALL_LOG[10:],
    }
    with pytest.raises(FileExistsError):
        split_logs.split_logs_by_execution(
            spark, log_lines(spark, app=SMALL_LOG), split_dir
        )

    (split_dir / "app/notes").touch()
    inputs = split_logs.elapsed_from_split_logs(
        spark, split_dir, output_dir, show=True
    ).inputs
    assert read_merged_outputs(output_dir / "split/app") == {
        "final_elapse.csv": "Name|execId1-sqlq1|execId3-sqlq2\nelapse|700|700\n",
        f"execId1-sqlq1/elapse{first}/{first}.txt.csv": "elapse\n700\n",
        f"execId3-sqlq2/elapse{third}/{third}.txt.csv": "elapse\n700\n",
    }
    assert capsys.readouterr().out.count("elapse\n700\n") == 2
    assert read_rejected_inputs(output_dir, "skipped") == {f"split/app/{second}.txt"}
    assert rows(inputs.filter("report IS NULL"), "path", "status") == {
        (f"split/app/{second}.txt", "skipped"),
        ("split/app/notes", "ignored"),
    }


def test_span_with_line_number_gap_is_written_under_one_file_name(spark, tmp_path):
    lines = {1: start(1, "q"), 2: "x", 200_001: "y", 200_002: end(1)}
    logs = spark.createDataFrame(
        [("a", *row) for row in lines.items()], SCHEMAS["log_lines"]
    )
    result_df = split_logs.split_logs_by_execution(spark, logs, tmp_path).lines()

    file_name = "single_event0_execId1-q.txt"
    assert read_merged_outputs(tmp_path) == {
        f"a/{file_name}": as_bytes(lines.values()).decode()
    }
    assert rows(result_df, "file_name", "position") == {
        (file_name, n) for n in (1, 2, 3, 4)
    }


def make_single_stage_executions(labels, metrics_fn):
    return [
        event
        for n, label in enumerate(labels)
        for event in (start(n, label), job(n, [n], n), stage(n, 0, 1, metrics_fn(n)))
    ]


def test_large_matrix_is_split_on_row_boundaries(spark, tmp_path, tiny_limits):
    lines = make_single_stage_executions("qQrs", lambda n: {f"m|{n // 3}": n})
    comparisons.compare_queries(spark, log_lines(spark, a=lines), tmp_path)
    assert read_output_files(tmp_path) == {
        "a/stage_metrics.csv/part-00000.csv": 'Name|q_0|Q_1|r|s\n"m|0"|0|1|2|\n',
        "a/stage_metrics.csv/part-00001.csv": '"m|1"||||3\n',
    }


@pytest.mark.parametrize("count, elapsed", [(1001, False), (2000, True)])
def test_matrix_with_over_1000_queries_includes_all_columns(
    spark, tmp_path, count, elapsed
):
    labels = [f"q{n}" for n in range(count)]
    logs = log_lines(
        spark, a=make_single_stage_executions(labels, lambda n: {"rows": n})
    )
    comparisons.compare_queries(spark, logs, tmp_path, elapsed=elapsed)
    expected_row = (
        ["elapse", *["1"] * count] if elapsed else ["rows", *map(str, range(count))]
    )
    assert read_output_files(tmp_path) == {
        "a/stage_metrics.csv/part-00000.csv": f"Name|{'|'.join(labels)}\n{'|'.join(expected_row)}\n"
    }


def test_compressed_and_uncompressed_logs_produce_same_matrix(spark, tmp_path):
    lines = EdgeCaseGenerator(3).lines(300)
    contents = {
        "a": lz4_file(as_bytes(lines), 4000),
        "unreadable": None,
        "plain": as_bytes(lines),
    }
    lz4_result = comparisons.compare_from_lz4(
        spark, files(spark, "lz4_logs", contents), tmp_path / "a"
    )
    text_result = analyze_executions(spark, log_lines(spark, a=lines), tmp_path / "b")

    totals = {
        (row.name, row.ordinal): row.value for row in text_result.stage_totals.collect()
    }
    assert rows(lz4_result.cells(), "log_id", "name", "ordinal", "value") == {
        ("a", name, span.ordinal, totals.get((name, span.ordinal)))
        for span in text_result.executions.collect()
        for name, _ in totals
    }
    assert rows(lz4_result.columns) == rows(
        span_matrices(text_result.executions, text_result.stage_totals).columns
    )


TAGGED_LOG = [
    update(1, "a.B 9 / 9 9 / 9"),
    start(1, "--job_1 select 1"),
    update(1, "a.D 0 / 25 0 / 3", "a.B 10 / 40 1 / 4"),
    start(2, "--job_2 select 2"),
    update(2, "a.D 5 / 6 7 / 8"),
]


def test_rerun_overwrites_rule_series(spark, tmp_path):
    rule_reports.extract_rule_metrics(spark, log_lines(spark, app=TAGGED_LOG), tmp_path)
    initial_files = read_output_files(tmp_path)
    assert len(initial_files) == 8
    assert initial_files["app/totaltime_--job_1.csv"] == "Name|Value\na.D|25\na.B|40\n"

    rule_reports.extract_rule_metrics(
        spark, log_lines(spark, app=[*TAGGED_LOG[:3], update(1)]), tmp_path
    )
    assert read_output_files(tmp_path) == initial_files | {
        path: "Name|Value\n" for path in initial_files if "job_1" in path
    }


def test_rule_matrices_from_files_and_logs_match(spark, tmp_path):
    logs = log_lines(spark, app=TAGGED_LOG)
    rule_reports.extract_rule_metrics(spark, logs, tmp_path / "series")
    rule_reports.compare_rule_files(
        spark,
        tmp_path / "series",
        tmp_path / "files",
        marker="job",
        effective_time=True,
    )
    logs_without_rules = log_lines(spark, bare=[start(1, "--job_1"), update(1)])
    rule_reports.profile_rules(
        spark, logs.union(logs_without_rules), tmp_path / "logs", marker="job"
    )

    matrices = read_merged_outputs(tmp_path / "logs")
    assert len(matrices) == 4
    assert matrices["app/total_time.csv"] == "Name|1|2\na.B|40|\na.D|25|6\n"
    assert read_merged_outputs(tmp_path / "files" / "series") == matrices


def test_repair_copies_series_without_trailing_corrupt_lines(spark, tmp_path):
    # Synthetic rule series with corrupt lines after the valid rows.
    valid_text = BOM + "Name|Value\r\na|1\r\n"
    corrupt_bytes = f"{valid_text}|\njunk|3\n|".encode()
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "totalrun_--TAG_1.csv").write_bytes(corrupt_bytes)
    (tmp_path / "in" / "other.csv").write_bytes(corrupt_bytes)

    repaired_df = rule_reports.repair_rule_files(
        spark, tmp_path / "in", tmp_path / "out"
    )

    assert rows(repaired_df, "dropped_lines") == {(3,)}
    assert read_output_files(tmp_path / "out") == {
        "in/totalrun_--TAG_1.csv": valid_text
    }
    assert (tmp_path / "in" / "totalrun_--TAG_1.csv").read_bytes() == corrupt_bytes


def test_reports_udf_usage_from_script_directory(spark, tmp_path):
    (tmp_path / "q1.sql").write_text("select lib.fn_b(y,\n1), lib.fn_a(x), lib.fn_a()")
    report_udf_usage(
        spark, tmp_path / "*.sql", tmp_path / "out", mode="short", prefix="fn_"
    )
    assert (
        "".join(read_output_files(tmp_path / "out").values())
        == "q1|3|lib.fn_a:2|lib.fn_b:1\n"
    )


def test_udf_usage_includes_scripts_with_dot_or_underscore_prefix(spark, tmp_path):
    for name in (
        "_init.sql",
        "_stg/b.sql",
        ".c.sql",
        "_SUCCESS",
        ".d.sql.crc",
        ".git/e.sql",
    ):
        (tmp_path / "sql" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "sql" / name).write_text("select lib.soj_a(x)")
    usage = report_udf_usage(spark, tmp_path / "sql", tmp_path / "out")
    assert rows(usage, "path") == {
        ("sql/_init.sql",),
        ("sql/_stg/b.sql",),
        ("sql/.c.sql",),
    }


def test_show_prints_first_100_rows_of_each_report(
    spark, tmp_path, capsys, tiny_limits
):
    lines = [
        stage(0, 0, 9, {"n" * 300: 1}),
        *(task(0, task_id) for task_id in range(150)),
    ]
    (tmp_path / "app").write_bytes(as_bytes(lines))
    main(
        [
            "analyze-history-folder",
            str(tmp_path / "app"),
            str(tmp_path / "out"),
            "--show",
        ]
    )

    printed_reports = capsys.readouterr().out.strip().split("\n\n")
    elapsed_lines, stage_lines, task_lines = (
        report.split("\n") for report in printed_reports
    )
    assert elapsed_lines == [f"file:{tmp_path}/out/elapseapp", "elapse", "9"]
    assert stage_lines[1:] == ["Name|value", "n" * 300 + "|1"]
    assert [row.split("|")[2] for row in task_lines[1:]] == [
        "Task ID",
        *map(str, range(100)),
    ]


def test_command_line(spark, tmp_path):
    archive = tmp_path / "app.lz4"
    archive.write_bytes(lz4_file(as_bytes(SMALL_LOG)))
    main(["analyze-logs", str(archive), str(tmp_path / "reports"), "--no-stage"])
    assert read_output_files(tmp_path / "reports") == {
        "elapseapp/part-00000.csv": "elapse\n1450\n"
    }
    with pytest.raises(SystemExit, match="already exists"):
        main(["analyze-logs", str(archive), str(tmp_path / "reports")])
    main(["compare-from-lz4", str(archive), str(tmp_path / "matrices")])
    assert (
        read_merged_outputs(tmp_path / "matrices")["app.lz4/stage_metrics.csv"]
        == STAGE_MATRIX
    )
