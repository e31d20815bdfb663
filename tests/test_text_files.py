"""Tests for the text file sink's recovery from partial write failures."""

import pytest
from pyspark.errors import PythonException

from emberscope.sinks.runs import Run, unfinished_runs
from emberscope.sinks.text_files import FileLayout, write_text_files
from tests.results import rows, read_output_files


def write(spark, output_dir, keys, job="job", lost_at=None):
    def build_header(file):
        if file["key"] == lost_at:
            raise OSError("executor lost")
        return "top"

    lines_df = spark.range(200).selectExpr("id % 20 AS key", "id", "string(id) AS text")
    layout = FileLayout(
        ["key"], lambda file: f"{file['key']}/a.csv", ["id"], build_header
    )
    with Run(spark, output_dir, job) as run:
        return write_text_files(lines_df.filter(lines_df.key.isin(*keys)), run, layout)


def expected(keys):
    return {
        f"{key}/a.csv": "".join(f"{text}\n" for text in ["top", *range(key, 200, 20)])
        for key in keys
    }


def test_failed_run_is_marked_unfinished_and_rerun_completes_it(
    spark, tmp_path, tiny_limits
):
    with pytest.raises(PythonException, match="executor lost"):
        write(spark, tmp_path, range(10), lost_at=7)
    assert read_output_files(tmp_path).items() < expected(range(10)).items()
    assert unfinished_runs(spark, tmp_path) == ["job.1"]

    manifest_df = write(spark, tmp_path, range(10))
    assert read_output_files(tmp_path) == expected(range(10))
    assert rows(manifest_df, "key", "data_rows") == {(key, 10) for key in range(10)}
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, range(10))
    assert unfinished_runs(spark, tmp_path) == []


def test_rerun_does_not_overwrite_files_from_completed_runs(spark, tmp_path):
    write(spark, tmp_path, [0])
    with pytest.raises(PythonException):
        write(spark, tmp_path, [1, 2], lost_at=2)
    write(spark, tmp_path, [3], job="other")

    for completed_key in (0, 3):
        with pytest.raises(FileExistsError, match=f"{completed_key}/a.csv"):
            write(spark, tmp_path, [completed_key, 1, 2])
    assert unfinished_runs(spark, tmp_path) == ["job.2"]
