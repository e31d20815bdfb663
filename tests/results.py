"""Test helpers for comparing rows, reading output files and checking results against DuckDB."""

import re
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest

from emberscope.sources.tables import SCHEMAS


def _sort_rows(records) -> list[tuple]:
    def non_float_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=lambda row: repr(non_float_key(row)))


def rows(df, *columns: str) -> set[tuple]:
    """Collect a DataFrame as a set of tuples, asserting that there are no duplicates."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    assert len(records) == len(set(records))
    return set(records)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql: str, data_dir: Path) -> int:
    """Assert ``df`` matches a DuckDB query on the tables in ``data_dir``; return the row count."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        actual = df.collect()
        assert_same_rows(actual, expected.fetchall())
    return len(actual)


def read_output_files(output_dir: Path) -> dict[str, str]:
    """Return the text of every non-hidden file under ``output_dir``, keyed by relative path."""
    paths = (
        path.relative_to(output_dir) for path in output_dir.rglob("*") if path.is_file()
    )
    return {
        str(path): (output_dir / path).read_bytes().decode()
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def read_merged_outputs(output_dir: Path) -> dict[str, str]:
    """Like :func:`read_output_files`, but concatenate part files under their directory's path."""
    texts = defaultdict(str)
    for path, text in sorted(
        read_output_files(output_dir).items(), key=lambda item: (len(item[0]), item[0])
    ):
        texts[re.sub(r"/part-\d+\.(csv|txt)$", "", path)] += text
    return dict(texts)


def read_rejected_inputs(output_dir: Path, name: str) -> set[str]:
    """Return the rows of a job's report of skipped or corrupt inputs, excluding headers."""
    parts = (output_dir / f"_{name}").rglob("part-*.csv")
    return {row for part in parts for row in part.read_text().splitlines()[1:]}


def area_under_curve(scores, labels) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative; ties count half."""
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
