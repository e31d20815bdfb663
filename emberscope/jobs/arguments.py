"""Helpers for the arguments shared by all jobs: a DataFrame or path input and an output folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from emberscope.functions.delimited import SEPARATOR
from emberscope.sources.folders import read_numbered_lines, open_history

Source = DataFrame | str | os.PathLike


def require_source_and_output(source: Source | None, output: str | None) -> None:
    """Raise ``ValueError`` if the source or output is missing."""
    if not isinstance(source, DataFrame) and not source:
        raise ValueError("an input is required")
    if not output:
        raise ValueError("an output folder is required")


def require_choice(option: str, value: str, choices: Collection[str]) -> None:
    """Fail fast with ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{option} must be one of {sorted(choices)}, not {value!r}")


def load(
    spark: SparkSession, source: Source, reader: Callable[..., DataFrame], *options
) -> DataFrame:
    """Return ``source`` if it is a DataFrame; otherwise read the path with ``reader``."""
    return (
        source
        if isinstance(source, DataFrame)
        else reader(spark, str(source), *options)
    )


def load_logs(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load numbered log lines. For a path input, damaged files are listed under ``_damaged``."""
    if isinstance(source, DataFrame):
        return source
    inspected_files = open_history(spark, str(source)).inspect()
    report_damaged_files(inspected_files, output)
    return read_numbered_lines(inspected_files)


def load_logs_with_eof_markers(spark: SparkSession, source: Source) -> DataFrame:
    """Load log lines with EOF markers, so that single-pass jobs can detect damaged files."""
    return load(
        spark,
        source,
        lambda spark, folder: open_history(spark, folder).lines_and_ends(),
    )


def report_damaged_files(files: DataFrame, output: str) -> None:
    """List the ``files`` with a non-null ``problem`` under ``<output>/_damaged``."""
    damaged_files = files.filter("problem IS NOT NULL").select(
        "path", "lines", "problem"
    )
    report_aside(damaged_files, output, "damaged")


def report_aside(rows: DataFrame, output: str, name: str) -> None:
    """Write a CSV report of skipped or unreadable inputs under ``<output>/_<name>``.

    The underscore prefix hides the report from jobs that read the output folder.
    """
    folder = f"{output}/_{name}/{uuid.uuid4().hex}"
    writer = rows.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(folder, header=True, sep=SEPARATOR, escape='"')
