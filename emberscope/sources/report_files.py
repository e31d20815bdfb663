"""Parse reports and rule series written by earlier analyses into typed rows.

``files`` has ``path`` and ``content`` columns. Headers and column order vary between files,
which Spark's CSV reader does not support, so rows are parsed with column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    posexplode,
    regexp_extract,
    struct,
    transform,
    translate,
)

from emberscope.functions import delimited, numbers, paths
from emberscope.functions.names import DEFAULT_MARKER, ascii_lower, extract_report_label
from emberscope.plans.ordered import block_index
from emberscope.schema import SHUFFLE_READ, SHUFFLE_WRITE, TASK_SUMMARY, column_name

_TASK_COLUMNS = [
    column_name(heading) for heading in (*SHUFFLE_READ, *SHUFFLE_WRITE, *TASK_SUMMARY)
]


def is_report(kind: str) -> Column:
    """Check whether ``path`` is a ``.csv`` file whose parent folder name starts with ``kind``."""
    return col("path").endswith(".csv") & paths.folder_name("path").startswith(kind)


def reports_of_kind(files: DataFrame, kind: str) -> DataFrame:
    """Filter to reports of the given kind and add their ``label``."""
    return files.filter(is_report(kind)).withColumn(
        "label", extract_report_label("path")
    )


def _csv_lines(
    files: DataFrame, *passthrough_columns: str, quoting: str = "plain"
) -> DataFrame:
    lines = posexplode(delimited.split_records("content", quoting)).alias(
        "row_no", "line"
    )
    return files.select(*passthrough_columns, lines).filter("row_no > 0")


def name_value_rows(files: DataFrame, quoting: str) -> DataFrame:
    """Return ``path`` and the first two cells of each data row as ``name`` and ``text``."""
    rows = _csv_lines(files, "path", quoting=quoting)
    rows = rows.withColumn("cells", delimited.split_cells("line"))
    name = delimited.parse_name_cell("cells", quoting).alias("name")
    text = delimited.cell("cells", 1).alias("text")
    # Use a generator so that a downstream filter on the name does not split the line again.
    return rows.select("path", inline(array(struct(name, text))))


def parse_elapsed_total() -> Column:
    """Parse the total from an elapsed report's ``content``; null unless it is an integer."""
    first_row = get(delimited.split_non_empty_lines("content"), 1)
    return numbers.whole_number(delimited.cell(delimited.split_cells(first_row), 0))


def task_report_rows(files: DataFrame) -> DataFrame:
    """Parse all task reports into a common schema, matching columns by header name."""
    header = delimited.split_cells(get(delimited.split_non_empty_lines("content"), 0))
    normalized_header = transform(
        header, lambda text: translate(ascii_lower(delimited.unquoted(text)), " ", "_")
    )
    column_indexes = ", ".join(
        f"int(array_position(headings, '{name}')) - 1" for name in _TASK_COLUMNS
    )
    reports = (
        reports_of_kind(files, "task")
        .withColumn("headings", normalized_header)
        .withColumn("places", expr(f"array({column_indexes})"))
    )
    rows = (
        _csv_lines(reports, "path", "label", "places")
        # Repartition to avoid skew: a single report can hold all the tasks of a very large log.
        .repartition("path", block_index("row_no"))
        .withColumn("cells", delimited.split_cells("line"))
        .withColumn(
            "texts", transform("places", lambda index: delimited.cell("cells", index))
        )
        .withColumn("integers", transform("texts", numbers.whole_number))
    )
    return rows.selectExpr(
        "path",
        "bigint(row_no) AS row_no",
        "label",
        *(
            f"{'texts' if name == 'locality' else 'integers'}[{index}] AS {name}"
            for index, name in enumerate(_TASK_COLUMNS)
        ),
    )


def strip_trailing_junk(files: DataFrame) -> DataFrame:
    """Truncate ``content`` at the first line that starts with a pipe, and count ``dropped_lines``.

    Such a line has no rule name: it comes from text after the rule table that was read as rows.
    """
    valid_length = r"coalesce(nullif(instr(concat('\n', content), '\n|'), 0) - 1, char_length(content))"
    tail_line_count = (
        r"regexp_count(tail, '\n') + int(tail != '' AND NOT endswith(tail, '\n'))"
    )
    return (
        files.withColumn("kept", expr(valid_length))
        .withColumn("tail", expr("substring(content, kept + 1)"))
        .withColumn("content", expr("left(content, kept)"))
        .withColumn("dropped_lines", expr(f"coalesce({tail_line_count}, 0L)"))
        .drop("kept", "tail")
    )


def filter_by_marker(files: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Filter to ``.csv`` files with ``--<marker>`` in their name (case-insensitive)."""
    name = paths.file_name("path")
    return files.filter(
        name.rlike(f"(?i)--{re.escape(marker)}") & name.rlike(r"(?i)\.csv\z")
    )


def filter_by_series(
    files: DataFrame, series: Sequence[str], marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Filter to files named ``<series>_--<marker>...`` (case-insensitive).

    The matched series is added in lowercase as ``measure``.
    """
    pattern = rf"(?i)\A({'|'.join(series)})_--{re.escape(marker)}"
    measure = ascii_lower(regexp_extract(paths.file_name("path"), pattern, 1))
    return files.withColumn("measure", measure).filter("measure != ''")
