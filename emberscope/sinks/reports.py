"""Pipe-delimited output for stage, task and elapsed time reports and comparison matrices."""

from __future__ import annotations

import io
import posixpath
from collections.abc import Callable, Iterable
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    transform,
    when,
)

from emberscope import storage
from emberscope.functions.delimited import SEPARATOR, quote_cell
from emberscope.functions.numbers import number_text
from emberscope.functions.paths import parent_folder
from emberscope.operators.matrices import Matrices
from emberscope.schema import TASK_REPORT_HEADINGS, column_name
from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import (
    FileLayout,
    part_number,
    check_no_existing_files,
    write_text_files,
)

SHOWN_ROWS = 100

_TASK_HEADINGS = ("Stage ID", "Stage Attempt ID", "Task ID", *TASK_REPORT_HEADINGS)
_HEADERS = {
    "stage": "Name|value",
    "task": SEPARATOR.join(_TASK_HEADINGS),
    "elapse": "elapse",
}


def format_name_value_line(name_col: str, value_expr: str) -> Column:
    """Format a name and a number as a delimited line, with nulls as empty fields."""
    return array_join(
        array(quote_cell(name_col), number_text(expr(value_expr))), SEPARATOR, ""
    )


def task_line() -> Column:
    """Format a row of :func:`~emberscope.operators.tasks.task_report` as a delimited line."""
    *int_cols, locality_col = map(column_name, _TASK_HEADINGS)
    cells = expr(
        f"array_join(CAST(array({', '.join(int_cols)}) AS array<string>), '|', '')"
    )
    return concat_ws(SEPARATOR, cells, quote_cell(locality_col))


def format_stage_lines(totals_df: DataFrame) -> DataFrame:
    """Format stage totals as ``Name|value`` lines, to be sorted by name on write."""
    return totals_df.withColumn("text", format_name_value_line("name", "value"))


def format_task_lines(
    tasks_df: DataFrame, text: Column, part: Column | None = None
) -> DataFrame:
    """Prepare task lines for writing in log order, splitting large reports into parts."""
    part = part_number("line_no") if part is None else part
    return tasks_df.withColumns(
        {"position": col("line_no"), "part": part, "text": text}
    )


def format_elapsed_lines(elapsed_df: DataFrame) -> DataFrame:
    """Format each report's single line. Null totals are quoted because readers skip empty lines."""
    return elapsed_df.withColumn("text", expr("""coalesce(string(elapse), '""')"""))


def report_layout(unit_cols: list[str], path_fn: Callable[[dict], str]) -> FileLayout:
    """Build a layout of part files with headers. ``path_fn`` maps unit and kind to a directory."""
    return FileLayout(
        by=[*unit_cols, "kind", "part"],
        path=lambda file_key: f"{path_fn(file_key)}/part-{file_key['part']:05d}.csv",
        order=["name", "position"],
        header=lambda file_key: _HEADERS[file_key["kind"]],
    )


def first_part_placeholders(units_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Create a placeholder row without text per report, so its first part is always written."""
    return units_df.selectExpr(
        "*",
        f"explode(array({', '.join(map(repr, kinds))})) AS kind",
        "0L AS part",
        "string(NULL) AS name",
        "bigint(NULL) AS position",
    )


def write_reports(
    units_df: DataFrame,
    lines_by_kind: dict[str, DataFrame],
    run: Run,
    path_fn: Callable[[dict], str],
    replace: bool = False,
) -> DataFrame:
    """Write one report per kind in ``lines_by_kind`` for each unit, such as a log or an execution.

    A unit with no lines gets a header-only file. ``path_fn`` builds the report directory from
    the unit's columns and ``kind``. Returns the files written with their ``data_rows`` counts.
    """
    layout = report_layout(units_df.columns, path_fn)
    output_df = first_part_placeholders(units_df, lines_by_kind)
    if not replace:
        check_no_existing_files(output_df, run, layout)
    for kind, lines_df in lines_by_kind.items():
        columns = [
            name
            for name in (*layout.by, *layout.order, "text")
            if name in lines_df.columns
        ]
        labelled_df = lines_df.selectExpr(f"'{kind}' AS kind", *columns)
        output_df = output_df.unionByName(labelled_df, allowMissingColumns=True)
    return write_text_files(output_df.fillna(0, ["part"]), run, layout, replace=True)


def show_reports(files_df: DataFrame) -> None:
    """Print the header and first rows of each report, one report at a time, without truncation."""
    uris = (
        files_df.orderBy(parent_folder("uri"), length("uri"), "uri")
        .select("uri")
        .toLocalIterator()
    )
    for report_dir, part_uris in groupby((row.uri for row in uris), posixpath.dirname):
        preview_lines: list[bytes] = []
        for part_uri in part_uris:
            file_system, path = storage.task_file_system(part_uri)
            with io.BufferedReader(file_system.open_input_file(path)) as reader:
                header = next(reader)
                preview_lines = preview_lines or [header]
                preview_lines += islice(reader, SHOWN_ROWS + 1 - len(preview_lines))
            if len(preview_lines) > SHOWN_ROWS:
                break
        print(report_dir, b"".join(preview_lines).decode(), sep="\n")


def write_matrices(
    matrices: Matrices, run: Run, path_fn: Callable[[dict], str]
) -> None:
    """Write each matrix as a header (``Name`` and the column headings) and one row per name.

    ``path_fn`` returns a matrix's path, such as ``x.csv``. This is always a directory of part
    files (``part-00000.csv``, etc.), split on row boundaries, that concatenate to the full
    matrix. Nulls are written as empty fields.
    """

    def format_row_chunk(first_cell: Column, cells: Column) -> Column:
        prefix = when(col("sheet") == 0, first_cell)
        line_end = expr(r"if(is_last, '\n', '')")
        return concat(array_join(concat(array(prefix), cells), SEPARATOR, ""), line_end)

    sheet_key = [*matrices.by, "sheet"]
    headings = expr("sort_array(collect_list(struct(column_no, heading))).heading")
    headers_df = (
        matrices.columns.withColumn("heading", quote_cell("heading"))
        .groupBy(*sheet_key, "is_last")
        .agg(expr("0L AS part"), format_row_chunk(lit("Name"), headings).alias("text"))
    )
    cells = format_row_chunk(quote_cell("name"), transform("cells", number_text)).alias(
        "text"
    )
    body_df = matrices.rows.select(
        *sheet_key, "part", expr("struct(name) AS place"), cells
    )
    layout = FileLayout(
        by=[*matrices.by, "part"],
        path=lambda file_key: f"{path_fn(file_key)}/part-{file_key['part']:05d}.csv",
        order=["place", "sheet"],
        line_end="",
    )
    write_text_files(
        body_df.unionByName(headers_df, allowMissingColumns=True), run, layout
    )
