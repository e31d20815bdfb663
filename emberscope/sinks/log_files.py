"""Write logs as plain text that :mod:`emberscope.sources.folders` reads back unchanged.

An output such as ``x.txt`` is always a directory of part files (``x.txt/part-00000.txt``, etc.),
so no single task has to write a very large log in full.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import (
    FileLayout,
    part_number,
    reversible_name,
    write_text_files,
)


def verbatim_layout(
    group_cols: Sequence[str], path_fn: Callable[[dict], str]
) -> FileLayout:
    """Build a layout of part files sorted by ``line_no``, under the .txt path from ``path_fn``."""

    def get_part_path(file_key: dict) -> str:
        return f"{path_fn(file_key)}/part-{file_key['part']:05d}.txt"

    return FileLayout(
        [*group_cols, "part"], get_part_path, ["line_no"], protect_bom=True
    )


def write_log_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each log to ``<log_id>.txt`` in line order and return the files written."""
    output_df = lines_df.withColumns(
        {"part": part_number("line_no"), "text": expr("line")}
    )
    layout = verbatim_layout(
        ["log_id"], lambda file_key: reversible_name(f"{file_key['log_id']}.txt")
    )
    with Run(lines_df.sparkSession, output_dir, "write_log_files") as run:
        return write_text_files(output_df, run, layout)
