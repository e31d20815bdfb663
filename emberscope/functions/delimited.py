"""Column expressions for parsing and writing pipe-delimited reports.

Cells are written with ``standard`` quoting: quoted cells escape quotes by doubling them and may
contain newlines. Files from other tools may need ``plain`` mode, which treats every line as a row
and only strips enclosing quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    expr,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

SEPARATOR = "|"
QUOTING_MODES = ("standard", "plain")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_non_empty_lines(content: Column | str) -> Column:
    """Split file content on LF or CRLF into non-empty lines, header first."""
    return array_remove(split(content, r"\r?\n"), "")


def split_records(content: Column | str, quoting: str) -> Column:
    """Split file content into records.

    Like :func:`split_non_empty_lines`, but standard quoting allows a multiline first cell.
    """
    if quoting == "plain":
        return split_non_empty_lines(content)
    pattern = rf"(?:{_QUOTED_FIELD_PATTERN}(?=\|))?(?:[^\r\n]++|\r(?!\n))++"
    return regexp_extract_all(content, lit(pattern), 0)


def parse_name_cell(cells: Column | str, quoting: str) -> Column:
    """Parse the first cell of a row. With standard quoting, this reverses :func:`quote_cell`."""
    if quoting == "plain":
        return cell(cells, 0)
    text = get(cells, 0)
    unescaped = replace(unquoted(text), lit('""'), lit('"'))
    return when(text.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
        cell(cells, 0)
    )


def split_cells(line: Column | str) -> Column:
    """Split a line at each pipe outside double quotes. Read the cells with :func:`cell`."""
    pattern = r'\|((?:[^|"]++|"[^"]*+"?)*+)'
    return regexp_extract_all(concat(lit(SEPARATOR), line), lit(pattern), 1)


def unquoted(text: Column) -> Column:
    """Strip the enclosing quotes from a cell."""
    return regexp_replace(text, r'(?s)\A"(.*)"\z', "$1")


def cell(cells: Column | str, index: Column | int) -> Column:
    """Return the unquoted cell at a zero-based index, or null if it is empty or missing."""
    return nullif(unquoted(get(cells, index)), lit(""))


def quote_cell(text: str) -> Column:
    """Quote values that are empty or contain a pipe, quote or newline. Nulls become empty cells."""
    return expr(rf"""if({text} RLIKE r'[|"\r\n]|\A\z',
                concat('"', replace({text}, '"', '""'), '"'), coalesce({text}, ''))""")
