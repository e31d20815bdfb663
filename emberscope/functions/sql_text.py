"""Extract UDF calls, table names and rule timings from SQL scripts and plan descriptions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    split_part,
    transform,
)

DEFAULT_PREFIX = "soj_"
RULE_MEASURES = ("effective_time", "total_time", "effective_runs", "total_runs")

# UDF call patterns by mode. In short mode, the library name is captured from its first letter,
# or is just the last digit if it has no letters. The patterns avoid backtracking, so long
# sequences of digits or whitespace are cheap to match.
CALL_PATTERNS = {
    "full": r"[^A-Za-z]([A-Za-z]++\.{prefix}[^ (]++\([^)]++\))",
    "short": r"(?<![0-9A-Za-z])(?>[0-9]*(?=[0-9A-Za-z]))([0-9A-Za-z]++\.{prefix}[^ (]++)\(",
}

_RULE_TABLE_MARKER = "Rules ==="
_BLANK = r"[ \t\x0B\f\r]"
_MEASURE_PAIR_PATTERN = rf"{_BLANK}++\d{{1,18}}{_BLANK}++/{_BLANK}++\d{{1,18}}"
_RULE_ROW_PATTERN = (
    rf"(?md)^{_BLANK}*+(\S++{_MEASURE_PAIR_PATTERN}{_MEASURE_PAIR_PATTERN}){_BLANK}*+$"
)


def extract_udf_calls(
    text: Column | str, mode: str, prefix: str = DEFAULT_PREFIX
) -> Column:
    """Extract all ``<library>.<prefix><name>`` function calls in order of appearance.

    Mode ``full`` captures the arguments up to the first closing parenthesis, so it misses
    zero-argument and nested calls. Mode ``short`` matches those too, but captures only the
    library and function name. Both are case-sensitive and also match inside comments.
    """
    if mode not in CALL_PATTERNS:
        raise ValueError(f"mode must be one of {sorted(CALL_PATTERNS)}, not {mode!r}")
    pattern = CALL_PATTERNS[mode].format(prefix=re.escape(prefix))
    return regexp_extract_all(text, lit(pattern), 1)


def _extract_tables_after(text: Column | str, keywords: str) -> Column:
    table_names = regexp_extract_all(
        text, lit(rf"(?i)(?<!\w)(?:{keywords})\s++(\w++\.\w+)"), 1
    )
    return array_distinct(transform(table_names, lambda name: lower(name)))


def extract_output_tables(text: Column | str) -> Column:
    """Extract the distinct, lowercased ``database.table`` names that follow TABLE or INTO."""
    return _extract_tables_after(text, "table|into")


def extract_input_tables(text: Column | str) -> Column:
    """Extract the distinct, lowercased ``database.table`` names that follow FROM or JOIN."""
    return _extract_tables_after(text, "from|join")


def rule_lines(plan_text: Column | str) -> Column:
    """Return the timing lines of a plan description's rule table, or an empty array if absent."""
    rule_table = split_part(
        coalesce(plan_text, lit("")), lit(_RULE_TABLE_MARKER), lit(2)
    )
    return regexp_extract_all(rule_table, lit(_RULE_ROW_PATTERN), 1)


def parse_rule_measures(rule_line: Column | str) -> list[Column]:
    """Parse a line like ``a.Rule  10 / 40  1 / 4`` into ``rule`` and four measure columns."""
    tokens = regexp_extract_all(rule_line, lit(r"\S+"), 0)
    measure_columns = (
        get(tokens, index).cast("bigint").alias(measure)
        for measure, index in zip(RULE_MEASURES, (1, 3, 4, 6))
    )
    return [get(tokens, 0).alias("rule"), *measure_columns]
