"""Column expressions for the names, tags and labels that identify SQL executions in reports."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split_part,
    substring,
    substring_index,
    translate,
)

DEFAULT_MARKER = "tag"


def _null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def default_name(execution_id: Column | str, description: Column | str) -> Column:
    """Return ``execId<id>-`` followed by the description's first 20 filename-safe characters."""
    sanitized = regexp_replace(_null_to_empty(description), r'[\s"()*\\/:]+', "")
    return format_string("execId%s-%s", execution_id, substring(sanitized, 1, 20))


def tagged_name(execution_id: Column | str, description: Column | str) -> Column:
    """``execId7-sql12`` for execution 7 whose description starts with ``--tag_12``."""
    first_word = regexp_extract(_null_to_empty(description), r"\S+", 0)
    tag_number = translate(split_part(first_word, lit("_"), lit(2)), '-"', "")
    return format_string("execId%s-sql%s", execution_id, tag_number)


NAMING_STRATEGIES = {"default": default_name, "tagged": tagged_name}


def extract_query_tag(description: Column | str) -> Column:
    """Return the description up to the first whitespace or pipe, with double quotes removed."""
    return translate(
        regexp_extract(_null_to_empty(description), r"\A[^\s|]*", 0), '"', ""
    )


def _extract_word_after_last(text: Column | str, pattern: str) -> Column:
    return regexp_replace(text, rf"(?s)\A.*{pattern}([A-Za-z0-9]*).*", "$1")


def extract_report_label(name_or_path: Column | str) -> Column:
    """Return the alphanumeric label after the last ``execId<n>-``, or the input if no match."""
    return _extract_word_after_last(name_or_path, r"execId\d*-")


def extract_rule_label(
    tag_or_path: Column | str, marker: str = DEFAULT_MARKER
) -> Column:
    """Return the alphanumeric label after the last ``<marker>_``, or the input if no match."""
    return _extract_word_after_last(tag_or_path, re.escape(f"{marker}_"))


def extract_split_file_label(file_name: Column | str) -> Column:
    """``execId25-sqlq8`` for the split log ``single_event0_execId25-sqlq8_ab.txt``."""
    return split_part(substring_index(file_name, ".", 1), lit("_"), lit(3))


def extract_benchmark_label(description: Column | str) -> Column:
    """Return the leading benchmark label, e.g. ``sqlq8`` from ``/*sqlq8``, or null if absent."""
    return nullif(regexp_extract(description, r"\A/\*(sqlq[A-Za-z0-9]+)", 1), lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so that non-ASCII characters are never case-folded to ASCII."""
    return translate(text, ascii_uppercase, ascii_lowercase)
