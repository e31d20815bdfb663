"""Column expressions for parsing file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)

# Separates the chunks of a name too long for one path segment. Encoded names never contain "+".
FOLD = "+/+"
# The logical file x.txt is written as x.txt/part-00000.txt, x.txt/part-00001.txt and so on.
_PART_FILE_PATTERN = r"/part-(-?\d{4,18})\.txt\z"


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return strip_extension(file_name(path))


def strip_extension(name: Column | str) -> Column:
    """Remove the last extension from a name, if it has one."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def parent_folder(path: Column | str) -> Column:
    """Return the parent path, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def folder_name(path: Column | str) -> Column:
    """Return the name of the immediate parent folder."""
    return file_name(parent_folder(path))


def extract_run_path(path: Column | str) -> Column:
    """Return the first two path segments, which identify the file's analysis run."""
    return substring_index(path, "/", 2)


def percent_decode(text: Column | str) -> Column:
    """Decode percent-encoded text, leaving malformed input unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def logical_file_path(path: Column | str) -> Column:
    """Map a part file's path to its logical text file, leaving other paths unchanged."""
    base_path = regexp_replace(path, _PART_FILE_PATTERN, "")
    is_text_file = percent_decode(replace(base_path, lit(FOLD))).endswith(".txt")
    return coalesce(when(is_text_file, base_path), path)


def part_number(path: Column | str) -> Column:
    """Return the number of a part file, or 0 for any other file."""
    return coalesce(
        regexp_extract(path, _PART_FILE_PATTERN, 1).try_cast("bigint"), lit(0)
    )
