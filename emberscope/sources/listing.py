"""Distributed file listing.

Spark's own listing skips empty files and names that start with an underscore or a dot. Here an
empty file is a corrupt log or a report with no rows, and ``_init.sql`` is a script, so only
marker files, checksums, temporary files and metadata folders are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, regexp_replace, timestamp_millis

from emberscope import storage
from emberscope.plans.staging import materialize, repartition_across_cores

_IGNORED_FILE = r"_SUCCESS|_(?:started|committed)_\d+|\..*\.crc|\.[0-9a-f]{32}\.tmp"
_IGNORED_FOLDER = r"_temporary|_spark_metadata|_runs|_skipped|_damaged|\.git|\.hg|\.svn"
_ENTRY_SCHEMA = "uri string, is_folder boolean, length bigint, modified_ms bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_ms": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``modified_at``, ``uri`` and ``length`` for each file under a path or glob.

    ``path`` starts with the given folder's name: ``/data/reports`` yields ``reports/run-1/...``.
    """
    roots = storage.expand_glob(spark, folder)
    if not roots:
        raise ValueError(f"{folder} does not exist")
    entries = spark.range(1, numPartitions=1).select(explode(lit(roots)).alias("uri"))
    # Repartition after each of the first two levels, then list the rest recursively.
    for depth in (1, 1, -1):
        entries = repartition_across_cores(
            entries.mapInArrow(partial(_expand_folders, depth=depth), _ENTRY_SCHEMA),
            "uri",
        )

    scheme_and_host = r"\A[^/]*(?://[^/]*)?/"
    parent_depth = re.sub(scheme_and_host, "", roots[0]).count("/")
    path = regexp_replace("uri", f"{scheme_and_host}(?:[^/]*/){{{parent_depth}}}", "")
    modified_at = timestamp_millis("modified_ms").alias("modified_at")
    return materialize(entries.select(path.alias("path"), modified_at, "uri", "length"))


def _expand_folders(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, up to ``depth`` levels deep."""

    def iter_entries() -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if entry.get("is_folder", True):
                file_system, path = storage.task_file_system(entry["uri"])
                yield from _walk(
                    file_system, file_system.get_file_info(path), entry["uri"], depth
                )
            else:
                yield entry

    entries = iter_entries()
    while batch_entries := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_entries, _ENTRY_ARROW_SCHEMA)


def _walk(file_system, info: FileInfo, uri: str, depth: int) -> Iterator[dict]:
    if info.type == FileType.File:
        modified_ms = info.mtime_ns // 10**6
        yield {
            "uri": uri,
            "is_folder": False,
            "length": info.size,
            "modified_ms": modified_ms,
        }
    elif info.type == FileType.Directory and depth == 0:
        yield {"uri": uri, "is_folder": True}
    elif info.type == FileType.Directory:
        for child in file_system.get_file_info(FileSelector(info.path)):
            ignore_pattern = _IGNORED_FILE if child.is_file else _IGNORED_FOLDER
            if not re.fullmatch(ignore_pattern, child.base_name):
                yield from _walk(
                    file_system, child, f"{uri}/{child.base_name}", depth - 1
                )
