"""File system utilities for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob; empty if the folder is missing."""
    file_system, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in file_system.globStatus(hadoop_path) or []
    )


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths of the files and folders matching a path or glob."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or []
    ]


def modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the modification time of each entry in a small folder, in epoch milliseconds."""
    file_system, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/*")
    entries = file_system.globStatus(hadoop_path) or []
    return {entry.getPath().getName(): entry.getModificationTime() for entry in entries}


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))


def task_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a :func:`qualify_path` URI to a PyArrow file system and path in a Python task."""
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
