"""Read files from a file system into the same schemas as the collected tables.

Every reader takes a file, a folder (searched recursively) or a glob, and lists it once. Lines
are read from the source files each time a plan needs them; they are never staged first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from emberscope.functions import paths
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.ordered import block_index, with_running_aggregates
from emberscope.plans.staging import materialize, repartition_across_cores
from emberscope.sources.codecs import decode_lines, inspect_files, read_whole_texts
from emberscope.sources.listing import list_files

RANGE_BYTES = 32 * 1024 * 1024

_CODEC = r"\.(lz4|zstd|gz|bz2|lzf|snappy)(?:\.inprogress|\.compact)?\z"
_ROLLING_FOLDER = r"/eventlog_v2_([^/]*)/[^/]*\z"
_ROLLING_NUMBER = r"/events_(\d+)_[^/]*\z"
_LINE_NUMBERS_PER_SPLIT = 10**11


@dataclass(frozen=True)
class LogHistory:
    """Logs divided into input splits: whole compressed files, or byte ranges of plain files.

    Each row of ``pieces`` is a split that a single task reads. It has ``log_id``, ``name``,
    ``format``, ``file_no``, ``path``, ``uri``, ``codec``, ``start``, ``length`` and ``is_tail``,
    which marks the last split of a log stored in a single plain file.
    """

    pieces: DataFrame

    def logs(self) -> DataFrame:
        """Return ``log_id``, ``name`` and ``format`` for every log, including empty ones."""
        return self.pieces.select("log_id", "name", "format").distinct()

    def inspect(self) -> DataFrame:
        """Return the splits with their line count (``lines``) and ``problem``, in a single scan.

        The last split of a plain log is not read: nothing follows it, and it cannot be corrupt.
        """
        splits_to_scan = self.pieces.filter("NOT is_tail").selectExpr(
            "*", "struct(uri, start, length) place"
        )
        split_stats = (
            inspect_files(repartition_across_cores(splits_to_scan, "place"))
            .select("*", "place.*")
            .drop("place")
        )
        tail_splits = self.pieces.filter("is_tail")
        return materialize(
            split_stats.unionByName(tail_splits, allowMissingColumns=True)
        )

    def lines_and_ends(self) -> DataFrame:
        """Read lines and each split's ``file_end`` in one pass, with numbering gaps between splits."""
        return _read_split_lines(
            self.pieces, lit(_LINE_NUMBERS_PER_SPLIT), with_ends=True
        )


def read_numbered_lines(inspected_splits: DataFrame) -> DataFrame:
    """Read ``log_id``, consecutive ``line_no`` and ``line`` from :meth:`LogHistory.inspect` splits."""
    return _read_split_lines(inspected_splits, col("lines"), with_ends=False)


def _read_split_lines(
    splits: DataFrame, lines_per_split: Column, with_ends: bool
) -> DataFrame:
    sort_keys = ["file_no", "path", "start"]
    split_offsets = with_running_aggregates(
        splits,
        ["log_id"],
        sort_keys,
        block_index("file_no"),
        earlier=(F.sum, lines_per_split),
    )
    split_offsets = split_offsets.select(
        "log_id", "path", "uri", "codec", "start", "length", "earlier"
    )
    lines = decode_lines(
        repartition_across_cores(split_offsets, "uri", "start"), with_ends=with_ends
    )
    line_no = expr("coalesce(earlier, 0) + line_no")
    return lines.withColumn("line_no", line_no).drop("path", "codec", "earlier")


def _plan_splits(files: DataFrame) -> LogHistory:
    """Split plain files into byte ranges; a line belongs to the split in which it starts."""
    is_plain = "codec = 'text'"
    start_offsets = (
        f"explode(sequence(0L, if({is_plain}, length - 1, 0), {RANGE_BYTES})) AS start"
    )
    splits = files.selectExpr("*", start_offsets)
    length = f"if({is_plain}, least(length - start, {RANGE_BYTES}), length)"
    is_last = expr(
        f"{is_plain} AND format = 'plain' AND length - start <= {RANGE_BYTES}"
    )
    is_tail = is_last & (paths.logical_file_path("path") == col("path"))
    return LogHistory(
        materialize(splits.withColumns({"is_tail": is_tail, "length": expr(length)}))
    )


def open_history(spark: SparkSession, folder: str) -> LogHistory:
    """Discover the logs in any mix of plain, compressed and rolling files.

    A log is named after its file stem or rolling folder. IDs are only unique within a log, so logs
    with colliding names are identified by path instead. An empty file counts as corrupt. Spark's
    LZF and Snappy framings are rejected rather than read as malformed lines.
    """
    normalized_uri = replace("uri", lit(paths.FOLD))
    is_rolling = paths.logical_file_path(normalized_uri).rlike(_ROLLING_FOLDER)
    file_name = paths.percent_decode(
        paths.file_name(paths.logical_file_path(normalized_uri))
    )
    stem = paths.strip_extension(regexp_replace(file_name, r"\.inprogress\z", ""))
    app_id = paths.percent_decode(regexp_extract(normalized_uri, _ROLLING_FOLDER, 1))
    rolling_index = regexp_extract(normalized_uri, _ROLLING_NUMBER, 1).try_cast(
        "bigint"
    )
    codec = nullif(regexp_extract(normalized_uri, _CODEC, 1), lit(""))
    metadata_columns = {
        "name": when(is_rolling, app_id).otherwise(stem),
        "source": when(is_rolling, paths.parent_folder("path")).otherwise(
            paths.logical_file_path("path")
        ),
        "format": coalesce(when(is_rolling, "rolling"), codec, lit("plain")),
        "file_no": coalesce(
            when(is_rolling, rolling_index), paths.part_number(normalized_uri)
        ),
        "codec": coalesce(when(col("length") == 0, "empty"), codec, lit("text")),
    }
    files = list_files(spark, folder).filter(
        ~is_rolling | normalized_uri.rlike(_ROLLING_NUMBER)
    )
    files = files.withColumns(metadata_columns)
    if unsupported_file := files.filter("codec IN ('lzf', 'snappy')").first():
        raise ValueError(
            f"{unsupported_file.uri} is compressed with a codec that is not supported"
        )
    collision_flags = files.groupBy("name").agg(
        expr("min(source) != max(source) AS is_shared")
    )
    log_files = lookup_join(
        files, collision_flags.filter("is_shared"), ["name"], hash_salt("path")
    )
    log_files = log_files.withColumn("log_id", expr("if(is_shared, source, name)"))
    return _plan_splits(log_files.drop("source", "is_shared"))


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``log_id``, ``line_no`` and ``line`` for the logs found by :func:`open_history`.

    A truncated compressed file, such as that of a running application, yields the lines
    before the truncation. Use :meth:`LogHistory.inspect` to identify corrupt files.
    """
    return read_numbered_lines(open_history(spark, folder).inspect())


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain files as unordered ``path`` and ``line`` rows. Every file also has a null line."""
    files = list_files(spark, folder).withColumns(
        {
            "log_id": paths.logical_file_path("path"),
            "format": lit("plain"),
            "file_no": paths.part_number("path"),
            "codec": expr("if(length = 0, 'empty', 'text')"),
        }
    )
    return _plan_splits(files).lines_and_ends().selectExpr("log_id AS path", "line")


def read_texts(
    spark: SparkSession, folder: str, only: Column | None = None
) -> DataFrame:
    """Return each file's ``path`` and full ``content``. ``only`` is an optional path filter."""
    files = list_files(spark, folder)
    return read_whole_texts(files if only is None else files.filter(only))
