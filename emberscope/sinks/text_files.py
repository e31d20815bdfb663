"""Write many named text files from a single DataFrame.

Reports are identified by path, and each has its own header. Spark's file writers generate
their own file names and commit folders sequentially, which dominates the runtime of a job
that writes a folder per query. Here Spark partitions and sorts the lines, and each task
streams its files directly to the shared file system. Each file is renamed to its final path
only once complete, and its content is deterministic, so task retries are idempotent.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, expr, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberscope import storage
from emberscope.functions.paths import FOLD
from emberscope.plans.staging import materialize, repartition_across_cores
from emberscope.sinks.runs import UnfinishedRunWindows, Run

LINES_PER_PART = 100_000

_FILES_PER_MANIFEST_BATCH = 10_000
_MAX_NAME_LENGTH = 240


@dataclass(frozen=True)
class FileLayout:
    """Defines how rows with a ``text`` column map to output files.

    A null ``text`` creates the file without writing a line. The non-null ``by`` columns identify
    a file, and ``order`` sorts its lines. ``path`` and ``header`` are called once per file with a
    dict of its ``by`` values. Line readers strip a leading byte order mark (BOM), so
    ``protect_bom`` writes an extra one to preserve a leading BOM that is part of the data.
    """

    by: Sequence[str]
    path: Callable[[dict], str]
    order: Sequence[str] = ()
    header: Callable[[dict], str] | None = None
    line_end: str = "\n"
    protect_bom: bool = False


def _percent_encode(text: str) -> str:
    name = quote(text, safe="") or "%"
    return f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name


def safe_name(text: str) -> str:
    """Percent-encode text as a single, non-hidden file or folder name.

    Ordinary names are unchanged. Names over the length limit are truncated and suffixed
    with a hash of the full text, so distinct inputs get distinct names.
    """
    name = _percent_encode(text)
    if len(name) <= _MAX_NAME_LENGTH:
        return name
    digest = hashlib.sha256(text.encode()).hexdigest()
    return f"{name[: _MAX_NAME_LENGTH - len(digest) - 1]}+{digest}"


def reversible_name(text: str) -> str:
    """Encode text like :func:`safe_name`, but split long names across nested folders."""
    name = _percent_encode(text)
    return FOLD.join(
        name[i : i + _MAX_NAME_LENGTH] for i in range(0, len(name), _MAX_NAME_LENGTH)
    )


def safe_path(path: str) -> str:
    """Encode each segment of ``path`` to produce a relative path that cannot escape its root."""
    return "/".join(map(safe_name, path.split("/")))


def part_number(position: str) -> Column:
    """Return a line's part number, so that very large outputs are split across tasks."""
    return expr(f"({position}) div {LINES_PER_PART}")


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[dict, int, pa.Buffer]]:
    """Slice sorted batches into (file key, line count, bytes) without iterating over rows."""
    for batch in batches:
        keys, text = batch.select(by), batch["text"].cast(pa.large_binary())
        key_changed = reduce(
            pc.or_, (pc.not_equal(key[1:], key[:-1]) for key in keys.columns)
        )
        starts = [0, *(row + 1 for row in pc.indices_nonzero(key_changed).to_pylist())]
        offsets = memoryview(text.buffers()[1]).cast("q")[text.offset :]
        content = text.buffers()[2] or pa.py_buffer(b"")
        file_keys = keys.take(starts).to_pylist()
        for file_key, (start, end) in zip(file_keys, pairwise([*starts, len(text)])):
            line_count = end - start - text[start:end].null_count
            yield file_key, line_count, content[offsets[start] : offsets[end]]


def _write_sorted(
    batches: Iterator[pa.RecordBatch], uri: str, layout: FileLayout, receipt: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, root = storage.task_file_system(uri)
    temp_name = f".{uuid.uuid4().hex}.tmp"
    manifest_rows = []
    for file_key, chunks in groupby(
        _split_batches_by_file(batches, layout.by), key=itemgetter(0)
    ):
        path = layout.path(file_key)
        folder = posixpath.dirname(f"{root}/{path}")
        file_system.create_dir(folder)
        row_count = 0
        with file_system.open_output_stream(f"{folder}/{temp_name}") as temp_file:
            if layout.header:
                temp_file.write(f"{layout.header(file_key)}\n".encode())
            for _, line_count, content in chunks:
                if (
                    layout.protect_bom
                    and content[:3] == BOM_UTF8
                    and temp_file.tell() == 0
                ):
                    temp_file.write(BOM_UTF8)
                temp_file.write(content)
                row_count += line_count
        file_system.move(f"{folder}/{temp_name}", f"{root}/{path}")
        manifest_rows.append(
            {**file_key, "uri": f"{uri}/{path}", "data_rows": row_count}
        )
        if len(manifest_rows) == _FILES_PER_MANIFEST_BATCH:
            yield pa.RecordBatch.from_pylist(manifest_rows, receipt)
            manifest_rows = []
    yield pa.RecordBatch.from_pylist(manifest_rows, receipt)


def _find_finished_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    layout: FileLayout,
    leftovers: UnfinishedRunWindows,
) -> Iterator[pa.RecordBatch]:
    file_system, root = storage.task_file_system(uri)
    for batch in batches:
        file_infos = file_system.get_file_info(
            [f"{root}/{layout.path(f)}" for f in batch.to_pylist()]
        )
        existing_paths = [
            info.path
            for info in file_infos
            if info.type != FileType.NotFound
            and not leftovers.include(info.mtime_ns // 10**6)
        ]
        yield pa.record_batch({"path": pa.array(existing_paths, pa.string())})


def check_no_existing_files(rows: DataFrame, run: Run, layout: FileLayout) -> None:
    """Raise ``FileExistsError`` if a target file exists, unless an unfinished run wrote it."""
    if not run.is_new_folder:
        uri = storage.qualify_path(run.spark, run.folder)
        find_conflicts = partial(
            _find_finished_files, uri=uri, layout=layout, leftovers=run.leftovers
        )
        if (
            conflict := rows.select(*layout.by)
            .distinct()
            .mapInArrow(find_conflicts, "path string")
            .first()
        ):
            raise FileExistsError(f"{conflict.path} already exists")


def write_text_files(
    rows: DataFrame,
    run: Run,
    layout: FileLayout,
    replace: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Write ``rows`` to the run's folder and return a manifest of the written files.

    The manifest holds each file's keys, ``uri`` and ``data_rows``. Unless ``replace`` is set,
    nothing is written if any target file already exists as finished output. Other files in the
    folder are never modified. With ``in_place``, rows that are already partitioned by a subset
    of the file keys are written without a shuffle.
    """
    if not replace:
        check_no_existing_files(rows, run, layout)
    run.start()
    uri = storage.qualify_path(run.spark, run.folder)
    file_keys = rows.selectExpr(*layout.by)
    manifest_schema = (
        StructType(list(file_keys.schema)).add("uri", "string").add("data_rows", "long")
    )
    write_partition = partial(
        _write_sorted, uri=uri, layout=layout, receipt=to_arrow_schema(manifest_schema)
    )
    text = concat(col("text").cast("binary"), lit(layout.line_end.encode())).alias(
        "text"
    )
    if in_place:
        # The window co-locates and sorts each file's rows; Spark shuffles only if needed.
        file_window = Window.partitionBy(*layout.by).orderBy(*layout.order)
        sorted_rows = rows.select(
            *layout.by, text, row_number().over(file_window).alias("_row")
        )
    else:
        sorted_rows = repartition_across_cores(rows, *layout.by).sortWithinPartitions(
            *layout.by, *layout.order
        )
        sorted_rows = sorted_rows.select(*layout.by, text)
    return materialize(sorted_rows.mapInArrow(write_partition, manifest_schema))
