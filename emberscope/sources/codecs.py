"""Read and decompress log files on executors in 1 MB chunks.

Spark's readers cannot decode the block framing of its own ``.lz4`` event logs, cannot read
file content stored in a column, and fail on corrupt files. These helpers handle all three cases.
"""

from __future__ import annotations

import io
import math
import struct
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberscope.plans.staging import repartition_across_cores
from emberscope.storage import task_file_system

CHUNK_BYTES = 1024 * 1024
LARGE_FILE_BYTES = 1024 * 1024

# An LZ4 block header: magic bytes, method, body length, decoded length and checksum.
_LZ4_HEADER = "<8sBiii"
_LZ4_HEADER_BYTES = struct.calcsize(_LZ4_HEADER)
_LZ4_MAGIC = b"LZ4Block"
_STORED, _COMPRESSED = 1, 2
_LZ4_MAX_COMPRESSION_RATIO = 255
# The header of a standard LZ4 frame with independent blocks of up to 4 MB and no checksums.
_LZ4_FRAME = bytes.fromhex("04224d18607073")
_LZ4_FRAME_BLOCK_BYTES = 4 << 20
_ZSTD_FEED_BYTES = 8192
_LOCATION_COLUMNS = ("content", "uri", "start", "length", "modified_at")


class DamagedFileError(Exception):
    """Raised when a file cannot be decoded any further."""


def _try_decompress(body: bytes, size: int) -> bytes | None:
    try:
        return pa.decompress(body, size, codec="lz4_raw", asbytes=True)
    except (OSError, pa.ArrowInvalid):
        return None


def _decompress_exact(body: bytes, size: int) -> bytes | None:
    """Decompress a raw block, returning None unless the output is exactly ``size`` bytes.

    The raw codec does not report the decompressed size, so it is checked indirectly.
    """
    if max(size, len(body)) > _LZ4_FRAME_BLOCK_BYTES:
        is_undersized = _try_decompress(body, max(size - 1, 0)) is not None
        return None if is_undersized else _try_decompress(body, size)
    frame = pa.BufferReader(_LZ4_FRAME + struct.pack("<I", len(body)) + body + bytes(4))
    try:
        decoded = pa.CompressedInputStream(frame, "lz4").read(size + 1)
    except OSError:
        return None
    return decoded if len(decoded) == size else None


def _decode_lz4_block(method: int, body: bytes, size: int) -> bytes:
    if method not in (_STORED, _COMPRESSED):
        raise DamagedFileError("unknown compression method")
    if method == _STORED or not body:
        if len(body) == size:
            return body
    elif 0 <= size <= _LZ4_MAX_COMPRESSION_RATIO * len(body):
        if (decoded := _decompress_exact(body, size)) is not None:
            return decoded
    raise DamagedFileError("block does not decode to its stated length")


def _lz4_chunks(source: pa.NativeFile) -> Iterator[bytes]:
    is_terminated = False
    while header := source.read(_LZ4_HEADER_BYTES):
        if len(header) < _LZ4_HEADER_BYTES or not header.startswith(_LZ4_MAGIC):
            raise DamagedFileError("bad block header")
        _, token, body_size, size, _ = struct.unpack(_LZ4_HEADER, header)
        if not 0 <= body_size <= source.size() - source.tell():
            raise DamagedFileError("incomplete block")
        yield _decode_lz4_block(token >> 4, source.read(body_size), size)
        is_terminated = size == 0
    if not is_terminated:
        raise DamagedFileError("no closing block")


def _plain_chunks(source: pa.NativeFile) -> Iterator[bytes]:
    while chunk := source.read(CHUNK_BYTES):
        yield chunk


def _text_chunks(source: pa.NativeFile, start: int, length: float) -> Iterator[bytes]:
    """Yield chunks of the lines that start in a byte range, stripping the file's byte order mark."""
    reader = io.BufferedReader(source)
    end = start + length
    if start:
        reader.seek(start - 1)
        reader.readline()
    while (offset := reader.tell()) < end and (
        chunk := reader.read(min(CHUNK_BYTES, end - offset))
    ):
        chunk += b"" if chunk.endswith(b"\n") else reader.readline()
        yield chunk if offset else chunk.removeprefix(BOM_UTF8)


def _zstd_frames(
    source: pa.NativeFile, bytewise_from: float
) -> Iterator[tuple[int, bytes]]:
    """Yield (current input offset, decompressed bytes) pairs."""
    decoder = zstandard.ZstdDecompressor()
    frame = None
    while data := source.read(
        1 if source.tell() >= bytewise_from else _ZSTD_FEED_BYTES
    ):
        while data:
            frame = frame or decoder.decompressobj()
            yield source.tell(), frame.decompress(data)
            data, frame = (frame.unused_data, None) if frame.eof else (b"", frame)
    if frame:
        raise DamagedFileError("incomplete frame")


def _zstd_chunks(source: pa.NativeFile) -> Iterator[bytes]:
    emitted_bytes = last_valid_offset = 0
    try:
        for last_valid_offset, chunk in _zstd_frames(source, math.inf):
            emitted_bytes += len(chunk)
            yield chunk
        return
    except zstandard.ZstdError:
        source.seek(0)
    # The failed call discarded its partial output, so retry that range byte by byte.
    try:
        for _, chunk in _zstd_frames(source, last_valid_offset - _ZSTD_FEED_BYTES):
            yield chunk[emitted_bytes:]
            emitted_bytes = max(emitted_bytes - len(chunk), 0)
    except zstandard.ZstdError as error:
        raise DamagedFileError(str(error)) from error


def _stream_chunks(source: pa.NativeFile, codec: str) -> Iterator[bytes]:
    """Read an externally compressed file in chunks. Corruption in these files fails the job."""
    return _plain_chunks(pa.CompressedInputStream(source, codec))


def _read_chunks(source: pa.NativeFile, file: dict) -> Iterator[bytes]:
    if file["codec"] == "empty":
        raise DamagedFileError("empty file")
    if file["codec"] == "text":
        return _text_chunks(source, file.get("start", 0), file.get("length", math.inf))
    readers = {
        "lz4": _lz4_chunks,
        "zstd": _zstd_chunks,
        "plain": _plain_chunks,
        "gz": partial(_stream_chunks, codec="gzip"),
        "bz2": partial(_stream_chunks, codec="bz2"),
    }
    return readers[file["codec"]](source)


def _open(file: dict) -> pa.NativeFile:
    if "uri" in file:
        file_system, path = task_file_system(file["uri"])
        return file_system.open_input_file(path)
    if file["content"] is None:
        raise DamagedFileError("unreadable")
    return pa.BufferReader(file["content"])


def _read_line_aligned_chunks(file: dict) -> Iterator[bytes]:
    """Yield a file's content in LF-terminated chunks, setting its ``problem`` if it is corrupt.

    Text after the last LF counts as a line, except in LZ4, where blocks can end mid-line.
    """
    buffer = bytearray()

    def flush_complete_lines() -> Iterator[bytes]:
        if end := buffer.rfind(b"\n") + 1:
            yield bytes(buffer[:end])
            del buffer[:end]

    try:
        with _open(file) as source:
            for chunk in _read_chunks(source, file):
                buffer.extend(chunk)
                if len(buffer) >= CHUNK_BYTES and b"\n" in chunk:
                    yield from flush_complete_lines()
    except DamagedFileError as error:
        file["problem"] = str(error)
    if buffer and not buffer.endswith(b"\n") and file["codec"] != "lz4":
        buffer.extend(b"\n")
    yield from flush_complete_lines()


def _read_chunk_rows(file: dict) -> Iterator[dict]:
    """Yield one row per line-aligned chunk, followed by an EOF row with no text."""
    lines_before = 0
    for chunk in _read_line_aligned_chunks(file):
        yield {
            "lines_before": lines_before,
            "text": chunk[:-1].decode("utf-8", "replace"),
        }
        lines_before += chunk.count(b"\n")
    yield {"lines_before": lines_before}


def _read_whole_text(file: dict) -> Iterator[dict]:
    with _open(file) as source:
        yield {"text": source.read().decode("utf-8", "replace")}


def _summarize_file(file: dict) -> Iterator[dict]:
    line_count = sum(chunk.count(b"\n") for chunk in _read_line_aligned_chunks(file))
    yield {"lines": line_count, "problem": file.get("problem")}


def _flat_map_files(
    files: DataFrame, read: Callable[[dict], Iterator[dict]], **columns: str
) -> DataFrame:
    """Apply ``read`` to each file and return its rows with the file's passthrough columns."""
    schema = StructType(list(files.drop(*_LOCATION_COLUMNS).schema))
    for name, sql_type in columns.items():
        schema.add(name, sql_type)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_chars = [], 0
            for file in batch.to_pylist():
                for row in read(file):
                    rows.append(file | row)
                    buffered_chars += len(row.get("text", ""))
                    if buffered_chars >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.drop("modified_at").mapInArrow(read_partition, schema)


def decode_lines(files: DataFrame, with_ends: bool = False) -> DataFrame:
    """Decode each file into ``line_no`` and ``line`` rows, stopping at the first corruption.

    Each input row has either ``content``, or a ``uri`` plus ``length`` if the file may be large.
    Other columns are passed through to every line. ``codec`` is ``lz4``, ``zstd``, ``gz``,
    ``bz2``, ``plain`` or ``text``; ``text`` strips a byte order mark and accepts a ``start`` offset.
    Invalid UTF-8 becomes U+FFFD. ``with_ends`` adds an EOF row with a null line after each file,
    whose ``file_end`` holds the file's ``path``, line count (``lines``) and ``problem``, if any.

    Python only reads and decompresses the data into line-aligned chunks. Chunks of large
    compressed files are then repartitioned to parallelize the much slower per-line processing.
    """

    def decode_chunks(df: DataFrame) -> DataFrame:
        return _flat_map_files(
            df, _read_chunk_rows, lines_before="long", text="string", problem="string"
        )

    def repartition_chunks(chunks: DataFrame) -> DataFrame:
        return repartition_across_cores(chunks, *chunks.drop("text").columns)

    if "content" in files.columns:
        # The size of inline content is unknown until it is read, so skip the split by file size.
        chunks = repartition_chunks(decode_chunks(files))
    elif "length" in files.columns:
        is_large = expr(f"codec != 'text' AND length > {LARGE_FILE_BYTES}")
        large_file_chunks = repartition_chunks(decode_chunks(files.where(is_large)))
        chunks = decode_chunks(files.where(~is_large)).unionByName(large_file_chunks)
    else:
        chunks = decode_chunks(files)
    passthrough_columns = chunks.drop("lines_before", "text", "problem").columns
    explode = "posexplode_outer" if with_ends else "posexplode"
    eof_expr = "if(line IS NULL, struct(path, lines_before AS lines, problem), NULL) AS file_end"
    return chunks.selectExpr(
        "*", rf"{explode}(split(text, '\n')) AS (place, line)"
    ).selectExpr(
        *passthrough_columns,
        "lines_before + place + 1 AS line_no",
        "line",
        *[eof_expr] * with_ends,
    )


def select_eof_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, ``path``, ``lines`` and ``problem`` for each EOF row in ``rows``."""
    return rows.where("file_end IS NOT NULL").select(*columns, "file_end.*")


def inspect_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its line count (``lines``) and, if corrupt, its ``problem``."""
    return _flat_map_files(files, _summarize_file, lines="long", problem="string")


def read_whole_texts(files: DataFrame) -> DataFrame:
    """Return the full ``content`` of each uncompressed file with its passthrough columns."""
    return _flat_map_files(files, _read_whole_text, text="string").withColumnRenamed(
        "text", "content"
    )
