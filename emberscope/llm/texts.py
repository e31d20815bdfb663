"""Vectorized word splitting and hashing for text batches, avoiding per-word Python loops."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from emberscope.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    expand_counts,
    mix64,
    counts_to_offsets,
    pack_binary,
    slice_by_weight,
    unpack_binary,
)

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 18


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def sliced_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that runs on slices sized by its first (text) argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays(list(results))

    # Marked nondeterministic only so the optimizer won't copy it into filters and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0."""
    return bytes(
        next(
            (
                i
                for i, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            pack_binary(self.data, bounds)
            .take(2 * np.arange(len(self.starts)))
            .view(pa.string())
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = expand_counts(chunk_counts)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = (self.ends[word_idx] - chunk_starts).astype(np.uint64)
        chunks = uint64_view[chunk_starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining_bytes * GOLDEN_GAMMA),
            counts_to_offsets(chunk_counts)[:-1],
        )


def split_words(texts: pa.Array, class_table: bytes) -> Words:
    """Split texts into maximal runs of one :func:`byte_classes` class; class 0 is a delimiter."""
    data, offsets = unpack_binary(texts)
    class_ids = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.append(changes(class_ids), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
    starts = boundaries[word_idx]
    return Words(
        data, starts, boundaries[word_idx + 1], np.searchsorted(starts, offsets)
    )


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words forms a single shingle, and a text without words has none.
    """
    word_counts = words.counts()
    row_idx = words.rows()
    # Zero-pad each text so that shingles never cross into the next one.
    padded = np.zeros(len(row_idx) + width * (len(word_counts) + 1), np.uint64)
    padded[np.arange(len(row_idx)) + width * row_idx] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
    return [shingles[changes(shingles)] for shingles in sorted_hashes]
