"""Prefix-filtered join for a benchmark that is small enough to send to every task.

Documents are never shuffled, so a passage shared by many of them cannot create a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from emberscope.llm.arrays import (
    expand_counts,
    find_sorted,
    merge_ranges,
    mix64,
    counts_to_offsets,
    slice_by_weight,
)
from emberscope.llm.corpus import ROW_KEY
from emberscope.llm.texts import (
    Words,
    sliced_arrow_udf,
    byte_classes,
    slice_by_bytes,
    split_words,
)

SHINGLE_WORDS = 3

_WORD_BYTE_CLASSES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def overlap_by_index(
    rows: DataFrame, items: DataFrame, window: int, containment: float
) -> DataFrame:
    """Return the row key, ``n_words``, ``spans`` and ``item_ids`` of each row.

    Collects ``items`` to the driver.
    """
    index = WindowIndex(items.toArrow(), window)
    index.choose_prefixes(_count_corpus_shingles(rows, index), containment)
    schema = "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
    overlap = sliced_arrow_udf(index.overlap, schema)("text").alias("overlap")
    return rows.select(*ROW_KEY, overlap).select(*ROW_KEY, "overlap.*")


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into runs of digits, lowercased ASCII letters and non-ASCII characters."""
    return split_words(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)


def required_shingles(window: int, containment: float) -> list[int]:
    """Return the minimum number of matching shingles, indexed by a window's shingle count."""
    return [
        max(math.ceil(round(containment * size, 9)), 1) for size in range(window + 1)
    ]


def _count_corpus_shingles(rows: DataFrame, index: WindowIndex) -> np.ndarray:
    """Count how often each indexed shingle occurs in the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.shingles), np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                word_ids = index.word_ids(split_normalized_words(batch["text"][chunk]))
                np.add.at(counts, index.find_shingles(word_ids)[1], 1)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch([seen_ids, counts[seen_ids]], ["shingle", "count"])

    partial_counts = rows.select("text").mapInArrow(
        count_partition, "shingle long, count long"
    )
    shingle_ids, totals = (
        partial_counts.groupBy("shingle").sum("count").toArrow().columns
    )
    return np.bincount(shingle_ids.to_numpy(), totals.to_numpy(), len(index.shingles))


def _hash_shingles(word_ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` words at each start position. Word id 0 does not affect the hash."""
    return sum(
        word_ids[starts + i].astype(np.uint64) * mix64(i + 1) for i in range(width)
    )


class WindowIndex:
    """Index of the distinct windows of benchmark items, as zero-padded rows of 1-based word ids."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_normalized_words(items["text"].combine_chunks())
        self.vocabulary = pc.unique(words.strings())
        word_ids = np.append(self.word_ids(words), np.int32(0))
        counts = words.counts()
        item_idx, start = expand_counts(np.maximum(counts - window + 1, counts > 0))
        lengths = np.minimum(counts, window)[item_idx]
        flat_starts = words.offsets[item_idx] + start
        offsets = range(max(window, SHINGLE_WORDS))
        columns = [
            word_ids[np.where(i < lengths, flat_starts + i, -1)] for i in offsets
        ]
        self.windows, window_ids = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
        self.lengths = np.count_nonzero(self.windows, axis=1)
        self.sizes = np.maximum(self.lengths - SHINGLE_WORDS + 1, 1)
        self.items = pa.LargeListArray.from_arrays(
            counts_to_offsets(np.bincount(window_ids)),
            items["item_id"].combine_chunks().take(item_idx[np.argsort(window_ids)]),
        )
        self.widths = np.unique(np.minimum(self.lengths, SHINGLE_WORDS)).tolist()
        self.shingles = np.unique(self._window_shingles()[2])

    def _window_shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window, offset = expand_counts(self.sizes)
        positions = window * self.windows.shape[1] + offset
        return (
            window,
            offset,
            _hash_shingles(self.windows.ravel(), positions, SHINGLE_WORDS),
        )

    def choose_prefixes(self, counts: np.ndarray, containment: float) -> None:
        """Index each window by enough of its rarest shingles that any match must contain one."""
        self.required = np.array(required_shingles(self.windows.shape[1], containment))[
            self.sizes
        ]
        window, offset, keys = self._window_shingles()
        shingle_ids = np.searchsorted(self.shingles, keys)
        rarest_first = np.lexsort([shingle_ids, counts[shingle_ids], window])
        prefixes = rarest_first[offset <= (self.sizes - self.required)[window]]
        prefixes = prefixes[np.argsort(shingle_ids[prefixes])]
        self.listed = counts_to_offsets(
            np.bincount(shingle_ids[prefixes], minlength=len(self.shingles))
        )
        self.listed_windows, self.listed_offsets = window[prefixes], offset[prefixes]

    def word_ids(self, words: Words) -> np.ndarray:
        """Return the id of each word, or 0 if it is out of vocabulary."""
        return (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy() + 1
        )

    def find_shingles(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of the indexed shingles found in ``word_ids``."""
        matches = [np.empty((2, 0), np.int64)]
        in_vocab = word_ids > 0
        for width in range(1, SHINGLE_WORDS + 1):
            if width in self.widths:
                positions = np.flatnonzero(in_vocab)
                shingle_ids = find_sorted(
                    self.shingles, _hash_shingles(word_ids, positions, width)
                )
                matches.append(np.stack([positions, shingle_ids])[:, shingle_ids >= 0])
            in_vocab = in_vocab[:-1] & in_vocab[1:]
        return tuple(np.hstack(matches))

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, start position and window id of each match, in bounded batches."""
        word_ids = self.word_ids(words)
        text_windows = sliding_window_view(
            np.pad(word_ids, (0, self.windows.shape[1])), self.windows.shape[1]
        )
        positions, shingle_ids = self.find_shingles(word_ids)
        posting_counts = self.listed[shingle_ids + 1] - self.listed[shingle_ids]
        for chunk in slice_by_weight(posting_counts, 1 << 17):
            match, offset = expand_counts(posting_counts[chunk])
            pos = positions[chunk][match]
            posting = self.listed[shingle_ids[chunk][match]] + offset
            window = self.listed_windows[posting]
            start = pos - self.listed_offsets[posting]
            row = np.searchsorted(words.offsets, pos, "right") - 1
            long_enough = words.counts()[row] >= self.lengths[window]
            start_in_bounds = start >= words.offsets[row]
            end_in_bounds = start + self.lengths[window] <= words.offsets[row + 1]
            in_bounds = long_enough & start_in_bounds & end_in_bounds
            row = row[in_bounds]
            start = start[in_bounds]
            window = window[in_bounds]
            contained = (
                self._shared(text_windows[start], window) >= self.required[window]
            )
            yield row[contained], start[contained], window[contained]

    def _shared(self, text_windows: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Count the shingles of each window that match its text window at the same offset."""
        expected = self.windows[window]
        word_matches = (text_windows == expected) | (expected == 0)
        matches = sliding_window_view(word_matches, SHINGLE_WORDS, axis=1).all(axis=2)
        return (matches & (np.arange(matches.shape[1]) < self.sizes[window, None])).sum(
            axis=1
        )

    def overlap(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matching item ids of each text."""
        words = split_normalized_words(texts)
        ranges = []
        items = [set() for _ in range(len(texts))]
        for row, start, window in self.occurrences(words):
            # Offset each text by its index so that ranges from adjacent texts are not merged.
            ranges.append(merge_ranges(start + row, start + row + self.lengths[window]))
            for text_idx in np.unique(row):
                item_ids = self.items.take(np.unique(window[row == text_idx])).flatten()
                items[text_idx].update(pc.unique(item_ids).to_pylist())
        starts, ends = merge_ranges(*map(np.concatenate, zip(*ranges)))
        text_starts = words.offsets + np.arange(len(words.offsets))
        span_offsets = np.searchsorted(starts, text_starts)
        base = np.repeat(text_starts[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        columns = [
            words.counts(),
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            pa.array([sorted(ids) for ids in items], pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])
