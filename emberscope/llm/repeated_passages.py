"""Suffix-array deduplication: remove every passage that also occurs in an earlier document.

1. Represent each minimum-length window by its *anchor* (minimizer), the minimum hash of its shorter
   substrings. Equal windows have equal anchors, so a window whose anchor occurs in no other
   document cannot be a duplicate and is not indexed.
2. Extract runs of the remaining windows as passages and shuffle them to a group determined by
   their anchor. This colocates all occurrences of a window.
3. In each group, compute the Burrows-Wheeler transform (BWT) per shard and merge the results. Rows
   with a long enough common prefix form an interval, in which occurrences outside the earliest
   document are duplicates.
4. Join the duplicate ranges back to their documents.

Hashes are used only for routing. Removal depends solely on exact byte matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberscope.llm import bwt
from emberscope.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    expand_counts,
    merge_ranges,
    mix64,
    counts_to_offsets,
    pack_binary,
    slice_by_weight,
    unpack_binary,
)
from emberscope.llm.census import (
    BlockHashes,
    partition_into_blocks,
    map_blocks_with_frequencies,
)
from emberscope.llm.texts import slice_by_bytes

SHARD_BYTES = 48 << 10
TEXT_BYTES_PER_GROUP = 1 << 20
# Rare anchors are routed by one of their documents, which keeps passages long. More frequent ones
# are routed by anchor hash, and the hottest by individual window hash to limit skew.
FEW_HOLDERS = 64
MANY_HOLDERS = 20_000

_MAX_DOC_ID = np.iinfo(np.int64).max
_PASSAGES_SCHEMA = (
    "group int, block int, doc_id long, start long, end long, passage binary"
)
_DUPLICATE_RANGES_SCHEMA = "block int, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte
    ranges, and the ``kept`` bytes for every row. ``kept`` is binary because a span may end inside
    a character. Substrings are matched against the original input and never cross documents.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Task memory scales with the longest
    text and ``block_bytes``; see :func:`~emberscope.llm.census.partition_into_blocks`.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    blocks = partition_into_blocks(docs, block_bytes)
    num_groups = max(blocks.count, blocks.size // TEXT_BYTES_PER_GROUP)
    router = _PassageRouter(min_bytes, num_groups, FEW_HOLDERS, MANY_HOLDERS)
    passages = map_blocks_with_frequencies(
        blocks, partial(_find_anchors, length=min_bytes), router.cut, _PASSAGES_SCHEMA
    )
    find_duplicates = partial(
        _find_duplicate_ranges, length=min_bytes, shard_bytes=SHARD_BYTES
    )
    duplicate_ranges = passages.groupBy("group").applyInArrow(
        lambda group: find_duplicates(group), _DUPLICATE_RANGES_SCHEMA
    )
    return blocks.meet(duplicate_ranges, _remove_ranges, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Anchors(BlockHashes):
    """A block's anchors. Windows starting at byte offsets ``starts[i]:stops[i]`` share anchor ``i``."""

    starts: np.ndarray
    stops: np.ndarray


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from one element to ``width`` by doubling."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data.astype(np.uint64) * GOLDEN_GAMMA
    for level, step in enumerate(_doubling_steps(width), 1):
        hashes = hashes[:-step] * (mix64(level) | 1) + hashes[step:]
    return hashes


def _find_anchors(texts: pa.Array, length: int) -> _Anchors:
    # Longer anchors give fewer chance matches; shorter ones cover more windows each.
    width = length * 13 // 20
    block_offsets = unpack_binary(texts)[1]
    results = []
    for chunk in slice_by_bytes(texts, 1 << 15):
        data, offsets = unpack_binary(texts[chunk])
        minimizers = _hash_windows(data, width)
        for step in _doubling_steps(length - width + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(minimizers)] = changes(minimizers)
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        runs = np.flatnonzero(boundaries[:-1] < start_limits[rows])
        positions = boundaries + block_offsets[chunk.start]
        results.append(
            (
                minimizers[boundaries[runs]],
                rows[runs] + chunk.start,
                positions[runs],
                positions[runs + 1],
            )
        )
    values, rows, starts, stops = map(np.concatenate, zip(*results))
    # Each tag covers 16 KB, so duplicates of a very long text are spread across many groups.
    return _Anchors(mix64(values), rows, starts >> 14, starts, stops)


@dataclass(frozen=True)
class _PassageRouter:
    length: int
    groups: int
    few_holders: int
    many_holders: int

    def cut(
        self, block: pa.Table, anchors: _Anchors, frequencies: np.ndarray
    ) -> pa.Table:
        """Extract a block's passages. For duplicates, only the earliest document's include bytes."""
        data, offsets = unpack_binary(block["text"])
        starts, ends, groups = self._ranges(data, anchors, frequencies)
        doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        rows = np.searchsorted(offsets, starts, "right") - 1
        raw_bytes = data.tobytes()
        first_doc_ids = {}
        passages = []
        is_first = np.zeros(len(starts), bool)
        for index, (start, end, doc_id) in enumerate(zip(starts, ends, doc_ids[rows])):
            if (
                first_doc_ids.setdefault(passage := raw_bytes[start:end], doc_id)
                == doc_id
            ):
                is_first[index] = True
                passages.append(passage)

        _, dup_starts, dup_ends = _merge_within_rows(
            offsets, starts[~is_first], ends[~is_first]
        )
        dup_groups = (
            mix64(dup_starts.astype(np.uint64) + block["block"][0].as_py())
            % self.groups
        )
        columns = {
            "group": np.append(groups[is_first], dup_groups).astype(np.int32),
            "block": pa.repeat(block["block"][0], len(passages) + len(dup_groups)),
            "doc_id": np.append(
                doc_ids[rows[is_first]], np.full(len(dup_groups), _MAX_DOC_ID)
            ),
            "start": np.append(starts[is_first], dup_starts),
            "end": np.append(ends[is_first], dup_ends),
            "passage": pa.array(passages + [None] * len(dup_groups), pa.binary()),
        }
        return pa.table(columns)

    def _ranges(self, data: np.ndarray, anchors: _Anchors, frequencies: np.ndarray):
        """Return the start, end and group of each maximal run of candidate windows routed together."""
        doc_freqs = frequencies["holders"]
        keys = np.where(
            doc_freqs <= self.few_holders, frequencies["group"], anchors.values
        )
        is_hot = doc_freqs > self.many_holders
        is_regular = (doc_freqs > 1) & ~is_hot
        starts = anchors.starts[is_regular]
        stops = anchors.stops[is_regular]
        keys = keys[is_regular]
        is_run_start = changes(keys)
        is_run_start[1:] |= starts[1:] != stops[:-1]
        starts = starts[is_run_start]
        stops = stops[np.roll(is_run_start, -1)]
        keys = keys[is_run_start]
        if is_hot.any():
            runs, run_offsets = expand_counts((anchors.stops - anchors.starts)[is_hot])
            window_starts = anchors.starts[is_hot][runs] + run_offsets
            starts = np.append(starts, window_starts)
            stops = np.append(stops, window_starts + 1)
            keys = np.append(keys, _hash_windows(data, self.length)[window_starts])
        return starts, stops + self.length - 1, mix64(keys) % self.groups


def _min_doc_id_per_window(
    passages: pa.Array, doc_ids: np.ndarray, length: int, shard_bytes: int
) -> np.ndarray:
    """Return the minimum doc id containing the window at each byte of the concatenated passages."""
    data, offsets = unpack_binary(passages)
    sizes = np.diff(offsets)
    transforms, suffix_arrays = [], []
    for shard in slice_by_weight(sizes, shard_bytes):
        last_column, positions = bwt.transform(
            data[offsets[shard.start] : offsets[shard.stop]], length
        )
        transforms.append(last_column)
        suffix_arrays.append((positions + offsets[shard.start]).astype(np.uint32))
    order, lcp = bwt.merge(transforms, length)
    suffix_array = np.concatenate(suffix_arrays)[order]
    interval_starts = np.flatnonzero(lcp < length)

    # No full window starts in a passage's trailing bytes, so assign them the sentinel id.
    segment_ids = np.column_stack([doc_ids, np.full(len(sizes), _MAX_DOC_ID)])
    widths = np.column_stack([sizes - length + 1, np.full(len(sizes), length - 1)])
    min_doc_ids = np.repeat(segment_ids.ravel(), widths.ravel())
    interval_min_ids = np.minimum.reduceat(min_doc_ids[suffix_array], interval_starts)
    min_doc_ids[suffix_array] = np.repeat(
        interval_min_ids, np.diff(interval_starts, append=len(suffix_array))
    )
    return min_doc_ids


def _find_duplicate_ranges(group: pa.Table, length: int, shard_bytes: int) -> pa.Table:
    known_duplicates = group.filter(group["passage"].is_null()).select(
        ["block", "start", "end"]
    )
    group = group.drop_null()
    if not len(group):
        return known_duplicates
    passages = group["passage"].combine_chunks().dictionary_encode()
    passage_indices = passages.indices.to_numpy()
    doc_ids = group["doc_id"].to_numpy()
    passage_min_ids = np.full(len(passages.dictionary), _MAX_DOC_ID)
    np.minimum.at(passage_min_ids, passage_indices, doc_ids)
    window_min_ids = _min_doc_id_per_window(
        passages.dictionary, passage_min_ids, length, shard_bytes
    )

    passage_offsets = unpack_binary(passages.dictionary)[1][passage_indices]
    blocks, starts, ends = (
        group[column].to_numpy() for column in known_duplicates.column_names
    )
    window_counts = ends - starts - length + 1
    results = [known_duplicates]
    for chunk in slice_by_weight(window_counts, 1 << 18):
        rows, offsets = expand_counts(window_counts[chunk])
        rows += chunk.start
        is_duplicate = window_min_ids[passage_offsets[rows] + offsets] < doc_ids[rows]
        is_run_start = changes(is_duplicate) | (offsets == 0)
        is_first = is_duplicate & is_run_start
        is_last = is_duplicate & np.roll(is_run_start, -1)
        ranges = [
            starts[rows[is_first]] + offsets[is_first],
            starts[rows[is_last]] + offsets[is_last] + length,
        ]
        results.append(
            pa.table([blocks[rows[is_first]], *ranges], schema=known_duplicates.schema)
        )
    return pa.concat_tables(results)


def _merge_within_rows(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Merge a block's byte ranges within each document, returning row indices, starts and ends."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_ranges(starts + rows, ends + rows)
    rows = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    return rows, starts - rows, ends - rows


def _remove_ranges(block: pa.Table, covered: pa.Table) -> pa.Table:
    data, offsets = unpack_binary(block["text"])
    rows, starts, ends = _merge_within_rows(
        offsets, covered["start"].to_numpy(), covered["end"].to_numpy()
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cumulative_removed = counts_to_offsets(ends - starts)[span_offsets]
    widths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(widths)) % 2 == 0, widths)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pack_binary(data[keep_mask], offsets - cumulative_removed),
        }
    )
