"""Small numpy building blocks for work inside tasks: hashes, runs and ranges."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB
UINT64_MASK = (1 << 64) - 1


def mix64(values):
    """Scramble an array of unsigned 64-bit integers, or one Python integer, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1 & UINT64_MASK
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2 & UINT64_MASK
    return values ^ (values >> 31)


def changes(values: np.ndarray) -> np.ndarray:
    """True where a run of equal values starts."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def counts_to_offsets(counts) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive slices, at least one, each of which weighs under ``size`` but for its last."""
    cuts = np.flatnonzero(np.diff(counts_to_offsets(weights)[:-1] // size)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(weights)]))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, in order, with ranges that touch joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value among sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(values.shape, -1)
    places = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[places] == values, places, -1)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary cell for each stretch of ``values`` between consecutive offsets, without a copy."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def unpack_binary(
    cells: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of binary or string cells: the inverse of :func:`pack`."""
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    cells = cells.cast(pa.large_binary())
    _, bounds, data = cells.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(cells) + 1, 8 * cells.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
