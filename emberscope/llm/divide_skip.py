"""T-occurrence search: find sets that appear in at least T of a query set's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (2008). Short lists are merged with a heap, skipping sets that cannot
reach the threshold. Each remaining candidate is looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from emberscope.llm.arrays import changes, counts_to_offsets

# The paper's cost of a probe relative to a merge step; it sets how many lists count as long.
_PROBE_COST = 0.0085


def merge_skip(
    postings: Sequence[int],
    list_ranges: Iterable[tuple[int, int]],
    min_count: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(row, count)`` for each candidate row in at least ``min_count`` posting lists.

    Each list is a non-empty ascending range of ``postings``. Entries of ``candidate_mask`` may be
    cleared during iteration to skip those rows.
    """
    heap = [(postings[start], start, end) for start, end in list_ranges]
    heapify(heap)
    while len(heap) >= min_count:
        row, popped = heap[0][0], []
        target = candidate_mask.find(1, row)
        if target == row:
            popped = [heappop(heap) for _ in range(min_count)]
            target = popped[-1][0]
        if target == row:
            while heap and heap[0][0] == row:
                popped.append(heappop(heap))
            yield row, len(popped)
            target = candidate_mask.find(1, row + 1)
        if target < 0:
            return
        while heap and heap[0][0] < target:
            popped.append(heappop(heap))
        for _, position, end in popped:
            position = bisect_left(postings, target, position, end)
            if position < end:
                heappush(heap, (postings[position], position, end))


class InvertedIndex:
    """An index from each set element to the sorted posting list of rows that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        self._offsets = counts_to_offsets(self.sizes)
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        positions = np.arange(len(order))
        is_list_start = changes(elements[order])
        self._postings = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self._list_starts = np.maximum.accumulate(positions * is_list_start)
        self._keys = self._list_starts * len(sets) + self._postings
        self._places = np.empty_like(positions)
        self._places[order] = positions
        is_singleton = is_list_start & np.roll(is_list_start, -1)
        self.shared = self.sizes - np.bincount(
            self._postings[is_singleton], minlength=len(sets)
        )

    def search(
        self, row: int, min_overlap: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[int]:
        """Yield each candidate ``i < row`` sharing at least ``min_overlap[i]`` elements with ``row``."""
        if 1 not in candidate_mask:
            return
        min_count = int(min_overlap[np.frombuffer(candidate_mask, bool)].min())
        ends = self._places[self._offsets[row] : self._offsets[row + 1]]
        ends = ends[self._list_starts[ends] < ends]
        if len(ends) < min_count:
            return
        ends = ends[np.argsort(self._list_starts[ends] - ends, kind="stable")]
        starts = self._list_starts[ends]
        num_long = min(
            min_count - 1,
            int(min_count / (_PROBE_COST * math.log2(ends[0] - starts[0]) + 1)),
        )
        long_list_keys = starts[:num_long] * len(self.sizes)
        short_lists = zip(starts[num_long:].tolist(), ends[num_long:].tolist())
        for candidate, count in merge_skip(
            self._postings.data, short_lists, min_count - num_long, candidate_mask
        ):
            probes = long_list_keys + candidate
            count += np.count_nonzero(
                self._keys[np.searchsorted(self._keys, probes)] == probes
            )
            if count >= min_overlap[candidate]:
                yield candidate
