"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014).
Longest common prefix (LCP) lengths are derived from the passes as in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017). Each shard is a cyclic byte string.
Suffixes are sorted by their first ``depth`` bytes only, which is enough to find repeats of that
length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from emberscope.llm.arrays import changes, counts_to_offsets


def transform(shard: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a non-empty shard, using generalized prefix doubling."""
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    prefix_len = 1
    while True:
        keys = np.zeros(len(shard), np.uint64)
        for step in range(64 // rank_bits):
            keys = keys << rank_bits | np.roll(ranks, -step * prefix_len)
        prefix_len *= 64 // rank_bits
        suffix_array = np.argsort(keys)
        if prefix_len >= depth:
            return shard[suffix_array - 1], suffix_array
        ranks[suffix_array] = np.cumsum(changes(keys[suffix_array])) - 1
        rank_bits = max(8, (len(shard) - 1).bit_length())


def merge(
    transforms: Sequence[np.ndarray], depth: int, stride: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs without using the original text.

    Returns the merged order, as indices into the concatenated transforms, and the LCP length of
    each merged row with the previous row. Each pass extends all suffixes backwards by ``stride``
    bytes and stably sorts the interleave by those bytes, so lengths below ``depth`` are rounded
    down to a multiple of ``stride``. Suffixes are never compared directly.
    """
    bwt = np.concatenate(transforms)
    lf_mapping = np.empty(len(bwt), np.uint32)
    for offset, shard in zip(
        counts_to_offsets([len(shard) for shard in transforms]), transforms
    ):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = offset + np.arange(
            len(shard)
        )

    index_bits = len(bwt).bit_length()
    stride = min(stride, (64 - index_bits) // 8)
    indices = np.arange(len(bwt), dtype=np.uint32)
    order = indices
    interval_ids = np.zeros(len(bwt), np.uint32)
    lcp = np.zeros(len(bwt), np.min_scalar_type(depth))
    for prefix_len in range(0, depth, stride):
        step = min(stride, depth - prefix_len)
        if not prefix_len or step < stride:
            preceding_bytes, extended_rows = _walk_lf_mapping(bwt, lf_mapping, step)
            preceding_bytes <<= index_bits
        sort_keys = preceding_bytes.take(order)
        sort_keys |= indices
        sort_keys.sort()
        source_indices = (sort_keys & (1 << index_bits) - 1).view(np.int64)
        sort_keys >>= index_bits
        is_interval_start = changes(sort_keys) | changes(
            interval_ids.take(source_indices)
        )
        order = extended_rows.take(order.take(source_indices))
        interval_ids = np.cumsum(is_interval_start, dtype=np.uint32)
        lcp += ~is_interval_start * lcp.dtype.type(step)
    return order, lcp


def _walk_lf_mapping(
    bwt: np.ndarray, lf_mapping: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``steps`` bytes preceding each row's suffix and the row that starts with them."""
    preceding_bytes = bwt.astype(np.uint64)
    rows = lf_mapping
    for step in range(1, steps):
        preceding_bytes |= bwt.take(rows).astype(np.uint64) << 8 * step
        rows = lf_mapping.take(rows)
    return preceding_bytes, rows
