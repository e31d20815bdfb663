"""Compute the corpus-wide document frequency of every hash in each document.

Documents are partitioned into blocks of bounded size. Each block emits one partial count per
distinct hash, so even a hash found in a third of the corpus costs one entry per block. Entries of
about five bytes each are packed into binary batches, shuffled and summed by bucket, and the totals
are joined back to the blocks. The texts are shuffled once; Spark reuses that exchange wherever a
plan reads the blocks again.

Hashes are truncated for the shuffle, so frequencies can be overestimated but never underestimated,
and all documents with a given hash see the same frequency. This suits filters that cannot allow
false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from emberscope.llm.arrays import (
    changes,
    expand_counts,
    mix64,
    pack_binary,
    unpack_binary,
)
from emberscope.llm.corpus import ROW_KEY, select_keyed_texts

MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64

_PARTIAL_COUNTS_SCHEMA = (
    "bucket int, block int, slot long, fingerprints binary, counts binary, tags binary"
)
_GLOBAL_COUNTS_SCHEMA = "block int, slot long, tallies binary"
_FREQUENCY_DTYPE = np.dtype([("holders", "<u4"), ("group", "<u4")])


@dataclass(frozen=True)
class BlockHashes:
    """A block's 64-bit hash ``values`` and the ascending indices of their source ``rows``.

    ``tags`` are small integers shared by hashes that should be assigned to the same group.
    """

    values: np.ndarray
    rows: np.ndarray
    tags: np.ndarray


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows of ``doc_id``, ``digest`` and ``text``, totalling ``size`` bytes in ``count`` blocks."""

    rows: DataFrame
    size: int
    count: int

    def meet(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` by block and apply ``func`` to each pair of tables.

        Each block is sorted by row key first, so its row order is deterministic.
        """
        cogrouped = self.rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: func(_sort_by_row_key(left), right), schema
        )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int | None = None
) -> DocumentBlocks:
    """Hash-partition documents evenly into blocks. Duplicate texts are spread like other rows.

    Every block sends one batch to every bucket. To avoid tiny batches, the default block size
    grows with the square root of the corpus size, from 4 MB up to 64 MB.
    """
    keyed_texts = select_keyed_texts(docs)
    total_bytes = (
        keyed_texts.select(
            F.sum(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    default_block_bytes = min(
        max(math.isqrt(512 * total_bytes), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    block_bytes = block_bytes or default_block_bytes
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = pmod(xxhash64(*ROW_KEY), lit(num_blocks)).cast("int")
    return DocumentBlocks(
        keyed_texts.withColumn("block", block_id), total_bytes, num_blocks
    )


def map_blocks_with_frequencies(
    blocks: DocumentBlocks,
    hash_texts: Callable[[pa.Array], BlockHashes],
    func: Callable[[pa.Table, BlockHashes, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block, its hashes from ``hash_texts``, and their frequency records.

    A record has ``holders``, the number of documents containing the hash, and, if that exceeds
    one, a ``group`` id derived from one of those documents. Hashes that occur in the same documents
    with the same tags share a group, which limits fan-out when shuffling by group.
    """
    num_buckets = math.ceil(blocks.count / 2)

    def compute_partial_counts(block: pa.Table) -> pa.Table:
        texts = _sort_by_row_key(block)["text"].combine_chunks()
        return _report(block["block"][0], hash_texts(texts), num_buckets)

    def apply_with_frequencies(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        hashes = hash_texts(block["text"].combine_chunks())
        return func(block, hashes, _lookup_frequencies(hashes, global_counts))

    partial_counts = blocks.rows.groupBy("block").applyInArrow(
        compute_partial_counts, _PARTIAL_COUNTS_SCHEMA
    )
    return blocks.meet(
        partial_counts.groupBy("bucket").applyInArrow(
            _aggregate_bucket, _GLOBAL_COUNTS_SCHEMA
        ),
        apply_with_frequencies,
        schema,
    )


def _sort_by_row_key(block: pa.Table) -> pa.Table:
    return block.sort_by([(column, "ascending") for column in ROW_KEY])


def _report(block_id: pa.Scalar, hashes: BlockHashes, num_buckets: int) -> pa.Table:
    """Return partial counts for a block's sorted distinct hashes, batched by bucket.

    ``slot`` is the index of a batch's first hash among the sorted distinct hashes.
    """
    order = np.argsort(hashes.values, kind="stable")
    is_run_start = changes(hashes.values[order])
    run_starts = np.flatnonzero(is_run_start)
    counts = np.add.reduceat(
        is_run_start | changes(hashes.rows[order]), run_starts, dtype=np.int64
    )
    distinct_hashes = hashes.values[order[run_starts]]
    bucket_ids = ((distinct_hashes >> 32) * num_buckets >> 32).astype(np.int32)
    slots = np.flatnonzero(changes(bucket_ids))
    offsets = np.append(slots, len(distinct_hashes))
    return pa.table(
        {
            "bucket": bucket_ids[slots],
            "block": pa.repeat(block_id, len(slots)),
            "slot": slots,
            "fingerprints": pack_binary(distinct_hashes.astype("<u4"), offsets),
            "counts": pack_binary(np.minimum(counts, 0xFFFF).astype("<u2"), offsets),
            "tags": pack_binary(
                hashes.tags[order[run_starts]].astype(np.uint8), offsets
            ),
        }
    )


def _aggregate_bucket(reports: pa.Table) -> pa.Table:
    """Sum the partial counts for one bucket, omitting batches with no shared hashes."""
    fingerprints, offsets = unpack_binary(reports["fingerprints"], "<u4")
    keys = np.sort(
        fingerprints.astype(np.uint64) << 32 | np.arange(offsets[-1], dtype=np.uint64)
    )
    order = (keys & 0xFFFFFFFF).view(np.int64)
    run_starts = np.flatnonzero(changes(keys >> 32))
    block_ids = np.repeat(
        reports["block"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    group_ids = mix64(block_ids << 8 | unpack_binary(reports["tags"])[0]).astype(
        np.uint32
    )

    doc_counts = np.add.reduceat(
        unpack_binary(reports["counts"], "<u2")[0][order], run_starts, dtype=np.int64
    )
    totals = np.empty(len(run_starts), _FREQUENCY_DTYPE)
    totals["holders"] = np.minimum(doc_counts, 0xFFFFFFFF)
    totals["group"] = np.where(
        doc_counts > 1, np.minimum.reduceat(group_ids[order], run_starts), 0
    )
    frequencies = np.empty(len(order), _FREQUENCY_DTYPE)
    frequencies[order] = np.repeat(totals, np.diff(run_starts, append=len(order)))
    global_counts = reports.select(["block", "slot"]).append_column(
        "tallies", pack_binary(frequencies, offsets)
    )
    return global_counts.filter(
        np.logical_or.reduceat(frequencies["holders"] > 1, offsets[:-1])
    )


def _lookup_frequencies(hashes: BlockHashes, global_counts: pa.Table) -> np.ndarray:
    distinct_hashes, slots = np.unique(hashes.values, return_inverse=True)
    frequencies = np.ones(len(distinct_hashes), _FREQUENCY_DTYPE)
    global_frequencies, offsets = unpack_binary(
        global_counts["tallies"], _FREQUENCY_DTYPE
    )
    batch_indices, entry_indices = expand_counts(np.diff(offsets))
    frequencies[global_counts["slot"].to_numpy()[batch_indices] + entry_indices] = (
        global_frequencies
    )
    return frequencies[slots]
