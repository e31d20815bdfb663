"""Exact top-k search, pruned using means and standard deviations of progressively finer segments.

On a segment of ``w`` components, the squared distance between two vectors is at least
``w * (mean_diff**2 + std_diff**2)`` (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm
by nonlinear embedding", 2012). Given their norms, this is equivalent to an upper bound on their
inner product. A pair is pruned once a bound shows that it cannot beat the query's current k-th best
score. Candidates that pass the finest level are scored exactly with integer arithmetic.

Queries and rows are hash-partitioned into blocks of bounded size. Each task searches one row block
for one query block, and only its top k results per query are shuffled to the final ranking.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from emberscope.llm.arrays import changes, expand_counts

ROW_BLOCK_VALUES = 2 << 20
QUERY_BLOCK_VALUES = 1 << 20
SEGMENT_COUNTS = (1, 4, 16, 64, 256)

_QUERY_TILE = 128
_ROW_TILE = 2048
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if null or not finite."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(~isnan(x) & (F.abs(x) != math.inf), floor(x * scale)),
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 5, metric: str = "inner_product"
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of each query's top ``k``.

    Both inputs have ``vec_id`` and an integer array ``vector``; see :func:`quantize`. The score is
    the ``inner_product``, or for ``euclidean`` the negated squared distance. Ties go to the smaller
    id, and a query never matches the row with its own id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and scores that overflow int64 are clamped.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError("k must be positive, and metric inner_product or euclidean")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    (query_count, query_width), (row_count, row_width) = (
        df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
        for df in (queries, vectors)
    )
    width = max(query_width, row_width, 1)
    n_blocks = {
        "query_block": max(
            math.ceil(query_count * (width + k) / QUERY_BLOCK_VALUES), 1
        ),
        "row_block": max(math.ceil(row_count * width / ROW_BLOCK_VALUES), parallelism),
    }

    def group_by_block(df: DataFrame, hash_col: str, explode_col: str):
        valid_df = df.filter(
            "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        )
        return (
            valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.max(col("vector").cast("array<long>")).alias("vector"))
            .withColumn(
                hash_col, pmod(xxhash64("vec_id"), lit(n_blocks[hash_col])).cast("int")
            )
            .withColumn(
                explode_col, explode(sequence(lit(0), lit(n_blocks[explode_col] - 1)))
            )
            .groupBy(*n_blocks)
        )

    def search_block(query_block: pa.Table, rows: pa.Table) -> pa.Table:
        return BlockSearch(
            Vectors.of(query_block, width), Vectors.of(rows, width), k, metric
        ).run()

    block_pairs = group_by_block(queries, "query_block", "row_block").cogroup(
        group_by_block(vectors, "row_block", "query_block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        block_pairs.applyInArrow(search_block, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def segment_statistics(values: np.ndarray, n_segments: int) -> np.ndarray:
    """Compute each row's per-segment mean and standard deviation, scaled by sqrt(segment length).

    The result preserves row norms, and its inner products are upper bounds on those of the rows.
    """
    segments = (
        seg * math.sqrt(seg.shape[1])
        for seg in np.array_split(values, n_segments, axis=1)
    )
    return np.column_stack(
        [stat(seg, axis=1) for seg in segments for stat in (np.mean, np.std)]
    )


@dataclass(frozen=True)
class Vectors:
    """Vectors in ascending id order. The finest of the ``levels`` has one segment per component."""

    ids: np.ndarray
    exact: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Vectors:
        """Build from the ``vec_id`` and ``vector`` columns, zero-padding vectors to ``width``."""
        table = table.sort_by("vec_id")
        int_values = np.zeros((len(table), width), np.int64)
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        int_values[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        )
        values = int_values.astype(float)
        coarse = [
            segment_statistics(values, n) for n in SEGMENT_COUNTS if 4 * n <= width
        ]
        return cls(
            table["vec_id"].to_numpy(),
            int_values,
            (values**2).sum(axis=1),
            [*coarse, values],
        )


@dataclass
class BlockSearch:
    """Top-k search of one row block for one query block. ``scored`` counts pairs scored exactly."""

    queries: Vectors
    rows: Vectors
    k: int
    metric: str
    scored: int = 0

    def run(self) -> pa.Table:
        """Return ``query_id``, ``vec_id`` and ``score`` of each query's top k in this block."""
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(self.queries.ids), _QUERY_TILE):
            results.append(
                self._search(np.arange(len(self.queries.ids))[start:][:_QUERY_TILE])
            )
        query, row, score = np.hstack(results)
        columns = [self.queries.ids[query], self.rows.ids[row], score]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _search(self, queries: np.ndarray) -> np.ndarray:
        """Scan the rows in tiles, starting small to establish a pruning threshold early."""
        best = np.empty((3, 0), np.int64)
        thresholds = np.full(len(queries), -np.inf)
        start = 0
        while start < len(self.rows.ids):
            stop = min(start + min(start + self.k + 1, _ROW_TILE), len(self.rows.ids))
            query, row = self._survivors(queries, np.arange(start, stop), thresholds)
            best = np.hstack([best, [query, row, self._exact(query, row)]])
            best = best[:, np.lexsort([best[1], ~best[2], best[0]])]
            ranks = expand_counts(
                np.diff(np.flatnonzero(changes(best[0])), append=best.shape[1])
            )[1]
            query, _, score = best[:, ranks == self.k - 1]
            thresholds[query - queries[0]] = score
            best, start = best[:, ranks < self.k], stop
        return best

    def _survivors(self, queries: np.ndarray, rows: np.ndarray, thresholds: np.ndarray):
        sq_norms = self.queries.squares[queries, None] + self.rows.squares[rows]
        # Later rows lose ties, so they must score at least 1 higher. The margin covers rounding.
        cutoffs = (
            thresholds[:, None] + 0.5 - 1e-9 * (sq_norms + np.abs(thresholds)[:, None])
        )
        if self.metric == "euclidean":
            cutoffs = (cutoffs + sq_norms) / 2
        is_candidate = self.queries.ids[queries, None] != self.rows.ids[rows]
        for query_vecs, row_vecs in zip(self.queries.levels, self.rows.levels):
            query_vecs = query_vecs[queries]
            row_vecs = row_vecs[rows]
            # While many candidates remain, a dense matrix product is cheaper than gathering them.
            if 32 * np.count_nonzero(is_candidate) > is_candidate.size:
                is_candidate &= query_vecs @ row_vecs.T >= cutoffs
            else:
                query, row = np.nonzero(is_candidate)
                bounds = np.einsum("ij,ij->i", query_vecs[query], row_vecs[row])
                is_candidate[query, row] = bounds >= cutoffs[query, row]
        query, row = np.nonzero(is_candidate)
        return queries[query], rows[row]

    def _exact(self, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        self.scored += len(query)
        scores = np.empty(len(query), np.int64)
        for start in range(0, len(query), _ROW_TILE):
            chunk = slice(start, start + _ROW_TILE)
            query_vecs = self.queries.exact[query[chunk]]
            row_vecs = self.rows.exact[row[chunk]]
            exact = self._score(query_vecs, row_vecs)
            approx = self._score(query_vecs.astype(float), row_vecs)
            # Integer overflow wraps silently, so detect it by comparing with the float result.
            overflowed = np.abs(approx - exact) > 2.0**62
            scores[chunk] = np.where(
                overflowed,
                np.where(approx > 0, _INT64_INFO.max, _INT64_INFO.min),
                exact,
            )
        return scores

    def _score(self, query_vecs: np.ndarray, row_vecs: np.ndarray) -> np.ndarray:
        if self.metric == "euclidean":
            return -((query_vecs - row_vecs) ** 2).sum(axis=1)
        return np.einsum("ij,ij->i", query_vecs, row_vecs)
