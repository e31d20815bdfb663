"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree partitions the space into cells with similar point counts. Each point first searches
its own cell to bound the search radius, then only the other cells within that radius. Each task
repeats these two steps on much smaller leaf cells to avoid an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberscope.plans.staging import materialize, repartition_across_cores

POINTS_PER_CELL = 4096
POINTS_PER_LEAF = 64
MOST_CELLS = 32_768
SAMPLES_PER_CELL = 16


class KDPartitioner:
    """A balanced k-d tree spatial partitioner, fitted to a set of points."""

    def __init__(self, points: np.ndarray, cells: float):
        self.levels = int(np.ceil(np.log2(max(cells, 1))))
        self.first_cell = 1 << self.levels
        self.axis = np.zeros(self.first_cell, np.int8)
        self.cut = np.zeros(self.first_cell)
        self._fit(1, points)

    def _fit(self, node: int, points: np.ndarray) -> None:
        if node < self.first_cell and len(points):
            self.axis[node] = axis = np.argmax(points.var(axis=0))
            values = np.sort(points[:, axis])
            # If the median equals the minimum, split at the next value to avoid an empty side.
            first_above_min = min(
                np.searchsorted(values, values[0], "right"), len(values) - 1
            )
            self.cut[node] = threshold = values[max(len(values) // 2, first_above_min)]
            self._fit(2 * node, points[points[:, axis] < threshold])
            self._fit(2 * node + 1, points[points[:, axis] >= threshold])

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        node = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.levels):
            node = 2 * node + (points[rows, self.axis[node]] >= self.cut[node])
        return node - self.first_cell

    def cells_near(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of points at a squared distance below ``sq_radii``."""
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, rows, offsets = stack.pop()
            if node >= self.first_cell:
                yield node - self.first_cell, rows
                continue
            axis = self.axis[node]
            split_offset = points[rows, axis] - self.cut[node]
            for child, offset in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_offsets = offsets.copy()
                child_offsets[:, axis] = np.maximum(offsets[:, axis], offset)
                in_radius = (
                    np.einsum("ij,ij->i", child_offsets, child_offsets) < sq_radii[rows]
                )
                if in_radius.any():
                    stack.append((child, rows[in_radius], child_offsets[in_radius]))


def _group_indices_by_cell(cells: np.ndarray, num_cells: int) -> list[np.ndarray]:
    order = np.argsort(cells, kind="stable")
    return np.split(order, np.searchsorted(cells[order], np.arange(1, num_cells)))


def _search(
    queries: np.ndarray, points: np.ndarray, k: int, sq_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each query's ``k`` nearest points.

    ``sq_radii`` holds each query's squared search radius. It is reduced in place as
    neighbours are found.
    """
    tree = KDPartitioner(points, len(points) / POINTS_PER_LEAF)
    leaf_members = _group_indices_by_cell(tree.cell_of(points), tree.first_cell)
    best_sq_dists = np.full((len(queries), k), np.inf)
    best_indices = np.zeros((len(queries), k), np.int64)

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        offsets = queries[rows, None] - points[leaf_members[leaf]]
        sq_dists = np.hstack(
            [best_sq_dists[rows], np.einsum("ijk,ijk->ij", offsets, offsets)]
        )
        indices = np.hstack(
            [best_indices[rows], np.tile(leaf_members[leaf], (len(rows), 1))]
        )
        nearest = np.argsort(sq_dists, axis=1)[:, :k]
        best_sq_dists[rows] = np.take_along_axis(sq_dists, nearest, axis=1)
        best_indices[rows] = np.take_along_axis(indices, nearest, axis=1)
        sq_radii[rows] = np.minimum(sq_radii[rows], best_sq_dists[rows, -1])

    query_leaves = tree.cell_of(queries)
    for leaf, rows in enumerate(_group_indices_by_cell(query_leaves, tree.first_cell)):
        search_leaf(leaf, rows)
    for leaf, rows in tree.cells_near(queries, sq_radii):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return best_sq_dists, best_indices


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([points]).combine_chunks().flatten()
    return flat.to_numpy().reshape(len(points), -1)


def _search_cell(
    queries: pa.Table, cell_points: pa.Table, k: int, sq_radii: np.ndarray
) -> pa.Table:
    """Return each query ``point`` with its nearest neighbours in ``cell_points`` as ``found``."""
    sq_dists, indices = _search(
        _to_matrix(queries["point"]), _to_matrix(cell_points["point"]), k, sq_radii
    )
    is_valid = np.isfinite(sq_dists)
    neighbours = pa.StructArray.from_arrays(
        [
            np.sqrt(sq_dists[is_valid]),
            cell_points["id"].combine_chunks().take(indices[is_valid]),
        ],
        names=["distance", "id"],
    )
    offsets = pa.array(np.append(0, is_valid.sum(axis=1).cumsum()), pa.int32())
    return pa.table(
        {
            "point": queries["point"],
            "found": pa.ListArray.from_arrays(offsets, neighbours),
        }
    )


def _fit_partitioner(points: DataFrame) -> KDPartitioner:
    num_points = points.count()
    num_cells = min(num_points / POINTS_PER_CELL, MOST_CELLS)
    if num_cells <= 1:
        return KDPartitioner(np.empty((0, 0)), 1)
    fraction = min(1.0, max(SAMPLES_PER_CELL * num_cells, 2048) / num_points)
    return KDPartitioner(
        _to_matrix(points.sample(fraction, seed=0).select("point").toArrow()[0]),
        num_cells,
    )


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return each ``point`` with its ``k`` ``nearest`` neighbours as (distance, id) structs.

    ``points`` has distinct ``point`` arrays of doubles and an ``id`` of any type. Each point
    is its own first neighbour.
    """
    points = materialize(points)
    partitioner = _fit_partitioner(points)
    id_type = points.schema["id"].dataType.simpleString()
    result_schema = (
        f"point array<double>, found array<struct<distance: double, id: {id_type} > >"
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(partitioner.cell_of(_to_matrix(batch["point"])))
            )

    def search_own_cell(key: tuple, cell_points: pa.Table) -> pa.Table:
        sq_radii = np.full(len(cell_points), np.inf)
        results = _search_cell(cell_points, cell_points, k, sq_radii)
        other_cells: list[list[int]] = [[] for _ in sq_radii]
        for cell, rows in partitioner.cells_near(
            _to_matrix(cell_points["point"]), sq_radii
        ):
            if cell != key[0].as_py():
                for row in rows:
                    other_cells[row].append(cell)
        return results.append_column("reach", pa.array(sq_radii)).append_column(
            "other_cells", pa.array(other_cells, pa.list_(pa.int64()))
        )

    def search_other_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        if not len(queries) or not len(cell_points):
            return pa.table({})
        return _search_cell(queries, cell_points, k, queries["reach"].to_numpy().copy())

    with_cells = points.select("point", "id").mapInArrow(
        assign_cells, f"point array<double>, id {id_type}, cell bigint"
    )
    cells = repartition_across_cores(with_cells, "cell").groupBy("cell")
    own_cell_results = materialize(
        cells.applyInArrow(
            search_own_cell, f"{result_schema}, reach double, other_cells array<bigint>"
        )
    )
    cross_cell_queries = own_cell_results.selectExpr(
        "point", "reach", "explode(other_cells) AS cell"
    )
    cogrouped = (
        repartition_across_cores(cross_cell_queries, "cell")
        .groupBy("cell")
        .cogroup(cells)
    )
    cross_cell_results = cogrouped.applyInArrow(search_other_cell, result_schema)
    return (
        own_cell_results.select("point", "found")
        .unionByName(cross_cell_results)
        .groupBy("point")
        .agg(
            expr(f"slice(sort_array(flatten(collect_list(found))), 1, {k}) AS nearest")
        )
    )
