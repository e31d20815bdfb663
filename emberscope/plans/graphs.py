"""Distributed connected components and multi-source shortest paths.

Both avoid running one Spark job per edge of a long chain: connected components uses
chunk-wise graph contraction, and the shortest path search uses pointer jumping.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from emberscope.plans.joins import hash_salt, lookup_join, salted_lookup_join
from emberscope.plans.staging import materialize, stage_as_table

EDGES_PER_PIECE = 500_000


class _UnionFind:
    """Union-find that uses the smallest node of each set as its root."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, node):
        parent = self.parent
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def link(self, node, other) -> None:
        min_root, max_root = sorted((self.root(node), self.root(other)))
        self.parent[max_root] = min_root


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    while chunk := list(itertools.islice(edges, EDGES_PER_PIECE)):
        forest = _UnionFind()
        for rank_a, a, rank_b, b in chunk:
            forest.link((rank_a, a), (rank_b, b))
        nodes, ranks, roots = zip(
            *((node[1], *forest.root(node)) for node in forest.parent)
        )
        yield pa.RecordBatch.from_pydict({"node": nodes, "rank": ranks, "root": roots})


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` has string columns ``a`` and ``b``. Each chunk of edges is contracted to its local
    roots. Nodes shared between chunks link those roots into a smaller graph, which is solved
    recursively. Roots are chosen by a hash that is reseeded at each level, so the graph is
    expected to shrink by a constant factor each time.
    """
    ranked_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .selectExpr(
            f"xxhash64({seed}, a) AS rank_a", "a", f"xxhash64({seed}, b) AS rank_b", "b"
        )
    )
    node_roots = materialize(
        ranked_edges.mapInArrow(
            _find_local_roots, "node string, rank bigint, root string"
        ).groupBy("node")
        # collect_set is bounded: a node has at most one root per chunk, regardless of its degree.
        .agg(
            expr("min_by(root, struct(rank, root)) AS root"),
            expr("collect_set(root) AS roots"),
        )
    )
    root_edges = node_roots.filter("size(roots) > 1").selectExpr(
        "root AS a", "explode(roots) AS b"
    )
    if root_edges.isEmpty():
        return node_roots.selectExpr("node", "root AS component")
    components = connected_components(root_edges, seed + 1).withColumnRenamed(
        "node", "root"
    )
    return lookup_join(
        node_roots.drop("roots"), components, ["root"], hash_salt("node")
    ).selectExpr("node", "coalesce(component, root) AS component")


def _init_search_state(nodes: DataFrame) -> DataFrame:
    """Initialize the search, setting each non-source ``ancestor`` to one predecessor, if any."""
    writers = (
        nodes.selectExpr("node", "explode(outputs) AS channel")
        .groupBy("channel")
        .agg(expr("min(node) AS low"), expr("max(node) AS high"))
    )
    readers = nodes.filter("NOT is_source").selectExpr(
        "node", "explode(inputs) AS channel"
    )
    predecessors = salted_lookup_join(
        readers, writers, ["channel"], hash_salt("node"), "inner"
    )
    ancestor_agg = expr("min(nullif(if(low = node, high, low), node)) AS ancestor")
    return nodes.join(
        predecessors.groupBy("node").agg(ancestor_agg), "node", "left"
    ).selectExpr(
        "node",
        "inputs",
        "outputs",
        "if(is_source, named_struct('hops', 0L, 'source', node), NULL) AS best",
        "is_source AS changed",
        "ancestor",
    )


def _relax_paths(state: DataFrame, stride: int | None) -> DataFrame:
    """Relax each node's shortest path via its inputs and its ancestor ``stride`` hops upstream."""

    def build_candidate_sql(hops: int) -> str:
        path_sql = f"named_struct('hops', best.hops + {hops}, 'source', best.source)"
        return f"if(best IS NULL, NULL, {path_sql}) AS offer"

    def explode_channels(df: DataFrame, channels_col: str, value_sql: str) -> DataFrame:
        return df.selectExpr(
            f"explode({channels_col}) AS name", "false AS is_node", value_sql
        )

    requests = explode_channels(state, "inputs", "node")
    candidates = explode_channels(
        state.filter("changed"), "outputs", build_candidate_sql(1)
    )
    candidates = candidates.withColumn("beyond", lit(None).cast("string"))
    if stride:
        requests = requests.union(state.selectExpr("ancestor", "true", "node").dropna())
        candidates = candidates.union(
            state.selectExpr("node", "true", build_candidate_sql(stride), "ancestor")
        )
    join_keys = ["name", "is_node"]
    min_aggs = [expr(f"min({x}) AS {x}") for x in ("offer", "beyond")]
    candidates = candidates.groupBy(join_keys).agg(*min_aggs)
    updates = salted_lookup_join(
        requests, candidates, join_keys, hash_salt("node"), "inner"
    )
    return state.join(
        updates.groupBy("node").agg(*min_aggs).hint("merge"), "node", "left"
    ).selectExpr(
        "node",
        "inputs",
        "outputs",
        "least(best, offer) AS best",
        "NOT least(best, offer) <=> best AS changed",
        "beyond AS ancestor",
    )


def reach(nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``nodes`` has a string ``node``, ``is_source``, and the string arrays ``inputs`` and
    ``outputs``. An edge runs from A to B if A's outputs share a channel with B's inputs; the
    edge list is never materialized. Ties are broken by the smallest source.

    In each iteration, updated nodes propagate their paths to their output channels, until
    convergence. Each node also keeps an ancestor pointer whose stride doubles every iteration
    (pointer jumping), so a chain of length n takes O(log n) iterations.
    """
    nodes = materialize(nodes)
    state = stage_as_table(_init_search_state(nodes))
    num_nodes = nodes.count()
    for iteration in itertools.count():
        if state.filter("changed").isEmpty():
            return state.filter("best IS NOT NULL").select("node", "best.*")
        stride = 1 << iteration if iteration < num_nodes.bit_length() else None
        # A checkpoint would retain the optimizer's size estimate, which each self-join multiplies.
        state = stage_as_table(_relax_paths(state, stride))
