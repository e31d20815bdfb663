"""Exact Jaccard self-join on word shingles, and near-duplicate removal built on it.

Candidates are generated by prefix filtering: two similar texts must share one of their rarest
shingles. Each text is routed to the few candidate *groups* keyed by those shingles, or skipped if
its rarest shingles are all unique. Exact duplicates are collapsed first. Groups are split into
bounded *work units*, where a T-occurrence search finds the texts with the required overlap. A work
unit emits at most one row per text rather than every matching pair.

A group too large for one work unit is first searched over a ring of adjacent partitions, which
clusters large sets of near duplicates at linear cost. Only texts outside the group's largest
cluster are then compared with the whole group, so no match that could change a cluster is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from emberscope.llm.arrays import counts_to_offsets
from emberscope.llm.census import (
    BlockHashes,
    partition_into_blocks,
    map_blocks_with_frequencies,
)
from emberscope.llm.corpus import ROW_KEY, select_keyed_rows, exclude_documents
from emberscope.llm.divide_skip import InvertedIndex
from emberscope.llm.texts import byte_classes, shingle_sets, slice_by_bytes, split_words
from emberscope.plans.graphs import connected_components
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.staging import (
    materialize,
    repartition_across_cores,
    stage_as_table,
)

# A work unit spans at most two partitions. A text's weight is its shingle count plus a fixed overhead.
PART_WEIGHT = 500_000
_TEXT_WEIGHT = 200

_WORD_BYTE_CLASSES = byte_classes(rb"[^\x20\x09-\x0D]")
_ROUTED_SCHEMA = "doc_id long, digest string, size long, shared long, groups array<long>, text string"
_WORK_UNIT_KEY = ["group", "low", "high"]
_MATCH_SCHEMA = pa.schema(
    {"digest": pa.string(), "root": pa.string(), "links": pa.int64()}
)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_bytes: int | None = None,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets meet a Jaccard ``threshold``.

    Text is split on ASCII whitespace and ASCII-lowercased, and shingles are compared by 64-bit
    hash. Returns ``doc_id``, ``digest``, ``n_shingles``, ``component_id`` (the minimum id in the
    connected component) and ``is_first`` (true for that document) for every row. ``count_links``
    adds ``n_links``, the number of other rows that each row matches, at a cost that grows with the
    number of matches between distinct texts.

    A text shorter than ``width`` words forms one shingle. Null or blank texts match nothing.
    Duplicate rows get the same result, rows that share only an id are evaluated independently,
    and null ids sort last.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    criterion = _JaccardCriterion(
        width, *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    blocks = partition_into_blocks(docs, block_bytes)
    routed = stage_as_table(
        map_blocks_with_frequencies(
            blocks, criterion.hashes, criterion.route, _ROUTED_SCHEMA
        )
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    texts = stage_as_table(
        routed.filter("text IS NOT NULL")
        .groupBy("digest", "size", "shared", "groups", "text")
        .agg(count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    )
    matches = _search_groups(texts, criterion, count_links)

    clustered = _assign_clusters(
        texts.select("digest", "copies", sort_key.alias("place")), matches
    )
    representatives = clustered.groupBy("class").agg(F.min("place").alias("first"))
    cluster_lookup = lookup_join(
        clustered, representatives, ["class"], hash_salt("digest")
    ).drop("class", "place")
    columns = [
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "first IS NULL OR (first.doc_id <=> doc_id AND first.digest = digest) AS is_first",
    ]
    if count_links:
        link_counts = matches.groupBy("digest").agg(F.sum("links").alias("links"))
        cluster_lookup = cluster_lookup.join(link_counts, "digest", "left")
        columns.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
    joined = lookup_join(
        routed.select(*ROW_KEY, "size"), cluster_lookup, ["digest"], hash_salt("doc_id")
    )
    return joined.selectExpr(*ROW_KEY, *columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all columns, per cluster from :func:`cluster_near_duplicates`.

    Keeps a single copy of the row with the minimum id. Null and blank texts are all retained.
    """
    clusters = cluster_near_duplicates(docs, width, threshold)
    duplicates = materialize(
        clusters.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.filter("is_first").select(ROW_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = lookup_join(
        select_keyed_rows(docs), repeated_keys, ROW_KEY, None, "left_semi"
    )
    deduplicated = repeated_rows.groupBy(ROW_KEY).agg(
        expr("min_by(row, string(row)) AS row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


@dataclass(frozen=True)
class _JaccardCriterion:
    """Two shingle sets match if ``intersection / union >= above / below``."""

    width: int
    above: int
    below: int

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in slice_by_bytes(texts):
            words = split_words(pc.ascii_lower(texts[chunk]), _WORD_BYTE_CLASSES)
            yield from shingle_sets(words, self.width)

    def hashes(self, texts: pa.Array) -> BlockHashes:
        sets = list(self.sets(texts))
        rows = np.repeat(
            np.arange(len(sets), dtype=np.int32), [len(shingles) for shingles in sets]
        )
        return BlockHashes(np.concatenate(sets), rows, rows)

    def route(
        self, block: pa.Table, hashes: BlockHashes, frequencies: np.ndarray
    ) -> pa.Table:
        """Assign candidate groups from each text's rarest-shingle prefix, which any match overlaps."""
        sizes = np.bincount(hashes.rows, minlength=len(block))
        shared_counts = np.bincount(
            hashes.rows[frequencies["holders"] > 1], minlength=len(block)
        )
        min_overlap = -(-sizes * self.above // self.below)
        is_candidate = (sizes > 0) & (shared_counts >= min_overlap)
        offsets = counts_to_offsets(sizes)
        groups = [None] * len(block)
        for row in np.flatnonzero(is_candidate):
            row_freqs = frequencies[offsets[row] : offsets[row + 1]]
            prefix = row_freqs[
                np.argsort(row_freqs["holders"], kind="stable")[
                    : sizes[row] - min_overlap[row] + 1
                ]
            ]
            groups[row] = sorted(set(prefix["group"][prefix["holders"] > 1].tolist()))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "digest": block["digest"],
                "size": sizes,
                "shared": shared_counts,
                "groups": pa.array(groups, pa.list_(pa.int64())),
                "text": pc.if_else(is_candidate, block["text"], None),
            }
        )

    def link(self, members: list[dict], count_links: bool) -> Iterator[dict]:
        """Yield the matched members of one work unit. ``members`` must be sorted by size."""
        index = InvertedIndex([member["set"] for member in members])
        group, low, high = itemgetter(*_WORK_UNIT_KEY)(members[0])
        partition_ids = np.array([member["part"] for member in members])
        root_by_cluster: dict = {}
        initial_roots = np.array(
            [
                root_by_cluster.setdefault(m["class"], row)
                for row, m in enumerate(members)
            ]
        )
        roots = initial_roots.copy()
        link_counts = np.zeros(len(members), np.int64)
        for row, member in enumerate(members):
            size_sums = index.sizes[:row] + index.sizes[row]
            min_overlap = -(-size_sums * self.above // (self.above + self.below))
            candidate_mask = bytearray(
                np.minimum(index.shared[:row], index.shared[row]) >= min_overlap
            )
            is_candidate = np.frombuffer(candidate_mask, bool)
            if low != high:
                is_candidate &= partition_ids[:row] != partition_ids[row]
            if not count_links:
                is_candidate &= roots[:row] != roots[row]
            for other in index.search(row, min_overlap, candidate_mask):
                roots[roots == roots[row]] = roots[other]
                if not count_links:
                    is_candidate &= roots[:row] != roots[row]
                elif (
                    min(set(member["groups"]) & set(members[other]["groups"])) == group
                ):
                    link_counts[row] += members[other]["copies"]
                    link_counts[other] += member["copies"]
        for row in np.flatnonzero((roots != initial_roots) | (link_counts > 0)):
            root = members[roots[row]]["digest"]
            yield {
                "digest": members[row]["digest"],
                "root": root,
                "links": link_counts[row],
            }


def _search_groups(
    texts: DataFrame, criterion: _JaccardCriterion, count_links: bool
) -> DataFrame:
    """Return matches as ``digest``, a ``root`` in the same cluster and a partial ``links`` count."""
    members = texts.selectExpr(
        "digest",
        "size",
        "shared",
        f"size + {_TEXT_WEIGHT} AS weight",
        "explode(groups) AS group",
    )
    group_stats = members.groupBy("group").agg(
        count("*").alias("count"),
        F.min("size").alias("least"),
        _partition_count(lit(True), "parts"),
    )
    members = lookup_join(
        members,
        group_stats.filter("count > 1"),
        ["group"],
        hash_salt("digest"),
        "inner",
    )
    members = members.filter(
        f"shared * {criterion.above + criterion.below} >= (size + least) * {criterion.above}"
    )
    singletons = members.withColumn("class", col("digest"))
    if count_links:
        partitioned = singletons.withColumns(
            {"open": col("parts"), "part": _hash_partition_id("parts")}
        )
        return _search_work_units(
            _assign_partition_pairs(partitioned), texts, criterion, True
        )

    adjacent_partitions = array(
        _hash_partition_id("parts"), (_hash_partition_id("parts") + 1) % col("parts")
    )
    ring = singletons.withColumn("part", explode(array_distinct(adjacent_partitions)))
    matches = _search_work_units(
        ring.selectExpr("*", "part AS low", "part AS high"), texts, criterion
    )
    # With three or fewer partitions, the ring pass has already compared every pair.
    large_groups = members.filter("parts > 3")
    if large_groups.isEmpty():
        return matches
    remaining = _assign_partition_pairs(
        _repartition_by_largest_cluster(
            materialize(_assign_clusters(large_groups, matches))
        )
    )
    return matches.union(_search_work_units(remaining, texts, criterion))


def _partition_count(condition: Column, name: str) -> Column:
    return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / PART_WEIGHT).alias(
        name
    )


def _hash_partition_id(parts: str) -> Column:
    return pmod(xxhash64("digest", "group"), col(parts))


def _repartition_by_largest_cluster(members: DataFrame) -> DataFrame:
    """Repartition each group with its largest cluster last, after ``open`` partitions for the rest."""
    cluster_weights = members.groupBy("group", "class").agg(
        F.sum("weight").alias("weight")
    )
    largest = cluster_weights.groupBy("group").agg(
        expr("max(struct(weight, class)).class AS largest")
    )
    members = lookup_join(members, largest, ["group"], hash_salt("digest"))
    in_largest = expr("class = largest")
    counts = members.groupBy("group").agg(
        _partition_count(~in_largest, "open"), _partition_count(in_largest, "closed")
    )
    partition_id = when(
        in_largest, col("open") + _hash_partition_id("closed")
    ).otherwise(_hash_partition_id("open"))
    unresolved = lookup_join(
        members, counts.filter("open > 0"), ["group"], hash_salt("digest"), "inner"
    )
    return unresolved.withColumns(
        {"part": partition_id, "parts": expr("open + closed")}
    )


def _assign_partition_pairs(members: DataFrame) -> DataFrame:
    """Create a work unit for each ``open`` partition and each partition pair that includes one."""
    partner_expr = "explode(sequence(0L, if(part < open, parts, open) - 1)) AS partner"
    return members.selectExpr("*", partner_expr).selectExpr(
        "*", "least(part, partner) AS low", "greatest(part, partner) AS high"
    )


def _search_work_units(
    assignments: DataFrame,
    texts: DataFrame,
    criterion: _JaccardCriterion,
    count_links: bool = False,
) -> DataFrame:
    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = batch.drop_columns("text").to_pylist()
            for row, shingles in zip(rows, criterion.sets(batch["text"])):
                yield row | {"set": shingles}

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = []
        for _, work_unit in groupby(iter_members(batches), itemgetter(*_WORK_UNIT_KEY)):
            matches += criterion.link(list(work_unit), count_links)
            if len(matches) > 10_000:
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)
                matches = []
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    rows = assignments.select(*_WORK_UNIT_KEY, "part", "class", "digest").join(
        texts.select("digest", "size", "groups", "copies", "text").hint("merge"),
        "digest",
    )
    sorted_rows = repartition_across_cores(rows, *_WORK_UNIT_KEY).sortWithinPartitions(
        *_WORK_UNIT_KEY, "size", "digest"
    )
    return materialize(
        sorted_rows.mapInArrow(
            search_partition, "digest string, root string, links long"
        )
    )


def _assign_clusters(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``class``, the representative digest of each text's connected component in ``found``."""
    components = connected_components(found.selectExpr("digest AS a", "root AS b"))
    joined = texts.join(
        components.withColumnRenamed("node", "digest"), "digest", "left"
    )
    return joined.withColumn("class", coalesce("component", "digest")).drop("component")
