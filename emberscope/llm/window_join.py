"""Prefix-filtered join for a benchmark of any size, implemented with shuffle joins.

The first pass over the corpus counts the benchmark's shingles to choose each window's prefix. The
second emits a *probe* for each occurrence of a prefix shingle: its position and surrounding words.
Only the probes are shuffled, salted so that a heavily duplicated passage is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from emberscope.llm.arrays import expand_counts, mix64, counts_to_offsets
from emberscope.llm.bloom import BloomFilter
from emberscope.llm.corpus import ROW_KEY
from emberscope.llm.texts import Words, sliced_arrow_udf, slice_by_bytes
from emberscope.llm.window_index import (
    SHINGLE_WORDS,
    split_normalized_words,
    required_shingles,
)
from emberscope.plans.joins import (
    hash_salt,
    join_null_safe,
    lookup_join,
    salted_lookup_join,
)
from emberscope.plans.staging import repartition_across_cores, stage_as_table

_PROBES_SCHEMA = (
    "n_words long, "
    "probes array<struct<shingle: long, place: long, origin: long, context: array<string>>>"
)


def overlap_by_join(
    rows: DataFrame, items: DataFrame, window: int, containment: float
) -> DataFrame:
    """Return the row key, ``n_words``, ``spans`` and ``item_ids`` of each row."""
    items = stage_as_table(_shingle_items(items, window))
    shingles = items.selectExpr("item", "posexplode(keys) AS (place, shingle)")
    width_rows = items.selectExpr("size(words) - size(keys) + 1").distinct().collect()
    widths = [width for (width,) in width_rows] or [SHINGLE_WORDS]

    count_scanner = _ShingleScanner(BloomFilter.of(shingles, "shingle"), widths, window)
    partial_counts = rows.select("text").mapInArrow(
        count_scanner.count, "shingle long, count long"
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    item_counts = (
        lookup_join(shingles, counts, ["shingle"], hash_salt("item"))
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(place, count))).count AS counts"))
    )
    with_counts = repartition_across_cores(items, "item").join(
        item_counts.hint("merge"), "item"
    )
    prefix_index = stage_as_table(_build_prefix_index(with_counts, window, containment))
    prefixes = stage_as_table(prefix_index.drop("item_id").distinct())
    window_items = prefix_index.select("window", "item_id").distinct()

    probe_scanner = _ShingleScanner(BloomFilter.of(prefixes, "shingle"), widths, window)
    doc_probes = rows.select(
        *ROW_KEY,
        sliced_arrow_udf(probe_scanner.probe, _PROBES_SCHEMA)("text").alias("probed"),
    )
    doc_probes = stage_as_table(doc_probes.select(*ROW_KEY, "probed.*"))
    matches = _aggregate_by_document(
        stage_as_table(_find_occurrences(doc_probes, prefixes)), window_items
    )
    return join_null_safe(
        doc_probes.drop("probes"), matches.hint("merge"), ROW_KEY, "left"
    ).selectExpr(
        *ROW_KEY,
        "n_words",
        "nvl(spans, array()) AS spans",
        "nvl(item_ids, array()) AS item_ids",
    )


def _shingle_items(items: DataFrame, window: int) -> DataFrame:
    """Return an ``item`` digest, ``item_id``, ``words`` and shingle ``keys`` for each item.

    Items with no words are dropped.
    """

    def shingle_texts(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        widths = np.clip(words.counts(), 1, min(window, SHINGLE_WORDS))
        shingle_counts = words.counts() - widths + 1
        row, pos = expand_counts(shingle_counts)
        keys = _hash_shingles(words.hashes(), words.offsets[row] + pos, widths[row])
        columns = [
            pa.ListArray.from_arrays(words.offsets, words.strings()),
            pa.ListArray.from_arrays(counts_to_offsets(shingle_counts), keys),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "keys"])

    digest = expr("unhex(left(sha2(sha2(text, 256) || item_id, 256), 32)) AS item")
    parts = sliced_arrow_udf(shingle_texts, "words array<string>, keys array<long>")(
        "text"
    ).alias("parts")
    shingled = (
        repartition_across_cores(items, "item_id", "text")
        .distinct()
        .select(digest, "item_id", parts)
    )
    return shingled.select("item", "item_id", "parts.*").filter("size(words) > 0")


def _build_prefix_index(items: DataFrame, window: int, containment: float) -> DataFrame:
    """Index each window by enough of its rarest shingles that any match must contain one.

    Prefix shingles that never occur in the corpus are dropped.
    """
    prefix_sql = """slice(sort_array(transform(sequence(0, size - 1), offset -> named_struct(
        'count', counts[start + offset], 'shingle', keys[start + offset], 'offset', offset
    ))), 1, size - required + 1)"""
    windows_sql = f"""transform(sequence(0, size(words) - length), start -> named_struct(
        'window', array_join(slice(words, start + 1, length), ' '), 'prefix', {prefix_sql}))"""
    return (
        items.selectExpr("*", f"least(size(words), {window}) AS length")
        .selectExpr("*", f"greatest(length - {SHINGLE_WORDS} + 1, 1) AS size")
        .withColumn(
            "required", lit(required_shingles(window, containment))[col("size")]
        )
        .selectExpr("item_id", "required", f"inline({windows_sql})")
        .selectExpr("item_id", "window", "required", "inline(prefix)")
        .filter("count > 0")
        .drop("count")
    )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the row key, ``window``, ``start`` and ``end`` of each in-bounds, verified match."""
    probes = doc_probes.selectExpr(*ROW_KEY, "n_words", "inline(probes)")
    text_window_sql = (
        "slice(context, int(greatest(start - origin, 0)) + 1, size(words))"
    )
    match_count_sql = f"""size(filter(
        sequence(1, greatest(size(words) - {SHINGLE_WORDS} + 1, 1)),
        at -> slice(stretch, at, {SHINGLE_WORDS}) = slice(words, at, {SHINGLE_WORDS})))"""
    return (
        salted_lookup_join(
            probes, prefixes, ["shingle"], hash_salt(*ROW_KEY, "place"), "inner"
        )
        .selectExpr("*", "split(window, ' ') AS words", "place - offset AS start")
        .selectExpr("*", "start + size(words) AS end")
        .filter("start >= 0 AND end <= n_words")
        .withColumn("stretch", expr(text_window_sql))
        .filter(f"{match_count_sql} >= required")
        .select(*ROW_KEY, "window", "start", "end")
    )


def _aggregate_by_document(
    occurrences: DataFrame, window_items: DataFrame
) -> DataFrame:
    """Return the merged ``spans`` and sorted ``item_ids`` of each document that has a match."""
    spans_sql = """zip_with(
        filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1),
        filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans"""
    spans = (
        occurrences.selectExpr(*ROW_KEY, "explode(sequence(start, end - 1)) AS word")
        .groupBy(ROW_KEY)
        .agg(expr("sort_array(collect_set(word)) AS hit"))
        .selectExpr(*ROW_KEY, spans_sql)
    )
    matched_windows = occurrences.select(*ROW_KEY, "window").distinct()
    item_ids = (
        salted_lookup_join(
            matched_windows, window_items, ["window"], hash_salt(*ROW_KEY), "inner"
        )
        .groupBy(ROW_KEY)
        .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    return join_null_safe(spans, item_ids.hint("merge"), ROW_KEY)


def _hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a signed hash of the ``widths`` words at each start position."""
    keys = np.zeros(len(starts), np.uint64)
    for i in range(SHINGLE_WORDS):
        keys = np.where(
            i < widths, mix64(keys + hashes.take(starts + i, mode="clip")), keys
        )
    return keys.view(np.int64)


@dataclass(frozen=True)
class _ShingleScanner:
    """Scans texts for shingles of the given ``widths`` that pass the ``wanted`` Bloom filter."""

    wanted: BloomFilter
    widths: list[int]
    window: int

    def find(self, words: Words) -> np.ndarray:
        """Return the text index, position and key of each candidate shingle, ordered by text."""
        hashes, candidates = words.hashes(), []
        for width in self.widths:
            row, pos = expand_counts(np.maximum(words.counts() - width + 1, 0))
            keys = _hash_shingles(hashes, words.offsets[row] + pos, width)
            candidates.append(np.stack([row, pos, keys])[:, self.wanted.may_hold(keys)])
        candidates = np.hstack(candidates)
        return candidates[:, np.argsort(candidates[0], kind="stable")]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                _, _, keys = self.find(split_normalized_words(batch["text"][chunk]))
                yield pa.record_batch(
                    [*np.unique(keys, return_counts=True)], ["shingle", "count"]
                )

    def probe(self, texts: pa.Array) -> pa.Array:
        """Return the word count and probes of each text.

        A probe's ``context`` starts at word ``origin`` and covers any window around the shingle.
        """
        words = split_normalized_words(texts)
        row, pos, keys = self.find(words)
        start = np.maximum(pos - self.window + 1, 0)
        lengths = np.minimum(pos + self.window, words.counts()[row]) - start
        probe_idx, offset = expand_counts(lengths)
        context = words.strings().take((words.offsets[row] + start)[probe_idx] + offset)
        columns = [
            keys,
            pos,
            start,
            pa.ListArray.from_arrays(counts_to_offsets(lengths), context),
        ]
        probes = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(row, minlength=len(texts))),
            pa.StructArray.from_arrays(
                columns, ["shingle", "place", "origin", "context"]
            ),
        )
        return pa.StructArray.from_arrays(
            [words.counts(), probes], ["n_words", "probes"]
        )
