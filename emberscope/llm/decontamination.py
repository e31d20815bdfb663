"""Benchmark decontamination as a prefix-filtered set join.

A benchmark window is represented as a set of word shingles with their offsets. A document span
missing at most ``m`` of them must contain one of any ``m + 1``, so only the ``m + 1`` rarest are
joined with the corpus. Frequencies are computed over all documents. Each matching shingle gives a
candidate position; if the window fits in the document there, containment is verified on the words.

The join strategy depends on the size of the benchmark. A small one is broadcast as a
:mod:`.window_index`, and a large one uses the shuffle join in :mod:`.window_join`. Both strategies
return the same rows and scan the corpus twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from emberscope.llm.corpus import select_keyed_texts, exclude_documents
from emberscope.llm.texts import text_or_empty
from emberscope.llm.window_index import overlap_by_index
from emberscope.llm.window_join import overlap_by_join

LARGEST_INDEXED_BYTES = 4 << 20


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    containment: float = 1.0,
    percent: float = 5,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Words
    are runs of digits, ASCII letters in either case and non-ASCII characters. A match requires at
    least a ``containment`` fraction of the window's shingles at their expected offsets; values
    below 1 allow approximate matches.

    Returns ``doc_id``, ``digest``, ``n_words``, the maximal matching ``spans`` as half-open word
    ranges, the sorted ``item_ids`` as strings, the matched word count ``n_hit``, and
    ``contaminated``: true if ``n_hit`` is positive and at least ``percent`` percent of ``n_words``.

    Null text is treated as empty. Duplicate rows are deduplicated, but rows that share only an id
    (including null) stay separate. Benchmark rows with the same ``item_id`` count as one item, and
    a null ``item_id`` is treated as an empty string.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window must be positive, and containment above 0 and at most 1"
        )
    items = benchmark.select(
        *(text_or_empty(name).alias(name) for name in ("item_id", "text"))
    )
    benchmark_bytes = (
        items.selectExpr(
            "sum(8L + octet_length(item_id) + octet_length(text))"
        ).first()[0]
        or 0
    )
    find_overlap = (
        overlap_by_index
        if benchmark_bytes <= LARGEST_INDEXED_BYTES
        else overlap_by_join
    )
    hit_count = expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    overlaps = find_overlap(
        select_keyed_texts(docs), items, window, containment
    ).distinct()
    return overlaps.withColumn("n_hit", hit_count).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by :func:`find_benchmark_overlap`, preserving all columns."""
    return exclude_documents(
        docs, find_benchmark_overlap(docs, benchmark, **options).filter("contaminated")
    )
