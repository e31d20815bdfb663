import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from emberscope.llm import bloom, decontamination, queries
from emberscope.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_edge_case_ids,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, size=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[words[start : start + size]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(item_ids)
        ), contaminated


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def results(df):
    rows = df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated").collect()
    return Counter(
        (doc_id, n_words, n_hit, tuple(ids), flag)
        for doc_id, n_words, n_hit, ids, flag in rows
    )


@pytest.fixture(params=["index", "join"])
def either_way(request, monkeypatch):
    if request.param == "join":
        monkeypatch.setattr(decontamination, "LARGEST_INDEXED_BYTES", -1)


@pytest.mark.parametrize("size", [13, 2])
def test_edge_cases_match_brute_force(spark, either_way, size):
    rng = random.Random(2)
    rows = with_edge_case_ids(edge_case_rows())
    item_text = random_text(rng, 30)
    items = [
        (2, rows[40][1][100:500]),
        (10, rows[40][1][300:450].upper()),
        (2, item_text),
    ]
    items += [
        (3, "one"),
        (4, "One, two!"),
        (None, "ab " * 20),
        (5, None),
        (6, "?!"),
        (3, "one"),
    ]
    mid = len(item_text) // 2
    rows += [
        (900, item_text[:mid]),
        (901, item_text[mid:]),
        (902, random_text(rng, 900) + item_text),
    ]
    result_df = find_benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), size
    )
    assert results(result_df) == Counter(brute_force(rows, items, size))


def test_ngrams_do_not_span_documents_and_five_percent_overlap_is_dropped(
    spark, either_way
):
    rows = [(1, "x red green"), (2, "blue pink x")]
    rows += [
        (n, "red green blue pink" + " x" * padding) for n, padding in ((3, 76), (4, 77))
    ]
    docs_df = documents(spark, rows).coalesce(1)
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, "red green blue pink")])
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 4]


def test_partial_containment_matches_ngram_with_any_single_substitution(
    spark, either_way
):
    words = [f"w{n}" for n in range(13)]
    rows = [(n, " ".join([*words[:n], "other", *words[n + 1 :]])) for n in range(13)]
    rows.append((13, " ".join(words).replace("w4", "a").replace("w8", "b")))
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(1, " ".join(words))])
    hits_df = find_benchmark_overlap(docs_df, benchmark_df, containment=0.7).select(
        "doc_id", "n_hit"
    )
    assert dict(hits_df.collect()) == dict.fromkeys(range(13), 13) | {13: 0}
    assert find_benchmark_overlap(docs_df, benchmark_df).filter("n_hit > 0").isEmpty()


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "")])]
)
def test_empty_tables_and_texts(spark, either_way, rows, items):
    result_df = find_benchmark_overlap(documents(spark, rows), benchmark(spark, items))
    assert results(result_df) == Counter(brute_force(rows, items))


def test_query_matches_brute_force(spark, either_way, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force(
            rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
        )
    }
    assert any(row[-1] for row in expected)
    assert (
        set(map(tuple, queries.decontamination(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_join_matches_index_with_saturated_bloom_filter_and_split_groups(
    spark, monkeypatch, tiny_limits, containment
):
    rng = random.Random(3)
    rows = with_edge_case_ids(edge_case_rows()[:-1])
    items = [
        (n, apply_random_edits(rng, rows[40][1][40 * n :][:300], 2)) for n in range(12)
    ] + [(12, "ab ab")]
    rows.append((900, f"{items[0][1]} {random_text(rng, 40)} {items[9][1]}"))
    docs_df = documents(spark, rows)
    items = benchmark(spark, items)
    index_rows = find_benchmark_overlap(
        docs_df, items, containment=containment
    ).collect()
    monkeypatch.setattr(decontamination, "LARGEST_INDEXED_BYTES", -1)
    monkeypatch.setattr(bloom, "MOST_CELLS", 1)
    join_rows = find_benchmark_overlap(
        docs_df, items, containment=containment
    ).collect()
    assert any(len(row.spans) > 1 for row in index_rows)
    assert sorted(map(repr, join_rows)) == sorted(map(repr, index_rows))


def test_corpus_is_scanned_twice(spark, either_way):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rng = random.Random(4)
    rows = [(n, random_text(rng, 40)) for n in range(50)]
    docs_df = documents(spark, rows)
    result_df = find_benchmark_overlap(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark(spark, rows[:20])
    )
    assert sum(row.contaminated for row in result_df.collect()) == 20
    assert rows_read.value == 2 * len(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    bloom_filter = bloom.BloomFilter.of(keys_df.filter("id < 10000"), "key")
    matches = bloom_filter.may_hold(np.array([row.key for row in keys_df.collect()]))
    assert matches[:10_000].all() and matches[10_000:].mean() < 0.01
