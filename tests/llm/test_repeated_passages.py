import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberscope.llm import bwt, queries, repeated_passages
from emberscope.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_table_rows,
    with_edge_case_ids,
)


def brute_force(rows, length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_ngram.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_docs:
        sort_key, duplicate_mask = math.inf if doc_id is None else doc_id, bytearray(
            len(data)
        )
        for start in range(len(data) - length + 1):
            if (
                first_doc_by_ngram.get(data[start : start + length], math.inf)
                < sort_key
            ):
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), spans, kept_bytes


def results(df):
    return Counter(
        (doc_id, n_bytes, n_removed, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, n_bytes, n_removed, spans, kept_bytes in df.collect()
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=40), min_size=1, max_size=5),
    st.integers(1, 30),
    st.integers(1, 5),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth, stride):
    transformed = [
        bwt.transform(np.frombuffer(s.encode(), np.uint8), depth) for s in shards
    ]
    prefixes = [
        (shard * (depth + 1))[start : start + depth]
        for shard, (_, suffix_array) in zip(shards, transformed)
        for start in suffix_array
    ]
    order, lcp_array = bwt.merge(
        [last_column for last_column, _ in transformed], depth, stride
    )
    merged = [prefixes[i] for i in order]
    assert merged == sorted(prefixes)
    for previous, current, actual_lcp in zip(merged, merged[1:], lcp_array[1:]):
        exact_lcp = next((i for i in range(depth) if previous[i] != current[i]), depth)
        assert actual_lcp == (
            depth if exact_lcp == depth else exact_lcp - exact_lcp % stride
        )


@pytest.mark.parametrize(
    "length, few, many",
    [(50, 64, 20_000), (50, 2, 8), (50, 1, 1), (7, 3, 20), (2, 64, 20_000)],
)
def test_edge_cases_match_brute_force_on_all_code_paths(
    spark, monkeypatch, length, few, many
):
    monkeypatch.setattr(repeated_passages, "FEW_HOLDERS", few)
    monkeypatch.setattr(repeated_passages, "MANY_HOLDERS", many)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 300)
    rows = with_edge_case_ids(edge_case_rows())
    result_df = remove_repeated_passages(
        documents(spark, rows), length, block_bytes=40_000
    )
    assert results(result_df) == Counter(brute_force(rows, length))


def test_matches_use_original_text_and_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "abcdef"),
        (4, "xbcdx"),
        (5, "cd"),
        (6, "zzzzzz"),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows), 3)
        .select("doc_id", "kept")
        .collect()
    )
    assert dict(actual) == {
        1: b"abc",
        2: b"def",
        3: b"",
        4: b"xx",
        5: b"cd",
        6: b"zzzzzz",
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert results(remove_repeated_passages(documents(spark, rows))) == Counter(
        brute_force(rows)
    )


def test_query_matches_brute_force_and_scans_input_once(spark, sample_dir):
    expected = {
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    }
    result_df = queries.repeated_passages(spark, sample_dir)
    assert set(map(tuple, result_df.collect())) == expected
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
