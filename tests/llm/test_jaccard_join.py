import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberscope.llm import jaccard_join, queries
from emberscope.llm.divide_skip import InvertedIndex, merge_skip
from emberscope.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_edge_case_ids,
)


def brute_force(rows, width, threshold):
    """Yield each row's ``doc_id``, shingle count, minimum id in its component and link count."""
    threshold, shingles = Fraction(str(threshold)), []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    components = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for n, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0] for member in components[n] if rows[member][0] is not None
        ]
        yield doc_id, len(shingles[n]), min(member_ids, default=None), link_counts[n]


small_sets = st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=25)


@settings(deadline=None)
@given(small_sets, st.integers(1, 6), st.sets(st.integers(0, 25)))
def test_merge_skip_returns_candidates_meeting_min_count(
    posting_lists, min_count, excluded_rows
):
    postings = [row for rows in posting_lists for row in sorted(rows)]
    ends = np.cumsum([len(rows) for rows in posting_lists]).tolist()
    candidate_mask = bytearray(row not in excluded_rows for row in range(26))
    counts = sorted(Counter(postings).items())
    expected = [(row, n) for row, n in counts if n >= min_count and candidate_mask[row]]
    assert (
        list(merge_skip(postings, zip([0, *ends], ends), min_count, candidate_mask))
        == expected
    )


@settings(deadline=None)
@given(small_sets, st.integers(1, 12))
def test_search_finds_exactly_the_sets_with_the_required_overlap(sets, min_overlap):
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    row = len(sets) - 1
    thresholds = min_overlap + np.arange(row) % 3
    expected = [
        other
        for other in range(row)
        if len(sets[other] & sets[row]) >= thresholds[other]
    ]
    assert list(index.search(row, thresholds, bytearray([1] * row))) == expected


@pytest.mark.parametrize("width, threshold", [(5, 0.8), (4, 0.85), (1, 0.3), (2, 1.0)])
def test_edge_cases_match_brute_force(spark, width, threshold):
    rows = with_edge_case_ids(edge_case_rows())
    actual = cluster_near_duplicates(
        documents(spark, rows), width, threshold, block_bytes=40_000
    )
    actual = actual.select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, actual)) == Counter(
        r[:3] for r in brute_force(rows, width, threshold)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_splitting_large_near_duplicate_group_preserves_links(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard_join, "PART_WEIGHT", 2500)
    rng = random.Random(5)
    base = random_text(rng, 200)
    texts = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(90)]
    # Each of these variants matches few documents other than its source text.
    texts += [apply_random_edits(rng, text, 3) for text in texts[:50]] + texts[:10]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    result_df = cluster_near_duplicates(
        documents(spark, rows), count_links=count_links
    ).select(columns)
    expected = [row[: len(columns)] for row in brute_force(rows, 5, 0.8)]
    assert 3 < len({row[2] for row in expected}) < 100
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result_df = cluster_near_duplicates(documents(spark, rows), 1, 0.85).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 3}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (7, "A  b"),
        (None, "a b"),
        (None, "c"),
        (1, ""),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "a b"), (None, "c"), (1, ""), (2, None)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert (
        cluster_near_duplicates(documents(spark, []), count_links=True).collect() == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4, 0.85
    )
    actual = queries.jaccard_join(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(row[:3] for row in expected)
