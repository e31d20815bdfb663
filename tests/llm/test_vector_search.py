import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from emberscope.llm import queries, vector_search
from emberscope.llm.vector_search import (
    BlockSearch,
    Vectors,
    quantize,
    segment_statistics,
    top_k,
)
from tests.llm.corpora import read_table_rows


def brute_force(query_rows, rows, k, metric="inner_product"):
    def compute_score(left, right):
        score = sum(a * b for a, b in zip(left, right))
        if metric == "euclidean":
            score = 2 * score - sum(a * a for a in left + right)
        return min(max(score, -(2**63)), 2**63 - 1)

    for query_id, query in sorted(query_rows):
        neighbors = sorted(
            (-compute_score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(neighbors[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns({"score": lit("extra"), "row_block": lit("extra")})


def test_lower_bounds_tighten_per_level_and_never_exceed_exact_distance():
    vectors = np.random.default_rng(1).normal(size=(50, 64))
    levels = [segment_statistics(vectors, n_segments) for n_segments in (1, 4, 16)] + [
        vectors
    ]
    distances = [((level[:, None] - level) ** 2).sum(axis=2) for level in levels]
    assert (np.diff(distances, axis=0) > -1e-9).all()


def test_coarse_levels_alone_prune_most_pairs_of_smooth_vectors():
    random_walks = np.random.default_rng(2).integers(-9, 10, (4000, 64)).cumsum(axis=1)
    vectors = Vectors.of(
        pa.table({"vec_id": np.arange(4000), "vector": list(random_walks)}), 64
    )
    search = BlockSearch(vectors, vectors, 5, "euclidean")
    kth_scores = np.sort(search.run()["score"].to_numpy().reshape(4000, 5))[:100, :1]
    coarse_level = vectors.levels[-2]
    assert (
        ((coarse_level[:100, None] - coarse_level) ** 2).sum(axis=2) <= -kth_scores
    ).mean() < 0.01
    assert search.scored < 0.02 * 4000**2


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_edge_cases_match_brute_force_across_multiple_blocks(
    spark, monkeypatch, metric
):
    monkeypatch.setattr(vector_search, "ROW_BLOCK_VALUES", 2000)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_VALUES", 900)
    rng = random.Random(3)
    vectors = [[rng.randint(-2, 2) for _ in range(18)] for _ in range(400)]
    vectors += [vectors[0]] * 200 + [
        [],
        [0] * 18,
        [5],
        [2**55 + 1, 1],
        [2**55 + 2, 0],
        [2**40] * 3,
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(vectors)), vectors))
    query_rows = rows[::7] + rows[-6:-4]
    ignored_rows = [
        (6000, None),
        (6001, [9, None]),
        (None, [9] * 18),
        rows[0],
        (rows[1][0], [-9]),
    ]
    result_df = top_k(
        make_vectors_df(spark, query_rows + ignored_rows[:3]),
        make_vectors_df(spark, rows + ignored_rows),
        5,
        metric,
    )
    expected = brute_force(
        list({vec_id: v for vec_id, v in query_rows}.items()), rows, 5, metric
    )
    assert sorted(map(tuple, result_df.collect())) == list(expected)


def test_fewer_rows_than_k_and_empty_tables(spark):
    two_row_df = make_vectors_df(spark, [(1, [1]), (2, [-3])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(top_k(two_row_df, two_row_df).collect()) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        top_k(two_row_df, empty_df).collect()
        == top_k(empty_df, two_row_df).collect()
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.001, None, math.nan, math.inf, -math.inf, 3e38]
    actual = (
        spark.createDataFrame([(vector,)], "v array<float>")
        .select(quantize(col("v")))
        .first()
    )
    assert actual[0] == [128, -1, None, None, None, None, 2**63 - 1]


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in read_table_rows(
            sample_dir, "embeddings", "vec_id", "embedding"
        )
    ]
    expected = brute_force([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert sorted(
        map(tuple, queries.vector_search(spark, sample_dir).collect())
    ) == list(expected)
