"""Test query output schemas, empty-input handling, and search results against reference SQL."""

import math
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberscope.llm import queries
from tests.llm.corpora import edge_case_rows
from tests.results import assert_same_rows

COLUMNS = {
    queries.toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.piece_dropout: "doc_id bigint, ids array<int>, n_pieces bigint, lossless boolean",
    queries.url_filter: "page_id bigint, host string, path string, rule string, verdict string",
    queries.decontamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.secret_scan: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    queries.vector_search: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.quality_resampling: "doc_id bigint, log_weight double, quality double, keep boolean",
    queries.jaccard_join: "doc_id bigint, n_shingles bigint, component_id bigint",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_tables(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "pages", "benchmark", "embeddings"):
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(COLUMNS[query])
    assert result_df.collect() == []


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_ids, texts = zip(*edge_case_rows()[:-1])
    benchmark_texts = [
        texts[40][100:500],
        texts[40][300:450].upper(),
        "One, two!",
        "?!",
        None,
    ]
    vectors = [[rng.choice([-1.0, 0.3, 0.5]) for _ in range(4)] for _ in range(200)]
    vectors[48:52] = [None, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4]
    tables = {
        "documents": {"doc_id": doc_ids, "text": texts},
        "benchmark": {"item_id": [2, 10, 3, 4, 5], "text": benchmark_texts},
        "embeddings": {"vec_id": range(200), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "name", ["decontamination", "repeated_passages", "vector_search", "jaccard_join"]
)
def test_search_queries_match_reference_sql(request, spark, name, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = getattr(queries, name)(spark, input_dir)
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(queries.get_reference_sql(name))
        assert result_df.columns == expected.columns
        assert (expected_rows := expected.fetchall())
    assert_same_rows(result_df.collect(), expected_rows)
