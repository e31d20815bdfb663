import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from emberscope.llm import piece_dropout, queries
from emberscope.llm.corpus import tokenizer_path
from emberscope.llm.piece_dropout import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_edge_case_ids,
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def encode_texts(model, texts, dropout, key=0):
    return model.encode(
        pa.array(texts), np.full(len(texts), key, np.uint64), dropout
    ).to_pylist()


texts = st.lists(
    st.text(" \n\tthenar=-<s>é漢🙂\0▁") | st.text(), min_size=1, max_size=4
)


@settings(deadline=None, max_examples=200)
@given(texts)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode_texts(model, texts, 0) == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(texts, st.floats(0, 1), st.integers(0, 2**64 - 1))
def test_any_dropout_round_trips_with_both_decoders(
    model, library, texts, dropout, key
):
    ids = encode_texts(model, texts, dropout, key)
    assert [library.decode(piece_ids) for piece_ids in ids] == texts
    decoded = model.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_full_documents_and_long_runs_match_sentencepiece(model, library, sample_dir):
    sample_texts = [
        text for (text,) in read_table_rows(sample_dir, "documents", "text")
    ]
    sample_texts += ["a" * 999, " " * 333, "=-" * 200, "theand" * 99]
    assert encode_texts(model, sample_texts, 0) == library.encode(sample_texts)


def test_heap_and_lockstep_encoders_skip_same_merges(model, monkeypatch):
    sample_texts = [random_text(random.Random(3), 300), "the" * 20]
    lockstep_ids = encode_texts(model, sample_texts, 0.3, key=9)
    monkeypatch.setattr(piece_dropout, "_LONGEST_IN_LOCKSTEP", 0)
    assert encode_texts(model, sample_texts, 0.3, key=9) == lockstep_ids


def test_merges_are_skipped_at_dropout_rate(model):
    ids = model.encode(
        pa.array(["a"] * 5000), np.arange(5000, dtype=np.uint64), 0.2
    ).to_pylist()
    assert Counter(map(len, ids))[2] / 5000 == pytest.approx(0.2, abs=0.02)
    assert len(encode_texts(model, ["the other"], 1)[0]) == len(" the other")


def test_edge_cases_round_trip(spark, model_file):
    rows = with_edge_case_ids(edge_case_rows())
    encoded_df = encode_pieces(documents(spark, rows), model_file)
    assert encoded_df.filter("NOT lossless OR n_pieces != size(ids)").isEmpty()
    decoded = decode_pieces(encoded_df, model_file).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_ids_depend_on_seed_and_document_but_not_on_partitioning(spark, model_file):
    docs_df = documents(
        spark, [(n, "the segmentation of these words varies " * 5) for n in range(6)]
    )

    def encode_docs(df, seed):
        rows = encode_pieces(df, model_file, seed=seed).collect()
        return {row.doc_id: tuple(row.ids) for row in rows}

    assert encode_docs(docs_df, 1) == encode_docs(docs_df.coalesce(1), 1)
    assert (
        len({*encode_docs(docs_df, 1).values(), *encode_docs(docs_df, 2).values()})
        == 12
    )


def test_decode_handles_null_invalid_and_special_ids(spark, model_file):
    rows = [(1, None), (2, [1, 272, None, -5, 10**6, 2]), (3, [258])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_file
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "the", 3: "\ufffd"}


def test_empty_table(spark, model_file):
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_query_output_decodes_with_sentencepiece(spark, library, sample_dir):
    rows = queries.piece_dropout(spark, sample_dir).collect()
    actual = {row.doc_id: library.decode(row.ids) for row in rows}
    assert actual == dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
