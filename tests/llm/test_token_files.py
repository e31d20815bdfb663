import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberscope import session
from emberscope.llm import queries, token_files
from emberscope.llm.corpus import tokenizer_path
from emberscope.llm.elias_fano import EliasFano
from emberscope.llm.token_files import (
    WordCachingEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_table_rows,
    with_edge_case_ids,
)


def reference_encode(rows, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    sequences = [
        tokenizer.encode(text, add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, sequences)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1),
    st.data(),
)
def test_elias_fano_select_matches_slice_after_round_trip(values, data):
    values = sorted(values * data.draw(st.integers(1, 90)))
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    deserialized = EliasFano.from_bytes(EliasFano.encode(np.array(values)).to_bytes())
    assert deserialized.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_overhead_is_under_three_bits_per_offset():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2048, 100_000))
    assert 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets) < 10 + 3


@pytest.fixture(scope="module")
def encoder():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    return WordCachingEncoder(tokenizer.to_str(), "<u2")


parts = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0\u3000aé1.'", "  ", "'s", "the", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(parts, max_size=14).map("".join), min_size=1, max_size=5))
def test_word_caching_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "name, end_id", [(queries.BYTE_TOKENIZER, 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_cases_round_trip_through_token_files(
    spark, tmp_path, monkeypatch, name, end_id
):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_READ", 5)
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 50)
    rows = with_edge_case_ids(edge_case_rows())
    write_token_files(
        documents(spark, rows), tmp_path, tokenizer_path(name), end_id, 40_000
    )
    actual = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert list(map(tuple, actual)) == reference_encode(rows, name, end_id)
    shard_bytes = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("*.ids")))
    dtype = "<u2" if end_id < 1 << 16 else "<u4"
    assert np.frombuffer(shard_bytes, dtype).tolist() == [
        token_id for row in actual for token_id in row.ids
    ]


def test_ignores_orphaned_shards_and_refuses_to_overwrite_committed_output(
    spark, tmp_path
):
    # Simulate a partial shard left by a task that failed mid-write.
    (tmp_path / "shard-000000-lost.ids").write_bytes(b"\xff" * 7)
    write_args = (
        documents(spark, [(1, "one")]),
        tmp_path,
        tokenizer_path(queries.BYTE_TOKENIZER),
        2,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, tmp_path).collect() == [(1, 0, 2, [505, 2])]
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), tmp_path, tokenizer_path(queries.BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, tmp_path).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, start, n_tokens, zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, n_tokens, ids in reference_encode(
            rows, queries.BYTE_TOKENIZER, 2
        )
    ]
    assert (
        sorted(map(tuple, queries.token_files(spark, sample_dir).collect())) == expected
    )


def test_output_is_committed_without_success_marker(spark, tmp_path):
    docs_df = documents(spark, [(1, "one")])
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    with session.settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        write_token_files(docs_df, str(tmp_path), tokenizer_file, 2)
    assert not (tmp_path / "manifest" / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_file, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 1
