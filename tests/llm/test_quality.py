import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emberscope.llm import queries
from emberscope.llm.quality import (
    EXAMPLE_FEATURES,
    ImportanceModel,
    drop_low_quality,
    fit_importance,
    hash_ngrams,
    resample,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_edge_case_ids,
)


def junk(rng, variant):
    """Generate synthetic low-quality text with symbol noise or repeated words."""
    words = random_text(rng, 80).split()
    return [
        " $$$ ".join(words),
        " ".join(word for word in words[:8] for _ in range(10)),
    ][variant % 2]


def make_labeled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label boolean")


def test_resampling_follows_importance_weights(spark):
    log_ratios = np.zeros(1000)
    log_ratios[hash_ngrams(pa.array(["good"]), 1000)[0]] = (
        math.log(3) / EXAMPLE_FEATURES
    )
    docs_df = documents(
        spark, [(i, "good" if i % 2 else "plain") for i in range(20_000)]
    )

    def sample_doc_ids(df, seed):
        sampled_rows = (
            resample(df, ImportanceModel(log_ratios), 1000, seed)
            .filter("keep")
            .collect()
        )
        return {row.doc_id for row in sampled_rows}

    sampled_ids = sample_doc_ids(docs_df, 1)
    assert len(sampled_ids) == 1000 and sum(
        i % 2 for i in sampled_ids
    ) == pytest.approx(745, abs=40)
    assert (
        sample_doc_ids(docs_df, 2)
        != sampled_ids
        == sample_doc_ids(docs_df.repartition(3), 1)
    )


def test_drops_low_quality_text_and_keeps_unlabeled_clean_text(spark, tiny_limits):
    rng = random.Random(1)
    rows = [
        (junk(rng, i), False) if i % 5 == 0 else (random_text(rng, 150), True)
        for i in range(400)
    ]
    docs_df = documents(
        spark, [*enumerate(text for text, _ in rows), (400, None), (401, " ")]
    )
    filtered_df = drop_low_quality(
        docs_df, make_labeled_df(spark, rows[:200] + [(None, True), ("x", None)])
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(400) if i % 5
    ]


def test_keeps_all_non_blank_rows_when_labels_are_empty(spark):
    rows = with_edge_case_ids(edge_case_rows())
    docs_df = documents(spark, rows)
    actual = resample(
        docs_df, fit_importance(docs_df, make_labeled_df(spark, []))
    ).collect()
    expected = Counter((doc_id, bool((text or "").strip())) for doc_id, text in rows)
    assert Counter((row.doc_id, row.keep) for row in actual) == expected


def test_empty_table(spark):
    assert (
        drop_low_quality(
            documents(spark, []), make_labeled_df(spark, [("a", True)])
        ).collect()
        == []
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_accuracy_on_held_out_documents(spark, data_dir, tmp_path, scale):
    input_dir = data_dir / scale
    spark.read.parquet(f"{input_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    train_labels_df = spark.read.parquet(f"{input_dir}/labels.parquet").filter(
        "doc_id % 3 > 0"
    )
    train_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    predictions = dict(
        queries.quality_resampling(spark, str(tmp_path))
        .select("doc_id", "keep")
        .collect()
    )
    held_out = [
        row
        for row in read_table_rows(input_dir, "labels", "doc_id", "quality")
        if row[0] % 3 == 0
    ]
    assert np.mean([predictions[doc_id] == label for doc_id, label in held_out]) > 0.97
