import random

import pytest
import sentencepiece

import corpus_pipeline
from emberscope.llm import queries
from emberscope.llm.corpus import tokenizer_path
from emberscope.plans.staging import stage_as_table
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_edge_case_ids,
)


def test_pipeline_applies_stages_in_sequence(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_text(rng, 200) for _ in range(200)]
    # Inject synthetic low-quality text and a fake password.
    texts[::5] = [text.replace(" ", " ### ") for text in texts[::5]]
    texts[2] += "password=hunter2hunter2 end"
    texts[3], texts[4] = texts[1], apply_random_edits(rng, texts[1], 2)
    tables = {
        "documents": (
            [
                (doc_id, text, "en", None, len(text))
                for doc_id, text in enumerate(texts)
            ],
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(i, int(i % 5 > 0)) for i in range(100, 200)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, texts[6][200:500])], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL)
    )
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    actual = {row.doc_id: tokenizer.decode(row.ids) for row in encoded_rows}
    texts[2] = texts[2].replace("password=hunter2hunter2", "[SECRET]")
    assert actual == {
        i: text for i, text in enumerate(texts) if i % 5 and i not in (3, 4, 6)
    }


@pytest.mark.parametrize(
    "rows", [[], with_edge_case_ids(edge_case_rows())], ids=["empty", "odd"]
)
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_and_edge_case_input(spark, data_dir, name, stage, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result_df = stage_as_table(stage(spark, docs_df, str(data_dir / "sf0.001")))
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
    if name in ("decontamination", "secret_scan", "sentencepiece"):
        assert result_df.count() == len(rows)
    else:
        assert {row[:2] for row in result_df.collect()} <= set(rows)
