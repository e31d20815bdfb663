"""End-to-end test of chained CLI commands. The password and insult are synthetic test data."""

import random

import pytest
from pyspark.errors import AnalysisException

from emberscope.llm import queries
from emberscope.llm.__main__ import main
from emberscope.llm.corpus import tokenizer_path
from emberscope.llm.token_files import read_token_files
from tests.llm.corpora import random_text


def test_commands_chain_end_to_end(spark, tmp_path):
    def run(command, input_dir, *options):
        main([command, f"{tmp_path}/{input_dir}", f"{tmp_path}/{command}", *options])
        return command

    def read_column(folder, name):
        return dict(
            spark.read.parquet(f"{tmp_path}/{folder}").select("doc_id", name).collect()
        )

    rng = random.Random(1)
    duplicate_text = random_text(rng, 50)
    benchmark_text = random_text(rng, 50)
    texts = [
        duplicate_text,
        duplicate_text,
        benchmark_text,
        "token=hunter2hunter2 you idiot",
        None,
    ]
    tables = {
        "raw": (list(enumerate(texts)), "doc_id long, text string"),
        "labels": ([(0, 1, 0)], "doc_id long, quality int, toxic int"),
        "items": ([(1, benchmark_text)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
    labels_arg = f"--labels={tmp_path}/labels"
    model_arg = f"--model-file={tokenizer_path(queries.PIECE_MODEL)}"

    deduplicated_dir = run(
        "drop-near-duplicates", run("select-quality", "raw", labels_arg)
    )
    decontaminated_dir = run(
        "decontaminate", deduplicated_dir, f"--benchmark={tmp_path}/items"
    )
    redacted_dir = run("redact-secrets", decontaminated_dir, "--mask=*")
    decoded_dir = run(
        "decode-pieces", run("encode-pieces", redacted_dir, model_arg), model_arg
    )
    assert read_column(decoded_dir, "text") == {0: duplicate_text, 3: "* you idiot"}
    assert read_column(
        run("score-toxicity", redacted_dir, labels_arg), "n_clauses"
    ) == {0: 0, 3: 1}
    assert read_column(run("remove-repeated-passages", "raw"), "kept")[1] == b""

    tokenizer_arg = f"--tokenizer-file={tokenizer_path(queries.BYTE_TOKENIZER)}"
    tokens_dir = run("write-token-files", redacted_dir, tokenizer_arg, "--end-id=2")
    token_rows = read_token_files(spark, f"{tmp_path}/{tokens_dir}").collect()
    assert {row.doc_id: row.ids[-1] for row in token_rows} == {0: 2, 3: 2}
    with pytest.raises(AnalysisException, match="already exists"):
        run("redact-secrets", "raw")
