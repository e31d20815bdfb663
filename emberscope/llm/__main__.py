"""Apply a corpus operator to Parquet documents and write the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberscope.llm.corpus import sample_labelled_examples
from emberscope.llm.decontamination import drop_contaminated
from emberscope.llm.jaccard_join import drop_near_duplicates
from emberscope.llm.piece_dropout import decode_pieces, encode_pieces
from emberscope.llm.quality import drop_low_quality
from emberscope.llm.repeated_passages import remove_repeated_passages
from emberscope.llm.secret_scan import redact_secrets
from emberscope.llm.token_files import write_token_files
from emberscope.llm.toxicity import learn_insults, toxicity_scores
from emberscope.session import get_session


def _select_quality(docs: DataFrame, labels: str, seed: int) -> DataFrame:
    examples = sample_labelled_examples(
        docs, docs.sparkSession.read.parquet(labels), "quality"
    )
    return drop_low_quality(docs, examples, seed=seed)


def _score_toxicity(docs: DataFrame, labels: str) -> DataFrame:
    examples = sample_labelled_examples(
        docs, docs.sparkSession.read.parquet(labels), "toxic"
    )
    return toxicity_scores(docs, learn_insults(examples))


def _decontaminate(docs: DataFrame, benchmark: str, **options) -> DataFrame:
    return drop_contaminated(docs, docs.sparkSession.read.parquet(benchmark), **options)


# Command name -> (operator, options). Each option maps to its default, or to its type if required.
COMMANDS = {
    "select-quality": (_select_quality, {"labels": str, "seed": 0}),
    "score-toxicity": (_score_toxicity, {"labels": str}),
    "drop-near-duplicates": (drop_near_duplicates, {"width": 5, "threshold": 0.8}),
    "remove-repeated-passages": (remove_repeated_passages, {"min_bytes": 50}),
    "decontaminate": (_decontaminate, {"benchmark": str, "window": 13, "percent": 5.0}),
    "redact-secrets": (redact_secrets, {"mask": "[SECRET]"}),
    "encode-pieces": (encode_pieces, {"model_file": str, "dropout": 0.1, "seed": 0}),
    "decode-pieces": (decode_pieces, {"model_file": str}),
    "write-token-files": (write_token_files, {"tokenizer_file": str, "end_id": int}),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m emberscope.llm", description=__doc__
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (_, options) in COMMANDS.items():
        subparser = subparsers.add_parser(name)
        subparser.add_argument("source", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder")
        for option, default in options.items():
            flag = "--" + option.replace("_", "-")
            if isinstance(default, type):
                subparser.add_argument(flag, type=default, required=True)
            else:
                subparser.add_argument(
                    flag, type=type(default), default=default, help=f"[{default}]"
                )
    return parser


def run_command(
    spark: SparkSession, command: str, source: str, output: str, **options
) -> None:
    """Run one of the ``COMMANDS``. Completed output is never overwritten."""
    operator = COMMANDS[command][0]
    df = spark.read.parquet(source)
    if operator is write_token_files:
        write_token_files(df, output, **options)
    else:
        operator(df, **options).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    run_command(get_session(options.pop("local")), **options)


if __name__ == "__main__":
    main()
