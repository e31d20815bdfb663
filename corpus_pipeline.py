"""Training data pipeline: quality filtering, deduplication, decontamination, redaction, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. Every stage except the last preserves the input columns,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from emberscope.llm.corpus import (
    sample_labelled_examples,
    read_corpus_table,
    tokenizer_path,
)
from emberscope.llm.decontamination import drop_contaminated
from emberscope.llm.jaccard_join import drop_near_duplicates
from emberscope.llm.piece_dropout import encode_pieces
from emberscope.llm.quality import drop_low_quality
from emberscope.llm.queries import PIECE_MODEL
from emberscope.llm.secret_scan import redact_secrets
from emberscope.plans.staging import stage_as_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(
        docs, sample_labelled_examples(labelled_docs, labels, "quality")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row, with the lowest id, from each cluster of near-duplicates.

    Texts match at 80% Jaccard similarity over 5-word shingles. Blank texts are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% overlap with the benchmark. Null and blank texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with BPE dropout. Null or empty text yields no ids."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", select_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_table(stage(spark, docs, sf_dir))
    return docs
