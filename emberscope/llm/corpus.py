"""Helpers for reading a corpus, sampling labelled examples and excluding documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from emberscope.llm.texts import text_or_empty
from emberscope.plans.joins import lookup_join

ROW_KEY = ["doc_id", "digest"]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_digest() -> Column:
    """Return a 128-bit digest of the text, used to distinguish rows that share a ``doc_id``."""
    return substring(sha2(text_or_empty(), 256), 1, 32)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and a non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and the full ``row`` as a struct to avoid name collisions."""
    return docs.select(
        "doc_id", text_digest().alias("digest"), struct("*").alias("row")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id`` and ``digest``, preserving all columns."""
    remaining = lookup_join(
        select_keyed_rows(docs), excluded.select(ROW_KEY), ROW_KEY, None, "left_anti"
    )
    return remaining.select("row.*")


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), stable across retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, column: str, max_examples: int = 30_000
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_examples`` labelled ids.

    Ids are sampled by hash and broadcast to avoid shuffling the text. Rows of ``labels`` with a
    null id or a null in ``column`` are ignored. Conflicting labels resolve to true.
    """
    valid_labels = labels.select(
        "doc_id", col(column).cast("boolean").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = uniform("doc_id")
    # Pre-filter so that few rows reach the global limit, regardless of the number of tasks.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples + 100
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
