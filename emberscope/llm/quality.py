"""Quality filtering by importance resampling.

Follows Xie et al., "Data selection for language models via importance resampling" (2023). Hashed
bag-of-n-grams models are fitted to high-quality text and to the raw corpus. A document's importance
weight is its likelihood ratio under the two. Taking the top documents by log ratio plus Gumbel
noise samples without replacement in proportion to that weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from emberscope.llm.arrays import GOLDEN_GAMMA, mix64
from emberscope.llm.calibration import Calibration, fit_calibration
from emberscope.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    uniform,
    exclude_documents,
)
from emberscope.llm.texts import (
    sliced_arrow_udf,
    byte_classes,
    slice_by_bytes,
    split_words,
    text_or_empty,
)
from emberscope.plans.ordered import assign_range_blocks, number_rows
from emberscope.plans.staging import materialize

# Normalise every text's weight to this many features to avoid length bias.
EXAMPLE_FEATURES = 256

_TOKEN_BYTE_CLASSES = byte_classes(rb"[A-Za-z0-9\x80-\xFF]", rb"\S")
_HOLDOUT_FRACTION = 0.3
_REPEAT_WINDOW = 4


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each feature bucket."""

    log_ratios: np.ndarray
    calibration: Calibration = Calibration()

    def mean_log_ratio(self, text: Column) -> Column:
        """Return the mean log ratio over a text's features, or null if it has none."""

        def score(texts: pa.Array) -> pa.Array:
            features, rows = hash_ngrams(texts, len(self.log_ratios))
            counts = np.bincount(rows, minlength=len(texts))
            sums = np.bincount(rows, self.log_ratios[features], len(texts))
            return pa.array(sums / np.maximum(counts, 1), mask=counts == 0)

        return sliced_arrow_udf(score, "double")(text)


def fit_importance(
    docs: DataFrame, examples: DataFrame, num_buckets: int = 10_000
) -> ImportanceModel:
    """Fit the raw model on all ``docs`` and the target model on the positive ``examples``.

    ``examples`` has ``text`` and a ``label`` that is true for high-quality text;
    ``sample_labelled_examples`` returns a bounded sample of such rows. 30% are held out for
    calibration. The target model is smoothed towards the raw model, so small training sets give
    ratios near 1.
    """
    examples = examples.select(text_or_empty().alias("text"), "label").dropna()
    is_holdout = uniform("text") < _HOLDOUT_FRACTION
    raw_freqs = _count_feature_buckets(docs, num_buckets) + 1
    raw_freqs = raw_freqs / raw_freqs.sum()
    target_counts = (
        _count_feature_buckets(examples.filter(col("label") & ~is_holdout), num_buckets)
        + num_buckets * raw_freqs
    )
    model = ImportanceModel(np.log(target_counts / target_counts.sum() / raw_freqs))
    score = model.mean_log_ratio(col("text")).alias("score")
    calibration = fit_calibration(
        examples.filter(is_holdout).select(score, "label").dropna()
    )
    return replace(model, calibration=calibration)


def resample(
    docs: DataFrame, model: ImportanceModel, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``size`` documents by Gumbel top-k, defaulting to the count with ``quality >= 0.5``.

    Returns ``doc_id``, ``digest``, ``log_weight``, ``quality`` (the calibrated probability of high
    quality) and ``keep`` for every row. Noise is hashed from the seed and row key, so duplicate
    rows tie; all ties at the cutoff are kept. Null or blank text has a null weight and a quality
    of 0, and is never sampled. A model trained on a single class keeps all other rows.
    """
    texts = select_keyed_texts(docs)
    log_ratio = col("ratio")
    scored = materialize(
        texts.select(*ROW_KEY, model.mean_log_ratio(col("text")).alias("ratio")).select(
            *ROW_KEY,
            (EXAMPLE_FEATURES * log_ratio).alias("log_weight"),
            coalesce(model.calibration.probability(log_ratio), lit(0.0)).alias(
                "quality"
            ),
        )
    )
    gumbel_score = col("log_weight") - log(-log(uniform(lit(seed), *ROW_KEY)))
    if size is None:
        size = scored.filter("quality >= 0.5").count()
    sort_keys, block = assign_range_blocks(
        scored.select((-gumbel_score).alias("negated")).dropna(), ["negated"]
    )
    sampled = number_rows(sort_keys, [], ["negated"], "rank", block).filter(
        col("rank") <= size
    )
    cutoff = sampled.select(-F.max("negated")).first()[0]
    return scored.withColumn("keep", coalesce(gumbel_score >= lit(cutoff), lit(False)))


def drop_low_quality(docs: DataFrame, examples: DataFrame, **options) -> DataFrame:
    """Filter ``docs`` to the rows selected by :func:`resample`, preserving all columns."""
    resampled = resample(docs, fit_importance(docs, examples), **options)
    return exclude_documents(docs, resampled.filter("NOT keep"))


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature bucket and row index of every unigram and bigram.

    Tokens are words and runs of punctuation. Hashing would hide repetition, so bucket 0 is
    reserved for bigrams that repeat one of the previous few in the same text.
    """
    tokens = split_words(texts, _TOKEN_BYTE_CLASSES)
    unigrams, rows = tokens.hashes(), tokens.rows()
    same_row = rows[1:] == rows[:-1]
    bigrams = mix64(unigrams[:-1] * GOLDEN_GAMMA + unigrams[1:])[same_row]
    bigram_rows = rows[1:][same_row]
    features = ((np.append(unigrams, bigrams) >> 32) * (num_buckets - 1) >> 32).view(
        np.int64
    ) + 1
    for lag in range(1, _REPEAT_WINDOW + 1):
        is_repeat = (bigrams[lag:] == bigrams[:-lag]) & (
            bigram_rows[lag:] == bigram_rows[:-lag]
        )
        features[len(unigrams) + lag :][is_repeat] = 0
    return features, np.append(rows, bigram_rows)


def _count_feature_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                features, _ = hash_ngrams(batch["text"][chunk], num_buckets)
                counts += np.bincount(features, minlength=num_buckets)
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch([bucket_ids, counts[bucket_ids]], ["bucket", "count"])

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_features, "bucket long, count long")
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    return np.bincount(bucket_ids.to_numpy(), totals.to_numpy(), num_buckets)
