"""Toxicity scoring with a weighted finite-state clause grammar.

Insults are learned from word frequencies in toxic and clean documents. Scoring is a single pass
with no shuffle: words are mapped to classes, and each clause containing a rude or violent word is
scored by the grammar in :mod:`emberscope.llm.toxic_grammar`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, expr, lit

from emberscope.llm import toxic_grammar as grammar
from emberscope.llm.arrays import expand_counts
from emberscope.llm.texts import (
    Words,
    sliced_arrow_udf,
    byte_classes,
    shingle_sets,
    slice_by_bytes,
    split_words,
    text_or_empty,
)
from emberscope.plans.joins import lookup_join
from emberscope.plans.staging import stage_as_table

STEM_LENGTHS = range(3, 9)

_LETTERS = rb"[a-z0-9'\x80-\xFF]"
_WORD_BYTE_CLASSES = byte_classes(_LETTERS)
_TOKEN_BYTE_CLASSES = byte_classes(_LETTERS, rb'[.!?;\n",:]')
_SKETCH_SIZE = 8
# Priors: P(document is toxic | it contains an insult) and P(word is an insult).
_PURITY = 0.97
_PRIOR = 2e-4


def learn_insults(examples: DataFrame, max_entries: int = 20_000) -> dict[str, float]:
    """Learn insult words and stems from ``examples``, mapped to their insult probabilities.

    ``examples`` has ``doc_id``, ``text`` and a boolean ``label``; ``sample_labelled_examples``
    draws a bounded sample of such rows. A stem is a prefix with at least three distinct next
    characters in toxic documents, and ends in ``*``, which matches one or more letters.
    Near-duplicates are counted only once; otherwise every rare word in a heavily duplicated text
    would qualify. Returns up to ``max_entries`` of the most probable entries, or an empty dict
    unless both labels are present.
    """
    labelled_df = examples.filter("label IS NOT NULL").select(
        "doc_id", text_or_empty().alias("text"), "label"
    )
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    partial_counts_df = _drop_near_duplicates(labelled_df).mapInArrow(
        _count_document_frequencies, "entry string, toxic long, clean long"
    )
    word_counts_df = stage_as_table(partial_counts_df.groupBy("entry").agg(*sum_exprs))
    toxic_total, clean_total = word_counts_df.agg(*sum_exprs).first()
    if not toxic_total or not clean_total:
        return {}

    stem_lengths = explode(lit(list(STEM_LENGTHS))).alias("length")
    stem_counts_df = (
        word_counts_df.select("*", stem_lengths)
        .filter("char_length(entry) > length")
        .groupBy("length", expr("left(entry, length + 1) AS entry"))
        .agg(*sum_exprs)
        .groupBy(expr("left(entry, length) || '*' AS entry"))
        .agg(*sum_exprs, count_if(col("toxic") > 0).alias("ways"))
        .filter("ways >= 3")
    )
    toxic_rate = toxic_total / (toxic_total + clean_total)
    log_odds = (
        col("toxic") * math.log(_PURITY / toxic_rate)
        + col("clean") * min(math.log((1 - _PURITY) / (1 - toxic_rate)), 0)
        + math.log(_PRIOR)
    )
    entries_df = word_counts_df.union(stem_counts_df.drop("ways")).select(
        "entry", log_odds.alias("log_odds")
    )
    top_entries_df = (
        entries_df.filter("log_odds > 0")
        .orderBy(desc("log_odds"), "entry")
        .limit(max_entries)
    )
    return {
        entry: 1 / (1 + math.exp(-logit)) for entry, logit in top_entries_df.collect()
    }


def toxicity_scores(
    docs: DataFrame, insults: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and ``n_clauses`` (matched clauses) for each row.

    ``insults`` extends the built-in lexicon; see :func:`learn_insults`. Clause weights are summed
    and the score is ``1 - exp(-sum)``: about 0.75 for one insult targeting the listener, and just
    under 0.3 for one untargeted rude word. Null or empty text scores 0. The score depends only on
    the row's full text, so duplicate rows and null ids need no special handling.
    """
    scorer = _Scorer(insults or {})
    score_struct = sliced_arrow_udf(scorer.score, "score double, n_clauses long")(
        text_or_empty()
    )
    return docs.select("doc_id", score_struct.alias("scored")).select(
        "doc_id", "scored.*"
    )


def _tokenize(texts: pa.Array, class_table: bytes) -> Words:
    """Lowercase and tokenize, normalizing typographic punctuation to ASCII quotes or spaces."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in (("’", "'"), ("[“”„«»]", '"'), ("[‘–—…¡¿\xa0]", " ")):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts, class_table)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep examples that have the lowest ``doc_id`` for most hashes in their bottom-k sketch."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_hashes = shingle_sets(_tokenize(texts, _WORD_BYTE_CLASSES), 3)
        return pa.array(
            [hashes[:_SKETCH_SIZE].view(np.int64) for hashes in shingle_hashes],
            pa.list_(pa.int64()),
        )

    sketches_df = examples.select(
        "doc_id",
        sliced_arrow_udf(compute_sketches, "array<long>")("text").alias("sketch"),
    )
    hash_owners_df = (
        sketches_df.selectExpr(
            "struct(doc_id, size(sketch) AS size) AS owner", "explode(sketch)"
        )
        .groupBy("col")
        .agg(F.min("owner").alias("owner"))
    )
    canonical_df = (
        hash_owners_df.groupBy("owner").count().filter("2 * count > owner.size")
    )
    return lookup_join(
        examples, canonical_df.select("owner.doc_id"), ["doc_id"], None, "left_semi"
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean documents that contain each word."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], 8 << 20):
            tokens = _tokenize(batch["text"][rows], _WORD_BYTE_CLASSES)
            words = pc.ascii_trim(tokens.strings(), "'").dictionary_encode()
            vocab_size = len(words.dictionary)
            row_idx, word_idx = np.divmod(
                pc.unique(tokens.rows() * vocab_size + words.indices), vocab_size
            )
            is_toxic = np.asarray(batch["label"][rows])[row_idx]
            counts = [
                np.bincount(word_idx[mask], minlength=vocab_size)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [words.dictionary, *counts], ["entry", "toxic", "clean"]
            )


def _pair_quotes(tokens: Words, symbols: np.ndarray) -> np.ndarray:
    """Return ``symbols`` with ``QUOTE`` only where a quotation opens or closes within a clause.

    Quotation marks are paired within each line, and an unmatched mark becomes ``PAUSE``. A ``STOP``
    inside a quotation reopens it for the next clause.
    """
    quote_offsets = np.flatnonzero(tokens.data == ord('"'))
    text_starts = tokens.starts[tokens.offsets[:-1][tokens.counts() > 0]]
    line_starts = np.union1d(np.flatnonzero(tokens.data == ord("\n")), text_starts)
    quotes_per_line = np.bincount(np.searchsorted(line_starts, quote_offsets, "right"))
    line_idx, quote_idx = expand_counts(quotes_per_line)
    paired_offsets = quote_offsets[quote_idx < quotes_per_line[line_idx] // 2 * 2]

    punct_idx = np.flatnonzero((symbols == grammar.QUOTE) | (symbols == grammar.STOP))
    was_open = (
        np.searchsorted(paired_offsets, tokens.starts[punct_idx])
        % 2
        * (symbols[punct_idx] != grammar.STOP)
    )
    is_open = np.searchsorted(paired_offsets, tokens.ends[punct_idx]) % 2
    symbols = symbols.copy()
    symbols[punct_idx] = np.where(was_open != is_open, grammar.QUOTE, grammar.PAUSE)
    return symbols


class _Scorer:
    def __init__(self, insults: Mapping[str, float]) -> None:
        entries = {
            entry: (grammar.RUDE, probability) for entry, probability in insults.items()
        }
        for symbol, words in grammar.LEXICON.items():
            entries |= dict.fromkeys(words.split(), (symbol, 1.0))
        self.entries = pa.array(list(entries))
        self.stem_lengths = sorted(
            {len(entry) - 1 for entry in entries if entry.endswith("*")}
        )
        symbols, probabilities = zip(*entries.values(), (grammar.OTHER, 0.0))
        self.symbols = np.array(symbols, np.uint8)
        self.chances = np.array(probabilities)
        self.machine = grammar.build_clause_grammar()

    def classify(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word class and probability of each token's most probable lexicon entry."""
        words = pc.ascii_trim(tokens, "'")
        stems = (
            pc.utf8_replace_slice(words, length, 2**31 - 1, "*")
            for length in self.stem_lengths
        )
        entry_idx = np.array(
            [
                pc.index_in(forms, self.entries).fill_null(-1)
                for forms in (words, *stems)
            ]
        )
        entry_idx[1:][
            np.greater_equal.outer(self.stem_lengths, pc.utf8_length(words))
        ] = -1
        best_idx = entry_idx[
            self.chances[entry_idx].argmax(axis=0), np.arange(len(words))
        ]
        symbols = self.symbols[best_idx]
        for pattern, symbol in (("[,:]", grammar.PAUSE), ('"', grammar.QUOTE)):
            symbols[pc.match_substring_regex(tokens, pattern)] = symbol
        symbols[pc.match_substring_regex(tokens, r"[.!?;\n]")] = grammar.STOP
        return symbols, self.chances[best_idx]

    def score(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts, _TOKEN_BYTE_CLASSES)
        encoded_tokens = tokens.strings().dictionary_encode()
        vocab_idx = encoded_tokens.indices.to_numpy()
        symbols, probabilities = (
            values[vocab_idx] for values in self.classify(encoded_tokens.dictionary)
        )
        is_offensive = (symbols == grammar.RUDE) | (symbols == grammar.HARM)
        probabilities *= is_offensive
        bounds = np.union1d(np.flatnonzero(symbols == grammar.STOP), tokens.offsets)
        symbols = _pair_quotes(tokens, symbols)
        clause_idx = np.unique(
            np.searchsorted(bounds, np.flatnonzero(is_offensive), "right")
        )
        starts = bounds[clause_idx - 1]
        ends = bounds[clause_idx]
        weights = np.array(
            [
                self.machine.weigh(symbols[start:end].tolist())
                * probabilities[start:end].max()
                for start, end in zip(starts, ends)
            ]
        )
        row_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
        scores = 1 - np.exp(-np.bincount(row_idx, weights, len(texts)))
        match_counts = np.bincount(row_idx[weights > 0], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [scores, match_counts], ["score", "n_clauses"]
        )
