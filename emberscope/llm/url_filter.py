"""URL filtering by rules, falling back to the likelihood ratio of two character-level models.

URLs allowed or blocked by a rule serve as training data. Spark counts their byte n-grams to build
one variable-order Markov model per class, smoothed with Witten-Bell interpolation. The per-byte
log-likelihood ratio is calibrated on a holdout set.

Rare n-grams are not pruned. If the count table is measured to be small enough, it is sent to every
task; otherwise the n-grams of the URLs are joined against it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    translate,
    when,
)

from emberscope.llm.arrays import (
    expand_counts,
    find_sorted,
    counts_to_offsets,
    unpack_binary,
)
from emberscope.llm.calibration import Calibration, fit_calibration
from emberscope.llm.corpus import uniform
from emberscope.llm.texts import sliced_arrow_udf, slice_by_bytes, text_or_empty
from emberscope.plans.joins import fits_broadcast
from emberscope.plans.staging import materialize, stage_as_table

MAX_CONTEXT_LENGTH = 5
BROADCAST_GRAMS = 100_000
_HOLDOUT_FRACTION = 0.2
_CLASS_NAMES = ("rejected", "accepted")


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Classify the ``url`` of every page; see :func:`match_rules` and :func:`fit_url_model`.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and
    ``block_chance``. A matching rule sets the verdict; otherwise the URL is blocked if
    ``block_chance`` exceeds ``threshold``. Null URLs are treated as empty strings, and duplicate
    rows and null ids are kept. If the rules yield no examples of a class, every probability is 0.5.
    """
    matched = match_rules(pages, rules)
    model = fit_url_model(matched.selectExpr("url", "verdict = 'block' AS label"))
    scored = model.with_log_ratio(matched)
    block_prob = model.calibration.probability(col("log_ratio"))
    verdict = coalesce(
        "verdict", when(block_prob > threshold, "block").otherwise("allow")
    )
    return scored.withColumns({"verdict": verdict, "block_chance": block_prob}).drop(
        "url"
    )


def match_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Find the longest matching rule for the URL of each page.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    Rules also match subdomains, and ties in length go to the longer host. Host and path are empty
    for a URL without ``://``.
    """
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            "a rule is a host and a path, and its verdict is allow or block"
        )
    url, url_pattern = text_or_empty("url"), "://([^/?#]*)([^?#]*)"
    host, path = (regexp_extract(url, url_pattern, group) for group in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    prefixes_by_host: dict[str, list[str]] = {}
    for rule in rules:
        prefixes_by_host.setdefault(rule[: rule.index("/")], []).append(
            rule[rule.index("/") :]
        )
    max_labels = max((domain.count(".") + 1 for domain in prefixes_by_host), default=0)

    def find_longest_match(host: str, path: str) -> dict:
        labels = host.rsplit(".", max_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matching_rules = (
            domain + prefix
            for domain in domains
            for prefix in prefixes_by_host.get(domain, ())
            if path.startswith(prefix)
        )
        rule = max(matching_rules, key=len, default=None)
        return {"rule": rule, "verdict": rules.get(rule)}

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        return pa.array(
            map(find_longest_match, hosts.to_pylist(), paths.to_pylist()), result_type
        )

    rule_match = sliced_arrow_udf(match_batch, "rule string, verdict string")(
        "host", "path"
    )
    return parsed.withColumn("fit", rule_match).select(*parsed.columns, "fit.*")


@dataclass(frozen=True)
class UrlModel:
    """Markov models of rejected and accepted URLs, with a calibration of their likelihood ratio.

    ``counts`` holds the frequency of each ``gram`` in ``rejected`` and ``accepted`` URLs.
    ``in_memory`` holds the same counts as arrays, if they are small enough to send to every task.
    """

    counts: DataFrame
    in_memory: tuple[MarkovModel, MarkovModel] | None
    calibration: Calibration = Calibration()

    def with_log_ratio(self, rows: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the rejected-to-accepted log-likelihood ratio in nats per byte.

        ``url`` must be non-null.
        """
        if self.in_memory is None:
            return _score_by_joins(rows, self.counts)
        rejected, accepted = self.in_memory

        def score_urls(urls: pa.Array) -> pa.Array:
            ngrams, lengths = _encode_ngrams(urls)
            log_ratios = np.log(
                rejected.probabilities(ngrams) / accepted.probabilities(ngrams)
            )
            return pa.array(
                np.add.reduceat(log_ratios, counts_to_offsets(lengths)[:-1]) / lengths
            )

        return rows.withColumn(
            "log_ratio", sliced_arrow_udf(score_urls, "double")("url")
        )


def fit_url_model(examples: DataFrame) -> UrlModel:
    """Fit a model on the distinct ``url`` and ``label`` pairs; a true label means rejected.

    20% of the URLs are held out for calibration, and the models keep every n-gram of the rest.
    Rows with a null label are ignored.
    """
    urls = (
        examples.select(text_or_empty("url").alias("url"), "label").dropna().distinct()
    )
    urls = materialize(urls.withColumn("held_out", uniform("url") < _HOLDOUT_FRACTION))
    train_df = urls.filter("NOT held_out")
    holdout_df = urls.filter("held_out")
    partial_counts = train_df.mapInArrow(
        _count_ngrams, "label boolean, gram long, n long"
    )
    sums = expr("sum(if(label, n, 0)) AS rejected"), expr(
        "sum(if(label, 0, n)) AS accepted"
    )
    counts = stage_as_table(partial_counts.groupBy("gram").agg(*sums))
    model = UrlModel(
        counts, _collect_models(counts) if fits_broadcast(counts) else None
    )
    scored = model.with_log_ratio(holdout_df).selectExpr("log_ratio AS score", "label")
    return replace(model, calibration=fit_calibration(scored))


class MarkovModel:
    """Sorted n-gram counts, with the total and distinct count of bytes following each context."""

    def __init__(self, counts: pa.Table) -> None:
        self.grams = counts["gram"].to_numpy()
        ngram_counts = counts["n"].to_numpy()
        self.contexts, context_idx = np.unique(self.grams >> 8, return_inverse=True)
        # The last entries are sentinels for an unseen n-gram or context.
        self.counts = np.append(ngram_counts, 0)
        self.totals = np.append(np.bincount(context_idx, ngram_counts), 0)
        self.varieties = np.append(np.bincount(context_idx), 1)

    def probabilities(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return the smoothed probability of each byte, given its n-grams ordered by length."""
        probs = np.full(len(ngrams[0]), 1 / 256)
        for ngram in ngrams:
            context = find_sorted(self.contexts, ngram >> 8)
            count = self.counts[find_sorted(self.grams, ngram)]
            n_distinct = self.varieties[context]
            probs = (count + n_distinct * probs) / (self.totals[context] + n_distinct)
        return probs


def _encode_ngrams(urls: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Encode the n-gram ending at each byte and end marker, for every context length.

    Each n-gram is packed into an integer: a leading 1, the context, then the byte. Also returns
    the URL lengths, including the end marker.
    """
    data, offsets = unpack_binary(urls)
    lengths = np.diff(offsets) + 1
    symbols = np.insert(data, offsets[1:], 0xFE).astype(np.int64)
    positions = expand_counts(lengths)[1]
    packed = 0
    ngrams = []
    for lag in range(MAX_CONTEXT_LENGTH + 1):
        # 0xFE (end marker) and 0xFF (start padding) never occur in valid UTF-8.
        packed = (
            packed | np.where(positions >= lag, np.roll(symbols, lag), 0xFF) << 8 * lag
        )
        ngrams.append(packed | 1 << 8 * (lag + 1))
    return ngrams, lengths


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (True, False):
            urls = batch["url"].filter(pc.equal(batch["label"], label))
            for chunk in slice_by_bytes(urls, 1 << 20):
                ngrams, counts = np.unique(
                    np.concatenate(_encode_ngrams(urls[chunk])[0]), return_counts=True
                )
                labels = pa.repeat(label, len(ngrams))
                yield pa.record_batch([labels, ngrams, counts], ["label", "gram", "n"])


def _collect_models(counts: DataFrame) -> tuple[MarkovModel, MarkovModel]:
    table = counts.toArrow().sort_by("gram")
    class_tables = (
        pa.table({"gram": table["gram"], "n": table[label]}) for label in _CLASS_NAMES
    )
    rejected, accepted = (
        MarkovModel(t.filter(pc.greater(t["n"], 0))) for t in class_tables
    )
    return rejected, accepted


def _score_by_joins(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``log_ratio`` using distributed joins, without collecting the counts.

    Ratios for the ``BROADCAST_GRAMS`` most frequent n-grams are broadcast, and the rest use a
    shuffle join. No shuffled n-gram can be a hot key, since that many are at least as frequent.
    """
    rows_with_id = stage_as_table(
        rows.withColumn("_row", monotonically_increasing_id())
    )
    ngrams = rows_with_id.select("_row", "url").mapInArrow(
        _extract_longest_ngrams, "_row long, gram long"
    )
    freqs = stage_as_table(ngrams.groupBy("gram").count())
    ratios = stage_as_table(
        _compute_ngram_log_ratios(freqs, counts).join(freqs.hint("merge"), "gram")
    )
    most_frequent = ratios.orderBy(desc("count"), "gram").limit(BROADCAST_GRAMS)
    hot_ratios = broadcast(materialize(most_frequent))
    rare_scored = ngrams.join(hot_ratios, "gram", "left_anti").join(
        ratios.hint("merge"), "gram"
    )
    # Sum as decimals so that the result does not depend on row order.
    mean = expr("double(sum(cast(ratio AS decimal(18, 15)))) / count(*) AS log_ratio")
    row_scores = (
        ngrams.join(hot_ratios, "gram")
        .unionByName(rare_scored)
        .groupBy("_row")
        .agg(mean)
    )
    return rows_with_id.join(row_scores.hint("merge"), "_row").drop("_row")


def _extract_longest_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["url"]):
            ngrams, lengths = _encode_ngrams(batch["url"][chunk])
            row_ids = np.repeat(batch["_row"][chunk].to_numpy(), lengths)
            yield pa.record_batch([row_ids, ngrams[-1]], ["_row", "gram"])


def _compute_ngram_log_ratios(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the log ``ratio`` of each highest-order ``gram``.

    This is the join-based equivalent of :meth:`MarkovModel.probabilities`. At most 256 n-grams
    share a context or an (n-1)-byte suffix, so there are no hot join keys.
    """
    sizes = range(1, MAX_CONTEXT_LENGTH + 2)
    context = shiftright("gram", 8)
    context_stats = counts.groupBy(context.alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASS_NAMES),
        *(count_if(col(label) > 0).alias(f"{label}_variety") for label in _CLASS_NAMES),
    )
    suffixes = ngrams.select(
        explode(array(*map(_ngram_suffix, sizes))).alias("gram")
    ).distinct()
    with_counts = suffixes.join(counts.hint("merge"), "gram", "left").withColumn(
        "context", context
    )
    stats = stage_as_table(
        with_counts.join(context_stats.hint("merge"), "context", "left").fillna(0)
    )

    def filter_by_size(size: int) -> DataFrame:
        return stats.filter(col("gram").between(1 << 8 * size, (2 << 8 * size) - 1))

    def interpolate(label: str) -> Column:
        total, n_distinct, backoff = (
            col(f"{label}_{x}") for x in ("total", "variety", "chance")
        )
        smoothed = (col(label) + n_distinct * backoff) / (total + n_distinct)
        return when(total > 0, smoothed).otherwise(backoff).alias(f"{label}_chance")

    level = filter_by_size(1).withColumns(
        {f"{label}_chance": lit(1 / 256) for label in _CLASS_NAMES}
    )
    for size in sizes[:-1]:
        lower_order = level.select(
            col("gram").alias("ending"), *map(interpolate, _CLASS_NAMES)
        ).hint("merge")
        level = (
            filter_by_size(size + 1)
            .withColumn("ending", _ngram_suffix(size))
            .join(lower_order, "ending")
        )
    return level.select(
        "gram", log(interpolate("rejected") / interpolate("accepted")).alias("ratio")
    )


def _ngram_suffix(size: int) -> Column:
    """Return the last ``size`` bytes of ``gram`` as an encoded n-gram."""
    return col("gram").bitwiseAND((1 << 8 * size) - 1).bitwiseOR(1 << 8 * size)
