"""The URLs in this module are synthetic test data."""

import math
import random
from collections import Counter, defaultdict
from itertools import chain
from statistics import fmean

import pytest
from pyspark.sql.functions import lit, nullif

from emberscope.llm import queries, url_filter
from emberscope.llm.corpus import uniform
from emberscope.llm.url_filter import filter_urls, fit_url_model, match_rules
from emberscope.plans import joins


def pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.withColumns(
        {name: lit("extra") for name in ("host", "rule", "fit", "label")}
    )


def generate_spam_and_news_urls(rng, n_pairs, get_domain):
    for _ in range(n_pairs):
        yield f"http://win{rng.randrange(999)}.{get_domain('spam')}/casino-bonus?id={rng.random()}"
        yield f"https://{get_domain('news')}/2026/{rng.choice(['world', 'arts'])}/{rng.randrange(9999)}"


def grams(url):
    padded = b"\xff" * 5 + url.encode() + b"\xfe"
    return [
        [padded[end - size : end] for size in range(1, 7)]
        for end in range(6, len(padded) + 1)
    ]


def force_joins(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(url_filter, "BROADCAST_GRAMS", 30)


@pytest.fixture(params=["in_memory", "joined"])
def either_way(request, monkeypatch):
    if request.param == "joined":
        force_joins(monkeypatch)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.borg/\n": ("É.borg", "/\n", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = (
        match_rules(pages(spark, expected), queries.URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [row[2:] for row in actual] == list(expected.values())


def test_log_ratio_matches_reference_witten_bell_models(spark, either_way):
    urls = dict.fromkeys(
        generate_spam_and_news_urls(random.Random(1), 60, lambda kind: f"{kind}.test")
    )
    examples_df = pages(spark, urls).selectExpr("url", "contains(url, 'spam') AS label")

    def mean_log_likelihood(url, label):
        class_urls = [row.url for row in train_rows if row.label == label]
        ngram_counts = Counter(
            ngram
            for train_url in class_urls
            for ngrams in grams(train_url)
            for ngram in ngrams
        )
        total = 0.0
        for ngrams in grams(url):
            prob = 1 / 256
            for ngram in ngrams:
                context_counts = {
                    g: n for g, n in ngram_counts.items() if g[:-1] == ngram[:-1]
                }
                if context_counts:
                    prob = context_counts.get(ngram, 0) + len(context_counts) * prob
                    prob /= sum(context_counts.values()) + len(context_counts)
            total += math.log(prob)
        return total / len(grams(url))

    train_rows = examples_df.filter(uniform("url") >= 0.2).collect()
    test_urls = [
        "",
        "é",
        "http://win7.other.test/casino",
        "https://news.test/2026/arts/1",
    ]
    scored_rows = (
        fit_url_model(examples_df)
        .with_log_ratio(pages(spark, test_urls).select("url"))
        .collect()
    )
    assert sorted(row.url for row in scored_rows) == sorted(test_urls)
    for url, log_ratio in scored_rows:
        assert log_ratio == pytest.approx(
            mean_log_likelihood(url, True) - mean_log_likelihood(url, False)
        )


def test_model_does_not_truncate_vocabulary_above_500k_ngrams(spark):
    rng = random.Random(4)
    hosts = [f"http://{rng.randbytes(32).hex()}.test/" for _ in range(6000)]
    labeled_urls = [
        f"{host}{'ab'[i % 2]}{page}" for i, host in enumerate(hosts) for page in (1, 2)
    ]
    train_urls = [
        row.url
        for row in pages(spark, labeled_urls).filter(uniform("url") >= 0.2).collect()
    ]
    counts_by_context = defaultdict(Counter)
    for url in train_urls:
        for ngram in chain.from_iterable(grams(url)):
            counts_by_context[url[-2], ngram[:-1]][ngram] += 1
    assert (
        sum(n > 1 for counts in counts_by_context.values() for n in counts.values())
        > 500_000
    )

    def log_prob(ngrams, label):
        prob = 1 / 256
        for ngram in ngrams:
            if counts := counts_by_context[label, ngram[:-1]]:
                prob = (counts[ngram] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    test_urls = hosts[:200]
    expected = [
        fmean(log_prob(ngrams, "b") - log_prob(ngrams, "a") for ngrams in grams(u))
        for u in test_urls
    ]
    result_df = filter_urls(
        pages(spark, test_urls + labeled_urls), {"test/a": "allow", "test/b": "block"}
    )
    unmatched_rows = result_df.filter("rule IS NULL").orderBy("page_id").collect()
    assert [row.log_ratio for row in unmatched_rows] == pytest.approx(expected)


def test_join_based_scoring_matches_in_memory_scoring(spark, monkeypatch):
    rng = random.Random(3)
    urls = list(
        generate_spam_and_news_urls(
            rng, 80, lambda kind: rng.choice([f"{kind}.test", "other.test"])
        )
    )
    pages_df = pages(spark, [*urls, None, "", "http://é.test/数\0", "x" * 50_000])
    pages_df = pages_df.union(pages_df).withColumn("page_id", nullif("page_id", lit(3)))
    rules = {"spam.test/": "block", "news.test/": "allow"}
    expected = filter_urls(pages_df, rules).orderBy("page_id").collect()
    force_joins(monkeypatch)
    monkeypatch.setattr(
        url_filter, "MarkovModel", lambda _: pytest.fail("counts were collected")
    )
    actual = filter_urls(pages_df, rules).orderBy("page_id").collect()
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-12)


def test_unmatched_urls_are_classified_by_model(spark, either_way):
    rng = random.Random(2)
    urls = list(generate_spam_and_news_urls(rng, 200, lambda kind: f"{kind}.test"))
    urls += generate_spam_and_news_urls(rng, 50, lambda kind: "unlisted.test")
    urls += [None, "", "x" * 50_000, urls[0]]
    rules = {"spam.test/": "block", "news.test/": "allow"}
    actual = filter_urls(pages(spark, urls), rules).orderBy("page_id").collect()
    assert [row.verdict for row in actual[:500]] == ["block", "allow"] * 250
    assert all(row.rule is None for row in actual[400:503])
    assert (
        all(0 <= row.block_chance <= 1 and row.verdict for row in actual)
        and len(actual) == 504
    )


def test_unmatched_urls_default_to_allow_when_a_training_class_is_missing(
    spark, either_way
):
    result_df = filter_urls(
        pages(spark, ["http://a.test/", "http://b.test/"]), {"a.test/": "block"}
    )
    verdicts = result_df.select("verdict", "block_chance").collect()
    assert sorted(verdicts) == [("allow", 0.5), ("block", 0.5)]
    assert filter_urls(pages(spark, []), {}).collect() == []


def test_query_model_agrees_with_rules_on_held_out_urls(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    held_out_df = spark.read.parquet(f"{input_dir}/pages.parquet").filter(
        uniform("url") < 0.2
    )
    matched_df = (
        queries.url_filter(spark, input_dir)
        .filter("rule IS NOT NULL")
        .join(held_out_df, "page_id")
    )
    assert (
        matched_df.selectExpr(
            "avg(int((block_chance > 0.5) = (verdict = 'block')))"
        ).first()[0]
        > 0.9
    )
