"""All keys, passwords and tokens in this module are fake test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from emberscope.llm import queries
from emberscope.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_table_rows,
    with_edge_case_ids,
)

RANDOM_KEY = "q7Zk2LmX9vRt4WbN8cYh3JdP"
KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FIXED_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_peak_entropy(text, window=20):
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    return max(
        -sum(c / window * math.log2(c / window) for c in counts)
        for counts in window_counts
    )


def brute_force(text):
    candidates = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            FIXED_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    allow_pattern = "|".join(ALLOW_LIST).replace(r"\p{XDigit}", "[0-9a-fA-F]")
    for priority, char_class in enumerate(CHARACTER_CLASSES, len(FIXED_PATTERNS)):
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]{{20,}}", text):
            if (
                not re.search(allow_pattern, match[0])
                and reference_peak_entropy(match[0]) >= char_class.least_bits
            ):
                candidates.append(
                    (match.start(), priority, match.end(), char_class.kind)
                )
    candidates.sort()
    return tuple(
        (kind, start, end)
        for i, (start, _, end, kind) in enumerate(candidates)
        if kind in FIXED_PATTERNS
        or not any(end <= previous[2] for previous in candidates[:i])
    )


def collect_spans(spark, *texts):
    rows = (
        scan_secrets(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.spans)) for row in rows]


def test_spans_use_code_point_offsets_and_rejected_matches_consume_input(spark):
    texts = (
        "🙂é Token = 'abc123' x",
        "token=token: abcdefg",
        "AKIA" + "Z" * 15,
        "x" + "c" * 24,
    )
    assert collect_spans(spark, *texts) == [
        [("assign", 3, 18)],
        [],
        [],
        [("hex", 1, 25)],
    ]


def test_entropy_scan_detects_unknown_key_formats_and_respects_allow_list(spark):
    non_secrets = [
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        "uncopyrightablesquidjumpz",
        "getQuickBrownFoxJumpsOverLazyDog",
        "/usr/share/quickjump/vexing_fonts",
        "EXAMPLE" + RANDOM_KEY,
        "a1" * 9 + "zz9z9z",
    ]
    expected_spans = {
        f"use {RANDOM_KEY}.": [("entropy_base64", 4, 28)],
        "9F3A7C1E5B2D8046FA1C": [("entropy_hex", 0, 20)],
        "z" * 90 + RANDOM_KEY: [("entropy_base64", 0, 114)],
    }
    assert collect_spans(spark, *expected_spans) == list(expected_spans.values())
    assert not any(collect_spans(spark, *non_secrets))


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("abcdefgh"[: length % 8 + 1], k=length))
        for length in range(7, 67)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "run string")
    for text, entropy in df.select(
        "run", max_window_entropy(col("run"), "abcdefgh", 7)
    ).collect():
        assert entropy == pytest.approx(reference_peak_entropy(text, 7), abs=1e-9)


def secret_edge_case_rows():
    rng = random.Random(6)
    fragments = [
        "password",
        "API_key",
        "toKen",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABCDEF0123",
    ]
    fragments += ["🙂", "deadbeef0987", "x", RANDOM_KEY, "ſecret", "."]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)]
    return with_edge_case_ids(edge_case_rows()) + list(
        enumerate([*texts, "é token=abcdef " * 3000], 1000)
    )


def test_edge_cases_match_brute_force_without_python_udfs_or_shuffle(spark):
    rows = secret_edge_case_rows()
    scanned_df = scan_secrets(documents(spark, rows))
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in scanned_df.collect()
    )
    assert actual == Counter((doc_id, brute_force(text or "")) for doc_id, text in rows)
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_redaction_masks_merged_spans_and_preserves_other_text(spark):
    def reference_redact(text):
        secret_mask = bytearray(len(text))
        for _, start, end in brute_force(text):
            secret_mask[start:end] = b"\1" * (end - start)
        for span in reversed(list(re.finditer(b"\1+", secret_mask))):
            text = text[: span.start()] + "#" + text[span.end() :]
        return text

    rows = secret_edge_case_rows()
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    expected = Counter(
        (doc_id, text and reference_redact(text)) for doc_id, text in rows
    )
    assert Counter(row[:2] for row in redacted_df.collect()) == expected


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    text_by_id = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    actual = queries.secret_scan(spark, sample_dir).collect()
    assert len(actual) == len(text_by_id) and any(row.spans for row in actual)
    for row in actual:
        spans = brute_force(text_by_id[row.doc_id])
        pattern_spans = ",".join(
            ":".join(map(str, span)) for span in spans if span[0] in FIXED_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in FIXED_PATTERNS
        )
