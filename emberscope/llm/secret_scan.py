"""Secret scanning with built-in Spark functions: a single pass with no shuffle or Python UDFs.

Fixed regex patterns detect secrets with a known format. In addition, every long run of a single
character class is a candidate, and is reported if its sliding-window Shannon entropy reaches the
threshold for that class, unless it matches the allow list.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from emberscope.llm.texts import text_or_empty

WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` and its window entropy threshold, ``least_bits``, in bits per character."""

    kind: str
    alphabet: str
    least_bits: float


# A random window has about 3.35 bits of entropy per character in hex and 4.05 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

# Known false positives: words and paths, constants, camel-case names, numbers, UUIDs,
# and placeholders.
ALLOW_LIST = (
    r"^[A-Z]?[a-z_/+-]+$",
    r"^[A-Z_/+-]+$",
    r"^[_/]?(?:[A-Z]?[a-z]{2,}+[_/-]?+)++[0-9]{0,4}$",
    r"^[0-9_/+-]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|changeme|abcdefghij|0123456789|1234567890)",
)

_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_SPANS_TYPE = "array<struct<start: long, order: int, end: long, kind: string>>"


def scan_secrets(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :func:`find_secret_spans` for every row.

    Null text is treated as empty and has no spans. Duplicate rows and null ids are preserved.
    """
    return docs.select(
        "doc_id", find_secret_spans(text_or_empty(), **options).alias("spans")
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", **options) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by secrets with ``mask``.

    All rows and columns are preserved. Text without secrets, including null text, is unchanged.
    """

    def redact(spans: Column) -> Column:
        masked = _let(
            split(text_or_empty(), ""), lambda text: _mask_spans(text, spans, mask)
        )
        return when(size(spans) > 0, masked).otherwise(col("text"))

    return docs.withColumn(
        "text", _let(find_secret_spans(text_or_empty(), **options), redact)
    )


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = WINDOW,
) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` (in code points) of each secret.

    The kinds ``assign`` (a keyword with a value of six or more characters), ``access`` (an access
    key id) and ``hex`` (24 or more lowercase hex digits) are always reported. An entropy-based span
    covers the whole run, and is dropped if it matches ``allow_list`` or is contained in an earlier
    span. Spans are sorted by start, then by kind in the order listed here.
    """

    def make_entropy_predicate(
        character_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        return lambda run: when(
            run.rlike("|".join(allow_list) or "(?!)"), False
        ).otherwise(
            max_window_entropy(run, character_class.alphabet, window)
            >= character_class.least_bits
        )

    regex_detectors = {
        "assign": (
            f"{_KEYWORD_PATTERN}{_VALUE_CHAR_PATTERN}+",
            lambda match: match.rlike(f"^{_KEYWORD_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}"),
        ),
        "access": ("AKIA[A-Z0-9]{16,}", lambda match: lit(True)),
        "hex": (
            _build_run_pattern(string.digits + "abcdef", 24),
            lambda match: lit(True),
        ),
    }
    entropy_detectors = {
        c.kind: (_build_run_pattern(c.alphabet, window), make_entropy_predicate(c))
        for c in classes
    }
    detectors = regex_detectors | entropy_detectors

    def find_all_spans(text: Column) -> Column:
        span_arrays = (
            _find_match_spans(text, i, kind, *detector)
            for i, (kind, detector) in enumerate(detectors.items())
        )
        return sort_array(concat(*span_arrays))

    def drop_nested_entropy_spans(spans: Column) -> Column:
        return _let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["order"] < len(regex_detectors))
                | (span["end"] > max_ends[i]),
            ),
        )

    return transform(
        _let(_let(text, find_all_spans), drop_nested_entropy_spans),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def max_window_entropy(run: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Return the maximum sliding-window entropy of a run of ``alphabet``, in bits per character.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts. Each step
    updates two counts and adjusts the sum incrementally, so no window is recounted.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrement = when(outgoing >= 0, deltas[counts[outgoing] - 1]).otherwise(0.0)
        total = (
            acc["total"]
            - decrement
            + deltas[counts[incoming] - (incoming == outgoing).cast("int")]
        )
        counts = transform(
            counts,
            lambda count, i: count
            + (i == incoming).cast("int")
            - (i == outgoing).cast("int"),
        )
        return make_state(
            counts, total, least(acc["least"], when(step["is_full"], total))
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaves"),
                (i + 1 >= window).alias("is_full"),
            ),
        )

    codes = transform(split(run, ""), lambda char: instr(lit(alphabet), char) - 1)
    initial_state = make_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(terms[window])
    )
    return (
        math.log2(window)
        - aggregate(_let(codes, build_steps), initial_state, slide_window)["least"]
        / window
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex matching maximal runs of at least ``min_length`` characters of ``alphabet``."""
    char_class = "[" + "".join(rf"\x{{{ord(char):x}}}" for char in alphabet) + "]"
    return f"{char_class}{{{min_length},}}"


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values with an O(log n)-pass prefix scan."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, nvl(get(acc, i - stride), lit(0)))
        )

    def prefix_scan(numbers: Column) -> Column:
        exponents = sequence(lit(0), log2(size(numbers)).cast("int"))
        return aggregate(exponents, numbers, scan_step)

    return _let(values.cast("array<long>"), prefix_scan)


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    return _running(array_prepend(spans["end"], 0), greatest)


def _find_match_spans(
    text: Column,
    order: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return spans of matches passing ``predicate``, with offsets from match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        strides = zip_with(
            matches,
            split(text, pattern),
            lambda match, gap: length(gap) + length(match),
        )
        nullable_spans = zip_with(
            matches,
            _running(strides, lambda a, b: a + b),
            lambda match, end: when(
                match.isNotNull() & predicate(match),
                struct(end - length(match), lit(order), end, lit(kind)),
            ),
        )
        spans = array_compact(nullable_spans).cast(_SPANS_TYPE)
        return when(exists(matches, predicate), spans).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return _let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _mask_spans(characters: Column, spans: Column, mask: str) -> Column:
    def join_gaps(max_ends: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            gap_chars = F.slice(
                characters,
                (max_ends[i] + 1).cast("int"),
                (start - max_ends[i]).cast("int"),
            )
            include_gap = (start > max_ends[i]) | (i == 0) | (i == size(spans))
            return when(include_gap, array_join(gap_chars, ""))

        starts = array_append(spans["start"], size(characters).cast("long"))
        return array_join(transform(starts, extract_gap), mask)

    return _let(_running_max_ends(spans), join_gaps)
