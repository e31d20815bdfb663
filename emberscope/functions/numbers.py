"""Strict conversions from strings and epoch milliseconds that never raise on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, regexp_replace, when

METRIC_TYPE = "decimal(38,6)"
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# The first branch is the fast path. Near-zero values are checked as doubles, because casting
# 1e-999999999 to decimal would hang. Values like 999...9 that round up to the limit are still
# accepted, since the unrounded value is below it.
METRIC_VALUE_SQL = r"""CASE
    WHEN {0} RLIKE r'\A-?\d{{1,23}}(\.\d+)?\z' THEN try_cast({0} AS decimal(38,6))
    WHEN NOT {0} RLIKE r'\A-?\d+(\.\d+)?([eE][-+]?\d+)?\z' THEN NULL
    WHEN abs(try_cast({0} AS double)) < 1e-7 THEN 0
    WHEN abs(try_cast({0} AS decimal(38,6))) <= 1e24BD - if({0} RLIKE r'\A-?[0.]*9', 0, 1e-6BD)
        THEN try_cast({0} AS decimal(38,6))
    END"""
COUNTER_SQL = r"try_cast(regexp_extract({0}, r'\A\d{{1,18}}\z', 0) AS bigint)"


def parse_metric_value(text: str) -> Column:
    """Parse a string column as a decimal rounded to six places.

    Returns null for non-numeric input, including ``NaN``, and for magnitudes of 1e24 or more.
    The limit leaves headroom to sum values without overflow.
    """
    return expr(METRIC_VALUE_SQL.format(text))


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, or return null if invalid."""
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def parse_counter(text: str) -> Column:
    """Parse a string column of 1 to 18 digits as a bigint, or return null if invalid."""
    return expr(COUNTER_SQL.format(text))


def number_text(number: Column) -> Column:
    """Format an integer or decimal in plain notation, without trailing fractional zeros."""
    return regexp_replace(number.cast("string"), r"(?:\.0*|(\.\d*[1-9])0*)\z", "$1")


def floor_div(column: str, divisor: int) -> Column:
    """Floor-divide an integer column by ``divisor``. Exact for positive and negative values."""
    return expr(f"({column}) div {divisor} - if(({column}) % {divisor} < 0, 1, 0)")


def to_utc_date(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))
