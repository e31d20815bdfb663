"""Skew-resistant many-to-one joins that avoid shuffling a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from emberscope.plans.staging import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
MOST_LISTED_VALUES = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. Scans ``df``, so it should be cheap to read."""
    size_exprs = [str(48 + 8 * len(df.schema))] + [
        f"coalesce(bigint(octet_length(string(`{field.name}`))), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return (
        df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt: Column | None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with at most one row per key, using null-safe equality.

    The lookup table's size is estimated first. A small table is broadcast to avoid shuffling
    ``rows``. For a large table, each entry is replicated once per ``salt`` value seen for its
    key, which spreads a hot key over many tasks but reads ``rows`` twice. ``salt`` must be a
    deterministic function of a row, or ``None`` if the join key cannot be skewed.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return join_null_safe(rows, broadcast(lookup), on, how)
    if salt is None:
        return join_null_safe(rows, lookup.hint("merge"), on, how)
    return salted_lookup_join(rows, lookup, on, salt, how)


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "left",
) -> DataFrame:
    """Run the salted join that :func:`lookup_join` uses for large tables, without a size check."""
    salted = rows.withColumn("_salt", salt)
    replicated = join_null_safe(
        salted.select(*on, "_salt").distinct(), lookup.hint("merge"), on
    )
    return join_null_safe(salted, replicated.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def where_in(rows: DataFrame, keys: DataFrame, salt: Column) -> DataFrame:
    """Keep rows that match a row of ``keys`` on all of its columns, using null-safe equality.

    A small key set is pushed down to the scan as a filter. A large one is semi-joined with
    :func:`lookup_join`.
    """
    distinct_keys = keys.distinct()
    collected_keys = distinct_keys.take(MOST_LISTED_VALUES + 1)
    if len(collected_keys) > MOST_LISTED_VALUES:
        return lookup_join(rows, distinct_keys, keys.columns, salt, "left_semi")
    for column in keys.columns:
        values = {row[column] for row in collected_keys}
        rows = rows.filter(
            col(column).isin(values - {None}) | isnull(column) & (None in values)
        )
    if len(keys.columns) == 1:
        return rows
    return join_null_safe(rows, broadcast(distinct_keys), keys.columns, "left_semi")


def hash_salt(*columns: str) -> Column:
    """Hash ``columns`` into a salt, for rows that have no natural block index."""
    return pmod(xxhash64(*columns), lit(4096))


def with_group_size(
    rows: DataFrame, by: Sequence[str], salt: Column | None, name: str
) -> DataFrame:
    """Add each row's group size without shuffling the group to one task. Reads ``rows`` twice.

    ``salt`` may be ``None`` only if all rows are known to fit in one task.
    """
    if salt is None:
        return rows.withColumn(name, count("*").over(Window.partitionBy(*by)))
    salted = rows.withColumn("_salt", salt)
    partial_counts = salted.groupBy(*by, "_salt").agg(count("*").alias(name))
    group_sizes = partial_counts.withColumn(
        name, F.sum(name).over(Window.partitionBy(*by))
    )
    return join_null_safe(salted, group_sizes, [*by, "_salt"]).drop("_salt")
