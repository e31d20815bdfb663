"""Order-dependent calculations over groups that are too large for one task.

A standard window function shuffles a whole group to one task. These helpers split each group
into consecutive blocks, carry one summary row per block forward, and run the window per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    lit,
    shiftright,
    spark_partition_id,
)

from emberscope.plans.staging import materialize

BLOCK_BITS = 14
SMALL_TABLE_ROWS = 50_000

RunningAggregate = tuple[Callable[[str], Column], Column]


def block_index(column: Column | str = "line_no") -> Column:
    """Bucket integers, such as line numbers, ids or milliseconds, into fixed-width blocks."""
    return shiftright(column, BLOCK_BITS)


def assign_range_blocks(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, Column | None]:
    """Range-partition rows into balanced blocks, for sort keys that are not dense integers.

    Returns the rows and their block column, which is ``None`` if all rows fit in one block.
    Range boundaries are sampled, so the result is materialized to keep the assignment stable.
    """
    rows = materialize(rows)
    if rows.count() <= SMALL_TABLE_ROWS:
        return rows, None
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned), expr("_range")


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
    block_as: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a running sum, minimum or maximum over the preceding rows of each group.

    Each aggregate is ``name=(F.sum | F.min | F.max, value)`` and is null for a group's first row.
    ``block`` must be non-decreasing along ``order``; see :func:`block_index` and
    :func:`assign_range_blocks`. Reads ``rows`` twice. ``block_as`` keeps the block as a column,
    so a later step can group by it and ``by`` without another shuffle.
    """

    def build_window_aggs(window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregates.items()
        }

    with_values = rows.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    if block is None:
        return with_values.withColumns(
            build_window_aggs(Window.partitionBy(*by).orderBy(*order))
        )
    with_blocks = with_values.withColumn("_block", block)
    carry_rows = (
        with_blocks.groupBy(*by, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(build_window_aggs(Window.partitionBy(*by).orderBy("_block")))
        .filter(" OR ".join(f"`{name}` IS NOT NULL" for name in aggregates))
        .withColumn("_carried", lit(True))
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(isnull("_carried"), *order)
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(build_window_aggs(block_window))
        .filter("_carried IS NULL")
        .withColumnRenamed("_block", block_as or "_block")
        .drop("_block", "_carried", "_range")
    )


def number_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str,
    block: Column | None,
) -> DataFrame:
    """Add a 1-based row number per group. See :func:`with_running_aggregates` for arguments."""
    with_counts = with_running_aggregates(
        rows, by, order, block, **{name: (F.sum, expr("1L"))}
    )
    return with_counts.withColumn(name, expr(f"coalesce({name}, 0) + 1"))


def with_previous_values(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: Column,
    lookback: int,
) -> DataFrame:
    """Add a ``previous`` array with the values of up to ``lookback`` preceding rows in the group.

    The last rows of each block are replicated into the next, so the window stays within a block.
    """
    block_size = max(1 << BLOCK_BITS, lookback)
    rows, block = assign_range_blocks(rows, [*by, *order])
    replicated = number_rows(rows, by, order, "_place", block).selectExpr(
        "*",
        f"explode(sequence(_place div {block_size}, (_place + {lookback}) div {block_size})) AS _block",
    )
    lookback_window = (
        Window.partitionBy(*by, "_block").orderBy("_place").rowsBetween(-lookback, -1)
    )
    return (
        replicated.withColumn("previous", collect_list(value).over(lookback_window))
        .filter(f"_block = _place div {block_size}")
        .drop("_block", "_place")
    )


def interval_overlap(
    intervals: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Run a sweep line over each group's half-open intervals, which must have positive lengths.

    Returns ``peak`` (the maximum concurrency), ``peak_at`` (when it is first reached),
    ``covered`` (the length of the intervals' union) and ``summed`` (the sum of their lengths).
    """
    endpoints_sql = f"array(named_struct('at', {start}, 'step', 1), named_struct('at', {end}, 'step', -1))"
    deltas = materialize(
        intervals.selectExpr(*by, f"inline({endpoints_sql})")
        .groupBy(*by, "at")
        .agg(F.sum("step").alias("step"))
    )
    concurrency = with_running_aggregates(
        deltas, by, ["at"], block_index("at"), level=(F.sum, col("step"))
    ).selectExpr(
        *by,
        "CAST(`at` AS decimal(20,0)) AS instant",
        "coalesce(level, 0) AS level_before",
        "coalesce(level, 0) + step AS level_after",
    )
    # Total length is sum(ends) - sum(starts), so starts and ends do not need to be paired.
    covered_sql = "sum(instant * (int(level_after = 0) - int(level_before = 0)))"
    return concurrency.groupBy(*by).agg(
        expr("max(level_after) AS peak"),
        expr("bigint(max_by(instant, struct(level_after, -instant))) AS peak_at"),
        expr(f"try_cast({covered_sql} AS bigint) AS covered"),
        expr("sum(instant * (level_before - level_after)) AS summed"),
    )
