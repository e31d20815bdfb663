"""Exact medians of integer columns, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    get,
    shiftright,
    sort_array,
)

from emberscope.plans.joins import lookup_join
from emberscope.plans.ordered import assign_range_blocks, with_running_aggregates
from emberscope.plans.staging import materialize

LARGEST_SORTED_GROUP = 20_000


def array_median(values: Column) -> Column:
    """Return the median of a small array of doubles or decimals, or null if it is empty."""
    ordered = sort_array(values)
    size = array_size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def _exact_median(integers: Column) -> Column:
    return array_median(integers.cast("array<decimal(20,0)>"))


def _medians_by_sorting(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*by).agg(
        *(
            _exact_median(collect_list(column)).alias(f"median_{column}")
            for column in columns
        )
    )


def _medians_by_counting(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute medians by locating the one or two middle values from cumulative value counts."""
    group_keys = [*by, "group_size", "measure"]
    counts = rows.unpivot([*by, "group_size"], list(columns), "measure", "value")
    counts = counts.groupBy(*group_keys, "value").agg(count("*").alias("copies"))
    counts, block = assign_range_blocks(counts, [*group_keys, "value"])
    ranked = with_running_aggregates(
        counts, group_keys, ["value"], block, below=(F.sum, col("copies"))
    )
    ranked = ranked.fillna(0, ["below"])
    middle_values = ranked.filter(
        "group_size BETWEEN 2 * below AND 2 * (below + copies)"
    ).selectExpr(
        *by,
        *(f"if(measure = '{column}', value, NULL) AS {column}" for column in columns),
    )
    return _medians_by_sorting(middle_values, by, columns)


def exact_medians(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str], salt: Column
) -> DataFrame:
    """Return one row per group with a decimal ``median_<column>`` for each non-null column.

    Small groups are sorted in memory. Large groups are ranked across tasks and never
    collected into a single one. Reads ``rows`` several times.
    """
    group_sizes = rows.groupBy(*by).agg(count("*").alias("group_size"))
    large_groups = materialize(
        group_sizes.filter(f"group_size > {LARGEST_SORTED_GROUP}")
    )
    if large_groups.isEmpty():
        return _medians_by_sorting(rows, by, columns)
    with_sizes = lookup_join(rows, large_groups, by, salt)
    return _medians_by_sorting(
        with_sizes.filter("group_size IS NULL"), by, columns
    ).unionByName(
        _medians_by_counting(with_sizes.filter("group_size IS NOT NULL"), by, columns)
    )
