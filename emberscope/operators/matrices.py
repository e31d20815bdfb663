"""Build multiple comparison matrices at once, each with one column per query.

A pivot needs one set of columns for the whole DataFrame, known before the job runs. Here
each log or run has its own columns, so a matrix row stores its cells in an array. Very wide
matrices are split into column chunks (*sheets*) to bound the row size in Spark. The chunks
are reassembled into full rows on write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, explode, expr, floor, lit

from emberscope.functions.names import ascii_lower
from emberscope.plans.joins import lookup_join, with_group_size
from emberscope.plans.ordered import assign_range_blocks, number_rows
from emberscope.plans.staging import materialize, repartition_across_cores

SHEET_COLUMNS = 1000
CELLS_PER_PART = 5_000_000


@dataclass(frozen=True)
class Matrices:
    """A collection of matrices, one per ``by`` group.

    ``columns`` contains ``column_no``, ``heading`` and the query identifiers. ``rows`` contains
    ``name``, ``cells`` (one element per column in the sheet) and the row's output ``part``.
    Both contain ``sheet`` and ``is_last``, which flags the last sheet of a matrix.
    """

    by: Sequence[str]
    columns: DataFrame
    rows: DataFrame

    def cells(self) -> DataFrame:
        """Return one row per cell with its column metadata; empty cells have a null ``value``."""
        cells = self.rows.selectExpr(
            "*", "posexplode(cells) AS (slot, value)"
        ).selectExpr(
            *self.by,
            "name",
            "value",
            f"sheet * {SHEET_COLUMNS} + slot + 1 AS column_no",
        )
        return lookup_join(
            cells, self.columns, [*self.by, "column_no"], salt=None, how="inner"
        )

    def per_field(self, column: str, names: Mapping[str, str]) -> Matrices:
        """Split struct cells into one matrix per field, keyed by its mapped name in ``column``."""
        stack_args = ", ".join(
            f"'{name}', cells.{field}" for field, name in names.items()
        )
        return Matrices(
            [*self.by, column],
            self.columns.withColumn(column, explode(lit(list(names.values())))),
            self.rows.selectExpr(
                *self.rows.drop("cells").columns,
                f"stack({len(names)}, {stack_args}) AS ({column}, cells)",
            ),
        )

    def without_empty(self) -> Matrices:
        """Return only the matrices that have at least one row."""
        return replace(
            self, columns=self.columns.join(self.rows, [*self.by, "sheet"], "semi")
        )


def matrix_columns(
    queries: DataFrame, by: Sequence[str], key: str, suffix: str = "column_no"
) -> DataFrame:
    """Assign each query a matrix column, ordered by ``key``, with its ``label`` as the heading.

    Duplicate labels within a matrix (case-insensitive) get ``_<suffix>`` appended; their
    columns are never merged.
    """
    normalized, block = assign_range_blocks(
        queries.withColumn("_folded", ascii_lower("label")), [*by, key]
    )
    numbered = number_rows(normalized, by, [key], "column_no", block).withColumn(
        "sheet", expr(f"(column_no - 1) div {SHEET_COLUMNS}")
    )
    salt = None if block is None else expr("sheet")
    with_width = with_group_size(numbered, by, salt, "_width")
    return materialize(
        with_group_size(with_width, [*by, "_folded"], salt, "_alike").selectExpr(
            *queries.columns,
            "column_no",
            "sheet",
            f"(sheet + 1) * {SHEET_COLUMNS} >= _width AS is_last",
            f"if(_alike > 1, concat(label, '_', {suffix}), label) AS heading",
        )
    )


def fill_matrices(
    columns: DataFrame, values: DataFrame, by: Sequence[str], key: str
) -> Matrices:
    """Pivot ``values`` (at most one per query and ``name``) into the :func:`matrix_columns` layout.

    As in a full outer join, a matrix has a row for every name found in any of its queries.
    """
    sheet_key = [*by, "sheet"]
    sparse_cells = materialize(
        values.join(columns, [*by, key]).selectExpr(
            *sheet_key,
            "name",
            f"named_struct('slot', int((column_no - 1) % {SHEET_COLUMNS}), 'value', value) AS cell",
        )
    )
    sheet_widths = columns.groupBy(*sheet_key, "is_last").agg(
        expr("int(count(*)) AS width")
    )
    row_index = dense_rank().over(Window.partitionBy(*by).orderBy("name")) - 1
    cell_offset = row_index * F.sum("width").over(Window.partitionBy(*by, "name"))
    # End every sheet row with a sentinel, so null-padding before each cell also fills trailing gaps.
    sentinels = (
        sparse_cells.select(*by, "name")
        .distinct()
        .join(sheet_widths.hint("merge"), list(by))
        .withColumn("part", floor(cell_offset / CELLS_PER_PART))
        .withColumn("cell", expr("named_struct('slot', width, 'value', NULL)"))
    )
    dense_cells_sql = """slice(flatten(transform(known, (cell, i) -> concat(
                   array_repeat(NULL, cell.slot - coalesce(get(known, i - 1).slot + 1, 0)),
                   array(cell.value)))), 1, element_at(known, -1).slot)"""
    rows = (
        repartition_across_cores(
            sparse_cells.unionByName(sentinels, allowMissingColumns=True),
            *sheet_key,
            "name",
        )
        .groupBy(*sheet_key, "name")
        .agg(
            expr("sort_array(collect_list(cell)) AS known"),
            expr("max(is_last) AS is_last"),
            expr("max(part) AS part"),
        )
        .selectExpr(
            *sheet_key, "is_last", "part", "name", f"{dense_cells_sql} AS cells"
        )
    )
    return Matrices(by, columns, materialize(rows))


def single_row_matrices(
    columns: DataFrame, by: Sequence[str], value_col: str
) -> Matrices:
    """Transpose one attribute of :func:`matrix_columns` into a row named after it."""
    cells = expr(
        f"sort_array(collect_list(struct(column_no, {value_col}))).{value_col} AS cells"
    )
    rows = columns.groupBy(*by, "sheet", "is_last").agg(cells)
    return Matrices(
        by, columns, rows.withColumns({"name": lit(value_col), "part": expr("0L")})
    )
