"""Usage, cost and change impact analysis for a family of UDFs.

``scripts`` has ``path`` and ``content`` columns. UDFs are matched by name ``prefix``; see
:func:`emberscope.functions.sql_text.extract_udf_calls` for the two extraction modes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    contains,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
)

from emberscope.functions.paths import file_stem
from emberscope.functions.sql_text import (
    DEFAULT_PREFIX,
    extract_input_tables,
    extract_output_tables,
    extract_udf_calls,
)
from emberscope.operators.attribution import get_first_starts
from emberscope.operators.executions import compute_execution_costs
from emberscope.plans.graphs import connected_components, reach
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.staging import materialize
from emberscope.schema import EXECUTION_START
from emberscope.sources.events import read_events


def _may_contain_udf_call(prefix: str) -> Column:
    """Build a cheap substring pre-filter that lets most scripts skip regex matching."""
    return contains("content", lit(f".{prefix}"))


def udf_call_counts(
    scripts: DataFrame,
    modes: Sequence[str] = ("full", "short"),
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Count the occurrences of each distinct UDF call per script and mode."""
    calls_by_mode = (
        struct(
            lit(mode).alias("mode"),
            extract_udf_calls("content", mode, prefix).alias("calls"),
        )
        for mode in modes
    )
    return (
        scripts.filter(_may_contain_udf_call(prefix))
        .select("path", inline(array(*calls_by_mode)))
        .selectExpr("path", "mode", "explode(calls) AS call")
        .groupBy("path", "mode", "call")
        .agg(expr("count(*) AS occurrences"))
    )


def udf_usage(
    scripts: DataFrame, mode: str = "full", prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Build a usage line per script with UDF calls, e.g. ``q1|3|lib.soj_a:2|lib.soj_b:1``."""
    counts_sql = "transform(sort_array(calls), entry -> concat(entry.call, ':', entry.occurrences))"
    return (
        udf_call_counts(scripts, [mode], prefix)
        .groupBy("path")
        # collect_list is safe here: a script's distinct calls are no larger than its source row.
        .agg(
            expr("sum(occurrences) AS total"),
            expr("collect_list(struct(`call`, occurrences)) AS calls"),
        )
        .withColumn("stem", file_stem("path"))
        .selectExpr(
            "path",
            "stem",
            "total",
            f"concat_ws('|', stem, string(total), {counts_sql}) AS usage_line",
        )
    )


def frequent_udf_calls(
    scripts: DataFrame, min_share: float = 0.003, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the calls, including arguments, that make up at least ``min_share`` of all calls."""
    counts = materialize(
        scripts.filter(_may_contain_udf_call(prefix))
        .select(explode(extract_udf_calls("content", "full", prefix)).alias("call"))
        .groupBy("call")
        .agg(expr("count(*) AS occurrences"))
    )
    with_total = counts.withColumn(
        "total_calls", counts.selectExpr("sum(occurrences)").scalar()
    )
    return with_total.filter(f"occurrences >= {min_share} * total_calls")


def _explode_udf_calls(df: DataFrame, text_col: str, prefix: str) -> DataFrame:
    return df.withColumn(
        "udf", explode(array_distinct(extract_udf_calls(text_col, "short", prefix)))
    )


def udf_inventory(
    scripts: DataFrame, logs: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Summarize UDF usage in scripts and logged queries, flagging UDFs missing from either."""
    script_usage = (
        udf_call_counts(scripts, ["short"], prefix)
        .groupBy(expr("`call` AS udf"))
        .agg(expr("count(*) AS scripts"), expr("sum(occurrences) AS script_calls"))
    )
    starts = read_events(
        logs, [EXECUTION_START], ["execution_id", "description", "time_ms"]
    )
    execution_usage = (
        _explode_udf_calls(
            get_first_starts(starts, "description", "time_ms"), "description", prefix
        )
        .groupBy("udf")
        .agg(expr("count(*) AS executions"), expr("max(time_ms) AS last_run_ms"))
    )
    return (
        script_usage.join(execution_usage, "udf", "full")
        .fillna(0, ["scripts", "script_calls", "executions"])
        .selectExpr(
            "*",
            """CASE WHEN executions = 0 THEN 'never_run' WHEN scripts = 0 THEN 'not_in_scripts'
                    ELSE 'used' END AS status""",
        )
    )


def udf_execution_cost(logs: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Aggregate task metrics per UDF, attributing a query's full cost to every UDF it calls."""
    return (
        _explode_udf_calls(
            compute_execution_costs(logs, "tasks", "run_ms", "cpu_ns"),
            "start.description",
            prefix,
        )
        .groupBy("udf")
        .agg(
            expr("count(*) AS executions"),
            expr("count(DISTINCT log_id) AS logs"),
            *(
                expr(f"try_sum({metric}) AS {metric}")
                for metric in ("tasks", "run_ms", "cpu_ns")
            ),
        )
    )


def udf_downstream_scripts(
    scripts: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Find scripts that call a matching UDF and all scripts downstream in the table lineage.

    ``source_path`` is the nearest calling script and ``hops`` is the distance in table loads.
    """
    calls = extract_udf_calls("content", "short", prefix)
    nodes = scripts.filter("content IS NOT NULL").select(
        expr("path AS node"),
        (_may_contain_udf_call(prefix) & (size(calls) > 0)).alias("is_source"),
        extract_input_tables("content").alias("inputs"),
        extract_output_tables("content").alias("outputs"),
    )
    return reach(nodes).selectExpr("node AS path", "hops", "source AS source_path")


def udf_migration_groups(scripts: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Group scripts that share UDFs, directly or transitively, and must be migrated together."""
    callers = scripts.filter(_may_contain_udf_call(prefix)).select(
        "path",
        array_distinct(extract_udf_calls("content", "short", prefix)).alias("udfs"),
    )
    callers = (
        materialize(callers)
        .filter("size(udfs) > 0")
        .withColumn("anchor", array_min("udfs"))
    )
    # Link each script's UDFs to one anchor UDF, so the graph only needs UDF nodes.
    calls = callers.selectExpr("path", "anchor", "explode(udfs) AS udf")
    components = connected_components(calls.selectExpr("anchor AS a", "udf AS b"))
    udfs = materialize(
        calls.groupBy("udf")
        .agg(
            expr("min(path) AS first_path"), expr("count_if(udf = anchor) AS anchored")
        )
        .join(components.withColumnRenamed("node", "udf"), "udf", "left")
        .withColumn("component", coalesce("component", "udf"))
    )
    groups = udfs.groupBy("component").agg(
        expr("min(first_path) AS group_path"),
        expr("sum(anchored) AS group_scripts"),
        expr("count(*) AS group_udfs"),
    )
    anchors = lookup_join(
        udfs.selectExpr("udf AS anchor", "component"),
        groups,
        ["component"],
        hash_salt("anchor"),
    )
    return lookup_join(callers, anchors, ["anchor"], hash_salt("path")).select(
        "path", "group_path", "group_scripts", "group_udfs"
    )
