"""Critical path analysis of each query's stage DAG."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from emberscope.operators.attribution import (
    EXECUTION_KEY,
    OWNER_COLUMNS,
    aggregate_by_stage,
)
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.staging import materialize, stage_as_table
from emberscope.schema import JOB_START, STAGE_COMPLETED, is_event
from emberscope.sources.events import read_events

STAGES_PER_BLOCK = 50_000

_STAGE_KEY = [*EXECUTION_KEY, "stage_id"]
_BLOCK_KEY = [*EXECUTION_KEY, "block"]


def _build_stage_graph(logs: DataFrame) -> DataFrame:
    """Return the ``weight`` and ``parents`` of each completed stage owned by an execution."""
    events = read_events(
        logs,
        [JOB_START, STAGE_COMPLETED],
        [*OWNER_COLUMNS, "parent_ids", "duration_ms"],
    )
    completed_filter = f"FILTER (WHERE {is_event(STAGE_COMPLETED)})"
    stages = aggregate_by_stage(
        events,
        [],
        expr(f"sum(greatest(duration_ms, 0)) {completed_filter} AS weight"),
        expr(
            f"array_distinct(flatten(collect_set(parent_ids) {completed_filter})) AS parents"
        ),
    )
    return stages.filter("owner_id IS NOT NULL AND weight IS NOT NULL").selectExpr(
        "log_id", "owner_id AS execution_id", "stage AS stage_id", "weight", "parents"
    )


def _extend_longest_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute longest paths per block, visiting stages in topological (stage id) order."""
    current_block, ms_by_stage, depth_by_stage = None, {}, {}
    for batch in batches:
        path_ms, depths = [], []
        columns = batch.select(
            ["stage_id", "weight", "parents", "ms_in", "depth_in", *_BLOCK_KEY]
        )
        for stage_id, weight, parent_ids, ms_in, depth_in, *block in zip(
            *columns.to_pydict().values()
        ):
            if block != current_block:
                current_block, ms_by_stage, depth_by_stage = block, {}, {}
            visited_parents = [parent for parent in parent_ids if parent in ms_by_stage]
            path_ms.append(
                weight + max([ms_in, *map(ms_by_stage.get, visited_parents)])
            )
            depths.append(
                1 + max([depth_in, *map(depth_by_stage.get, visited_parents)])
            )
            ms_by_stage[stage_id], depth_by_stage[stage_id] = path_ms[-1], depths[-1]
        yield (
            batch.select([*_STAGE_KEY, "weight"])
            .append_column("chain_ms", pa.array(path_ms, pa.int64()))
            .append_column("depth", pa.array(depths, pa.int64()))
        )


def _longest_paths_within_blocks(stages: DataFrame) -> DataFrame:
    """Compute the maximum duration and maximum depth of the paths ending at each stage.

    ``ms_in`` and ``depth_in`` are the maximums found so far for paths from other blocks.
    """
    schema = (
        "log_id string, execution_id bigint, stage_id bigint,"
        " weight bigint, chain_ms bigint, depth bigint"
    )
    sorted_stages = stages.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, "stage_id"
    )
    return sorted_stages.mapInArrow(_extend_longest_paths, schema)


def _longest_paths_for_small_queries(stages: DataFrame) -> DataFrame:
    """Compute longest paths for queries that fit in one task, using a single block per query."""
    single_block_stages = stages.selectExpr(
        "*", "0 AS block", "0 AS ms_in", "0 AS depth_in"
    )
    return _longest_paths_within_blocks(single_block_stages)


def _longest_paths_for_large_queries(stages: DataFrame) -> DataFrame:
    """Compute longest paths over blocks of stage ids in parallel, iterating until convergence.

    A block is recomputed whenever a longer incoming path is found. A stage can therefore have
    rows from several iterations; its latest values are also its maximums.
    """
    stages = materialize(
        stages.selectExpr("*", f"stage_id div {STAGES_PER_BLOCK} AS block")
    )
    cross_block_edges = materialize(
        stages.selectExpr(*_STAGE_KEY, "block", "explode(parents) AS parent_id").filter(
            f"parent_id div {STAGES_PER_BLOCK} < block"
        )
    )
    incoming_paths = stages.limit(0).selectExpr(
        *_STAGE_KEY, "0L AS ms_in", "0L AS depth_in"
    )
    active_stages, results = stages, []
    while True:
        seeded = active_stages.join(incoming_paths, _STAGE_KEY, "left").fillna(
            0, ["ms_in", "depth_in"]
        )
        results.append(materialize(_longest_paths_within_blocks(seeded)))
        parents = results[-1].withColumnRenamed("stage_id", "parent_id")
        updates = stage_as_table(
            lookup_join(
                cross_block_edges,
                parents,
                [*EXECUTION_KEY, "parent_id"],
                hash_salt("stage_id"),
                "inner",
            )
            .join(incoming_paths, _STAGE_KEY, "left")
            .filter("ms_in IS NULL OR chain_ms > ms_in OR depth > depth_in")
            .selectExpr(*_STAGE_KEY, "block", "chain_ms AS ms_in", "depth AS depth_in")
        )
        if updates.isEmpty():
            return _max_per_stage(reduce(DataFrame.union, results))
        incoming_paths = materialize(
            _max_per_stage(incoming_paths.union(updates.drop("block")))
        )
        active_stages = lookup_join(
            stages,
            updates.select(*_BLOCK_KEY).distinct(),
            _BLOCK_KEY,
            None,
            "left_semi",
        )


def _max_per_stage(rows: DataFrame) -> DataFrame:
    metric_cols = rows.drop(*_STAGE_KEY).columns
    return rows.groupBy(*_STAGE_KEY).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def stage_critical_path(logs: DataFrame) -> DataFrame:
    """Compute each query's critical path: the stage time that parallel stages cannot eliminate.

    A stage's weight is the sum of its attempts' positive durations. Only listed parents in the
    same query and with a lower stage id are considered. ``critical_ms`` is the maximum total
    weight of any path, and ``depth`` is the maximum number of stages on any path.
    """
    stages = materialize(_build_stage_graph(logs))
    stage_counts = stages.groupBy(*EXECUTION_KEY).count()
    large_query_keys = stage_counts.filter(f"count > {STAGES_PER_BLOCK}").select(
        *EXECUTION_KEY
    )
    if large_query_keys.isEmpty():
        paths = _longest_paths_for_small_queries(stages)
    else:
        small_dags, large_dags = (
            lookup_join(
                stages, large_query_keys, EXECUTION_KEY, hash_salt("stage_id"), how
            )
            for how in ("left_anti", "left_semi")
        )
        paths = _longest_paths_for_small_queries(small_dags).unionByName(
            _longest_paths_for_large_queries(large_dags)
        )
    return paths.groupBy(*EXECUTION_KEY).agg(
        expr("count(*) AS stages"),
        expr("sum(weight) AS total_ms"),
        expr("max(chain_ms) AS critical_ms"),
        expr("max(depth) AS depth"),
    )
