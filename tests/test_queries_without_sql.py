"""Compare decoders and models with Python reference implementations on the sample tables."""

import re
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberscope.models.profiles import build_cost_profiles
from emberscope.models.task_failure import build_task_examples
from emberscope.queries import (
    comparisons,
    executions,
    ingestion,
    models,
    load_reference_sql,
    rules,
)
from emberscope.sources.tables import SCHEMAS, read_table
from tests.odd_tables import write_table
from tests.results import area_under_curve, assert_matches_sql, assert_same_rows, rows


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def archived_lines(sample) -> list[tuple]:
    lines = []
    for file in pq.read_table(f"{sample}/lz4_logs.parquet").to_pylist():
        remaining, decoded = file["content"] or b"", b""
        while remaining.startswith(b"LZ4Block") and len(remaining) >= 21:
            token, compressed_size, raw_size = struct.unpack("<Bii", remaining[8:17])
            payload = remaining[21 : 21 + compressed_size]
            remaining = remaining[21 + compressed_size :]
            if len(payload) == compressed_size:
                decoded += (
                    payload
                    if token < 0x20
                    else pa.decompress(payload, raw_size, "lz4_raw", asbytes=True)
                )
        complete_lines = decoded.decode(errors="replace").split("\n")[:-1]
        lines += [
            (file["path"], line_no, line)
            for line_no, line in enumerate(complete_lines, 1)
        ]
    return lines


def test_decode_lz4_logs_matches_reference(spark, sample, archived_lines):
    assert rows(ingestion.decode_lz4_logs(spark, sample)) == set(archived_lines)


def test_compare_from_lz4_matches_reference_sql(
    spark, sample, archived_lines, tmp_path
):
    for table in SCHEMAS:
        write_table(tmp_path, table, archived_lines if table == "log_lines" else [])
    cells = comparisons.compare_from_lz4(spark, sample)
    assert (
        assert_matches_sql(cells, load_reference_sql("stage_metrics_by_span"), tmp_path)
        > 0
    )


def test_read_rolling_logs_matches_reference(spark, sample):
    logs = defaultdict(list)
    for file in pq.read_table(f"{sample}/rolling_logs.parquet").to_pylist():
        if match := re.search(r"eventlog_v2_(.*)/events_(\d+)_", file["path"]):
            codec = "zstd" if file["path"].endswith(".zstd") else None
            text = (
                pa.input_stream(pa.py_buffer(file["content"] or b""), codec)
                .read()
                .decode()
            )
            lines = re.findall(r"([^\n]*)\n|([^\n]+)", text)
            logs[match[1]] += [
                (int(match[2]), i, "".join(line)) for i, line in enumerate(lines)
            ]
    assert rows(ingestion.read_rolling_logs(spark, sample)) == {
        (log_id, line_no, file_no, line)
        for log_id, lines in logs.items()
        for line_no, (file_no, _, line) in enumerate(sorted(lines), 1)
    }


@pytest.fixture(scope="module")
def points(spark, sample) -> np.ndarray:
    profiles = build_cost_profiles(read_table(spark, sample, "log_lines"))
    return np.array([row.point for row in sorted(profiles.collect())])


def test_similar_executions_match_brute_force_nearest_neighbors(spark, sample, points):
    expected_distances = np.sort(
        np.linalg.norm(points[:, None] - points, axis=2), axis=1
    )[:, 1:6]
    neighbors = sorted(models.similar_executions(spark, sample).collect())
    assert [row.distance for row in neighbors] == pytest.approx(
        expected_distances.ravel()
    )


def test_clustering_cost_is_within_tolerance_of_best_kmeans_restart(
    spark, sample, points
):
    rng, costs = np.random.default_rng(1), []
    for _ in range(50):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    assignments = models.cluster_executions(spark, sample).collect()
    assert sum(row.distance**2 for row in assignments) <= 1.05 * min(costs)


def test_failure_model_auc_meets_host_failure_rate_baseline(spark, sample):
    examples = build_task_examples(read_table(spark, sample, "log_lines")).toPandas()
    training = examples[examples.task_id % 5 != 0]
    host_rates = training.groupby("host", dropna=False).failed.mean()
    scored = models.predict_task_failure(spark, sample).toPandas().merge(examples)
    baseline_auc = area_under_curve(
        scored.host.map(host_rates).fillna(training.failed.mean()), scored.failed
    )
    assert len(scored) == len(examples) - len(training)
    assert area_under_curve(scored.risk, scored.failed) >= baseline_auc - 0.01


def test_explain_slowdowns_covers_all_regressions_in_stage_plus_rule_time(
    spark, sample
):
    runs = executions.benchmark_regressions(spark, sample).join(
        rules.planning_share(spark, sample).drop("elapse"),
        ["log_id", "execution_id"],
        "left",
    )
    history, expected = defaultdict(list), []
    for run in runs.orderBy("start_ms", "log_id", "execution_id").collect():
        total_ms = run.elapse + (run.rule_ns or 0) / 1e6
        recent_totals = history[run.label][-5:]
        if (
            recent_totals
            and 0 < 1.5 * (baseline := float(np.median(recent_totals))) < total_ms
        ):
            expected.append(
                (run.log_id, run.execution_id, baseline, total_ms / baseline)
            )
        history[run.label].append(total_ms)

    top_causes_df = executions.explain_slowdowns(spark, sample).where("place = 1")
    actual = top_causes_df.select(
        "log_id", "execution_id", "baseline", "ratio"
    ).collect()
    assert expected
    assert_same_rows(actual, expected)
