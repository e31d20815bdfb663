"""Tests for models and estimates, using brute-force references and held-out accuracy."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from emberscope import schema
from emberscope.functions.numbers import DAY_MS
from emberscope.models import kmeans, profiles, stage_duration, task_failure
from emberscope.operators import cluster_load, slowdowns, tasks
from tests.builders import job, line, log_lines, stage, start, task, update
from tests.results import area_under_curve, rows


def profile_table(spark, points):
    data = [
        ("a", execution_id, [float(x) for x in point])
        for execution_id, point in enumerate(points)
    ]
    return spark.createDataFrame(
        data, "log_id string, execution_id bigint, point array<double>"
    )


def make_skewed_points(count=600):
    """Generate five Gaussian blobs with a constant feature and one extreme outlier.

    A third of the points are duplicates of a single point.
    """
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 20, (5, 5))[rng.integers(0, 5, count)]
    points += rng.normal(0, 1, points.shape)
    points[:, 4] = 0
    points[::3], points[1] = points[0], 40
    return points


def test_profiles_ignore_negative_values_and_non_sql_tasks(spark):
    lines = [
        job(0, [0], 7),
        task(0, run_ms=9, read=-5),
        task(0, read=3),
        task(1),
        start(8),
    ]
    (profile,) = profiles.build_cost_profiles(log_lines(spark, a=lines)).collect()
    assert profile.execution_id == 7
    assert profile.point == pytest.approx(np.log1p([2, 10, 3, 0, 0]))


@pytest.mark.parametrize("count", [0, 1, 4, 600])
def test_nearest_neighbours_match_brute_force(spark, tiny_limits, count):
    points = make_skewed_points()[:count]
    actual = profiles.find_similar_executions(profile_table(spark, points)).collect()

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    pairs = {(row.execution_id, row.other_execution_id) for row in actual}
    assert len(actual) == len(pairs) == count * min(5, count - 1)
    for row in actual:
        row_distances = distances[row.execution_id]
        assert row.distance == pytest.approx(row_distances[row.other_execution_id])
        assert row.distance == pytest.approx(np.sort(row_distances)[row.place - 1])


def test_kmeans_converges_to_compact_clusters(spark):
    points = np.delete(make_skewed_points(3000), 1, axis=0)
    actual = sorted(profiles.cluster_executions(profile_table(spark, points)).collect())

    clusters = np.array([row.cluster for row in actual])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert [row.distance for row in actual] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    # The blobs have unit variance along four axes.
    assert (assigned_distances**2).mean() <= 4


def test_kmeans_finds_small_distant_cluster_in_large_dataset(spark):
    labels = np.repeat(range(5), [900, 900, 900, 900, 6])
    points = np.diag([9, 9, 9, 9, 90])[labels] + np.random.default_rng(1).normal(
        size=(3606, 5)
    )
    actual = sorted(profiles.cluster_executions(profile_table(spark, points)).collect())

    optimal_sse = sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(5)
    )
    assert sum(row.distance**2 for row in actual) <= 1.01 * optimal_sse


def test_kmeans_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MOST_PASSES", 1)
    monkeypatch.setattr(kmeans, "RESTARTS", 1)
    uniform_df = profile_table(spark, np.random.default_rng(0).random((3000, 5)))
    with pytest.raises(RuntimeError, match="has not settled"):
        kmeans.kmeans(uniform_df, 5, tolerance=0)


def test_extreme_outliers_form_singleton_clusters(spark):
    inliers = np.random.default_rng(0).normal(1, 0.01, (5000, 5))
    points = np.vstack([inliers, 30 * np.eye(5)[:3]])
    actual = sorted(profiles.cluster_executions(profile_table(spark, points)).collect())
    assert [row.distance for row in actual[-3:]] == [0, 0, 0]


@pytest.mark.parametrize("distinct", [0, 2, 5])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, distinct):
    points = np.eye(5)[:distinct].repeat([300, 1, 1, 1, 1][:distinct], axis=0)
    actual = profiles.cluster_executions(profile_table(spark, points)).collect()
    assert {(row.cluster, row.distance) for row in actual} == {
        (n, 0) for n in range(distinct)
    }


def test_anomaly_scores_are_squared_mahalanobis_distances(spark):
    points = make_skewed_points()
    centred = points - points.mean(axis=0)
    inv_cov = np.linalg.inv(np.cov(points.T, bias=True) + 0.001 * np.eye(5))
    actual = sorted(
        profiles.score_execution_anomalies(profile_table(spark, points)).collect()
    )

    expected = np.einsum("ij,jk,ik->i", centred, inv_cov, centred)
    assert [row.score for row in actual] == pytest.approx(expected)
    assert actual[1].unusual and not actual[0].unusual
    single_score_df = profiles.score_execution_anomalies(
        profile_table(spark, points[:1])
    )
    assert rows(single_score_df) == {("a", 0, 0.0, False)}


def make_sized_stages(held_out_factor=1):
    rng, lines, samples = random.Random(0), [], []
    for stage_id in range(300):
        num_tasks = rng.randrange(1, 99)
        bytes_read = rng.choice([-4, 0, rng.randrange(10**9)])
        duration = int(
            num_tasks**0.5 * (1 + max(bytes_read, 0)) ** 0.3 * rng.uniform(20, 40)
        )
        duration *= held_out_factor if stage_id % 5 == 0 else 1
        metrics = {"internal.metrics.input.bytesRead": bytes_read or "NaN"}
        lines.append(stage(stage_id, 0, duration, metrics, tasks=num_tasks))
        samples.append((num_tasks, max(bytes_read, 0), duration))
    return lines + [stage(None, 0, 5), stage(5, 9, 0)], np.log1p(samples)


def test_predicted_stage_durations_match_least_squares_fit(spark):
    lines, samples = make_sized_stages()
    design_matrix = np.column_stack([np.ones(300), samples[:, :2]])
    held_out = np.arange(300) % 5 == 0
    weights = np.linalg.lstsq(design_matrix[~held_out], samples[~held_out, 2])[0]

    for input_lines in (lines, make_sized_stages(held_out_factor=1000)[0]):
        actual = sorted(
            stage_duration.predict_stage_duration(
                log_lines(spark, a=input_lines)
            ).collect()
        )
        expected = np.expm1(design_matrix[held_out] @ weights)
        assert [row.predicted_ms for row in actual] == pytest.approx(expected)


def test_predictions_are_null_without_training_data(spark):
    logs_df = log_lines(spark, a=[stage(5, 0, 3), task(5, task_id=10)])
    assert rows(stage_duration.predict_stage_duration(logs_df)) == {("a", 1, 3, None)}
    assert rows(task_failure.predict_task_failure(logs_df)) == {("a", 2, False, None)}


def test_failure_model_learns_host_and_retry_effects_without_label_leakage(spark):
    rng, samples = random.Random(0), []
    for _ in range(4000):
        host, attempt = rng.choice(["a", "b", "c", "bad", None]), rng.choice(
            [0, 0, 0, 1]
        )
        risk = (0.2 if host == "bad" else 0.04) * (4 if attempt else 1)
        samples.append((host, attempt, rng.random() < risk))
    samples[0] = ("never seen", None, False)

    def predict_risks(flip_held_out):
        lines = [
            task(
                0,
                n,
                host=host,
                failed=failed ^ (flip_held_out and n % 5 == 0),
                Attempt=attempt,
            )
            for n, (host, attempt, failed) in enumerate(samples)
        ]
        logs_df = log_lines(
            spark, a=[*lines, task(0, 5, Killed=True), task(0, 5, failed=None)]
        )
        return [
            row.risk
            for row in sorted(task_failure.predict_task_failure(logs_df).collect())
        ]

    risks, (hosts, _, labels) = predict_risks(False), zip(*samples[::5])
    assert len(risks) == 800 and all(0 < risk < 1 for risk in risks)
    host_only_auc = area_under_curve([float(host == "bad") for host in hosts], labels)
    assert area_under_curve(risks, labels) > host_only_auc + 0.05
    assert predict_risks(True) == pytest.approx(risks)


def test_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(0)
    long_tailed = [int(rng.paretovariate(0.7)) for _ in range(30_000)]
    values = {"ANY": long_tailed, None: [7, 2**53 + 1, 2**60 + 1]}
    lines = [
        task(0, run_ms=ms, Locality=locality)
        for locality in values
        for ms in values[locality]
    ]
    actual = tasks.task_quantiles(log_lines(spark, a=lines)).collect()

    assert {row.measure for row in actual} == {"run_ms", "shuffle_write_bytes"}
    for row in (row for row in actual if row.measure == "run_ms"):
        sorted_values = np.sort(values[row.locality])
        assert (row.n, row.max_value) == (len(sorted_values), sorted_values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1


def test_distinct_statements_are_estimated_per_day_and_trailing_week(spark):
    days = {
        -1: ["", None],
        0: range(9000),
        5: range(6000, 20_000),
        7: ["a", "A", "a"],
        20: [None],
    }
    texts = {day: [x if x is None else str(x) for x in xs] for day, xs in days.items()}
    lines = [start(1, text, day * DAY_MS + 1) for day in texts for text in texts[day]]
    logs_df = log_lines(spark, a=[*lines, start(1)])
    actual = sorted(cluster_load.estimate_distinct_statements(logs_df).collect())

    assert [row.day for row in actual] == [
        date(1970, 1, 1) + timedelta(day) for day in days
    ]
    for row, day in zip(actual, days):
        week_texts = {
            text
            for window_day in range(day - 6, day + 1)
            for text in texts.get(window_day, [])
        }
        assert (row.starts, row.logs) == (len(texts[day]), 1)
        assert row.statements == pytest.approx(len(set(texts[day]) - {None}), rel=0.03)
        assert row.week_statements == pytest.approx(len(week_texts - {None}), rel=0.03)


def benchmark_run(label, start_ms, elapse=100, version="3.5.0", rule_ms=1, work=None):
    return [
        line(schema.LOG_START, {"Spark Version": version}),
        start(1, f"/*{label}*/", time=start_ms),
        update(1, f"a.Rule 0 / {rule_ms * 10**6} 0 / 1"),
        job(0, [0], 1),
        *(work or [task(0, run_ms=100, read=10)] * 4),
        stage(0, 0, elapse),
    ]


def test_each_injected_slowdown_cause_ranks_first(spark):
    baseline_task = task(0, run_ms=100, read=10)
    scenarios = {
        "more_data": {"work": [task(0, run_ms=300, read=30)] * 4},
        "skew": {
            "work": [task(0, run_ms=30, read=3)] * 3 + [task(0, run_ms=300, read=31)]
        },
        "slow_hosts": {"work": [task(0, run_ms=300, read=10, host="slow")] * 4},
        "retries": {
            "work": [baseline_task] * 4 + [task(0, run_ms=100, failed=True)] * 8
        },
        "planning_time": {"rule_ms": 5000, "elapse": 100},
        "spark_upgrade": {"version": "4.1.2"},
        "unexplained": {},
    }
    logs = {
        "elsewhere": [task(1, run_ms=100)] * 20
        + [task(1, run_ms=400, host="slow")] * 10
    }
    for query_id, (cause, overrides) in enumerate(scenarios.items()):
        logs |= {f"{cause} {n}": benchmark_run(f"sqlq{query_id}", n) for n in range(4)}
        logs[cause] = benchmark_run(f"sqlq{query_id}", 9, **{"elapse": 300} | overrides)
    # A reference query, run on the new version first, provides that version's slowdown factor.
    logs["witness 1"] = benchmark_run("sqlq99", 1, elapse=300, version="4.1.2")
    logs["witness 2"] = benchmark_run("sqlq99", 2)

    actual = slowdowns.explain_slowdowns(log_lines(spark, **logs)).collect()

    assert len(actual) == len(scenarios) * len(slowdowns.CAUSES)
    assert {(row.log_id, row.cause, row.place) for row in actual if row.likely} == {
        (cause, cause, 1) for cause in slowdowns.CAUSES
    }


@pytest.mark.parametrize("witnesses", [0, 2])
def test_slow_run_is_excluded_from_its_own_upgrade_factor(spark, witnesses):
    logs = {f"usual {n}": benchmark_run("sqlq1", n) for n in range(4)}
    large_input_tasks = [task(0, run_ms=300, read=29)] * 4
    logs["slow"] = benchmark_run(
        "sqlq1", 9, elapse=300, version="2.4.4", work=large_input_tasks
    )
    for n in range(witnesses):
        logs[f"later {n}"] = benchmark_run("sqlq1", 20 + n, version="2.4.4")

    actual = slowdowns.explain_slowdowns(log_lines(spark, **logs)).collect()

    assert {(row.log_id, row.cause, row.place) for row in actual if row.likely} == {
        ("slow", "more_data", 1)
    }
    (upgrade,) = (row for row in actual if row.cause == "spark_upgrade")
    assert upgrade.factor == (1 if witnesses else None)
