"""Helpers for collecting job and row metrics from Spark's status tracker and status store."""

import uuid
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError


@dataclass
class WorkMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark):
    """Yield a :class:`WorkMetrics` that is populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = WorkMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    metrics.jobs = len(job_ids)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session the status store evicts skipped stages first; they processed no rows.
        with suppress(Py4JJavaError):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += attempt.inputRecords()
            metrics.rows_shuffled += attempt.shuffleWriteRecords()


def record_calls(monkeypatch, spark, method_name: str) -> list:
    """Patch a DataFrame method and return a list that collects each subsequent call's result."""
    results, dataframe_cls = [], type(spark.range(0))
    original_method = getattr(dataframe_cls, method_name)

    def wrapper(*args, **kwargs):
        results.append(original_method(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(dataframe_cls, method_name, wrapper)
    return results
