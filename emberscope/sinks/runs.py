"""Track job completion and determine which output files a rerun may overwrite.

A run creates the marker ``_runs/<job>.<n>.started`` before writing its first file and
``_runs/<job>.<n>.finished`` after its last. If it is interrupted, the next run of that job in the
same directory reuses its run ID and may overwrite files written since it started, except those
written during another run that finished.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

from emberscope import storage


@dataclass(frozen=True)
class UnfinishedRunWindows:
    """Time ranges, in epoch milliseconds, when only an interrupted run could have written."""

    since: float
    finished: list[tuple[int, int]]

    def include(self, mtime: int) -> bool:
        """Return whether a file with this modification time may be overwritten."""
        return self.since <= mtime and not any(
            start <= mtime <= end for start, end in self.finished
        )


def _read_run_times(
    spark: SparkSession, folder: str
) -> dict[str, tuple[int, int | None]]:
    """Return each run's start and finish times. The finish time is None for unfinished runs."""
    mtimes = storage.modification_times(spark, f"{folder}/_runs")
    run_ids = (
        marker.removesuffix(".started")
        for marker in mtimes
        if marker.endswith(".started")
    )
    return {
        run_id: (mtimes[f"{run_id}.started"], mtimes.get(f"{run_id}.finished"))
        for run_id in run_ids
    }


def unfinished_runs(spark: SparkSession, folder: str) -> list[str]:
    """List the runs that started writing to ``folder`` but have not finished."""
    return sorted(
        run_id
        for run_id, (_, end) in _read_run_times(spark, folder).items()
        if end is None
    )


class Run:
    """Context manager for a job run writing to ``folder``. Marks the run finished on success."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self.spark, self.folder = spark, str(folder)
        self.is_new_folder = not storage.exists(spark, self.folder)
        runs = {} if self.is_new_folder else _read_run_times(spark, self.folder)
        finished_runs = {
            run_id: times for run_id, times in runs.items() if times[1] is not None
        }
        run_id = f"{job}.{sum(finished_id.startswith(f'{job}.') for finished_id in finished_runs) + 1}"
        self._marker = f"{self.folder}/_runs/{run_id}"
        self._started = run_id in runs
        start_ms = runs[run_id][0] if self._started else math.inf
        self.leftovers = UnfinishedRunWindows(start_ms, list(finished_runs.values()))

    def start(self) -> None:
        """Create the start marker. A run rejected before this call writes nothing."""
        if not self._started:
            storage.create_marker(self.spark, f"{self._marker}.started")
            self._started = True

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None and self._started:
            storage.create_marker(self.spark, f"{self._marker}.finished")
