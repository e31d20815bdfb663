"""Regression model that predicts stage duration from size metrics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberscope.models.moments import centred_dot_sql, double, compute_moments
from emberscope.operators.stages import completions, sum_named_metric
from emberscope.plans.staging import materialize

# Stage size metrics, named without the "internal.metrics." prefix.
_SIZE_METRICS = {
    "input_bytes": "input.bytesRead",
    "remote_bytes": "shuffle.read.remoteBytesRead",
    "local_bytes": "shuffle.read.localBytesRead",
    "written_bytes": "shuffle.write.bytesWritten",
    "spilled_bytes": "diskBytesSpilled",
}
_FEATURES = [
    f"log1p(double(greatest({name}, 0)))" for name in ("num_tasks", *_SIZE_METRICS)
]
_MAX_LOG_DURATION = np.log(2.0**63)


@dataclass(frozen=True)
class DurationModel:
    """Power-law model: least-squares fit of ln(1 + duration) on ln(1 + x) of each size metric."""

    centre: np.ndarray
    slopes: np.ndarray
    level: float

    @classmethod
    def fit(cls, examples: DataFrame) -> DurationModel | None:
        """Fit on :func:`build_stage_examples` output in one pass; return ``None`` if empty."""
        row_count, mean, covariance = compute_moments(
            examples, [*_FEATURES, "log1p(duration_ms)"]
        )
        if not row_count:
            return None
        # Drop components with near-zero variance, which contain only floating-point noise.
        eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
        basis = eigenvectors[:, eigenvalues > 1e-12]
        slopes = basis @ (
            basis.T @ covariance[:-1, -1] / eigenvalues[eigenvalues > 1e-12]
        )
        return cls(mean[:-1], slopes, mean[-1])

    def predict(self, stages: DataFrame) -> DataFrame:
        """Add ``predicted_ms``, clamped to be finite and non-negative."""
        fitted_sql = f"{double(self.level)} + {centred_dot_sql(_FEATURES, self.centre, self.slopes)}"
        clamped_sql = f"least(greatest({fitted_sql}, 0), {double(_MAX_LOG_DURATION)})"
        return stages.withColumn("predicted_ms", expr(f"expm1({clamped_sql})"))


def build_stage_examples(logs: DataFrame) -> DataFrame:
    """Return the size metrics and duration of each successful stage attempt."""
    columns = ["stage_id", "duration_ms", "num_tasks"]
    return (
        completions(logs, *columns, "failure_reason", "accumulables")
        .filter("stage_id IS NOT NULL AND duration_ms >= 0 AND failure_reason IS NULL")
        .select(
            "log_id",
            "line_no",
            *columns,
            *(
                sum_named_metric(f"internal.metrics.{m}").alias(n)
                for n, m in _SIZE_METRICS.items()
            ),
        )
    )


def predict_stage_duration(
    logs: DataFrame, test_filter: str = "stage_id % 5 = 0"
) -> DataFrame:
    """Predict durations for stages matching ``test_filter``, training on the remaining stages."""
    examples = materialize(build_stage_examples(logs))
    model = DurationModel.fit(examples.filter(f"NOT ({test_filter})"))
    test_set = examples.filter(test_filter).withColumn(
        "predicted_ms", expr("double(NULL)")
    )
    predictions = model.predict(test_set) if model else test_set
    return predictions.select("log_id", "line_no", "duration_ms", "predicted_ms")
