"""Task failure prediction using features available at launch time.

The model is a table of host failure rates and a table of multipliers for the *launch
context*: locality, whether the task is a retry, and whether it is speculative. Both are derived
from one grouped count, so training takes a single pass regardless of the number of tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberscope.models.moments import double
from emberscope.operators.tasks import tasks
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.ordered import block_index
from emberscope.plans.staging import materialize

_CONTEXT_COLUMNS = ["locality", "is_retry", "speculative"]

# Pseudocount of tasks used to shrink host failure rates towards the overall rate.
PRIOR_TASKS = 10
# A context gets a multiplier only if its failure count differs from the count expected from host
# rates by more than SIGNIFICANCE standard deviations. The PRIOR_FAILURES pseudocount shrinks
# that multiplier towards 1.
SIGNIFICANCE = 4
PRIOR_FAILURES = 5


@dataclass(frozen=True)
class FailureModel:
    """Per-host ``host_rate``, per-context ``multiplier`` and a fallback rate for unseen hosts."""

    hosts: DataFrame
    contexts: DataFrame
    overall_rate: float

    @classmethod
    def fit(cls, examples: DataFrame) -> FailureModel | None:
        """Fit on :func:`build_task_examples` output; return ``None`` if empty."""
        counts = materialize(
            examples.groupBy("host", *_CONTEXT_COLUMNS).agg(
                expr("count(*) AS tasks"), expr("count_if(failed) AS failures")
            )
        )
        by_host = counts.groupBy("host").agg(
            expr("sum(tasks) AS tasks"), expr("sum(failures) AS failures")
        )
        overall_rate, avg_host_tasks = by_host.selectExpr(
            "sum(failures) / sum(tasks)", "avg(tasks)"
        ).first()
        if overall_rate is None:
            return None
        # Use the same shrinkage weight for all hosts to preserve their ranking.
        weight = avg_host_tasks / (avg_host_tasks + PRIOR_TASKS)
        rate_sql = f"{double(weight)} * (failures / tasks) + {double((1 - weight) * overall_rate)}"
        hosts = by_host.selectExpr("host", f"least({rate_sql}, 1) AS host_rate")
        contexts = (
            lookup_join(counts, hosts, ["host"], hash_salt(*_CONTEXT_COLUMNS))
            .groupBy(*_CONTEXT_COLUMNS)
            .agg(
                expr(f"sum(failures) + {PRIOR_FAILURES} AS observed"),
                expr(f"sum(tasks * host_rate) + {PRIOR_FAILURES} AS expected"),
            )
            .filter(f"abs(observed - expected) > {SIGNIFICANCE} * sqrt(expected)")
            .selectExpr(*_CONTEXT_COLUMNS, "observed / expected AS multiplier")
        )
        return cls(hosts, contexts, overall_rate)

    def predict(self, launches: DataFrame) -> DataFrame:
        """Add ``risk``. The multiplier scales the hazard, so the risk stays in [0, 1]."""
        joined = lookup_join(launches, self.hosts, ["host"], block_index())
        joined = lookup_join(joined, self.contexts, _CONTEXT_COLUMNS, block_index())
        rate_sql = f"coalesce(host_rate, {double(self.overall_rate)})"
        return joined.selectExpr(
            *launches.columns,
            f"coalesce(1 - pow(1 - {rate_sql}, multiplier), {rate_sql}) AS risk",
        )


def build_task_examples(logs: DataFrame) -> DataFrame:
    """Return the launch features and failure label of each task.

    Killed tasks are excluded because it is unknown whether they would have failed.
    """
    columns = ["task_id", "failed", "host", "locality", "speculative"]
    return (
        tasks(logs, *columns, "killed", "task_attempt")
        .filter("task_id IS NOT NULL AND failed IS NOT NULL AND killed IS NOT TRUE")
        .selectExpr("log_id", "line_no", *columns, "task_attempt > 0 AS is_retry")
    )


def predict_task_failure(
    logs: DataFrame, test_filter: str = "task_id % 5 = 0"
) -> DataFrame:
    """Predict failure risk for tasks matching ``test_filter``, training on the remaining tasks."""
    examples = materialize(build_task_examples(logs))
    model = FailureModel.fit(examples.filter(f"NOT ({test_filter})"))
    test_set = examples.filter(test_filter)
    scored = (
        model.predict(test_set)
        if model
        else test_set.withColumn("risk", expr("double(NULL)"))
    )
    return scored.select("log_id", "line_no", "failed", "risk")
