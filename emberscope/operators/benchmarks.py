"""Cross-run tracking of benchmark queries, whose descriptions start with ``/*sqlq<n>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from emberscope.functions.names import extract_benchmark_label
from emberscope.operators.attribution import (
    EXECUTION_KEY,
    OWNER_COLUMNS,
    get_first_starts,
    attribute_to_executions,
)
from emberscope.operators.executions import compute_execution_costs
from emberscope.operators.stages import metric_totals
from emberscope.plans.joins import hash_salt, lookup_join
from emberscope.plans.medians import array_median
from emberscope.plans.ordered import with_previous_values
from emberscope.plans.staging import materialize
from emberscope.schema import EXECUTION_START, JOB_START, LOG_START, STAGE_COMPLETED
from emberscope.sources.events import read_events

RUN_ORDER = ["start_ms", *EXECUTION_KEY]
RECENT_RUNS = 5
REGRESSION_RATIO = 1.5


def get_benchmark_runs(logs: DataFrame) -> DataFrame:
    """Return executions with a non-null benchmark ``label``, ``start_ms`` and ``elapse``."""
    runs = compute_execution_costs(logs, "elapse").select(
        *EXECUTION_KEY,
        extract_benchmark_label("start.description").alias("label"),
        expr("start.time_ms AS start_ms"),
        "elapse",
    )
    return runs.filter(
        "label IS NOT NULL AND start_ms IS NOT NULL AND elapse IS NOT NULL"
    )


def with_spark_version(executions: DataFrame, logs: DataFrame) -> DataFrame:
    """Add ``spark_version`` from each log's first log start event, or null if it is missing."""
    versions = (
        read_events(logs, [LOG_START], ["spark_version"])
        .groupBy("log_id")
        .agg(expr("min_by(spark_version, line_no) AS spark_version"))
    )
    return lookup_join(executions, versions, ["log_id"], hash_salt("execution_id"))


def detect_benchmark_regressions(
    logs: DataFrame, window_size: int = RECENT_RUNS, threshold: float = REGRESSION_RATIO
) -> DataFrame:
    """Compare each run's stage time to the median of its label's previous ``window_size`` runs."""
    runs = get_benchmark_runs(logs)
    return (
        with_previous_values(
            runs, ["label"], RUN_ORDER, expr("double(elapse)"), window_size
        )
        .select(*runs.columns, array_median(col("previous")).alias("baseline"))
        .selectExpr(
            "*", "if(baseline > 0, try_divide(elapse, baseline), NULL) AS ratio"
        )
        .selectExpr("*", f"coalesce(ratio > {threshold}, false) AS regressed")
    )


def benchmark_version_comparison(logs: DataFrame) -> DataFrame:
    """Compare each benchmark query's stage metrics across Spark versions."""
    events = materialize(
        read_events(
            logs,
            [LOG_START, EXECUTION_START, JOB_START, STAGE_COMPLETED],
            [
                *OWNER_COLUMNS,
                "spark_version",
                "execution_id",
                "description",
                "accumulables",
            ],
        )
    )
    benchmark_executions = (
        get_first_starts(events, "description")
        .select(*EXECUTION_KEY, extract_benchmark_label("description").alias("label"))
        .filter("label IS NOT NULL")
    )
    by_version = (
        metric_totals(attribute_to_executions(events, STAGE_COMPLETED), EXECUTION_KEY)
        .filter("name IS NOT NULL AND value IS NOT NULL")
        .join(with_spark_version(benchmark_executions, events), EXECUTION_KEY)
        .groupBy("label", "name", "spark_version")
        .agg(
            expr("count(*) AS runs"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("double(sum(value)) / count(*) AS mean_value"),
        )
    )
    best_mean = F.min("mean_value").over(Window.partitionBy("label", "name"))
    return by_version.withColumn("best", best_mean).selectExpr(
        *by_version.columns, "if(best > 0, mean_value / best, NULL) AS ratio_to_best"
    )
