"""Jobs that write comparison matrices of stage metrics or elapsed time as CSV."""

from __future__ import annotations

from pyspark.sql import SparkSession

from emberscope.functions.delimited import QUOTING_MODES
from emberscope.functions.names import NAMING_STRATEGIES
from emberscope.jobs.arguments import (
    Source,
    load,
    load_logs,
    require_source_and_output,
    require_choice,
)
from emberscope.jobs.execution_reports import write_execution_reports
from emberscope.operators import comparisons
from emberscope.operators.matrices import Matrices
from emberscope.sinks.reports import write_matrices
from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import safe_name, safe_path
from emberscope.sources.archives import lz4_logs
from emberscope.sources.folders import read_texts
from emberscope.sources.listing import list_files
from emberscope.sources.report_files import is_report

MATRIX_FILE = "stage_metrics.csv"


def compare_queries(
    spark: SparkSession,
    logs: Source,
    output: str,
    name: str = MATRIX_FILE,
    elapsed: bool = False,
    naming: str = "default",
) -> Matrices:
    """Write a matrix comparing each log's queries to ``<output>/<log_id>/<name>``.

    Events are assigned to queries by id. The rows are the stage metrics, or only the total
    stage duration if ``elapsed`` is set.
    """
    require_source_and_output(logs, output)
    require_choice("naming", naming, NAMING_STRATEGIES)
    build_matrices = (
        comparisons.elapsed_matrices if elapsed else comparisons.stage_matrices
    )
    with Run(spark, output, "compare_queries") as run:
        matrices = build_matrices(load_logs(spark, logs, output), naming)
        write_matrices(
            matrices, run, lambda file: f"{safe_name(file['log_id'])}/{name}"
        )
    return matrices


def compare_reports(
    spark: SparkSession,
    reports: Source,
    output: str,
    name: str = MATRIX_FILE,
    elapsed: bool = False,
    per_run: bool = True,
    quoting: str = "standard",
) -> Matrices:
    """Merge stage or elapsed reports into a comparison matrix at ``<output>/<run>/<name>``.

    ``elapsed`` selects elapsed reports instead of stage reports. Reports are found recursively.
    With ``per_run``, each immediate subfolder of the input is a run with its own matrix;
    otherwise the whole input folder is one run. ``quoting`` is ``standard`` (the format this
    library writes) or ``plain`` (one row per line).
    """
    require_source_and_output(reports, output)
    require_choice("quoting", quoting, QUOTING_MODES)
    files = load(
        spark, reports, read_texts, is_report("elapse" if elapsed else "stage")
    )
    if elapsed:
        matrices = comparisons.elapsed_report_matrices(files, per_run)
    else:
        matrices = comparisons.stage_report_matrices(files, per_run, quoting)
    with Run(spark, output, "compare_reports") as run:
        write_matrices(matrices, run, lambda file: f"{safe_path(file['run'])}/{name}")
    return matrices


def compare_from_lz4(
    spark: SparkSession, archives: Source, output: str, naming: str = "default"
) -> Matrices:
    """Write per-execution reports and a ``stage_metrics.csv`` for each LZ4 log.

    Each log is identified by its archive path. Damaged archives are read as far as possible
    and listed under ``_damaged``.
    """
    require_source_and_output(archives, output)
    require_choice("naming", naming, NAMING_STRATEGIES)
    with Run(spark, output, "compare_from_lz4") as run:
        reports = write_execution_reports(
            lz4_logs(load(spark, archives, list_files)), run, naming
        )
        matrices = comparisons.span_matrices(reports.executions, reports.stage_totals)
        write_matrices(
            matrices, run, lambda file: f"{safe_name(file['log_id'])}/{MATRIX_FILE}"
        )
    return matrices
