"""Jobs for decoding and reporting on compressed log archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope import storage
from emberscope.jobs.arguments import (
    Source,
    load,
    report_aside,
    report_damaged_files,
    require_source_and_output,
)
from emberscope.operators import stages
from emberscope.plans.staging import materialize
from emberscope.schema import STAGE_COMPLETED
from emberscope.sinks.keyed_table import KeyedTable
from emberscope.sinks.reports import (
    format_elapsed_lines,
    format_stage_lines,
    write_reports,
)
from emberscope.sinks.runs import Run
from emberscope.sinks.text_files import safe_name
from emberscope.sources.archives import lz4_lines, lz4_logs, rolling_logs
from emberscope.sources.codecs import select_eof_rows
from emberscope.sources.events import read_events
from emberscope.sources.listing import list_files

_LEDGER_SCHEMA = "path string, run_no int, status string, lines bigint, elapse bigint"


def decode_lz4_logs(spark: SparkSession, archives: Source, output: str) -> DataFrame:
    """Decode archives to Parquet in ``<output>/decoded``; return the numbered lines.

    Partition ``kind=line`` holds the lines, and ``kind=file`` has one row per archive. Damaged
    files are read up to the point of corruption and listed under ``_damaged``.
    """
    require_source_and_output(archives, output)
    decoded_df = lz4_lines(load(spark, archives, list_files), with_ends=True)
    decoded_df = decoded_df.selectExpr("*", "if(line IS NULL, 'file', 'line') AS kind")
    decoded_df.write.partitionBy("kind").parquet(f"{output}/decoded")
    stored_df = spark.read.schema(decoded_df.schema).parquet(
        storage.escape_glob(f"{output}/decoded")
    )
    report_damaged_files(select_eof_rows(stored_df.filter("kind = 'file'")), output)
    return stored_df.filter("kind = 'line'").select("path", "line_no", "line")


def read_rolling_logs(spark: SparkSession, folders: Source, output: str) -> DataFrame:
    """Return the lines of rolling logs, and list their unreadable files under ``_damaged``."""
    require_source_and_output(folders, output)
    logs = rolling_logs(load(spark, folders, list_files))
    report_aside(logs.unreadable, output, "damaged")
    return logs.lines


def report_archives(
    spark: SparkSession, archives: Source, output: str, run_no: int = 0
) -> DataFrame:
    """Write stage and elapsed reports for unprocessed archives; return the ledger.

    The ledger is upserted last and report writes are idempotent, so an interrupted run is safe
    to retry. Damaged files are also recorded in the ledger and are not retried. ``run_no`` labels
    this run's entries; by default it increments with each run that records any.
    """
    require_source_and_output(archives, output)
    ledger = KeyedTable(spark, f"{output}/ledger", _LEDGER_SCHEMA, ["path"])
    pending_files = load(spark, archives, list_files).join(
        ledger.read(), "path", "left_anti"
    )
    columns = ["duration_ms", "accumulables"]
    stage_events = materialize(
        read_events(
            lz4_logs(pending_files), [STAGE_COMPLETED], columns, or_file_ends=True
        )
    )
    eof_rows = select_eof_rows(stage_events, "log_id")
    if eof_rows.isEmpty():
        return ledger.read()

    log_ids = eof_rows.select("log_id")
    elapsed = stages.summed_durations(log_ids, stage_events)
    with Run(spark, f"{output}/reports", "report_archives") as run:
        write_reports(
            log_ids,
            {
                "stage": format_stage_lines(stages.stage_report(stage_events)),
                "elapse": format_elapsed_lines(elapsed),
            },
            run,
            lambda report: f"{safe_name(report['log_id'])}/{report['kind']}",
            replace=True,
        )
    ledger.upsert(
        eof_rows.join(elapsed, "log_id").selectExpr(
            "log_id AS path",
            f"{int(run_no) or ledger.version() + 1} AS run_no",
            "if(problem IS NULL, 'complete', 'damaged') AS status",
            "lines",
            "elapse",
        )
    )
    return ledger.read()
