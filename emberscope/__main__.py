"""Command-line interface: ``python -m emberscope <command> <input> <output> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from emberscope.jobs import (
    archives,
    comparisons,
    execution_reports,
    live,
    log_reports,
    rule_reports,
    split_logs,
    stored_tables,
    udf_reports,
)
from emberscope.jobs.arguments import require_choice
from emberscope.queries import all_queries
from emberscope.session import get_session
from emberscope.sinks.reports import SHOWN_ROWS
from emberscope.storage import escape_glob


def run_query(
    spark: SparkSession,
    tables: str,
    output: str,
    name: str = "execution_costs",
    show: bool = False,
) -> None:
    """Run a named query on a folder of tables and write the result as Parquet.

    ``show`` prints the first 100 rows.
    """
    queries = all_queries()
    require_choice("name", name, queries)
    queries[name](spark, tables).write.parquet(output)
    if show:
        spark.read.parquet(escape_glob(output)).show(SHOWN_ROWS, truncate=False)


# Each command takes a session, an input and an output; remaining parameters become CLI options.
COMMANDS = (
    log_reports.analyze_logs,
    log_reports.analyze_history_folder,
    execution_reports.analyze_executions,
    split_logs.split_logs_by_execution,
    split_logs.elapsed_from_split_logs,
    comparisons.compare_queries,
    comparisons.compare_reports,
    comparisons.compare_from_lz4,
    rule_reports.extract_rule_metrics,
    rule_reports.repair_rule_files,
    rule_reports.compare_rule_files,
    rule_reports.profile_rules,
    udf_reports.report_udf_usage,
    archives.decode_lz4_logs,
    archives.report_archives,
    stored_tables.load_event_tables,
    stored_tables.load_task_reports,
    live.follow_feed,
    run_query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberscope", description="Analyse Spark event logs."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].split("; return")[0].rstrip(".")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, source, output, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(source.name, help="a file, a folder or a glob")
        subparser.add_argument(output.name, help="the folder to write to")
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                action=(
                    argparse.BooleanOptionalAction
                    if isinstance(option.default, bool)
                    else None
                ),
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    local_cores = arguments.pop("local")
    try:
        job(get_session(local_cores), **arguments)
    except (ValueError, FileExistsError, AnalysisException) as error:
        raise SystemExit(f"emberscope: {error}") from error


if __name__ == "__main__":
    main()
