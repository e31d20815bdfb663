"""Count calls to a family of UDFs across a corpus of SQL scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.functions.sql_text import DEFAULT_PREFIX
from emberscope.jobs.arguments import Source, load, require_source_and_output
from emberscope.operators.udfs import udf_usage
from emberscope.plans.staging import materialize
from emberscope.sources.folders import read_texts


def report_udf_usage(
    spark: SparkSession,
    scripts: Source,
    output: str,
    mode: str = "full",
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write one usage line per calling script to text files in the new folder ``output``.

    ``mode`` is ``full``, which distinguishes calls by their arguments, or ``short``.
    """
    require_source_and_output(scripts, output)
    usage = materialize(udf_usage(load(spark, scripts, read_texts), mode, prefix))
    usage.select("usage_line").write.text(str(output))
    return usage
