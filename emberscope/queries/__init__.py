"""Query entry points that run on a directory of the tables in :mod:`emberscope.sources.tables`.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write files or tables
use a new directory under ``spark.checkpoint.dir``; call the job in :mod:`emberscope.jobs`
directly to choose the output path. ``sql/`` contains the DuckDB reference queries that the
tests compare results against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

_SQL_FOLDER = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_reference_sql(query_name: str) -> bool:
    """Check whether a query has reference SQL. Decoders, estimates and models have none."""
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def load_reference_sql(query_name: str) -> str:
    """Load a query's DuckDB reference SQL, which expects views named after the source tables."""
    shared_sql, query_sql = (
        (_SQL_FOLDER / f"{name}.sql").read_text() for name in ("log_terms", query_name)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql})"
