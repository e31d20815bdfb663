"""Spark configuration tuned for event logs. These settings affect performance, not results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Favor GC throughput over pause time, and size metaspace to avoid full GCs while loading Spark.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
)


def get_session(
    local_cores: int | None = None, driver_memory: str = "6g"
) -> SparkSession:
    """Get or create a session on the cluster, or in local mode if ``local_cores`` is set."""
    builder = (
        SparkSession.builder.appName("emberscope")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # AQE regenerates the full plan description after every stage.
        .config("spark.sql.ui.explainMode", "simple")
        # Per-session class loaders slow down compilation of generated code in tasks.
        .config("spark.sql.artifact.isolation.enabled", "false")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", driver_memory)
            .config("spark.driver.extraJavaOptions", " ".join(_LOCAL_JVM_OPTIONS))
            .config("spark.ui.showConsoleProgress", "false")
        )
    spark = builder.getOrCreate()
    _apply_defaults(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use when AQE cannot determine one."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_unset_defaults(spark: SparkSession, defaults: dict) -> dict:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _apply_defaults(spark: SparkSession) -> None:
    """Apply partition sizing defaults for event logs without overriding explicit settings."""
    # Minimum input split and shuffle partition sizes. Logs compress 10x and are slow to parse,
    # so Spark's megabyte-scale defaults would leave most cores idle on a moderately sized table.
    defaults = {
        "spark.sql.files.openCostInBytes": 128 * 1024,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 128 * 1024,
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = default_partition_count(spark)
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, changes: dict) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
