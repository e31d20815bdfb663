"""Stage and repartition intermediate results to avoid recomputation and survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import weakref

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberscope.session import is_local, default_partition_count

_CHECKPOINTS: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="emberscope-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that plans can reuse it without recomputation."""
    if df not in _CHECKPOINTS:
        shared_folder(df.sparkSession)
        _CHECKPOINTS.add(df := df.checkpoint())
    return df


def stage_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so readers of wide rows can prune columns."""
    folder = scratch_folder(df.sparkSession, "staged")
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for data that is small but costly to process.

    An explicit partition count stops adaptive query execution from coalescing the partitions.
    """
    return df.repartition(default_partition_count(df.sparkSession), *keys)


def explode_once(df: DataFrame, array_sql: str, item_col: str) -> DataFrame:
    """Explode a computed array into one row per non-null element, with a 1-based ``position``.

    For a regular explode, the optimizer infers a non-empty filter and pushes it below the
    projection, so the array is evaluated three times. An outer explode avoids that filter.
    """
    exploded = df.selectExpr(
        "*", f"posexplode_outer({array_sql}) AS (position, {item_col})"
    )
    return exploded.filter(f"{item_col} IS NOT NULL").withColumn(
        "position", expr("position + 1L")
    )
