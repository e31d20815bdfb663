"""A Parquet table with atomic upserts by key.

Each change is written to a new directory and committed by creating a marker file. Files are
never overwritten or deleted, so readers always see the latest commit, even if a job is
interrupted. Only one writer at a time is supported.

Commit markers are grouped into numbered *generations*. Compaction starts a new generation with a
marker naming all active directories, so readers list only a few markers regardless of table age.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from emberscope import storage
from emberscope.plans.joins import (
    fits_broadcast,
    hash_salt,
    join_null_safe,
    lookup_join,
    where_in,
)

CHANGES_PER_COMPACTION = 16
REWRITE_SHARE = 0.25


class KeyedTable:
    """A table at ``folder`` with one row per ``key``, using null-safe key comparison.

    The first key column identifies a row's *group*, such as its log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.key = list(key)
        self._seen = 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        active_dirs = self._live_folders()
        return int(active_dirs[-1].split("-")[0]) if active_dirs else 0

    def read(self, with_version: bool = False) -> DataFrame:
        """Return the current rows, optionally with the ``_version`` that last modified each."""
        active_dirs = self._live_folders()
        df = self._scan(active_dirs[:1])
        if change_dirs := active_dirs[1:]:
            unchanged_df = self._without(df, self._scan(change_dirs).select(*self.key))
            df = unchanged_df.unionByName(
                self._newest(change_dirs).filter("NOT _removed")
            )
        return df.drop("_removed") if with_version else df.drop("_removed", "_version")

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``lookup_df`` on all of its columns."""
        return where_in(self.read(), lookup_df, hash_salt(*self.key))

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows`` and delete the keys in ``removed`` in a single commit.

        Keys must be unique across both inputs. Evaluates ``rows`` once and returns them as stored.
        """
        version = self.version() + 1
        changes_df = rows.selectExpr("*", "false AS _removed")
        if removed is not None and version > 1:
            tombstones_df = removed.selectExpr(*self.key, "true AS _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.selectExpr("*", f"{version}L AS _version")
        commit_dir = self._publish(
            changes_df, version, "changes" if version > 1 else "snapshot"
        )
        if (
            sum("-changes-" in name for name in self._live_folders())
            >= CHANGES_PER_COMPACTION
        ):
            self._compact(version)
        return (
            self._scan([commit_dir]).filter("NOT _removed").drop("_removed", "_version")
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the current rows in ``old_df`` with ``new_df``, writing only the differences."""
        changed_df = join_null_safe(new_df, old_df, new_df.columns, "left_anti")
        self.upsert(
            changed_df,
            join_null_safe(old_df, new_df.select(*self.key), self.key, "left_anti"),
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories that a retention job may delete between runs."""
        dir_names = set(storage.list_names(self.spark, self.folder, "[0-9]*"))
        return [
            f"{self.folder}/{name}"
            for name in sorted(dir_names - set(self._live_folders()))
        ]

    def _newest(self, change_dirs: Sequence[str]) -> DataFrame:
        df = self._scan(change_dirs)
        if len(change_dirs) == 1:
            return df
        latest_version = F.max("_version").over(Window.partitionBy(*self.key))
        return (
            df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )

    def _without(self, snapshot_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join the snapshot with ``keys_df``, shuffling at most the affected groups."""
        if fits_broadcast(keys_df):
            return join_null_safe(
                snapshot_df, broadcast(keys_df), self.key, "left_anti"
            )
        group_key = self.key[:1]
        unaffected_df, affected_df = (
            lookup_join(
                snapshot_df,
                keys_df.select(*group_key).distinct(),
                group_key,
                hash_salt(*self.key),
                how,
            )
            for how in ("left_anti", "left_semi")
        )
        return unaffected_df.unionByName(
            join_null_safe(affected_df, keys_df, self.key, "left_anti")
        )

    def _compact(self, version: int) -> None:
        """Merge the changes into one directory, or into a new snapshot once they are large."""
        snapshot_dir, *change_dirs = self._live_folders()
        if (
            self._scan(change_dirs).count()
            < REWRITE_SHARE * self._scan([snapshot_dir]).count()
        ):
            df, kind = self._newest(change_dirs), "merged"
        else:
            df = self.read(True).selectExpr("*", "false AS _removed")
            kind = "snapshot"
        # Sort by key so that reads of a few groups can skip most Parquet row groups.
        sorted_df = df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
        self._publish(sorted_df, version, kind)

    def _publish(self, rows: DataFrame, version: int, kind: str) -> str:
        dir_name = f"{version:010d}-{kind}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{dir_name}")
        generation = self._generation() + (kind != "changes")
        marker = (
            f"{self._live_folders()[0]}+{dir_name}" if kind == "merged" else dir_name
        )
        storage.create_marker(
            self.spark, f"{self.folder}/_finished/{generation}/{marker}"
        )
        return dir_name

    def _markers(self, generation: int) -> list[str]:
        return storage.list_names(self.spark, f"{self.folder}/_finished/{generation}")

    def _generation(self) -> int:
        """Find the latest generation with a marker by exponential search from the last one seen."""
        step = 1
        while self._markers(self._seen + step):
            self._seen, step = self._seen + step, 2 * step
        candidates = range(self._seen + 1, self._seen + step)
        self._seen += bisect_left(
            candidates, True, key=lambda gen: not self._markers(gen)
        )
        return self._seen

    def _live_folders(self) -> list[str]:
        """Return the latest snapshot directory, followed by subsequent change directories."""
        return [
            name
            for marker in self._markers(self._generation())
            for name in marker.split("+")
        ]

    def _scan(self, names: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _removed boolean"
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (storage.escape_glob(f"{self.folder}/{name}") for name in names)
        return self.spark.read.schema(schema).parquet(*paths)
