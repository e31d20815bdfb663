"""Store parsed logs as Parquet so that downstream analyses avoid reparsing the JSON."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from emberscope import storage
from emberscope.plans.joins import MOST_LISTED_VALUES, lookup_join
from emberscope.plans.ordered import block_index
from emberscope.schema import FIELDS, kind_of_event
from emberscope.sinks.keyed_table import KeyedTable
from emberscope.sources.events import EVENT_SCHEMA, parse_lines

ROUTED_SCHEMA = f"log_id string, line_no bigint, line string, {EVENT_SCHEMA}, target string, kind string"
_CATALOG_SCHEMA = "log_id string, load string"


def route_lines(lines_df: DataFrame) -> DataFrame:
    """Parse all fields and assign each line a ``target``: ``events`` or ``quarantine``."""
    return parse_lines(lines_df, list(FIELDS)).selectExpr(
        "*",
        "if(event IS NULL, 'quarantine', 'events') AS target",
        f"if(event IS NULL, 'broken', {kind_of_event()}) AS kind",
    )


class EventTable:
    """Typed events partitioned by ``kind``, with a quarantine for malformed lines.

    Each load is written to its own directory, and a catalog maps each log to its current load.
    Reloading a log only repoints its catalog entry, so an interrupted load is invisible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.loads = f"{folder}/loads"
        self.catalog = KeyedTable(
            spark, f"{folder}/catalog", _CATALOG_SCHEMA, ["log_id"]
        )

    def load(self, lines_df: DataFrame) -> None:
        """Load complete logs, replacing their previous loads and leaving other logs unchanged."""
        load_id = uuid.uuid4().hex
        routed_df = route_lines(lines_df).withColumn(
            "line", expr("if(event IS NULL, line, NULL)")
        )
        routed_df.write.partitionBy("target", "kind").parquet(
            f"{self.loads}/load={load_id}"
        )
        self.catalog.upsert(
            lines_df.select("log_id").distinct().withColumn("load", lit(load_id))
        )

    def rows(self) -> DataFrame:
        """Return all current rows, including both events and quarantined lines."""
        catalog_df = self.catalog.read()
        load_ids = [
            load_id
            for (load_id,) in catalog_df.select("load")
            .distinct()
            .take(MOST_LISTED_VALUES + 1)
        ]
        if not load_ids:
            return self.spark.createDataFrame([], ROUTED_SCHEMA)
        reader = self.spark.read.schema(f"{ROUTED_SCHEMA}, load string")
        # If there are too many loads to list, read them all and filter against the catalog.
        load_patterns = load_ids if len(load_ids) <= MOST_LISTED_VALUES else ["*"]
        paths = (
            f"{storage.escape_glob(self.loads)}/load={pattern}"
            for pattern in load_patterns
        )
        df = reader.option("basePath", self.loads).parquet(*paths)
        if len(load_ids) > 1:
            df = lookup_join(
                df, catalog_df, ["log_id", "load"], block_index(), "left_semi"
            )
        return df.drop("load")

    def events(self) -> DataFrame:
        """Return the typed events, which operators accept in place of raw lines."""
        return self.rows().filter("target = 'events'").drop("target", "line")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines verbatim."""
        return (
            self.rows()
            .filter("target = 'quarantine'")
            .select("log_id", "line_no", "line")
        )
