"""Reduced size thresholds that small test inputs can exceed."""

from contextlib import contextmanager

import pytest

from emberscope.operators import critical_path, matrices
from emberscope.plans import graphs, joins, medians, neighbours, ordered
from emberscope.session import settings
from emberscope.sinks import keyed_table, text_files
from emberscope.sources import codecs, folders


@contextmanager
def shrunk_limits(spark):
    """Lower size thresholds so that small inputs exercise the code paths for very large groups."""
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_batch_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "BLOCK_BITS", 2)
        patch.setattr(ordered, "SMALL_TABLE_ROWS", 0)
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "MOST_LISTED_VALUES", 1)
        patch.setattr(medians, "LARGEST_SORTED_GROUP", 3)
        patch.setattr(matrices, "SHEET_COLUMNS", 3)
        patch.setattr(matrices, "CELLS_PER_PART", 4)
        patch.setattr(critical_path, "STAGES_PER_BLOCK", 4)
        patch.setattr(graphs, "EDGES_PER_PIECE", 12)
        patch.setattr(neighbours, "POINTS_PER_CELL", 40)
        patch.setattr(neighbours, "POINTS_PER_LEAF", 4)
        patch.setattr(text_files, "LINES_PER_PART", 5)
        patch.setattr(keyed_table, "CHANGES_PER_COMPACTION", 2)
        patch.setattr(codecs, "CHUNK_BYTES", 64)
        patch.setattr(codecs, "LARGE_FILE_BYTES", 60)
        patch.setattr(folders, "RANGE_BYTES", 500)
        yield
