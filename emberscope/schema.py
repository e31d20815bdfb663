"""The event schema, shared across all Spark versions.

``FIELDS`` maps each column to its type and JSON path. ``DERIVED_COLUMNS`` defines the SQL
expressions computed from those columns. Missing fields and type mismatches are read as null.
"""

from __future__ import annotations

import re
from enum import Enum, auto
from typing import NamedTuple

_SQL_EVENT = "org.apache.spark.sql.execution.ui.SparkListenerSQL"

LOG_START = "SparkListenerLogStart"
APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
EXECUTION_START = f"{_SQL_EVENT}ExecutionStart"
EXECUTION_END = f"{_SQL_EVENT}ExecutionEnd"
PLAN_UPDATE = f"{_SQL_EVENT}AdaptiveExecutionUpdate"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
JOB_START = "SparkListenerJobStart"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"

# Short names for the event types used in analyses.
KINDS = {
    LOG_START: "log_start",
    APPLICATION_START: "application_start",
    APPLICATION_END: "application_end",
    EXECUTION_START: "start",
    EXECUTION_END: "end",
    PLAN_UPDATE: "update",
    JOB_START: "job",
    STAGE_COMPLETED: "stage",
    TASK_END: "task",
}

# Task shuffle metrics, named and ordered as Spark logs them.
SHUFFLE_READ = (
    "Remote Blocks Fetched",
    "Local Blocks Fetched",
    "Fetch Wait Time",
    "Remote Bytes Read",
    "Remote Bytes Read To Disk",
    "Local Bytes Read",
    "Total Records Read",
    "Remote Requests Duration",
)
PUSH_BASED_SHUFFLE = (
    "Corrupt Merged Block Chunks",
    "Merged Fetch Fallback Count",
    "Merged Remote Blocks Fetched",
    "Merged Local Blocks Fetched",
    "Merged Remote Chunks Fetched",
    "Merged Local Chunks Fetched",
    "Merged Remote Bytes Read",
    "Merged Local Bytes Read",
    "Merged Remote Requests Duration",
)
SHUFFLE_WRITE = (
    "Shuffle Bytes Written",
    "Shuffle Write Time",
    "Shuffle Records Written",
)
# The fields that follow the shuffle metrics in a task report.
TASK_SUMMARY = ("Executor Run Time", "Executor CPU Time", "Finish Time", "Locality")
TASK_REPORT_HEADINGS = (
    *SHUFFLE_READ,
    *PUSH_BASED_SHUFFLE,
    *SHUFFLE_WRITE,
    *TASK_SUMMARY,
)


class FieldType(Enum):
    """The expected type of a JSON field. ``NUMERIC_TEXT`` is a string that is usually digits."""

    INTEGER = auto()
    BOOLEAN = auto()
    TEXT = auto()
    NUMERIC_TEXT = auto()
    INTEGER_AS_TEXT = auto()
    INTEGERS = auto()
    ACCUMULABLES = auto()
    OBJECT = auto()


class Field(NamedTuple):
    """A column's type and JSON path."""

    holds: FieldType
    path: tuple[str, ...]


def column_name(heading: str) -> str:
    """``executor_run_time`` for ``Executor Run Time``."""
    return heading.lower().replace(" ", "_")


def _fields_from_keys(
    field_type: FieldType, parent: tuple[str, ...], *keys: str
) -> dict[str, Field]:
    return {column_name(key): Field(field_type, (*parent, key)) for key in keys}


_TASK_INFO_PATH = ("Task Info",)
_TASK_METRICS_PATH = ("Task Metrics",)
_SHUFFLE_READ_PATH = (*_TASK_METRICS_PATH, "Shuffle Read Metrics")

FIELDS = {
    "event": Field(FieldType.TEXT, ("Event",)),
    "spark_version": Field(FieldType.TEXT, ("Spark Version",)),
    "timestamp_ms": Field(FieldType.INTEGER, ("Timestamp",)),
    "app_name": Field(FieldType.TEXT, ("App Name",)),
    "user_name": Field(FieldType.TEXT, ("User",)),
    "executor": Field(FieldType.NUMERIC_TEXT, ("Executor ID",)),
    "total_cores": Field(FieldType.INTEGER, ("Executor Info", "Total Cores")),
    "execution_id": Field(FieldType.INTEGER, ("executionId",)),
    "root_execution_id": Field(FieldType.INTEGER, ("rootExecutionId",)),
    "description": Field(FieldType.TEXT, ("description",)),
    "time_ms": Field(FieldType.INTEGER, ("time",)),
    "plan_text": Field(FieldType.TEXT, ("physicalPlanDescription",)),
    "job_id": Field(FieldType.INTEGER, ("Job ID",)),
    "stage_ids": Field(FieldType.INTEGERS, ("Stage IDs",)),
    "job_execution_id": Field(
        FieldType.INTEGER_AS_TEXT, ("Properties", "spark.sql.execution.id")
    ),
    "has_stage_info": Field(FieldType.OBJECT, ("Stage Info",)),
    "info_stage_id": Field(FieldType.INTEGER, ("Stage Info", "Stage ID")),
    "info_attempt": Field(FieldType.INTEGER, ("Stage Info", "Stage Attempt ID")),
    "num_tasks": Field(FieldType.INTEGER, ("Stage Info", "Number of Tasks")),
    "parent_ids": Field(FieldType.INTEGERS, ("Stage Info", "Parent IDs")),
    "submission_ms": Field(FieldType.INTEGER, ("Stage Info", "Submission Time")),
    "completion_ms": Field(FieldType.INTEGER, ("Stage Info", "Completion Time")),
    "failure_reason": Field(FieldType.TEXT, ("Stage Info", "Failure Reason")),
    "accumulables": Field(FieldType.ACCUMULABLES, ("Stage Info", "Accumulables")),
    "task_stage_id": Field(FieldType.INTEGER, ("Stage ID",)),
    "stage_attempt_id": Field(FieldType.INTEGER, ("Stage Attempt ID",)),
    "reason": Field(FieldType.TEXT, ("Task End Reason", "Reason")),
    "task_index": Field(FieldType.INTEGER, (*_TASK_INFO_PATH, "Index")),
    "task_attempt": Field(FieldType.INTEGER, (*_TASK_INFO_PATH, "Attempt")),
    **_fields_from_keys(
        FieldType.INTEGER, _TASK_INFO_PATH, "Task ID", "Launch Time", "Finish Time"
    ),
    **_fields_from_keys(FieldType.NUMERIC_TEXT, _TASK_INFO_PATH, "Executor ID"),
    **_fields_from_keys(FieldType.TEXT, _TASK_INFO_PATH, "Host", "Locality"),
    **_fields_from_keys(
        FieldType.BOOLEAN, _TASK_INFO_PATH, "Speculative", "Failed", "Killed"
    ),
    **_fields_from_keys(
        FieldType.INTEGER, _TASK_METRICS_PATH, "Executor Run Time", "Executor CPU Time"
    ),
    **_fields_from_keys(
        FieldType.INTEGER, _TASK_METRICS_PATH, "JVM GC Time", "Disk Bytes Spilled"
    ),
    **_fields_from_keys(
        FieldType.INTEGER, (*_TASK_METRICS_PATH, "Input Metrics"), "Bytes Read"
    ),
    **_fields_from_keys(FieldType.INTEGER, _SHUFFLE_READ_PATH, *SHUFFLE_READ),
    **_fields_from_keys(
        FieldType.INTEGER,
        (*_SHUFFLE_READ_PATH, "Push Based Shuffle"),
        *PUSH_BASED_SHUFFLE,
    ),
    **_fields_from_keys(
        FieldType.INTEGER,
        (*_TASK_METRICS_PATH, "Shuffle Write Metrics"),
        *SHUFFLE_WRITE,
    ),
}

_IS_COMPLETION = f"event = '{STAGE_COMPLETED}'"
_IS_STAGE = f"event IN ('{STAGE_COMPLETED}', '{STAGE_SUBMITTED}')"
_SHUFFLE_READ_BYTES = (
    "try_add(coalesce(remote_bytes_read, 0), coalesce(local_bytes_read, 0))"
)

DERIVED_COLUMNS = {
    "stage_id": f"if({_IS_STAGE}, info_stage_id, task_stage_id)",
    "attempt": f"if({_IS_STAGE}, info_attempt, stage_attempt_id)",
    "has_stages": "has_stage_info OR stage_ids IS NOT NULL",
    "duration_ms": f"if({_IS_COMPLETION}, try_subtract(completion_ms, submission_ms), NULL)",
    "shuffle_read_bytes": _SHUFFLE_READ_BYTES,
    "read_bytes": f"try_add(coalesce(bytes_read, 0), {_SHUFFLE_READ_BYTES})",
    "slot_ms": "if(0 < launch_time AND launch_time < finish_time, finish_time - launch_time, 0)",
}


def referenced_columns(*expressions: str) -> list[str]:
    """Return the event columns referenced in the given SQL expressions."""
    tokens = dict.fromkeys(re.findall(r"\w+", " ".join(expressions)))
    return [token for token in tokens if token in FIELDS or token in DERIVED_COLUMNS]


def is_event(*event_types: str) -> str:
    """Build a SQL predicate that matches any of the given event types."""
    return f"event IN ({', '.join(map(repr, event_types))})"


def kind_of_event() -> str:
    """Build a SQL expression mapping an event type to its short name, defaulting to ``other``."""
    cases = " ".join(f"WHEN '{event}' THEN '{kind}'" for event, kind in KINDS.items())
    return f"CASE event {cases} ELSE 'other' END"
