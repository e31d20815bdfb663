"""Builders for test log lines and files. All data is synthetic."""

import json
import struct
from datetime import UTC, datetime

import pyarrow as pa

from emberscope import schema
from emberscope.sources.tables import SCHEMAS

MODIFIED_AT = datetime(2026, 1, 5, tzinfo=UTC)
BOM = "\N{BYTE ORDER MARK}"


def json_escape(char: str) -> str:
    return f"\\u{ord(char):04x}"


def line(event: str, fields: dict | None = None) -> str:
    return json.dumps(
        {"Event": event, **(fields or {})}, separators=(",", ":"), ensure_ascii=False
    )


def start(execution_id, description="select 1", time=None) -> str:
    fields = {"executionId": execution_id, "description": description, "time": time}
    return line(schema.EXECUTION_START, fields)


def end(execution_id, time=None) -> str:
    return line(schema.EXECUTION_END, {"executionId": execution_id, "time": time})


def update(execution_id, *rule_rows: str) -> str:
    plan = "\n".join(
        ["== Physical Plan ==", "=== Metrics of Optimizer Rules ===", *rule_rows]
    )
    return line(
        schema.PLAN_UPDATE,
        {"executionId": execution_id, "physicalPlanDescription": plan},
    )


def job(job_id, stage_ids, execution_id=None) -> str:
    properties = (
        {} if execution_id is None else {"spark.sql.execution.id": str(execution_id)}
    )
    return line(
        schema.JOB_START,
        {"Job ID": job_id, "Stage IDs": stage_ids, "Properties": properties},
    )


def stage(
    stage_id, submitted_ms=0, completed_ms=0, metrics=None, parents=(), tasks=1
) -> str:
    stage_info = {
        "Stage ID": stage_id,
        "Stage Attempt ID": 0,
        "Number of Tasks": tasks,
        "Parent IDs": list(parents),
        "Submission Time": submitted_ms,
        "Completion Time": completed_ms,
        "Accumulables": [
            {"ID": metric_id, "Name": name, "Value": value}
            for metric_id, (name, value) in enumerate((metrics or {}).items())
        ],
    }
    return line(schema.STAGE_COMPLETED, {"Stage Info": stage_info})


def task(
    stage_id, task_id=0, run_ms=1, host="h", failed=False, read=0, written=0, **info
) -> str:
    fields = {
        "Stage ID": stage_id,
        "Stage Attempt ID": 0,
        "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
        "Task Info": {
            "Task ID": task_id,
            "Host": host,
            "Locality": "NODE_LOCAL",
            "Launch Time": 1000,
            "Finish Time": 1000 + run_ms,
            "Failed": failed,
            **info,
        },
        "Task Metrics": {
            "Executor Run Time": run_ms,
            "Input Metrics": {"Bytes Read": read},
            "Shuffle Write Metrics": {"Shuffle Bytes Written": written},
        },
    }
    return line(schema.TASK_END, fields)


# Two queries with equal stage time, a non-SQL stage, a query without stages and no final End event.
SMALL_LOG = [
    line(schema.LOG_START, {"Spark Version": "4.1.2"}),
    start(1, "/*sqlq1_a*/ select 1"),
    job(0, [0, 1], 1),
    task(0, run_ms=300, written=64),
    stage(0, 1000, 1400, {"runTime": 300, "rows": "10"}),
    stage(1, 1200, 1500, {"runTime": 200}),
    end(1),
    stage(2, 1600, 1650, {"runTime": 40}),
    start(2, "show tables"),
    end(2),
    start(3, "/*sqlq2_b*/ select 2"),
    job(2, [3], 3),
    stage(3, 2000, 2700, {"runTime": 650, "spill": "8"}),
]


def log_lines(spark, **logs: list[str]):
    rows = [
        (log_id, line_no, text)
        for log_id, lines in logs.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["log_lines"])


def files(spark, table: str, contents: dict):
    rows = [(path, MODIFIED_AT, content) for path, content in contents.items()]
    return spark.createDataFrame(rows, SCHEMAS[table])


def as_bytes(lines: list[str]) -> bytes:
    return "".join(f"{text}\n" for text in lines).encode()


def lz4_block(data: bytes, method: int = 2, stated_size: int | None = None) -> bytes:
    body = pa.compress(data, "lz4_raw", asbytes=True) if method == 2 else data
    size = len(data) if stated_size is None else stated_size
    return (
        b"LZ4Block" + struct.pack("<Biii", method << 4 | 5, len(body), size, 0) + body
    )


def lz4_file(data: bytes, block_size: int = 100) -> bytes:
    blocks = (
        lz4_block(data[i : i + block_size]) for i in range(0, len(data), block_size)
    )
    return b"".join(blocks) + lz4_block(b"", method=1)


def zstd_file(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)
