"""Small random tables of edge-case rows. All data is synthetic, and much is deliberately corrupted.

IDs come from narrow ranges, so that executions nest, overlap and repeat, and multiple jobs
reference the same stages. Any field may be missing, null or of the wrong type.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from emberscope import schema
from emberscope.sources.tables import SCHEMAS
from tests import builders

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EPOCH_MS = int(builders.MODIFIED_AT.timestamp() * 1000)

_LOG_SIZES = {
    "busy": 700,
    "Busy": 120,
    "app.1": 90,
    "a b+c%2F/é:*": 90,
    "_x": 40,
    "..": 9,
    "": 30,
}
_DESCRIPTIONS = [
    "",
    "  \t\x0b",
    "/*sqlq1_a*/ select lib.soj_a(x), lib.soj_a(y)",
    "/*sqlq1_b*/ select 1",
    "/*sqlq2*/ select my_lib.soj_b(lib.soj_gone(x))",
    "/*SQLQ1_c*/ select 1",
    "--tag_1 select 1",
    "--tag_1-x\nselect 1",
    '"--TAG_2"|adhoc select 1',
    "--tag_tag_3\N{NO-BREAK SPACE}x select 1",
    " --tag_4 after a space",
    "set note=Stage Info",
    "execId9-again (größe/数: 😀😀😀😀😀😀😀😀😀😀😀😀)",
    "--a_../../" + "long/" * 80,
]
_NAMES = [
    "rows",
    "Rows",
    "a|b",
    'say "x"',
    "",
    "数\n",
    "internal.metrics.executorRunTime",
]
_VALUES = [
    0,
    7,
    -3,
    2**53 + 1,
    1.25,
    "12",
    "-0.0000005",
    "1.5E7",
    "NaN",
    " 4",
    "1e30",
    [1],
    True,
]
_RULE_ROWS = [
    "a.B$C    10 / 40    1 / 4   ",
    "\ta.D 0 / 25 0 / 3\r",
    "a.D 0 / 15 0 / 1",
    "ü|x\x0b5 / 5 2 / 2",
    "/ 1 / 40 1 / 1",
    "Rule  Effective Time / Total Time",
    "a.Long 1234567890123456789 / 1 1 / 1",
    "two words 1 / 1 1 / 1",
    "=== More Rules ===",
    "",
]
_CELLS = [
    "1",
    "-20",
    "007",
    "1.5E7",
    "2.0",
    '"3"',
    '""',
    "",
    "NaN",
    " 4",
    "9" * 19,
    '"a|b"',
    '"c|',
]
_SQL_PIECES = [
    *(
        "lib.soj_a(x)",
        "lib.soj_a(x)",
        "lib.soj_b( y,\r\n1)",
        "lib.soj_c()",
        "LIB.SOJ_A(x)",
    ),
    *(
        "my_lib.soj_d(lib.soj_e(x))",
        "lib2.soj_f(x|y)",
        "12.soj_g(x)",
        "3x.soj_h(1)",
        "a.soj_i (x)",
    ),
    *(" ", "\n", "-- ", ",", "é", "select "),
]


def write_table(
    output_dir: Path, name: str, rows: list[tuple], filename: str | None = None
) -> None:
    columns = dict(column.split() for column in SCHEMAS[name].split(", "))
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], arrow_schema
    )
    pq.write_table(
        table, output_dir / (filename or f"{name}.parquet"), row_group_size=200
    )


class EdgeCaseGenerator(random.Random):
    def instant(self) -> int:
        day = self.choice([0, 0, 1, 9])
        half_hour = self.randrange(44, 52)
        return (
            _EPOCH_MS
            + day * 86_400_000
            + half_hour * 1_800_000
            + self.choice([0, 0, 1, 70_000])
        )

    def interval(self) -> tuple[int, int]:
        start = self.instant()
        return start, self.choice(
            [0, start - 5, start, start + 9, *[start + 1_800_000] * 3]
        )

    def stage_info(self) -> dict:
        submission_ms, completion_ms = self.interval()
        return {
            "Stage ID": self.randrange(14),
            "Stage Attempt ID": self.choice([0, 0, 0, 1]),
            "Number of Tasks": self.randrange(5),
            "Parent IDs": self.sample(range(14), self.randrange(8)),
            "Submission Time": submission_ms,
            "Completion Time": completion_ms
            or submission_ms + self.randrange(9_000_000),
            "Failure Reason": self.choice([None, None, None, 'lost\n"node"']),
            "Accumulables": [
                {"ID": self.randrange(4), "Name": name, "Value": self.choice(_VALUES)}
                for name in self.choices(_NAMES, k=self.randrange(5))
            ],
        }

    def task(self) -> dict:
        def random_int_fields(*names: str) -> dict:
            return {name: self.choice([-1, 0, 1, 2, 7, 30, 500]) for name in names}

        launch_ms, finish_ms = self.interval()
        return {
            "Stage ID": self.choice([3, self.randrange(16)]),
            "Stage Attempt ID": self.choice([0, 0, 0, 1]),
            "Task End Reason": {
                "Reason": self.choice([*["Success"] * 5, "success", "TaskKilled"])
            },
            "Task Info": {
                **random_int_fields("Task ID", "Index", "Attempt"),
                **{
                    flag: self.random() < 0.2
                    for flag in ("Speculative", "Failed", "Killed")
                },
                "Launch Time": launch_ms,
                "Finish Time": finish_ms,
                "Executor ID": self.choice("123"),
                "Host": self.choice(["a", "A", "b", ""]),
                "Locality": self.choice(
                    ["PROCESS_LOCAL", "NODE_LOCAL", "ANY", "any", "x|y"]
                ),
            },
            "Task Metrics": {
                **random_int_fields(
                    "Executor Run Time", "Executor CPU Time", "Disk Bytes Spilled"
                ),
                "Input Metrics": random_int_fields("Bytes Read"),
                "Shuffle Write Metrics": random_int_fields(*schema.SHUFFLE_WRITE),
                "Shuffle Read Metrics": {
                    **random_int_fields(*schema.SHUFFLE_READ),
                    "Push Based Shuffle": random_int_fields(*schema.PUSH_BASED_SHUFFLE),
                },
            },
        }

    def event(self) -> dict:
        execution = {"executionId": self.randrange(-1, 12), "time": self.instant()}
        rule_table = "\n".join(self.choices(_RULE_ROWS, k=self.randrange(7)))
        job_execution_id = self.choice([3, 3, *range(14), "-1", "07", " 1", "9" * 19])
        executor = {
            "Executor ID": self.choice(["1", "2", "3", "01"]),
            "Timestamp": self.instant(),
        }
        cores = self.randrange(5)
        payloads = {
            schema.LOG_START: {"Spark Version": self.choice(["2.4.4", "4.1.2"])},
            schema.APPLICATION_START: {
                "App Name": self.choice("ab"),
                "User": self.choice("uv"),
            },
            schema.APPLICATION_END: {"Timestamp": self.instant()},
            schema.EXECUTOR_REMOVED: executor,
            schema.EXECUTOR_ADDED: {
                **executor,
                "Executor Info": {"Total Cores": cores},
            },
            "SparkListenerTaskEndless": {"note": schema.TASK_END},
            schema.STAGE_SUBMITTED: {"Stage Info": {}},
            schema.JOB_START: {
                "Job ID": self.randrange(9),
                "Stage IDs": self.choices(range(13), k=self.randrange(6)),
                "Properties": {"spark.sql.execution.id": str(job_execution_id)},
            },
            schema.EXECUTION_END: execution,
            schema.EXECUTION_START: {
                **execution,
                "rootExecutionId": self.choice([None, 3, 20]),
                "description": self.choice(_DESCRIPTIONS),
            },
            schema.PLAN_UPDATE: {
                **execution,
                "physicalPlanDescription": f"😀 1 / 1 1 / 1\n=== Rules ===\n{rule_table}",
            },
            schema.STAGE_COMPLETED: {"Stage Info": self.stage_info()},
            schema.TASK_END: self.task(),
        }
        event_type, other_type = self.choices(
            list(payloads), [1, 1, 1, 1, 3, 1, 2, 6, 5, 9, 8, 14, 24], k=2
        )
        extra_fields = payloads[other_type] if self.random() < 0.1 else {}
        return {"Event": event_type, **extra_fields, **payloads[event_type]}

    def damaged(self, value):
        """Recursively corrupt a JSON value by randomly dropping fields or changing their types."""
        if self.random() < 0.03:
            return self.choice(
                [None, "5", 2.5, 5.0, True, [], ["x", [1]], {}, {"ID": "1"}, 2**70]
            )
        if isinstance(value, dict):
            return {
                key: self.damaged(item)
                for key, item in value.items()
                if self.random() > 0.02
            }
        return (
            [self.damaged(item) for item in value] if isinstance(value, list) else value
        )

    def line(self) -> str:
        event = self.damaged(self.event())
        text = json.dumps(
            event, separators=(",", ":"), ensure_ascii=self.random() < 0.5
        )
        valid_variants = [
            json.dumps(event, sort_keys=True),
            f" {text}\t",
            text.replace("S", builders.json_escape("S")),
        ]
        malformed = [
            text[: self.randrange(len(text))],
            text[:-1],
            text * 2,
            f"{text},{text}",
        ]
        malformed += [
            f"[{text}]",
            f"{text} x",
            builders.BOM + text,
            text.replace('"', "'"),
            "",
            "  ",
        ]
        return (
            text if self.random() < 0.8 else self.choice(valid_variants * 3 + malformed)
        )

    def lines(self, count: int) -> list[str]:
        lines = []
        while len(lines) < count:
            lines += [self.line()] * self.choice([*[1] * 15, 2])
        return lines

    def numbered(self, name: str, count: int) -> list[tuple]:
        rows, line_no = [], 0
        for text in self.lines(count):
            line_no += self.choice([*[1] * 30, 2, 3, 200, 10**12])
            rows.append((name, line_no, text))
        return rows

    def feed(self, stored_rows: list[tuple]) -> list[tuple]:
        overlap_rows = [row for row in stored_rows if row[0] in ("Busy", "..")]
        feed_rows = [
            row if self.random() < 0.5 else (*row[:2], self.line())
            for row in overlap_rows
        ]
        feed_rows += self.numbered("live", 400) + self.numbered("late start", 30)[3:]
        rows = [
            (
                name,
                line_no,
                builders.MODIFIED_AT + timedelta(hours=self.randrange(60)),
                text,
            )
            for name, line_no, text in feed_rows
        ]
        return rows + self.sample(rows, 80)

    def csv(self, header: list[str], first_column_values: list[str]) -> str | None:
        body = [
            "|".join(
                [
                    self.choice(first_column_values),
                    *self.choices(_CELLS, k=len(header) + delta),
                ]
            )
            for delta in self.choices([-1, -1, -1, -2, 0], k=self.randrange(7))
        ]
        line_sep = self.choice(["\n", "\r\n", "\n\n"])
        text = self.choice(["", line_sep]) + line_sep.join(["|".join(header), *body])
        return self.choice([None, "", *[text, text + line_sep] * 6])

    def report_files(self) -> dict:
        files = {"stage/top.csv": "Name|value\na|1", "elapse.csv": "elapse\n1"}
        for i in range(90):
            kind = self.choice(["stage", "task", "elapse"])
            query = self.choice(
                ["execId1-q1_a", "execId2-Q1", "execId3---é", "stages", "execId-7"]
            )
            subdir = self.choice([*[f"{kind}log"] * 8, kind.upper(), f"x{kind}"])
            name = self.choice([*[f"{i}.csv"] * 8, "_SUCCESS", ".a.csv.crc"])
            task_columns = [
                *schema.TASK_REPORT_HEADINGS,
                "LOCALITY",
                '"Finish Time"',
                "Other",
                "",
            ]
            header = (
                self.choices(task_columns, k=12)
                if kind == "task"
                else ["Name", "value"]
            )
            first_column_values = (
                ["a", "A", '"a|b"', '""', "", "é"] if kind == "stage" else _CELLS
            )
            path = f"reports/{self.choice(['r1', 'r1', 'r 2', '..'])}/{query}/{subdir}/{name}"
            files[path] = self.csv(header, first_column_values)
        return files

    def rule_files(self) -> dict:
        files = {"totalrun_--tag.csv": "|\na|1"}
        for _ in range(70):
            measure = self.choice(
                ["effectivetime", "totaltime", "effectiverun", "TOTALRUN", "x"]
            )
            tag = self.choice(
                ["--tag_1", "--tag_1-x", "--TAG_2", "--tag_é", "--tag_q", "other"]
            )
            path = f"rules/{self.choice(['r1', 'tag_r'])}/{measure}_{tag}"
            extension = self.choice([".csv", ".csv", ".CSV", ".bak"])
            files[path + extension] = self.csv(
                ["Name", "Value"], [*"aabBc", '"a|b"', '""', ""]
            )
        return files

    def sql_files(self) -> dict:
        names = ["q.sql", "q.v2.sql", "plain", ".hidden"]
        return {
            f"sql/d.b/{i}/{self.choice(names)}": self.choice(
                [None, *["".join(self.choices(_SQL_PIECES, k=self.randrange(12)))] * 9]
            )
            for i in range(60)
        }

    def split_logs(self) -> list[tuple]:
        suffixes = [
            "_execId1-q1_a.txt",
            "_execId1-Q1.txt.bak",
            "_execId2-a.b|é",
            "execId",
            "log.txt",
        ]
        dirs = ["split/a/", "split/a/", "split/b c/", ""]
        paths = [
            f"{self.choice(dirs)}single_event{i}{self.choice(suffixes)}"
            for i in range(40)
        ]
        return [
            row for path in paths for row in self.numbered(path, self.randrange(1, 9))
        ]


def write_all(output_dir: Path, seed: int) -> None:
    gen = EdgeCaseGenerator(seed)
    stored_rows = [
        row for name, count in _LOG_SIZES.items() for row in gen.numbered(name, count)
    ]
    stored_rows += [("only junk", 1, builders.BOM + "junk"), ("only junk", 5, "")]
    file_tables = {
        "report_files": gen.report_files(),
        "rule_files": gen.rule_files(),
        "sql_files": gen.sql_files(),
        "lz4_logs": {
            "a/b.lz4": builders.lz4_file(builders.as_bytes(gen.lines(80))),
            "c": None,
        },
        "rolling_logs": {"eventlog_v2_a/events_1_a": builders.as_bytes(gen.lines(9))},
    }
    tables = {
        "log_lines": stored_rows,
        "log_feed": gen.feed(stored_rows),
        "split_logs": gen.split_logs(),
    }
    for name, contents in file_tables.items():
        tables[name] = [
            (path, builders.MODIFIED_AT, content) for path, content in contents.items()
        ]
    for name, rows in tables.items():
        write_table(output_dir, name, gen.sample(rows, len(rows)))
