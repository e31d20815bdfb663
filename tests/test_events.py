"""Tests for event validation and field parsing. The malformed lines are synthetic."""

import json
from decimal import Decimal

from emberscope import schema
from emberscope.operators import stages
from emberscope.schema import FIELDS, FieldType
from emberscope.sources.events import parse_lines, read_events
from tests import builders
from tests.builders import log_lines
from tests.odd_tables import EdgeCaseGenerator
from tests.results import rows


def parse_and_collect(spark, lines, *columns):
    df = parse_lines(log_lines(spark, a=lines), columns).orderBy("line_no")
    return [tuple(row) for row in df.select(*columns).collect()]


def test_requires_single_json_object_with_string_event_field(spark):
    valid = '{"Event":"X","time":1}'
    malformed = [
        *(
            "",
            " ",
            "null",
            "5",
            '"Event"',
            "{}",
            valid[:-1],
            valid + "}",
            valid * 2,
            f"[{valid}]",
        ),
        *(
            f"{valid},",
            f"{valid},null",
            f"{valid},{valid}",
            f"{valid}]}}",
            f'{valid}],"x":[1',
        ),
        *(
            valid.replace('"X"', value)
            for value in ("5", "true", "null", '["X"]', "1e999", "'X'")
        ),
        *(
            valid.replace("1", value)
            for value in ("NaN", "01", "1,", "+1", '"\t"', '"\\x"')
        ),
    ]
    assert set(parse_and_collect(spark, malformed, "event", "time_ms")) == {
        (None, None)
    }

    nested = '{"time":1,"plan":' + "[" * 3000 + "]" * 3000 + ',"Event":"X"}'
    valid_variants = [
        valid,
        f" {valid}\t",
        valid.replace("X", builders.json_escape("X")),
        nested,
    ]
    assert set(parse_and_collect(spark, valid_variants, "event", "time_ms")) == {
        ("X", 1)
    }


def test_preserves_json_like_strings(spark):
    texts = ["5", "1.5", "true", "[1]", '{"a":1}', '"quoted"', "10.0.0.1", ""]
    lines = [builders.start(1, text) for text in [*texts, 5, 1.5, True, [1], {"a": 1}]]
    assert parse_and_collect(spark, lines, "description") == [
        (text,) for text in texts + [None] * 5
    ]


def reference_parse_field(text: str, name: str):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, dict) or not isinstance(value.get("Event"), str):
        return None
    field_type, path = FIELDS[name]
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None

    def is_int64(item):
        return type(item) is int and -(2**63) <= item < 2**63

    if field_type is FieldType.INTEGERS:
        return list(filter(is_int64, value)) if isinstance(value, list) else None
    if field_type is FieldType.INTEGER:
        return value if is_int64(value) else None
    return (
        value
        if isinstance(value, bool if field_type is FieldType.BOOLEAN else str)
        else None
    )


def test_fields_match_reference_json_parser(spark):
    derived_types = (
        FieldType.ACCUMULABLES,
        FieldType.INTEGER_AS_TEXT,
        FieldType.OBJECT,
    )
    names = [name for name, field in FIELDS.items() if field.holds not in derived_types]
    lines = EdgeCaseGenerator(1).lines(1500)
    expected = [
        tuple(reference_parse_field(text, name) for name in names) for text in lines
    ]
    assert parse_and_collect(spark, lines, *names) == expected


def test_event_type_depends_only_on_event_field(spark):
    lines = [
        builders.line("Other", {"note": schema.TASK_END}),
        builders.line(schema.TASK_END + "less"),
        json.dumps({"note": 1, "Event": schema.TASK_END}),
        builders.line(schema.TASK_END).replace("d", builders.json_escape("d")),
    ]
    events_df = read_events(log_lines(spark, a=lines), [schema.TASK_END], [])
    assert rows(events_df, "line_no") == {(3,), (4,)}


def test_metric_values_are_exact(spark):
    expected = {
        "9007199254740993": "9007199254740993",
        "12345678901234567890.1234565": "12345678901234567890.123457",
        "1.2345678901234567890123e22": "12345678901234567890123",
        "2e23": "2e23",
        '"-0.0000005"': "-0.000001",
        "0.00000049": "0",
        '"1.5E7"': "15000000",
        '"007"': "7",
        "0e999": "0",
        "1e-999999999": "0",
        "999999999999999999999999.9999996": "1e24",
        **dict.fromkeys(
            ["1e24", "-1e24", "1e999", '"NaN"', '"1."', '".5"', '"+1"', '"1\\n"']
        ),
        **dict.fromkeys(
            ['" 1"', '"1d"', '"١"', "true", "null", "[1]", '{"Value":1.5}']
        ),
    }
    lines = [
        builders.stage(1, metrics={"m": "?"}).replace('"?"', value)
        for value in expected
    ]
    actual = (
        stages.stage_accumulables(log_lines(spark, a=lines))
        .orderBy("line_no")
        .collect()
    )
    assert [row.value for row in actual] == [
        text and Decimal(text) for text in expected.values()
    ]


def test_duration_overflow_yields_null_instead_of_raising(spark):
    logs_df = log_lines(
        spark, a=[builders.stage(1, -(2**63), 2**63 - 1), builders.stage(2, 0, 5)]
    )
    assert rows(stages.elapsed_report(logs_df)) == {("a", 5)}
