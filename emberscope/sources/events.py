"""Parse raw log lines into typed events.

An *event* is a line that is exactly one JSON object with a string ``Event``. Any other
line is *malformed* and has no fields, even if it starts with valid JSON. Each analysis
requests the event types and columns it needs, and only those lines and fields are parsed.

``from_json`` alone is too permissive for this. It ignores text after the first value, coerces
any value to a string, loses numeric precision, and misparses arrays with unexpected elements.
Each line therefore gets a fast parse with plain types, and the few lines that may be affected
fall back to a strict parse with variants, which preserve the JSON type.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberscope.functions.numbers import COUNTER_SQL, METRIC_TYPE, METRIC_VALUE_SQL
from emberscope.schema import (
    DERIVED_COLUMNS,
    FIELDS,
    KINDS,
    FieldType,
    referenced_columns,
    is_event,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    "maxNestingDepth": 100_000,
    "maxNumLen": 100_000,
    "maxStringLen": 2**31 - 1,
}

_EVENT_PREFIX = '{"Event":"'
_LOOKS_LIKE_JSON = r'\A(?:[\[{"]|(?:true|false|-?\d+(?:\.\d+(?:E-?\d+)?)?)\z)'
_FRACTIONAL_VALUE = r'"Value"\s*:\s*(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*[,}])'


class _ParseRule(NamedTuple):
    """The type to parse a JSON field as, and the SQL template that converts it to a column."""

    json_type: str | None
    sql: str = "{0}"


def _cast_if_type(sql_type: str, variant: str) -> str:
    return f"if(schema_of_variant({variant}) = '{sql_type}', CAST({variant} AS {sql_type}), NULL)"


_FAST_PARSE_RULES = {
    FieldType.INTEGER: _ParseRule("bigint"),
    FieldType.BOOLEAN: _ParseRule("boolean"),
    FieldType.TEXT: _ParseRule("string"),
    FieldType.NUMERIC_TEXT: _ParseRule("variant", _cast_if_type("STRING", "{0}")),
    FieldType.INTEGER_AS_TEXT: _ParseRule(
        "variant", COUNTER_SQL.format(_cast_if_type("STRING", "{0}"))
    ),
    FieldType.INTEGERS: _ParseRule(
        "array<variant>",
        "transform(filter({0}, id -> schema_of_variant(id) = 'BIGINT'), id -> bigint(id))",
    ),
    FieldType.ACCUMULABLES: _ParseRule(
        "array<struct<ID: bigint, Name: string, Value: string>>"
    ),
    FieldType.OBJECT: _ParseRule(None, "{0} IS NOT NULL"),
}
_STRICT_PARSE_RULES = {
    **_FAST_PARSE_RULES,
    FieldType.TEXT: _FAST_PARSE_RULES[FieldType.NUMERIC_TEXT],
    FieldType.ACCUMULABLES: _ParseRule(
        "array<variant>",
        f"""transform({{0}}, entry -> named_struct(
            'ID', {_cast_if_type("BIGINT", "try_variant_get(entry, '$.ID')")},
            'Name', {_cast_if_type("STRING", "try_variant_get(entry, '$.Name')")},
            'Value', try_variant_get(entry, '$.Value', 'string')))""",
    ),
}
_TYPED_ACCUMULABLES = f"""transform(accumulables, entry -> named_struct(
    'accumulator_id', entry.ID, 'name', entry.Name,
    'value', {METRIC_VALUE_SQL.format("entry.Value")}))"""

_COLUMN_TYPES = {
    FieldType.INTEGER: "bigint",
    FieldType.BOOLEAN: "boolean",
    FieldType.TEXT: "string",
    FieldType.NUMERIC_TEXT: "string",
    FieldType.INTEGER_AS_TEXT: "bigint",
    FieldType.INTEGERS: "array<bigint>",
    FieldType.ACCUMULABLES: f"array<struct<accumulator_id bigint, name string, value {METRIC_TYPE}>>",
    FieldType.OBJECT: "boolean",
}
EVENT_SCHEMA = ", ".join(
    f"{name} {_COLUMN_TYPES[field.holds]}" for name, field in FIELDS.items()
)


def _json_schema(fields: Sequence[str], rules: dict[FieldType, _ParseRule]) -> str:
    """Return the DDL for the declared schema, pruned to ``fields``."""
    tree: dict = {}
    for field_type, (*parents, key) in map(FIELDS.get, fields):
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node.setdefault(key, rules[field_type].json_type or {})

    def to_ddl(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return f"struct<{', '.join(f'`{key}`: {to_ddl(child)}' for key, child in node.items())}>"

    return to_ddl(tree)


def _from_json(line: str, schema: str) -> str:
    """Build SQL that parses a line wrapped in an array, so trailing text can be detected."""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    wrapped = f"""concat('{{"items":[', {line}, ',null]}}')"""
    return f"from_json({wrapped}, 'items array<{schema}>, rejected string', map({options}))"


def _row(parsed: str, fields: Sequence[str], rules: dict[FieldType, _ParseRule]) -> str:
    """Build SQL for a struct of ``fields``, which is null unless the line is exactly one event."""

    def build_field_expr(field: str) -> str:
        field_type, path = FIELDS[field]
        field_ref = ".".join([f"get({parsed}.items, 0)", *(f"`{key}`" for key in path)])
        return rules[field_type].sql.replace("{0}", field_ref)

    is_single_value = (
        f"array_size({parsed}.items) = 2 AND get({parsed}.items, 1) IS NULL"
    )
    struct_args = ", ".join(f"'{field}', {build_field_expr(field)}" for field in fields)
    return f"if({is_single_value} AND {build_field_expr('event')} IS NOT NULL, named_struct({struct_args}), NULL)"


def _parse_strict(fields: Sequence[str]) -> str:
    line = "line"
    if "accumulables" in fields:
        # Quote fractional values to avoid the precision loss of parsing them as doubles.
        line = f"""regexp_replace(line, r'{_FRACTIONAL_VALUE}', '"Value":"$1"')"""
    parsed = _from_json(line, _json_schema(fields, _STRICT_PARSE_RULES))
    # This schema matches any object, so only malformed JSON is rejected.
    is_json = f"{_from_json('line', 'struct<Event: string>')}.rejected IS NULL"
    row_expr = f"transform(array({parsed}), careful -> {_row('careful', fields, _STRICT_PARSE_RULES)})[0]"
    return f"if({is_json}, {row_expr}, NULL)"


def _needs_strict_parse(parsed: str, fields: Sequence[str]) -> str:
    """Build a predicate for whether the fast parse failed or may have coerced a value to a string."""
    conditions = [f"{parsed}.rejected IS NOT NULL"]
    string_refs = []
    for field_type, path in map(FIELDS.get, fields):
        field_ref = ".".join([f"get({parsed}.items, 0)", *(f"`{key}`" for key in path)])
        if field_type is FieldType.TEXT:
            string_refs.append(field_ref)
        elif field_type is FieldType.ACCUMULABLES:
            is_ambiguous = (
                f"entry.Name RLIKE r'{_LOOKS_LIKE_JSON}' OR contains(entry.Value, '.')"
            )
            conditions.append(f"exists({field_ref}, entry -> {is_ambiguous})")
    return " OR ".join(
        [*conditions, *(f"{ref} RLIKE r'{_LOOKS_LIKE_JSON}'" for ref in string_refs)]
    )


def _may_match_event_types(event_types: Sequence[str]) -> str:
    """Build a pre-parse filter that drops lines starting with the unescaped name of another type."""
    prefix_matches = [
        f"""startswith(line, '{_EVENT_PREFIX}{event}"')""" for event in event_types
    ]
    lacks_prefix = f"NOT startswith(line, '{_EVENT_PREFIX}')"
    has_escape = f"contains(left(line, {len(_EVENT_PREFIX) + max(map(len, event_types))}), chr(92))"
    return " OR ".join([*prefix_matches, lacks_prefix, has_escape])


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = (), event_types: Sequence[str] = ()
) -> DataFrame:
    """Add ``event`` and ``columns`` to every line; malformed lines have a null event and fields.

    If ``event_types`` is given, lines of other types may be left unparsed, as if malformed.
    """
    columns = list(dict.fromkeys(["event", *columns]))
    fields = referenced_columns(*(DERIVED_COLUMNS.get(name, name) for name in columns))
    line = (
        f"if({_may_match_event_types(event_types)}, line, NULL)"
        if event_types
        else "line"
    )
    fast_parse = _from_json(line, _json_schema(fields, _FAST_PARSE_RULES))
    row_expr = f"""if({_needs_strict_parse("quick", fields)},
                 {_parse_strict(fields)}, {_row("quick", fields, _FAST_PARSE_RULES)})"""
    column_exprs = {**DERIVED_COLUMNS, "accumulables": _TYPED_ACCUMULABLES}
    # The single-element array binds the parse to a lambda variable, so it is evaluated once.
    # The generator stops the optimizer from inlining it into every downstream filter.
    return lines.selectExpr(
        "*", f"inline(transform(array({fast_parse}), quick -> {row_expr}))"
    ).selectExpr(
        *lines.columns,
        *(f"{column_exprs.get(name, name)} AS {name}" for name in columns),
    )


def read_events(
    logs: DataFrame,
    event_types: Sequence[str],
    columns: Sequence[str],
    or_with_stages: bool = False,
    or_file_ends: bool = False,
) -> DataFrame:
    """Return ``log_id``, ``line_no``, ``event`` and ``columns`` for events of the given types.

    ``logs`` holds either raw lines or events that are already typed, such as a stored event
    table. ``or_with_stages`` adds ``has_stages`` and also keeps every event where it is true.
    ``or_file_ends`` adds ``file_end`` and also keeps EOF rows, if ``logs`` has that column.
    """
    columns = list(dict.fromkeys(["event", *columns]))
    line_filter, event_filter = _may_match_event_types(event_types), is_event(
        *event_types
    )
    if or_with_stages:
        columns.append("has_stages")
        line_filter += r""" OR contains(line, 'Stage Info"') OR contains(line, 'IDs"')
                          OR contains(line, r'\u')"""
        event_filter += " OR has_stages"
    eof_columns = ["file_end"] if or_file_ends and "file_end" in logs.columns else []
    if eof_columns:
        line_filter, event_filter = (
            f"{predicate} OR file_end IS NOT NULL"
            for predicate in (line_filter, event_filter)
        )
    if "event" not in logs.columns:
        logs = parse_lines(logs.filter(line_filter), columns)
    elif "kind" in logs.columns and not or_with_stages:
        logs = logs.filter(
            col("kind").isin([KINDS.get(event, "other") for event in event_types])
        )
    select_exprs = (
        name if name in logs.columns else f"{DERIVED_COLUMNS[name]} AS {name}"
        for name in columns
    )
    return logs.selectExpr("log_id", "line_no", *select_exprs, *eof_columns).filter(
        event_filter
    )
