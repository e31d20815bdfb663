"""Example-based tests for names, labels, UDF call patterns and delimited fields."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, transform

from emberscope.functions import delimited, names, numbers, paths, sql_text
from emberscope.sinks.text_files import safe_name, safe_path


def evaluate_expression(spark, expression, inputs, input_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
    return [row[0] for row in df.select(expression).collect()]


EXAMPLES = {
    "default name": (
        lambda: names.default_name(lit(3), "x"),
        {
            "count at Job.scala:42": "execId3-countatJob.scala42",
            "/*sqlq8_ddb50b47-02d1-4c3a*/ select 1": "execId3-sqlq8_ddb50b47-02d1-",
            "a\nb\tc\N{NO-BREAK SPACE}d": "execId3-abc\N{NO-BREAK SPACE}d",
            None: "execId3-",
        },
    ),
    "tagged name": (
        lambda: names.tagged_name(lit(7), "x"),
        {
            "--tag_12 go": "execId7-sql12",
            "--12 x_y": "execId7-sql",
            ' a_"1-2_3': "execId7-sql12",
        },
    ),
    "tag": (
        lambda: names.extract_query_tag("x"),
        {"--tag_12 select 1": "--tag_12", '"a"b|c': "ab", " a": "", None: ""},
    ),
    "report label": (
        lambda: names.extract_report_label("x"),
        {
            "/o/execId252-sqlq8_d/stage/a.csv": "sqlq8",
            "execId1-execId2-b": "b",
            "a\nb": "a\nb",
        },
    ),
    "rule label": (
        lambda: names.extract_rule_label("x", "t.g"),
        {"/out/totaltime_--t.g_12.csv": "12", "--tag_12": "--tag_12"},
    ),
    "split file label": (
        lambda: names.extract_split_file_label("x"),
        {
            "single_event0_execId25-sqlq8_ab.txt": "execId25-sqlq8",
            "single_event0.a_b": "",
        },
    ),
    "stem": (
        lambda: paths.file_stem("x"),
        {"/logs/app.1.txt": "app.1", "a.b/c": "c", "a/.hidden": ""},
    ),
    "cells": (
        lambda: transform(delimited.split_cells("x"), delimited.unquoted),
        {'a|"b|c"||""': ["a", "b|c", "", ""], 'a"b|c': ['a"b|c'], "|": ["", ""]},
    ),
    "quoting": (
        lambda: delimited.quote_cell("x"),
        {"a b": "a b", "a|b": '"a|b"', 'a"b': '"a""b"', "": '""', None: ""},
    ),
    "tables read": (
        lambda: sql_text.extract_input_tables("x"),
        {"FROM A.b join\na.B éfrom c.d x_from e.f from g": ["a.b", "c.d"]},
    ),
    "rule lines": (
        lambda: sql_text.rule_lines("x"),
        {
            "z 1 / 1 1 / 1\nRules ===\nTotal: 9\n a 1 / 2 3 / 4 \nb 0 / 0 0 / 0": [
                "a 1 / 2 3 / 4",
                "b 0 / 0 0 / 0",
            ],
            "Rules ===\na 1 /\n2 3 / 4\nRules ===\nb 1 / 2 3 / 4": [],
            None: [],
        },
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_expressions_match_examples(spark, name):
    build_expression, examples = EXAMPLES[name]
    assert evaluate_expression(spark, build_expression(), examples) == list(
        examples.values()
    )


def test_numbers_are_formatted_without_padding(spark):
    texts = ["0", "100", "-1.5", "0.000001", "9007199254740993"]
    values = map(Decimal, texts)
    assert (
        evaluate_expression(
            spark, numbers.number_text(col("x")), values, numbers.METRIC_TYPE
        )
        == texts
    )


@pytest.mark.parametrize(
    ("mode", "plain_pattern"),
    [
        ("full", r"[^A-Za-z]([A-Za-z]+\.fn_[^ (]+\([^)]+\))"),
        ("short", r"[^A-Za-z_]*([0-9A-Za-z]+\.fn_[^ (]+)\("),
    ],
)
def test_udf_call_extraction_matches_backtracking_regex(spark, mode, plain_pattern):
    tokens = [
        ".fn_",
        ".fn_a(",
        "lib",
        "1",
        "23",
        "_",
        "(",
        ")",
        "x)",
        " ",
        "\n",
        ".",
        "é",
        "F",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(tokens, k=20)) for _ in range(5000)]
    expected = [re.findall(plain_pattern, text) for text in texts]
    assert sum(map(len, expected)) > 300
    assert (
        evaluate_expression(spark, sql_text.extract_udf_calls("x", mode, "fn_"), texts)
        == expected
    )


def test_extracts_udf_calls_after_long_runs_of_digits_and_spaces(spark):
    text = "1" * 1_000_000 + " " * 1_000_000 + "lib.soj_a(x)"
    assert evaluate_expression(
        spark, sql_text.extract_udf_calls("x", "short"), [text]
    ) == [["lib.soj_a"]]


def test_safe_names_are_unique_non_hidden_and_length_limited():
    texts = [
        "a",
        "",
        "%",
        ".",
        "..",
        "_a",
        "a/b",
        "a%2Fb",
        "a:b*",
        "数" * 300,
        "数" * 301,
    ]
    safe_names = [safe_name(text) for text in texts]
    assert len(set(safe_names)) == len(texts)
    assert all(re.fullmatch(r"[^._/][^/:*]{0,239}", name) for name in safe_names)
    assert safe_name("execId1-sqlq1_a.b") == "execId1-sqlq1_a.b"
    assert safe_path("/../a b/c.csv") == "%/%2E./a%20b/c.csv"
