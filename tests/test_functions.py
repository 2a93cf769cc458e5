"""Unit tests for the column expressions."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from metricframe.functions import clock, json_text, naming, tags, units
from metricframe.operators.identity import identity_columns
from tests.compare import parse_strict_json


def evaluate(spark, expression, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return dict(df.select("value", expression(F.col("value"))).collect())


def assert_evaluates_to(spark, expression, expected, sql_type="string"):
    assert evaluate(spark, expression, expected, sql_type) == expected


def test_identity_requires_exact_format_and_full_match(spark):
    expected = {
        "application-1-2.driver.jvm.heap": ["application-1-2", "driver"],
        "application-1-2.7.jvm.heap": ["application-1-2", "7"],
        "app-1-2.0.x": [None, None],
        "application_1_2.0.x": [None, None],
        "z.application-1-2.0.x": [None, None],
        "application-1-2.0.": [None, None],
        "application-1-2.0.x\n": [None, None],
        "application-١-2.0.x": [None, None],
    }
    assert_evaluates_to(
        spark, lambda name: F.array(*identity_columns(name).values()), expected
    )


@pytest.mark.parametrize(
    "name, prefix, removed, metric, endpoint",
    [
        ("app.0.jobs", "", None, "app.0.jobs.count", "app"),
        ("app.0.jobs", "", "app.0.", "jobs.count", "jobs"),
        ("app.0.jobs", "prod.etl", "app.0.", "prod.etl.jobs.count", "prod"),
        ("x.a.x.b", None, "x.", "a.b.count", "a"),
        ("xx..", None, "x.", "x..count", "x"),
        (".a", None, None, ".a.count", ""),
        ("x.", None, "x.", "count", "value"),
    ],
)
def test_derives_metric_name_and_endpoint(
    spark, name, prefix, removed, metric, endpoint
):
    def build_metric_and_endpoint(raw_name):
        base_name = naming.qualify_name(
            F.lit(prefix), naming.strip_prefix(raw_name, F.lit(removed))
        )
        return F.array(
            naming.qualify_name(base_name, F.lit("count")),
            naming.derive_endpoint(base_name),
        )

    assert_evaluates_to(spark, build_metric_and_endpoint, {name: [metric, endpoint]})


def test_glob_treats_only_asterisk_as_wildcard(spark):
    names = [
        "",
        "a",
        "aa",
        "aba",
        "abab",
        "a.b",
        "a\nb",
        "%",
        "a_b",
        "(x)",
        "a\\Eb",
        "ab?",
    ]
    patterns = [
        "",
        "*",
        "**",
        "a*a",
        "*ab*ab*",
        "a*b",
        "a.b",
        "%",
        "a_b",
        "*(*)",
        "*\\E*",
        "ab?",
        "a*b*a",
    ]
    expected = {
        name: [
            bool(
                re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), name, re.S)
            )
            for pattern in patterns
        ]
        for name in names
    }
    assert_evaluates_to(
        spark,
        lambda name: F.array(
            *(naming.matches_glob(name, pattern) for pattern in patterns)
        ),
        expected,
    )


def test_glob_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    assert_evaluates_to(
        spark,
        lambda name: naming.matches_glob(name, "*aa" * 30 + "*b*"),
        {"a" * 5000: False},
    )


def test_json_types(spark):
    texts_by_type = {
        "missing": [None],
        "number": ["0", "-1.5e3", " 7\n", "9007199254740993"],
        "string": ['"17"', '"[]"', '""'],
        "boolean": ["true", " false "],
        "null": ["null"],
        "object": ["{}", '{"a":1,"a":2}'],
        "empty_array": ["[]", " [\t] "],
        "array": ["[[]]", "[null]"],
        "malformed": [
            "",
            "NaN",
            "007",
            "+1",
            "1.",
            "1,2",
            "1 2",
            "[1] x",
            "[1]]",
            "[1,]",
            "'a'",
            '"a\tb"',
            "[NaN]",
            "TRUE",
        ],
    }
    assert_evaluates_to(
        spark,
        json_text.json_type,
        {text: kind for kind, texts in texts_by_type.items() for text in texts},
    )


def test_is_json_matches_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(1)
    texts = set()
    for _ in range(3000):
        # Generate synthetic JSON values and corrupt most of them with a single edit.
        text = json.dumps(
            rng.choice([[1, {"a": None}], {"k": [True, "x\n"]}, -2.5e-9, "é", [], 10])
        )
        pos = rng.randrange(len(text) + 1)
        texts.add(
            text[:pos]
            + rng.choice(["", *' ,:"[]{}0e.-\\'])
            + text[pos + rng.randrange(2) :]
        )

    def is_valid_json(text):
        try:
            parse_strict_json(text)
        except ValueError:
            return False
        return True

    assert_evaluates_to(
        spark, json_text.is_json, {text: is_valid_json(text) for text in texts}
    )


def test_parse_tags_splits_on_first_equals_sign_and_keeps_last_value_per_key(spark):
    expected = {
        None: {},
        "": {},
        "idc=lg,loc=north": {"idc": "lg", "loc": "north"},
        "a=b=c": {"a": "b=c"},
        "a=1,,a=2": {"a": "2"},
        "a=1,a": {"a": None},
        "=x,k=, k=1": {"": "x", "k": "", " k": "1"},
    }
    assert_evaluates_to(spark, tags.parse_tags, expected)
    assert_evaluates_to(
        spark,
        lambda text: tags.parse_tags(text, bare_keys=False),
        {"a=1,a,b": {"a": "1"}},
    )


def test_tag_set_sorts_and_deduplicates_tags(spark):
    assert_evaluates_to(
        spark, tags.tag_set, {"b=2,a=1,,b=2": "a=1,b=2", "a=1,B=2": "B=2,a=1", None: ""}
    )


def test_malformed_tags(spark):
    assert_evaluates_to(
        spark,
        tags.has_malformed_tags,
        {None: False, "": False, "a=": False, "a": True, "=x": True, "a=1,": True},
    )


def test_next_tick_is_strictly_later_including_before_epoch(spark):
    expected = {
        0: 60,
        59_999_999: 60,
        60_000_000: 120,
        -1: 0,
        -60_000_000: 0,
        -60_000_001: -60,
    }
    assert_evaluates_to(
        spark,
        lambda micros: clock.next_tick(F.timestamp_micros(micros)),
        expected,
        "bigint",
    )


def test_dates_are_utc(spark):
    expected = {-1: "1969-12-31", 86_399: "1970-01-01", 86_400: "1970-01-02"}
    assert_evaluates_to(
        spark,
        lambda seconds: clock.utc_date(seconds).cast("string"),
        expected,
        "bigint",
    )


def test_unit_conversion(spark):
    assert_evaluates_to(
        spark, lambda rate: units.convert_rate(rate, "Minutes"), {0.5: 30.0}, "double"
    )
    assert_evaluates_to(
        spark,
        lambda nanos: units.convert_duration(nanos, "milliseconds"),
        {2_500_000: 2.5},
        "bigint",
    )
    with pytest.raises(ValueError, match="unknown time unit"):
        units.unit_nanos("minute")
