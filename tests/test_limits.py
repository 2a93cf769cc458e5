"""Tests that extreme but valid inputs give the same results as ordinary ones."""

import json
import statistics

import pytest
from pyspark.sql import functions as F

from metricframe.functions.json_text import follows_json_grammar, json_type
from metricframe.operators.distributions import describe_arrays, describe_groups
from metricframe.plans import delivery_audit, ingest, maintenance
from metricframe.plans.statistics import snapshot_stats
from metricframe.streaming.expiring import stream_expiring_counters
from tests.compare import parse_strict_json
from tests.fleet import MIDNIGHT, to_arrow_table, update

LONG_NUMBER = "1." + "0" * 1200
DEEP_ARRAY = "[" * 1100 + "]" * 1100
CLOSE_LARGE_VALUES = [2**60 - 1500 + 73 * n for n in range(40)]


def is_strict_json(text):
    try:
        parse_strict_json(text)
    except ValueError:
        return False
    return True


def test_json_grammar_matches_strict_parser_on_single_character_mutations(frame):
    # Synthetic JSON, deliberately corrupted one character at a time.
    valid_json = (
        '{"a\\"\\u00e9": [1.5e-3, -0, true, null, [], { }], "b": {"c": "\\\\"}}'
    )
    replacements = ["", '"', ",", ":", "[", "}", "0", " ", "\\", "\x01", "\n"]
    splits = [
        (valid_json[:pos], valid_json[pos + n_deleted :])
        for pos in range(len(valid_json))
        for n_deleted in (0, 1)
    ]
    texts = [
        prefix + replacement + suffix
        for prefix, suffix in splits
        for replacement in replacements
    ]
    df = frame(
        "payloads", [{"body": text} for text in [*texts, "", "[] []", "nul l", "NaN"]]
    )
    actual = dict(df.select("body", follows_json_grammar(F.col("body"))).collect())
    assert actual == {text: is_strict_json(text) for text in actual}


def test_json_type_classifies_readings_exceeding_parser_limits(frame):
    readings = [
        f"[{LONG_NUMBER}]",
        DEEP_ARRAY,
        json.dumps({"k" * 60_000: 1}),
        DEEP_ARRAY[1:],
        f"[{LONG_NUMBER},]",
    ]
    df = frame(
        "observations", [{"seq": n, "reading": text} for n, text in enumerate(readings)]
    ).orderBy("seq")
    types = [row[0] for row in df.select(json_type(F.col("reading"))).collect()]
    assert types == ["array", "array", "object", "malformed", "malformed"]


def test_bodies_exceeding_parser_limits_retain_all_points(spark, tables, output_dir):
    normal_point = '{"metric":"a\\u0062", "timestamp":5, "step":3000000000, "value":-2.5, "tags":null, "x":{"step":1}}'
    extreme_values = [LONG_NUMBER, DEEP_ARRAY, json.dumps("s" * 21_000_000)]
    bodies = [
        f'[{normal_point}, [ 7 ] , {{"metric": "big", "value": {value}}}]'
        for value in ["1", *extreme_values]
    ]
    input_dir = tables(
        payloads=[
            {"payload_id": n, "body": body}
            for n, body in enumerate([*bodies, bodies[1][:-1]])
        ]
    )

    points = (
        ingest.ingest_payloads(spark, input_dir, output_dir)
        .orderBy("position", "payload_id")
        .collect()
    )
    assert [row[1:] for row in points[:4]] == [
        (0, None, "ab", 5, None, -2.5, "number", "GAUGE", None)
    ] * 4
    assert [
        (row.position, row.step, row.value, row.value_type) for row in points[4:]
    ] == [
        (2, 0, 1, "number"),
        (2, 0, 1, "number"),
        (2, 0, None, "array"),
        (2, 0, None, "string"),
    ]
    quarantine = (
        spark.read.parquet(f"{output_dir}/quarantine")
        .orderBy("payload_id")
        .select("problem", "undecoded")
    )
    assert quarantine.collect() == [("not_an_object", "[7]")] * 4 + [
        ("not_an_array", bodies[1][:-1])
    ]
    lost_points = delivery_audit.lost_points(spark, input_dir).select(
        "metric", "n_unsent"
    )
    assert sorted(lost_points.collect()) == [("ab", 4), ("big", 4)]


def test_group_and_array_stddev_are_accurate_across_int64_range(spark):
    groups = [
        CLOSE_LARGE_VALUES,
        [-n for n in CLOSE_LARGE_VALUES],
        [2**63 - 1, 2**63 - 2],
        [-(2**63), 2**63 - 1, 5],
    ]
    groups += [[7], [-3] * 9, [2**32 - 1, 2**32], [-1, 0, 0], [-(2**63)] * 3]
    rows = [
        {"name": str(n), "seq": i, "amount": x}
        for n, group in enumerate(groups)
        for i, x in enumerate(group)
    ]
    samples = spark.createDataFrame(to_arrow_table("observations", rows)).select(
        "name", "seq", "amount"
    )
    arrays = samples.groupBy("name").agg(F.collect_list("amount").alias("samples"))
    expected = [statistics.stdev(group) if len(group) > 1 else 0 for group in groups]
    for stats_df in (
        describe_groups(samples, ["name"], "amount"),
        describe_arrays(arrays, "samples"),
    ):
        assert [
            row.stddev for row in stats_df.orderBy("name").collect()
        ] == pytest.approx(expected, rel=1e-13)


@pytest.mark.parametrize("fixtures", [[], ["tiny_groups"]], ids=["light", "heavy"])
def test_snapshot_stddev_is_independent_of_skew_handling(
    request, spark, tables, fixtures
):
    for name in fixtures:
        request.getfixturevalue(name)
    input_dir = tables(
        observations=[update("histogram", 1, amount) for amount in CLOSE_LARGE_VALUES]
    )
    assert snapshot_stats(spark, input_dir).first().stddev == pytest.approx(
        statistics.stdev(CLOSE_LARGE_VALUES), rel=1e-13
    )


def test_per_minute_sum_may_exceed_int64_when_running_totals_fit(spark, tables):
    rows = [
        update("counter", 1, -(2**62)),
        *(update("counter", 2, 2**62, late_s=70) for _ in range(2)),
    ]
    changes = maintenance.late_data_repair(spark, tables(observations=rows)).select(
        "old_count", "new_count"
    )
    assert changes.collect() == [(-(2**62), 2**62)]

    rows = [
        update("counter", *args)
        for args in [(1, -(2**62)), (61, 2**62), (62, 2**62), (240, 0)]
    ]
    totals = stream_expiring_counters(
        spark, tables(observations=rows), n_batches=1
    ).select("timestamp", "total")
    assert sorted(totals.collect()) == [
        (MIDNIGHT + 60, -(2**62)),
        (MIDNIGHT + 120, 2**62),
    ]
