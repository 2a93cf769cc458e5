"""Tests for assigning updates to reports scheduled at arbitrary timestamps."""

import re

from metricframe.functions.clock import MICROS_PER_SECOND
from metricframe.operators.rates import BUCKET_US
from metricframe.operators.schedules import ExplicitSchedule
from tests.plans import explain_plan

INSTANTS = {
    "p": [n * 1_700_000 for n in range(-4, 12)],
    "q": [3 * MICROS_PER_SECOND, 9 * MICROS_PER_SECOND, 10 * MICROS_PER_SECOND],
    "r": [MICROS_PER_SECOND],
}
REACH_US = {"p": 6 * MICROS_PER_SECOND, "q": None, "r": MICROS_PER_SECOND}
TIMES = sorted({n * 100_000 + offset for n in range(-140, 200) for offset in (-1, 0)})
EXPECTED = sorted(
    (
        source,
        ts_us,
        1 + sum(at_us <= ts_us for at_us in instants),
        1 + sum(at_us - at_us % BUCKET_US <= ts_us for at_us in instants),
        sum(
            REACH_US[source] is None or at_us - REACH_US[source] <= ts_us
            for at_us in instants
        ),
        len(instants),
    )
    for source, instants in INSTANTS.items()
    for ts_us in TIMES
    if ts_us < instants[-1]
)


def place(spark):
    schedule_rows = [
        (source, at_us, REACH_US[source])
        for source, instants in INSTANTS.items()
        for at_us in instants
    ]
    schedule = ExplicitSchedule(
        spark.createDataFrame(
            2 * schedule_rows, "source string, at_us bigint, reach_us bigint"
        )
    )
    sources_expr = "explode(array('p', 'q', 'r', 'never asked')) AS source"
    times_expr = f"posexplode(array({', '.join(f'{ts_us}L' for ts_us in TIMES)})) AS (seq, ts_us)"
    assigned_df = schedule.place(
        spark.range(1).selectExpr(sources_expr).selectExpr("source", times_expr)
    )
    return assigned_df.select(
        "source", "ts_us", "first_no", "rated_no", "last_no", "final_no"
    )


def test_updates_are_assigned_without_shuffle_or_materialization(spark):
    assigned_df = place(spark)
    operators = set(re.findall(r"^\(\d+\) (\w+)", explain_plan(assigned_df), re.M))
    assert "Range" in operators and not operators & {"Exchange", "Sort"}
    assert sorted(assigned_df.collect()) == EXPECTED


def test_schedule_too_large_for_one_row_gives_same_assignments(spark, tiny_groups):
    assert sorted(place(spark).collect()) == EXPECTED
