"""Tests that compare reports with worked examples and a step-by-step reference simulation."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricframe import ReportOptions, report, report_at
from metricframe.operators.reporter import report_series
from metricframe.operators.schedules import PeriodicSchedule, snapshot_lookback_s
from metricframe.operators.update_log import compact_log, build_update_log
from metricframe.sources.scratch import materialize
from metricframe.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.fleet import MIDNIGHT, update
from tests.registry import expected_statistics

AGGREGATED_KINDS = ("counter", "histogram", "meter", "timer")
ONE_UPDATE_PER_KIND = [
    update("gauge", 1, "2", "gauge"),
    *(update(kind, 1, 4_000_000, kind) for kind in AGGREGATED_KINDS),
]


def values(points_df):
    return {
        (row.metric, row.timestamp - MIDNIGHT): row.value for row in points_df.collect()
    }


def simulate_reports(updates, report_times_s, kinds=AGGREGATED_KINDS, reach_s=300):
    updates_us = [(round(seconds * 1e6), amount) for seconds, amount in updates]
    return {
        (f"{kind}.{name}", int(seconds // 1)): value
        for kind in kinds
        for seconds in report_times_s
        for name, value in expected_statistics(
            kind, updates_us, round(seconds * 1e6), reach_s
        ).items()
    }


def observed(frame, updates, kinds=AGGREGATED_KINDS):
    return frame(
        "observations",
        [
            update(kind, *update_args, name=kind)
            for kind in kinds
            for update_args in updates
        ],
    )


def test_update_on_tick_boundary_is_counted_in_next_report(frame):
    points_df = report(
        observed(frame, [(0, 5), (30, -2), (60, 4)], ["counter"]),
        until_s=MIDNIGHT + 180,
    )
    assert values(points_df) == {
        ("counter.count", 60): 3,
        ("counter.count", 120): 7,
        ("counter.count", 180): 7,
    }


def test_large_totals_keep_full_precision(frame):
    points_df = report(
        observed(frame, [(0, 2**53), (1, 1), (70, 2**63 - 1)], ["counter"])
    ).orderBy("timestamp")
    assert [row.value_json for row in points_df.collect()] == [
        str(2**53 + 1),
        str(2**63 + 2**53),
    ]


def test_snapshot_samples_expire_after_five_minutes_but_count_is_retained(frame):
    updates = [(0, 10), (10, 20), (20, 30), (30, 40)]
    actual = values(
        report(observed(frame, updates, ["histogram"]), until_s=MIDNIGHT + 360)
    )
    expected = {
        "min": 10,
        "max": 40,
        "mean": 25,
        "stddev": 12.909944,
        "median": 25,
        "p75": 37.5,
        "p95": 40,
        "p999": 40,
    }
    assert {
        name: actual[f"histogram.{name}", 300] for name in expected
    } == pytest.approx(expected)
    assert {actual[f"histogram.{name}", 360] for name in expected} == {0}
    assert actual["histogram.count", 360] == 4


def test_rates_decay_while_meter_is_idle(frame):
    actual = values(
        report(observed(frame, [(0, 10), (30, 20)], ["meter"]), until_s=MIDNIGHT + 120)
    )
    rates = [
        actual[f"meter.{name}", tick]
        for tick in (60, 120)
        for name in ("mean_rate", "m1", "m5", "m15")
    ]
    assert rates == pytest.approx(
        [0.5, 1.010539, 1.725809, 1.902991, 0.25, 0.371757, 1.412973, 1.780261],
        abs=1e-6,
    )


def test_rates_stay_accurate_over_several_days(frame):
    updates = [
        (hours * 3600 + offset, 10**15)
        for hours in (-30, 0, 10, 20, 80)
        for offset in (-400, -3, 2)
    ]
    actual = values(
        report(observed(frame, updates, ["meter"]), ReportOptions(period_s=1800))
    )
    assert actual == pytest.approx(
        simulate_reports(updates, range(-108_000, 289_801, 1800), ["meter"]), rel=1e-9
    )


def test_handles_timestamps_before_unix_epoch(frame):
    updates = [(seconds - MIDNIGHT, 3) for seconds in (-130.5, -60, -1, 2)]
    actual = values(report(observed(frame, updates)))
    assert actual == pytest.approx(
        simulate_reports(updates, range(-120 - MIDNIGHT, 61 - MIDNIGHT, 60))
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    period_s=st.sampled_from([2, 7, 60, 421]),
    updates=st.lists(
        st.tuples(
            st.integers(-3000, 3000).map(lambda n: n / 4), st.integers(-50, 10**6)
        ),
        min_size=3,
        max_size=40,
    ),
)
def test_report_matches_simulation_for_any_period(frame, period_s, updates):
    actual = values(
        report(
            observed(frame, updates),
            ReportOptions(period_s=period_s),
            until_s=MIDNIGHT + 900,
        )
    )
    report_times_s = [
        seconds for seconds in range(-750, 901) if (MIDNIGHT + seconds) % period_s == 0
    ]
    assert actual == pytest.approx(
        simulate_reports(
            updates, report_times_s, reach_s=snapshot_lookback_s(period_s)
        ),
        rel=1e-9,
    )


@pytest.mark.parametrize("seconds", [3.5, 312.25])
def test_off_schedule_report_computes_rates_from_completed_buckets_only(frame, seconds):
    updates = [(1, 7), (3.5, 2), (12.25, 5), (311, 9)]
    points_df = report_at(observed(frame, updates), int((MIDNIGHT + seconds) * 1e6))
    assert values(points_df) == pytest.approx(simulate_reports(updates, [seconds]))


def test_gauge_is_omitted_only_when_latest_reading_is_empty_collection(frame):
    readings_by_name = {
        "a": ["1", "2.5"],
        "b": ["5", "[ ]"],
        "c": ["[]", "5"],
        "d": ["5", None],
        "e": ["{}"],
        "f": ["NaN"],
    }
    rows = [
        update("gauge", 1, reading, name)
        for name, readings in readings_by_name.items()
        for reading in readings
    ]
    points_df = report(frame("observations", rows), ReportOptions(kinds=("gauge",)))
    assert {row.name: (row.value, row.value_json) for row in points_df.collect()} == {
        "a": (2.5, "2.5"),
        "c": (5, "5"),
        "d": (None, "null"),
        "e": (None, "{}"),
        "f": (None, "null"),
    }


@pytest.mark.parametrize("tag_all, n_tagged", [(False, 2), (True, 33)])
def test_point_counts_and_tags_per_kind(frame, tag_all, n_tagged):
    points = report(
        frame("observations", ONE_UPDATE_PER_KIND),
        ReportOptions(tags="idc=lg", tag_all=tag_all),
    ).collect()
    assert Counter(row.kind for row in points) == {
        "gauge": 1,
        "counter": 1,
        "histogram": 11,
        "meter": 5,
        "timer": 15,
    }
    assert sum(row.tags == "idc=lg" for row in points) == n_tagged
    assert {row.counter_type for row in points} == {"GAUGE"}


def test_options_filter_on_raw_names_and_convert_only_rates_and_durations(frame):
    options = ReportOptions(
        metric_filter="name IN ('timer', 'histogram')",
        prefix="lab",
        removed="er",
        step=1,
        rate_unit="minutes",
        duration_unit="milliseconds",
    )
    points = report(frame("observations", ONE_UPDATE_PER_KIND), options).collect()
    actual = {row.metric: row.value for row in points}
    assert (len(points), {(row.endpoint, row.step) for row in points}) == (
        26,
        {("lab", 1)},
    )
    assert (
        actual["lab.tim.count"],
        actual["lab.tim.max"],
        actual["lab.histogram.max"],
    ) == (1, 4, 4_000_000)
    assert actual["lab.tim.mean_rate"] == pytest.approx(60 / 59)


def test_identity_prefix_is_detected_from_all_names_before_filtering(frame):
    rows = [
        update("counter", 1, 1, "application-1-2.0.jobs", source) for source in "pq"
    ]
    rows.append(update("gauge", 1, "1", "a.first.name", "q"))
    points_df = report(
        frame("observations", rows),
        ReportOptions(kinds=("counter",)),
        strip_identity=True,
    )
    assert dict(points_df.select("source", "metric").collect()) == {
        "p": "jobs.count",
        "q": "application-1-2.0.jobs.count",
    }


@pytest.mark.parametrize(
    "bad",
    [
        {"rate_unit": "weeks"},
        {"duration_unit": ""},
        {"period_s": 0},
        {"kinds": ("Gauge",)},
    ],
)
def test_rejects_invalid_options(bad):
    with pytest.raises(ValueError):
        ReportOptions(**bad)


def test_repeated_log_compaction_preserves_later_reports(spark, odd_dir, tiny_groups):
    log_df = build_update_log(read_table(spark, odd_dir, "observations"))
    compacted_df = log_df
    for seconds in (-702.5, 300):
        compacted_df = materialize(
            compact_log(compacted_df, F.lit(int((MIDNIGHT + seconds) * 1e6)))
        )
    schedule = PeriodicSchedule.grid(60, MIDNIGHT + 1800, since_s=MIDNIGHT + 540)
    assert compacted_df.count() < log_df.count() / 2
    # The last digit of a moving rate depends on summation order, so compare only its numeric value, not its JSON.
    masked_value_json = F.expr("if(metric RLIKE '[.]m[0-9]+$', NULL, value_json)")
    report_dfs = (report_series(df, schedule).points() for df in (compacted_df, log_df))
    arrow_tables = (
        df.withColumn("value_json", masked_value_json).toArrow() for df in report_dfs
    )
    assert_same_rows(*arrow_tables)
