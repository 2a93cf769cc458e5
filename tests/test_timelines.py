"""Tests that compare rates over long timelines with a sequential implementation of the EWMA recurrence."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricframe import ReportOptions, report
from metricframe.operators.timelines import compute_rate_timelines
from tests.fleet import MIDNIGHT, update

DAY = 86_400


def reference_rates(marks, period_s, until_s):
    """Yield the timestamp, count and four rates of each report, computed in one pass over all 5-second buckets."""
    bucket_counts = Counter()
    first_mark_us = min(marks)[0]
    for ts_us, n in marks:
        bucket_counts[ts_us // 5_000_000] += n
    count, ewma_rates = 0, None
    for bucket in range(min(bucket_counts), until_s // 5):
        n, end_s = bucket_counts[bucket], 5 * bucket + 5
        count += n
        rate_tau_pairs = zip(ewma_rates or [n / 5] * 3, (60, 300, 900))
        ewma_rates = [
            rate + (1 - math.exp(-5 / tau)) * (n / 5 - rate)
            for rate, tau in rate_tau_pairs
        ]
        if end_s % period_s == 0:
            yield end_s, count, count * 1e6 / (end_s * 1_000_000 - first_mark_us), *(
                rate * (rate >= 1e-9) for rate in ewma_rates
            )


def run_rate_timelines(spark, marks_by_meter, *args):
    rows = [
        {"meter": meter, "ts_us": ts_us, "marks": n}
        for meter, marks in marks_by_meter.items()
        for ts_us, n in marks
    ]
    return compute_rate_timelines(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["meter"], *args
    )


def assert_matches_reference_rates(actual_pdf, marks_by_meter, period_s, until_s):
    for meter, marks in marks_by_meter.items():
        meter_pdf = actual_pdf[actual_pdf.meter == meter].sort_values("timestamp")
        actual = meter_pdf[
            ["timestamp", "count", "mean_rate", "m1", "m5", "m15"]
        ].to_numpy()
        np.testing.assert_allclose(
            actual,
            np.array(list(reference_rates(marks, period_s, until_s)), float),
            rtol=1e-9,
        )


def test_month_long_meter_is_distributed_across_tasks_and_matches_reference(spark):
    rng = random.Random(1)
    days = [day for day in range(-3, 27) if day not in range(5, 15)]
    marks = [
        (rng.choice(days) * DAY * 10**6 + rng.randrange(DAY * 10**6), rng.randint(1, 9))
        for _ in range(3000)
    ]
    actual_pdf = (
        run_rate_timelines(spark, {"m": marks}, 60, 28 * DAY)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert_matches_reference_rates(actual_pdf, {"m": marks}, 60, 28 * DAY)
    assert actual_pdf.task.value_counts(normalize=True).max() < 0.25


@pytest.mark.parametrize(
    "period_s, slice_s", [(5, 5), (35, 1000), (60, 10**9), (43_200, 3600)]
)
def test_rates_are_independent_of_slice_size(spark, period_s, slice_s):
    marks_by_meter = {
        "on the borders": [
            (second * 10**6 + offset_us, 3)
            for second in (0, 60, 980, 36_000)
            for offset_us in (-1, 0)
        ],
        "huge": [(7, 2**62), (35_990 * 10**6, 2**61)],
        "steady": [(second * 10**6, 1) for second in range(0, 4000, 3)],
    }
    assert_matches_reference_rates(
        run_rate_timelines(spark, marks_by_meter, period_s, DAY, slice_s).toPandas(),
        marks_by_meter,
        period_s,
        DAY,
    )


def sample_month_seconds(n):
    """Return sorted, distinct offsets in seconds sampled from 30 days, excluding a three-day gap."""
    return sorted(
        second
        for second in random.Random(2).sample(range(30 * DAY), n)
        if second // DAY not in (5, 6, 7)
    )


def collect_report_points(frame, rows):
    points_df = report(
        frame("observations", rows),
        ReportOptions(kinds=(rows[0]["kind"],)),
        until_s=MIDNIGHT + 30 * DAY,
    )
    return points_df.withColumn("task", F.spark_partition_id()).toPandas()


def test_report_distributes_skewed_meter_across_tasks(frame, tiny_groups):
    marks = [(second, 1 + second % 9) for second in sample_month_seconds(3000)]
    points_pdf = collect_report_points(
        frame, [update("meter", *mark) for mark in marks]
    )
    actual_pdf = points_pdf.pivot(
        index="timestamp", columns="metric", values="value"
    ).rename(columns=lambda name: name[2:])
    marks_by_meter = {"m": [((MIDNIGHT + second) * 10**6, n) for second, n in marks]}
    assert_matches_reference_rates(
        actual_pdf.reset_index().assign(meter="m"),
        marks_by_meter,
        60,
        MIDNIGHT + 30 * DAY,
    )
    assert points_pdf.task.value_counts(normalize=True).max() < 0.4


def test_report_distributes_skewed_gauge_across_tasks(frame, tiny_groups):
    readings = {
        second: "[]" if second % 5 == 0 else str(second)
        for second in sample_month_seconds(3000)
    }
    points_pdf = collect_report_points(
        frame, [update("gauge", *reading) for reading in readings.items()]
    )
    latest_by_minute = {second // 60: reading for second, reading in readings.items()}
    current_reading = "[]"
    expected = []
    for minute in range(30 * DAY // 60):
        if (current_reading := latest_by_minute.get(minute, current_reading)) != "[]":
            expected.append((MIDNIGHT + 60 * minute + 60, current_reading))
    assert sorted(zip(points_pdf.timestamp, points_pdf.value_json)) == expected
    assert points_pdf.task.value_counts(normalize=True).max() < 0.4


def test_rejects_period_not_aligned_to_bucket_boundaries(spark):
    with pytest.raises(ValueError):
        run_rate_timelines(spark, {"m": [(0, 1)]}, 7, 70)
