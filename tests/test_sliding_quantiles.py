"""Tests that compare short-period sliding-window quantiles with a brute-force sort of every snapshot."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricframe import ReportOptions, report
from metricframe.operators import distributions, sliding_quantiles
from metricframe.operators.distributions import QUANTILES, SNAPSHOT_STATISTICS
from metricframe.operators.range_selection import kth_smallest
from metricframe.operators.skew import split_by_size
from metricframe.operators.sliding_quantiles import (
    describe_snapshots,
    assign_sample_blocks,
    compute_snapshot_changes,
)
from tests.fleet import MIDNIGHT, update
from tests.registry import describe_samples, expected_statistics

UNTIL_S = 2940


@given(st.lists(st.integers(0, 300), min_size=1, max_size=12))
def test_kth_smallest_matches_sort_for_every_range_and_rank(ranks):
    queries = [
        (start, end, k)
        for end in range(len(ranks) + 1)
        for start in range(end)
        for k in range(end - start)
    ]
    actual = kth_smallest(np.array(ranks), *np.array(queries).T)
    assert actual.tolist() == [sorted(ranks[start:end])[k] for start, end, k in queries]


def samples():
    """By name, seconds and amounts: a burst with ties, samples on the borders of blocks, and extreme amounts."""
    rng = random.Random(3)
    burst = [(round(rng.uniform(1100, 1260), 3), rng.randrange(40)) for _ in range(150)]
    return {
        "burst": [*burst, (2000, 1), (2900, 2)],
        "borders": [
            (second + offset, rng.randrange(1000))
            for second in (-301, -300, -1, 0, 899)
            for offset in (0, 0.5)
        ],
        "extreme": [(5, -(2**63)), (6, 2**63 - 1), (305, 0)],
    }


def brute_force_quantiles(period_s):
    lookback_s = -(-300 // period_s) * period_s
    for name, series_samples in samples().items():
        entry_ticks = {
            ((MIDNIGHT + second) // period_s + 1) * period_s
            for second, _ in series_samples
        }
        for tick in entry_ticks | {tick + lookback_s for tick in entry_ticks}:
            window_amounts = sorted(
                amount
                for second, amount in series_samples
                if tick - lookback_s <= MIDNIGHT + second < tick
            )
            if tick <= MIDNIGHT + UNTIL_S:
                yield (name, tick, len(window_amounts)), [
                    describe_samples(window_amounts or [0])[quantile]
                    for quantile in QUANTILES
                ]


def assert_matches_brute_force(frame, period_s):
    rows = [
        update("histogram", *sample, name)
        for name, series_samples in samples().items()
        for sample in series_samples
    ]
    changes = compute_snapshot_changes(
        frame("observations", rows + rows[::2]), period_s, MIDNIGHT + UNTIL_S
    ).collect()
    actual = sorted(
        ((row.name, row.timestamp, row.n_samples), [row[name] for name in QUANTILES])
        for row in changes
    )
    assert actual == [
        (key, pytest.approx(quantiles))
        for key, quantiles in sorted(brute_force_quantiles(period_s))
    ]
    assert all(quantiles == sorted(quantiles) for _, quantiles in actual)


@pytest.mark.parametrize("period_s", [1, 7, 600])
def test_unskewed_blocks_match_brute_force(frame, period_s):
    assert_matches_brute_force(frame, period_s)


@pytest.mark.parametrize("period_s", [1, 60])
def test_skewed_blocks_match_brute_force(frame, tiny_groups, period_s):
    assert_matches_brute_force(frame, period_s)


def test_shuffle_size_does_not_grow_with_shorter_period(frame, capsys):
    observations_df = frame(
        "observations", [update("timer", second, 1) for second in range(0, 2400, 2)]
    )
    assert [
        assign_sample_blocks(observations_df, period_s).count() for period_s in (60, 1)
    ] == [1500, 1500]
    compute_snapshot_changes(observations_df, 1, MIDNIGHT + UNTIL_S).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(frame):
    assert compute_snapshot_changes(frame("observations", []), 1, 0).count() == 0


def test_irregular_schedule_snapshots_match_brute_force(spark):
    rng = random.Random(5)
    first_report_nos = sorted(
        rng.choice([rng.randrange(-90, 60), rng.randrange(200, 260)]) for _ in range(80)
    )
    last_report_nos = sorted(first + rng.randrange(12) for first in first_report_nos)
    intervals_by_name = {
        "irregular": [
            (first, last, rng.randrange(9))
            for first, last in zip(first_report_nos, last_report_nos)
        ],
        "close together": [(3, 3 + n // 2, 2**60 + 73 * n) for n in range(20)],
        "extreme": [(0, 9, -(2**63)), (1, 9, 2**63 - 1), (9, 9, 0)],
    }
    rows = [
        dict(
            source="p",
            name=name,
            kind="histogram",
            seq=seq,
            amount=amount,
            first_no=first,
            last_no=last,
        )
        for name, intervals in intervals_by_name.items()
        for seq, (first, last, amount) in enumerate(intervals)
    ]
    expected = {
        (name, report_no, statistic): value
        for name, intervals in intervals_by_name.items()
        for report_no in range(-90, 280)
        if (
            amounts := sorted(
                amount
                for first, last, amount in intervals
                if first <= report_no <= last
            )
        )
        for statistic, value in describe_samples(amounts).items()
    }
    stats_rows = describe_snapshots(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    ).collect()
    actual = {
        (row.name, row.report_no, name): row[name]
        for row in stats_rows
        for name in SNAPSHOT_STATISTICS
    }
    assert len(actual) == len(stats_rows) * len(SNAPSHOT_STATISTICS)
    assert actual == pytest.approx(expected, rel=1e-12)


def test_skewed_series_at_one_second_period_does_not_replicate_samples_per_report(
    frame, tiny_groups, monkeypatch
):
    shuffled_row_counts = []
    burst_samples = samples()["burst"]

    def split_by_size_spy(df, keys):
        shuffled_row_counts.append(df.count())
        return split_by_size(df, keys)

    for module in (distributions, sliding_quantiles):
        monkeypatch.setattr(module, "split_by_size", split_by_size_spy)
    observations_df = frame(
        "observations", [update("histogram", *sample) for sample in burst_samples]
    )
    points = report(
        observations_df, ReportOptions(period_s=1), until_s=MIDNIGHT + UNTIL_S
    ).collect()

    samples_us = [(round(second * 1e6), amount) for second, amount in burst_samples]
    expected = {
        (f"m.{name}", MIDNIGHT + second): value
        for second in range(UNTIL_S + 1)
        for name, value in expected_statistics(
            "histogram", samples_us, second * 1_000_000
        ).items()
    }
    assert {
        (point.metric, point.timestamp): point.value for point in points
    } == pytest.approx(expected)
    assert len(burst_samples) <= sum(shuffled_row_counts) <= 2 * len(burst_samples)
