"""Tests that a single late row does not make a micro-batch scan all subsequent history."""

from functools import partial

import pytest

from metricframe.operators.time_ranges import MAX_RANGES, find_covering_ranges
from metricframe.sources.outputs import MergeOnReadTable
from metricframe.streaming.receipts import start_failure_alerts
from metricframe.streaming.tables import read_current_speeds, start_counter_speed
from tests.fleet import timestamp_at, point
from tests.streams import TICK_EXPR

HOUR = 3600


@pytest.fixture
def rows_read(monkeypatch):
    """Record the number of rows returned by each filtered read of a merge-on-read table."""
    row_counts = []
    original_read = MergeOnReadTable.read

    def read_spy(table, condition=None):
        df = original_read(table, condition)
        row_counts.extend([] if condition is None else [df.count()])
        return df

    monkeypatch.setattr(MergeOnReadTable, "read", read_spy)
    return row_counts


def test_ranges_cover_all_values_and_split_at_largest_gaps(spark):
    ranges = find_covering_ranges(
        spark.range(100).selectExpr("id * id * id - 50 AS time"), "time", 10
    )
    isolated_values = [n**3 - 50 for n in range(101 - MAX_RANGES, 100)]
    assert ranges == [
        (-50, (100 - MAX_RANGES) ** 3 - 50),
        *zip(isolated_values, isolated_values),
    ]
    assert find_covering_ranges(spark.range(0), "id", 10) == []


def test_late_points_read_only_adjacent_rows(spark, inbox, output_dir, rows_read):
    def make_counter_point(hours, value):
        return point(int(hours * HOUR), str(value * HOUR), counter_type="COUNTER")

    point_source = inbox("raw_points")
    start_query = partial(start_counter_speed, point_source.stream, output_dir)
    point_source.feed(
        start_query, *(make_counter_point(hours, hours) for hours in range(100))
    )
    point_source.feed(
        start_query,
        make_counter_point(-2, -8),
        make_counter_point(1.5, 3),
        make_counter_point(100, 105),
    )
    assert rows_read == [0, 1]
    non_unit_speeds_df = (
        read_current_speeds(spark, output_dir)
        .filter("speed IS DISTINCT FROM 1")
        .selectExpr(f"({TICK_EXPR}) / {HOUR}", "speed")
    )
    assert sorted(non_unit_speeds_df.collect()) == [
        (-2, None),
        (0, 4),
        (1.5, 4),
        (2, -2),
        (100, 6),
    ]


def test_late_receipt_recomputes_only_affected_windows(
    inbox, output_dir, rows_read, stored
):
    def make_failed_receipt(receipt_id, hours):
        return {
            "receipt_id": receipt_id,
            "payload_id": 1,
            "host": "h",
            "sent_at": timestamp_at(hours * HOUR),
            "status": 500,
        }

    receipt_source = inbox("receipts")
    start_query = partial(
        start_failure_alerts, receipt_source.stream, output_dir, min_failed=2
    )
    receipt_source.feed(
        start_query, *(make_failed_receipt(hours, hours) for hours in range(20))
    )
    receipt_source.feed(
        start_query, make_failed_receipt(100, 0), make_failed_receipt(101, 20)
    )
    assert rows_read == [20, 3]
    assert set(stored("alerts", "n_attempts", "n_failed")) == {(2, 2)}
