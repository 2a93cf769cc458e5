"""Test each job on a small synthetic dataset against hand-computed results."""

from datetime import datetime

import pytest

from metricframe.cli import jobs
from tests.fleet import MIDNIGHT, timestamp_at, point, update

APP = "application-1-2"
SECOND = 10**9
WEB_HITS = ("script", "web", "hits", "")


@pytest.fixture
def check(spark, tables):
    """Return a helper that runs a job and compares the selected columns (default: all) with the expected rows.

    Input rows are duplicated for tables that may contain duplicates.
    Timestamps are compared as seconds since `MIDNIGHT`.
    """

    def normalize_value(value):
        return (
            round(value.timestamp() - MIDNIGHT, 6)
            if isinstance(value, datetime)
            else value
        )

    def assert_job_output(job_name, expected, columns="*", **rows_by_table):
        input_rows = {
            table: rows * (1 if table in ("sink_configs", "agents") else 2)
            for table, rows in rows_by_table.items()
        }
        result_df = jobs()[job_name](spark, tables(**input_rows)).selectExpr(
            *columns.split(", ")
        )
        actual = [
            tuple(map(normalize_value, row))
            for row in result_df.orderBy(*result_df.columns).collect()
        ]
        assert actual == [pytest.approx(row) for row in expected]

    return assert_job_output


def counter(seconds, value, **fields):
    return point(seconds, value, counter_type="COUNTER", **fields)


def make_receipt(receipt_id, status, host="h", payload_id=1, **fields):
    base_fields = {
        "receipt_id": receipt_id,
        "payload_id": payload_id,
        "host": host,
        "sent_at": timestamp_at(receipt_id),
    }
    return base_fields | {"status": status} | fields


def make_executor_update(executor, kind, seconds, value):
    return update(kind, seconds, value, f"{APP}.{executor}.m", f"p{executor}")


def test_scan_observations(check):
    valid_rows = [update("gauge", 1, None), update("meter", 2, 0)]
    invalid_rows = [
        update("meter", 3, None),
        update("Meter", 4, 1),
        update(None, 5, 1),
        update("timer", 6, 1) | {"ts": None},
    ]
    check(
        "scan_observations",
        [("gauge", 1, None), ("meter", 2, 0)],
        "kind, ts, amount",
        observations=valid_rows + invalid_rows,
    )


def test_drop_empty_gauges_filters_on_latest_reading_per_report_interval(check):
    emptied_rows = [
        update("gauge", 1, "5", "a"),
        update("gauge", 2, "[]", "a"),
        update("gauge", 60, "{}", "a"),
    ]
    populated_rows = [update("gauge", 3, "[ ]", "b"), update("gauge", 3, "7", "b")]
    expected = [("a", 60, None, "{}"), ("b", 3, 7, "7")]
    check(
        "drop_empty_gauges",
        expected,
        "name, ts, value, value_json",
        observations=emptied_rows + populated_rows,
    )


def test_to_points(check):
    null_fields_row = point(0, " 1e2", step=None, counter_type=None, tags=None)
    rows = [null_fields_row, point(1, '"17"', counter_type=""), point(2, "007")]
    expected = [
        (0, 100, "GAUGE", "", " 1e2"),
        (60, None, "", "", '"17"'),
        (60, None, "GAUGE", "", "null"),
    ]
    check(
        "to_points",
        expected,
        "step, value, counter_type, tags, value_json",
        raw_points=rows,
    )


def test_counter_speed(check):
    rows = [
        counter(0, "10"),
        counter(20, "50"),
        counter(20, "60"),
        counter(30, "55"),
        counter(40, "x"),
        point(5, "8"),
    ]
    expected = [
        (row["point_id"], stored_value)
        for row, stored_value in zip(rows, [None, 2, None, -0.5, None, 8])
    ]
    check("counter_speed", expected, "point_id, stored_value", raw_points=rows)


def test_chunk_points(check):
    rows = [point(0, str(n)) for n in range(11)] + [
        point(0, "9", metric=None),
        point(60, "1"),
    ]
    chunk_slots = [
        (0, 1),
        (0, 2),
        (0, 4),
        (0, 5),
        (0, 6),
        (0, 7),
        (0, 8),
        (0, 9),
        (1, 0),
        (1, 1),
        (0, 3),
        (0, 0),
    ]
    expected = [
        (row["point_id"], *chunk_slot, 2) for row, chunk_slot in zip(rows, chunk_slots)
    ] + [(rows[-1]["point_id"], 0, 0, 1)]
    check("chunk_points", expected, "point_id, chunk, slot, n_chunks", raw_points=rows)


def test_identity_misses(check):
    names_by_source = {
        "a": ["a", f"{APP}.3.x"],
        "b": ["app_4_5.driver.x"],
        "c": ["x", f"{APP}.3."],
        "d": [f"{APP}.3.x"],
    }
    check(
        "identity_misses",
        [
            ("a", "not_first", APP, "3", 2, 1),
            ("b", "other_spelling", "app_4_5", "driver", 1, 1),
            ("c", "no_identity", None, None, 2, 0),
        ],
        observations=[
            update(None, 0, 1, name, source)
            for source, names in names_by_source.items()
            for name in names
        ],
    )


def test_wire_name_collisions(check):
    executor_kinds = [
        (1, "meter"),
        (1, "timer"),
        (1, "counter"),
        (2, "counter"),
        (3, "counter"),
    ]
    check(
        "wire_name_collisions",
        [("m", "m.count", "", 2, 1, True), ("m", "m.count", "t=1", 2, 2, False)],
        observations=[
            make_executor_update(executor, kind, 0, 1)
            for executor, kind in executor_kinds
        ],
        sink_configs=[{"source": source, "tags": "t=1"} for source in ("p1", "p2")],
    )


def test_metric_tree_rollup(check):
    rows = [
        update("timer", 0, 1, "a.b"),
        update("timer", 1, 1, "a.b"),
        update("meter", 0, 1, "a.", "q"),
    ]
    expected = [("a", 1, 2, 2, 3, 20), ("a.", 2, 1, 1, 1, 5), ("a.b", 2, 1, 1, 2, 15)]
    check("metric_tree_rollup", expected, observations=rows)


def test_counter_increase(check):
    rows = [
        counter(-10, "100"),
        counter(0, "999"),
        counter(0, "130"),
        counter(60, "7"),
        counter(120, "10"),
    ]
    columns = f"hour_start - {MIDNIGHT} AS hour, n_points, n_resets, increase"
    check(
        "counter_increase", [(-3600, 1, 0, 0), (0, 3, 1, 40)], columns, raw_points=rows
    )


def test_tag_rollup(check):
    rows = [
        point(0, "1", tags="a=0,a=1,b"),
        point(1, "4", tags="a=1,c=x=y", endpoint=None),
        point(2, "9"),
    ]
    columns = (
        "tag_key, tag_value, n_points, n_endpoints, min_value, max_value, mean_value"
    )
    check(
        "tag_rollup",
        [("a", "1", 2, 1, 1, 4, 2.5), ("c", "x=y", 1, 0, 4, 4, 4)],
        columns,
        raw_points=rows,
    )


def test_point_gaps(check):
    rows = [
        point(0, "1"),
        point(119, "1"),
        point(239, "1", step=10),
        point(274, None, step=0),
        point(9000, "1"),
    ]
    columns = f"source, endpoint, metric, tags, gap_start - {MIDNIGHT} AS start, gap_end - gap_start AS gap, n_missing"
    check(
        "point_gaps",
        [(*WEB_HITS, 119, 120, 1), (*WEB_HITS, 239, 35, 2)],
        columns,
        raw_points=rows,
    )


def test_step_mismatch(check):
    step_by_source = {"a": 270, "b": 5, "c": None, "d": 269}
    rows = [
        point(seconds, "1", source=source, step=step)
        for source, step in step_by_source.items()
        for seconds in (0, 300, 900)
    ]
    classifications = [
        ("a", 270, "ok"),
        ("b", 5, "minutes"),
        ("c", 0, "unset"),
        ("d", 269, "mismatch"),
    ]
    check(
        "step_mismatch",
        [(source, 3, 300, *rest) for source, *rest in classifications],
        raw_points=[*rows, point(0, "1")],
    )


def test_arrival_lateness(check):
    rows = [
        update(None, seconds, 1, late_s=late_s)
        for seconds, late_s in [(10, 50), (20, -1), (30, 2), (40, 20)]
    ]
    check(
        "arrival_lateness",
        [("p", 4, 2_000_000, 50_000_000, 50_000_000, 2, 1)],
        observations=rows,
    )


def test_delivery_failures(check):
    check(
        "delivery_failures",
        [
            (1, 204, "empty", None, "status", "s", 3),
            (3, None, None, "refused", "exception", None, None),
        ],
        "receipt_id, status, response, error, cause, source, chunk",
        receipts=[
            make_receipt(1, 204, response="empty"),
            make_receipt(2, 200),
            make_receipt(3, None, payload_id=9, error="refused"),
        ],
        payloads=[{"payload_id": 1, "source": "s", "timestamp": 5, "chunk": 3}],
    )


def test_delivery_health(check):
    check(
        "delivery_health",
        [
            ("all", "", "", 3, 2, 2, 1, 2 / 3, 30),
            ("host", "east", "h", 2, 1, 1, 0, 0.5, 30),
            ("host", "unknown", "H", 1, 1, 1, 1, 1, None),
            ("zone", "east", "", 2, 1, 1, 0, 0.5, 30),
            ("zone", "unknown", "", 1, 1, 1, 1, 1, None),
        ],
        "* EXCEPT (hour_start)",
        receipts=[
            make_receipt(1, 500, elapsed_ms=30),
            make_receipt(2, 200, elapsed_ms=10),
            make_receipt(3, None, "H", 2),
        ],
        agents=[{"host": "h", "zone": "east"}],
    )


def test_delivery_outages(check):
    statuses = [500, None, 204, 200, 500, 500, 200, 500, 500, 500, 500]
    rows = [
        make_receipt(receipt_id, status, payload_id=receipt_id // 2)
        for receipt_id, status in enumerate(statuses)
    ]
    check(
        "delivery_outages",
        [("h", 0, 0, 2, 3, 3, 2), ("h", 7, 7, 10, None, 4, 3)],
        receipts=rows,
    )


def test_lost_points(check):
    bodies = [
        '[{"metric": "a"}, {"metric": "a"}]',
        *['[{"metric": "a"}, {"metric": 1}, 2]'] * 3,
        '[{"metric": "a"}',
    ]
    delivery_attempts = [(1, 500), (2, 500), (2, 200), (3, 200), (3, 200), (9, 200)]
    check(
        "lost_points",
        [("a", 5, 2, 1, 1, 1, 0.6)],
        payloads=[
            {"payload_id": payload_id, "body": body}
            for payload_id, body in enumerate(bodies)
        ],
        receipts=[
            make_receipt(receipt_id, status, payload_id=payload_id)
            for receipt_id, (payload_id, status) in enumerate(delivery_attempts)
        ],
    )


def test_application_counter_totals(check):
    rows = [
        make_executor_update(1, "counter", 0, 5),
        make_executor_update("driver", "counter", 60, -2),
        update("counter", 130, 99),
    ]
    columns = f"application, short_name, timestamp - {MIDNIGHT} AS second, total, delta, n_sources"
    expected = [
        (APP, "m", 60, 5, 5, 1),
        (APP, "m", 120, 3, -2, 2),
        (APP, "m", 180, 3, 0, 2),
    ]
    check("application_counter_totals", expected, columns, observations=rows)


def test_application_gauge_rollup(check):
    rows = [
        make_executor_update(1, "gauge", 0, "2"),
        make_executor_update(2, "gauge", 1, "6"),
        make_executor_update(2, "gauge", 60, "true"),
    ]
    columns = f"timestamp - {MIDNIGHT} AS second, n_series, sum_value, min_value, max_value, mean_value"
    expected = [
        (60, 2, 8, 2, 6, 4),
        *((second, 1, 2, 2, 2, 2) for second in (120, 180, 240, 300)),
    ]
    check(
        "application_gauge_rollup",
        expected,
        columns,
        observations=[*rows, update("meter", 900, 1)],
    )


def test_application_timer_quantiles(check):
    samples = [(1, 0, 1), (2, 10, 4), (2, 299, 2), (2, 5, 9), (1, 300, 7)]
    rows = [
        make_executor_update(executor, "timer", seconds, duration_s * SECOND)
        for executor, seconds, duration_s in samples
    ]
    columns = (
        f"window_start - {MIDNIGHT} AS start, n_samples, n_sources, median, p95, max"
    )
    check(
        "application_timer_quantiles",
        [(0, 4, 2, 3, 9, 9), (300, 1, 1, 7, 7, 7)],
        columns,
        observations=rows,
    )


def test_straggler_executors(check):
    samples = [(1, 1), (2, 1), (2, 3), (3, 4), (4, 9), ("driver", 99)]
    check(
        "straggler_executors",
        [
            ("1", 1, 1, 3, 1 / 3, False),
            ("2", 2, 2, 3, 2 / 3, False),
            ("3", 1, 4, 3, 4 / 3, False),
            ("4", 1, 9, 3, 3, True),
        ],
        "executor, n_samples, mean_s, peer_median_s, slowdown, straggler",
        observations=[
            make_executor_update(executor, "timer", 0, duration_s * SECOND)
            for executor, duration_s in samples
        ],
    )


def test_slowest_timers(check):
    rows = [update("timer", 0, SECOND, name) for name in "abcdefghijk"] + [
        update("timer", 9, 5 * SECOND, "k")
    ]
    expected = [
        (1, "k", 2, 5),
        *((rank, name, 1, 1) for rank, name in enumerate("abcdefghi", start=2)),
    ]
    check("slowest_timers", expected, "place, name, n_samples, p99", observations=rows)


def test_timer_anomalies(check):
    means = [9, 9, 9, 10, 10, 10, 11, 11, 16, 17]
    rows = [
        update("timer", 60 * minute, mean * SECOND) for minute, mean in enumerate(means)
    ]
    columns = f"minute_start - {MIDNIGHT} AS start, n_samples, mean_s, baseline_s, spread_s, score"
    check("timer_anomalies", [(540, 1, 17, 10, 1, 7)], columns, observations=rows)


def test_gauge_time_average(check):
    rows = [
        update("gauge", seconds, value_json)
        for seconds, value_json in [(-10, "4"), (30, "null"), (50, "8"), (60, "99")]
    ]
    columns = f"hour_start - {MIDNIGHT} AS hour, covered_s, mean_value, max_value"
    check(
        "gauge_time_average",
        [(-3600, 10, 4, 4), (0, 40, 5, 8)],
        columns,
        observations=rows,
    )


def test_gauge_saturation(check):
    usage_rows = [
        update("gauge", seconds, value_json, "heap.used")
        for seconds, value_json in enumerate(["99", "90", "95", "89", "60"])
    ]
    limit_rows = [
        update("gauge", 0.5, "100", "heap.max"),
        update("gauge", 3.5, "50", "heap.max"),
    ]
    expected = [
        ("p", "heap", usage_rows[1]["seq"], 1, 3, 2, 0.95),
        ("p", "heap", usage_rows[4]["seq"], 4, None, 1, 1.2),
    ]
    check("gauge_saturation", expected, observations=usage_rows + limit_rows)


def test_gauge_trend_forecast(check):
    # Five readings centered on 10 at t=0s and five on 14 at t=2s: explained variance is 4, residual variance is 2.
    rows = [
        update("gauge", seconds, str(10 + 2 * seconds + residual))
        for seconds in (0, 2)
        for residual in (-2, -1, 0, 1, 2)
    ]
    check(
        "gauge_trend_forecast",
        [("p", "m", 10, 2, 4 / 6, 3602, 7214)],
        observations=rows,
    )


def test_stream_snapshot_stats(check):
    rows = [
        update("timer", seconds, duration_s * SECOND)
        for seconds, duration_s in [(0, 1), (60, 3), (61, 5), (240, 99)]
    ]
    columns = f"timestamp - {MIDNIGHT} AS second, n_samples, min, max, mean, stddev"
    check(
        "stream_snapshot_stats",
        [(60, 1, 1, 1, 1, 0), (120, 3, 1, 5, 3, 2)],
        columns,
        observations=rows,
    )
