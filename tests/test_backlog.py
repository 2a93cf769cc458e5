"""Tests for streaming jobs processing a backlog. Results must not depend on the micro-batch size."""

import os
import time
from functools import partial
from pathlib import Path

import pytest

from metricframe import ReportOptions
from metricframe.sources.tables import read_table_stream
from metricframe.streaming.receipts import start_delivery_match
from metricframe.streaming.windows import start_snapshot_stats
from tests.compare import parse_strict_json
from tests.fleet import MIDNIGHT, timestamp_at, update
from tests.streams import TICK_EXPR, Inbox, run_until_caught_up

COUNTER_OPTIONS = ReportOptions(kinds=("counter",))
ONE_FILE, ALL_FILES = 1, 1 << 30
parametrize_batch_size = pytest.mark.parametrize("limit", [ONE_FILE, ALL_FILES])


@pytest.fixture
def backlog(spark, tmp_path):
    """Return a factory for streams with a micro-batch size limit and the given files queued in order."""
    source_dir = tmp_path / "live feed é"
    source_dir.mkdir()

    def create_backlog(name, limit, *files):
        inbox = Inbox(spark, source_dir, name)
        for index, rows in enumerate(files):
            inbox.put(*rows)
            os.utime(
                source_dir / f"{name}.parquet/{index}.parquet",
                (time.time() - 100 + index,) * 2,
            )
        inbox.stream = read_table_stream(spark, str(source_dir), name, limit)
        return inbox

    return create_backlog


def counts(source, *seconds):
    return [update("counter", second, 1, source=source) for second in seconds]


def get_sent_counts(recorder):
    sent = (
        (request.row, parse_strict_json(request.body))
        for request in recorder.requests()
    )
    return sorted(
        (row["source"], row["timestamp"] - MIDNIGHT, points[0]["value"])
        for row, points in sent
    )


@parametrize_batch_size
def test_snapshots_include_all_backlogged_samples(backlog, output_dir, stored, limit):
    first, second, third, latest = (
        update("histogram", *sample) for sample in [(10, 1), (20, 3), (70, 5), (480, 9)]
    )
    observations = backlog(
        "observations", limit, [first, latest], [second, first], [third]
    )
    run_until_caught_up(partial(start_snapshot_stats, observations.stream, output_dir))
    full_snapshots = [(tick, 3, 1, 5, 3) for tick in (120, 180, 240, 300)]
    actual = stored("snapshots", TICK_EXPR, "n_samples", "min", "max", "mean")
    assert actual == [(60, 2, 1, 3, 2), *full_snapshots, (360, 1, 5, 5, 5)]
    assert not Path(output_dir, "late_rows").exists()


@parametrize_batch_size
def test_payloads_are_not_settled_while_receipts_are_backlogged(
    backlog, output_dir, stored, limit
):
    def make_payload(payload_id, second):
        return {
            "payload_id": payload_id,
            "source": "s",
            "host": "h",
            "timestamp": MIDNIGHT + second,
        }

    def make_receipt(payload_id, second):
        return {
            "receipt_id": payload_id,
            "payload_id": payload_id,
            "status": 200,
            "sent_at": timestamp_at(second),
        }

    payloads = backlog(
        "payloads",
        limit,
        [make_payload(0, 0), make_payload(1, 100), make_payload(9, 900)],
        [make_payload(2, 50)],
    )
    receipts = backlog(
        "receipts",
        limit,
        [make_receipt(0, 1), make_receipt(9, 901)],
        [],
        [make_receipt(1, 160)],
    )
    run_until_caught_up(
        partial(start_delivery_match, payloads.stream, receipts.stream, output_dir)
    )
    assert stored("settled", "payload_id", "acknowledged") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert stored("settled", "batch") == (
        [(0,), (1,), (2,)] if limit == ONE_FILE else [(0,)] * 3
    )
    assert not Path(output_dir, "late_rows").exists()
