"""Tests for continuous delivery: live sinks, the scheduled reporter, and the job monitor."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricframe import ReportOptions
from metricframe.operators.delivery import DeliveryClient
from metricframe.streaming.lifecycle import (
    CONTINUOUS_TRIGGER,
    start_foreach_batch,
    stop,
)
from metricframe.streaming.monitor import JobMonitor, monitor_spark_job
from tests.compare import parse_strict_json
from tests.fleet import MIDNIGHT, timestamp_at, update
from tests.streams import crash


def values(body):
    return {point["metric"]: point["value"] for point in parse_strict_json(body)}


def get_sent_reports(recorder):
    """Return (seconds since MIDNIGHT, metric values) for each request the transport received, sorted by time."""
    reports = [
        (request.row["timestamp"] - MIDNIGHT, values(request.body))
        for request in recorder.requests()
    ]
    return sorted(reports, key=lambda report: report[0])


def test_monitored_job_reports_row_counts_and_durations(
    spark, tables, output_dir, recorder
):
    events = [
        {
            "event_id": n,
            "ts": timestamp_at(n) if n % 10 else None,
            "event_type": "click",
        }
        for n in range(50)
    ]
    receipts = monitor_spark_job(
        spark, tables(events=events), output_dir, transport=recorder
    ).orderBy("report_no")
    *periodic, last = receipts.collect()
    assert {row.cause for row in periodic} <= {"period"} and last.cause == "end"
    assert len(recorder.requests()) == len(periodic) + 1
    timestamps = [row.timestamp for row in (*periodic, last)]
    assert timestamps == list(range(timestamps[0], timestamps[-1] + 1))
    final_metrics = {
        name.removeprefix("event_load."): value
        for name, value in values(last.body).items()
    }
    metric_names = [
        "batches",
        "rows.input",
        "rows.rate",
        "events.loaded",
        "events.rejected",
        "duration.addBatch",
    ]
    assert [final_metrics[f"{name}.count"] for name in metric_names] == [
        3,
        50,
        50,
        45,
        5,
        3,
    ]
    assert (
        final_metrics["rows.rate.mean_rate"] > 0
        and final_metrics["duration.addBatch.max"] > 0
    )
    assert spark.read.parquet(f"{output_dir}/load/events").count() == 45


def test_monitor_reports_periodically_and_on_job_failure(
    spark, tmp_path, output_dir, recorder
):
    def process_batch(batch_df, batch_id):
        batch_df.count()
        deadline = time.time() + 120
        while batch_id and not recorder.requests() and time.time() < deadline:
            time.sleep(0.1)
        if batch_id:
            crash()

    stream_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 4).load()
    )
    struct_metric = F.struct(
        F.sort_array(F.collect_set("value")).alias("all"),
        F.max(F.lit("é")).alias("text"),
    )
    stream_df = stream_df.observe(
        "seen",
        F.max("value").alias("max"),
        struct_metric.alias("struct"),
        F.every(F.lit(True)).alias("flag"),
    )
    query = start_foreach_batch(
        stream_df, str(tmp_path / "job"), process_batch, CONTINUOUS_TRIGGER
    )
    receipts = JobMonitor(
        spark,
        output_dir,
        DeliveryClient(recorder),
        ReportOptions(1, ("counter", "gauge")),
    ).follow(query)
    receipts = receipts.orderBy("report_no").collect()
    assert {(row.cause, values(row.body)["rows.input.count"]) for row in receipts} == {
        ("period", 4),
        ("end", 4),
    }
    assert [row.timestamp - receipts[0].timestamp for row in receipts] == list(
        range(len(receipts))
    )
    observed = [
        values(receipts[-1].body)[f"seen.{name}.value"]
        for name in ("max", "struct", "flag")
    ]
    assert observed == [3, {"all": [0, 1, 2, 3], "text": "é"}, True]
