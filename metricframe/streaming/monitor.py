"""Monitor a running Spark job and deliver its row counts, rates and durations as regular metrics."""

import json
import math
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from metricframe.functions.clock import MICROS_PER_SECOND
from metricframe.operators.delivery import DeliveryClient, TransportFactory
from metricframe.operators.transports import ProbeTransport
from metricframe.options import (
    DEFAULT_HOST,
    DEFAULT_PORT,
    DeliveryOptions,
    ReportOptions,
)
from metricframe.plans.delivery import open_courier
from metricframe.sources.replay import DEFAULT_BATCHES, Replay
from metricframe.sources.scratch import create_scratch_dir
from metricframe.streaming.clock import real_time
from metricframe.streaming.job_reporter import JobReporter
from metricframe.streaming.lifecycle import (
    CONTINUOUS_TRIGGER,
    Trigger,
    await_caught_up,
    one_partition_per_core,
    start_parquet_sink,
    stop,
)

# Poll frequently, because a query only retains progress for its last 100 batches.
_POLL_S = 0.25
_LOAD_COUNTERS = ("events.loaded", "events.rejected")


class JobMonitor:
    """Polls a streaming query's progress and delivers its metrics to a single agent.

    The metrics are `batches` and `rows.input` (counters), `rows.rate` (a meter), `rows.per_batch` (a
    histogram), `rows.per_second` and `state.rows` (gauges), and a timer `duration.<phase>` for each phase
    of a batch. Each `DataFrame.observe` column is reported as `<name>.<column>`: a counter summed across
    batches if it is listed in `counters`, otherwise a gauge holding the latest batch's value, of any type.
    The metric source is the query name, falling back to its ID. Counts persist across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        client: DeliveryClient,
        options: ReportOptions = ReportOptions(),
        host: str = DEFAULT_HOST,
        port: int = DEFAULT_PORT,
        counters: Collection[str] = (),
    ):
        self._reporter = JobReporter(spark, output_dir, client, options, host, port)
        self._period_us = options.period_s * MICROS_PER_SECOND
        self._counters = counters

    def follow(self, query: StreamingQuery) -> DataFrame:
        """Block until the query stops or fails, reporting once per period and once more on termination.

        Each report reflects the state at its scheduled time. Reports that become due while a send is in flight
        are sent together after it. Returns the `receipts` table, where `cause` is `period` or `end`.
        """
        next_report_us = self._reporter.next_free_instant(real_time() + self._period_us)
        last_batch_id = -1
        updates = []
        with ThreadPoolExecutor(1) as executor:
            report_future, is_terminated = executor.submit(lambda: None), False
            while not is_terminated:
                is_terminated = _poll_termination(query)
                now_us = real_time()
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_batch_id
                        and "addBatch" in progress.durationMs
                    ):
                        last_batch_id = progress.batchId
                        updates += _updates(
                            query.name or str(query.id), progress, self._counters
                        )
                n_due = (now_us - next_report_us) // self._period_us + 1
                if n_due > 0 and (is_terminated or report_future.done()):
                    report_future.result()
                    report_future = executor.submit(
                        self._reporter.report, updates, next_report_us, "period", n_due
                    )
                    next_report_us, updates = (
                        next_report_us + n_due * self._period_us,
                        [],
                    )
            report_future.result()
        self._reporter.report(updates, self._reporter.next_free_instant(now_us), "end")
        return self._reporter.receipts()


def start_event_load(
    events: DataFrame, output_dir: str, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Append events with a non-null timestamp and type to the `events` table, observing loaded and rejected counts."""
    is_valid = F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    counts = [
        F.count_if(is_valid).alias("loaded"),
        F.count_if(~is_valid).alias("rejected"),
    ]
    return start_parquet_sink(
        events.observe("events", *counts).filter(is_valid),
        output_dir,
        "events",
        trigger,
    )


def monitor_spark_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    options: ReportOptions = ReportOptions(period_s=1, prefix="event_load"),
    transport: TransportFactory = ProbeTransport,
    delivery: DeliveryOptions = DeliveryOptions(),
    host: str = DEFAULT_HOST,
    port: int = DEFAULT_PORT,
) -> DataFrame:
    """Load events in batches under a `JobMonitor` and return the delivery receipts for the job's metrics.

    Events are written to `load/events`, and the monitor's tables to `monitor`.
    """
    output_dir = output_dir or create_scratch_dir(spark, "monitor_spark_job")
    replay = Replay(
        spark, input_dir, output_dir, {"events": F.col("event_id")}, n_batches
    )
    client = open_courier(spark, input_dir, transport, delivery)
    monitor = JobMonitor(
        spark, f"{output_dir}/monitor", client, options, host, port, _LOAD_COUNTERS
    )
    with one_partition_per_core(spark), ThreadPoolExecutor(1) as executor:
        load_query = start_event_load(replay.stream("events"), f"{output_dir}/load")
        receipts_future = executor.submit(monitor.follow, load_query)
        try:
            for _ in replay:
                await_caught_up(load_query)
        finally:
            stop(load_query)
        return receipts_future.result()


def _poll_termination(query: StreamingQuery) -> bool:
    try:
        return query.awaitTermination(_POLL_S)
    except StreamingQueryException:
        # The query's owner handles the failure; the final metrics still need to be reported.
        return True


def _updates(
    source: str, progress: StreamingQueryProgress, counters: Collection[str]
) -> Iterator[dict]:
    """Convert a batch's progress to update log rows, timestamped at the end of the batch."""
    n_rows = progress.numInputRows
    metrics = [
        ("batches", "counter", 1),
        ("rows.input", "counter", n_rows),
        ("rows.rate", "meter", n_rows),
        ("rows.per_batch", "histogram", n_rows),
        ("rows.per_second", "gauge", progress.processedRowsPerSecond),
        (
            "state.rows",
            "gauge",
            sum(operator.numRowsTotal for operator in progress.stateOperators),
        ),
        *(
            (f"duration.{phase}", "timer", ms * 1_000_000)
            for phase, ms in progress.durationMs.items()
        ),
    ]
    for name, row in progress.observedMetrics.items():
        for metric, value in (
            (f"{name}.{column}", value) for column, value in row.asDict().items()
        ):
            metrics.append(
                (metric, "counter", int(value or 0))
                if metric in counters
                else (metric, "gauge", value)
            )
    start_us = round(
        datetime.fromisoformat(progress.timestamp).timestamp() * MICROS_PER_SECOND
    )
    end_us = start_us + progress.durationMs["triggerExecution"] * 1000
    for name, kind, value in metrics:
        value_field = (
            {"reading": _to_strict_json(value)}
            if kind == "gauge"
            else {"amount": value}
        )
        yield {
            "source": source,
            "name": name,
            "kind": kind,
            "ts_us": end_us,
            **value_field,
        }


def _to_strict_json(value: object) -> str:
    """Serialize an observed value as strict JSON. Unsupported values, such as dates or NaN, become strings."""
    if isinstance(value, Row | dict):
        fields = value.asDict() if isinstance(value, Row) else value
        return (
            "{"
            + ",".join(
                f"{_to_strict_json(str(key))}:{_to_strict_json(item)}"
                for key, item in fields.items()
            )
            + "}"
        )
    if isinstance(value, list | tuple):
        return "[" + ",".join(map(_to_strict_json, value)) + "]"
    if isinstance(value, float | Decimal) and math.isfinite(value):
        return str(value)
    return json.dumps(
        value if isinstance(value, int | None) else str(value), ensure_ascii=False
    )
