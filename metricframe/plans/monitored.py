"""Batch job monitoring: user-defined counters and gauges, collected while the job runs."""

from collections.abc import Callable, Mapping
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.json_text import as_json
from metricframe.operators.delivery import DeliveryClient, TransportFactory
from metricframe.operators.transports import ProbeTransport
from metricframe.options import (
    DEFAULT_HOST,
    DEFAULT_PORT,
    DeliveryOptions,
    ReportOptions,
)
from metricframe.plans.delivery import open_courier
from metricframe.sources.outputs import write_table
from metricframe.sources.scratch import create_scratch_dir
from metricframe.sources.tables import read_table
from metricframe.streaming.clock import Clock, real_time
from metricframe.streaming.job_reporter import JobReporter

Result = TypeVar("Result")

# Spark publishes observed metrics shortly after the action ends, and never if no action evaluates the DataFrame.
_OBSERVATION_TIMEOUT_S = 120
# Dividing values by this factor prevents their sum from overflowing.
_OVERFLOW_SCALE = 2.0**64


class BatchMonitor:
    """Collects metrics for the steps of a batch job and sends one report on exit, even if the job fails.

        with BatchMonitor(spark, "/data/monitor", DeliveryClient(HttpTransport), source="nightly") as monitor:
            monitor.measure(orders, lambda df: df.write.parquet("/data/orders"), {"orders": F.count("*")})

    Counters accumulate across steps, and across runs that share `output_dir`. Gauges keep their latest value.
    `reporter` exposes the delivery receipts and the points sent. A failed delivery never fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        client: DeliveryClient,
        source: str | None = None,
        options: ReportOptions = ReportOptions(),
        host: str = DEFAULT_HOST,
        port: int = DEFAULT_PORT,
        clock: Clock = real_time,
    ):
        self.reporter = JobReporter(spark, output_dir, client, options, host, port)
        self._source = source or spark.sparkContext.appName
        self._clock = clock
        self._updates: list[dict] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.report("end")

    def measure(
        self,
        df: DataFrame,
        action: Callable[[DataFrame], Result],
        counters: Mapping[str, Column] | None = None,
        gauges: Mapping[str, Column] | None = None,
        timer: str | None = None,
    ) -> Result:
        """Run `action` on `df` and compute the named aggregates in the same pass.

        Counters are integers, with null treated as 0. Gauges can have any type, which is preserved in JSON;
        NaN and infinities become strings. `timer` names the metric that records the action's duration.
        Aggregates cannot use DISTINCT, and their results are collected to the driver, so keep them small.
        Rows that Spark recomputes, for example after losing shuffle output, are counted twice, so measure
        after the last shuffle.
        """
        metrics = [
            (name, "counter", F.coalesce(expr.cast("bigint"), F.lit(0)))
            for name, expr in (counters or {}).items()
        ]
        metrics += [
            (name, "gauge", as_json(expr)) for name, expr in (gauges or {}).items()
        ]
        observation = Observation()
        if metrics:
            df = df.observe(
                observation,
                *(expr.alias(str(i)) for i, (_, _, expr) in enumerate(metrics)),
            )
        started_us = self._clock()
        result = action(df)
        if timer is not None:
            self._record(timer, "timer", (self._clock() - started_us) * 1000)
        for (name, kind, _), value in zip(
            metrics, _await_values(observation) if metrics else ()
        ):
            self._record(name, kind, value)
        return result

    def report(self, cause: str = "call") -> None:
        """Send the current values of all metrics."""
        updates, self._updates = self._updates, []
        self.reporter.report(
            updates, self.reporter.next_free_instant(self._clock()), cause
        )

    def _record(self, name: str, kind: str, value: int | str) -> None:
        update = {
            "source": self._source,
            "name": name,
            "kind": kind,
            "ts_us": self._clock(),
        }
        self._updates.append(
            update | {"reading" if kind == "gauge" else "amount": value}
        )


def monitor_batch_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: TransportFactory = ProbeTransport,
    delivery: DeliveryOptions = DeliveryOptions(),
    host: str = DEFAULT_HOST,
    port: int = DEFAULT_PORT,
) -> DataFrame:
    """Copy the events to the `events` table in a single pass under a `BatchMonitor`, and return the points sent.

    Numeric values are in `value`, other values are JSON in `other_json`, and `status` is the request's status.
    """
    output_dir = output_dir or create_scratch_dir(spark, "monitor_batch_job")
    events = read_table(spark, input_dir, "events")
    client = open_courier(spark, input_dir, transport, delivery)
    with BatchMonitor(
        spark, f"{output_dir}/monitor", client, "event_load", host=host, port=port
    ) as monitor:
        monitor.measure(
            events,
            lambda df: write_table(df, f"{output_dir}/events"),
            counters={"load.rows": F.count("*")},
            gauges=_event_profile_aggregates(events),
        )
    other_json_sql = "if(value IS NULL, value_json, NULL) AS other_json"
    return monitor.reporter.points().selectExpr(
        "metric",
        "endpoint",
        "counter_type",
        "value",
        other_json_sql,
        "status",
        "failed",
    )


def _event_profile_aggregates(events: DataFrame) -> dict[str, Column]:
    finite_value = F.when(F.abs("value") < float("inf"), F.col("value"))
    null_column_names = (
        F.when(F.bool_or(F.col(name).isNull()), name) for name in sorted(events.columns)
    )
    return {
        "load.max": F.max(finite_value),
        "load.mean": F.when(
            F.abs(F.avg(finite_value)) < float("inf"), F.avg(finite_value)
        ).otherwise(F.avg(finite_value / _OVERFLOW_SCALE) * _OVERFLOW_SCALE),
        "load.last_day": F.max("ts").cast("date").cast("string"),
        "load.has_errors": F.count_if(F.col("event_type") == "error") > 0,
        "load.types": F.sort_array(F.collect_set("event_type")),
        "load.ids": F.struct(
            F.min("event_id").alias("min"), F.max("event_id").alias("max")
        ),
        "load.null_columns": F.array_compact(F.array(*null_column_names)),
    }


def _await_values(observation: Observation) -> list[int | str]:
    """Wait for the observed values. `Observation.get` has no timeout, so a daemon thread calls it and may be abandoned."""
    result_queue = SimpleQueue()
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return list(result_queue.get(timeout=_OBSERVATION_TIMEOUT_S).values())
    except Empty:
        raise ValueError(
            "nothing was measured: the action must compute the rows that it is given"
        ) from None
