"""Helpers for starting, stopping and replaying streaming queries."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metricframe.operators.skew import get_shuffle_partitions, estimate_num_tasks
from metricframe.session import session_settings
from metricframe.sources.files import HadoopPath
from metricframe.sources.replay import Replay

# Default watermark delay: how far a row's event time may lag behind the latest one seen.
DEFAULT_DELAY_S = 120
# Default polling interval for live jobs that have no common reporting period.
DEFAULT_POLL_S = 10

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, object]
CONTINUOUS_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Use RocksDB to keep Spark's state store off the JVM heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def interval_trigger(seconds: int) -> Trigger:
    """Return a processing-time trigger that runs one micro-batch per interval."""
    return {"processingTime": f"{seconds} seconds"}


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per micro-batch, so batches run even without other input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def start_foreach_batch(
    df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that caches each micro-batch and passes it to `process_batch`.

    `process_batch` must be idempotent, because the last batch may be retried after a crash.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return (
        _create_stream_writer(df, output_dir, trigger)
        .foreachBatch(process_cached_batch)
        .start()
    )


def start_parquet_sink(
    df: DataFrame, output_dir: str, table: str, trigger: Trigger
) -> StreamingQuery:
    """Append the stream to a Parquet table with exactly-once semantics, using the RocksDB state store."""
    return start_sink(
        df, output_dir, trigger, format="parquet", path=f"{output_dir}/{table}"
    )


def start_sink(
    df: DataFrame, output_dir: str, trigger: Trigger, **sink_options: str
) -> StreamingQuery:
    """Write the stream with the format and options in `sink_options`, using the RocksDB state store."""
    # A query copies the session config at startup, so a temporary override is enough.
    with session_settings(df.sparkSession, _ROCKSDB_SETTINGS):
        return _create_stream_writer(df, output_dir, trigger).start(**sink_options)


def checkpoint_dir(output_dir: str) -> str:
    """Return the checkpoint location of the job that writes to `output_dir`."""
    return f"{output_dir}/checkpoint"


def get_or_record_batch_value(
    spark: SparkSession, path: str, batch_id: int, read_value: Callable[[], int | None]
) -> int | None:
    """Read an external value once per batch and persist it at `path`, so a retried batch produces the same reports."""
    state_file = HadoopPath(spark, path)
    # An interrupted write leaves the file empty. This is safe, as nothing has used the value yet.
    text = state_file.read_note() if state_file.exists() else ""
    recorded_batch_id, value = json.loads(text) if text else (None, None)
    if recorded_batch_id != batch_id:
        value = read_value()
        state_file.write_note(json.dumps([batch_id, value]))
    return value


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # Wait twice: a source poll that was already in flight can end the first wait early.
    for _ in range(2):
        query.processAllAvailable()


def stop(query: StreamingQuery, drain: bool = False) -> None:
    """Stop a query, first processing available input if `drain` is set. An incomplete batch is retried on restart."""
    if drain:
        await_caught_up(query)
    query.stop()


def request_stop(spark: SparkSession, output_dir: str) -> None:
    """Write a stop marker for the job that writes to `output_dir`. Can be called from any application."""
    _stop_marker_path(spark, output_dir).write_note(uuid.uuid4().hex)


def run_until_stop_requested(
    spark: SparkSession, query: StreamingQuery, output_dir: str, poll_s: float = 1
) -> None:
    """Block until the query fails or `request_stop` is called. Stop requests from earlier runs are ignored."""
    stop_marker = _stop_marker_path(spark, output_dir)

    def read_request_id() -> str | None:
        return stop_marker.read_note() if stop_marker.exists() else None

    initial_request_id = read_request_id()
    while not query.awaitTermination(poll_s):
        if read_request_id() != initial_request_id:
            stop(query)


def run_replay(replay: Replay, start_query: Callable[..., StreamingQuery]) -> None:
    """Replay the input one batch at a time, running the query to completion after each batch."""
    for _ in replay:
        run_until_caught_up(replay.spark, start_query)


def run_until_caught_up(
    spark: SparkSession, start_query: Callable[..., StreamingQuery]
) -> None:
    """Start a query from its checkpoint and block until it has processed all available input."""
    with one_partition_per_core(spark):
        start_query(trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()


def one_partition_per_core(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use one shuffle partition per core instead of Spark's 200, as each adds per-batch overhead."""
    return session_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    )


@contextmanager
def partitions_for(log: DataFrame) -> Iterator[None]:
    """Temporarily scale the shuffle partitions of the micro-batch's session to the row count of `log`."""
    spark = log.sparkSession
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(
        "spark.sql.shuffle.partitions", estimate_num_tasks(spark, log.count())
    )
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def _create_stream_writer(
    df: DataFrame, output_dir: str, trigger: Trigger
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", checkpoint_dir(output_dir)
    ).trigger(**trigger)


def _stop_marker_path(spark: SparkSession, output_dir: str) -> HadoopPath:
    return HadoopPath(spark, f"{output_dir}/_STOP")
