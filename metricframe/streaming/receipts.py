"""Streaming delivery monitoring: detect unacknowledged payloads and failing agents."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricframe.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    bucket_start,
)
from metricframe.operators.delivery import FAILED_CONDITION
from metricframe.operators.rows import explode_range
from metricframe.operators.skew import LookupTable
from metricframe.operators.time_ranges import find_covering_ranges, matches_any_range
from metricframe.sources.outputs import (
    MergeOnReadTable,
    CopyOnWriteTable,
    read_or_empty,
    with_date_column,
    write_partition,
)
from metricframe.sources.replay import DEFAULT_BATCHES, Replay
from metricframe.sources.scratch import create_scratch_dir
from metricframe.streaming.backlog import Backlog, Feed
from metricframe.streaming.carried_state import CarriedState
from metricframe.streaming.lifecycle import (
    CONTINUOUS_TRIGGER,
    DEFAULT_DELAY_S,
    Trigger,
    run_replay,
    start_foreach_batch,
)

ACK_TIMEOUT_S = SECONDS_PER_MINUTE
ALERT_WINDOW_S = 15 * SECONDS_PER_MINUTE
ALERT_SLIDE_S = 5 * SECONDS_PER_MINUTE
SETTLED_SCHEMA = "payload_id bigint, source string, host string, timestamp bigint, acknowledged boolean, acked_at timestamp"
ALERTS_SCHEMA = "host string, window_start bigint, n_attempts bigint, n_failed bigint, failure_rate double, date date"
_EVENTS_SCHEMA = "stream string, payload_id bigint, source string, host string, timestamp bigint, acked_at timestamp, is_due boolean"
_ATTEMPTS_SCHEMA = "receipt_id bigint, host string, slide_start bigint, failed boolean"
_MIN_WATERMARK = -(2**63)


def start_delivery_match(
    payloads: DataFrame,
    receipts: DataFrame,
    output_dir: str,
    delay_s: int = DEFAULT_DELAY_S,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Match payloads to receipts and append each payload to `settled` once the watermark passes it.

    The watermark passes a payload when the payload stream is `delay_s` past its timestamp and the receipt
    stream is `delay_s` past its acknowledgement deadline. Rows behind the watermark go to `late_rows`.

    Unlike a stream-stream join, this keeps at most one receipt per payload per second and persists each
    stream's event-time progress across restarts. A payload is not finalized while an unprocessed file may
    contain its receipt or an earlier payload.
    """
    backlog = Backlog(
        [Feed(payloads, _payloads_to_events), Feed(receipts, _receipts_to_events)],
        output_dir,
    )

    def compute_watermark(event_times: dict[str, int]) -> int:
        if not {"payloads", "receipts"} <= event_times.keys():
            return _MIN_WATERMARK
        return (
            min(event_times["payloads"], event_times["receipts"] - ACK_TIMEOUT_S)
            - delay_s
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.drop("ts_us")
        state = CarriedState(
            batch_df.sparkSession, output_dir, batch_id, _EVENTS_SCHEMA
        )
        time_bounds = (
            batch_df.groupBy("stream")
            .agg(F.min("timestamp"), F.max("timestamp"))
            .collect()
        )
        event_times = state.advanced(
            **{stream: max_s for stream, _, max_s in time_bounds}
        )
        prev_watermark_s = state.clocks.get(
            "open_from", compute_watermark(state.clocks)
        )
        watermark_s = compute_watermark(event_times)
        if watermark_s > prev_watermark_s:
            frontier_us = backlog.frontier_us(
                batch_df.sparkSession, batch_id, F.col("timestamp") >= prev_watermark_s
            )
            watermark_s = (
                watermark_s
                if frontier_us is None
                else min(watermark_s, frontier_us // MICROS_PER_SECOND)
            )
        event_times["open_from"] = max(watermark_s, prev_watermark_s)
        if any(min_s < prev_watermark_s for _, min_s, _ in time_bounds):
            write_partition(
                batch_df.filter(F.col("timestamp") < prev_watermark_s),
                f"{output_dir}/late_rows",
                "batch",
                batch_id,
            )

        events_df = (
            batch_df
            if state.rows is None
            else batch_df.unionByName(state.rows.drop("is_due"))
        )
        pending_df = (
            events_df.filter(
                (F.col("timestamp") >= prev_watermark_s)
                & F.expr("stream = 'payloads' OR acked_at IS NOT NULL")
            )
            .groupBy("stream", "payload_id", "source", "host", "timestamp")
            .agg(F.min("acked_at").alias("acked_at"))
            .withColumn("is_due", F.col("timestamp") < watermark_s)
        )
        write_partition(
            _match_acknowledgements(state.save(pending_df, event_times), "is_due"),
            f"{output_dir}/settled",
            "batch",
            batch_id,
        )

    return start_foreach_batch(backlog.rows, output_dir, process_batch, trigger)


def finish_delivery_match(spark: SparkSession, output_dir: str) -> DataFrame:
    """Flush pending payloads to `settled` after the streams have ended, and return the whole table.

    The flushed rows are written to the next batch's partition, which is overwritten if the job restarts.
    """
    state = CarriedState.after_last_batch(spark, output_dir, _EVENTS_SCHEMA)
    if state.rows is not None:
        write_partition(
            _match_acknowledgements(state.rows, "NOT is_due"),
            f"{output_dir}/settled",
            "batch",
            state.batch_id,
        )
    return read_or_empty(spark, f"{output_dir}/settled", SETTLED_SCHEMA)


def start_failure_alerts(
    receipts: DataFrame,
    output_dir: str,
    min_failed: int = 3,
    min_rate: float = 0.5,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Maintain the `alerts` table of sliding windows where an agent's failures reach `min_failed` and `min_rate`.

    Late receipts are always accepted, and late successes can retract an alert. No state is held in memory: each
    batch is appended to the `attempts` table, and only windows for its hosts near its time ranges are recomputed.
    """
    overlap_s = ALERT_WINDOW_S - ALERT_SLIDE_S
    key_columns = ["host", "window_start"]

    def merge_alerts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, key_columns, "left_anti").unionByName(
            updates_df.filter(F.col("failure_rate") >= min_rate)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_ranges = find_covering_ranges(
            batch_df, "slide_start", 2 * ALERT_WINDOW_S
        )
        if not affected_ranges:
            return

        def in_affected_range(column: str, lookahead_s: int) -> Column:
            return matches_any_range(
                affected_ranges,
                lambda start_s, end_s: F.col(column).between(
                    start_s - overlap_s, end_s + lookahead_s
                ),
            )

        attempts_table = _attempts_table(batch_df.sparkSession, output_dir)
        attempts_table.append(batch_df)
        slide_counts_df = (
            LookupTable(batch_df.select("host").distinct(), ["host"])
            .attach(
                attempts_table.read(in_affected_range("slide_start", overlap_s)),
                how="left_semi",
            )
            .groupBy("host", "slide_start")
            .agg(
                F.expr("count(*) AS n_attempts"), F.expr("count_if(failed) AS n_failed")
            )
        )
        window_stats_df = (
            explode_range(
                slide_counts_df,
                "window_start",
                f"slide_start - {overlap_s}",
                "slide_start",
                ALERT_SLIDE_S,
            )
            .filter(in_affected_range("window_start", 0))
            .groupBy(*key_columns)
            .agg(
                F.expr("sum(n_attempts) AS n_attempts"),
                F.expr("sum(n_failed) AS n_failed"),
            )
            .filter(F.col("n_failed") >= min_failed)
            .selectExpr("*", "n_failed / n_attempts AS failure_rate")
        )
        _alerts_table(batch_df.sparkSession, output_dir).merge(
            with_date_column(window_stats_df, "window_start"), merge_alerts
        )

    slide_start = bucket_start("sent_at", ALERT_SLIDE_S).alias("slide_start")
    attempts_df = receipts.select(
        "receipt_id", "host", slide_start, F.expr(f"{FAILED_CONDITION} AS failed")
    )
    return start_foreach_batch(attempts_df, output_dir, process_batch, trigger)


def stream_delivery_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay payloads and receipts in time order through `start_delivery_match` and return each payload's status."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_delivery_match")
    order_by_table = {
        "payloads": F.col("timestamp"),
        "receipts": F.unix_seconds("sent_at"),
    }
    replay = Replay(spark, input_dir, output_dir, order_by_table, n_batches)
    run_replay(
        replay,
        partial(start_delivery_match, *map(replay.stream, order_by_table), output_dir),
    )
    return finish_delivery_match(spark, output_dir)


def stream_failure_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay receipts in ID order through `start_failure_alerts` and return the final alerts."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_failure_alerts")
    replay = Replay(
        spark, input_dir, output_dir, {"receipts": F.col("receipt_id")}, n_batches
    )
    run_replay(
        replay, partial(start_failure_alerts, replay.stream("receipts"), output_dir)
    )
    return _alerts_table(spark, output_dir).read().drop("date")


def _payloads_to_events(payloads: DataFrame) -> DataFrame:
    """Project payloads to the common event schema. The watermark must not pass `ts_us` until the row is read."""
    return payloads.selectExpr(
        "'payloads' AS stream",
        "payload_id",
        "source",
        "host",
        "timestamp",
        "timestamp(NULL) AS acked_at",
        f"try_multiply(timestamp, {MICROS_PER_SECOND}) AS ts_us",
    )


def _receipts_to_events(receipts: DataFrame) -> DataFrame:
    """Project receipts to the common event schema. `ts_us` is the earliest payload time a receipt can acknowledge."""
    return receipts.selectExpr(
        "'receipts' AS stream",
        "payload_id",
        "string(NULL) AS source",
        "string(NULL) AS host",
        "unix_seconds(sent_at) AS timestamp",
        f"if({FAILED_CONDITION}, NULL, sent_at) AS acked_at",
        f"unix_micros(sent_at) - {ACK_TIMEOUT_S * MICROS_PER_SECOND} AS ts_us",
    )


def _match_acknowledgements(events_df: DataFrame, payload_filter: str) -> DataFrame:
    """Left join each payload matching `payload_filter` to its earliest acknowledgement within the timeout."""
    payload_columns = ["payload_id", "source", "host", "timestamp"]
    payloads_df = events_df.filter(f"stream = 'payloads' AND {payload_filter}").select(
        *payload_columns
    )
    acks_df = events_df.filter("stream = 'receipts'").select("payload_id", "acked_at")
    within_timeout = f"acked_at BETWEEN timestamp_seconds(timestamp) AND timestamp_seconds(timestamp + {ACK_TIMEOUT_S})"
    return (
        payloads_df.join(acks_df, "payload_id", "left")
        .groupBy(*payload_columns)
        .agg(F.expr(f"min(acked_at) FILTER (WHERE {within_timeout}) AS acked_at"))
        .selectExpr(
            *payload_columns, "acked_at IS NOT NULL AS acknowledged", "acked_at"
        )
    )


def _alerts_table(spark: SparkSession, output_dir: str) -> CopyOnWriteTable:
    return CopyOnWriteTable(spark, f"{output_dir}/alerts", ALERTS_SCHEMA, "date")


def _attempts_table(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    key_columns = ["slide_start", "receipt_id", "host", "failed"]
    return MergeOnReadTable(
        spark, f"{output_dir}/attempts", _ATTEMPTS_SCHEMA, key_columns, order=[]
    )
