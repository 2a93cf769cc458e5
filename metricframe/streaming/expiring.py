"""Running counter totals over an unbounded stream, with state bounded by evicting idle series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricframe.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_to_bucket,
)
from metricframe.operators.observations import amounts, widen_amount_sql
from metricframe.operators.rows import explode_range
from metricframe.sources.outputs import read_or_empty, write_partition
from metricframe.sources.replay import DEFAULT_BATCHES, Replay, bounded_arrival_order
from metricframe.sources.scratch import materialize, create_scratch_dir
from metricframe.streaming.backlog import Feed
from metricframe.streaming.event_time import Advance, Watermark, start_reporting
from metricframe.streaming.lifecycle import (
    CONTINUOUS_TRIGGER,
    DEFAULT_DELAY_S,
    Trigger,
    run_replay,
)

IDLE_TIMEOUT_S = 10 * SECONDS_PER_MINUTE
TOTALS_SCHEMA = (
    "source string, name string, timestamp bigint, born_at timestamp, total bigint"
)
_TICK_US = SECONDS_PER_MINUTE * MICROS_PER_SECOND


def start_expiring_counters(
    observations: DataFrame,
    output_dir: str,
    idle_s: int = IDLE_TIMEOUT_S,
    delay_s: int = DEFAULT_DELAY_S,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Append each active counter's total to `totals` every minute.

    After `idle_s` without an update, a series stops reporting and its state is evicted. A later update
    starts a new session from zero. The state holds the updates ahead of the watermark, plus one summary
    row per active series covering its session so far, from `since_us` to `ts_us`.
    """
    if idle_s < SECONDS_PER_MINUTE:
        raise ValueError("a series must be allowed to idle for at least a minute")
    idle_us = idle_s * MICROS_PER_SECOND

    def on_advance(advance: Advance) -> DataFrame | None:
        if not advance.closes_tick(SECONDS_PER_MINUTE):
            return None
        sessions_df = materialize(
            _sessionize_updates(advance.log, advance.until_us, idle_us)
        )
        first_tick_sql = (
            "NULL"
            if advance.after_us is None
            else (advance.after_us // _TICK_US + 1) * _TICK_US
        )
        valid_until_sql = (
            f"least(next.tick_us - 1, ts_us + {idle_us}, {advance.until_us})"
        )
        totals_df = explode_range(
            sessions_df,
            "report_us",
            f"greatest(tick_us, {first_tick_sql})",
            valid_until_sql,
            _TICK_US,
        ).selectExpr(
            "source",
            "name",
            f"report_us div {MICROS_PER_SECOND} AS timestamp",
            "timestamp_micros(born_us) AS born_at",
            "bigint(total) AS total",
        )
        write_partition(totals_df, f"{output_dir}/totals", "batch", advance.batch_id)

        active_df = sessions_df.filter(
            f"is_past AND next.is_past IS NOT TRUE AND ts_us + {idle_us} >= {advance.until_us}"
        )
        summaries_df = active_df.selectExpr(
            "source", "name", "born_us AS since_us", "ts_us", "total AS amount"
        )
        return advance.log.filter(F.col("ts_us") >= advance.until_us).unionByName(
            summaries_df, allowMissingColumns=True
        )

    def to_intervals(df: DataFrame) -> DataFrame:
        interval_exprs = ["unix_micros(ts) AS since_us", "unix_micros(ts) AS ts_us"]
        return amounts(df, ["counter"]).selectExpr(
            "source",
            "name",
            "seq",
            *interval_exprs,
            f"{widen_amount_sql('amount')} AS amount",
        )

    return start_reporting(
        [Feed(observations, to_intervals)],
        output_dir,
        Watermark(delay_s),
        trigger,
        on_advance,
    )


def stream_expiring_counters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the log through `start_expiring_counters` with bounded lateness; return the totals of all closed ticks."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_expiring_counters")
    replay = Replay(
        spark,
        input_dir,
        output_dir,
        {"observations": bounded_arrival_order(DEFAULT_DELAY_S)},
        n_batches,
    )
    run_replay(
        replay,
        partial(start_expiring_counters, replay.stream("observations"), output_dir),
    )
    return read_or_empty(spark, f"{output_dir}/totals", TOTALS_SCHEMA)


def _sessionize_updates(
    updates_df: DataFrame, watermark_us: int, idle_us: int
) -> DataFrame:
    """Aggregate updates per series and minute, split at the watermark, adding session start `born_us` and running `total`.

    The idle timeout is at least a minute, so the window functions can run on these aggregates instead of raw updates.
    """
    series_window = "OVER (PARTITION BY source, name ORDER BY ts_us)"
    tick = (floor_to_bucket(F.col("ts_us"), _TICK_US) + _TICK_US).alias("tick_us")
    return (
        updates_df.distinct()
        .groupBy(
            "source", "name", tick, (F.col("ts_us") < watermark_us).alias("is_past")
        )
        .agg(
            F.min("since_us").alias("since_us"),
            F.max("ts_us").alias("ts_us"),
            F.sum("amount").alias("amount"),
        )
        .selectExpr(
            "*",
            f"since_us - lag(ts_us) {series_window} <= {idle_us} AS lives_on",
            f"lead(struct(tick_us, is_past)) {series_window} AS next",
        )
        .selectExpr(
            "*", f"max(if(lives_on, NULL, since_us)) {series_window} AS born_us"
        )
        .selectExpr(
            "*",
            "sum(amount) OVER (PARTITION BY source, name, born_us ORDER BY ts_us) AS total",
        )
    )
