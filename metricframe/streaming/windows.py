"""Sliding and session windows over the observation stream, each appended once when it closes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricframe.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    floor_to_bucket,
)
from metricframe.operators.distributions import (
    merged_moment_aggregates,
    partial_moment_aggregates,
)
from metricframe.operators.observations import (
    SAMPLED_KINDS,
    SERIES_KEYS,
    amounts,
    next_tick_after,
)
from metricframe.operators.reporter import convert_units
from metricframe.operators.rows import explode_range
from metricframe.operators.schedules import SNAPSHOT_SECONDS
from metricframe.operators.skew import join_salted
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

SESSION_GAP_S = 5 * SECONDS_PER_MINUTE
SNAPSHOTS_SCHEMA = (
    "source string, name string, kind string, timestamp bigint, n_samples bigint, "
    "min double, max double, mean double, stddev double"
)
SESSIONS_SCHEMA = "source string, started_at timestamp, last_at timestamp, n_updates bigint, n_names bigint"


def start_snapshot_stats(
    observations: DataFrame,
    output_dir: str,
    delay_s: int = DEFAULT_DELAY_S,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Append five-minute sliding window statistics for each histogram and timer to `snapshots` every minute.

    The state holds raw samples for open minutes, plus one `pane` (a partial aggregate of exact sums) per series
    and closed minute that a later window still needs. A window stays open while an unprocessed file contains
    a sample for it. Samples that still arrive behind the watermark are written to `late_rows`.
    """
    minute_us = SECONDS_PER_MINUTE * MICROS_PER_SECOND
    pane_agg = F.struct(*map(F.expr, partial_moment_aggregates("amount"))).alias("pane")
    pane_type = observations.agg(pane_agg).schema["pane"].dataType

    def on_advance(advance: Advance) -> DataFrame | None:
        if not advance.closes_tick(SECONDS_PER_MINUTE):
            return None
        cutoff_us = advance.until_us // minute_us * minute_us
        is_closed = F.col("ts_us") < cutoff_us
        samples = (
            advance.log.filter(is_closed & F.col("pane").isNull())
            .drop("pane")
            .distinct()
        )
        new_panes = samples.groupBy(
            *SERIES_KEYS, floor_to_bucket(F.col("ts_us"), minute_us).alias("ts_us")
        ).agg(pane_agg)
        panes = materialize(
            new_panes.union(
                advance.log.filter("pane IS NOT NULL").select(*new_panes.columns)
            )
        )
        write_partition(
            _get_closed_snapshots(panes, advance),
            f"{output_dir}/snapshots",
            "batch",
            advance.batch_id,
        )
        retained_panes = panes.filter(
            F.col("ts_us") + SNAPSHOT_SECONDS * MICROS_PER_SECOND > cutoff_us
        )
        return advance.log.filter(~is_closed).unionByName(
            retained_panes, allowMissingColumns=True
        )

    def to_samples(df: DataFrame) -> DataFrame:
        samples = amounts(df, SAMPLED_KINDS).selectExpr(
            *SERIES_KEYS, "unix_micros(ts) AS ts_us", "seq", "amount"
        )
        return samples.withColumn("pane", F.lit(None).cast(pane_type))

    return start_reporting(
        [Feed(observations, to_samples)],
        output_dir,
        Watermark(delay_s),
        trigger,
        on_advance,
    )


def start_source_sessions(
    observations: DataFrame,
    output_dir: str,
    quiet_s: int = SESSION_GAP_S,
    delay_s: int = DEFAULT_DELAY_S,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Sessionize by source, appending each session to `sessions` after more than `quiet_s` seconds of inactivity.

    The state holds the rows ahead of the watermark, plus one row per metric name in each open session, with
    the session bounds in `since_us` and `ts_us`. This keeps state distributed even for a source with many names.
    """
    gap_us = quiet_s * MICROS_PER_SECOND

    def on_advance(advance: Advance) -> DataFrame:
        is_before_watermark = F.col("ts_us") < advance.until_us
        update_counts = materialize(
            _count_session_updates(
                advance.log.filter(is_before_watermark).distinct(), gap_us
            )
        )
        is_closed = F.col("ts_us") + gap_us < advance.until_us
        session_bounds = [
            F.timestamp_micros("since_us").alias("started_at"),
            F.timestamp_micros("ts_us").alias("last_at"),
        ]
        closed_groups = update_counts.filter(is_closed).groupBy(
            "source", *session_bounds
        )
        sessions = closed_groups.agg(
            F.sum("n_updates").alias("n_updates"), F.count("*").alias("n_names")
        )
        write_partition(sessions, f"{output_dir}/sessions", "batch", advance.batch_id)
        return advance.log.filter(~is_before_watermark).unionByName(
            update_counts.filter(~is_closed), allowMissingColumns=True
        )

    def to_intervals(df: DataFrame) -> DataFrame:
        return df.filter("ts IS NOT NULL").selectExpr(
            "source",
            "name",
            "seq",
            "unix_micros(ts) AS since_us",
            "unix_micros(ts) AS ts_us",
            "1L AS n_updates",
        )

    return start_reporting(
        [Feed(observations, to_intervals)],
        output_dir,
        Watermark(delay_s),
        trigger,
        on_advance,
    )


def stream_snapshot_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay observations through `start_snapshot_stats` within the watermark delay and return all closed windows."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_snapshot_stats")
    replay = Replay(
        spark,
        input_dir,
        output_dir,
        {"observations": bounded_arrival_order(DEFAULT_DELAY_S)},
        n_batches,
    )
    run_replay(
        replay, partial(start_snapshot_stats, replay.stream("observations"), output_dir)
    )
    return read_or_empty(spark, f"{output_dir}/snapshots", SNAPSHOTS_SCHEMA)


def stream_source_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay observations through `start_source_sessions` within the watermark delay and return all closed sessions."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_source_sessions")
    replay = Replay(
        spark,
        input_dir,
        output_dir,
        {"observations": bounded_arrival_order(DEFAULT_DELAY_S)},
        n_batches,
    )
    run_replay(
        replay,
        partial(start_source_sessions, replay.stream("observations"), output_dir),
    )
    return read_or_empty(spark, f"{output_dir}/sessions", SESSIONS_SCHEMA)


def _get_closed_snapshots(panes: DataFrame, advance: Advance) -> DataFrame:
    """Merge one-minute panes, each starting at `ts_us`, into the windows closed by this watermark advance."""
    first_end_s = f"ts_us div {MICROS_PER_SECOND} + {SECONDS_PER_MINUTE}"
    if advance.after_us is not None:
        first_end_s = f"greatest({first_end_s}, {next_tick_after(advance.after_us, SECONDS_PER_MINUTE)}L)"
    last_end_s = f"least(ts_us div {MICROS_PER_SECOND} + {SNAPSHOT_SECONDS}, {advance.until_us // MICROS_PER_SECOND}L)"
    windowed_panes = explode_range(
        panes.select(*SERIES_KEYS, "ts_us", "pane.*"),
        "timestamp",
        first_end_s,
        last_end_s,
        SECONDS_PER_MINUTE,
    )
    return convert_units(
        windowed_panes.groupBy(*SERIES_KEYS, "timestamp").agg(
            *map(F.expr, merged_moment_aggregates())
        )
    )


def _count_session_updates(df: DataFrame, gap_us: int) -> DataFrame:
    """Return `n_updates` per source, session and metric name, with the session bounds in `since_us` and `ts_us`.

    Rows are pre-aggregated into time buckets (`stretch`) as wide as the session gap. A bucket cannot span
    two sessions, so the window functions only process one row per source and bucket.
    """
    bound_aggs = [F.min("since_us").alias("since_us"), F.max("ts_us").alias("ts_us")]
    time_bucket = floor_div(F.col("since_us"), max(gap_us, 1)).alias("stretch")
    bucket_counts = materialize(
        df.groupBy("source", "name", time_bucket).agg(
            *bound_aggs, F.sum("n_updates").alias("n_updates")
        )
    )
    window_spec = "PARTITION BY source ORDER BY stretch"
    previous_end_us = f"max(ts_us) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessions = (
        bucket_counts.groupBy("source", "stretch")
        .agg(*bound_aggs)
        .selectExpr("*", f"since_us - {previous_end_us} <= {gap_us} AS goes_on")
        .selectExpr(
            "source",
            "stretch",
            "ts_us",
            f"max(if(goes_on, NULL, since_us)) OVER ({window_spec}) AS since_us",
        )
        .withColumn("ts_us", F.expr("max(ts_us) OVER (PARTITION BY source, since_us)"))
    )
    sessionized_counts = join_salted(
        bucket_counts.drop("since_us", "ts_us"), sessions, ["source", "stretch"]
    )
    return sessionized_counts.groupBy("source", "name", "since_us", "ts_us").agg(
        F.sum("n_updates").alias("n_updates")
    )
