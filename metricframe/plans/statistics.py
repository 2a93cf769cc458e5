"""Jobs that return report statistics as tables for analysis rather than as points for export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import next_tick, utc_micros
from metricframe.operators import reporter, statistics
from metricframe.operators.distributions import MOMENTS, QUANTILES, SNAPSHOT_STATISTICS
from metricframe.operators.observations import (
    EVENT_COUNT_SQL,
    RATE_KINDS,
    SAMPLED_KINDS,
    SERIES_KEYS,
    Census,
    amounts,
    last_tick,
    scan_observations,
    next_tick_after,
)
from metricframe.operators.rates import MOVING_RATES, RATES
from metricframe.operators.rows import latest_per_key
from metricframe.operators.schedules import PeriodicSchedule
from metricframe.operators.sliding_quantiles import compute_snapshot_changes
from metricframe.operators.timelines import DEFAULT_SLICE_S, compute_rate_timelines
from metricframe.operators.update_log import build_update_log
from metricframe.options import DEFAULT_PERIOD
from metricframe.sources.tables import read_table


def snapshot_stats(
    spark: SparkSession, input_dir: str, period_s: int = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each histogram's and timer's min, max, mean and stddev over the last five minutes, in raw units."""
    return _get_periodic_stats(spark, input_dir, SAMPLED_KINDS, MOMENTS, period_s)


def snapshot_quantiles(
    spark: SparkSession, input_dir: str, period_s: int = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each histogram's and timer's six exact quantiles over the last five minutes, in raw units."""
    return _get_periodic_stats(spark, input_dir, SAMPLED_KINDS, QUANTILES, period_s)


def per_second_quantiles(
    spark: SparkSession, input_dir: str, period_s: int = 1
) -> DataFrame:
    """Compute exact five-minute sliding-window quantiles for each histogram and timer at one-second resolution.

    A row is emitted whenever a sample enters or leaves the window, and is valid until the series' next row.
    Timers are in seconds.
    """
    observations_df = read_table(spark, input_dir, "observations")
    changes_df = compute_snapshot_changes(
        amounts(observations_df, SAMPLED_KINDS),
        period_s,
        last_tick(observations_df, period_s),
    )
    return reporter.convert_units(changes_df)


def long_timeline_rates(
    spark: SparkSession,
    input_dir: str,
    period_s: int = DEFAULT_PERIOD,
    slice_s: int = DEFAULT_SLICE_S,
) -> DataFrame:
    """Compute per-minute counts and rates, treating each event type as one long-lived meter.

    Each distinct row with a non-null timestamp and type counts as one event. Timestamps are read as UTC. History is
    processed in parallel slices of `slice_s` seconds, but state carries across slices and never resets after a gap.
    """
    events_df = read_table(spark, input_dir, "events")
    latest_us = events_df.select(utc_micros(F.max("ts"))).first()[0] or 0
    marks_df = events_df.dropna(subset=["ts", "event_type"]).distinct()
    marks_df = marks_df.select(
        "event_type", utc_micros(F.col("ts")).alias("ts_us"), F.lit(1).alias("marks")
    )
    return compute_rate_timelines(
        marks_df,
        ["event_type"],
        period_s,
        next_tick_after(latest_us, period_s),
        slice_s,
    )


def series_timeline_rates(
    spark: SparkSession,
    input_dir: str,
    period_s: int = DEFAULT_PERIOD,
    slice_s: int = DEFAULT_SLICE_S,
) -> DataFrame:
    """Compute each meter's and timer's count and four rates, for logs whose series span weeks.

    The results match `mean_rate` and `ewma_rates`. This job needs more shuffles than they do, but no task processes
    more than `slice_s` seconds of a series.
    """
    observations_df = read_table(spark, input_dir, "observations")
    updates_df = amounts(observations_df, RATE_KINDS).distinct()
    marks_df = updates_df.selectExpr(
        *SERIES_KEYS, "unix_micros(ts) AS ts_us", f"{EVENT_COUNT_SQL} AS marks"
    )
    return compute_rate_timelines(
        marks_df, SERIES_KEYS, period_s, last_tick(observations_df, period_s), slice_s
    )


def mean_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each meter's and timer's mean events per second since its first update."""
    return _get_periodic_stats(spark, input_dir, RATE_KINDS, ["mean_rate"])


def ewma_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each meter's and timer's 1-, 5- and 15-minute exponentially weighted rates, in events per second."""
    return _get_periodic_stats(spark, input_dir, RATE_KINDS, MOVING_RATES)


def convert_rate(
    spark: SparkSession, input_dir: str, unit: str = "minutes"
) -> DataFrame:
    """Return all four rates of each meter and timer, converted to events per `unit`."""
    return reporter.convert_units(
        _get_periodic_stats(spark, input_dir, RATE_KINDS, RATES), rate_unit=unit
    )


def convert_duration(
    spark: SparkSession, input_dir: str, unit: str = "milliseconds"
) -> DataFrame:
    """Return all ten duration statistics of each timer, converted to `unit`."""
    return reporter.convert_units(
        _get_periodic_stats(spark, input_dir, ["timer"], SNAPSHOT_STATISTICS),
        duration_unit=unit,
    )


def unpivot_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot counter, histogram, meter and timer statistics to long format, keeping their raw names."""
    kinds = [kind for kind in reporter.STATISTICS_BY_KIND if kind != "gauge"]
    wide_df = reporter.convert_units(
        _get_periodic_stats(
            spark, input_dir, kinds, reporter.STATISTICS_BY_KIND["timer"]
        )
    )
    return reporter.unpivot_stats(wide_df, kinds).drop("value_json")


def drop_empty_gauges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each gauge's latest reading per minute, dropping it if empty, as the per-minute reports do."""
    gauges_df = scan_observations(
        read_table(spark, input_dir, "observations"), ["gauge"]
    )
    readings_df = gauges_df.select(
        "source", "name", next_tick("ts").alias("tick"), "ts", "seq", "reading"
    )
    latest_df = latest_per_key(
        readings_df, ["source", "name", "tick"], ["ts", "seq"]
    ).drop("tick")
    return statistics.with_gauge_value(statistics.drop_empty_gauges(latest_df))


def _get_periodic_stats(
    spark: SparkSession,
    input_dir: str,
    kinds: Sequence[str],
    columns: Sequence[str],
    period_s: int = DEFAULT_PERIOD,
) -> DataFrame:
    if period_s < 1:
        raise ValueError("the period must be at least one second")
    observations_df = read_table(spark, input_dir, "observations")
    log_stats = Census.of(observations_df)
    schedule = PeriodicSchedule.grid(period_s, log_stats.last_tick(period_s))
    scheduled_updates_df = schedule.place(build_update_log(observations_df, kinds))
    stats_df = statistics.compute_series_statistics(
        scheduled_updates_df, schedule, log_stats.sizes(kinds)
    )
    return reporter.with_report_timestamp(stats_df).select(
        *SERIES_KEYS, "timestamp", *columns
    )
