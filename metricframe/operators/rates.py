"""Exponentially weighted moving average (EWMA) event rates, computed as sums rather than iteratively.

Events are counted in epoch-aligned 5-second buckets. A series' first bucket initializes the rate to
c / 5, and each later bucket, even an empty one, adjusts it by alpha * (c / 5 - rate), where
alpha = 1 - exp(-5 / tau). Unrolling this recurrence gives a sum over all updates, each with a weight
that decays from the end of its bucket. Sums can be pre-aggregated and computed with window functions.

Time arguments are SQL expressions in epoch microseconds.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from metricframe.operators.observations import SERIES_KEYS
from metricframe.operators.skew import get_shuffle_partitions

# The moving rates and their time constants tau, in seconds.
MOVING_RATES = {"m1": 60, "m5": 300, "m15": 900}
RATES = ("mean_rate", *MOVING_RATES)
BUCKET_SECONDS = 5
BUCKET_US = BUCKET_SECONDS * MICROS_PER_SECOND
MIN_REPORTED_RATE = 1e-9

# Half a decay period (`era`) is 600 times the shortest tau, so weights relative to its midpoint fit in a double.
# A full period is 80 times the longest tau, after which even 2^63 events have decayed below 1e-16 per second.
DECAY_PERIOD_US = 20 * SECONDS_PER_HOUR * MICROS_PER_SECOND
_DECAY_PERIOD_MIDPOINT_SQL = f"(era * {DECAY_PERIOD_US} + {DECAY_PERIOD_US // 2})"
_PARTITION_BY_SERIES = f"PARTITION BY {', '.join(SERIES_KEYS)}"
_CURRENT_DECAY_PERIOD_WINDOW = (
    f"({_PARTITION_BY_SERIES}, era ORDER BY report_no ROWS UNBOUNDED PRECEDING)"
)
_PREVIOUS_DECAY_PERIOD_WINDOW = (
    f"({_PARTITION_BY_SERIES} ORDER BY era RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
)


def bucket_start_us(time: str) -> str:
    """Return SQL for the start of the bucket containing `time`, which is also the end of the last complete bucket."""
    return f"({time} - pmod({time}, {BUCKET_US}))"


def bucket_end_us(time: str) -> str:
    """Return SQL for the end of the bucket containing `time`."""
    return f"({bucket_start_us(time)} + {BUCKET_US})"


def decay_factor_sql(rate: str, start_us: str, end_us: str) -> str:
    """Return SQL for the factor by which a moving rate decays between two bucket boundaries."""
    return (
        f"exp((({start_us}) - ({end_us})) / {MOVING_RATES[rate] * MICROS_PER_SECOND}D)"
    )


def reported_rate_sql(rate: str) -> str:
    """Return SQL for a moving rate as reported: 0 if its magnitude is below `MIN_REPORTED_RATE`."""
    return f"if(abs({rate}) < {MIN_REPORTED_RATE}D, 0, {rate})"


def smoothing_factor(rate: str) -> float:
    """Return alpha, the weight of every bucket except the first of a series."""
    return -math.expm1(-BUCKET_SECONDS / MOVING_RATES[rate])


def rate_contribution_sql(rate: str, boundary_us: str) -> str:
    """Return SQL for what a row (`ts_us`, `marks`, `born_us`, `folded`) adds to a moving rate at a bucket boundary."""
    weight_sql = (
        f"if(ts_us < {bucket_end_us('born_us')}, 1D, {smoothing_factor(rate)!r}D)"
    )
    update_sql = f"{weight_sql} * double(marks) / {BUCKET_SECONDS} * {decay_factor_sql(rate, bucket_end_us('ts_us'), boundary_us)}"
    return f"if(folded IS NULL, {update_sql}, folded.{rate} * {decay_factor_sql(rate, 'folded.at_us', boundary_us)})"


def accumulate_increments(increments_df: DataFrame) -> DataFrame:
    """Compute each series' running `count` and moving rates from their increments.

    Each row holds the increments for one `report_no`, with rates as of `rates_us`. Adds `next_no`, the
    `report_no` of the series' next row. Increments are scaled to the midpoint of their decay period so
    that they can be summed directly. All windows share a single sort.
    """
    series_window = f"{_PARTITION_BY_SERIES} ORDER BY era, report_no"
    return _assign_decay_periods(increments_df).selectExpr(
        *_get_passthrough_columns(increments_df),
        f"sum(count) OVER ({series_window} ROWS UNBOUNDED PRECEDING) AS count",
        f"lead(report_no) OVER ({series_window}) AS next_no",
        *(
            _running_rate_sql(rate, f"sum({rate}) OVER {_PREVIOUS_DECAY_PERIOD_WINDOW}")
            for rate in MOVING_RATES
        ),
    )


def accumulate_by_decay_period(increments_df: DataFrame) -> DataFrame:
    """Like `accumulate_increments`, but partitioned by decay period, for series too long for one task.

    Each period needs only the totals of the others, so the per-series window reads just one row per period.
    """
    scaled_df = _assign_decay_periods(increments_df)
    period_keys = [*SERIES_KEYS, "era"]
    sum_exprs = (F.sum(name).alias(name) for name in ("count", *MOVING_RATES))
    period_totals_df = scaled_df.groupBy(*period_keys).agg(
        F.min("report_no").alias("report_no"), *sum_exprs
    )
    series_window = f"{_PARTITION_BY_SERIES} ORDER BY era"
    boundaries_df = period_totals_df.selectExpr(
        *period_keys,
        f"sum(count) OVER ({series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS count_before",
        f"lead(report_no) OVER ({series_window}) AS first_no_after",
        *(
            f"sum({rate}) OVER {_PREVIOUS_DECAY_PERIOD_WINDOW} AS {rate}_before"
            for rate in MOVING_RATES
        ),
    )
    # These few rows fan out into many downstream, so AQE must not coalesce their small partitions.
    repartitioned_df = scaled_df.repartition(
        get_shuffle_partitions(increments_df.sparkSession), *period_keys
    )
    return repartitioned_df.join(
        boundaries_df.hint("merge"), period_keys, "left"
    ).selectExpr(
        *_get_passthrough_columns(increments_df),
        f"coalesce(count_before, 0) + coalesce(sum(count) OVER {_CURRENT_DECAY_PERIOD_WINDOW}, 0) AS count",
        f"coalesce(lead(report_no) OVER ({_PARTITION_BY_SERIES}, era ORDER BY report_no), first_no_after) AS next_no",
        *(_running_rate_sql(rate, f"{rate}_before") for rate in MOVING_RATES),
    )


def _get_passthrough_columns(increments_df: DataFrame) -> list[str]:
    return [
        column
        for column in increments_df.columns
        if column not in ("count", *MOVING_RATES)
    ]


def _assign_decay_periods(increments_df: DataFrame) -> DataFrame:
    """Add each row's decay period as `era`, and scale its moving-rate increments to that period's midpoint."""
    return increments_df.selectExpr(
        "*",
        f"(rates_us - pmod(rates_us, {DECAY_PERIOD_US})) div {DECAY_PERIOD_US} AS era",
    ).selectExpr(
        *_get_passthrough_columns(increments_df),
        "era",
        "count",
        *(
            f"coalesce({rate}, 0) * {decay_factor_sql(rate, 'rates_us', _DECAY_PERIOD_MIDPOINT_SQL)} AS {rate}"
            for rate in MOVING_RATES
        ),
    )


def _running_rate_sql(rate: str, previous_period_sum: str) -> str:
    """Return SQL for a moving rate as of `rates_us`, from the scaled increments of the current and previous periods."""
    current_period_sql = f"sum({rate}) OVER {_CURRENT_DECAY_PERIOD_WINDOW} * {decay_factor_sql(rate, _DECAY_PERIOD_MIDPOINT_SQL, 'rates_us')}"
    return f"{current_period_sql} + coalesce({previous_period_sum}, 0) * {decay_factor_sql(rate, f'{_DECAY_PERIOD_MIDPOINT_SQL} - {DECAY_PERIOD_US}', 'rates_us')} AS {rate}"
