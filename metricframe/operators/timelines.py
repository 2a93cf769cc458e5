"""Counts and moving rates over arbitrarily long timelines, with each series partitioned by time across tasks.

Any time interval updates a moving rate by an affine map r -> r * decay + increment, and these maps compose. A
*span* summarizes one interval: its `end_us`, its event `count`, and its contribution to each rate as of its
end. Spans are merged into wider ones by aggregation, and a prefix scan over a series' widest spans gives its
state at the end of each. Each interval is then computed independently from its initial state.

A series' first bucket has a higher weight than the others. Spans exclude that extra weight and instead carry
`birth`, the time of the first event and the count of its bucket, from which `moving_rate_sql` adds the correction.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from metricframe.operators import rates
from metricframe.operators.observations import widen_amount_sql
from metricframe.operators.rates import MOVING_RATES
from metricframe.operators.rows import explode_range
from metricframe.operators.skew import get_shuffle_partitions

DEFAULT_SLICE_S = 6 * SECONDS_PER_HOUR

# Rates are summed as of the slice start. This limit keeps the fastest-decaying rate's weights from overflowing a double.
_MAX_SLICE_S = 10 * SECONDS_PER_HOUR
# After this many time constants, the decay factor underflows to exactly 0 as a double.
_UNDERFLOW_EXPONENT = 746


def build_bucket_spans(
    events: DataFrame, keys: Sequence[str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate rows of `ts_us` and `marks` into one span per non-empty 5-second bucket, with any extra aggregates."""
    end_us = F.expr(rates.bucket_end_us("ts_us")).alias("end_us")
    buckets = events.groupBy(*keys, end_us).agg(
        F.expr(f"sum({widen_amount_sql('marks')}) AS count"),
        F.min("ts_us").alias("ts_us"),
        *aggregates,
    )
    rate_increments = (
        f"{rates.smoothing_factor(rate)!r}D * double(count) / {rates.BUCKET_SECONDS} AS {rate}"
        for rate in MOVING_RATES
    )
    return buckets.selectExpr(
        "* EXCEPT (ts_us)", "struct(ts_us, count) AS birth", *rate_increments
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    width_s: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge spans into epoch-aligned spans of `width_s`, a multiple of the input width, with any extra aggregates."""
    aligned = spans.withColumnRenamed("end_us", "own_us").selectExpr(
        "*", f"own_us + pmod(-own_us, {width_s * MICROS_PER_SECOND}L) AS end_us"
    )
    return aligned.groupBy(*keys, "end_us").agg(
        F.sum("count").alias("count"),
        F.min("birth").alias("birth"),
        *(
            F.expr(
                f"sum({rate} * {rates.decay_factor_sql(rate, 'own_us', 'end_us')}) AS {rate}"
            )
            for rate in MOVING_RATES
        ),
        *aggregates,
    )


def prefix_scan_spans(spans: DataFrame, keys: Sequence[str], width_s: int) -> DataFrame:
    """Make spans of `width_s` cumulative from the start of their series, and add `next_us`, the next span's end.

    Uses recursive doubling: step k combines each row with the one 2**k rows earlier, doubling the rows it covers.
    All steps share one sort, and the scan stops once older contributions have decayed to exactly 0.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY end_us"
    n_steps = math.ceil(
        math.log2(max(_UNDERFLOW_EXPONENT * max(MOVING_RATES.values()) / width_s, 1))
    )
    for step in range(n_steps):
        lagged_span = F.expr(
            f"lag(struct(end_us, {', '.join(MOVING_RATES)}), {1 << step}) OVER ({window_spec})"
        )
        decayed_rates = {
            rate: f"_earlier.{rate} * {rates.decay_factor_sql(rate, '_earlier.end_us', 'end_us')}"
            for rate in MOVING_RATES
        }
        combined_rates = {
            rate: F.expr(f"{rate} + coalesce({value}, 0)")
            for rate, value in decayed_rates.items()
        }
        spans = (
            spans.withColumn("_earlier", lagged_span)
            .withColumns(combined_rates)
            .drop("_earlier")
        )
    window_exprs = {
        "count": "sum(count)",
        "birth": "first(birth)",
        "next_us": "lead(end_us)",
    }
    return spans.withColumns(
        {
            name: F.expr(f"{value} OVER ({window_spec})")
            for name, value in window_exprs.items()
        }
    )


def moving_rate_sql(rate: str, at_us: str) -> str:
    """Return SQL for a moving rate at a bucket boundary, from the latest `prefix_scan_spans` row ending by that time."""
    return f"({rate} * {rates.decay_factor_sql(rate, 'end_us', at_us)} + {first_bucket_correction_sql(rate, at_us)})"


def first_bucket_correction_sql(rate: str, at_us: str) -> str:
    """Return SQL for the extra weight of a series' first bucket (`birth`), decayed to a bucket boundary."""
    correction = f"{1 - rates.smoothing_factor(rate)!r}D * double(birth.count) / {rates.BUCKET_SECONDS}"
    return f"{correction} * {rates.decay_factor_sql(rate, rates.bucket_end_us('birth.ts_us'), at_us)}"


def compute_rate_timelines(
    events: DataFrame,
    keys: Sequence[str],
    period_s: int,
    until_s: int,
    slice_s: int = DEFAULT_SLICE_S,
) -> DataFrame:
    """Compute `count`, `mean_rate` and per-second moving rates by key and `timestamp`, from rows of `ts_us` and `marks`.

    Each key is reported at every multiple of the period after its first event, up to `until_s`. Every row is counted,
    so deduplicate the input first. For each key, a task holds at most `slice_s` of data or one row per slice, and
    the results do not depend on `slice_s`. The period must be a multiple of the 5-second rate bucket.
    """
    if period_s < 1 or period_s % rates.BUCKET_SECONDS:
        raise ValueError(
            f"the period must be a positive multiple of {rates.BUCKET_SECONDS} seconds"
        )
    slice_s = max(min(slice_s, _MAX_SLICE_S) // period_s, 1) * period_s
    period_us = period_s * MICROS_PER_SECOND
    slice_us = slice_s * MICROS_PER_SECOND
    until_us = until_s * MICROS_PER_SECOND

    tick_spans = merge_spans(build_bucket_spans(events, keys), keys, period_s)
    end_states = prefix_scan_spans(
        merge_spans(tick_spans, keys, slice_s), keys, slice_s
    )
    # A slice's end state is the initial state of each following slice, up to and including the next one with events.
    initial_states = explode_range(
        end_states,
        "start_us",
        "end_us",
        f"coalesce(next_us, {until_us}L) - 1",
        slice_us,
    )
    increments = tick_spans.selectExpr(
        "*", f"end_us - 1 - pmod(end_us - 1, {slice_us}L) AS start_us"
    )
    # These few rows explode into many, so set the partition count to prevent AQE from coalescing them.
    slices = increments.unionByName(initial_states.drop("next_us")).repartition(
        get_shuffle_partitions(events.sparkSession), *keys, "start_us"
    )

    slice_window = f"OVER (PARTITION BY {', '.join(keys)}, start_us ORDER BY end_us)"
    first_tick = f"(start_us + {period_us}L)"
    states = slices.selectExpr(
        *keys,
        f"greatest(end_us, {first_tick}) AS from_us",
        f"least(coalesce(lead(end_us) {slice_window} - 1, start_us + {slice_us}L), {until_us}L) AS to_us",
        f"sum(count) {slice_window} AS count",
        f"first(birth) {slice_window} AS birth",
        *(
            f"sum({rate} * {rates.decay_factor_sql(rate, 'end_us', first_tick)}) {slice_window} AS {rate}"
            for rate in MOVING_RATES
        ),
        f"{first_tick} AS summed_us",
    ).withColumnRenamed("summed_us", "end_us")
    return explode_range(states, "at_us", "from_us", "to_us", period_us).selectExpr(
        *keys,
        f"at_us div {MICROS_PER_SECOND} AS timestamp",
        "bigint(count) AS count",
        f"double(count) / ((at_us - birth.ts_us) / {MICROS_PER_SECOND}D) AS mean_rate",
        *(
            f"{rates.reported_rate_sql(moving_rate_sql(rate, 'at_us'))} AS {rate}"
            for rate in MOVING_RATES
        ),
    )
