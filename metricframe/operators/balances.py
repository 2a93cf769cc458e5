"""Hourly opening balances: the cumulative state a report needs from a series' updates before an hour boundary.

Balances of disjoint sets of updates can be merged, in any order, into the balance of their union. Late-arriving
updates can therefore be applied incrementally, without rereading earlier ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from metricframe.operators.observations import (
    EVENT_COUNT_SQL,
    RATE_KINDS,
    SAMPLED_KINDS,
    SERIES_KEYS,
)
from metricframe.operators.rates import MOVING_RATES, bucket_end_us, decay_factor_sql
from metricframe.operators.rows import explode_range
from metricframe.operators.schedules import SNAPSHOT_SECONDS
from metricframe.operators.timelines import (
    first_bucket_correction_sql,
    build_bucket_spans,
    merge_spans,
    moving_rate_sql,
    prefix_scan_spans,
)
from metricframe.operators.update_log import COMPACTED_STATE_TYPE

BALANCE_SCHEMA = (
    "source string, name string, kind string, birth struct<ts_us: bigint, count: decimal(38, 0)>, n_updates bigint, "
    "count decimal(38, 0), m1 double, m5 double, m15 double, "
    "latest struct<ts_us: bigint, seq: bigint, reading: string>, n_samples bigint, hour bigint"
)

_HOUR_US = SECONDS_PER_HOUR * MICROS_PER_SECOND
# True if an update is a sample within the snapshot window that ends at the next hour boundary.
IS_OPENING_SAMPLE = f"kind IN {SAMPLED_KINDS} AND pmod(ts_us, {_HOUR_US}L) >= {(SECONDS_PER_HOUR - SNAPSHOT_SECONDS) * MICROS_PER_SECOND}L"


def compute_hourly_balances(updates: DataFrame, until_s: int) -> DataFrame:
    """Compute each series' balance at every `hour` (epoch seconds) after its first update, up to `until_s`.

    The updates must be deduplicated. Columns that do not apply to a kind are null. Rates are kept however small
    they are. Every step groups by series, so input bucketed by series is never shuffled; any other input
    is shuffled as 5-second partial aggregates, and a task receives one row per series and hour.
    """
    buckets = build_bucket_spans(
        updates.selectExpr(
            "*", f"if(kind = 'gauge', NULL, {EVENT_COUNT_SQL}) AS marks"
        ),
        SERIES_KEYS,
        [
            F.expr("count(*) AS n_updates"),
            F.expr(f"count_if({IS_OPENING_SAMPLE}) AS n_samples"),
            F.expr(
                "max(if(kind = 'gauge', struct(ts_us, seq, reading), NULL)) AS latest"
            ),
        ],
    )
    hourly_aggregates = [
        F.sum("n_updates").alias("n_updates"),
        F.sum("n_samples").alias("n_samples"),
        F.max("latest").alias("latest"),
    ]
    cumulative_updates = F.expr(
        f"sum(n_updates) OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY end_us)"
    )
    active_hours = prefix_scan_spans(
        merge_spans(buckets, SERIES_KEYS, SECONDS_PER_HOUR, hourly_aggregates),
        SERIES_KEYS,
        SECONDS_PER_HOUR,
    ).withColumn("n_updates", cumulative_updates)
    valid_until_us = f"least(next_us - 1, {until_s * MICROS_PER_SECOND}L)"
    return explode_range(
        active_hours, "at_us", "end_us", valid_until_us, _HOUR_US
    ).selectExpr(
        *SERIES_KEYS,
        "birth",
        "n_updates",
        "count",
        *(
            f"if(kind IN {RATE_KINDS}, {moving_rate_sql(rate, 'at_us')}, NULL) AS {rate}"
            for rate in MOVING_RATES
        ),
        "latest",
        f"if(kind IN {SAMPLED_KINDS}, if(at_us = end_us, n_samples, 0), NULL) AS n_samples",
        f"at_us div {MICROS_PER_SECOND} AS hour",
    )


def merge_balances(partial_balances: DataFrame) -> DataFrame:
    """Merge partial balances of disjoint sets of updates into one balance per series and hour.

    Each partial balance gives extra weight to its own first bucket. That correction is subtracted from those
    that start after the series' first bucket.
    """
    first_update_us = (
        f"min(birth.ts_us) OVER (PARTITION BY {', '.join(SERIES_KEYS)}, hour)"
    )
    rate_exprs = (
        f"sum({rate} - if(is_first, 0, {first_bucket_correction_sql(rate, f'hour * {MICROS_PER_SECOND}')}))"
        for rate in MOVING_RATES
    )
    merged = (
        partial_balances.selectExpr(
            "*", f"birth.ts_us < {bucket_end_us(first_update_us)} AS is_first"
        )
        .groupBy(*SERIES_KEYS, "hour")
        .agg(
            F.expr(
                "struct(min(birth.ts_us) AS ts_us, sum(if(is_first, birth.count, NULL)) AS count) AS birth"
            ),
            F.max("latest").alias("latest"),
            *(
                F.sum(column).alias(column)
                for column in ("n_updates", "count", "n_samples")
            ),
            *(
                F.expr(rate_expr).alias(rate)
                for rate, rate_expr in zip(MOVING_RATES, rate_exprs, strict=True)
            ),
        )
    )
    return merged.select(*partial_balances.columns)


def forward_fill_balances(balances: DataFrame, until_s: int) -> DataFrame:
    """Forward-fill balances to each later hour up to `until_s`, decaying rates as if no further updates arrive."""
    filled = explode_range(
        balances.withColumnRenamed("hour", "since"),
        "hour",
        f"since + {SECONDS_PER_HOUR}",
        f"{until_s}L",
        SECONDS_PER_HOUR,
    )
    since_us = f"since * {MICROS_PER_SECOND}"
    at_us = f"hour * {MICROS_PER_SECOND}"
    decayed_rates = {
        rate: F.expr(f"{rate} * {decay_factor_sql(rate, since_us, at_us)}")
        for rate in MOVING_RATES
    }
    return filled.withColumns(
        {**decayed_rates, "n_samples": F.col("n_samples") * 0}
    ).select(*balances.columns)


def balances_to_update_log(balances: DataFrame, samples: DataFrame) -> DataFrame:
    """Convert one hour's balances and samples to a compacted update log that later updates can be appended to.

    The balances already include the samples, so sample rows get a zeroed state to avoid double counting.
    """

    def compacted_state_sql(count: str, rates: list[str]) -> str:
        return f"CAST(struct({count}, hour * {MICROS_PER_SECOND}, {', '.join(rates)}) AS {COMPACTED_STATE_TYPE}) AS folded"

    summaries = balances.selectExpr(
        *SERIES_KEYS,
        "birth.ts_us",
        "0L AS seq",
        "bigint(NULL) AS amount",
        "latest.reading",
        compacted_state_sql("count", [f"coalesce({rate}, 0)" for rate in MOVING_RATES]),
    )
    zero_state = compacted_state_sql("0", ["0"] * len(MOVING_RATES))
    return summaries.union(
        samples.selectExpr(
            *SERIES_KEYS, "ts_us", "seq", "amount", "string(NULL)", zero_state
        )
    )
