"""Build the update log that reports are computed from, and compact it into state carried between runs.

The log contains the valid observations, with time as `ts_us`. Compaction replaces a series' old rows with
a single row. A compacted log has the same schema and produces the same subsequent reports, so incremental
and streaming runs use the same operators as a full run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND, floor_to_bucket
from metricframe.operators import rates
from metricframe.operators.observations import (
    KINDS,
    EVENT_COUNT_SQL,
    SERIES_KEYS,
    scan_observations,
)
from metricframe.operators.rows import latest_per_key, union_all
from metricframe.operators.schedules import snapshot_lookback_s
from metricframe.operators.skew import ROWS_PER_TASK, GroupSizes, split_by_size
from metricframe.session import get_int_setting

# State of a compacted row: the cumulative count and the moving rates as of `at_us`. The row's `ts_us` is
# the time of the series' first update.
COMPACTED_STATE_TYPE = (
    "struct<marks: decimal(38, 0), at_us: bigint, m1: double, m5: double, m15: double>"
)
LOG_SCHEMA = f"source string, name string, kind string, ts_us bigint, seq bigint, amount bigint, reading string, folded {COMPACTED_STATE_TYPE}"
LOG_EVENT_COUNT_SQL = f"coalesce(folded.marks, {EVENT_COUNT_SQL}) AS marks"


def build_update_log(
    observations: DataFrame,
    kinds: Sequence[str] = KINDS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Project the valid observations to `LOG_SCHEMA`, plus any SQL expressions in `extra_columns`."""
    update_columns = [
        "unix_micros(ts) AS ts_us",
        "seq",
        "amount",
        "reading",
        f"CAST(NULL AS {COMPACTED_STATE_TYPE}) AS folded",
    ]
    return scan_observations(observations, kinds).selectExpr(
        *SERIES_KEYS, *update_columns, *extra_columns
    )


def get_non_gauge_sizes(log: DataFrame) -> GroupSizes:
    """Return the group sizes of all non-gauge series."""
    return GroupSizes.of(log.filter("kind != 'gauge'"), SERIES_KEYS)


def compact_log(
    log: DataFrame, before_us: Column, sizes: GroupSizes | None = None
) -> DataFrame:
    """Compact each series' rows before `before_us` into one row. Later snapshots must not look back past that time.

    For a log too large for one task, passing `sizes` from `get_non_gauge_sizes` reduces the shuffles for
    light (non-skewed) series from three to one.
    """
    cutoff = floor_to_bucket(before_us.cast("bigint"), rates.BUCKET_US)
    log = log.select(
        *SERIES_KEYS,
        "ts_us",
        "seq",
        "amount",
        "reading",
        "folded",
        cutoff.alias("_cut"),
    )
    old_rows = log.filter("ts_us < _cut")
    readings = old_rows.filter("kind = 'gauge'").select(
        *SERIES_KEYS, "ts_us", "seq", "reading"
    )
    return (
        log.filter("ts_us >= _cut")
        .drop("_cut")
        .unionByName(
            latest_per_key(readings, SERIES_KEYS, ["ts_us", "seq"]),
            allowMissingColumns=True,
        )
        .unionByName(
            _compact_updates(old_rows.filter("kind != 'gauge'").drop("reading"), sizes),
            allowMissingColumns=True,
        )
    )


def compact_after_report(
    log: DataFrame, reported_us: int, period_s: int, sizes: GroupSizes | None = None
) -> DataFrame:
    """Compact the log as far as possible without affecting reports after `reported_us`."""
    return compact_log(
        log,
        F.lit(reported_us - snapshot_lookback_s(period_s) * MICROS_PER_SECOND),
        sizes,
    )


def _compact_updates(updates: DataFrame, sizes: GroupSizes | None) -> DataFrame:
    if sizes is None or sizes.total <= get_int_setting(
        updates.sparkSession, ROWS_PER_TASK
    ):
        return _summarize_series(_aggregate_buckets(updates.distinct()))
    groups = split_by_size(updates, SERIES_KEYS, sizes)
    parts = [groups.light.selectExpr("*", LOG_EVENT_COUNT_SQL)]
    if groups.heavy is not None:
        parts.append(_aggregate_buckets(groups.heavy))
    return union_all(map(_summarize_series, parts))


def _aggregate_buckets(updates: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated updates into 5-second buckets, so that even a skewed series fits in one task."""
    return (
        updates.selectExpr(
            "*", LOG_EVENT_COUNT_SQL, f"{rates.bucket_end_us('ts_us')} AS _end"
        )
        .groupBy(*SERIES_KEYS, "_cut", "_end", "folded")
        .agg(
            F.min("ts_us").alias("ts_us"),
            F.min("seq").alias("seq"),
            F.sum("marks").alias("marks"),
        )
    )


def _summarize_series(marks: DataFrame) -> DataFrame:
    with_first_seen = marks.selectExpr(
        "*", "min(ts_us) OVER (PARTITION BY source, name, kind) AS born_us"
    )
    rate_sums_sql = ", ".join(
        f"sum({rates.rate_contribution_sql(rate, '_cut')})"
        for rate in rates.MOVING_RATES
    )
    return with_first_seen.groupBy(*SERIES_KEYS).agg(
        F.min("ts_us").alias("ts_us"),
        F.min("seq").alias("seq"),
        F.expr(
            f"CAST(struct(sum(marks), max(_cut), {rate_sums_sql}) AS {COMPACTED_STATE_TYPE}) AS folded"
        ),
    )
