"""The observation log: one row per update that a process made to one of its metrics.

A series is keyed by `(source, name, kind)`. The projections below keep `seq`, so that a later `distinct`
drops duplicate rows but not separate updates with equal values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from metricframe.functions.json_text import is_json_number
from metricframe.operators.skew import GroupSizes
from metricframe.sources.scratch import materialize

KINDS = ("gauge", "counter", "histogram", "meter", "timer")
NON_GAUGE_KINDS = KINDS[1:]
SAMPLED_KINDS = ("histogram", "timer")
RATE_KINDS = ("meter", "timer")
SERIES_KEYS = ("source", "name", "kind")

# An update's contribution to its series' count: 1 for a sample, `amount` for the other kinds.
EVENT_COUNT_SQL = "if(kind IN ('histogram', 'timer'), 1, amount)"


@dataclass(frozen=True)
class Census:
    """Observation log statistics for planning a report, collected in a single scan.

    `series` holds each series' row `count`, including invalid and duplicate rows, and its `last_us`.
    Its `first_us` is the timestamp of the first valid row.
    """

    series: DataFrame
    by_kind: Mapping[str | None, Row]

    @classmethod
    def of(cls, observations: DataFrame, keep_series: bool = False) -> "Census":
        """Collect the statistics. With `keep_series`, `series` is materialized so that using it does not rescan the log."""
        series = observations.groupBy(*SERIES_KEYS).agg(
            F.expr("count(*) AS count"),
            F.unix_micros(F.min(F.when(is_usable(), F.col("ts")))).alias("first_us"),
            F.expr("unix_micros(max(ts)) AS last_us"),
        )
        series = materialize(series) if keep_series else series
        kind_stats = series.groupBy(
            F.when(F.col("kind").isin(*KINDS), F.col("kind")).alias("kind")
        ).agg(
            F.expr("sum(count) AS total"),
            F.expr("max(count) AS largest"),
            F.expr("max(last_us) AS last_us"),
        )
        return cls(series, {row.kind: row for row in kind_stats.collect()})

    def sizes(self, kinds: Sequence[str] = NON_GAUGE_KINDS) -> GroupSizes:
        """Return the row counts of the series of the given kinds."""
        kind_stats = [self.by_kind[kind] for kind in kinds if kind in self.by_kind]
        counts = self.series.filter(F.col("kind").isin(*kinds)).select(
            F.xxhash64(*SERIES_KEYS).alias("_key_hash"), "count"
        )
        return GroupSizes(
            counts,
            sum(row.total for row in kind_stats),
            max((row.largest for row in kind_stats), default=0),
        )

    def births(self) -> DataFrame:
        """Return the `ts_us` of each series' first valid row, omitting series that have none."""
        return self.series.filter("first_us IS NOT NULL").selectExpr(
            *SERIES_KEYS, "first_us AS ts_us"
        )

    @property
    def latest_us(self) -> int:
        """The latest timestamp in epoch microseconds, equivalent to `get_latest_time_us`."""
        return max(
            (row.last_us for row in self.by_kind.values() if row.last_us is not None),
            default=0,
        )

    def last_tick(self, period_s: int) -> int:
        """Return the final reporting tick, equivalent to the module-level `last_tick`."""
        return next_tick_after(self.latest_us, period_s)


def widen_amount_sql(amount: str) -> str:
    """Return SQL that widens an amount so partial sums cannot overflow. Only a series' totals are sure to fit in 64 bits."""
    return f"CAST({amount} AS decimal(38, 0))"


def is_usable(kinds: Sequence[str] = KINDS) -> Column:
    """Return whether a row is valid: it has one of the given kinds, a timestamp and, unless it is a gauge, an amount."""
    return F.col("kind").isin(*kinds) & F.expr(
        "ts IS NOT NULL AND (kind = 'gauge' OR amount IS NOT NULL)"
    )


def scan_observations(
    observations: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return the valid rows of the given kinds, without deduplicating them."""
    return observations.filter(is_usable(kinds))


def amounts(observations: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Select the series keys, `ts`, `seq` and `amount` from the valid rows of the given kinds."""
    return scan_observations(observations, kinds).select(
        *SERIES_KEYS, "ts", "seq", "amount"
    )


def get_numeric_readings(observations: DataFrame) -> DataFrame:
    """Select `source`, `name`, `ts`, `seq` and `value` from the gauge rows whose reading is a JSON number."""
    numeric_gauges = scan_observations(observations, ["gauge"]).filter(
        is_json_number(F.col("reading"))
    )
    return numeric_gauges.selectExpr(
        "source", "name", "ts", "seq", "try_cast(reading AS double) AS value"
    )


def count_series_updates(observations: DataFrame) -> DataFrame:
    """Return one row per series with `n_updates`, counting duplicates once."""
    return observations.groupBy(*SERIES_KEYS).agg(
        F.count_distinct("seq").alias("n_updates")
    )


def get_time_bounds_us(
    observations: DataFrame, column: str = "ts"
) -> tuple[int | None, int | None]:
    """Return a column's minimum and maximum timestamps in epoch microseconds; both are None if no row has one."""
    return tuple(
        observations.selectExpr(
            f"unix_micros(min({column}))", f"unix_micros(max({column}))"
        ).collect()[0]
    )


def get_latest_time_us(observations: DataFrame) -> int:
    """Return the latest timestamp in epoch microseconds, or 0 if no row has one."""
    return get_time_bounds_us(observations)[1] or 0


def last_tick(observations: DataFrame, period_s: int = SECONDS_PER_MINUTE) -> int:
    """Return the final reporting tick: the first multiple of the period after the latest row, in epoch seconds."""
    return next_tick_after(get_latest_time_us(observations), period_s)


def next_tick_after(time_us: int, period_s: int) -> int:
    """Return the first multiple of the period strictly after `time_us` (epoch microseconds), in epoch seconds."""
    return (time_us // (period_s * MICROS_PER_SECOND) + 1) * period_s
