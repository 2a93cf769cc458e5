"""Report schedules: a shared time grid, a period per sink, or an explicit list of timestamps.

A schedule numbers each source's reports and assigns each update the range of reports it affects.
Statistics are computed from these numbers alone, which avoids joining an update to every later report.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND
from metricframe.operators.ordered import (
    OrderedGroups,
    group_size,
    max_before,
    count_before,
)
from metricframe.operators.rates import BUCKET_US, bucket_end_us, bucket_start_us
from metricframe.operators.skew import MAX_GROUP_ROWS, SMALL_GROUP_ROWS, LookupTable
from metricframe.session import get_int_setting
from metricframe.sources.scratch import materialize

SNAPSHOT_SECONDS = 300
_MIN_TIME_US = -(2**63 // BUCKET_US) * BUCKET_US


def snapshot_lookback_s(period_s: int) -> int:
    """Return the snapshot lookback in seconds: five minutes, rounded up to a whole number of periods."""
    return -(-SNAPSHOT_SECONDS // period_s) * period_s


def snapshot_start_us(report_us: str) -> str:
    """Return SQL for the start of a report's snapshot window, which is unbounded if `reach_us` is null."""
    return f"coalesce(try_subtract({report_us}, reach_us), {_MIN_TIME_US}L)"


class Schedule(ABC):
    """Base class for schedules, which define the numbered report times of each source."""

    # Columns that `place` adds alongside the report numbers and that must be preserved for `locate`.
    columns: tuple[str, ...]
    # Whether a series' updates are summed in time order. Summation order affects a moving rate's last digit.
    sums_in_time_order = False

    @abstractmethod
    def place(self, updates: DataFrame) -> DataFrame:
        """Filter to the updates (`source`, `ts_us`, ...) visible to at least one report and add report numbers.

        `first_no` is the first report after the update, `rated_no` the first whose moving rates
        include it, `last_no` the last whose snapshot contains it, and `final_no` the source's last report.
        """

    @abstractmethod
    def locate(self, df: DataFrame, report_no_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the time, in epoch microseconds, of the report number in `report_no_col`."""

    @abstractmethod
    def count_reports(self, first_seen_df: DataFrame) -> int:
        """Return an upper bound on the report count across all series, given each one's `source` and first `ts_us`."""


@dataclass(frozen=True)
class PeriodicSchedule(Schedule):
    """A schedule in which report number k occurs at `origin_us + k * period_us`.

    `with_timing` adds those two columns to any DataFrame with a `source`, along with the snapshot lookback
    `reach_us` and the first and last report numbers, `opening_no` (null if unbounded) and `final_no`.
    """

    with_timing: Callable[[DataFrame], DataFrame]
    columns = ("origin_us", "period_us", "final_no")

    @classmethod
    def grid(
        cls, period_s: int, until_s: int, since_s: int | None = None
    ) -> PeriodicSchedule:
        """Schedule all sources to report at each multiple T of the period with `since_s < T <= until_s`."""
        opening_no = None if since_s is None else since_s // period_s + 1
        return cls.common(0, period_s, opening_no, until_s // period_s)

    @classmethod
    def once(cls, at_us: int, period_s: int) -> PeriodicSchedule:
        """Schedule a single report for all sources. The period only determines the snapshot lookback."""
        return cls.common(at_us, period_s, 0, 0)

    @classmethod
    def common(
        cls, origin_us: int, period_s: int, opening_no: int | None, final_no: int
    ) -> PeriodicSchedule:
        """Schedule reports `opening_no` through `final_no` for all sources, numbered from a shared origin."""
        timing = {
            "origin_us": origin_us,
            "period_us": period_s * MICROS_PER_SECOND,
            "reach_us": snapshot_lookback_s(period_s) * MICROS_PER_SECOND,
            "opening_no": opening_no,
            "final_no": final_no,
        }
        # Unlike literals, a generator's row is not inlined by codegen, so these schedules share compiled code.
        timing_array = F.array(
            F.struct(
                *(
                    F.lit(value).cast("bigint").alias(name)
                    for name, value in timing.items()
                )
            )
        )
        return cls(lambda df: df.select("*", F.inline(timing_array)))

    def between(self, after_us: int | None, until_us: int) -> PeriodicSchedule:
        """Restrict the schedule to report times T with `after_us < T <= until_us`."""
        bounds = {
            "final_no": F.expr(
                f"least(final_no, {_last_report_no_sql(f'{until_us}L')})"
            )
        }
        if after_us is not None:
            bounds["opening_no"] = F.expr(
                f"greatest(opening_no, {_last_report_no_sql(f'{after_us}L')} + 1)"
            )
        return replace(
            self, with_timing=lambda df: self.with_timing(df).withColumns(bounds)
        )

    def place(self, updates: DataFrame) -> DataFrame:
        return (
            self.with_timing(updates)
            .selectExpr(
                *updates.columns,
                *self.columns,
                f"greatest(opening_no, {_last_report_no_sql('ts_us')} + 1) AS first_no",
                f"greatest(opening_no, {_last_report_no_sql(bucket_end_us('ts_us') + ' - 1')} + 1) AS rated_no",
                f"greatest(opening_no - 1, {_last_report_no_sql('ts_us + reach_us')}) AS last_no",
            )
            .filter("first_no <= final_no")
        )

    def locate(self, df: DataFrame, report_no_col: str, output_col: str) -> DataFrame:
        return df.withColumn(
            output_col, F.expr(f"origin_us + {report_no_col} * period_us")
        )

    def count_reports(self, first_seen_df: DataFrame) -> int:
        return (
            self.place(first_seen_df)
            .selectExpr("sum(final_no - first_no + 1)")
            .collect()[0][0]
            or 0
        )


class ExplicitSchedule(Schedule):
    """A schedule of arbitrary report times, given as rows of `source`, `at_us` and the source's `reach_us`."""

    columns = ("final_no",)
    sums_in_time_order = True
    # Each of an update's report numbers increments at one boundary per report.
    # These functions map the SQL for a report time to the SQL for that boundary.
    _STEPS = {"sent": str, "rated": bucket_start_us, "opened": snapshot_start_us}

    def __init__(self, report_times_df: DataFrame):
        ordered_groups = OrderedGroups.of(
            report_times_df.select("source", "at_us", "reach_us"), ["source"], ["at_us"]
        )
        numbered_df = ordered_groups.fold(
            _before=count_before(), final_no=group_size()
        ).rows
        self._reports = LookupTable(
            numbered_df.selectExpr("*", "_before + 1 AS _no").drop("_before"),
            ["source", "_no"],
        )
        self._sources = LookupTable(
            self._reports.rows.filter("_no = final_no"), ["source"]
        )

    def place(self, updates: DataFrame) -> DataFrame:
        spark = updates.sparkSession
        max_reports = (
            self._sources.rows.selectExpr("max(final_no)").collect()[0][0] or 0
        )
        if max_reports > min(
            get_int_setting(spark, SMALL_GROUP_ROWS),
            get_int_setting(spark, MAX_GROUP_ROWS),
        ):
            return self._place_by_sorting(updates)
        return self._place_by_searching(updates, max_reports)

    def locate(self, df: DataFrame, report_no_col: str, output_col: str) -> DataFrame:
        joined_df = self._reports.attach(
            df.withColumn("_no", F.col(report_no_col)), ["at_us"], "left"
        )
        return joined_df.withColumn(output_col, F.col("at_us")).drop("_no", "at_us")

    def count_reports(self, first_seen_df: DataFrame) -> int:
        return (
            self._sources.attach(first_seen_df, ["final_no"])
            .selectExpr("sum(final_no)")
            .collect()[0][0]
            or 0
        )

    def _place_by_searching(self, updates: DataFrame, max_reports: int) -> DataFrame:
        """Binary search the source's report times for each update, without sorting or materializing the log."""
        report_times = F.expr(
            f"sort_array(collect_list(coalesce(at_us, {_MIN_TIME_US}L))) AS _instants"
        )
        times_lookup = LookupTable(
            self._reports.rows.groupBy("source", "reach_us", "final_no").agg(
                report_times
            ),
            ["source"],
        )
        visible_df = times_lookup.attach(updates).filter(
            "ts_us < element_at(_instants, -1)"
        )
        search_df = visible_df.withColumns(
            {f"_{boundary}": F.lit(0) for boundary in self._STEPS}
        )
        # Binary search for the number of boundaries at or before the update, one bit per iteration.
        for bit in reversed(range(max_reports.bit_length())):
            count_exprs = []
            for boundary, to_time_sql in self._STEPS.items():
                probe = f"_{boundary} + {1 << bit}"
                is_reached = f"{probe} <= final_no AND {to_time_sql(f'get(_instants, {probe} - 1)')} <= ts_us"
                count_exprs.append(
                    f"if({is_reached}, {probe}, _{boundary}) AS _{boundary}"
                )
            search_df = search_df.selectExpr(*visible_df.columns, *count_exprs)
        # The generator blocks predicate pushdown, which would inline the search expression many times.
        report_nos_sql = "struct(_sent + 1L AS first_no, _rated + 1L AS rated_no, bigint(_opened) AS last_no)"
        return search_df.selectExpr(
            *updates.columns, "final_no", f"inline(array({report_nos_sql}))"
        )

    def _place_by_sorting(self, updates: DataFrame) -> DataFrame:
        """Run an as-of join for any number of reports: sort boundaries and updates together, then forward-fill."""
        visible_df = (
            self._sources.attach(updates, ["at_us", "final_no"])
            .filter("ts_us < at_us")
            .drop("at_us")
        )
        boundaries = {
            boundary: to_time_sql("at_us")
            for boundary, to_time_sql in self._STEPS.items()
        }
        stack_args = ", ".join(
            f"'{boundary}', {time_sql}" for boundary, time_sql in boundaries.items()
        )
        boundaries_df = self._reports.rows.selectExpr(
            "source", "_no", f"stack({len(boundaries)}, {stack_args}) AS (_step, ts_us)"
        )
        timeline_df = visible_df.unionByName(boundaries_df, allowMissingColumns=True)
        # Boundary rows have a null `seq`, so they sort before updates with the same timestamp.
        filled_groups = OrderedGroups.of(
            timeline_df, ["source"], ["ts_us", "seq", "_step", "_no"]
        ).fold(
            **{
                f"_{boundary}": max_before(
                    F.expr(f"if(_step = '{boundary}', _no, NULL)")
                )
                for boundary in boundaries
            }
        )
        scheduled_df = filled_groups.rows.filter("_step IS NULL").selectExpr(
            *visible_df.columns,
            "coalesce(_sent, 0) + 1 AS first_no",
            "coalesce(_rated, 0) + 1 AS rated_no",
            "coalesce(_opened, 0) AS last_no",
        )
        return materialize(scheduled_df)


def _last_report_no_sql(time_us: str) -> str:
    """Return SQL for the number of the last periodic report at or before `time_us`."""
    elapsed = f"({time_us} - origin_us)"
    return f"(({elapsed} - pmod({elapsed}, period_us)) div period_us)"
