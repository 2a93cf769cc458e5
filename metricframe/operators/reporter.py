"""Convert an update log into named, timestamped and tagged metric points."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND, floor_div
from metricframe.functions.naming import derive_endpoint, qualify_name, strip_prefix
from metricframe.functions.units import convert_duration, convert_rate
from metricframe.operators.distributions import SNAPSHOT_STATISTICS
from metricframe.operators.identity import extract_source_identities
from metricframe.operators.observations import SERIES_KEYS, Census
from metricframe.operators.rates import RATES
from metricframe.operators.rows import union_all
from metricframe.operators.schedules import PeriodicSchedule, Schedule
from metricframe.operators.skew import GroupSizes, LookupTable
from metricframe.operators.statistics import (
    compute_gauge_values,
    compute_series_statistics,
)
from metricframe.operators.update_log import get_non_gauge_sizes, build_update_log
from metricframe.options import DEFAULT_UNIT, ReportOptions

# The statistics reported for each metric kind. Each one becomes a point.
STATISTICS_BY_KIND = {
    "gauge": ("value",),
    "counter": ("count",),
    "histogram": ("count", *SNAPSHOT_STATISTICS),
    "meter": ("count", *RATES),
    "timer": ("count", *RATES, *SNAPSHOT_STATISTICS),
}
POINT_SCHEMA = (
    "source string, kind string, endpoint string, metric string, timestamp bigint, step int, "
    "value double, counter_type string, tags string, value_json string"
)
POINT_COLUMNS = tuple(column.split()[0] for column in POINT_SCHEMA.split(","))
NAMED_POINT_COLUMNS = ("source", "name", *POINT_COLUMNS[1:])

# Adds the `prefix`, `removed`, `tags` and `step` columns to a DataFrame with a `source` column.
Labeler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Reported:
    """Report results, with one labeled row per series and report.

    `gauges` holds the gauge values and `tallied` holds the statistics of non-gauge series. Either is
    None if `kinds` includes no matching kind. `count_rows` returns an upper bound on their combined
    row count without computing them, or 0 if no bound is known.
    """

    kinds: Sequence[str]
    gauges: DataFrame | None
    tallied: DataFrame | None
    count_rows: Callable[[], int] = lambda: 0

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Reported":
        """Apply a function that filters rows or adds columns to both DataFrames."""
        dfs = (None if df is None else func(df) for df in (self.gauges, self.tallied))
        return Reported(self.kinds, *dfs, self.count_rows)

    def series(self, columns: Sequence[str]) -> DataFrame:
        """Return all rows with `columns`, plus `value_json` for gauges and the statistics for other kinds."""
        gauge_df = (
            None if self.gauges is None else self.gauges.select(*columns, "value_json")
        )
        if self.tallied is None:
            return gauge_df
        non_gauge_df = self.tallied.select(
            *columns, *map(_statistic_or_null, STATISTICS_BY_KIND["timer"])
        )
        return (
            non_gauge_df
            if gauge_df is None
            else non_gauge_df.unionByName(gauge_df, allowMissingColumns=True)
        )

    def points(self, columns: Sequence[str] = NAMED_POINT_COLUMNS) -> DataFrame:
        """Return one row per point, keeping duplicates. `columns` may also include `report_us` and any label."""
        dfs = []
        if self.gauges is not None:
            dfs.append(self.gauges.withColumn("statistic", F.lit("value")))
        if self.tallied is not None:
            dfs.append(
                unpivot_stats(
                    self.tallied, [kind for kind in self.kinds if kind != "gauge"]
                )
            )
        wire_columns = {
            "metric": qualify_name(F.col("base"), F.col("statistic")),
            "counter_type": F.lit("GAUGE"),
        }
        return union_all(df.withColumns(wire_columns).select(*columns) for df in dfs)


def report(
    observations: DataFrame,
    options: ReportOptions = ReportOptions(),
    since_s: int | None = None,
    until_s: int | None = None,
    strip_identity: bool = False,
) -> DataFrame:
    """Return the points of every series at each multiple T of the period with `since_s < T <= until_s`.

    A series is reported from its first update onward, even while idle. By default, reporting ends at
    the first tick after the latest observation, even if that observation is filtered out. With
    `strip_identity`, each process's identity is stripped from its metric names, as in a sink.
    """
    census = Census.of(observations, keep_series=strip_identity)
    until_s = census.last_tick(options.period_s) if until_s is None else until_s
    schedule = PeriodicSchedule.grid(options.period_s, until_s, since_s)
    labeler = _make_identity_labeler(options, census.series) if strip_identity else None
    return report_series(
        build_update_log(observations), schedule, options, labeler, census
    ).points()


def report_at(
    observations: DataFrame, at_us: int, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Return the points of a single ad hoc report covering all observations before `at_us` (epoch microseconds)."""
    schedule = PeriodicSchedule.once(at_us, options.period_s)
    return report_series(build_update_log(observations), schedule, options).points()


def report_series(
    update_log: DataFrame,
    schedule: Schedule,
    options: ReportOptions = ReportOptions(),
    labeler: Labeler | None = None,
    census: Census | None = None,
    group_sizes: GroupSizes | None = None,
) -> Reported:
    """Compute the values of every series in the update log for each scheduled report.

    A `labeler` sets the prefix, removed text, tags and step per source, overriding `options`.
    Series sizes are computed here unless `census` or `group_sizes` (from `get_non_gauge_sizes`) is given.
    """
    labeler = labeler or _make_common_labeler(options)
    update_log = update_log.filter(F.col("kind").isin(*options.kinds))
    if options.metric_filter is not None:
        update_log = update_log.filter(options.metric_filter)

    def estimate_row_count() -> int:
        first_seen_df = (
            census.births()
            if census
            else update_log.groupBy(*SERIES_KEYS).agg(F.min("ts_us").alias("ts_us"))
        )
        return schedule.count_reports(first_seen_df)

    scheduled_df = schedule.place(update_log)
    add_labels = partial(_apply_labels, labeler=labeler, tag_all=options.tag_all)
    gauge_df = (
        add_labels(compute_gauge_values(scheduled_df, schedule))
        if "gauge" in options.kinds
        else None
    )
    non_gauge_kinds = [kind for kind in options.kinds if kind != "gauge"]
    if not non_gauge_kinds:
        return Reported(options.kinds, gauge_df, None, estimate_row_count)
    group_sizes = (
        census.sizes(non_gauge_kinds)
        if census
        else group_sizes or get_non_gauge_sizes(update_log)
    )
    stats_df = convert_units(
        compute_series_statistics(scheduled_df, schedule, group_sizes),
        options.rate_unit,
        options.duration_unit,
    )
    return Reported(options.kinds, gauge_df, add_labels(stats_df), estimate_row_count)


def report_counts(
    totals_df: DataFrame, options: ReportOptions = ReportOptions()
) -> Reported:
    """Build counter reports from a precomputed `count` at each `report_us`."""
    null_stats = {
        name: F.lit(None).cast("double")
        for name in STATISTICS_BY_KIND["timer"]
        if name != "count"
    }
    return Reported(
        ["counter"],
        None,
        _apply_labels(
            totals_df.withColumns(null_stats),
            _make_common_labeler(options),
            options.tag_all,
        ),
    )


def convert_units(
    stats_df: DataFrame,
    rate_unit: str = DEFAULT_UNIT,
    duration_unit: str = DEFAULT_UNIT,
) -> DataFrame:
    """Convert any rate columns to `rate_unit` and, for timers, any snapshot columns to `duration_unit`."""
    is_timer = F.expr("kind = 'timer'")
    converted = {}
    for name in stats_df.columns:
        if name in RATES:
            converted[name] = convert_rate(F.col(name), rate_unit)
        elif name in SNAPSHOT_STATISTICS:
            value = F.col(name)
            converted[name] = F.when(
                is_timer, convert_duration(value, duration_unit)
            ).otherwise(value)
    return stats_df.withColumns(converted)


def with_wire_names(rows: DataFrame) -> DataFrame:
    """Derive `short_name`, `base` and `endpoint` from the `name`, `removed` and `prefix` columns."""
    return (
        rows.withColumn("short_name", strip_prefix(F.col("name"), F.col("removed")))
        .withColumn("base", qualify_name(F.col("prefix"), F.col("short_name")))
        .withColumn("endpoint", derive_endpoint(F.col("base")))
    )


def with_report_timestamp(rows: DataFrame) -> DataFrame:
    """Add `timestamp`, the report time floored to epoch seconds."""
    return rows.withColumn(
        "timestamp", floor_div(F.col("report_us"), MICROS_PER_SECOND)
    )


def attach_tags(rows: DataFrame, tag_all: bool = False) -> DataFrame:
    """Keep `tags` on gauges and counters, and clear them on other kinds unless `tag_all` is set."""
    return (
        rows
        if tag_all
        else rows.withColumn(
            "tags", F.expr("if(kind IN ('gauge', 'counter'), tags, '')")
        )
    )


def unpivot_stats(stats_df: DataFrame, kinds: list[str]) -> DataFrame:
    """Unpivot the statistics reported for each row's kind into `statistic`, `value` and `value_json`.

    For counts, `value_json` stays exact even when the double in `value` loses precision.
    """
    cases = " ".join(f"WHEN '{kind}' THEN {_entries(kind)}" for kind in kinds)
    return (
        stats_df.selectExpr("*", f"inline(CASE kind {cases} END)")
        .selectExpr(
            "*", "if(statistic = 'count', string(count), string(value)) AS value_json"
        )
        .drop(*STATISTICS_BY_KIND["timer"])
    )


def _apply_labels(rows: DataFrame, labeler: Labeler, tag_all: bool) -> DataFrame:
    return attach_tags(with_report_timestamp(with_wire_names(labeler(rows))), tag_all)


def _statistic_or_null(statistic: str) -> Column:
    """Return the statistic, or null for kinds that do not report it, as unused rates compress poorly in a shuffle."""
    kinds = [kind for kind, names in STATISTICS_BY_KIND.items() if statistic in names]
    return F.when(F.col("kind").isin(kinds), F.col(statistic)).alias(statistic)


def _entries(kind: str) -> str:
    entries = ", ".join(
        f"struct('{name}' AS statistic, double({name}) AS value)"
        for name in STATISTICS_BY_KIND[kind]
    )
    return f"array({entries})"


def _make_common_labeler(options: ReportOptions) -> Labeler:
    labels = {
        "prefix": F.lit(options.prefix or ""),
        "removed": F.lit(options.removed or ""),
        "tags": F.lit(options.tags or ""),
        "step": F.lit(options.period_s if options.step is None else options.step),
    }
    return lambda rows: rows.withColumns(labels)


def _make_identity_labeler(options: ReportOptions, series_df: DataFrame) -> Labeler:
    common_labeler = _make_common_labeler(options)
    identity_lookup = LookupTable(
        extract_source_identities(series_df).select("source", "removed"), ["source"]
    )
    return lambda rows: identity_lookup.attach(common_labeler(rows).drop("removed"))
