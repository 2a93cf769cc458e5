"""Compute the statistics of every series at each of its reports.

Only reports where something changes are computed. Idle reports are filled in last, so they never go
through sorts or window functions. The input is an update log with report numbers assigned by the schedule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND
from metricframe.functions.json_text import (
    is_empty_array,
    parse_json_number,
    json_or_null,
)
from metricframe.operators import rates
from metricframe.operators.distributions import SNAPSHOT_STATISTICS, describe_arrays
from metricframe.operators.observations import SERIES_KEYS
from metricframe.operators.rows import explode_range, latest_per_key
from metricframe.operators.schedules import Schedule
from metricframe.operators.skew import (
    GroupSizes,
    LookupTable,
    get_shuffle_partitions,
    split_by_size,
)
from metricframe.operators.sliding_quantiles import describe_snapshots
from metricframe.operators.update_log import LOG_EVENT_COUNT_SQL

# Each gauge's timeline is partitioned into segments of this many reports.
REPORTS_PER_SEGMENT = 1024

_REPORT_NO_COLUMNS = ("first_no", "rated_no", "last_no")
_SAMPLE_SQL = (
    "if(kind IN ('histogram', 'timer') AND first_no <= last_no, amount, NULL) AS sample"
)


def drop_empty_gauges(readings: DataFrame) -> DataFrame:
    """Drop rows whose `reading` is an empty array. Null, `""` and `{}` are still reported."""
    return readings.filter(~is_empty_array(F.col("reading")))


def with_gauge_value(readings: DataFrame) -> DataFrame:
    """Replace `reading` with the point columns `value` and `value_json`."""
    reading = F.col("reading")
    return readings.withColumns(
        {"value": parse_json_number(reading), "value_json": json_or_null(reading)}
    ).drop("reading")


def compute_gauge_values(scheduled_log: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each gauge's latest reading at each report, as series keys, `report_us`, `value` and `value_json`."""
    report_keys = [*SERIES_KEYS, "first_no", *schedule.columns]
    order_columns = ["ts_us", "seq"]
    latest = latest_per_key(
        scheduled_log.filter("kind = 'gauge'").select(
            *report_keys, *order_columns, "reading"
        ),
        report_keys,
        order_columns,
    )
    changes = _with_next_change(latest)
    forward_filled = explode_range(
        with_gauge_value(drop_empty_gauges(changes)),
        "report_no",
        "first_no",
        "coalesce(next_no - 1, final_no)",
    )
    return schedule.locate(forward_filled, "report_no", "report_us").select(
        *SERIES_KEYS, "report_us", "value", "value_json"
    )


def compute_series_statistics(
    scheduled_log: DataFrame, schedule: Schedule, sizes: GroupSizes
) -> DataFrame:
    """Compute `count`, the rates and the snapshot statistics for each non-gauge series and `report_us`.

    Rates are per second, and snapshot statistics use the unit of the amounts. Statistics that the caller does
    not select are never computed. A light (non-skewed) series needs a single shuffle. A heavy (skewed) series
    is pre-aggregated into 5-second buckets for its counts and rates, which are distributed across tasks by
    decay period; `describe_snapshots` distributes its snapshots. `sizes` are the series sizes before report
    numbers are assigned, a step that may involve a join.
    """
    groups = split_by_size(
        scheduled_log.filter("kind != 'gauge'").drop("reading"), SERIES_KEYS, sizes
    )
    order_by = "ORDER BY ts_us, seq" if schedule.sums_in_time_order else ""
    first_seen_sql = (
        f"min(ts_us) OVER (PARTITION BY source, name, kind {order_by}) AS born_us"
    )
    light = groups.light.selectExpr(
        "*", LOG_EVENT_COUNT_SQL, _SAMPLE_SQL, first_seen_sql
    )
    statistics = _fill_idle_reports(
        rates.accumulate_increments(
            describe_arrays(_aggregate_changes(light, schedule), "samples")
        ),
        schedule,
    )
    if groups.heavy is None:
        return statistics

    heavy = groups.heavy.selectExpr("*", LOG_EVENT_COUNT_SQL, _SAMPLE_SQL)
    bucket_end = F.expr(rates.bucket_end_us("ts_us")).alias("bucket_end_us")
    # Keep one sample per bucket so that reports with a non-empty snapshot count as changes.
    buckets = heavy.groupBy(
        *SERIES_KEYS, *_REPORT_NO_COLUMNS, *schedule.columns, "folded", bucket_end
    ).agg(
        F.min("ts_us").alias("ts_us"),
        F.sum("marks").alias("marks"),
        F.max("sample").alias("sample"),
    )
    samples = heavy.filter("sample IS NOT NULL").selectExpr(
        *SERIES_KEYS,
        "seq",
        "sample AS amount",
        "first_no",
        "least(last_no, final_no) AS last_no",
    )
    first_seen_lookup = LookupTable(
        heavy.groupBy(*SERIES_KEYS).agg(F.min("ts_us").alias("born_us")), SERIES_KEYS
    )
    states = rates.accumulate_by_decay_period(
        _aggregate_changes(first_seen_lookup.attach(buckets), schedule).drop("samples")
    )
    states = states.join(
        describe_snapshots(samples), [*SERIES_KEYS, "report_no"], "left"
    )
    return statistics.unionByName(_fill_idle_reports(states, schedule))


def _with_next_change(changes: DataFrame) -> DataFrame:
    """Add `next_no`, the gauge's next `first_no`.

    Each timeline segment is sorted independently. Only its last row is shuffled with the gauge's other segments.
    """
    # These few rows explode into many points, so set the partition count to prevent AQE from coalescing them.
    n_partitions = get_shuffle_partitions(changes.sparkSession)
    segment_window = "OVER (PARTITION BY source, name, stretch ORDER BY first_no)"
    with_next = (
        changes.selectExpr("*", f"first_no div {REPORTS_PER_SEGMENT} AS stretch")
        .repartition(n_partitions, "source", "name", "stretch")
        .selectExpr(
            "*",
            f"lead(first_no) {segment_window} AS next_no",
            f"first(first_no) {segment_window} AS opening_no",
        )
    )
    segment_ends = with_next.filter("next_no IS NULL").repartition(
        n_partitions, "source", "name"
    )
    segment_ends = segment_ends.withColumn(
        "next_no",
        F.expr("lead(opening_no) OVER (PARTITION BY source, name ORDER BY first_no)"),
    )
    return (
        with_next.filter("next_no IS NOT NULL")
        .union(segment_ends)
        .drop("stretch", "opening_no")
    )


def _aggregate_changes(updates: DataFrame, schedule: Schedule) -> DataFrame:
    """Aggregate the increments as of `rates_us` and the `samples` for each series and report affected by an update."""
    series_columns = [*SERIES_KEYS, "born_us", *schedule.columns]
    bucket_boundary = rates.bucket_start_us("rated_us")
    panes = (
        schedule.locate(updates, "rated_no", "rated_us")
        .groupBy(*series_columns, *_REPORT_NO_COLUMNS)
        .agg(
            F.expr("sum(marks) AS marks"),
            F.expr("count(sample) AS n_samples"),
            F.expr("collect_list(sample) AS samples"),
            *(
                F.expr(
                    f"sum({rates.rate_contribution_sql(rate, bucket_boundary)}) AS {rate}"
                )
                for rate in rates.MOVING_RATES
            ),
        )
    )
    last_affected = (
        "least(greatest(rated_no, if(n_samples > 0, last_no, NULL)), final_no)"
    )
    changes = (
        explode_range(panes, "report_no", "first_no", last_affected)
        .groupBy(*series_columns, "report_no")
        .agg(
            F.expr("sum(if(report_no = first_no, marks, NULL)) AS count"),
            F.expr(
                "flatten(collect_list(if(report_no <= last_no, samples, NULL))) AS samples"
            ),
            *(
                F.expr(f"sum(if(report_no = rated_no, {rate}, NULL)) AS {rate}")
                for rate in rates.MOVING_RATES
            ),
        )
    )
    timestamped = schedule.locate(changes, "report_no", "rates_us")
    return timestamped.withColumn("rates_us", F.expr(rates.bucket_start_us("rates_us")))


def _fill_idle_reports(accumulated: DataFrame, schedule: Schedule) -> DataFrame:
    """Forward-fill the accumulated state into idle reports, where rates decay and snapshots are empty."""
    states = accumulated.withColumnRenamed("report_no", "changed_no")
    reports = explode_range(
        states, "report_no", "changed_no", "coalesce(next_no - 1, final_no)"
    )
    bucket_boundary = rates.bucket_start_us("report_us")
    decayed_rates = {
        rate: f"{rate} * {rates.decay_factor_sql(rate, 'rates_us', bucket_boundary)}"
        for rate in rates.MOVING_RATES
    }
    return schedule.locate(reports, "report_no", "report_us").selectExpr(
        *SERIES_KEYS,
        "report_us",
        "count",
        f"double(count) / ((report_us - born_us) / {MICROS_PER_SECOND}D) AS mean_rate",
        *(
            f"{rates.reported_rate_sql(value)} AS {rate}"
            for rate, value in decayed_rates.items()
        ),
        *(
            f"coalesce(if(report_no = changed_no, {name}, NULL), 0) AS {name}"
            for name in SNAPSHOT_STATISTICS
        ),
    )
