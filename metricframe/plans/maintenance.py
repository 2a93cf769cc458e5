"""Incremental maintenance of stored tables, without full recomputation. Every step is idempotent."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    next_tick,
    utc_date,
)
from metricframe.functions.tags import tag_set
from metricframe.operators.observations import (
    EVENT_COUNT_SQL,
    SERIES_KEYS,
    last_tick,
    scan_observations,
    widen_amount_sql,
)
from metricframe.operators.points import filter_addressable_points, has_known_type
from metricframe.operators.reporter import (
    POINT_COLUMNS,
    POINT_SCHEMA,
    report,
    report_series,
)
from metricframe.operators.rows import latest_per_key, compute_running_totals
from metricframe.operators.schedules import PeriodicSchedule
from metricframe.operators.update_log import (
    LOG_SCHEMA,
    compact_after_report,
    build_update_log,
)
from metricframe.options import ReportOptions
from metricframe.sources.files import HadoopPath
from metricframe.sources.outputs import (
    MergeOnReadTable,
    CopyOnWriteTable,
    is_partition_complete,
    read_or_empty,
    with_date_column,
    write_partition,
    write_table,
)
from metricframe.sources.replay import DEFAULT_BATCHES, Replay, arrival_order
from metricframe.sources.scratch import materialize, create_scratch_dir
from metricframe.sources.tables import read_table

_EPOCH = date(1970, 1, 1)
COUNTS_SCHEMA = (
    "source string, name string, kind string, timestamp bigint, count bigint, date date"
)
CATALOG_SCHEMA = (
    "source string, name string, kind string, first_ts timestamp, "
    "last struct<ts: timestamp, seq: bigint, amount: bigint, reading: string>, n_updates bigint"
)
WIRE_SERIES_KEYS = ("endpoint", "metric", "tag_set")
LATEST_POINTS_SCHEMA = (
    "endpoint string, metric string, tag_set string, point_id bigint, source string, timestamp bigint, "
    "counter_type string, value_json string"
)


def incremental_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Run `report_day` for every UTC date in the observations, in order. The result matches a full report."""
    output_dir = output_dir or create_scratch_dir(spark, "incremental_report")
    observations = read_table(spark, input_dir, "observations")
    first_s, last_s = observations.selectExpr(
        "unix_seconds(min(ts))", "unix_seconds(max(ts))"
    ).collect()[0]
    if first_s is not None:
        until_s = (last_s // options.period_s + 1) * options.period_s
        for epoch_day in range(
            first_s // SECONDS_PER_DAY, (until_s - 1) // SECONDS_PER_DAY + 1
        ):
            day = _EPOCH + timedelta(days=epoch_day)
            report_day(
                spark,
                input_dir,
                output_dir,
                day,
                options,
                until_s,
                is_first=epoch_day == first_s // SECONDS_PER_DAY,
            )
    return read_or_empty(spark, f"{output_dir}/points", POINT_SCHEMA)


def report_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    day: date,
    options: ReportOptions = ReportOptions(),
    until_s: int | None = None,
    is_first: bool = False,
) -> DataFrame:
    """Compute the report for one UTC date from its observations and the previous day's saved state.

    Writes the day's points and end-of-day state to its `run_date` partition of the `points` and `state`
    tables. Raises ValueError if the previous day's state partition is incomplete, unless `is_first` is set.
    """
    start_s = (day - _EPOCH).days * SECONDS_PER_DAY
    state_path = f"{output_dir}/state"
    previous_day = day - timedelta(days=1)
    update_log = build_update_log(
        _filter_by_date(read_table(spark, input_dir, "observations"), "ts", day)
    )
    if not is_first:
        if not is_partition_complete(spark, state_path, "run_date", previous_day):
            raise ValueError(f"{previous_day} has not been reported into {output_dir}")
        update_log = update_log.unionByName(
            read_or_empty(spark, f"{state_path}/run_date={previous_day}", LOG_SCHEMA)
        )

    end_s = start_s + SECONDS_PER_DAY
    schedule = PeriodicSchedule.grid(
        options.period_s, end_s if until_s is None else min(end_s, until_s), start_s
    )
    write_partition(
        report_series(update_log, schedule, options).points(POINT_COLUMNS),
        f"{output_dir}/points",
        "run_date",
        day,
    )
    write_partition(
        compact_after_report(update_log, end_s * MICROS_PER_SECOND, options.period_s),
        state_path,
        "run_date",
        day,
    )
    return read_or_empty(spark, f"{output_dir}/points/run_date={day}", POINT_SCHEMA)


def backfill_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since_s: int | None = None,
    until_s: int | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Backfill the points with `since_s < timestamp <= until_s`, by default the last hour of observations.

    Totals and rates are still computed over the full history. Only that range of the `points` table is
    replaced, and only the affected date partitions are rewritten.
    """
    observations = read_table(spark, input_dir, "observations")
    until_s = last_tick(observations, options.period_s) if until_s is None else until_s
    since_s = until_s - SECONDS_PER_HOUR if since_s is None else since_s
    if since_s >= until_s:
        raise ValueError("the range to rebuild is empty")
    output_dir = output_dir or create_scratch_dir(spark, "backfill_report")
    in_range = F.col("timestamp").between(since_s + 1, until_s)
    dates = [
        _EPOCH + timedelta(days=epoch_day)
        for epoch_day in range(
            (since_s + 1) // SECONDS_PER_DAY, until_s // SECONDS_PER_DAY + 1
        )
    ]
    recomputed = with_date_column(
        report(observations, options, since_s, until_s).select(*POINT_COLUMNS)
    )
    table = CopyOnWriteTable(
        spark, f"{output_dir}/points", f"{POINT_SCHEMA}, date date", "date"
    )
    table.rewrite(
        dates, lambda existing: existing.filter(~in_range).unionByName(recomputed)
    )
    return table.read().filter(F.col("date").isin(dates) & in_range).drop("date")


def late_data_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert per-minute counts corrected for late data into the `counts` table, and return the changed rows.

    If the table does not exist yet, it is first initialized with the counts as originally published,
    using only the rows that had arrived by each tick.
    """
    path = f"{output_dir or create_scratch_dir(spark, 'late_data_repair')}/counts"
    observations = read_table(spark, input_dir, "observations")
    until_s = last_tick(observations)
    updates = scan_observations(
        observations, ["counter", "histogram", "meter", "timer"]
    ).select(
        *SERIES_KEYS,
        "seq",
        F.expr(f"{widen_amount_sql(EVENT_COUNT_SQL)} AS marks"),
        next_tick("ts").alias("due"),
        next_tick(F.greatest("ts", "received_at")).alias("seen"),
    )
    event_counts = materialize(
        updates.distinct()
        .groupBy(*SERIES_KEYS, "due", "seen")
        .agg(F.sum("marks").alias("marks"))
    )

    def compute_cumulative_counts(tick_column: str) -> DataFrame:
        increments = event_counts.groupBy(
            *SERIES_KEYS, F.col(tick_column).alias("tick")
        ).agg(F.sum("marks").alias("count"))
        totals = compute_running_totals(
            increments, SERIES_KEYS, ["count"], until_s, SECONDS_PER_MINUTE
        )
        return with_date_column(
            totals.selectExpr(*SERIES_KEYS, "timestamp", "bigint(count) AS count")
        )

    if not HadoopPath(spark, path).exists():
        write_table(compute_cumulative_counts("seen"), path, ["date"])
    table = CopyOnWriteTable(spark, path, COUNTS_SCHEMA, "date")
    merge_keys = [*SERIES_KEYS, "timestamp"]
    published = table.read().selectExpr(*merge_keys, "count AS old_count")
    changes = materialize(
        compute_cumulative_counts("due")
        .join(published, merge_keys, "left")
        .filter("count IS DISTINCT FROM old_count")
    )
    table.upsert(changes.drop("old_count"), merge_keys)
    return changes.selectExpr(
        *merge_keys,
        "if(old_count IS NULL, 'insert', 'update') AS action",
        "old_count",
        "count AS new_count",
    )


def series_catalog_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge observations into the `catalog` table one UTC arrival date at a time, and return one row per series."""
    output_dir = output_dir or create_scratch_dir(spark, "series_catalog_merge")
    arrival_dates = read_table(spark, input_dir, "observations").select(
        utc_date(F.unix_seconds("received_at"))
    )
    for (day,) in sorted(arrival_dates.distinct().collect()):
        merge_catalog_load(spark, input_dir, output_dir, day)
    return read_catalog(spark, output_dir)


def merge_catalog_load(
    spark: SparkSession, input_dir: str, output_dir: str, day: date
) -> DataFrame:
    """Merge the observations received on one UTC date into the `catalog` table.

    Each load writes one row per observed series to its own partition, and `read_catalog` merges the
    partitions on read. Loads can therefore run in any order and be rerun, even after more data has
    arrived. Loading a date already covered by `snapshot_catalog` invalidates that snapshot.
    """
    observations = scan_observations(
        _filter_by_date(
            read_table(spark, input_dir, "observations"), "received_at", day
        )
    )
    update_sql = "struct(ts, seq, if(kind = 'gauge', NULL, amount) AS amount, if(kind = 'gauge', reading, NULL) AS reading)"
    daily_load = (
        observations.drop("received_at")
        .distinct()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr(f"max({update_sql}) AS last"),
            F.expr("count(*) AS n_updates"),
        )
    )
    snapshot_date, _ = _get_current_snapshot(spark, output_dir)
    if snapshot_date and day <= snapshot_date:
        _get_snapshot_pointer(spark, output_dir).write_note("")
    write_partition(daily_load, f"{output_dir}/catalog", "load", day)
    return read_catalog(spark, output_dir)


def read_catalog(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one catalog row per series, merged across all loads."""
    return _merge_catalog_loads(spark, output_dir).selectExpr(
        *SERIES_KEYS,
        "first_ts",
        "last.ts AS last_ts",
        "n_updates",
        "last.seq AS last_seq",
        "last.amount AS last_amount",
        "last.reading AS last_reading",
    )


def snapshot_catalog(spark: SparkSession, output_dir: str, through: date) -> None:
    """Compact the loads up to and including `through` into a snapshot with one row per series.

    Readers then scan only the snapshot and later loads. Each snapshot builds on the previous one and
    becomes visible once fully written. Choose a date for which all data has arrived. This is a no-op
    if the current snapshot already covers the date.
    """
    snapshot_date, _ = _get_current_snapshot(spark, output_dir)
    if snapshot_date and through <= snapshot_date:
        return
    snapshot_name = f"{through}_{uuid.uuid4().hex}"
    write_table(
        _merge_catalog_loads(spark, output_dir, through),
        f"{output_dir}/catalog_snapshots/{snapshot_name}",
    )
    _get_snapshot_pointer(spark, output_dir).write_note(snapshot_name)


def _merge_catalog_loads(
    spark: SparkSession, output_dir: str, through: date | None = None
) -> DataFrame:
    """Merge the current snapshot and later loads into one row per series."""
    loads = read_or_empty(
        spark, f"{output_dir}/catalog", f"{CATALOG_SCHEMA}, load date"
    )
    if through:
        loads = loads.filter(f"load <= DATE '{through}'")
    snapshot_date, snapshot_name = _get_current_snapshot(spark, output_dir)
    if snapshot_date:
        snapshot = spark.read.schema(CATALOG_SCHEMA).parquet(
            f"{output_dir}/catalog_snapshots/{snapshot_name}"
        )
        loads = (
            loads.filter(f"load > DATE '{snapshot_date}'")
            .drop("load")
            .unionByName(snapshot)
        )
    return loads.groupBy(*SERIES_KEYS).agg(
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last) AS last"),
        F.expr("sum(n_updates) AS n_updates"),
    )


def _get_current_snapshot(
    spark: SparkSession, output_dir: str
) -> tuple[date | None, str]:
    """Return the current snapshot's last covered date and its name, or `(None, "")` if there is no snapshot."""
    pointer = _get_snapshot_pointer(spark, output_dir)
    snapshot_name = pointer.read_note() if pointer.exists() else ""
    return (
        date.fromisoformat(snapshot_name.split("_")[0]) if snapshot_name else None
    ), snapshot_name


def _get_snapshot_pointer(spark: SparkSession, output_dir: str) -> HadoopPath:
    return HadoopPath(spark, f"{output_dir}/catalog_snapshots/_CURRENT")


def latest_point_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the raw points into the `latest_points` table in arrival order, and return the table."""
    output_dir = output_dir or create_scratch_dir(spark, "latest_point_upsert")
    replay = Replay(
        spark,
        input_dir,
        create_scratch_dir(spark, "loads"),
        {"raw_points": arrival_order()},
        n_batches,
    )
    for batch_id in replay:
        latest_points = upsert_latest_points(
            replay.batch("raw_points", batch_id), f"{output_dir}/latest_points"
        )
    return latest_points


def upsert_latest_points(points: DataFrame, path: str) -> DataFrame:
    """Upsert points, keeping the latest per wire series by `(timestamp, point_id)` regardless of arrival order."""
    table = MergeOnReadTable(
        points.sparkSession,
        path,
        LATEST_POINTS_SCHEMA,
        WIRE_SERIES_KEYS,
        ["timestamp", "point_id"],
    )
    valid_points = filter_addressable_points(points).filter(has_known_type())
    # Deduplicate on the raw tag string first, so that far fewer tag strings need to be sorted.
    latest_per_tag_string = latest_per_key(
        valid_points.drop("step", "received_at"),
        ["endpoint", "metric", "tags"],
        ["timestamp", "point_id"],
    )
    table.append(latest_per_tag_string.withColumn("tag_set", tag_set(F.col("tags"))))
    return table.read()


def _filter_by_date(df: DataFrame, column: str, day: date) -> DataFrame:
    """Filter to one UTC date, using a range predicate that can be pushed down to the Parquet scan."""
    start_s = (day - _EPOCH).days * SECONDS_PER_DAY
    return df.filter(
        f"{column} >= timestamp_seconds({start_s}) AND {column} < timestamp_seconds({start_s + SECONDS_PER_DAY})"
    )
