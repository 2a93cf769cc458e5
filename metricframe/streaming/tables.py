"""Streaming jobs that maintain tables incrementally. These jobs never drop late data."""

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricframe.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from metricframe.operators.observations import (
    is_usable,
    get_time_bounds_us,
    scan_observations,
)
from metricframe.operators.ordered import last_before
from metricframe.operators.points import (
    POINT_SERIES_KEYS,
    filter_addressable_points,
    get_numeric_points,
    order_series_by_time,
    with_counter_rate,
)
from metricframe.operators.rows import union_all
from metricframe.operators.skew import LookupTable, estimate_num_tasks
from metricframe.operators.statistics import drop_empty_gauges, with_gauge_value
from metricframe.operators.time_ranges import find_covering_ranges, matches_any_range
from metricframe.sources.files import HadoopPath
from metricframe.sources.outputs import (
    MergeOnReadTable,
    read_or_empty,
    with_date_column,
    write_partition,
)
from metricframe.sources.replay import DEFAULT_BATCHES, Replay, arrival_order
from metricframe.sources.scratch import materialize, create_scratch_dir
from metricframe.streaming.lifecycle import (
    CONTINUOUS_TRIGGER,
    DEFAULT_DELAY_S,
    Trigger,
    run_replay,
    start_foreach_batch,
)

ROUTES = ("on_time", "late", "rejected")
GAUGES_SCHEMA = "source string, name string, ts timestamp, seq bigint, reading string"
COUNTER_POINT_SCHEMA = "source string, endpoint string, metric string, tags string, timestamp bigint, value double, point_id bigint"
SPEEDS_SCHEMA = (
    f"{COUNTER_POINT_SCHEMA}, speed double, previous struct<timestamp: bigint, value: double, point_id: bigint>, "
    "batch_id bigint"
)
_POINT_ORDER = ("timestamp", "point_id")
_NOTHING_RECEIVED = -(2**63)


def start_ingest(
    observations: DataFrame,
    output_dir: str,
    delay_s: int = DEFAULT_DELAY_S,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Deduplicate observations and route them to `on_time` (partitioned by kind and UTC date), `late` or `rejected`.

    Duplicates share the same `received_at`, so each batch records the high-water mark of that column
    and deduplicates only against earlier batches that overlap its time range.
    """
    route = F.when(~F.coalesce(is_usable(), F.lit(False)), "rejected").otherwise(
        F.expr(
            f"if(unix_micros(received_at) - unix_micros(ts) > {delay_s * MICROS_PER_SECOND}, 'late', 'on_time')"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.repartition(
            estimate_num_tasks(batch_df.sparkSession, batch_df.count()), "seq"
        ).distinct()
        overlapping_ids = _track_overlapping_batches(
            batch_df, batch_id, f"{output_dir}/received_until"
        )
        if partition_paths := [
            f"{output_dir}/{name}/batch={prior_id}"
            for prior_id in overlapping_ids
            for name in ROUTES
        ]:
            existing_df = batch_df.sparkSession.read.schema("seq bigint").parquet(
                *partition_paths, recursiveFileLookup=True
            )
            deduped_df = deduped_df.join(existing_df, "seq", "left_anti")
        deduped_df = materialize(
            deduped_df.select(*batch_df.columns, route.alias("route"))
        )

        on_time_df, late_df, rejected_df = (
            deduped_df.filter(F.col("route") == name).drop("route") for name in ROUTES
        )
        dated_df = with_date_column(on_time_df, F.unix_seconds("ts"))
        write_partition(
            dated_df, f"{output_dir}/on_time", "batch", batch_id, ["kind", "date"]
        )
        write_partition(late_df, f"{output_dir}/late", "batch", batch_id)
        write_partition(rejected_df, f"{output_dir}/rejected", "batch", batch_id)

    return start_foreach_batch(observations, output_dir, process_batch, trigger)


def start_latest_gauges(
    observations: DataFrame, output_dir: str, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Upsert each gauge's latest reading into the `gauges` table. Query it with `read_current_gauges`.

    Empty collections are kept as tombstones, so an older reading that arrives late cannot replace them.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _gauges_table(batch_df.sparkSession, output_dir).append(batch_df)

    readings_df = scan_observations(observations, ["gauge"]).select(
        "source", "name", "ts", "seq", "reading"
    )
    return start_foreach_batch(readings_df, output_dir, process_batch, trigger)


def read_current_gauges(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current value of each gauge, excluding gauges that hold an empty collection."""
    return with_gauge_value(drop_empty_gauges(_gauges_table(spark, output_dir).read()))


def start_counter_speed(
    points: DataFrame, output_dir: str, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Maintain each COUNTER point's rate of change in the `speeds` table. Query it with `read_current_speeds`.

    A late point also updates its successor's rate. Each row stores the previous point, so a batch reads only
    rows whose interval overlaps its time ranges. The `oldest` and `newest` tables hold the first and last point
    of each series.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        speeds_table = _speeds_table(spark, output_dir)
        newest_table = MergeOnReadTable(
            spark,
            f"{output_dir}/newest",
            COUNTER_POINT_SCHEMA,
            POINT_SERIES_KEYS,
            _POINT_ORDER,
        )
        oldest_table_args = (
            f"{COUNTER_POINT_SCHEMA}, age bigint",
            POINT_SERIES_KEYS,
            ["age", "point_id"],
        )
        oldest_table = MergeOnReadTable(
            spark, f"{output_dir}/oldest", *oldest_table_args
        )
        affected_ranges = find_covering_ranges(batch_df, "timestamp", SECONDS_PER_HOUR)
        overlaps_batch = matches_any_range(
            affected_ranges,
            lambda start_s, end_s: F.expr(
                f"timestamp >= {start_s} AND previous.timestamp <= {end_s}"
            ),
        )
        explode_points_expr = (
            "inline(array(struct(timestamp, value, point_id), previous))"
        )
        boundary_points_df = newest_table.read().unionByName(
            oldest_table.read().drop("age")
        )
        candidates_df = (
            speeds_table.read(overlaps_batch)
            .selectExpr(*POINT_SERIES_KEYS, explode_points_expr)
            .unionByName(boundary_points_df)
        )
        existing_df = LookupTable(
            batch_df.select(*POINT_SERIES_KEYS).distinct(), POINT_SERIES_KEYS
        ).attach(candidates_df, how="left_semi")

        combined_df = existing_df.selectExpr("*", "false AS is_new").unionByName(
            batch_df.selectExpr("*", "true AS is_new")
        )
        ordered_points = order_series_by_time(
            materialize(combined_df), ties=["is_new"]
        ).fold(
            follows_new=last_before(F.col("is_new")),
            previous=last_before(F.struct("timestamp", "value", "point_id")),
        )
        updates_df = materialize(
            with_counter_rate(ordered_points).filter("is_new OR follows_new")
        )
        speeds_table.append(updates_df.selectExpr("*", f"{batch_id}L AS batch_id"))
        newest_table.append(batch_df)
        oldest_table.append(
            updates_df.filter("previous IS NULL").withColumn("age", -F.col("timestamp"))
        )

    return start_foreach_batch(
        get_numeric_points(filter_addressable_points(points), "COUNTER"),
        output_dir,
        process_batch,
        trigger,
    )


def read_current_speeds(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the value and rate of change (`speed`) of every COUNTER point processed so far."""
    return (
        _speeds_table(spark, output_dir)
        .read()
        .select(*POINT_SERIES_KEYS, "timestamp", "value", "speed")
    )


def stream_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay observations in arrival order through `start_ingest` and summarize the output by source and route."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_ingest")
    replay = Replay(
        spark, input_dir, output_dir, {"observations": arrival_order()}, n_batches
    )
    run_replay(replay, partial(start_ingest, replay.stream("observations"), output_dir))
    schema = "source string, received_at timestamp"
    ingested_df = union_all(
        read_or_empty(spark, f"{output_dir}/{name}", schema).withColumn(
            "route", F.lit(name)
        )
        for name in ROUTES
    )
    return ingested_df.groupBy("source", "route").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(received_at) AS first_received"),
        F.expr("max(received_at) AS last_received"),
    )


def stream_latest_gauges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay observations in arrival order through `start_latest_gauges` and return each gauge's final value."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_latest_gauges")
    replay = Replay(
        spark, input_dir, output_dir, {"observations": arrival_order()}, n_batches
    )
    run_replay(
        replay, partial(start_latest_gauges, replay.stream("observations"), output_dir)
    )
    return read_current_gauges(spark, output_dir)


def stream_counter_speed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay raw points in arrival order through `start_counter_speed` and return the final rates."""
    output_dir = output_dir or create_scratch_dir(spark, "stream_counter_speed")
    replay = Replay(
        spark, input_dir, output_dir, {"raw_points": arrival_order()}, n_batches
    )
    run_replay(
        replay, partial(start_counter_speed, replay.stream("raw_points"), output_dir)
    )
    return read_current_speeds(spark, output_dir)


def _track_overlapping_batches(
    batch_df: DataFrame, batch_id: int, state_dir: str
) -> list[int]:
    """Record the `received_at` high-water mark and return the IDs of earlier batches that may overlap this one."""

    def read_high_water_mark(prior_id: int) -> int:
        return int(
            HadoopPath(batch_df.sparkSession, f"{state_dir}/{prior_id}").read_note()
        )

    min_us, max_us = get_time_bounds_us(batch_df, "received_at")
    prev_high_water_us = (
        read_high_water_mark(batch_id - 1) if batch_id else _NOTHING_RECEIVED
    )
    high_water_us = (
        prev_high_water_us if max_us is None else max(prev_high_water_us, max_us)
    )
    HadoopPath(batch_df.sparkSession, f"{state_dir}/{batch_id}").write_note(
        str(high_water_us)
    )
    if min_us is None:
        return []
    return list(
        takewhile(
            lambda prior_id: read_high_water_mark(prior_id) >= min_us,
            reversed(range(batch_id)),
        )
    )


def _gauges_table(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, f"{output_dir}/gauges", GAUGES_SCHEMA, ["source", "name"], ["ts", "seq"]
    )


def _speeds_table(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        f"{output_dir}/speeds",
        SPEEDS_SCHEMA,
        ["timestamp", *POINT_SERIES_KEYS],
        ["batch_id"],
    )
