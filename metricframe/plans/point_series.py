"""Time series jobs on raw points: rollups, gap detection and reporting interval checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_to_bucket,
    is_epoch_seconds,
)
from metricframe.functions.tags import parse_tags
from metricframe.operators.ordered import OrderedGroups, last_before
from metricframe.operators.points import (
    POINT_SERIES_KEYS,
    filter_addressable_points,
    get_numeric_points,
    order_series_by_time,
)
from metricframe.sources.outputs import replace_table, with_date_column
from metricframe.sources.scratch import create_scratch_dir
from metricframe.sources.tables import read_table

RESOLUTIONS = (5 * SECONDS_PER_MINUTE, SECONDS_PER_HOUR)
ALL_HOURS = -1
# 2^14 HyperLogLog registers give a standard error of 0.8%.
CARDINALITY_PRECISION = 14


def downsample_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample GAUGE series to five-minute and hourly rows in `rollups`, partitioned by resolution and UTC date."""
    output_dir = output_dir or create_scratch_dir(spark, "downsample_points")
    gauges = order_series_by_time(
        get_numeric_points(_read_addressable_points(spark, input_dir), "GAUGE")
    ).rows
    rollups = (
        gauges.withColumn("resolution", F.explode(F.lit(list(RESOLUTIONS))))
        .groupBy(
            *POINT_SERIES_KEYS,
            "resolution",
            floor_to_bucket(F.col("timestamp"), F.col("resolution")).alias(
                "bucket_start"
            ),
        )
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("max_by(value, timestamp) AS last_value"),
        )
    )
    stored_rollups = replace_table(
        with_date_column(rollups, "bucket_start"),
        f"{output_dir}/rollups",
        ["resolution", "date"],
    )
    return stored_rollups.drop("date")


def counter_increase(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the hourly increase of each COUNTER series, treating a decrease as a counter reset to zero."""
    counters = order_series_by_time(
        get_numeric_points(_read_addressable_points(spark, input_dir), "COUNTER")
    )
    return (
        counters.fold(previous=last_before(F.col("value")))
        .rows.groupBy(*POINT_SERIES_KEYS, _hour_start())
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("count_if(value < previous) AS n_resets"),
            F.expr(
                "coalesce(sum(if(value < previous, value, value - previous)), 0) AS increase"
            ),
        )
    )


def tag_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each GAUGE metric across endpoints, by tag and hour."""
    points = read_table(spark, input_dir, "raw_points").filter(
        "metric IS NOT NULL AND contains(tags, '=')"
    )
    gauges = (
        get_numeric_points(points.filter(is_epoch_seconds(F.col("timestamp"))), "GAUGE")
        .drop("source")
        .distinct()
    )
    # Pre-aggregate so that each tag string is parsed once per endpoint and hour instead of once per point.
    per_endpoint = gauges.groupBy("metric", "endpoint", "tags", _hour_start()).agg(
        F.expr("count(*) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(value) AS total"),
    )
    return (
        per_endpoint.select(
            "*",
            F.explode(parse_tags(F.col("tags"), bare_keys=False)).alias(
                "tag_key", "tag_value"
            ),
        )
        .groupBy("metric", "tag_key", "tag_value", "hour_start")
        .agg(
            F.expr("sum(n) AS n_points"),
            F.expr("count(DISTINCT endpoint) AS n_endpoints"),
            F.expr("min(low) AS min_value"),
            F.expr("max(high) AS max_value"),
            F.expr("sum(total) / sum(n) AS mean_value"),
        )
    )


def point_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps where a series is missing at least one point, based on its declared step."""
    points = _read_addressable_points(spark, input_dir).select(
        *POINT_SERIES_KEYS, "point_id", "timestamp", "step"
    )
    with_previous = (
        order_series_by_time(points)
        .fold(previous=last_before(F.struct("timestamp", "step")))
        .rows
    )
    return (
        with_previous.selectExpr(
            *POINT_SERIES_KEYS,
            "previous.timestamp AS gap_start",
            "timestamp AS gap_end",
            "previous.step",
        )
        .filter("step > 0 AND gap_end - gap_start >= 2L * step")
        .selectExpr("*", "(gap_end - gap_start) div step - 1 AS n_missing")
    )


def step_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each source's most common declared step with its most common observed reporting interval.

    Detects steps that are unset or given in minutes instead of seconds.
    """
    points = read_table(spark, input_dir, "raw_points").filter(
        is_epoch_seconds(F.col("timestamp"))
    )
    report_times = OrderedGroups.of(
        points.select("source", "timestamp").distinct(), ["source"], ["timestamp"]
    )
    observed_steps = (
        report_times.fold(previous=last_before(F.col("timestamp")))
        .rows.filter("previous IS NOT NULL")
        .groupBy("source", F.expr("timestamp - previous AS distance"))
        .count()
        .groupBy("source")
        .agg(
            F.expr("sum(count) + 1 AS n_reports"),
            F.expr("min_by(distance, struct(-count, distance)) AS observed_step"),
        )
    )
    declared_steps = (
        points.groupBy("source", F.expr("coalesce(step, 0) AS step"))
        .agg(F.expr("count(DISTINCT point_id) AS count"))
        .groupBy("source")
        .agg(F.expr("min_by(step, struct(-count, step)) AS declared_step"))
    )
    return observed_steps.join(declared_steps, "source").selectExpr(
        "*",
        f"""CASE WHEN declared_step <= 0 THEN 'unset'
                 WHEN 10 * abs(observed_step - declared_step) <= observed_step THEN 'ok'
                 WHEN 10 * abs(observed_step - {SECONDS_PER_MINUTE}L * declared_step) <= observed_step THEN 'minutes'
                 ELSE 'mismatch' END AS verdict""",
    )


def approx_series_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct wire series and endpoints per metric and hour, plus an overall row with `hour_start` = -1."""
    hourly_sketches = (
        _read_addressable_points(spark, input_dir)
        .groupBy("metric", _hour_start())
        .agg(
            F.hll_sketch_agg(
                F.xxhash64("endpoint", "tags"), CARDINALITY_PRECISION
            ).alias("series"),
            F.hll_sketch_agg(F.xxhash64("endpoint"), CARDINALITY_PRECISION).alias(
                "endpoints"
            ),
        )
    )
    return (
        hourly_sketches.withColumn(
            "hour_start", F.expr(f"explode(array(hour_start, {ALL_HOURS}))")
        )
        .groupBy("metric", "hour_start")
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(series)) AS approx_series"),
            F.expr("hll_sketch_estimate(hll_union_agg(endpoints)) AS approx_endpoints"),
        )
    )


def _read_addressable_points(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_addressable_points(read_table(spark, input_dir, "raw_points"))


def _hour_start() -> Column:
    return floor_to_bucket(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start")
