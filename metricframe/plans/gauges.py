"""Analyses of raw gauge readings: time-weighted averages, saturation, value types, trends and correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
)
from metricframe.functions.json_text import parse_json_number, json_type
from metricframe.operators.correlation import GAUGE, find_correlated_groups
from metricframe.operators.observations import (
    get_latest_time_us,
    get_numeric_readings,
    scan_observations,
)
from metricframe.operators.ordered import OrderedGroups, last_before
from metricframe.operators.rows import explode_range, latest_per_key
from metricframe.sources.tables import read_table


def gauge_time_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each gauge's hourly mean, weighting each numeric value by the time until the next reading."""
    readings = scan_observations(
        read_table(spark, input_dir, "observations"), ["gauge"]
    ).select(
        *GAUGE,
        F.unix_micros("ts").alias("ts_us"),
        "seq",
        parse_json_number(F.col("reading")).alias("value"),
    )
    intervals = (
        OrderedGroups.of(readings, GAUGE, ["ts_us", "seq"])
        .fold(held=last_before(F.struct("ts_us", "value")))
        .rows.selectExpr(
            *GAUGE, "held.value", "held.ts_us AS from_us", "ts_us AS to_us"
        )
        .filter("value IS NOT NULL AND from_us < to_us")
    )
    hour_us = SECONDS_PER_HOUR * MICROS_PER_SECOND
    return (
        explode_range(
            intervals,
            "hour_us",
            f"from_us - pmod(from_us, {hour_us})",
            "to_us - 1",
            hour_us,
        )
        .selectExpr(
            "*",
            f"least(to_us, hour_us + {hour_us}) - greatest(from_us, hour_us) AS held_us",
        )
        .groupBy(*GAUGE, F.expr(f"hour_us div {MICROS_PER_SECOND} AS hour_start"))
        .agg(
            F.expr(f"sum(held_us) / {MICROS_PER_SECOND} AS covered_s"),
            F.expr("sum(value * held_us) / sum(held_us) AS mean_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def gauge_saturation(
    spark: SparkSession, input_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Find episodes in which the ratio of `<resource>.used` to `<resource>.max` stayed at or above `threshold`."""
    resource_gauges = read_table(spark, input_dir, "observations").filter(
        "endswith(name, '.used') OR endswith(name, '.max')"
    )
    readings = get_numeric_readings(resource_gauges).selectExpr(
        "source",
        "endswith(name, '.used') AS is_use",
        "left(name, length(name) - length(if(is_use, '.used', '.max'))) AS resource",
        "ts",
        "seq",
        "value",
    )

    def flag_saturated_usage(df: DataFrame) -> DataFrame:
        return df.filter("is_use").selectExpr(
            "*",
            "if(capacity > 0, value / capacity, NULL) AS ratio",
            f"coalesce(ratio >= {threshold}D, false) AS saturated",
        )

    # Key each episode by the previous unsaturated reading's seq, so it includes the unsaturated reading that ends it.
    usage = (
        OrderedGroups.of(readings, ["source", "resource"], ["ts", "seq"])
        .fold(capacity=last_before(F.expr("if(is_use, NULL, value)")))
        .transform(flag_saturated_usage)
        .fold(episode=last_before(F.expr("if(saturated, NULL, seq)")))
    )
    return (
        usage.rows.groupBy("source", "resource", "episode")
        .agg(
            F.expr("min_by(seq, struct(ts, seq)) AS first_seq"),
            F.expr("min(ts) AS started_at"),
            F.expr("max(if(saturated, NULL, ts)) AS ended_at"),
            F.expr("count_if(saturated) AS n_readings"),
            F.expr("max(ratio) AS peak_ratio"),
        )
        .filter("n_readings > 0")
        .drop("episode")
    )


def gauge_type_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each gauge's readings by JSON type to find values that a numeric-only receiver cannot chart."""
    gauges = read_table(spark, input_dir, "observations").filter("kind = 'gauge'")
    value_type = json_type(F.col("reading")).alias("value_type")
    return (
        gauges.select(
            *GAUGE, "seq", value_type, F.octet_length("reading").alias("size")
        )
        .distinct()
        .groupBy(*GAUGE, "value_type")
        .agg(F.expr("count(*) AS n_readings"), F.expr("bigint(max(size)) AS max_bytes"))
        .selectExpr(
            *GAUGE,
            "value_type",
            "n_readings",
            "n_readings / sum(n_readings) OVER (PARTITION BY source, name) AS share",
            "max_bytes",
        )
    )


def gauge_trend_forecast(
    spark: SparkSession,
    input_dir: str,
    ahead_s: int = SECONDS_PER_HOUR,
    min_readings: int = 10,
) -> DataFrame:
    """Fit a least-squares line per non-constant gauge and forecast `ahead_s` past its last reading, to detect leaks."""
    observations = read_table(spark, input_dir, "observations")
    # Integer microsecond offsets from a nearby origin are exact as doubles; fractional epoch seconds are not.
    origin_us = get_latest_time_us(observations)
    return (
        get_numeric_readings(observations)
        .distinct()
        .selectExpr("*", f"double(unix_micros(ts) - {origin_us}L) AS time")
        .groupBy(*GAUGE)
        .agg(
            F.expr("count(*) AS n_readings"),
            F.expr("min(ts) < max(ts) AND min(value) < max(value) AS varies"),
            F.expr("regr_slope(value, time) AS slope"),
            F.expr("try_divide(var_pop(time), var_pop(value)) AS variance_ratio"),
            F.expr("avg(value) AS mean_value"),
            F.expr(
                f"max(time) - avg(time) + {ahead_s * MICROS_PER_SECOND}L AS lead_us"
            ),
            F.expr(
                f"timestamp_micros(unix_micros(max(ts)) + {ahead_s * MICROS_PER_SECOND}L) AS forecast_at"
            ),
        )
        .filter(f"varies AND n_readings >= {min_readings}")
        .selectExpr(
            *GAUGE,
            "n_readings",
            f"slope * {MICROS_PER_SECOND} AS slope_per_s",
            "least(slope * slope * variance_ratio, 1D) AS r_squared",
            "forecast_at",
            "mean_value + slope * lead_us AS forecast",
        )
    )


def redundant_gauge_groups(
    spark: SparkSession,
    input_dir: str,
    min_minutes: int = 10,
    min_correlation: float = 0.9,
) -> DataFrame:
    """Group each source's gauges whose per-minute values are correlated, directly or transitively."""
    readings = get_numeric_readings(read_table(spark, input_dir, "observations"))
    readings = readings.withColumn(
        "minute", floor_div(F.unix_seconds("ts"), SECONDS_PER_MINUTE)
    )
    latest_per_minute = latest_per_key(readings, [*GAUGE, "minute"], ["ts", "seq"])
    return find_correlated_groups(latest_per_minute, min_minutes, min_correlation)
