"""Cross-process aggregations that cannot be derived from a single process's reports.

A process's application is taken from its lexicographically smallest metric name. Metrics are matched across
processes on `short_name`, the metric name without the process identity.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import SECONDS_PER_MINUTE, bucket_start, next_tick
from metricframe.functions.json_text import parse_json_number
from metricframe.functions.units import convert_duration
from metricframe.operators.clustering import k_means
from metricframe.operators.distributions import quantiles
from metricframe.operators.identity import with_identity
from metricframe.operators.observations import (
    KINDS,
    amounts,
    last_tick,
    scan_observations,
)
from metricframe.operators.rows import (
    explode_range,
    latest_per_key,
    compute_running_totals,
)
from metricframe.operators.schedules import SNAPSHOT_SECONDS
from metricframe.operators.skew import LookupTable
from metricframe.sources.scratch import materialize
from metricframe.sources.tables import read_table

METRIC_KEYS = ("application", "short_name")


def application_counter_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-minute running totals of each counter across an application's processes, including terminated ones."""
    observations = read_table(spark, input_dir, "observations")
    per_series = (
        amounts(observations, ["counter"])
        .distinct()
        .groupBy("source", "name", next_tick("ts").alias("tick"))
        .agg(F.expr("sum(CAST(amount AS decimal(38, 0))) AS delta"))
    )
    increments = (
        with_identity(per_series, observations, identified_only=True)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY source, short_name ORDER BY tick) = 1 AS joins",
        )
        .groupBy(*METRIC_KEYS, "tick")
        .agg(
            F.expr("sum(delta) AS total"),
            F.expr("sum(delta) AS delta"),
            F.expr("count_if(joins) AS n_sources"),
        )
    )
    totals = compute_running_totals(
        increments,
        METRIC_KEYS,
        ["total", "n_sources"],
        last_tick(observations),
        SECONDS_PER_MINUTE,
    )
    return totals.selectExpr(
        *METRIC_KEYS,
        "timestamp",
        "total",
        "if(timestamp = tick, delta, 0) AS delta",
        "n_sources",
    )


def application_gauge_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the latest numeric values of each gauge per application and minute.

    Readings expire after five minutes, so terminated processes drop out of the rollup.
    """
    observations = read_table(spark, input_dir, "observations")
    readings = scan_observations(observations, ["gauge"]).select(
        "source", "name", next_tick("ts").alias("tick"), "ts", "seq", "reading"
    )
    latest_values = (
        latest_per_key(readings, ["source", "name", "tick"], ["ts", "seq"])
        .select(
            "source", "name", "tick", parse_json_number(F.col("reading")).alias("value")
        )
        .selectExpr(
            "*",
            "lead(tick) OVER (PARTITION BY source, name ORDER BY tick) AS next_tick",
        )
        .filter("value IS NOT NULL")
    )
    valid_until = f"least(next_tick - 1, tick + {SNAPSHOT_SECONDS - 1}, {last_tick(observations)})"
    identified_values = with_identity(latest_values, observations, identified_only=True)
    return (
        explode_range(
            identified_values, "timestamp", "tick", valid_until, SECONDS_PER_MINUTE
        )
        .groupBy(*METRIC_KEYS, "timestamp")
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("sum(value) AS sum_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
        )
    )


def application_timer_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact latency quantiles, in seconds, per application, timer and five-minute tumbling window."""
    observations = read_table(spark, input_dir, "observations")
    samples = with_identity(
        amounts(observations, ["timer"]), observations, identified_only=True
    ).select(
        *METRIC_KEYS,
        bucket_start("ts", SNAPSHOT_SECONDS).alias("window_start"),
        "source",
        "seq",
        "amount",
    )
    window_keys = [*METRIC_KEYS, "window_start"]
    quantile_names = ["median", "p95", "p99"]
    window_stats = quantiles(
        samples,
        window_keys,
        "amount",
        quantile_names,
        ["max(amount) AS max", "count(DISTINCT source) AS n_sources"],
    )
    return window_stats.select(
        *window_keys,
        "n_samples",
        "n_sources",
        *(
            convert_duration(F.col(name)).alias(name)
            for name in (*quantile_names, "max")
        ),
    )


def straggler_executors(
    spark: SparkSession, input_dir: str, min_peers: int = 3, max_slowdown: float = 2.0
) -> DataFrame:
    """Compare each executor's mean duration per timer with the median of its peers, and flag stragglers."""
    observations = read_table(spark, input_dir, "observations")
    per_series = (
        amounts(observations, ["timer"])
        .drop("ts")
        .distinct()
        .groupBy("source", "name")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(CAST(amount AS decimal(28, 0))) AS nanos"),
        )
    )
    means = materialize(
        with_identity(per_series, observations, identified_only=True)
        .filter("executor != 'driver'")
        .groupBy(*METRIC_KEYS, "source", "executor")
        .agg(
            F.expr("sum(n) AS n_samples"),
            convert_duration(F.expr("double(sum(nanos)) / sum(n)")).alias("mean_s"),
        )
    )
    medians = quantiles(
        means.select(*METRIC_KEYS, "source", "mean_s"),
        METRIC_KEYS,
        "mean_s",
        ["median"],
    )
    peer_medians = medians.filter(F.col("n_samples") >= min_peers).selectExpr(
        *METRIC_KEYS, "median AS peer_median_s"
    )
    return (
        LookupTable(peer_medians, METRIC_KEYS)
        .attach(means)
        .selectExpr(
            "*",
            "if(peer_median_s > 0, mean_s / peer_median_s, NULL) AS slowdown",
            f"coalesce(slowdown > {max_slowdown}D, false) AS straggler",
        )
    )


def source_clusters(
    spark: SparkSession, input_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster processes into workload types with k-means, using each metric kind's share of updates as features."""
    updates = (
        scan_observations(read_table(spark, input_dir, "observations"))
        .select("source", "kind", "seq")
        .distinct()
    )
    features = updates.groupBy("source").agg(
        *(
            F.expr(f"count_if(kind = '{kind}') / count(*) AS {kind}_share")
            for kind in KINDS
        )
    )
    return k_means(
        materialize(features), [f"{kind}_share" for kind in KINDS], n_clusters
    )
