"""Exact, approximate and reservoir-sampled distributions of histogram and timer samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    bucket_start,
    next_tick,
)
from metricframe.functions.units import convert_duration
from metricframe.operators.distributions import QUANTILES, describe_groups, quantiles
from metricframe.operators.identity import with_identity
from metricframe.operators.observations import (
    SAMPLED_KINDS,
    SERIES_KEYS,
    amounts,
    last_tick,
)
from metricframe.operators.reporter import convert_units
from metricframe.operators.rows import explode_range
from metricframe.operators.sampling import (
    RESERVOIR_DECAY,
    RESERVOIR_SIZE,
    compute_decaying_snapshots,
    uniform_sample,
)
from metricframe.operators.schedules import SNAPSHOT_SECONDS
from metricframe.operators.sketches import (
    build_log_histograms,
    compute_merged_quantiles,
)
from metricframe.sources.outputs import with_date_column, write_table
from metricframe.sources.scratch import create_scratch_dir
from metricframe.sources.tables import read_table


def lifetime_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact distribution of each histogram and timer over its full history. Timers are in seconds."""
    samples_df = amounts(
        read_table(spark, input_dir, "observations"), SAMPLED_KINDS
    ).drop("ts")
    return convert_units(describe_groups(samples_df, SERIES_KEYS, "amount"))


def slowest_timers(spark: SparkSession, input_dir: str, top_n: int = 10) -> DataFrame:
    """Return each hour's `top_n` timers across all sources, ranked by 99th percentile duration in seconds."""
    samples_df = amounts(
        read_table(spark, input_dir, "observations"), ["timer"]
    ).select(
        bucket_start("ts", SECONDS_PER_HOUR).alias("hour_start"),
        "source",
        "name",
        "seq",
        "amount",
    )
    # Spark pushes the rank limit below the window's shuffle, so each task emits only its top rows per hour.
    return (
        quantiles(samples_df, ["hour_start", "source", "name"], "amount", ["p99"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY hour_start ORDER BY p99 DESC, source, name) AS place",
        )
        .filter(F.col("place") <= top_n)
        .select(
            "hour_start",
            "place",
            "source",
            "name",
            "n_samples",
            convert_duration(F.col("p99")).alias("p99"),
        )
    )


def timer_anomalies(
    spark: SparkSession, input_dir: str, min_minutes: int = 10, min_score: float = 6.0
) -> DataFrame:
    """Find minutes where a timer's mean is more than `min_score` median absolute deviations above its baseline.

    The baseline is the median of the timer's per-minute means.
    """
    series_window = "OVER (PARTITION BY source, name)"
    mean_nanos = F.expr("double(sum(CAST(amount AS decimal(28, 0)))) / count(*)")
    # Aggregate first so the window functions process one row per minute, regardless of the sample count.
    return (
        amounts(read_table(spark, input_dir, "observations"), ["timer"])
        .distinct()
        .groupBy(
            "source",
            "name",
            bucket_start("ts", SECONDS_PER_MINUTE).alias("minute_start"),
        )
        .agg(
            F.expr("count(*) AS n_samples"),
            convert_duration(mean_nanos).alias("mean_s"),
        )
        .selectExpr(
            "*",
            f"count(*) {series_window} AS n_minutes",
            f"percentile(mean_s, 0.5) {series_window} AS baseline_s",
        )
        .filter(F.col("n_minutes") >= min_minutes)
        .selectExpr(
            "*",
            f"percentile(abs(mean_s - baseline_s), 0.5) {series_window} AS spread_s",
        )
        .selectExpr("*", "try_divide(mean_s - baseline_s, spread_s) AS score")
        .filter(F.col("score") > min_score)
        .drop("n_minutes")
    )


def approx_snapshot_quantiles(
    spark: SparkSession, input_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate per-minute snapshot quantiles with a bounded-size sketch, to a rank error of 1 / `accuracy`."""
    observations_df = read_table(spark, input_dir, "observations")
    samples_df = (
        amounts(observations_df, SAMPLED_KINDS)
        .distinct()
        .withColumn("tick", next_tick("ts"))
    )
    range_end_expr = (
        f"least(tick + {SNAPSHOT_SECONDS - 1}, {last_tick(observations_df)})"
    )
    levels = [per_mille / 1000 for per_mille in QUANTILES.values()]
    return (
        explode_range(
            samples_df, "timestamp", "tick", range_end_expr, SECONDS_PER_MINUTE
        )
        .groupBy(*SERIES_KEYS, "timestamp")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.percentile_approx(F.expr("double(amount)"), levels, accuracy).alias("q"),
        )
        .selectExpr(
            *SERIES_KEYS,
            "timestamp",
            "n_samples",
            *(f"q[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def quantile_summary_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly timer sketches to the `summaries` table, then compute daily quantiles from that table alone."""
    output_dir = output_dir or create_scratch_dir(spark, "quantile_summary_rollup")
    observations_df = read_table(spark, input_dir, "observations")
    samples_df = (
        amounts(observations_df, ["timer"])
        .distinct()
        .withColumn("hour_start", bucket_start("ts", SECONDS_PER_HOUR))
    )
    summaries_df = with_identity(
        build_log_histograms(samples_df, ["source", "name", "hour_start"], "amount"),
        observations_df,
    )
    return daily_quantiles(
        write_table(
            with_date_column(summaries_df, "hour_start"),
            f"{output_dir}/summaries",
            ["date"],
        )
    )


def daily_quantiles(summaries_df: DataFrame) -> DataFrame:
    """Estimate quantiles per timer name and UTC day across all sources, in seconds and within 1% relative error."""
    keys = ["short_name", "day"]
    quantile_names = ["median", "p95", "p99"]
    summaries_df = summaries_df.withColumnRenamed("date", "day")
    series_counts_df = summaries_df.groupBy(*keys).agg(
        F.count_distinct("source", "name").alias("n_series")
    )
    return (
        compute_merged_quantiles(summaries_df, keys, quantile_names)
        .join(series_counts_df, keys)
        .select(
            *keys,
            "n_samples",
            "n_series",
            *(convert_duration(F.col(name)).alias(name) for name in quantile_names),
        )
    )


def reservoir_sample(
    spark: SparkSession, input_dir: str, size: int = RESERVOIR_SIZE
) -> DataFrame:
    """Draw a uniform sample of at most `size` rows per histogram and timer to represent its full history."""
    samples_df = amounts(read_table(spark, input_dir, "observations"), SAMPLED_KINDS)
    return uniform_sample(samples_df, size).select(
        "seq", *SERIES_KEYS, "ts", "amount", "n_total"
    )


def decaying_reservoir_report(
    spark: SparkSession,
    input_dir: str,
    size: int = RESERVOIR_SIZE,
    decay: float = RESERVOIR_DECAY,
) -> DataFrame:
    """Compute per-minute histogram and timer snapshots from a fixed-size reservoir biased towards recent rows.

    This mirrors what a process reports from its in-memory reservoir. Timers are in seconds.
    """
    observations_df = read_table(spark, input_dir, "observations")
    samples_df = amounts(observations_df, SAMPLED_KINDS)
    return convert_units(
        compute_decaying_snapshots(
            samples_df, last_tick(observations_df), SECONDS_PER_MINUTE, size, decay
        )
    )
