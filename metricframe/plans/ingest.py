"""Jobs that ingest raw logs and profile the incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import next_tick
from metricframe.functions.json_text import is_json
from metricframe.operators import observations
from metricframe.operators.distributions import (
    nearest_rank_sql,
    compute_order_statistics,
)
from metricframe.operators.ordered import OrderedGroups, max_before
from metricframe.operators.payloads import decode_payloads
from metricframe.operators.sketches import find_frequent_keys
from metricframe.operators.skew import estimate_num_tasks
from metricframe.sources.outputs import replace_table, with_date_column, write_table
from metricframe.sources.scratch import materialize, create_scratch_dir
from metricframe.sources.tables import read_validated_table, read_table


def scan_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated valid updates: those with a known kind, a timestamp and, except for gauges, an amount."""
    return (
        observations.scan_observations(read_table(spark, input_dir, "observations"))
        .drop("received_at")
        .distinct()
    )


def ingest_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the raw log, and return row counts per source and outcome.

    Valid rows overwrite the `observations` table, partitioned by kind and UTC date. Rejected rows go to
    `quarantine` with their `outcome`; a row's duplicates are collapsed into one record and counted in `n_rows`.
    """
    raw = read_validated_table(spark, input_dir, "observations")
    output_dir = output_dir or create_scratch_dir(spark, "ingest_observations")
    kind, reading = F.col("kind"), F.col("reading")
    rejection_reason = (
        F.when(kind.isNull() | ~kind.isin(*observations.KINDS), "bad_kind")
        .when(F.col("ts").isNull(), "no_ts")
        .when((kind != "gauge") & F.col("amount").isNull(), "no_amount")
        .when(
            (kind == "gauge") & reading.isNotNull() & ~is_json(reading), "bad_reading"
        )
    )
    # Nearly every row is its own group, so the partition count must scale with the size of the log.
    repartitioned = raw.repartition(
        estimate_num_tasks(spark, raw.count()), *raw.columns
    )
    checked = materialize(
        repartitioned.groupBy(*raw.columns)
        .count()
        .withColumn("defect", rejection_reason)
    )
    valid = with_date_column(
        checked.filter("defect IS NULL").select(*raw.columns), F.unix_seconds("ts")
    )
    rejections = checked.selectExpr(
        *raw.columns, "stack(2, defect, 1L, 'repeat', count - 1) AS (outcome, n_rows)"
    )

    stored = replace_table(valid, f"{output_dir}/observations", ["kind", "date"])
    quarantined = replace_table(
        rejections.filter("outcome IS NOT NULL AND n_rows > 0"),
        f"{output_dir}/quarantine",
    )
    return (
        stored.selectExpr("source", "kind AS outcome", "ts", "1L AS n_rows")
        .unionByName(quarantined.select("source", "outcome", "ts", "n_rows"))
        .groupBy("source", "outcome")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def ingest_payloads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode spooled payload bodies into the `points` table, writing undecodable records to `quarantine`."""
    output_dir = output_dir or create_scratch_dir(spark, "ingest_payloads")
    bodies = (
        read_table(spark, input_dir, "payloads").select("payload_id", "body").distinct()
    )
    decoded = decode_payloads(bodies)
    undecodable = decoded.filter("problem IS NOT NULL").select(
        "payload_id", "position", "problem", "undecoded"
    )
    write_table(undecodable, f"{output_dir}/quarantine")
    fields = [
        "endpoint",
        "metric",
        "timestamp",
        "step",
        "value",
        "value_type",
        "counter_type",
        "tags",
    ]
    points = decoded.filter("problem IS NULL").select("payload_id", "position", *fields)
    return write_table(points, f"{output_dir}/points")


def arrival_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure arrival lag and out-of-order rows per source, to help choose a stream's allowed lateness."""
    timestamped = read_table(spark, input_dir, "observations").filter("ts IS NOT NULL")
    events = timestamped.select("source", "received_at", "ts", "seq")
    lag_stats = compute_order_statistics(
        events.selectExpr(
            "source", "seq", "unix_micros(received_at) - unix_micros(ts) AS lag"
        ),
        ["source"],
        "lag",
        {
            "median_lag_us": nearest_rank_sql(50),
            "p99_lag_us": nearest_rank_sql(99),
            "max_lag_us": nearest_rank_sql(100),
        },
    )
    # Ties on received_at are ordered by ts, so any preceding row with a later ts was received strictly earlier.
    arrivals = OrderedGroups.of(events, ["source"], ["received_at", "ts", "seq"]).fold(
        newest=max_before(F.col("ts"))
    )
    late_counts = arrivals.rows.groupBy("source").agg(
        F.count_if(F.unix_seconds("received_at") >= next_tick("ts")).alias(
            "n_missed_tick"
        ),
        F.expr("count_if(newest > ts) AS n_out_of_order"),
    )
    return lag_stats.withColumnRenamed("n_samples", "n_rows").join(
        late_counts, "source"
    )


def heavy_series(
    spark: SparkSession, input_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Find heavy hitters: series with at least `min_share` of the log's rows, including duplicate and invalid rows."""
    return find_frequent_keys(
        read_table(spark, input_dir, "observations"), ["source", "name"], min_share
    )
