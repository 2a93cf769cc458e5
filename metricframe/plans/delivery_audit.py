"""Audits of agent health and data loss, based on historical delivery receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import SECONDS_PER_HOUR, bucket_start
from metricframe.operators import failure_model
from metricframe.operators.delivery import FAILED_CONDITION, get_failed_attempts
from metricframe.operators.distributions import (
    nearest_rank_sql,
    compute_order_statistics,
)
from metricframe.operators.ordered import OrderedGroups, last_before
from metricframe.operators.payloads import extract_payload_metrics
from metricframe.operators.skew import LookupTable, join_distinct
from metricframe.sources.outputs import write_table
from metricframe.sources.scratch import create_scratch_dir
from metricframe.sources.tables import read_table

PAYLOAD_STATES = ("unsent", "failed", "delivered", "doubled")


def delivery_failures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each failed attempt to its payload's report metadata and write the result to the `failures` table."""
    output_dir = output_dir or create_scratch_dir(spark, "delivery_failures")
    failed = get_failed_attempts(
        read_table(spark, input_dir, "receipts").drop("elapsed_ms")
    )
    reports = (
        read_table(spark, input_dir, "payloads")
        .select("payload_id", "source", "timestamp", "chunk")
        .distinct()
    )
    joined = join_distinct(failed, reports, ["payload_id"], "left")
    return write_table(
        joined.select(*failed.columns, "source", "timestamp", "chunk"),
        f"{output_dir}/failures",
    )


def delivery_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hourly attempt counts, failure counts and p95 latency per agent, per zone and overall."""
    zones = LookupTable(
        read_table(spark, input_dir, "agents").select("host", "zone"), ["host"]
    )
    receipts = zones.attach(
        read_table(spark, input_dir, "receipts").drop("response", "error"), how="left"
    )
    group_keys = ["hour_start", "level", "zone", "host"]
    receipts_by_level = receipts.fillna({"zone": "unknown"}).select(
        bucket_start("sent_at", SECONDS_PER_HOUR).alias("hour_start"),
        F.expr(
            "stack(3, 'host', zone, host, 'zone', zone, '', 'all', '', '') AS (level, zone, host)"
        ),
        "receipt_id",
        "payload_id",
        "status",
        "elapsed_ms",
    )
    outcomes = (
        receipts_by_level.drop("elapsed_ms")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("count(DISTINCT payload_id) AS n_payloads"),
            F.expr(f"count_if({FAILED_CONDITION}) AS n_failed"),
            F.expr("count_if(status IS NULL) AS n_no_answer"),
        )
        .selectExpr("*", "n_failed / n_attempts AS failure_rate")
    )
    samples = receipts_by_level.filter("elapsed_ms IS NOT NULL").select(
        *group_keys, "receipt_id", "elapsed_ms"
    )
    latencies = compute_order_statistics(
        samples, group_keys, "elapsed_ms", {"p95_ms": nearest_rank_sql(95)}
    ).drop("n_samples")
    return outcomes.join(latencies, group_keys, "left")


def delivery_outages(
    spark: SparkSession, input_dir: str, min_attempts: int = 3
) -> DataFrame:
    """Find runs of at least `min_attempts` consecutive failures per agent, with each run's recovery time."""
    attempts = read_table(spark, input_dir, "receipts").selectExpr(
        "host", "sent_at", "receipt_id", "payload_id", f"{FAILED_CONDITION} AS failed"
    )
    # Key each run by the previous success's ID, which groups the failures with the success that ends the run.
    runs = OrderedGroups.of(attempts, ["host"], ["sent_at", "receipt_id"]).fold(
        run=last_before(F.expr("if(failed, NULL, receipt_id)"))
    )
    return (
        runs.rows.groupBy("host", "run")
        .agg(
            F.expr(
                "min_by(receipt_id, struct(sent_at, receipt_id)) AS first_receipt_id"
            ),
            F.expr("min(sent_at) AS started_at"),
            F.expr("max(if(failed, sent_at, NULL)) AS last_failed_at"),
            F.expr("max(if(failed, NULL, sent_at)) AS recovered_at"),
            F.expr("count_if(failed) AS n_attempts"),
            F.expr("count(DISTINCT if(failed, payload_id, NULL)) AS n_payloads"),
        )
        .filter(F.col("n_attempts") >= min_attempts)
        .drop("run")
    )


def lost_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each metric's spooled points by state: unsent, failed, delivered once or delivered more than once."""
    payload_states = (
        read_table(spark, input_dir, "receipts")
        .groupBy("payload_id")
        .agg(F.expr("count(DISTINCT if(status = 200, receipt_id, NULL)) AS successes"))
        .selectExpr(
            "payload_id",
            "CASE successes WHEN 0 THEN 'failed' WHEN 1 THEN 'delivered' ELSE 'doubled' END AS state",
        )
    )
    # Decode bodies in the scan stage so that only their metric names are shuffled.
    payload_metrics = extract_payload_metrics(
        read_table(spark, input_dir, "payloads").select("payload_id", "body")
    ).distinct()
    return (
        payload_metrics.join(payload_states, "payload_id", "left")
        .selectExpr(
            "explode(coalesce(metrics, array())) AS metric",
            "coalesce(state, 'unsent') AS state",
        )
        .groupBy("metric")
        .agg(
            F.expr("count(*) AS n_points"),
            *(
                F.expr(f"count_if(state = '{state}') AS n_{state}")
                for state in PAYLOAD_STATES
            ),
        )
        .selectExpr("*", "(n_unsent + n_failed) / n_points AS loss_rate")
    )


def delivery_failure_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_percent: int = 70,
) -> DataFrame:
    """Train on the first `training_percent` of the receipts' time range, write the `model` table and score the rest."""
    output_dir = output_dir or create_scratch_dir(spark, "delivery_failure_model")
    attempts = read_table(spark, input_dir, "receipts").selectExpr(
        "receipt_id",
        "payload_id",
        "host",
        "unix_micros(sent_at) AS sent_us",
        f"{FAILED_CONDITION} AS failed",
    )
    first_us, last_us = (
        us or 0
        for us in attempts.selectExpr("min(sent_us)", "max(sent_us)").collect()[0]
    )
    is_training = (
        F.col("sent_us") <= first_us + (last_us - first_us) * training_percent // 100
    )
    payload_classes = failure_model.classify_payloads(
        read_table(spark, input_dir, "payloads")
    )
    attempts = join_distinct(attempts, payload_classes, ["payload_id"], "left")
    model = write_table(
        failure_model.train(attempts.filter(is_training)), f"{output_dir}/model"
    )
    return failure_model.score(attempts.filter(~is_training), model).select(
        "receipt_id", "host", "failed", "p_fail"
    )
