"""Row-level jobs on raw points: type conversion, validation and batching into request payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions import tags
from metricframe.functions.json_text import json_or_null
from metricframe.operators import payloads, points
from metricframe.options import DEFAULT_BATCH_SIZE
from metricframe.sources.tables import read_table


def to_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert distinct raw points to typed records with defaults applied. Points are not validated or filtered."""
    typed_df = points.to_points(_read_raw_points(spark, input_dir).distinct())
    return typed_df.select(
        "point_id",
        "source",
        "endpoint",
        "metric",
        "timestamp",
        "step",
        "value",
        "counter_type",
        "tags",
        "value_json",
    )


def invalid_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the points whose counter type, timestamp or tags a receiver would reject."""
    points_df = _read_raw_points(spark, input_dir).select(
        "point_id", "source", "counter_type", "timestamp", "tags"
    )
    return points.find_invalid_points(points_df).distinct()


def parse_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode tag strings into one row per point and tag key."""
    tagged_df = (
        _read_raw_points(spark, input_dir)
        .filter("tags != ''")
        .select("point_id", "tags")
        .distinct()
    )
    return tagged_df.select(
        "point_id",
        F.explode(tags.parse_tags(F.col("tags"))).alias("tag_key", "tag_value"),
    )


def counter_speed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the value a receiver stores for each point: a GAUGE's raw value or a COUNTER's change per second."""
    return points.compute_stored_values(_read_raw_points(spark, input_dir))


def encode_payloads(
    spark: SparkSession, input_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Encode each report's raw points as one JSON array, or one per `chunk` if `batch_size` limits the size."""
    points_df = _read_raw_points(spark, input_dir).filter("timestamp IS NOT NULL")
    if batch_size is None:
        points_df = points_df.distinct()
        keys = payloads.REPORT_KEYS
    else:
        points_df = payloads.chunk_points(points_df, ["point_id"], batch_size)
        keys = [*payloads.REPORT_KEYS, "chunk"]
    return payloads.encode_payloads(
        points_df.withColumn("value_json", json_or_null(F.col("value_json"))), keys
    )


def chunk_points(
    spark: SparkSession, input_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign each point a batch (`chunk`) and a position in it (`slot`), ordered by metric and value."""
    sort_cols = ["metric", "value_json", "point_id"]
    points_df = (
        _read_raw_points(spark, input_dir)
        .filter("timestamp IS NOT NULL")
        .select(*payloads.REPORT_KEYS, *sort_cols)
    )
    chunked_df = payloads.chunk_points(points_df, sort_cols, batch_size)
    return chunked_df.select(
        "point_id", *payloads.REPORT_KEYS, "chunk", "slot", "n_chunks"
    )


def _read_raw_points(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "raw_points").drop("received_at")
