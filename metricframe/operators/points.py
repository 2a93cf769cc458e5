"""Normalize and validate points built manually by scripts, and compute the values a receiver stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import is_epoch_seconds
from metricframe.functions.json_text import (
    is_json_number,
    parse_json_number,
    json_or_null,
)
from metricframe.functions.tags import has_malformed_tags
from metricframe.operators.ordered import OrderedGroups, last_before

# Counter types supported by a receiver, and defaults for a point's unset fields.
COUNTER_TYPES = ("GAUGE", "COUNTER")
POINT_DEFAULTS = {"step": 0, "counter_type": "GAUGE", "tags": ""}

POINT_SERIES_KEYS = ("source", "endpoint", "metric", "tags")


def has_known_type() -> Column:
    """Return whether `counter_type` exactly matches one of `COUNTER_TYPES`. The result is never null."""
    return F.col("counter_type").isNotNull() & F.col("counter_type").isin(
        *COUNTER_TYPES
    )


def to_points(raw_points_df: DataFrame) -> DataFrame:
    """Fill unset fields with their defaults, normalize `value_json` to strict JSON and add its numeric `value`."""
    value_json = F.col("value_json")
    return raw_points_df.fillna(POINT_DEFAULTS).withColumns(
        {"value": parse_json_number(value_json), "value_json": json_or_null(value_json)}
    )


def find_invalid_points(points_df: DataFrame) -> DataFrame:
    """Return the points that fail validation, with the flags `bad_type`, `bad_timestamp` and `bad_tags`."""
    timestamp = F.col("timestamp")
    flags = {
        "bad_type": ~has_known_type(),
        "bad_timestamp": timestamp.isNull() | ~is_epoch_seconds(timestamp),
        "bad_tags": has_malformed_tags(F.col("tags")),
    }
    return points_df.withColumns(flags).filter(" OR ".join(flags))


def filter_addressable_points(points_df: DataFrame) -> DataFrame:
    """Keep points a receiver can store: those with an endpoint, metric and plausible timestamp. Null tags become ''."""
    non_null_df = points_df.filter("endpoint IS NOT NULL AND metric IS NOT NULL")
    return non_null_df.filter(is_epoch_seconds(F.col("timestamp"))).fillna({"tags": ""})


def get_numeric_points(points_df: DataFrame, counter_type: str) -> DataFrame:
    """Return the series keys, `point_id`, `timestamp` and `value` of the given type's points that hold a JSON number."""
    numeric_df = points_df.filter(
        (F.col("counter_type") == counter_type) & is_json_number(F.col("value_json"))
    )
    return numeric_df.selectExpr(
        *POINT_SERIES_KEYS,
        "point_id",
        "timestamp",
        "try_cast(value_json AS double) AS value",
    )


def order_series_by_time(
    points_df: DataFrame, ties: Sequence[str] = ()
) -> OrderedGroups:
    """Order each series by time and deduplicate on timestamp, keeping the highest `point_id`.

    If rows of the same point differ in other columns, keep the first in ascending order of `ties`.
    """
    order_by = ["timestamp", "_newest", *ties]
    groups = OrderedGroups.of(
        points_df.selectExpr("*", "~point_id AS _newest"), POINT_SERIES_KEYS, order_by
    )
    return groups.fold(_earlier=last_before(F.col("timestamp"))).transform(
        lambda df: df.filter("_earlier IS DISTINCT FROM timestamp").drop("_earlier")
    )


def with_counter_rate(counters: OrderedGroups) -> DataFrame:
    """Add `speed`, the per-second rate of change of `value` since the previous point.

    The rate is null for a series' first point or a zero time delta, and negative after a decrease.
    """
    lagged_df = counters.fold(
        _previous=last_before(F.struct("timestamp", "value"))
    ).rows
    elapsed_sql = "double(CAST(timestamp AS decimal(20, 0)) - _previous.timestamp)"
    return lagged_df.withColumn(
        "speed", F.expr(f"try_divide(value - _previous.value, {elapsed_sql})")
    ).drop("_previous")


def compute_stored_values(points_df: DataFrame) -> DataFrame:
    """Return each distinct point's `value` and `stored_value`: the value as sent for a GAUGE, the rate for a COUNTER."""
    columns = ["point_id", "timestamp", "counter_type", "value"]
    parsed_df = points_df.filter("timestamp IS NOT NULL").withColumn(
        "value", parse_json_number(F.col("value_json"))
    )
    gauges_df = parsed_df.filter("counter_type = 'GAUGE'").select(*columns).distinct()
    counters_df = parsed_df.filter("counter_type = 'COUNTER'").select(
        *POINT_SERIES_KEYS, *columns
    )
    rates_df = with_counter_rate(
        OrderedGroups.of(counters_df, POINT_SERIES_KEYS, ["timestamp", "point_id"])
    )
    return gauges_df.selectExpr("*", "value AS stored_value").union(
        rates_df.select(*columns, "speed")
    )
