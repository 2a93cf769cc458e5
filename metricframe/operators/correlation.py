"""Find groups of correlated gauges.

A pair's correlation depends only on the minutes both gauges have values for, so no index can prune
pairs exactly. Instead, a source's gauges are split into fixed-size blocks, and each task compares two
blocks (a tile) as matrices, accumulating their moments one bounded span of minutes at a time. Pairs
are never materialized as rows: a comparison returns one row per linked gauge.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import floor_div
from metricframe.operators import correlation_tiles
from metricframe.operators.components import connected_components
from metricframe.operators.ordered import OrderedGroups, group_size, count_before
from metricframe.operators.rows import explode_range
from metricframe.operators.skew import (
    LookupTable,
    join_distinct,
    get_shuffle_partitions,
)
from metricframe.sources.scratch import materialize

# Serialize the module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(correlation_tiles)

GAUGES_PER_BLOCK = 256
MINUTES_PER_SPAN = 1440
GAUGE = ["source", "name"]


def find_correlated_groups(
    values: DataFrame,
    min_minutes: int = 10,
    min_correlation: float = 0.9,
    block_size: int = GAUGES_PER_BLOCK,
    span_minutes: int = MINUTES_PER_SPAN,
) -> DataFrame:
    """Return each gauge's `group_name`, `group_size` and `n_links`, given one `value` per gauge and `minute`.

    Two gauges of a source are linked if they overlap in at least `min_minutes`, neither is constant over
    the overlap, and their absolute Pearson correlation there is at least `min_correlation`. Groups are the
    connected components of these links.
    """
    sorted_points = F.sort_array(F.collect_list(F.struct("minute", "value")))
    segments = materialize(
        values.groupBy(*GAUGE, floor_div(F.col("minute"), span_minutes).alias("span"))
        .agg(sorted_points.alias("trace"))
        .selectExpr(*GAUGE, "span", "trace.minute AS minutes", "trace.value AS values")
    )
    has_variance = "min(array_min(values)) < max(array_max(values))"
    gauges = materialize(
        segments.groupBy(*GAUGE).agg(
            F.expr(f"sum(size(values)) >= {min_minutes} AND {has_variance} AS can_link")
        )
    )
    tiles = _assign_tiles(
        segments, gauges.filter("can_link").select(*GAUGE), block_size
    )
    compare = partial(correlation_tiles.compare_tiles, min_minutes, min_correlation)
    linked_gauges = materialize(
        tiles.mapInArrow(
            compare, "source string, name string, leader string, n_links bigint"
        )
    )
    roots = connected_components(
        linked_gauges.selectExpr(
            "struct(source, name) AS a", "struct(source, leader AS name) AS b"
        )
    ).selectExpr("node.*", "root.name AS group_name")
    group_sizes = roots.groupBy("source", "group_name").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    members = materialize(
        gauges.select(*GAUGE)
        .join(roots, GAUGE, "left")
        .join(
            linked_gauges.groupBy(*GAUGE).agg(F.sum("n_links").alias("n_links")),
            GAUGE,
            "left",
        )
        .selectExpr(
            *GAUGE,
            "coalesce(group_name, name) AS group_name",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    return join_distinct(
        members, group_sizes, ["source", "group_name"], "left"
    ).selectExpr(
        *GAUGE, "group_name", "coalesce(group_size, 1) AS group_size", "n_links"
    )


def _assign_tiles(segments: DataFrame, gauges: DataFrame, block_size: int) -> DataFrame:
    """Replicate each gauge's segments to every tile (block pair) that contains it, sorted by tile and span."""
    ranked = OrderedGroups.of(gauges, ["source"], ["name"]).fold(
        number=count_before(), n_gauges=group_size()
    )
    block_segments = (
        LookupTable(ranked.rows, GAUGE)
        .attach(segments)
        .selectExpr("*", f"number div {block_size} AS block")
    )
    tile_keys = ["source", "low", "high"]
    return (
        explode_range(block_segments, "other", "0", f"(n_gauges - 1) div {block_size}")
        .selectExpr(
            *segments.columns,
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            f"if(block = other, least(n_gauges, {block_size}), {2 * block_size}) AS n_slots",
            f"number % {block_size} * if(block = other, 1, 2) + int(block > other) AS slot",
        )
        .repartition(get_shuffle_partitions(segments.sparkSession), *tile_keys)
        .sortWithinPartitions(*tile_keys, "span")
    )
