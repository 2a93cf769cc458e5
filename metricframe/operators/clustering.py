"""Deterministic k-means clustering whose result does not depend on how the input is partitioned."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.sources.scratch import materialize

SEED_CANDIDATES = 8
MAX_PASSES = 500


def k_means(
    df: DataFrame, features: Sequence[str], k: int, tolerance: float = 2.5e-4
) -> DataFrame:
    """Add each row's `cluster` and its `distance` to that cluster's centroid.

    Produces `k` non-empty clusters, or one per distinct point if there are fewer. Initialization and
    Lloyd's iterations run on Spark over all rows until no centroid moves by more than `tolerance`, so no
    other centroid is closer to a row by more than twice that. Sums use decimals, which makes them
    independent of row order.
    """
    point = F.array(*(F.col(name).cast("double") for name in features))
    points = materialize(df.groupBy(point.alias("point")).count())
    centroids = _init_centroids(points, k)
    if not centroids:
        return df.selectExpr("*", "0 AS cluster", "0D AS distance")
    means = [
        _exact_weighted_sum(F.col("point")[i]) / F.sum("count")
        for i in range(len(features))
    ]
    for _ in range(MAX_PASSES):
        cluster_means = dict(
            points.groupBy(_nearest_cluster(F.col("point"), centroids))
            .agg(F.array(*means))
            .collect()
        )
        new_centroids = [
            cluster_means.get(cluster, centroid)
            for cluster, centroid in enumerate(centroids)
        ]
        if empty_clusters := [
            cluster for cluster in range(len(centroids)) if cluster not in cluster_means
        ]:
            min_sq_distance = F.array_min(_squared_distances(F.col("point"), centroids))
            new_centroids[empty_clusters[0]] = (
                points.orderBy(min_sq_distance.desc(), "point").first().point
            )
        elif (
            np.linalg.norm(np.subtract(new_centroids, centroids), axis=1).max()
            <= tolerance
        ):
            assigned = df.withColumn("cluster", _nearest_cluster(point, centroids))
            return assigned.withColumn(
                "distance",
                F.sqrt(_squared_distances(point, new_centroids)[F.col("cluster")]),
            )
        centroids = new_centroids
    raise RuntimeError(f"k-means did not converge in {MAX_PASSES} passes")


def _init_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates and keeps the one with the lowest cost. Sampling in proportion to
    squared distance takes the minimum of hash-derived exponential keys, so it is a single aggregation
    over all points.
    """
    point, centroids = F.col("point"), []
    while len(centroids) < k:
        min_sq_distance = (
            F.array_min(_squared_distances(point, centroids))
            if centroids
            else F.lit(None).cast("double")
        )
        eligible_points = points.withColumn("gap", min_sq_distance).filter(
            "gap IS NULL OR gap > 0"
        )
        draws = (
            f"shiftrightunsigned(xxhash64(point, {len(centroids)}, {n}), 11) + 1"
            for n in range(SEED_CANDIDATES)
        )
        sampling_keys = (
            f"-ln(({draw}) / {2**53}D) / (count * coalesce(gap, 1))" for draw in draws
        )
        candidates = list(
            eligible_points.selectExpr(
                *(f"min(struct({key}, point)).point" for key in sampling_keys)
            ).collect()[0]
        )
        if candidates[0] is None:
            break
        cost_exprs = (
            _exact_weighted_sum(F.least("gap", F.col("gaps")[n]))
            for n in range(SEED_CANDIDATES)
        )
        costs = (
            eligible_points.withColumn("gaps", _squared_distances(point, candidates))
            .select(*cost_exprs)
            .collect()[0]
        )
        centroids.append(candidates[costs.index(min(costs))])
    return centroids


def _squared_distances(point: Column, centroids: list[list[float]]) -> Column:
    """Return the squared distance to each centroid.

    The centroids form a single array literal, so changing them does not trigger new code generation.
    """
    arrays = (
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )

    def squared_distance(centroid: Column) -> Column:
        return F.aggregate(
            F.zip_with(point, centroid, lambda a, b: a - b),
            F.lit(0.0),
            lambda acc, d: acc + d * d,
        )

    return F.transform(F.expr(f"array({', '.join(arrays)})"), squared_distance)


def _nearest_cluster(point: Column, centroids: list[list[float]]) -> Column:
    indexed_distances = F.transform(
        _squared_distances(point, centroids),
        lambda sq_distance, i: F.struct(sq_distance, i.alias("cluster")),
    )
    return F.array_min(indexed_distances)["cluster"]


def _exact_weighted_sum(value: Column) -> Column:
    return F.sum((value * F.col("count")).cast("decimal(38, 15)")).cast("double")
