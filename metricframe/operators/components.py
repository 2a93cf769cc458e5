"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with component size, even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.operators.skew import LookupTable
from metricframe.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges `a`, `b`, return each `node` with its `root`, the smallest node in its component.

    Root nodes themselves are omitted.
    """
    directed_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        LookupTable(min_neighbours, ["root"])
        .attach(edges, how="left")
        .selectExpr("node", "coalesce(least, root) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = LookupTable(min_neighbours, ["node"]).attach(edges)
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, points)")
    violations = (
        endpoints.groupBy("end")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS is_tangled"))
        .filter("is_tangled")
    )
    return violations.isEmpty()
