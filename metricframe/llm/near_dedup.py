"""Cluster near-duplicate documents into classes by the weighted Jaccard similarity of their shingle multisets (bags).

1. Compute a BagMinHash signature for each text and split it into LSH bands. Texts with identical bags are
   deduplicated to one representative.
2. Compare the members of each LSH bucket with its pivot, the member with the most bucket collisions.
3. For buckets that still contain several classes, run an exact similarity join to find edges between them.

Every comparison uses the exact multiset overlap. No match within a bucket is missed, yet a large cluster of
near duplicates costs only about one comparison per member.

Extra input columns are ignored and cannot cause name collisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.llm.overlaps import find_class_edges, filter_similar_pairs
from metricframe.llm.similarity import SimilarityConfig
from metricframe.llm.tables import (
    deduplicate_by_id,
    sanitise_text,
    with_group_sizes,
    filter_by_ids,
)
from metricframe.llm.tasks import apply_chunked
from metricframe.operators.components import connected_components
from metricframe.operators.skew import LookupTable, broadcast_if_small
from metricframe.sources.scratch import materialize_to_parquet


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    with_sizes: bool = True,
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id`, `class_size` (if `with_sizes`) and `kept`.

    A class contains documents that are near duplicates, directly or transitively. Its id is its smallest
    `doc_id`, and that document is marked `kept`. Null texts and texts with no words form a single class.
    Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped.
    """
    texts = deduplicate_by_id(documents.selectExpr("bigint(doc_id) AS doc_id", "text"))
    signature = apply_chunked(
        similarity.sign,
        sanitise_text(),
        "struct<fingerprint: binary, buckets: array<bigint>>",
    )
    signatures = materialize_to_parquet(
        texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )

    representatives = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_equal")
    )
    signatures = LookupTable(
        representatives.filter("n_equal > 1").drop("n_equal"), ["fingerprint"]
    ).attach(signatures, how="left")
    signatures = signatures.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    class_lookup = _cluster_near_duplicates(
        texts, signatures.filter("doc_id = first_id"), similarity
    )

    assignments = _with_class_id(
        signatures.select("doc_id", "first_id"), class_lookup, "first_id"
    )
    assignments = assignments.selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept"
    )
    if not with_sizes:
        return assignments
    return with_group_sizes(assignments, "class_id", "class_size").select(
        "doc_id", "class_id", "class_size", "kept"
    )


def _cluster_near_duplicates(
    texts: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> LookupTable:
    """Cluster the documents in `signatures` and return a class lookup in the format of `_build_class_lookup`."""
    candidates = _find_lsh_candidates(signatures)
    tokens = apply_chunked(similarity.tokenize, sanitise_text(), "array<bigint>")
    bags = materialize_to_parquet(
        filter_by_ids(texts, candidates).select("doc_id", tokens.alias("tokens"))
    )

    bucket_members = candidates.select(
        "doc_id", "n_mates", F.explode("buckets").alias("bucket")
    )
    pivots = bucket_members.groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("n_mates", "doc_id")).alias("other_id")
    )
    pivot_pairs = (
        LookupTable(pivots, ["bucket"])
        .attach(bucket_members)
        .filter("doc_id != other_id")
    )
    class_lookup = _build_class_lookup(
        filter_similar_pairs(pivot_pairs, bags, similarity)
    )

    assignments = materialize_to_parquet(
        _with_class_id(pivot_pairs.select("doc_id", "bucket"), class_lookup, "doc_id")
    )
    is_mixed = F.min("class_id") != F.max("class_id")
    mixed_buckets = (
        assignments.groupBy("bucket")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
        .select("bucket")
    )
    unresolved_docs = (
        LookupTable(mixed_buckets, ["bucket"])
        .attach(assignments)
        .select("doc_id", "class_id")
        .distinct()
    )
    new_edges = materialize_to_parquet(
        find_class_edges(
            bags.join(broadcast_if_small(unresolved_docs), "doc_id"), similarity
        )
    )
    return class_lookup if new_edges.isEmpty() else _merged(class_lookup, new_edges)


def _find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Return the documents that share an LSH bucket, with their shared `buckets` and total bucket size `n_mates`."""
    bucket_members = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    collisions = LookupTable(
        bucket_members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    ).attach(bucket_members)
    candidates = collisions.groupBy("doc_id").agg(
        F.sum("count").alias("n_mates"), F.collect_list("bucket").alias("buckets")
    )
    return materialize_to_parquet(candidates)


def _build_class_lookup(edges: DataFrame) -> LookupTable:
    """Map each non-root `node` in the edges to the `root` of its connected component."""
    return LookupTable(connected_components(edges), ["node"])


def _merged(class_lookup: LookupTable, edges: DataFrame) -> LookupTable:
    """Merge classes along new edges. Connected components runs on the roots only; one join remaps the members."""
    remapped_edges = _with_class_id(edges, class_lookup, "a").selectExpr(
        "class_id AS a", "b"
    )
    root_lookup = _build_class_lookup(
        _with_class_id(remapped_edges, class_lookup, "b").selectExpr(
            "a", "class_id AS b"
        )
    )
    members = _with_class_id(
        class_lookup.rows.selectExpr("node AS member", "root AS former"),
        root_lookup,
        "former",
    )
    return LookupTable(
        root_lookup.rows.union(members.select("member", "class_id")), ["node"]
    )


def _with_class_id(
    df: DataFrame, class_lookup: LookupTable, join_key: str
) -> DataFrame:
    joined = class_lookup.attach(df.withColumn("node", F.col(join_key)), how="left")
    return joined.select(*df.columns, F.coalesce("root", join_key).alias("class_id"))
