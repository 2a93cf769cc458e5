"""Exact similarity joins on token bags, given as (`doc_id`, `tokens`) rows. Matches are returned as (`a`, `b`) edges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframe.llm.similarity import SimilarityConfig
from metricframe.llm.tasks import map_groups
from metricframe.operators.components import connected_components
from metricframe.operators.rows import explode_range
from metricframe.operators.skew import (
    LookupTable,
    broadcast_if_small,
    join_salted,
    get_shuffle_partitions,
)
from metricframe.sources.scratch import materialize_to_parquet

# Bags that share a prefix token more frequent than this are compared in blocks instead of pairwise.
MAX_PAIRED_FREQUENCY = 32
# Upper bounds on the average number of tokens and bags per block.
BLOCK_TOKENS, BLOCK_BAGS = 1 << 20, 1 << 10


def filter_similar_pairs(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`doc_id`, `other_id`) pairs whose bags are near duplicates. Only `other_id` may be skewed."""
    pairs_with_tokens = bags.join(
        broadcast_if_small(pairs.select("doc_id", "other_id").distinct()), "doc_id"
    )
    other_bags = bags.selectExpr("doc_id AS other_id", "tokens AS other_tokens")
    overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("bigint")
    return (
        join_salted(
            pairs_with_tokens.select("doc_id", "other_id", "tokens"),
            other_bags,
            ["other_id"],
        )
        .filter(
            similarity.is_reached(overlap, F.size("tokens"), F.size("other_tokens"))
        )
        .selectExpr("doc_id AS a", "other_id AS b")
    )


def find_class_edges(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges that connect any two classes (by `class_id`) whose members include a near-duplicate pair.

    Prefix filtering prunes nearly all pairs. The few that share a rare prefix token are verified pairwise.
    Frequent prefix tokens only arise from many variants of one text, all just below the similarity threshold.
    No index can prune those, so they are compared in blocks as matrices, without materialising a row per pair.
    """
    prefixes = materialize_to_parquet(_get_prefix_tokens(bags, similarity))
    size = F.col("size")
    remaining = F.col("remaining")
    other_size = F.col("other_size")
    # The smaller bag of a pair must have enough tokens remaining to match a bag of its own size.
    index_prefixes = prefixes.filter(
        similarity.is_reached(remaining, size, size)
    ).withColumnsRenamed(
        {
            "doc_id": "other_id",
            "class_id": "other_class",
            "size": "other_size",
            "remaining": "other_remaining",
        }
    )
    can_meet_threshold = (other_size <= size) & similarity.is_reached(
        F.least(remaining, "other_remaining"), size, other_size
    )
    is_candidate = (
        ~F.col("class_id").eqNullSafe(F.col("other_class")) & can_meet_threshold
    )
    is_rare = F.col("frequency") <= MAX_PAIRED_FREQUENCY
    pairs = (
        prefixes.filter(is_rare)
        .join(index_prefixes.filter(is_rare), "token")
        .filter(is_candidate)
    )
    edges = filter_similar_pairs(pairs, bags, similarity)

    bounds_lookup = LookupTable(
        _compute_partner_bounds(index_prefixes.filter(~is_rare)), ["token"]
    )
    probes = (
        bounds_lookup.attach(prefixes.filter(~is_rare))
        .select("*", F.inline("cases"))
        .filter(is_candidate)
    )
    if probes.isEmpty():
        return edges
    index_matches = LookupTable(probes.select("token").distinct(), ["token"]).attach(
        index_prefixes
    )
    candidates = materialize_to_parquet(
        probes.select("token", "doc_id")
        .union(index_matches.select("token", "other_id"))
        .distinct()
    )
    return edges.union(
        _compare_candidate_groups(
            _group_candidates(candidates).join(bags, "doc_id"), similarity
        )
    )


def _get_prefix_tokens(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each bag's prefix tokens for cross-class matching, with the number of tokens `remaining` from each.

    Bags from different classes can only share tokens that occur in several classes. With those sorted from
    rare to frequent, a pair's overlap is bounded by the tokens remaining in either bag from their first common
    token onwards. The prefix therefore holds only the few tokens with enough remaining, and excludes boilerplate.
    See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    tokens = bags.select(
        "doc_id",
        "class_id",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    is_shared = F.min("class_id") != F.max("class_id")
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("frequency"), is_shared.alias("is_shared")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    return (
        LookupTable(token_stats.filter("is_shared").drop("is_shared"), ["token"])
        .attach(tokens)
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .filter(
            similarity.is_reached(F.col("remaining"), F.col("size"), F.col("remaining"))
        )
    )


def _compute_partner_bounds(index_prefixes: DataFrame) -> DataFrame:
    """Return two best-case match bounds per token as `cases`: one for its largest class and one for all others.

    Separate bounds keep members of one large class from probing each other, and prune outliers far from it.
    If a token has no other classes, their bound is all nulls and matches nothing.
    """
    class_sizes = index_prefixes.groupBy("token", "other_class").count()
    largest_classes = class_sizes.groupBy("token").agg(
        F.expr("max(struct(count, other_class)).other_class AS largest")
    )
    in_largest = F.col("other_class") == F.col("largest")

    def aggregate_bounds(condition: Column) -> Column:
        return F.struct(
            F.max(F.when(condition & in_largest, F.col("largest"))).alias(
                "other_class"
            ),
            F.min(F.when(condition, F.col("other_size"))).alias("other_size"),
            F.max(F.when(condition, F.col("other_remaining"))).alias("other_remaining"),
        )

    bounds = F.array(aggregate_bounds(in_largest), aggregate_bounds(~in_largest))
    return (
        LookupTable(largest_classes, ["token"])
        .attach(index_prefixes)
        .groupBy("token")
        .agg(bounds.alias("cases"))
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Assign each `doc_id` a group id, `crowd`: its connected component among documents that share a token."""
    min_id_lookup = LookupTable(
        candidates.groupBy("token").agg(F.min("doc_id").alias("b")), ["token"]
    )
    components = connected_components(
        min_id_lookup.attach(candidates).selectExpr("doc_id AS a", "b")
    )
    return components.selectExpr(
        "explode(array(node, root)) AS doc_id", "root AS crowd"
    ).distinct()


def _compare_candidate_groups(
    bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each candidate group block by block and return the resulting edges.

    A group's largest class gets dedicated blocks, which do not need to be compared with each other.
    """
    bags = materialize_to_parquet(bags)
    weight = F.greatest(F.size("tokens") / BLOCK_TOKENS, F.lit(1 / BLOCK_BAGS))
    block_counts = (
        bags.groupBy("crowd", "class_id")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "class_id")).alias("largest"),
            F.sum("weight").alias("weight"),
        )
        .selectExpr(
            "crowd",
            "ceil(weight - largest.weight) AS n_mixed",
            "ceil(largest.weight) AS n_pure",
            "largest.class_id AS largest",
        )
    )
    block_expr = "if(class_id = largest, n_mixed + pmod(hash(doc_id), n_pure), pmod(hash(doc_id), n_mixed)) AS block"
    blocked_bags = (
        LookupTable(block_counts, ["crowd"]).attach(bags).selectExpr("*", block_expr)
    )
    replicated_bags = explode_range(
        blocked_bags, "other", "0", "n_mixed + if(class_id = largest, 0, n_pure) - 1"
    ).selectExpr(
        "crowd",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "doc_id",
        "tokens",
    )
    tile_keys = ["crowd", "low", "high"]
    tiles = replicated_bags.repartition(
        get_shuffle_partitions(bags.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return map_groups(tiles, similarity.link_tile, "a bigint, b bigint")
