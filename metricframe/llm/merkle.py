"""A Merkle manifest of a dataset, with an inclusion proof for every row.

Digests are SHA-256 and are encoded as lowercase hex before being hashed again. A row's leaf is the digest of its
fields, each serialised as its UTF-8 length, a colon and its value, or as `-` if null. Each shard's leaves are sorted
by id and hashed pairwise, level by level, until one *subroot* remains; an unpaired last node is hashed alone. The
subroots are combined into the root in the same way, so changing one shard does not affect the other subroots.

Proofs are built by pointer jumping. Every node starts with the single step to its parent. In each round it
appends the proof segment of the ancestor that its own segment reaches, doubling the distance, so a tree
with a billion leaves takes five joins. See Wyllie, "The complexity of parallel computations" (1979).
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.operators.ordered import OrderedGroups, group_size, count_before
from metricframe.operators.rows import explode_range, union_all
from metricframe.operators.skew import (
    LookupTable,
    broadcast_if_small,
    get_shuffle_partitions,
)
from metricframe.sources.files import HadoopPath
from metricframe.sources.scratch import materialize_to_parquet

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
EMPTY_ROOT = hashlib.sha256().hexdigest()
LEVELS_PER_PASS = 10

# `sibling` is null when the last node of a level is unpaired and hashed alone.
PROOF_TYPE = "array<struct<sibling: binary, is_left: boolean>>"

# Maximum number of nodes that can share an ancestor join key without overloading a task.
_MAX_SHARING_NODES = 1 << 8


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's leaf digest. Length prefixes delimit the fields, and null is distinct from every value."""
    values = (F.col(field).cast("string") for field in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return _concat_digest(*encoded)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. Use this to verify a single row against a trusted root."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        sibling = as_hex(step.sibling)
        return _concat_digest(
            F.when(step.is_left, sibling), node, F.when(~step.is_left, sibling)
        )

    return F.aggregate(proof, leaf, hash_with_sibling)


def as_hex(digest: Column) -> Column:
    """Encode a binary digest, such as a proof's sibling, as the lowercase hex used for hashing and display."""
    return F.lower(F.hex(digest))


@dataclass(frozen=True)
class Manifest:
    """A dataset's `root` and its `entries`: `id`, `shard`, `index` within the shard, `leaf`, `subroot` and `proof`."""

    root: str
    entries: DataFrame
    id_field: str
    fields: Sequence[str]

    def save(self, folder: str) -> None:
        """Save to a folder with no existing manifest. The root is written last and acts as the commit marker."""
        self.entries.write.parquet(f"{folder}/entries")
        header = {
            "root": self.root,
            "id_field": self.id_field,
            "fields": list(self.fields),
        }
        HadoopPath(self.entries.sparkSession, f"{folder}/manifest.json").write_note(
            json.dumps(header)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, trusted_root: str | None = None
    ) -> "Manifest":
        """Load a saved manifest and recompute its root from the leaves.

        Raises ValueError unless the recomputed root matches the saved root and `trusted_root`, if given. With a
        trusted root, a deleted row therefore cannot be hidden by also deleting its entry.
        """
        header_path = HadoopPath(spark, f"{folder}/manifest.json")
        if not header_path.exists():
            raise FileNotFoundError(f"{folder} holds no finished manifest")
        manifest = cls(
            entries=spark.read.parquet(f"{folder}/entries"),
            **json.loads(header_path.read_note()),
        )
        if trusted_root not in (None, manifest.root):
            raise ValueError(
                f"the manifest in {folder} has the root {manifest.root}, not {trusted_root}"
            )
        leaves = manifest.entries.selectExpr(
            "struct(shard) AS tree", "id", "unhex(leaf) AS digest"
        )
        shard_nodes, _ = _build_trees(leaves, LEVELS_PER_PASS)
        top_nodes, _ = _build_trees(_get_shard_roots(shard_nodes), LEVELS_PER_PASS)
        if _collect_root_digest(top_nodes) != manifest.root:
            raise ValueError(f"the entries in {folder} do not lead to its root")
        return manifest

    def verify(self, rows: DataFrame) -> DataFrame:
        """Return each row's manifest entry, its recomputed `folded_root`, and `verified` if that matches the root.

        Each row is checked using the proof for its id. If several entries share the id, one with a matching leaf
        is used, falling back to the first. A row with an unknown id has no entry and fails verification. Every
        input row is returned, including duplicates.
        """
        position = F.struct("shard", "index").alias("place")
        # Wrap ids and shards in structs to make the join keys null-safe.
        leaf_positions = self.entries.groupBy(
            F.struct("id").alias("key"), F.col("leaf").alias("own_leaf")
        ).agg(F.min(position).alias("equal"))
        first_positions = leaf_positions.groupBy("key").agg(
            F.min("equal").alias("first")
        )
        row_positions = (
            rows.groupBy(
                F.struct(F.col(self.id_field).alias("id")).alias("key"),
                leaf_digest(self.fields).alias("own_leaf"),
            )
            .count()
            .join(leaf_positions.hint("merge"), ["key", "own_leaf"], "left")
            .join(first_positions.hint("merge"), "key", "left")
            .select(
                "key",
                "key.id",
                "own_leaf",
                "count",
                F.coalesce("equal", "first").alias("place"),
            )
        )
        entries = self.entries.select(F.struct("id").alias("key"), position, "*").drop(
            "id"
        )
        # Rows with unknown ids all have a null `place`, so include the id in the join key to avoid skew.
        with_roots = row_positions.join(
            entries.hint("merge"), ["key", "place"], "left"
        ).select(
            *self.entries.columns,
            "count",
            compute_root_from_proof(F.col("own_leaf"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        exploded = explode_range(with_roots, "copy", "1", "count").drop("copy", "count")
        return exploded.withColumn(
            "verified", F.col("folded_root").eqNullSafe(self.root)
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the `id` and `leaf` of entries with no matching row. Proofs alone cannot detect missing rows."""
        return self.entries.select("id", "leaf").exceptAll(
            rows.select(self.id_field, leaf_digest(self.fields))
        )


def build_manifest(
    rows: DataFrame,
    id_field: str = "doc_id",
    shard_field: str = "lang",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    levels_per_pass: int = LEVELS_PER_PASS,
) -> Manifest:
    """Hash each row's `fields` once, regardless of length, then build the trees and all proofs from the digests.

    Every row becomes a leaf, including duplicates. Null ids and the null shard sort first, and rows with the same id
    are ordered by leaf. Other columns are ignored, regardless of name. Empty input yields `EMPTY_ROOT` and no
    entries. Each task hashes up to 2^`levels_per_pass` adjacent nodes at once; this does not affect the result.
    """
    if levels_per_pass < 1:
        raise ValueError("a pass must build at least one level")
    tree = F.struct(F.col(shard_field).alias("shard")).alias("tree")
    leaves = materialize_to_parquet(
        rows.select(
            tree,
            F.col(id_field).alias("id"),
            F.unhex(leaf_digest(fields)).alias("digest"),
        )
    )
    shard_nodes, shard_height = _build_trees(leaves, levels_per_pass)
    top_nodes, top_height = _build_trees(_get_shard_roots(shard_nodes), levels_per_pass)
    leaf_proofs = _extend_proofs_to_root(shard_nodes, shard_height)
    subroot_proofs = _extend_proofs_to_root(top_nodes, top_height)

    subroot_lookup = LookupTable(
        subroot_proofs.selectExpr("id AS tree", "digest AS subroot", "segment AS rest"),
        ["tree"],
    )
    entries = subroot_lookup.attach(leaf_proofs).select(
        "id",
        "tree.shard",
        "index",
        as_hex(F.col("digest")).alias("leaf"),
        as_hex(F.col("subroot")).alias("subroot"),
        F.concat("segment", "rest").alias("proof"),
    )
    return Manifest(
        _collect_root_digest(top_nodes),
        materialize_to_parquet(entries),
        id_field,
        fields,
    )


def _get_shard_roots(nodes: DataFrame) -> DataFrame:
    """Return the roots of the shard trees as the leaves of the top-level tree."""
    return nodes.filter("width = 1").select(
        F.lit(0).alias("tree"), F.col("tree").alias("id"), "digest"
    )


def _collect_root_digest(nodes: DataFrame) -> str:
    root_row = nodes.filter("width = 1").select("digest").first()
    return root_row.digest.hex() if root_row else EMPTY_ROOT


def _build_trees(leaves: DataFrame, levels_per_pass: int) -> tuple[DataFrame, int]:
    """Build Merkle trees from rows of `tree`, `id` and `digest`. Returns all nodes and the maximum tree height."""
    sorted_leaves = OrderedGroups.of_ranges(leaves, ["id", "digest"], keys=["tree"])
    indexed_leaves = materialize_to_parquet(
        sorted_leaves.fold(index=count_before(), width=group_size()).rows
    )
    height = (
        (indexed_leaves.selectExpr("max(width)").first()[0] or 1) - 1
    ).bit_length()

    pass_outputs, nodes = [], indexed_leaves
    for level in range(0, max(height, 1), levels_per_pass):
        n_levels = min(levels_per_pass, max(height - level, 1))
        pass_nodes = materialize_to_parquet(_build_upper_levels(nodes, level, n_levels))
        pass_outputs.append(
            pass_nodes.filter(f"level < {level + n_levels} OR width = 1")
        )
        nodes = pass_nodes.filter(f"level = {level + n_levels} AND width > 1")
    return union_all(pass_outputs), height


def _build_upper_levels(nodes: DataFrame, level: int, n_levels: int) -> DataFrame:
    """Return the nodes at `level` and `n_levels` above it, each with its level's `width` and `segment` to its parent.

    Each block of adjacent nodes is a whole subtree. A block root's segment is valid only if it is also the tree root.
    """
    blocks = (
        nodes.withColumn("block", F.shiftright("index", n_levels))
        # Blocks are cheap to shuffle but cost one hash per node, so prevent AQE from coalescing the partitions.
        .repartition(get_shuffle_partitions(nodes.sparkSession), "tree", "block")
        .groupBy("tree", "width", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "digest", "id"))).alias(
                "nodes"
            )
        )
    )

    def append_parent_level(levels: Column, _: Column) -> Column:
        children = F.element_at(levels, -1)
        left_indices = F.sequence(F.lit(0), F.size(children) - 1, F.lit(2))
        parents = F.transform(
            left_indices,
            lambda i: F.unhex(
                _concat_digest(
                    as_hex(F.get(children, i)), as_hex(F.get(children, i + 1))
                )
            ),
        )
        return F.concat(levels, F.array(parents))

    base_level = F.array("nodes.digest").cast("array<array<binary>>")
    levels = F.aggregate(
        F.sequence(F.lit(1), F.lit(n_levels)), base_level, append_parent_level
    )
    return (
        blocks.select(
            "tree",
            "width",
            "block",
            F.col("nodes.id").alias("ids"),
            F.posexplode(levels).alias("up", "digests"),
        )
        .filter("up = 0 OR shiftright(width - 1, up - 1) > 0")
        .selectExpr("*", "shiftright(width - 1, up) + 1 AS own_width")
        .selectExpr(
            "tree",
            f"{level} + up AS level",
            "own_width AS width",
            f"""inline(transform(digests, (digest, i) -> struct(
                shiftleft(block, {n_levels} - up) + i AS index,
                digest AS digest,
                if(up = 0, get(ids, i), NULL) AS id,
                CAST(if(own_width > 1, array(struct(get(digests, i ^ 1), i % 2 = 1)), array()) AS {PROOF_TYPE}) AS segment
            )))""",
        )
    )


def _extend_proofs_to_root(nodes: DataFrame, height: int) -> DataFrame:
    """Return the leaves with their proof `segment` extended to the root.

    A node's segment reaches the ancestor `distance` levels above it, or the root if that is closer. Only levels where
    a leaf's segment can end are retained. At most 2^`distance` nodes per level share an ancestor, and the number of
    ancestors shrinks by the same factor, so they are small enough to broadcast before the join keys become skewed.
    """
    leaves = nodes.filter("level = 0")
    inner_nodes = nodes.filter("level > 0 AND width > 1").select(
        "tree", "level", "index", "segment"
    )
    distance = 1
    while distance < height:
        inner_nodes = materialize_to_parquet(inner_nodes)
        ancestors = inner_nodes.selectExpr(
            "struct(tree, level, index) AS ancestor", "segment AS further"
        )
        # Executors retain every broadcast, so force a sort-merge join in rounds with no risk of skew.
        ancestors = (
            broadcast_if_small(ancestors)
            if 1 << distance > _MAX_SHARING_NODES
            else ancestors.hint("merge")
        )
        leaves = _extend_proof_segments(leaves, ancestors, distance)
        inner_nodes = _extend_proof_segments(
            inner_nodes.filter(f"level % {2 * distance} = 0"), ancestors, distance
        )
        distance *= 2
    return leaves.select("tree", "id", "index", "digest", "segment")


def _extend_proof_segments(
    nodes: DataFrame, ancestors: DataFrame, distance: int
) -> DataFrame:
    ancestor_key = F.expr(
        f"struct(tree, level + {distance} AS level, shiftright(index, {distance}) AS index)"
    )
    extended_segment = F.coalesce(F.concat("segment", "further"), "segment")
    joined = nodes.withColumn("ancestor", ancestor_key).join(
        ancestors, "ancestor", "left"
    )
    return joined.withColumn("segment", extended_segment).select(*nodes.columns)


def _concat_digest(*texts: Column) -> Column:
    """Return the SHA-256 digest of the concatenated texts, skipping nulls."""
    return F.sha2(F.concat_ws("", *texts), 256)
