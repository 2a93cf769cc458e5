"""Exact deduplication of incoming batches against immutable snapshots.

A snapshot stores distinct texts and binary fuse filters of their digests. Duplicates within a batch are
grouped first, by SHA-256. The filters are then probed with one digest per group, so that only probable
matches are joined to the snapshot's bucket for that digest and compared byte by byte.

Texts are equal if they are identical after ASCII lower-casing; null is treated as empty. Rows that share
a `doc_id` count once, and rows without one are dropped. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.llm.fuse_filter import FuseFilter
from metricframe.llm.tables import deduplicate_by_id, with_group_sizes, filter_by_ids
from metricframe.llm.tasks import apply_chunked, map_groups
from metricframe.operators.rows import union_all
from metricframe.operators.skew import (
    LookupTable,
    broadcast_if_small,
    get_shuffle_partitions,
)
from metricframe.sources.files import HadoopPath
from metricframe.sources.scratch import (
    materialize,
    create_scratch_dir,
    materialize_to_parquet,
)

KEYS_PER_FILTER = 2_000_000
# Number of leading hex digits of a text's SHA-256 that form its digest, which is the bucket key.
DIGEST_DIGITS = 15
# Snapshot entries are partitioned into folders by digest. Once MAX_FOLDERS is reached, folders exceed this size.
TEXTS_PER_FOLDER = 50_000
TEXTS_PER_FILE = 20_000
MIN_FOLDERS, MAX_FOLDERS = 32, 1 << 18

_ENTRIES = "digest bigint, doc_id bigint, file string"
_CONTENTS = "doc_id bigint, content binary"
_FILTERS = (
    "shard bigint, n_shards bigint, seed bigint, segment_length bigint, slots binary"
)


@dataclass(frozen=True)
class DedupSnapshot:
    """A directory with the tables `contents` and `entries` (one row per distinct text) and `filters` (one per shard).

    Contents are written in input order, and each entry records the file that holds its text. Entries are
    partitioned and sorted by digest, so a batch reads only the folders and files that hold its candidate matches.
    """

    spark: SparkSession
    path: str

    def screen(self, groups: DataFrame) -> DataFrame:
        """Return the `doc_id` and `digest` of rows that may be in this snapshot, cogrouping digests and filters by shard."""
        filters = self.spark.read.schema(_FILTERS).parquet(f"{self.path}/filters")
        n_shards = filters.select(F.max("n_shards")).collect()[0][0] or 1
        digests_by_shard = groups.select(
            "doc_id", "digest", _shard_id(n_shards)
        ).groupBy("shard")
        return digests_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
            _probe_shard_filters, "doc_id bigint, digest bigint"
        )

    def find(self, texts: DataFrame, groups: DataFrame) -> DataFrame:
        """Return the `doc_id` of each group whose text is in this snapshot, with the matching `stored_id`."""
        candidates = broadcast_if_small(self.screen(groups))
        entries = broadcast_if_small(
            self.entries_near(candidates).join(candidates, "digest", "left_semi")
        )
        files = sorted(
            f"{self.path}/contents/{row.file}"
            for row in entries.select("file").distinct().collect()
        )
        stored_contents = (
            self.spark.read.schema(_CONTENTS).parquet(*files).join(entries, "doc_id")
        )
        buckets = stored_contents.selectExpr("digest", "content", "doc_id AS stored_id")
        candidate_contents = texts.join(candidates, "doc_id").select(
            "digest", "doc_id", _normalised_content()
        )
        return candidate_contents.join(buckets, ["digest", "content"]).select(
            "doc_id", "stored_id"
        )

    def entries_near(self, digests: DataFrame) -> DataFrame:
        """Read the entries of the partitions that could contain these digests, without listing other partitions."""
        n_folders = int(
            HadoopPath(self.spark, f"{self.path}/entries/_FOLDERS").read_note()
        )
        candidate_folders = {
            f"folder={row.shard}"
            for row in digests.select(_shard_id(n_folders)).distinct().collect()
        }
        folder_names = sorted(
            candidate_folders.intersection(
                HadoopPath(self.spark, f"{self.path}/entries").names()
            )
        )
        return self.spark.read.schema(_ENTRIES).parquet(
            *(f"{self.path}/entries/{name}" for name in folder_names)
        )

    def _seal(self, texts: DataFrame, new_groups: DataFrame) -> None:
        digests = new_groups.select("digest")
        n_texts = new_groups.count()
        n_folders = min(max(n_texts // TEXTS_PER_FOLDER, MIN_FOLDERS), MAX_FOLDERS)
        contents = _filter_texts_by_ids(
            texts, new_groups.select("doc_id"), n_texts
        ).select("doc_id", _normalised_content())
        contents.write.option("maxRecordsPerFile", TEXTS_PER_FILE).parquet(
            f"{self.path}/contents"
        )
        stored_contents = self.spark.read.schema(_CONTENTS).parquet(
            f"{self.path}/contents"
        )
        files = stored_contents.selectExpr("doc_id", "_metadata.file_name AS file")
        entries = new_groups.join(files.hint("merge"), "doc_id").withColumn(
            "folder", _shard_id(n_folders).cast("int")
        )
        sorted_entries = entries.repartitionById(
            n_folders, "folder"
        ).sortWithinPartitions("folder", "digest")
        sorted_entries.write.partitionBy("folder").parquet(f"{self.path}/entries")
        HadoopPath(self.spark, f"{self.path}/entries/_FOLDERS").write_note(
            str(n_folders)
        )
        n_shards = max(get_shuffle_partitions(self.spark), n_texts // KEYS_PER_FILTER)

        def build_filter(shard: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(shard["digest"].to_numpy())
            return pa.Table.from_pylist(
                [
                    {
                        "shard": shard["shard"][0].as_py(),
                        "n_shards": n_shards,
                        **asdict(fuse_filter),
                    }
                ]
            )

        filters = map_groups(
            digests.select("digest", _shard_id(n_shards)).groupBy("shard"),
            build_filter,
            _FILTERS,
        )
        filters.write.parquet(f"{self.path}/filters")


def deduplicate_batch(
    batch: DataFrame,
    snapshots: Sequence[DedupSnapshot] = (),
    seal_as: DedupSnapshot | None = None,
) -> DataFrame:
    """Return `doc_id`, `text_sha256` and `keep_id`, the id of the retained document, for each document in a batch.

    The retained document is the snapshot match if there is one, otherwise the batch's duplicate with the largest
    id. If `seal_as` is given, the new texts are written to that snapshot, which must not exist yet.
    """
    return _deduplicate_texts(_prepare_texts(batch), snapshots, seal_as)


def find_exact_duplicates(
    documents: DataFrame, n_batches: int = 2, with_sizes: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per document, keeping each group's largest id.

    The table is processed in `n_batches` id ranges, highest first, each deduplicated against the snapshots
    of earlier batches. The result does not depend on the number of batches. `group_size` needs an extra pass
    and is included only if `with_sizes` is set.
    """
    spark = documents.sparkSession
    texts = _prepare_texts(documents)
    quantiles = [1 - i / n_batches for i in range(1, n_batches)]
    boundaries = (
        (texts.select(F.percentile_approx("doc_id", quantiles)).collect()[0][0] or [])
        if quantiles
        else []
    )
    snapshot_dir = create_scratch_dir(spark, "snapshots")
    snapshots, batch_results = [], []
    for batch_index, boundary in enumerate(boundaries):
        snapshot = DedupSnapshot(spark, f"{snapshot_dir}/{batch_index}")
        batch_results.append(
            _deduplicate_texts(
                texts.filter(F.col("doc_id") > boundary), snapshots, snapshot
            )
        )
        snapshots.append(snapshot)
        texts = texts.filter(F.col("doc_id") <= boundary)
    members = union_all(
        [*batch_results, _deduplicate_texts(texts, snapshots, None)]
    ).selectExpr("*", "doc_id = keep_id AS kept")
    if not with_sizes:
        return members
    members_with_sizes = with_group_sizes(members, "keep_id", "group_size")
    return members_with_sizes.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _deduplicate_texts(
    texts: DataFrame, snapshots: Sequence[DedupSnapshot], seal_as: DedupSnapshot | None
) -> DataFrame:
    members = materialize_to_parquet(
        texts.select(
            "doc_id",
            apply_chunked(_sha256, F.col("text"), "string").alias("text_sha256"),
        )
    )
    groups = materialize_to_parquet(
        members.groupBy("text_sha256")
        .agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("n_members"))
        .withColumn(
            "digest",
            F.conv(F.substring("text_sha256", 1, DIGEST_DIGITS), 16, 10).cast("bigint"),
        )
    )
    if snapshots:
        matches = union_all(snapshot.find(texts, groups) for snapshot in snapshots)
        stored_ids = matches.groupBy("doc_id").agg(
            F.max("stored_id").alias("stored_id")
        )
        groups = materialize_to_parquet(groups.join(stored_ids, "doc_id", "left"))
    else:
        groups = groups.withColumn("stored_id", F.lit(None).cast("bigint"))
    if seal_as is not None:
        seal_as._seal(
            texts, groups.filter("stored_id IS NULL").select("doc_id", "digest")
        )

    keep_ids = groups.filter("n_members > 1 OR stored_id IS NOT NULL").selectExpr(
        "text_sha256", "coalesce(stored_id, doc_id) AS keep_id"
    )
    return (
        LookupTable(keep_ids, ["text_sha256"])
        .attach(members, how="left")
        .selectExpr("doc_id", "text_sha256", "coalesce(keep_id, doc_id) AS keep_id")
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def _filter_texts_by_ids(texts: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return the texts with these ids, anti-joining on the excluded ids if fewer (usual, as most texts are new)."""
    excluded_ids = materialize(
        texts.select("doc_id").join(ids.hint("merge"), "doc_id", "left_anti")
    )
    if excluded_ids.count() < n_ids:
        return texts.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")
    return filter_by_ids(texts, ids)


def _normalised_content() -> Column:
    """Return `text` as ASCII-lower-cased bytes, aliased to `content`."""
    return apply_chunked(_lowercase_ascii, F.col("text"), "binary").alias("content")


def _shard_id(n_shards: int) -> Column:
    return (F.col("digest") % n_shards).alias("shard")


def _lowercase_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A to Z only. Spark's `lower` also changes non-ASCII letters, and `translate` is many times slower."""
    return pc.ascii_lower(texts).cast(pa.binary())


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(text).hexdigest()
            for text in _lowercase_ascii(texts).to_pylist()
        ],
        pa.string(),
    )


def _probe_shard_filters(asked: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(asked), bool)
    for filter_row in filters.select(["seed", "segment_length", "slots"]).to_pylist():
        is_candidate |= FuseFilter(**filter_row).may_contain(asked["digest"].to_numpy())
    return asked.select(["doc_id", "digest"]).filter(is_candidate)
