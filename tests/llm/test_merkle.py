"""Test Merkle manifests against a reference implementation. All documents are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from metricframe.llm.jobs import audit_documents
from metricframe.llm.merkle import EMPTY_ROOT, Manifest, build_manifest
from metricframe.session import session_settings
from tests.llm import plain_merkle
from tests.llm.corpus import EDGE_CASE_TEXTS


def make_corpus(shard_sizes):
    langs = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    return [
        (
            n * 37 % 1009 - 50,
            EDGE_CASE_TEXTS[n % 10],
            lang,
            [None, "-", "web"][n % 3],
            n or None,
        )
        for n, lang in enumerate(langs)
    ]


def proof_to_hex_pairs(proof):
    return tuple(
        (digest, "") if step.is_left else ("", digest)
        for step in proof
        for digest in [(step.sibling or b"").hex()]
    )


def assert_manifest_matches_reference(table, documents, **options):
    manifest = build_manifest(table("documents", documents), **options)
    root, entries = plain_merkle.manifest(documents)
    assert manifest.root == root
    actual = Counter(
        (row.id, row.shard, row.leaf, row.subroot, proof_to_hex_pairs(row.proof))
        for row in manifest.entries.collect()
    )
    assert actual == Counter(
        (row[0], row[2], plain_merkle.leaf(row), subroot, tuple(proof))
        for row, subroot, proof in entries
    )
    return manifest


def test_edge_case_proofs_match_reference_and_detect_changes(table):
    documents = make_corpus(
        {None: 3, "": 1, "en": 33, "de": 2, "Z": 4, "￿": 5, "😀": 7}
    )
    extra_rows = [documents[5]] * 2 + [
        (documents[5][0], "Same id.", "de", None, 1),
        (None, "é" * 1_000_000, "en", None, 0),
    ]
    manifest = assert_manifest_matches_reference(table, documents + extra_rows)

    changed = (*documents[9][:4], 1000)
    added = (5000, *documents[9][1:])
    updated_df = table(
        "documents", [*documents[1:9], changed, *documents[10:], *extra_rows, added]
    )
    results = manifest.verify(updated_df).collect()
    assert len(results) == len(documents) + len(extra_rows)
    [proof] = [
        proof
        for row, _, proof in plain_merkle.manifest(documents + extra_rows)[1]
        if row == documents[9]
    ]
    assert {row.id: row.folded_root for row in results if not row.verified} == {
        changed[0]: plain_merkle.fold(plain_merkle.leaf(changed), proof),
        added[0]: None,
    }
    assert {row.id for row in manifest.missing(updated_df).collect()} == {
        documents[0][0],
        changed[0],
    }


def test_skewed_shard_is_built_in_blocks_without_broadcast_joins(
    table, tiny_groups, no_broadcast, no_python
):
    assert_manifest_matches_reference(
        table, make_corpus({"en": 517, "de": 16, "fr": 1}), levels_per_pass=4
    )


def test_single_leaf_is_the_root(table):
    [document] = make_corpus({"en": 1})
    assert assert_manifest_matches_reference(
        table, [document]
    ).root == plain_merkle.leaf(document)


def test_empty_input_has_empty_root(table):
    manifest = build_manifest(table("documents", []))
    assert (manifest.root, manifest.entries.count()) == (EMPTY_ROOT, 0)


def test_saved_manifest_audits_updated_corpus_and_detects_tampering(
    spark, table, tmp_path
):
    documents = make_corpus({None: 2, "en": 4})
    saved_path = str(tmp_path / "saved")
    trimmed_path = str(tmp_path / "trimmed")
    manifest = assert_manifest_matches_reference(table, documents)
    manifest.save(saved_path)
    deleted = documents[0]
    changed = (*documents[3][:4], 1000)
    added = (5000, *documents[3][1:])
    updated_df = table("documents", [*documents[1:3], changed, *documents[4:], added])
    updated_df.write.parquet(f"{tmp_path}/later/documents.parquet")

    discrepancies = audit_documents(
        spark, f"{tmp_path}/later", saved_path, manifest.root
    ).collect()
    assert sorted(discrepancies) == [
        (deleted[0], "missing"),
        (changed[0], "changed"),
        (added[0], "added"),
    ]

    replace(manifest, entries=manifest.entries.filter(F.col("id") != deleted[0])).save(
        trimmed_path
    )
    with pytest.raises(ValueError, match="do not lead"):
        Manifest.load(spark, trimmed_path)
    with pytest.raises(ValueError, match="has the root"):
        Manifest.load(spark, saved_path, EMPTY_ROOT)
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, f"{tmp_path}/later")


def test_unmatched_ids_do_not_cause_partition_skew(spark, table):
    manifest = build_manifest(table("documents", make_corpus({"en": 1})))
    unmatched_df = table(
        "documents", [(5000 + n, "New.", "en", None, 4) for n in range(80)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        results = (
            manifest.verify(unmatched_df)
            .select("verified", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert [row.verified for row in results] == [False] * 80
    assert max(Counter(row.task for row in results).values()) < 30
