import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricframe.llm import near_dedup, overlaps
from metricframe.llm.bag_minhash import ShingleBags
from metricframe.llm.jobs import near_copies
from metricframe.llm.near_dedup import find_near_duplicates
from metricframe.llm.similarity import SimilarityConfig
from metricframe.llm.tables import read_corpus
from metricframe.llm.tasks import apply_chunked
from metricframe.sources.scratch import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text

WEIGHTS = [
    ([1], [1]),
    ([1], [3]),
    ([1000], [777]),
    ([1, 0], [0, 1]),
    ([5, 0, 2, 64], [3, 1, 2, 65]),
    ([1] * 90, [1, 2] * 45),
]


def bag(text):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def find_near_duplicate_pairs(rows):
    bags = {doc_id: bag(text) for doc_id, text in rows}
    return {
        (a, b)
        for a, b in combinations(sorted(bags), 2)
        if 9 * (bags[a] & bags[b]).total() >= 4 * (bags[a].total() + bags[b].total())
    }


def brute_force_clusters(rows):
    return connected_components(rows, find_near_duplicate_pairs(rows))


def connected_components(rows, edges):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in sorted(components.items())
    ]


def generate_text_variants(seed, n_texts, max_edits):
    """Generate variants of a text, excluding the original. Edits use few positions, so some variants are similar by chance."""
    rng = random.Random(seed)
    original = generate_text(seed, 100)
    return [
        replace_words(
            original, rng.sample(range(5, 95, 9), rng.randint(1, max_edits)), n % 3
        )
        for n in range(n_texts)
    ]


@pytest.mark.parametrize("left, right", WEIGHTS)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    trials = [(trial, counts) for trial in range(60) for counts in (left, right)]
    texts = [
        "".join(f"w{trial}-{i} " * n for i, n in enumerate(counts))
        for trial, counts in trials
    ]
    signatures = ShingleBags.of_texts(pa.array(texts), 1).signatures(160)
    expected = sum(map(min, left, right)) / sum(map(max, left, right))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        expected, abs=0.02 * (0 < expected < 1)
    )


def test_signature_is_independent_of_batch():
    texts = [generate_text(n, 7 * n) for n in range(200)]
    batch_signatures = ShingleBags.of_texts(pa.array(texts), 5).signatures(160)
    for n in (0, 1, 9, 199):
        assert np.array_equal(
            ShingleBags.of_texts(pa.array([texts[n]]), 5).signatures(160)[0],
            batch_signatures[n],
        )


def test_threshold_is_inclusive_and_counts_repeated_shingles(documents):
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    texts = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        ["a", "b"] * 50,
        ["a", "b"] * 20,
        ["A", "B"] * 48,
    ]
    clusters_df = find_near_duplicates(documents(map(" ".join, texts)))
    assert [row.class_id for row in sorted(clusters_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
    ]


@pytest.mark.parametrize("fixtures", [[], ["no_broadcast", "tiny_groups"]], ids=str)
def test_variants_chains_duplicates_and_edge_cases_match_brute_force(
    request, table, fixtures
):
    for name in fixtures:
        request.getfixturevalue(name)
    chain = [
        replace_words(generate_text("chain", 100), range(0, 5 * n, 5))
        for n in range(20)
    ]
    boilerplate = [
        f"{generate_text('footer', 60)} {generate_text(n, 25)}" for n in range(30)
    ]
    texts = [
        *generate_text_variants(1, 90, 5),
        *chain,
        *boilerplate,
        *[generate_text("hot", 30)] * 70,
        *EDGE_CASE_TEXTS,
        "one two",
        "ONE\ntwo",
    ]
    rows = list(zip(random.Random(0).sample(range(-999, 999), len(texts)), texts))
    clusters_df = find_near_duplicates(
        table("documents", [*rows, *rows[:9], (None, texts[0])])
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(rows)


def make_token_bags(documents_df, class_id):
    tokens = apply_chunked(SimilarityConfig().tokenize, F.col("text"), "array<bigint>")
    return materialize_to_parquet(
        documents_df.select(
            "doc_id", class_id.alias("class_id"), tokens.alias("tokens")
        )
    )


@pytest.mark.parametrize(
    "max_paired_frequency", [0, 1000], ids=["in blocks", "pair by pair"]
)
def test_cross_class_join_preserves_connectivity(
    documents, monkeypatch, max_paired_frequency
):
    monkeypatch.setattr(overlaps, "MAX_PAIRED_FREQUENCY", max_paired_frequency)
    monkeypatch.setattr(overlaps, "BLOCK_BAGS", 8)
    texts = [
        text[: len(text) - 9 * (n % 8)]
        for seed in (2, 3)
        for n, text in enumerate(generate_text_variants(seed, 90, 4))
    ]
    rows = list(enumerate(texts))
    known_edges = [(a, b) for a, b in find_near_duplicate_pairs(rows) if b < 60]
    class_ids = F.lit(
        [class_id for _, class_id, _, _ in connected_components(rows, known_edges)]
    )
    new_edges = overlaps.find_class_edges(
        make_token_bags(documents(texts), class_ids[F.col("doc_id")]),
        SimilarityConfig(),
    ).collect()
    assert (
        connected_components(rows, known_edges + new_edges)
        == brute_force_clusters(rows)
        != connected_components(rows, known_edges)
    )


def test_new_edges_merge_classes_under_minimum_root(spark):
    def make_edges_df(*edges):
        return spark.createDataFrame(
            pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
        )

    classes = near_dedup._build_class_lookup(
        make_edges_df((2, 3), (4, 5), (4, 6), (8, 9))
    )
    merged = near_dedup._merged(
        classes, make_edges_df((3, 6), (5, 1), (9, 8), (11, 10))
    )
    assert sorted(merged.rows.collect()) == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (9, 8),
        (11, 10),
    ]


def test_prefix_filter_excludes_shared_boilerplate(documents):
    texts = [
        f"{generate_text('footer', 70)} only{n} {generate_text(n, 20)}"
        for n in range(300)
    ]
    assert (
        overlaps._get_prefix_tokens(
            make_token_bags(documents(texts), F.col("doc_id")), SimilarityConfig()
        ).count()
        == 0
    )


def test_dense_cluster_is_connected_without_enumerating_all_pairs(documents):
    texts = [
        replace_words(generate_text("original", 200), [n % 200], n) for n in range(500)
    ]
    edges = overlaps.find_class_edges(
        make_token_bags(documents(texts), F.col("doc_id")), SimilarityConfig()
    ).collect()
    assert {
        class_id
        for _, class_id, _, _ in connected_components(list(enumerate(texts)), edges)
    } == {0}
    # Each document appears in two tiles: one for its own block and one pairing it with the largest class.
    assert len(edges) < 2 * len(texts)


def test_long_text_is_not_truncated(documents):
    prefix = generate_text("start", 150_000)
    texts = [f"{prefix} {generate_text(seed, 100_000)}" for seed in (1, 2)]
    clusters_df = find_near_duplicates(
        documents([*texts, replace_words(texts[0], range(0, 250_000, 100))])
    )
    assert [row.class_id for row in sorted(clusters_df.collect())] == [0, 1, 0]


def test_empty_input(documents):
    assert find_near_duplicates(documents([])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(near_copies(spark, sample_dir).collect()) == brute_force_clusters(
        rows
    )
