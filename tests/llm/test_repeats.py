import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricframe.llm import loser_tree, repeats
from metricframe.llm.arrays import common_prefix_lengths, lengths_to_offsets
from metricframe.llm.front_coding import FrontCoder
from metricframe.llm.jobs import repeated_passages
from metricframe.llm.repeats import remove_repeats
from metricframe.llm.suffixes import SuffixRecordLayout
from metricframe.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text


def brute_force_remove_repeats(rows, window=50):
    """Map each document ID to its byte count, removed spans and retained bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removed = {
            start + i
            for start, ngram in enumerate(windows)
            if ngram in seen
            for i in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__contains__)
            if is_removed
        ]
        retained = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        result[doc_id] = (len(data), [(run[0], run[-1] + 1) for run in runs], retained)
        seen.update(windows)
    return result


def run_remove_repeats(documents, **options):
    return {
        row.doc_id: (row.n_bytes, row.spans, row.kept)
        for row in remove_repeats(documents, **options).collect()
    }


def generate_sorted_runs(seed, n_runs, n_strings, width=21):
    """Generate distinct strings with long common prefixes and split them randomly into sorted runs."""
    rng = np.random.default_rng(seed)
    strings = np.unique(
        (rng.random((n_strings, width)) < 0.15).astype(np.uint8) * 255, axis=0
    )
    run_ids = rng.integers(n_runs, size=len(strings))
    runs = [strings[run_ids == run_id] for run_id in range(n_runs)]
    prefix_lengths = np.concatenate([common_prefix_lengths(rows) for rows in runs])
    return (
        strings,
        np.vstack(runs),
        prefix_lengths,
        lengths_to_offsets([len(rows) for rows in runs]),
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 1000), st.integers(1, 19), st.integers(1, 1500))
def test_loser_tree_merges_runs_and_computes_prefix_lengths(seed, n_runs, n_strings):
    expected, strings, prefix_lengths, offsets = generate_sorted_runs(
        seed, n_runs, n_strings
    )
    order, merged_prefix_lengths = loser_tree.merge_runs(
        strings, prefix_lengths, offsets
    )
    assert np.array_equal(strings[order], expected)
    assert np.array_equal(merged_prefix_lengths, common_prefix_lengths(expected))


def test_merge_does_not_recompare_known_common_prefixes(monkeypatch):
    _, strings, prefix_lengths, offsets = generate_sorted_runs(1, 8, 180)
    matched_byte_counts = []
    original_common_prefix = loser_tree._RowComparator.common_prefix

    def common_prefix_spy(comparator, left, right, known_lengths):
        lengths = original_common_prefix(comparator, left, right, known_lengths)
        matched_byte_counts.append((lengths - known_lengths).sum())
        return lengths

    monkeypatch.setattr(loser_tree._RowComparator, "common_prefix", common_prefix_spy)
    _, merged_prefix_lengths = loser_tree.merge_runs(strings, prefix_lengths, offsets)
    assert (
        sum(matched_byte_counts) == merged_prefix_lengths.sum() - prefix_lengths.sum()
    )


def test_front_coding_round_trips_runs():
    layout = SuffixRecordLayout(50)
    data = np.frombuffer(((generate_text(1, 400) + "\x00") * 2).encode(), np.uint8)
    records, prefix_lengths = layout.sort(
        next(layout.anchored(data, np.array([0, len(data)]), np.array([-7])))
    )
    coder = FrontCoder(layout)
    decoded, _, offsets = coder.decode(
        [
            coder.encode(records[:9], prefix_lengths[:9]),
            coder.encode(records[9:], prefix_lengths[9:]),
        ]
    )
    assert decoded.tobytes() == records.tobytes()
    assert offsets.tolist() == [0, 9, len(records)]
    assert (records["far"] - records["near"] + 1).sum() == len(data) - 49


def test_removes_50_byte_repeats_but_keeps_49_byte_repeats(documents):
    passage = generate_text("passage", 40)[:50]
    texts = [
        f"<{passage}>{passage}",
        f"({passage})",
        f"[{passage[:49]}]",
        passage[:25],
        passage[25:],
        passage * 2,
    ]
    actual = run_remove_repeats(documents(texts))
    assert [actual[n][1] for n in range(6)] == [[], [(1, 51)], [], [], [], [(0, 100)]]


@pytest.mark.parametrize(
    "options", [{}, {"range_bytes": 2000, "fan_out": 4}, {"window": 16}], ids=str
)
def test_overlapping_repeats_match_brute_force(table, options):
    rng = random.Random(3)
    original = generate_text("original", 120, "fr")
    footer = generate_text("footer", 14)
    texts = [replace_words(original, rng.sample(range(120), n % 9)) for n in range(40)]
    texts += [
        f"{generate_text(n, n % 5)}{footer}{generate_text(n % 7, 9)}" for n in range(90)
    ]
    texts += ["".join(rng.choices("a\x00", [30, 1], k=400)) for _ in range(12)]
    texts += [f"{n} {footer} " * 3 for n in range(60)]
    texts += ["ab" * 200, "b" + "ab" * 30 + "c" + "ab" * 90, *EDGE_CASE_TEXTS]
    rows = list(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts))], texts)
    )
    actual = run_remove_repeats(
        table("documents", [*rows, *rows[:5], (None, original)]), **options
    )
    assert actual == brute_force_remove_repeats(rows, options.get("window", 50))


def test_very_long_repeats_are_removed_as_single_spans(documents):
    long_text = generate_text("long", 250_000)
    actual = run_remove_repeats(
        documents(
            [long_text, "x" * 1_500_000, f"new {long_text}", "x" * 1_000_000 + "y"]
        )
    )
    assert [actual[n][1] for n in range(4)] == [
        [],
        [],
        [(4, 4 + len(long_text))],
        [(0, 1_000_000)],
    ]


def test_passage_in_every_document_does_not_skew_range_partitions(arrow_table):
    layout = SuffixRecordLayout(50)
    header = generate_text("header", 12)
    batches = arrow_table(
        "documents", [(n, header + generate_text(n, 8)) for n in range(3000)]
    ).to_batches()
    seeds = np.sort(
        np.concatenate(
            [
                layout.seeds(records)
                for records in repeats._iter_anchored_records(layout, batches)
            ]
        )
    )
    [runs_batch] = repeats._sort_runs(
        layout, np.unique(seeds[:: len(seeds) // 40]), 1, 10**9, iter(batches)
    )
    run_sizes = np.diff(FrontCoder(layout).decode(runs_batch["run"].to_pylist())[2])
    assert run_sizes.max() < 2 * run_sizes.mean()


def test_handles_empty_input_and_texts_shorter_than_window(documents):
    assert run_remove_repeats(documents([])) == {}
    assert run_remove_repeats(documents([None, "short"])) == {
        0: (0, [], b""),
        1: (5, [], b"short"),
    }


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_remove_repeats(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(repeated_passages(spark, sample_dir).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in expected.items()
    ]
