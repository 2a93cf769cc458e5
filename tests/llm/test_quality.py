import math
import re
from collections import Counter

import numpy as np
import pytest

from metricframe.llm.arrays import GOLDEN_RATIO_64, hash_spans, mix64
from metricframe.llm.jobs import document_quality
from metricframe.llm.quality import N_BUCKETS, QualityModel
from metricframe.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
NEUTRAL_MODEL = QualityModel(np.zeros(N_BUCKETS))


def reference_quality_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_hand_computed_values(documents):
    [row] = NEUTRAL_MODEL.judge(
        documents(["a b é#\n \na b é#\n \na b é#\r\n<c>"])
    ).collect()
    assert row[1:8] == (10, 15, 5, 1, 9, True, False)


def test_metrics_match_reference(table):
    distinct_words = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b",
        "c a b c",
        "x\u00a0y\u2003z\x1c\x0b\x0cw",
        "l\nl\n\nl \nl",
    ]
    texts += map(
        " ".join,
        [
            distinct_words,
            distinct_words[1:],
            distinct_words[25:] + ["r"] * 25,
            distinct_words[26:] + ["r"] * 26,
        ],
    )
    texts += [generate_text(n, 3000, "fr").replace(" é ", "\n") for n in range(3)] + [
        generate_text("long", 400_000)
    ]
    rows = [*enumerate(texts), (12, texts[12])]
    actual = sorted(NEUTRAL_MODEL.judge(table("documents", rows)).collect())
    assert [row[:7] for row in actual] == sorted(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_log_ratio_averages_smoothed_multinomial_ratios_over_ngrams(documents):
    model = QualityModel.fit(
        documents(["good"] * 500), documents(["good"] * 500 + ["bad"] * 1500 + [None])
    )

    def log_ratio(n_trusted, n_raw):
        raw_prob = (n_raw + 1) / (2000 + N_BUCKETS)
        return np.log((n_trusted + N_BUCKETS * raw_prob) / (500 + N_BUCKETS) / raw_prob)

    good = log_ratio(500, 500)
    bad = log_ratio(0, 1500)
    unseen = log_ratio(0, 0)
    scores = [
        row.log_ratio
        for row in sorted(
            model.judge(documents(["good", "", "bad", "good bad"])).collect()
        )
    ]
    assert scores == pytest.approx([good, 0, bad, (good + bad + unseen) / 3])


def test_drops_noisy_text_and_keeps_unseen_clean_text(documents):
    clean = [generate_text(n, 400) for n in range(160)]
    noisy = [
        generate_text(-n, 400).replace(" ", separator)
        for n, separator in enumerate([" | ", "### "] * 10)
    ]
    scored_df = QualityModel.fit(documents(clean[:80]), documents(clean + noisy)).judge(
        documents(clean[80:] + noisy)
    )
    assert [row.kept for row in sorted(scored_df.collect())] == [True] * 80 + [
        False
    ] * 20


def test_applies_only_base_rules_without_trusted_text(spark, corpus_dir):
    assert document_quality(spark, corpus_dir()).count() == 0
    [row] = document_quality(
        spark,
        corpus_dir(documents=[(1, generate_text(1, 80))], labels=[(1, None, None)]),
    ).collect()
    assert (row.kept, row.log_ratio) == (True, 0)


def test_job_matches_reference_and_labels(spark, sample_dir):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        read_corpus(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    actual = document_quality(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in actual} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts.items()
    }
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.97


def plain_buckets(text):
    """Return the hash buckets of a text's unigrams and bigrams, hashing each individually."""
    tokens = re.findall(
        rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\x20\x09-\x0d]+",
        (text or "").encode(),
    )
    unigrams = [
        hash_spans(
            np.frombuffer(token, np.uint8), np.array([0]), np.array([len(token)])
        )
        for token in tokens
    ]
    bigrams = [
        mix64(first * GOLDEN_RATIO_64 + second)
        for first, second in zip(unigrams, unigrams[1:])
    ]
    return [int(ngram_hash[0]) % N_BUCKETS for ngram_hash in unigrams + bigrams]


def test_log_ratio_and_kept_flag_match_reference(documents):
    trusted = [generate_text(n, 1500) + "." for n in range(12)]
    texts = [
        *trusted,
        *(
            generate_text(n, 60, language)
            for n in (20, 21)
            for language in ("en", "de")
        ),
        "a,b..c é",
        *EDGE_CASE_TEXTS,
    ]
    buckets = list(map(plain_buckets, texts))
    trusted_counts = Counter(sum(buckets[: len(trusted)], []))
    raw_counts = Counter(sum(buckets + buckets[13:16:2] * 200, []))
    n_trusted = trusted_counts.total() + N_BUCKETS
    n_raw = raw_counts.total() + N_BUCKETS

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / n_raw
        return math.log(
            (trusted_counts[bucket] + N_BUCKETS * raw_prob) / n_trusted / raw_prob
        )

    expected = [
        sum(map(log_ratio, text_buckets)) / max(len(text_buckets), 1)
        for text_buckets in buckets
    ]
    model = QualityModel.fit(
        documents(trusted), documents(texts + texts[13:16:2] * 200)
    )
    actual = sorted(model.judge(documents(texts)).collect())
    assert [row.log_ratio for row in actual] == pytest.approx(expected)
    assert [row.kept for row in actual] == [
        not row.base_failed and ratio >= -0.3 for row, ratio in zip(actual, expected)
    ]
    assert [row.kept for row in actual[12:16]] == [True, False, True, False]
