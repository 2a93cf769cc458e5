"""Test PII detection and redaction. All names, numbers and credentials are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricframe.llm.arrays import lengths_to_offsets
from metricframe.llm.crf import LinearChainCRF
from metricframe.llm.jobs import personal_data_report
from metricframe.llm.pii import LABELLED_SCHEMA, PiiModel, redact
from metricframe.llm.pii_patterns import pattern_spans
from tests.llm import plain_patterns
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture
def chain():
    """Return a random three-label CRF and the features, labels and offsets of a batch of sequences."""
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([3, 1, 5, 2, 5, 4]))
    model = LinearChainCRF(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    return (
        model,
        rng.integers(6, size=(2, offsets[-1])),
        rng.integers(3, size=offsets[-1]),
        offsets,
    )


def path_scores(model, features):
    emissions = model.weights[features].sum(axis=0)
    paths = product(range(3), repeat=len(emissions))
    return {
        path: emissions[range(len(path)), path].sum()
        + model.transitions[(0, *path[:-1]), path].sum()
        for path in paths
    }


def test_viterbi_and_likelihood_match_brute_force(chain):
    model, features, labels, offsets = chain
    expected_labels, expected_loss = [], 0
    for start, end in zip(offsets, offsets[1:]):
        scores = path_scores(model, features[:, start:end])
        expected_labels += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(labels[start:end])]
        )
    assert model.decode(features, offsets).tolist() == expected_labels
    assert model.loss(features, labels, offsets)[0] == pytest.approx(expected_loss)


def test_pruning_sequences_preserves_best_paths():
    rng = np.random.default_rng(1)
    offsets = np.arange(0, 124, 4)
    for bias in np.linspace(0, 3, 30):
        model = LinearChainCRF(
            rng.normal(size=(40, 3)) + [bias, 0, 0], 2 * rng.normal(size=(3, 3))
        )
        features = rng.integers(40, size=(2, offsets[-1]))
        scores = (
            path_scores(model, features[:, start : start + 4]) for start in offsets[:-1]
        )
        assert model.decode(features, offsets).tolist() == [
            label for s in scores for label in max(s, key=s.get)
        ]


def reference_viterbi(model, features):
    best_scores = model.transitions[0]
    backpointers = []
    for emissions in model.weights[features].sum(axis=0):
        state_scores = best_scores + emissions
        candidate_scores = state_scores[:, None] + model.transitions
        best_scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    path = [state_scores.argmax()]
    for backpointer in backpointers[-2::-1]:
        path.append(backpointer[path[-1]])
    return path[::-1]


def make_sparse_chain(seed, n_tokens):
    """Return a CRF with two span types that narrowly favours label 0 on feature 0, and features that are mostly 0."""
    rng, (prev_label, next_label) = np.random.default_rng(seed), np.indices((5, 5))
    allowed = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    transitions = np.where(allowed, -rng.uniform(0, 6, (5, 5)), -1e4)
    transitions[[0, 2, 4], [0, 2, 4]] = 0
    weights = np.vstack(
        [[rng.uniform(0.1, 2), 0, 0, 0, 0], 6 * rng.normal(size=(9, 5))]
    )
    return LinearChainCRF(weights, transitions), rng.integers(1, 10, (1, n_tokens)) * (
        rng.random(n_tokens) < 0.02
    )


def test_splitting_at_unambiguous_tokens_preserves_best_paths():
    offsets = lengths_to_offsets(np.array([700, 1, 60, 2, 237]))
    for seed in range(60):
        model, features = make_sparse_chain(seed, offsets[-1])
        paths = (
            reference_viterbi(model, features[:, start:end])
            for start, end in zip(offsets, offsets[1:])
        )
        assert model.decode(features, offsets).tolist() == [
            label for path in paths for label in path
        ]


def test_long_sequence_is_searched_only_around_ambiguous_tokens(monkeypatch):
    (model, _), original_best_paths, lengths = (
        make_sparse_chain(0, 0),
        LinearChainCRF._best_paths,
        [],
    )
    features = np.zeros((1, 1_000_000), np.int64)
    features[0, 5000::10_000] = 1
    model.weights[1] = [0, 30, 0, 0, 0]

    def spy_best_paths(self, scores, offsets):
        lengths.extend(np.diff(offsets))
        return original_best_paths(self, scores, offsets)

    monkeypatch.setattr(LinearChainCRF, "_best_paths", spy_best_paths)
    assert np.array_equal(
        model.decode(features, np.array([0, features.size])) == 1, features[0] == 1
    )
    assert len(lengths) == 100 and max(lengths) < 1000


def test_gradients_match_finite_differences(chain):
    model, *sequences = chain
    loss, *gradients = model.loss(*sequences)
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (model.loss(*sequences)[0] - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a_@@..--+ (é0",
        "1",
        "12",
        "255",
        "256",
        "007",
        "b.c",
        "@d.e",
        "1.2",
        "4111 1111 1111 1111",
        "+49 30 12345",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(30_000)
    ]
    expected = list(map(plain_patterns.spans, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        plain_patterns.PATTERNS
    )


@pytest.mark.parametrize("unit", ["a", "1", "a@", "@a", "+1 ", "1 ", "999."])
def test_long_near_matches_run_in_linear_time(unit):
    assert pattern_spans(unit * 300_000) == []


def example(seed):
    """Return a text containing a name, secret key, local phone number or hard negative, and its expected spans."""
    rng = random.Random(seed)
    name = generate_text((seed, "name"), 2, "de").title()
    key = f"{rng.getrandbits(128):032x}"
    kind, cue, value = rng.choice(
        [
            ("name", "Dr. ", name),
            ("secret", "key=", key),
            ("phone", "", f"({rng.randint(200, 999)}) 555-01{rng.randint(10, 99)}"),
            (None, "commit ", key),
            (None, "", name),
            (None, "in ", str(rng.randint(100, 2100))),
        ]
    )
    prefix = f"😀 {generate_text((seed, 1), rng.randrange(8), 'fr')} {cue}"
    return f"{prefix}{value} {generate_text((seed, 2), rng.randrange(8))}", [
        (kind, len(prefix), len(prefix + value))
    ] * bool(kind)


def make_labelled_df(spark, rows):
    schema = to_arrow_schema(StructType.fromDDL(LABELLED_SCHEMA))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, [("name", 0, 1)]),
        ("a b", None),
        ("a\nb c", [None, (None, 0, 1), ("name", -3, 99), ("phone", 2, 3)]),
    ]
    return PiiModel.fit(
        make_labelled_df(spark, [*map(example, range(600)), *edge_cases])
    )


def test_detects_held_out_spans_and_ignores_hard_negatives(model):
    texts, spans = zip(*map(example, range(1000, 1500)))
    assert (
        np.mean(
            [actual == expected for actual, expected in zip(model.tag(texts), spans)]
        )
        >= 0.98
    )


def test_tagging_is_independent_of_batch_and_does_not_truncate(model):
    texts = [text for text, _ in map(example, range(2000, 2030))] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert model.tag(texts) == [model.tag([text])[0] for text in texts]
    long_text = generate_text(1, 30_000) + " key=0123456789abcdef0123456789abcdef"
    assert model.tag([long_text]) == [[("secret", len(long_text) - 32, len(long_text))]]


def test_reports_and_redacts_both_tagger_and_pattern_spans(model, table):
    text = "é😀 Dr. Schung Keiter ou ada@example.org or +1 (212) 555-0142 ou (212) 555-0143 ly 10.0.0.1"
    documents_df = table(
        "documents", [(0, text), (0, text), *enumerate(EDGE_CASE_TEXTS, 1)]
    )
    report = sorted(
        personal_data_report(documents_df, model).drop("base_sha256").collect()
    )
    assert (
        report[:2]
        == [(0, 1, 1, 0, 1, "email:24:39,ip:82:90,phone:43:60,phone:64:78,name:7:20")]
        * 2
    )
    assert report[2:] == [(n, 0, 0, 0, 0, "") for n in range(1, 11)]
    redacted = (
        documents_df.orderBy("doc_id")
        .select(redact(F.col("text"), model.find(F.col("text"))))
        .collect()
    )
    assert [row[0] for row in redacted[1:]] == [
        "é😀 Dr. [NAME] ou [EMAIL] or [PHONE] ou [PHONE] ly [IP]",
        *EDGE_CASE_TEXTS,
    ]


def test_uses_only_patterns_without_training_data(spark, documents):
    untrained_model = PiiModel.fit(make_labelled_df(spark, []))
    assert (
        personal_data_report(documents(["Dr. Who, a@b.c"]), untrained_model)
        .first()
        .spans
        == "email:9:14"
    )
    assert personal_data_report(documents([]), untrained_model).count() == 0
