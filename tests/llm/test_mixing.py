import numpy as np
import pyarrow as pa
import pytest

from metricframe.llm.jobs import MIX_WEIGHTS, mixing_rates
from metricframe.llm.mixing import (
    DomainMemberships,
    classify_domains,
    resample_corpus,
    fit_rates,
    fill_missing_weights,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text

pytestmark = pytest.mark.usefixtures("no_python")

NEAR_UNIFORM_PROBS = [[0.55, 0.45], [0.45, 0.55]]


@pytest.fixture
def fitted(spark):
    """Return a function that fits sampling rates and copy counts from token counts and posteriors over domains a, b, ..."""

    def fit(token_counts, posteriors, weights, **options):
        columns = {
            "doc_id": range(len(token_counts)),
            "n_tokens": token_counts,
            "posterior": np.float64(posteriors).tolist(),
        }
        memberships = DomainMemberships(
            "abc"[: len(posteriors[0])], spark.createDataFrame(pa.table(columns))
        )
        rates_df = fit_rates(memberships, weights, **options)
        return np.array(
            rates_df.orderBy("doc_id").select("rate", "n_copies").collect()
        ).T

    return fit


def test_hard_membership_rate_is_target_over_available_tokens(fitted):
    rates, _ = fitted(
        [600, 200, 100, 100],
        np.eye(3)[[0, 0, 1, 2]],
        {"a": 2, "b": 1, "c": 0, "x": 9},
        total_tokens=600,
    )
    assert rates == pytest.approx([0.5, 0.5, 2, 0])


def test_soft_memberships_meet_targets_in_expectation(fitted):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 900, 4000)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 4000)
    rates, copies = fitted(
        token_counts, posteriors, {"a": 0.3, "b": 0.4, "c": 0.3}, total_tokens=1e6
    )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [3e5, 4e5, 3e5], rel=0.005
    )
    assert (copies * token_counts) @ posteriors == pytest.approx(
        [3e5, 4e5, 3e5], rel=0.05
    )
    assert rates.min() == 0 and rates.max() <= 4
    assert (np.abs(copies - rates) < 1).all()


def test_infeasible_target_is_capped_at_max_rate(fitted):
    rates, _ = fitted(
        [1000, 10], np.eye(2), {"a": 1, "b": 1}, total_tokens=1000, max_rate=3
    )
    assert rates == pytest.approx([0.5, 3])


def test_fit_converges_for_near_uniform_memberships(fitted):
    rates, _ = fitted(
        [1000, 1000], NEAR_UNIFORM_PROBS, {"a": 0.53, "b": 0.47}, total_tokens=2000
    )
    assert rates == pytest.approx([1.6, 0.4], abs=0.002)


def test_unweighted_domain_is_not_silently_dropped(spark, fitted):
    with pytest.raises(ValueError, match="c have no weight"):
        fitted([1, 1, 1], np.eye(3), {"a": 1, "b": 1})
    rows = pa.table(
        {
            "doc_id": [0, 1, 2],
            "n_tokens": [500, 300, 200],
            "posterior": np.eye(3).tolist(),
        }
    )
    weights = fill_missing_weights(
        DomainMemberships("abc", spark.createDataFrame(rows)), {"a": 1, "b": 3, "x": 9}
    )
    assert weights == {"a": 200, "b": 600, "c": 200}


def test_infeasible_weights_warn_and_return_closest_mix(fitted):
    with pytest.warns(UserWarning, match="out of reach"):
        rates, _ = fitted(
            [1000, 1000], NEAR_UNIFORM_PROBS, {"a": 0.9, "b": 0.1}, max_rate=1
        )
    # The second rate minimises (550 + 450 r - 1000)² + (450 + 550 r - 1000 / 9)².
    assert rates == pytest.approx([1, 29 / 909], abs=1e-5)


def test_default_total_is_limited_by_scarcest_domain(fitted):
    rates, _ = fitted([1000, 10], np.eye(2), {"a": 1, "b": 1}, max_rate=1)
    assert rates == pytest.approx([0.01, 1])


def test_corpus_matching_weights_is_not_downsampled(fitted):
    rates, _ = fitted([700, 300], np.eye(2), {"a": 0.7, "b": 0.3}, max_rate=1)
    assert list(rates) == [1, 1]


def test_default_total_is_largest_feasible_for_soft_memberships(fitted):
    rates, _ = fitted(
        [1000, 1000], [[0.9, 0.1], [0.2, 0.8]], {"a": 0.7, "b": 0.3}, max_rate=1
    )
    assert rates == pytest.approx([1, 0.4], abs=0.001)


@pytest.mark.parametrize("n_tokens, rate", [(5, 1), (200, 0.25)])
def test_upper_bound_downsamples_only_its_own_domain(fitted, n_tokens, rate):
    rates, _ = fitted(
        [600, 350, n_tokens],
        np.eye(3),
        {"a": 0.6, "b": 0.35, "c": 0.05},
        max_rate=1,
        at_most=["c"],
    )
    assert rates == pytest.approx([1, 1, rate])


@pytest.mark.parametrize("weight", [-1, float("nan")])
def test_rejects_invalid_weights(fitted, weight):
    with pytest.raises(ValueError):
        fitted([1], [[1]], {"a": weight})


def test_classifies_unlabelled_and_edge_case_texts(spark, table):
    languages = [*SYLLABLES] * 20
    texts = [
        generate_text(n, 200, language) for n, language in enumerate(languages)
    ] + [generate_text(1, 200_000, "de"), *EDGE_CASE_TEXTS]
    labels = pa.table(
        {
            "doc_id": [*range(30), 0, 31, 999, None],
            "domain": [*languages[:30], "en", None, "gone", "en"],
        }
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    memberships = classify_domains(
        table("documents", rows), spark.createDataFrame(labels)
    )
    actual = sorted(memberships.rows.collect())
    assert memberships.domains == ["de", "en", "fr"]
    assert [row.n_tokens for row in actual] == [
        len((text or "").encode().split()) for text in texts
    ]
    assert [memberships.domains[np.argmax(row.posterior)] for row in actual[:61]] == [
        *languages,
        "de",
    ]
    assert [sum(row.posterior) for row in actual] == pytest.approx([1] * len(texts))
    assert actual[61].posterior == pytest.approx([1 / 3] * 3)


def test_resampling_replicates_entire_rows(spark, documents):
    input_df = documents(["a", "b", None]).selectExpr(
        "*", "9 AS n_copies", "9 AS drawn_id"
    )
    resampled_df = resample_corpus(
        input_df, spark.range(3).selectExpr("id AS doc_id", "id AS n_copies")
    )
    _, once, twice = input_df.collect()
    assert (resampled_df.columns, resampled_df.orderBy("doc_id").collect()) == (
        input_df.columns,
        [once, twice, twice],
    )


def test_samples_each_document_once_without_labels(spark, corpus_dir):
    assert mixing_rates(spark, corpus_dir()).count() == 0
    assert mixing_rates(spark, corpus_dir(documents=[(1, "a b")])).collect() == [
        (1, 2, None, [], 1.0, 1)
    ]


def test_job_matches_target_weights(spark, sample_dir):
    shares_df = mixing_rates(spark, sample_dir).selectExpr(
        "inline(posterior)", "rate * n_tokens AS tokens"
    )
    domain_tokens = dict(
        shares_df.selectExpr("key", "value * tokens AS tokens")
        .groupBy("key")
        .sum()
        .collect()
    )
    total_tokens = sum(domain_tokens.values())
    total_weight = sum(MIX_WEIGHTS[domain] for domain in domain_tokens)
    assert len(domain_tokens) > 2
    assert domain_tokens == pytest.approx(
        {
            domain: total_tokens * MIX_WEIGHTS[domain] / total_weight
            for domain in domain_tokens
        },
        rel=0.01,
    )
