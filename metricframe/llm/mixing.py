"""Resampling a corpus to target domain weights when documents have soft domain memberships.

A naive Bayes classifier, trained on a table of labels, assigns each document a posterior over the
domains. Projected gradient descent then fits a sampling rate per document, minimising the squared error
between each domain's expected token count and its target. Everything runs in plain Spark SQL.

A token is a run of characters other than ASCII whitespace; null text has no tokens. Rows are deduplicated
by `doc_id`, and rows with a null `doc_id` are dropped. Other columns are ignored, regardless of name.
"""

import math
import warnings
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.llm.descent import (
    MixTarget,
    GradientStep,
    StepAggregates,
    run_gradient_descent,
)
from metricframe.llm.tables import (
    MAX_LABELS,
    deduplicate_by_id,
    sample_per_label,
    uniform,
)
from metricframe.operators.skew import LookupTable, broadcast_if_small
from metricframe.sources.scratch import materialize, materialize_to_parquet

# Number of feature hashing buckets, which bounds the size of the broadcast classifier.
N_FEATURES = 1 << 16

# Weight of the pooled word distribution in each domain's distribution, so that no word has zero probability.
_SMOOTHING = 0.1
# Documents whose posteriors match to three decimals would get the same gradient updates, so they share a rate.
_PROFILE_EXPR = "transform(posterior, p -> int(1000 * p + 0.5))"
# Checkpoint the rates after this many steps. In between, each pass replays the steps since the last checkpoint.
_STEPS_PER_CHECKPOINT = 16


@dataclass(frozen=True)
class DomainMemberships:
    """`rows` has `doc_id`, `n_tokens` and `posterior`, an array with one entry for each of the `domains`."""

    domains: Sequence[str]
    rows: DataFrame


def classify_domains(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_domain: int = 1000,
    max_domains: int = MAX_LABELS,
) -> DomainMemberships:
    """Train on up to `examples_per_domain` documents per `domain` in `labels`, then score every text in full.

    Log likelihoods are divided by the square root of the token count, since words are not independent.
    A text without tokens gets a uniform posterior. Null labels and unknown ids are ignored in training.
    The classifier is broadcast and takes up to 0.5 MB per domain; exceeding `max_domains` raises ValueError.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    matched_labels = labels.select("doc_id", F.col("domain").cast("string")).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    examples = F.broadcast(
        materialize(
            sample_per_label(
                materialize(matched_labels), "domain", examples_per_domain, max_domains
            )
        )
    )
    counts = (
        _extract_features(texts.join(examples, "doc_id"), "domain")
        .dropna()
        .groupBy("domain", "feature")
        .count()
    )
    counts = materialize(counts)
    totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))

    freqs = [
        F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0)) / n
        for domain, n in totals.items()
    ]
    log_probs = [
        F.log((1 - _SMOOTHING) * freq + _SMOOTHING * sum(freqs) / len(freqs))
        for freq in freqs
    ]
    model = counts.groupBy("feature").agg(
        F.array(*log_probs).cast("array<double>").alias("weights")
    )
    log_likelihoods = [
        F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)) for i in range(len(totals))
    ]
    scored = (
        _extract_features(texts, "doc_id")
        .join(F.broadcast(model), "feature", "left")
        .groupBy("doc_id")
        .agg(
            F.count("feature").alias("n_tokens"),
            F.array(*log_likelihoods).cast("array<double>").alias("evidence"),
        )
        .selectExpr(
            "*",
            "transform(evidence, e -> exp((e - array_max(evidence)) / sqrt(1 + n_tokens))) AS odds",
        )
        .selectExpr("*", "aggregate(odds, 0D, (total, odd) -> total + odd) AS all_odds")
        .selectExpr(
            "doc_id", "n_tokens", "transform(odds, odd -> odd / all_odds) AS posterior"
        )
    )
    return DomainMemberships(list(totals), materialize_to_parquet(scored))


def fit_rates(
    memberships: DomainMemberships,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    at_most: Collection[str] = (),
) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `posterior` by domain, `rate` in [0, `max_rate`] and `n_copies`.

    `n_copies` is the rate stochastically rounded using the id's hash, so its expectation equals the rate. Weights
    are normalised to sum to 1 over the trained domains. A trained domain without a weight raises ValueError: set
    it to 0 to drop it, or use `fill_missing_weights`. If all weights are 0, every rate is min(1, `max_rate`).
    For domains in `at_most` the target is only an upper bound: they are downsampled to it but may fall short.
    `total_tokens` defaults to the largest total that satisfies the weights without exceeding the corpus size,
    or to 1% less if that takes more than 100 steps. If no total satisfies them, it is the largest total for
    which the scarcest domain could fill its share on its own.

    Each step runs one aggregation and collects only one sum per domain. The `residual` column is the largest
    deviation of any domain from its target, as a fraction of the total. It exceeds `tolerance` only if the targets
    are infeasible, in which case the closest achievable rates are returned and a warning is issued.
    """
    if (
        max_rate <= 0
        or tolerance <= 0
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "the weights must be finite and not negative, and max_rate and tolerance positive"
        )
    domains = memberships.domains
    if unweighted := [domain for domain in domains if domain not in weights]:
        raise ValueError(f"the domains {', '.join(unweighted)} have no weight")
    rates_df = memberships.rows.withColumn("rate", F.lit(min(float(max_rate), 1.0)))
    residual = 0.0
    if (
        any(weights[domain] for domain in domains)
        and (domain_tokens := _count_domain_tokens(memberships)).any()
    ):
        shares = np.array([weights[domain] for domain in domains]) / sum(
            weights[domain] for domain in domains
        )
        is_capped = np.array([domain in at_most for domain in domains])
        total = (
            max_feasible_total(domain_tokens, shares, is_capped, max_rate)
            if total_tokens is None
            else total_tokens
        )
        rates = _DistributedRates(memberships, max_rate)
        residual = float(
            run_gradient_descent(
                rates,
                MixTarget(domain_tokens, shares, is_capped, total),
                max_rate,
                tolerance,
                total_tokens is None,
            )
        )
        rates_df = rates.by_document()
    if residual > tolerance:
        warnings.warn(
            f"the targets are out of reach: a domain is off by {residual:.3g} of the total"
        )

    return rates_df.select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(
            F.array(*map(F.lit, domains)).cast("array<string>"), "posterior"
        ).alias("posterior"),
        "rate",
        F.floor(F.col("rate") + uniform("doc_id", F.lit("mixing"))).alias("n_copies"),
        F.lit(residual).alias("residual"),
    )


def fill_missing_weights(
    memberships: DomainMemberships, weights: Mapping[str, float]
) -> Mapping[str, float]:
    """Return weights for all trained domains. Unweighted domains keep their corpus share; the others split the rest."""
    if weights.keys() >= set(memberships.domains):
        return weights
    domain_tokens = dict(
        zip(memberships.domains, _count_domain_tokens(memberships).tolist())
    )
    weighted = domain_tokens.keys() & weights.keys()
    scale = sum(domain_tokens[domain] for domain in weighted) / (
        sum(weights[domain] for domain in weighted) or 1
    )
    return domain_tokens | {domain: scale * weights[domain] for domain in weighted}


def max_feasible_total(
    domain_tokens: np.ndarray,
    shares: np.ndarray,
    is_capped: np.ndarray,
    max_rate: float,
) -> float:
    """Return the largest total for which each domain alone could fill its share, with the mix at most corpus-sized."""
    total = domain_tokens.sum()
    must_fill = (shares > 0) & (domain_tokens > 0) & ~is_capped
    if not must_fill.any():
        return total
    # The unused part of a capped domain's share does not count towards the size of the mix.
    for _ in range(is_capped.sum()):
        is_underfilled = is_capped & (domain_tokens < shares * total)
        total = domain_tokens[~is_underfilled].sum() / shares[~is_underfilled].sum()
    return min(total, *(max_rate * domain_tokens[must_fill] / shares[must_fill]))


def resample_corpus(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row `n_copies` times, preserving all columns regardless of name.

    Rows with duplicate ids are each repeated that many times. Rows whose id is null or has no rate are dropped.
    """
    copy_counts = broadcast_if_small(
        rates.filter("n_copies > 0").select("doc_id", "n_copies")
    )
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    return packed.join(copy_counts, "doc_id").selectExpr(
        "inline(array_repeat(row, int(n_copies)))"
    )


def _extract_features(texts: DataFrame, key_col: str) -> DataFrame:
    """Return `key_col` with each token's hashed `feature`. A text without tokens yields rows with a null feature."""
    words = texts.select(key_col, F.explode_outer(F.split("text", r"\s")).alias("word"))
    return words.select(
        key_col,
        F.when(F.col("word") != "", F.hash("word").bitwiseAND(N_FEATURES - 1)).alias(
            "feature"
        ),
    )


def _count_domain_tokens(memberships: DomainMemberships) -> np.ndarray:
    sums = (
        F.sum(F.col("n_tokens") * F.col("posterior")[i])
        for i in range(len(memberships.domains))
    )
    return np.array(
        [tokens or 0.0 for tokens in memberships.rows.select(*sums).collect()[0]]
    )


class _DistributedRates:
    """DataFrame-backed `SamplingRates`, with one row per profile (documents with the same rounded posterior)."""

    def __init__(self, memberships: DomainMemberships, max_rate: float):
        self._documents = memberships.rows.withColumn("profile", F.expr(_PROFILE_EXPR))
        self._domains = range(len(memberships.domains))
        self._max_rate = f"{float(max_rate)!r}D"
        mean_template = "coalesce(try_divide(sum(n_tokens * posterior[{0}]), sum(n_tokens)), avg(posterior[{0}]))"
        initial_rate = f"least({self._max_rate}, 1)"
        profiles = self._documents.groupBy("profile").agg(
            F.expr("sum(n_tokens) AS tokens"),
            F.expr(
                f"array({', '.join(map(mean_template.format, self._domains))}) AS posterior"
            ),
            F.expr(
                f"struct({initial_rate} AS rate, {initial_rate} AS previous) AS state"
            ),
        )
        self._stored = materialize(profiles)
        self._steps = []

    def try_step(self, step: GradientStep) -> StepAggregates:
        trial_rates = (
            self._current()
            .selectExpr("*", f"explode(array({_step_to_literal(step)})) AS step")
            .selectExpr(
                "tokens",
                "posterior",
                f"{self._ahead('state')} AS ahead",
                f"{self._cut()} AS cut",
            )
            .selectExpr("*", f"{self._projected('ahead - cut')} AS rate")
        )
        expected = ", ".join(
            f"sum(tokens * rate * posterior[{i}])" for i in self._domains
        )
        agg_exprs = (
            f"array({expected})",
            "sum(tokens * pow(rate - ahead, 2))",
            "sum(tokens * greatest(-cut, 0))",
        )
        expected, *rest = trial_rates.selectExpr(*agg_exprs).collect()[0]
        return StepAggregates(np.array(expected), *rest)

    def take_step(self, step: GradientStep) -> None:
        self._steps.append(step)
        if len(self._steps) == _STEPS_PER_CHECKPOINT:
            self._stored, self._steps = materialize(self._current()), []

    def by_document(self) -> DataFrame:
        return LookupTable(
            self._current().select("profile", "state.rate"), ["profile"]
        ).attach(self._documents)

    def _current(self) -> DataFrame:
        if not self._steps:
            return self._stored
        rate = self._projected(f"{self._ahead('s')} - {self._cut()}")
        steps = ", ".join(map(_step_to_literal, self._steps))
        update_fn = f"(s, step) -> struct({rate} AS rate, s.rate AS previous)"
        initial_state = "CAST(state AS struct<rate: double, previous: double>)"
        return self._stored.withColumn(
            "state", F.expr(f"aggregate(array({steps}), {initial_state}, {update_fn})")
        )

    def _ahead(self, state: str) -> str:
        return f"({state}.rate + step.momentum * ({state}.rate - {state}.previous))"

    def _cut(self) -> str:
        return (
            f"({' + '.join(f'posterior[{i}] * step.cuts[{i}]' for i in self._domains)})"
        )

    def _projected(self, rate: str) -> str:
        return f"least(greatest({rate}, 0D), {self._max_rate})"


def _step_to_literal(step: GradientStep) -> str:
    """Format a step as a SQL literal, rounding `cuts` so that summation order across tasks does not affect rates."""
    return f"struct({step.momentum!r}D AS momentum, array({', '.join(f'{cut:.9e}D' for cut in step.cuts)}) AS cuts)"
