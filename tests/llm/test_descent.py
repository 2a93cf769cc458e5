"""Test gradient descent against an active-set solver, using random soft memberships and NumPy-backed rates."""

import numpy as np
import pyarrow as pa
import pytest

from metricframe.llm.descent import MixTarget, StepAggregates, run_gradient_descent
from metricframe.llm.mixing import DomainMemberships, fit_rates, max_feasible_total

SHARES = np.array([0.18, 0.45, 0.14, 0.18, 0.05])
LAST_IS_CAPPED = np.arange(5) == 4


class ArrayRates:
    def __init__(self, tokens, posteriors, max_rate):
        self._tokens = tokens
        self._posteriors = posteriors
        self._max_rate = max_rate
        self.rates = self._previous = np.ones(len(tokens))

    def try_step(self, step):
        lookahead = self.rates + step.momentum * (self.rates - self._previous)
        decrements = self._posteriors @ step.cuts
        self._tried = np.minimum(np.maximum(lookahead - decrements, 0), self._max_rate)
        squared_step_norm = self._tokens @ (self._tried - lookahead) ** 2
        weighted_increase = self._tokens @ np.maximum(-decrements, 0)
        return StepAggregates(
            (self._tokens * self._tried) @ self._posteriors,
            squared_step_norm,
            weighted_increase,
        )

    def take_step(self, _):
        self._previous, self.rates = self.rates, self._tried


def problem(seed, n_documents):
    rng = np.random.default_rng(seed)
    concentration = rng.choice([0.02, 0.1, 0.5, 2])
    posteriors = rng.dirichlet(
        rng.dirichlet(np.ones(5) * rng.choice([0.5, 2, 10])) * concentration * 5 + 1e-3,
        n_documents,
    )
    return rng.integers(10, 2000, n_documents).astype(float), posteriors


def bounded_least_squares(matrix, target, upper_bounds):
    """Return the minimum of |matrix @ x - target| subject to 0 <= x <= upper_bounds, using an active-set method."""
    x = np.zeros(len(upper_bounds))
    is_free = np.zeros(len(upper_bounds), bool)
    while True:
        kkt_violation = (
            matrix.T
            @ (target - matrix @ x)
            / np.linalg.norm(matrix, axis=0)
            * np.where(x == 0, 1, -1)
            * ~is_free
        )
        if kkt_violation.max() < 1e-7:
            return np.linalg.norm(matrix @ x - target)
        is_free[kkt_violation.argmax()] = True
        while is_free.any():
            direction = np.linalg.lstsq(matrix[:, is_free], target - matrix @ x)[0]
            step_limits = np.where(
                direction > 0, upper_bounds[is_free] - x[is_free], x[is_free]
            ) / np.maximum(np.abs(direction), 1e-200)
            x[is_free] += min(step_limits.min(), 1) * direction
            if step_limits.min() >= 1:
                break
            blocking_index = np.flatnonzero(is_free)[step_limits.argmin()]
            x[blocking_index], is_free[blocking_index] = (
                upper_bounds[blocking_index] * (direction[step_limits.argmin()] > 0),
                False,
            )


def test_residual_matches_exact_solver_on_random_soft_memberships():
    for seed in range(300):
        (tokens, posteriors), max_rate, is_capped = (
            problem(seed, 40),
            (1, 4)[seed % 2],
            LAST_IS_CAPPED & (seed % 3 == 0),
        )
        domain_tokens = tokens @ posteriors
        target = MixTarget(
            domain_tokens, SHARES, is_capped, domain_tokens.sum() / (1 + seed % 5)
        )
        rates = ArrayRates(tokens, posteriors, max_rate)
        run_gradient_descent(rates, target, max_rate, 1e-5, may_shrink=False)
        assert 0 <= rates.rates.min() and rates.rates.max() <= max_rate

        # A zero-cost slack variable absorbs any shortfall in a capped domain.
        scale = (domain_tokens > 1e-9) / np.sqrt(domain_tokens + 1e-300)
        matrix = np.column_stack(
            [(tokens[:, None] * posteriors).T * scale[:, None], np.eye(5)[:, is_capped]]
        )
        upper_bounds = np.array([max_rate] * 40 + [1e12] * is_capped.sum(), float)
        expected = bounded_least_squares(
            matrix, scale * SHARES * target.total, upper_bounds
        )
        actual = np.sqrt(2 * target.loss((tokens * rates.rates) @ posteriors))
        assert actual == pytest.approx(
            expected, rel=1e-3, abs=1e-5 * target.total * np.linalg.norm(scale)
        ), seed


def test_shrinking_total_meets_target_weights_when_feasible():
    n_converged = 0
    for seed in range(60):
        tokens, posteriors = problem(seed, 400)
        domain_tokens = tokens @ posteriors
        rates = ArrayRates(tokens, posteriors, 1)
        target = MixTarget(
            domain_tokens,
            SHARES,
            LAST_IS_CAPPED,
            max_feasible_total(domain_tokens, SHARES, LAST_IS_CAPPED, 1),
        )
        if run_gradient_descent(rates, target, 1, 1e-4, may_shrink=True) <= 1e-4:
            n_converged += 1
        else:
            matrix = np.column_stack([posteriors.T, LAST_IS_CAPPED])
            assert (
                bounded_least_squares(
                    matrix, SHARES, np.append(tokens / (1e-3 * target.total), 1e12)
                )
                > 1e-6
            ), seed
    assert n_converged > 30


def test_spark_descent_matches_numpy_reference(spark, no_python):
    tokens, posteriors = problem(15, 40)
    domain_tokens = tokens @ posteriors
    rates = ArrayRates(tokens, posteriors, 1)
    residual = run_gradient_descent(
        rates,
        MixTarget(domain_tokens, SHARES, LAST_IS_CAPPED, domain_tokens.sum()),
        1,
        1e-3,
        may_shrink=False,
    )
    memberships_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(40), "n_tokens": tokens, "posterior": posteriors.tolist()}
        )
    )
    with pytest.warns(UserWarning, match="out of reach"):
        fitted_df = fit_rates(
            DomainMemberships("abcde", memberships_df),
            dict(zip("abcde", SHARES)),
            domain_tokens.sum(),
            1,
            1e-3,
            at_most=["e"],
        )
    actual = np.array(fitted_df.orderBy("doc_id").select("rate", "residual").collect())
    assert actual[:, 0] == pytest.approx(rates.rates, abs=1e-3) and actual[
        0, 1
    ] == pytest.approx(residual, rel=1e-3)
