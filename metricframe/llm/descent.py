"""Accelerated projected gradient descent on document sampling rates, using only a few aggregates per step.

It minimises the sum over domains of (expected tokens - target)^2 / supply, with every rate between 0 and a
maximum. Each step applies momentum to every document's rate, moves it against the gradient, and projects it back
into its bounds. See Beck and Teboulle, "A fast iterative shrinkage-thresholding algorithm" (2009), and
O'Donoghue and Candes, "Adaptive restart for accelerated gradient schemes" (2015).
"""

from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple, Protocol

import numpy as np

# The maximum feasible total requires nearly every rate to be at a bound, which can take thousands of steps with
# soft memberships. If the descent has not converged after this many, the total is reduced by the fraction below.
_STEPS_AT_FULL_TOTAL = 100
TOTAL_SHRINK_FRACTION = 0.01


class GradientStep(NamedTuple):
    """Parameters of the update: rate <- clamp(rate + momentum * (rate - previous rate) - dot(posterior, cuts))."""

    momentum: float
    cuts: np.ndarray


class StepAggregates(NamedTuple):
    """Token-weighted sums over all documents for a trial step.

    `expected` is the expected token count per domain, and `moved` the squared norm of the projected gradient step.
    `raised` is the sum of max(-dot(posterior, cuts), 0).
    """

    expected: np.ndarray
    moved: float
    raised: float


class SamplingRates(Protocol):
    """Per-document sampling rates, all initialised to the same value."""

    def try_step(self, step: GradientStep) -> StepAggregates: ...

    def take_step(self, step: GradientStep) -> None: ...


@dataclass(frozen=True)
class MixTarget:
    """Each domain's target share of `total`, an upper bound if `capped`. `supply` is its token count at rate 1."""

    supply: np.ndarray
    shares: np.ndarray
    capped: np.ndarray
    total: float

    def excess(self, expected: np.ndarray) -> np.ndarray:
        excess = expected - self.shares * self.total
        return np.where(self.capped, np.maximum(excess, 0), excess)

    def gradient(self, expected: np.ndarray) -> np.ndarray:
        """Return the loss gradient per domain. It is zero for domains without supply, since no rate affects them."""
        return np.divide(
            self.excess(expected),
            self.supply,
            out=np.zeros(len(expected)),
            where=self.supply > 1e-9,
        )

    def loss(self, expected: np.ndarray) -> float:
        return self.gradient(expected) @ self.excess(expected) / 2

    def residual(self, expected: np.ndarray) -> float:
        """Return the largest deviation of any domain from its target, as a fraction of the total."""
        return np.abs(self.excess(expected)).max() / max(self.total, 1.0)


def run_gradient_descent(
    rates: SamplingRates,
    target: MixTarget,
    max_rate: float,
    tolerance: float,
    may_shrink: bool,
) -> float:
    """Optimise the rates, starting from min(`max_rate`, 1), and return the final residual.

    Stops when the residual is within `tolerance`, or when the projected gradient is that small relative to the
    remaining error, meaning the rates are as close as possible. One of the two conditions is always reached. With
    `may_shrink`, the total is lowered whenever a gradient proves it infeasible, unless no total is feasible.
    """
    expected = prev_expected = min(max_rate, 1) * target.supply
    initial_target = target
    max_total = target.total
    curvature = 1.0
    steps_since_restart = 0
    for n_steps in count(1):
        if target.residual(expected) <= tolerance:
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = expected + momentum * (expected - prev_expected)
        gradient = target.gradient(lookahead)
        step = GradientStep(momentum, gradient / curvature)
        aggregates = rates.try_step(step)

        # The loss has curvature at most 1. Where it is flatter, the step size grows until backtracking is needed.
        delta = aggregates.expected - lookahead
        observed_curvature = (
            (target.gradient(aggregates.expected) - gradient) @ delta / aggregates.moved
            if aggregates.moved
            else 0.0
        )
        if curvature < min(observed_curvature, 1.0):
            curvature = min(max(2 * curvature, observed_curvature), 1.0)
            continue
        rates.take_step(step)
        # If the mix is a small fraction of the corpus, only an equally small fraction of the rates can still change.
        epsilon = tolerance**2 * min(max(target.total, 1.0) / target.supply.sum(), 1.0)
        is_stationary = curvature**2 * aggregates.moved <= epsilon * 2 * target.loss(
            lookahead
        )
        steps_since_restart = (
            steps_since_restart + 1
            if target.loss(aggregates.expected) <= target.loss(expected)
            else 0
        )
        expected, prev_expected, curvature = (
            aggregates.expected,
            expected,
            max(0.8 * curvature, epsilon),
        )

        total = target.total
        if may_shrink:
            # Rates that meet a total give -dot(cuts, expected) >= `required_per_token` * total. That value cannot
            # exceed `max_rate` * `aggregates.raised`, which bounds the feasible total.
            if (required_per_token := -target.shares @ step.cuts) > 0:
                max_total = min(
                    max_total, max_rate * aggregates.raised / required_per_token
                )
            may_shrink = max_total > tolerance * initial_target.total
            total = (
                max_total
                * (1 - TOTAL_SHRINK_FRACTION * (n_steps >= _STEPS_AT_FULL_TOTAL))
                if may_shrink
                else initial_target.total
            )
        if is_stationary and total == target.total:
            break
        target = replace(target, total=total)
    return target.residual(expected)
