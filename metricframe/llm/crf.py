"""A linear-chain conditional random field with batched training and decoding.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001). Sequences are flat arrays of tokens with
`offsets`. For the recurrences they are packed in time-major order: every sequence's first token, longest sequence
first, then every second token, and so on. Each time step is then one vectorised operation, with no padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from metricframe.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

# Score of a disallowed transition. It is finite so that sums never become NaN.
_FORBIDDEN_SCORE = -1e4

# Sized so that a block's scores stay in the CPU cache while they are accumulated.
_TOKENS_PER_BLOCK = 2048

_SEQUENCES_PER_UPDATE = 64
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with `weights` of shape (n_features, n_labels) and `transitions` of shape (n_labels, n_labels).

    Each sequence is scored as if preceded by label 0. Feature 0 is reserved for unknown features and has zero weight.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        allowed: np.ndarray,
        n_epochs: int,
        l2: float,
    ) -> LinearChainCRF:
        """Maximise the L2-regularised likelihood of the labels with AdaGrad. `features` has one column per token.

        Sequences must be non-empty and contain only `allowed` transitions.
        """
        n_labels, lengths = len(allowed), np.diff(offsets)
        model = cls(
            np.zeros((features.max(initial=0) + 1, n_labels)),
            np.where(allowed, 0.0, _FORBIDDEN_SCORE),
        )
        accumulators = [
            np.full_like(params, 1e-8) for params in (model.weights, model.transitions)
        ]
        rng = np.random.default_rng(0)
        for _ in range(n_epochs):
            order = rng.permutation(len(lengths))
            for start in range(0, len(order), _SEQUENCES_PER_UPDATE):
                batch = order[start : start + _SEQUENCES_PER_UPDATE]
                tokens = concat_ranges(offsets[batch], lengths[batch])
                _, weight_grad, transition_grad = model.loss(
                    features[:, tokens],
                    labels[tokens],
                    lengths_to_offsets(lengths[batch]),
                )
                active_features = np.setdiff1d(features[:, tokens], [0])
                penalty = l2 * len(batch) / len(lengths)
                for params, accumulator, gradient, index in zip(
                    (model.weights, model.transitions),
                    accumulators,
                    (weight_grad, transition_grad),
                    (active_features, allowed),
                ):
                    regularised_grad = gradient[index] + penalty * params[index]
                    accumulator[index] += regularised_grad**2
                    params[index] -= (
                        _LEARNING_RATE * regularised_grad / np.sqrt(accumulator[index])
                    )
        return cls(
            model.weights.astype(np.float32), model.transitions.astype(np.float32)
        )

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission scores, with shape (n_tokens, n_labels)."""
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for start in range(0, len(scores), _TOKENS_PER_BLOCK):
            block = scores[start : start + _TOKENS_PER_BLOCK]
            for feature_ids in features[:, start : start + _TOKENS_PER_BLOCK]:
                block += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the labels of each sequence's Viterbi path. Ties go to the lower label.

        The transition score that another label can gain over label 0 is bounded. If that bound never offsets its
        lower emission score anywhere in a sequence, the best path is all zeros and the search is skipped.
        The remaining sequences are split at tokens guaranteed to have label 0, so long ones also take few steps.
        """
        scores = self.emissions(features)
        zero_to_zero = self.transitions[0, 0]
        max_gains = (
            self.transitions.max(axis=0)
            - zero_to_zero
            + np.maximum(self.transitions[:, 0] - zero_to_zero, 0)
        )
        may_beat_zero = scores[:, 1:] + max_gains[1:] > scores[:, :1]
        candidate_sequences = np.unique(
            np.searchsorted(
                offsets,
                np.flatnonzero(may_beat_zero) // max(len(max_gains) - 1, 1),
                "right",
            )
            - 1
        )
        lengths = np.diff(offsets)[candidate_sequences]
        labels = np.zeros(len(scores), np.int64)
        tokens = concat_ranges(offsets[candidate_sequences], lengths)
        if not len(tokens):
            return labels

        scores = scores[tokens]
        offsets = lengths_to_offsets(lengths)
        is_fixed_zero = self._is_surely_zero(scores, max_gains, offsets)
        is_segment_start = np.append(True, is_fixed_zero[:-1])
        is_segment_start[offsets[:-1]] = True
        # A segment includes the next token fixed at label 0, so that the transition back to label 0 is scored.
        in_segment = ~(is_fixed_zero & is_segment_start)
        scores = scores[in_segment]
        scores[is_fixed_zero[in_segment], 1:] += _FORBIDDEN_SCORE
        labels[tokens[in_segment]] = self._best_paths(
            scores, np.append(np.flatnonzero(is_segment_start[in_segment]), len(scores))
        )
        return labels

    def _is_surely_zero(
        self, scores: np.ndarray, max_gains: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the tokens that have label 0 in every optimal path.

        A run of non-zero labels can only improve the score at an *ambiguous* token, where label 0 has no positive
        margin. Extending the run from there to another token loses the margins of all tokens in between. Once
        their sum exceeds the maximum cost of ending and restarting the run, label 0 scores higher.
        """
        transitions = self.transitions
        margins = scores[:, 0] - (scores[:, 1:] + max_gains[1:]).max(axis=1)
        is_ambiguous = margins <= 0
        positions = np.arange(len(margins))
        sequence_ids = offsets_to_row_indices(offsets)
        # If a label cannot follow label 0, the run restarts with the best substitute label.
        substitution_costs = (transitions[:, None, :] - transitions[None, :, :]).max(
            axis=2, initial=0
        )
        restart_cost = (
            (transitions.max(axis=0)[:, None] - transitions[0] + substitution_costs)
            .min(axis=1)
            .max(initial=0)
        )
        max_split_cost = (
            transitions[0, 0]
            - transitions[:, 0].min()
            + restart_cost
            + np.ptp(scores[is_ambiguous], axis=1).max(initial=0)
        )

        cum_margins = np.append(0, np.cumsum(np.maximum(margins, 0), dtype=np.float64))
        prev_ambiguous = np.maximum.accumulate(np.where(is_ambiguous, positions, -1))
        next_ambiguous = np.minimum.accumulate(
            np.where(is_ambiguous, positions, len(margins))[::-1]
        )[::-1]
        is_far_from_prev = (prev_ambiguous < offsets[sequence_ids]) | (
            cum_margins[1:] - cum_margins[prev_ambiguous + 1] > max_split_cost
        )
        is_far_from_next = (next_ambiguous >= offsets[sequence_ids + 1]) | (
            cum_margins[next_ambiguous] - cum_margins[:-1] > max_split_cost
        )
        return is_far_from_prev & is_far_from_next

    def _best_paths(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        packed, steps = _pack_sequences(offsets)
        # With labels as rows, every operation is vectorised across the sequences that are still active.
        best_scores = np.ascontiguousarray(scores[packed].T)
        for step, prev_step in zip(steps, [None, *steps]):
            if prev_step is None:
                best_scores[:, step] += self.transitions[0][:, None]
            else:
                prev_scores = best_scores[
                    :, prev_step.start : prev_step.start + _slice_length(step)
                ]
                # Only score differences matter, so subtract the maximum to avoid losing precision on long sequences.
                prev_scores = prev_scores - prev_scores.max(axis=0)
                best_scores[:, step] += (
                    prev_scores[:, None, :] + self.transitions[:, :, None]
                ).max(axis=0)

        path = np.empty(len(packed), np.int64)
        next_labels = np.empty(0, np.int64)
        for step in reversed(steps):
            best_scores[
                :, step.start : step.start + len(next_labels)
            ] += self.transitions[:, next_labels]
            path[packed[step]] = next_labels = best_scores[:, step].argmax(axis=0)
        return path

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its weight and transition gradients, using forward-backward."""
        packed, steps = _pack_sequences(offsets)
        features, labels = features[:, packed], labels[packed]
        scores = self.emissions(features)
        scores -= scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores)
        exp_transitions = np.exp(self.transitions)

        # Per token: the previous token's forward distribution and true label, and its own forward distribution.
        prev_forward = np.zeros_like(exp_scores)
        prev_labels = np.zeros_like(labels)
        prev_forward[:, 0] = 1
        forward = np.empty_like(exp_scores)
        scales = np.empty((len(labels), 1))
        for step, prev_step in zip(steps, [None, *steps]):
            if prev_step is not None:
                prev_forward[step], prev_labels[step] = (
                    forward[prev_step][: _slice_length(step)],
                    labels[prev_step][: _slice_length(step)],
                )
            unscaled = prev_forward[step] @ exp_transitions * exp_scores[step]
            scales[step] = unscaled.sum(axis=1, keepdims=True)
            forward[step] = unscaled / scales[step]
        backward = np.ones_like(exp_scores)
        for step, prev_step in zip(steps[:0:-1], steps[-2::-1]):
            backward[prev_step][: _slice_length(step)] = (
                exp_scores[step] * backward[step] / scales[step]
            ) @ exp_transitions.T

        emission_grad = forward * backward
        tokens = np.arange(len(labels))
        emission_grad[tokens, labels] -= 1
        weight_grad = np.stack(
            [
                np.bincount(
                    features.ravel(), np.tile(column, len(features)), len(self.weights)
                )
                for column in emission_grad.T
            ],
            axis=1,
        )
        transition_grad = exp_transitions * (
            prev_forward.T @ (exp_scores * backward / scales)
        )
        np.subtract.at(transition_grad, (prev_labels, labels), 1)
        loss = (
            np.log(scales).sum()
            - scores[tokens, labels].sum()
            - self.transitions[prev_labels, labels].sum()
        )
        return loss, weight_grad, transition_grad


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in packed order, and the slice of that order for each time step."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(n_active)
    steps = list(map(slice, step_offsets[:-1].tolist(), step_offsets[1:].tolist()))
    return (
        starts[concat_ranges(0, n_active)] + offsets_to_row_indices(step_offsets),
        steps,
    )


def _slice_length(span: slice) -> int:
    return span.stop - span.start
