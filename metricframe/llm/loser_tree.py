"""K-way merge of sorted string runs using LCP-aware loser trees.

Each string in a tree stores the length of its longest common prefix (LCP) with the string it lost to.
Unequal LCPs decide a comparison without reading any bytes; equal LCPs give the offset to compare from. See
Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).

The key range is partitioned into lanes with one tree each. All trees advance in lockstep using array operations.
"""

from itertools import pairwise

import numpy as np

from metricframe.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    offsets_to_row_indices,
)

_EXHAUSTED = -1
_PIVOT_STRIDE = 8
_CANDIDATES_PER_PIVOT = 24


def merge_runs(
    strings: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of the distinct rows of a byte matrix.

    `lcps` holds each row's LCP with the previous row in its run. Returns the row indices in merged
    order and the LCP array for that order.
    """
    if len(run_offsets) <= 2:
        return np.arange(len(strings)), lcps.astype(np.int64)
    bounds = _compute_lane_boundaries(strings, run_offsets)
    lane_sizes = np.diff(bounds, axis=0).sum(axis=1)
    # Sort lanes by descending size so that the active lanes always form a prefix.
    lanes = np.argsort(-lane_sizes)
    lane_starts = lengths_to_offsets(lane_sizes)[lanes]
    active_counts = np.searchsorted(-lane_sizes[lanes], -np.arange(lane_sizes.max()))

    next_lcps = np.append(lcps[1:].astype(np.int64), _EXHAUSTED)
    next_lcps[bounds.ravel() - 1] = _EXHAUSTED
    leaves = bounds.shape[1] + offsets_to_row_indices(run_offsets)
    comparator = _RowComparator(strings)
    trees = _LoserTrees(
        comparator, heads=bounds[lanes], is_empty=bounds[lanes] == bounds[lanes + 1]
    )
    winners = trees.first_winners
    winner_lcps = np.zeros(len(lanes), np.int64)

    order, merged_lcps = np.empty((2, len(strings)), np.int64)
    for step, n in enumerate(active_counts):
        winners = winners[:n]
        order[lane_starts[:n] + step], merged_lcps[lane_starts[:n] + step] = (
            winners,
            winner_lcps[:n],
        )
        winners, winner_lcps = trees.replay(
            leaves[winners], winners + 1, next_lcps[winners]
        )

    inner_starts = lane_starts[lane_starts > 0]
    merged_lcps[inner_starts] = comparator.common_prefix(
        order[inner_starts - 1], order[inner_starts], 0
    )
    return order, merged_lcps


class _RowComparator:
    """Compares rows of a byte matrix, which must be distinct."""

    def __init__(self, strings: np.ndarray):
        self._width = strings.shape[1]
        self._bytes = strings.ravel()
        self._blocks = sliding_uint64(self._bytes, self._width)
        self._further_blocks = np.arange(8, self._width, 8)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, known_lcps: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of each pair of rows, skipping the first `known_lcps` bytes."""
        left_pos = left * self._width + known_lcps
        right_pos = right * self._width + known_lcps
        diff = self._blocks[left_pos] ^ self._blocks[right_pos]
        lcps = known_lcps + _count_trailing_zero_bytes(diff)
        tied = np.flatnonzero(diff == 0)
        if tied.size:
            block_offsets = self._further_blocks
            diff = (
                self._blocks[left_pos[tied, None] + block_offsets]
                ^ self._blocks[right_pos[tied, None] + block_offsets]
            )
            block = (diff != 0).argmax(axis=1)
            lcps[tied] += 8 * block + _count_trailing_zero_bytes(
                diff[np.arange(tied.size), block]
            )
        return lcps

    def play(
        self,
        left: np.ndarray,
        left_lcps: np.ndarray,
        right: np.ndarray,
        right_lcps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compare pairs of rows, given their LCPs with the most recent output row.

        Returns the winners, their LCPs with that output row, the losers, and their LCPs with the winners.
        """
        left_wins = left_lcps > right_lcps
        loser_lcps = np.minimum(left_lcps, right_lcps)
        tied = np.flatnonzero((left_lcps == right_lcps) & (loser_lcps != _EXHAUSTED))
        if tied.size:
            a, b = left[tied], right[tied]
            loser_lcps[tied] = lcps = self.common_prefix(a, b, loser_lcps[tied])
            left_wins[tied] = (
                self._bytes[a * self._width + lcps]
                < self._bytes[b * self._width + lcps]
            )
        winners = right + (left - right) * left_wins
        return (
            winners,
            np.maximum(left_lcps, right_lcps),
            left + right - winners,
            loser_lcps,
        )


class _LoserTrees:
    """One loser tree per row of `heads`, in heap layout: node i has children 2i and 2i + 1."""

    def __init__(
        self, comparator: _RowComparator, heads: np.ndarray, is_empty: np.ndarray
    ):
        n_trees, n_leaves = heads.shape
        losers, loser_lcps = np.zeros((2, n_trees, n_leaves), np.int64)
        candidates = heads.ravel()
        lcps = np.where(is_empty, _EXHAUSTED, 0).ravel()
        self._height = n_leaves.bit_length() - 1
        for level in reversed(range(self._height)):
            left = (candidates[::2], lcps[::2])
            right = (candidates[1::2], lcps[1::2])
            candidates, lcps, level_losers, level_lcps = comparator.play(*left, *right)
            nodes = slice(1 << level, 2 << level)
            losers[:, nodes], loser_lcps[:, nodes] = level_losers.reshape(
                n_trees, -1
            ), level_lcps.reshape(n_trees, -1)
        self.first_winners = candidates
        self._referee = comparator
        self._losers = losers.ravel()
        self._known = loser_lcps.ravel()
        self._roots = np.arange(n_trees) * n_leaves

    def replay(
        self, leaves: np.ndarray, candidates: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert one candidate into each of the first `len(leaves)` trees. Returns the new winners and their LCPs."""
        roots = self._roots[: len(leaves)]
        for level in range(1, self._height + 1):
            nodes = roots + (leaves >> level)
            candidates, lcps, self._losers[nodes], self._known[nodes] = (
                self._referee.play(
                    candidates, lcps, self._losers[nodes], self._known[nodes]
                )
            )
        return candidates, lcps


def _compute_lane_boundaries(
    strings: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Return the start offset of each lane (row) in each run (column), plus a final row of end offsets.

    The columns are padded to a power of two with empty runs so that the tree is complete.
    """
    keys = strings.view(f"S{strings.shape[1]}").ravel()
    pivots = np.sort(keys[::_PIVOT_STRIDE], kind="stable")[
        _CANDIDATES_PER_PIVOT::_CANDIDATES_PER_PIVOT
    ]
    bounds = np.zeros(
        (len(pivots) + 2, 1 << (len(run_offsets) - 2).bit_length()), np.int64
    )
    for run, (low, high) in enumerate(pairwise(run_offsets)):
        bounds[0, run], bounds[1:-1, run], bounds[-1, run] = (
            low,
            low + np.searchsorted(keys[low:high], pivots),
            high,
        )
    return bounds


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(~values & (values - 1)) >> 3).astype(np.int64)
