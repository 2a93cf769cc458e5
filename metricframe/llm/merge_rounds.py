"""Vectorised byte-pair encoding (BPE) merges over flat arrays of symbols.

Each round merges the leftmost occurrence of the lowest-ranked pair in every word. The arrays are then
compacted, and words with no mergeable pair are removed. The merge order matches that of processing
each word separately with a priority queue.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pandas as pd

from metricframe.llm.arrays import lengths_to_offsets, concat_ranges

_NO_PAIR = np.iinfo(np.int32).max
_NO_PIECE = -1


class MergeTable:
    """The merge rules of a vocabulary: two adjacent symbols merge if their concatenation is a piece."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        """`ids` must also include every character of each piece. Higher-scoring pieces merge first."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = [
            (ids[piece[:split]], ids[piece[split:]], ids[piece], rank_by_score[score])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        left, right, merged, rank = np.array(merges, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # The last entry of each lookup table is a sentinel for index -1, which means "not found".
        self._merged = np.append(merged, _NO_PIECE).astype(np.int32)
        self._ranks = np.full(max(ids.values()) + 2, _NO_PAIR, np.int32)
        self._ranks[merged] = rank

        # If a piece has a unique rank and all pieces built from it rank later, no other merge can interleave
        # with its merges. They can then be batched into one round, which keeps long words fast.
        piece_count_by_rank = Counter(self._ranks.tolist())
        self._is_undisturbed = np.array(
            [piece_count_by_rank[rank] == 1 for rank in self._ranks.tolist()]
        )
        for part in (left, right):
            self._is_undisturbed[part[rank <= self._ranks[part]]] = False

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no word has a mergeable pair. Takes and returns the symbols and offsets of non-empty words."""
        result = np.empty_like(symbols)
        result_lengths = np.zeros(len(offsets) - 1, np.int64)
        words = np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        # The piece produced by merging each symbol with the next one in the same word.
        pair_pieces = self._formed(symbols, np.roll(symbols, -1))
        pair_pieces[offsets[1:] - 1] = _NO_PIECE
        symbols = symbols.copy()
        while words.size:
            starts = lengths_to_offsets(lengths)[:-1]
            ranks = self._ranks.take(pair_pieces)
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_done = min_ranks == _NO_PAIR
            done = words[is_done]
            keep_mask = np.repeat(~is_done, lengths)
            (
                result[concat_ranges(offsets[done], lengths[is_done])],
                result_lengths[done],
            ) = (symbols[~keep_mask], lengths[is_done])

            candidates = np.flatnonzero(
                (ranks == np.repeat(min_ranks, lengths)) & keep_mask
            )
            word_idx = np.repeat(np.arange(len(words), dtype=np.int32), lengths)[
                candidates
            ]
            is_selected = self._choose(candidates, word_idx, pair_pieces[candidates])
            merge_pos = candidates[is_selected]
            word_idx = word_idx[is_selected]
            has_left = merge_pos > starts[word_idx]
            has_right = merge_pos + 2 < (starts + lengths)[word_idx]
            symbols[merge_pos], pair_pieces[merge_pos], keep_mask[merge_pos + 1] = (
                pair_pieces[merge_pos],
                _NO_PIECE,
                False,
            )

            keep_idx = np.flatnonzero(keep_mask)
            merge_pos = (
                merge_pos
                - np.arange(len(merge_pos))
                - np.cumsum(lengths * is_done)[word_idx]
            )
            lengths = (lengths - np.bincount(word_idx, minlength=len(words)))[~is_done]
            symbols = symbols.take(keep_idx)
            pair_pieces = pair_pieces.take(keep_idx)
            words = words[~is_done]
            changed = np.concatenate([merge_pos[has_left] - 1, merge_pos[has_right]])
            pair_pieces[changed] = self._formed(symbols[changed], symbols[changed + 1])
        return result[concat_ranges(offsets[:-1], result_lengths)], lengths_to_offsets(
            result_lengths
        )

    def _formed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _choose(
        self, candidates: np.ndarray, word_idx: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Select each word's leftmost candidate and, for batchable pieces, all non-overlapping ones left to right."""
        is_leftmost = np.diff(word_idx, prepend=-1) != 0
        run_start = np.maximum.accumulate(
            candidates * (np.diff(candidates, prepend=-2) > 1)
        )
        return is_leftmost | (
            self._is_undisturbed[pieces] & ((candidates - run_start) & 1 == 0)
        )
