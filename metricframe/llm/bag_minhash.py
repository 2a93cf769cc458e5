"""Compute bags (multisets) of word shingles and their BagMinHash signatures for batches of texts.

Two signatures match in a component with probability equal to the bags' weighted Jaccard similarity.
See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricframe.llm.arrays import (
    GOLDEN_RATIO_64,
    to_flat_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    split_words,
)

# Maximum points sampled per array operation, except that every active process always gets at least one.
_POINTS_PER_BATCH = 1 << 16


class ShingleBags(NamedTuple):
    """Each text's shingle hashes in ascending order, including duplicates."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, words_per_shingle: int) -> ShingleBags:
        """Shingle lowercased, whitespace-split texts. A text shorter than a shingle yields one, or none if blank."""
        data, offsets = to_flat_bytes(pc.utf8_lower(texts))
        words = split_words(data, offsets)
        padding = words_per_shingle - 1
        n_words = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(n_words + padding)
        word_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_spans(
            data, words.starts, words.ends
        )
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(words_per_shingle):
            window_hashes = (
                window_hashes * GOLDEN_RATIO_64
                + word_hashes[shift : shift + len(window_hashes)]
            )

        n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
        bags = cls(
            mix64(window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]),
            lengths_to_offsets(n_shingles),
        )
        for start, end in pairwise(bags.offsets.tolist()):
            bags.shingles[start:end].sort()
        return bags

    def fingerprints(self) -> np.ndarray:
        """Return a matrix with one row of two 64-bit hashes per bag."""
        hash_sums = [
            row_sums(hashes, self.offsets, np.uint64)
            for hashes in (self.shingles, mix64(self.shingles))
        ]
        return np.column_stack(hash_sums)

    def tokens(self) -> np.ndarray:
        """Return a distinct hash for each occurrence of a shingle, so that set overlap equals multiset overlap."""
        return (
            self.shingles
            + concat_ranges(
                0, np.diff(find_run_offsets(self.shingles, self.offsets))
            ).view(np.uint64)
            * GOLDEN_RATIO_64
        )

    def signatures(self, n_components: int) -> np.ndarray:
        """Return the signature matrix: one row per bag, holding the earliest point time for each component.

        Every shingle has a Poisson process of rate 1 for each weight level 1, 2, 3, ..., and a bag includes
        the levels up to the shingle's count. Levels are grouped into blocks 1, 2, 3-4, 5-8, ..., whose points
        are assigned to a level by uniform binary splits, so the cost is logarithmic in the count. A process
        stops once it passes the maximum time in its bag's signature.
        """
        n_bags = len(self.offsets) - 1
        min_times = np.full(n_bags * n_components, np.inf)
        active = self._processes()
        n_sampled = 0
        while len(active.seed):
            n_points = max(1, min(_POINTS_PER_BATCH // len(active.seed), n_sampled))
            counters = (
                np.arange(n_sampled + 1, n_sampled + n_points + 1, dtype=np.uint64)
                * GOLDEN_RATIO_64
            )
            random_bits = mix64(active.seed + counters[:, None])
            # Accumulate inter-arrival times sequentially so the result does not depend on batch boundaries.
            times = (
                np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53)
                / -active.n_levels
            )
            times[0] += active.time
            for point in range(1, n_points):
                times[point] += times[point - 1]
            point_hashes = mix64(random_bits)
            is_included = (
                point_hashes.view(np.int64) & (active.n_levels - 1)
                < active.n_seen_levels
            )
            components = ((point_hashes >> 32) * n_components >> 32).view(np.int64)
            np.minimum.at(
                min_times,
                (active.bag * n_components + components)[is_included],
                times[is_included],
            )

            stop_times = min_times.reshape(n_bags, n_components).max(axis=1)
            active_indices = np.flatnonzero(times[-1] < stop_times[active.bag])
            active = _PoissonProcesses(
                *(field[active_indices] for field in active._replace(time=times[-1]))
            )
            n_sampled += n_points
        return min_times.reshape(n_bags, n_components)

    def _processes(self) -> _PoissonProcesses:
        run_offsets = find_run_offsets(self.shingles, self.offsets)
        counts = np.diff(run_offsets)
        n_blocks = np.frexp(counts - 1)[1] + 1
        shingle_indices = np.repeat(run_offsets[:-1], n_blocks)
        block_indices = concat_ranges(0, n_blocks)
        levels_below = (1 << block_indices) >> 1
        return _PoissonProcesses(
            bag=offsets_to_row_indices(self.offsets)[shingle_indices],
            seed=mix64(self.shingles[shingle_indices] + block_indices.view(np.uint64)),
            n_levels=np.maximum(levels_below, 1),
            n_seen_levels=np.repeat(counts, n_blocks) - levels_below,
            time=np.zeros(len(shingle_indices)),
        )


class _PoissonProcesses(NamedTuple):
    """One Poisson process for each bag, distinct shingle, and block of weight levels that its count reaches."""

    bag: np.ndarray
    seed: np.ndarray
    n_levels: np.ndarray
    n_seen_levels: np.ndarray
    time: np.ndarray


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of consecutive components to an LSH bucket key, salted so that bands do not share buckets."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
