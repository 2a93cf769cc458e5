"""A static binary fuse filter: about nine bits per key, no false negatives, and a false positive rate of 1/256.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022).
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from metricframe.llm.arrays import GOLDEN_RATIO_64, mix64

_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """Each key maps to one slot in each of three consecutive segments; the three bytes XOR to its fingerprint."""

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        n_keys = max(len(keys), 2)
        # Segment length and space overhead from the paper, for three slots per key.
        segment_length = 1 << min(int(math.log(n_keys, 3.33) + 2.25), 18)
        capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
        for seed in itertools.count():
            # Peeling rarely fails. Each retry uses a new hash seed and slightly more capacity.
            n_segments = max(_ARITY, math.ceil(capacity / segment_length)) + seed
            slots = np.zeros(n_segments * segment_length, np.uint8)
            slot_indices, fingerprints = _hash_keys(
                keys, seed, segment_length, len(slots)
            )
            rounds = _peel(slot_indices, len(slots))
            if sum(len(peeled_keys) for peeled_keys, _ in rounds) == len(keys):
                for peeled_keys, assigned_slots in reversed(rounds):
                    slots[assigned_slots] = fingerprints[
                        peeled_keys
                    ] ^ np.bitwise_xor.reduce(slots[slot_indices[:, peeled_keys]])
                return cls(seed, segment_length, slots.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask that is true for every key in the filter, with occasional false positives."""
        slot_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[slot_indices])
            == fingerprints
        )


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot indices, with shape (3, n_keys), and their fingerprints."""
    hashes = mix64(keys.view(np.uint64) + (seed + 1) * GOLDEN_RATIO_64 % (1 << 64))
    first_segment = (hashes >> 32) * (n_slots // segment_length - _ARITY + 1) >> 32
    offset_bits = mix64(hashes)
    slot_indices = [
        (first_segment + i) * segment_length + (offset_bits >> 18 * i) % segment_length
        for i in range(_ARITY)
    ]
    return np.array(slot_indices, np.int64), hashes.astype(np.uint8)


def _peel(
    slot_indices: np.ndarray, n_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove all keys that occupy a singleton slot. Return each round's key indices and those slots."""
    key_counts = np.bincount(slot_indices.ravel(), minlength=n_slots)
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(
        key_index_sums,
        slot_indices.ravel(),
        np.tile(np.arange(slot_indices.shape[1]), _ARITY),
    )
    rounds = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while singleton_slots.size:
        peeled_keys, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((peeled_keys, singleton_slots[first_indices]))
        affected_slots = slot_indices[:, peeled_keys].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(peeled_keys, _ARITY))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return rounds
