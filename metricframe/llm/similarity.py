"""Similarity settings and executor-side array operations for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from metricframe.llm.arrays import binary_array, list_array
from metricframe.llm.bag_minhash import ShingleBags, band_keys
from metricframe.llm.tasks import struct_array

Counts = TypeVar("Counts", Column, np.ndarray)

_TOKENS_PER_BLOCK = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Weighted Jaccard similarity threshold for shingle bags, and LSH banding parameters for their signatures.

    With the defaults, a pair exactly at the threshold shares no bucket with probability (1 - 0.8^5)^32, about 3e-6.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    n_bands: int = 32
    rows_per_band: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.words_per_shingle, self.n_bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and the sizes at least 1"
            )

    def is_reached(
        self, overlap: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        """Return whether two bags meet the threshold, using exact arithmetic. `overlap` must be a 64-bit integer."""
        fraction = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * fraction.denominator
            >= (right_size - overlap + left_size) * fraction.numerator
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's `fingerprint` (identical for equal bags) and LSH `buckets` (one per band)."""
        bags = ShingleBags.of_texts(texts, self.words_per_shingle)
        bucket_keys = band_keys(
            bags.signatures(self.n_bands * self.rows_per_band), self.n_bands
        )
        row_offsets = np.arange(len(texts) + 1)
        return struct_array(
            fingerprint=binary_array(
                bags.fingerprints().view(np.uint8).ravel(), 16 * row_offsets
            ),
            buckets=list_array(bucket_keys.ravel(), self.n_bands * row_offsets),
        )

    def tokenize(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text's shingle bag as a set of tokens."""
        bags = ShingleBags.of_texts(texts, self.words_per_shingle)
        return list_array(bags.tokens().view(np.int64), bags.offsets)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare the bags in blocks `low` and `high` and return edges connecting near-duplicates, at most one per bag."""
        left_idx, right_idx = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in ("low", "high")
        )
        tokens = tile["tokens"].combine_chunks()
        sizes = tokens.value_lengths().to_numpy()
        overlaps = _count_shared_tokens(tokens, left_idx, right_idx)
        rows, columns = np.nonzero(
            self.is_reached(overlaps, sizes[left_idx, None], sizes[right_idx])
        )
        doc_ids = tile["doc_id"].to_numpy()
        root_ids = doc_ids[
            _label_components(len(doc_ids), left_idx[rows], right_idx[columns])
        ]
        return pa.table({"a": doc_ids, "b": root_ids}).filter(doc_ids != root_ids)


def _count_shared_tokens(
    token_sets: pa.ListArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Count the tokens each left set shares with every other right set by multiplying incidence matrices."""
    tokens = pd.Index(token_sets.flatten().to_numpy())
    is_shared = tokens.duplicated(keep=False)
    row_idx, (col_idx, shared_tokens) = (
        pc.list_parent_indices(token_sets).to_numpy()[is_shared],
        tokens[is_shared].factorize(),
    )
    overlaps = np.zeros((len(left_idx), len(right_idx)), np.int64)
    for block_start in range(0, len(shared_tokens), _TOKENS_PER_BLOCK):
        incidence = np.zeros(
            (len(token_sets), min(_TOKENS_PER_BLOCK, len(shared_tokens) - block_start)),
            np.float32,
        )
        in_block = (block_start <= col_idx) & (
            col_idx < block_start + _TOKENS_PER_BLOCK
        )
        incidence[row_idx[in_block], col_idx[in_block] - block_start] = 1
        overlaps += (incidence[left_idx] @ incidence[right_idx].T).astype(np.int64)
    return overlaps


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels
