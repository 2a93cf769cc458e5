"""Pairwise correlation of two blocks of gauges. This module runs on executors and imports nothing from the package."""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sums of products are considered numerically stable if more than this fraction remains after cancellation.
_MARGIN = 1e-6


class GaugeSegment(NamedTuple):
    """One gauge's values during one span of minutes, and its index (`slot`) among the tile's `n_slots` gauges."""

    tile: tuple[str, int, int]
    n_slots: int
    span: int
    slot: int
    name: str
    minutes: np.ndarray
    values: np.ndarray


class PairMoments(NamedTuple):
    """Pairwise moment matrices, where entry [i, j] covers the minutes in which gauges i and j overlap.

    The fields are the number of those minutes (`n`), gauge i's `mean` and sum of squared deviations
    (`spread`), and the sum of the products of both gauges' deviations (`product`).
    """

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    product: np.ndarray

    def merged(self, other: "PairMoments") -> "PairMoments":
        """Merge the moments of two spans (Chan, Golub and LeVeque, 1979). A constant gauge keeps a `spread` of exactly 0."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return PairMoments(
            n,
            self.mean + delta * weight,
            self.spread + other.spread + self.n * weight * delta * delta,
            self.product + other.product + self.n * weight * delta * delta.T,
        )


def compare_tiles(
    min_minutes: int, min_correlation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked gauge's link count and component root (`leader`) within each tile.

    The input must be sorted by tile and span. Only one span is held in memory at a time.
    """
    for ((source, low, high), n_slots), segments in groupby(
        _iter_segments(batches), lambda segment: segment[:2]
    ):
        names, offsets, moments = {}, {}, PairMoments(*np.zeros((4, n_slots, n_slots)))
        with np.errstate(all="ignore"):
            for _, span_segments in groupby(segments, lambda segment: segment.span):
                span_segments = list(span_segments)
                names |= {segment.slot: segment.name for segment in span_segments}
                offsets = {
                    segment.slot: np.nan_to_num(np.median(segment.values))
                    for segment in span_segments
                } | offsets
                moments = moments.merged(
                    _compute_pair_moments(_to_matrix(span_segments, n_slots), offsets)
                )
            abs_correlation = (
                np.abs(moments.product)
                / np.sqrt(moments.spread)
                / np.sqrt(moments.spread.T)
            )
        has_variance = moments.spread > 0
        adjacency = np.triu(
            (moments.n >= min_minutes)
            & has_variance
            & has_variance.T
            & (abs_correlation >= min_correlation),
            1,
        )
        if low != high:
            # Slots alternate between the two blocks. Links within a block are counted in its diagonal tile instead.
            adjacency[::2, ::2] = adjacency[1::2, 1::2] = False
        adjacency |= adjacency.T
        records = [
            {
                "source": source,
                "name": names[slot],
                "leader": names[root],
                "n_links": n_links,
            }
            for slot, (root, n_links) in enumerate(
                zip(_find_component_roots(adjacency), adjacency.sum(axis=1).tolist())
            )
            if n_links
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[GaugeSegment]:
    for batch in batches:
        tiles = zip(*(batch[name].to_pylist() for name in ("source", "low", "high")))
        scalars = (
            batch[name].to_pylist() for name in ("n_slots", "span", "slot", "name")
        )
        arrays = (
            [row.values.to_numpy() for row in batch[name]]
            for name in ("minutes", "values")
        )
        yield from map(GaugeSegment, tiles, *scalars, *arrays)


def _to_matrix(segments: list[GaugeSegment], n_slots: int) -> np.ndarray:
    """Pivot the segments into a gauge-by-minute matrix, with NaN for missing values."""
    minutes, columns = np.unique(
        np.concatenate([segment.minutes for segment in segments]), return_inverse=True
    )
    rows = np.repeat(
        [segment.slot for segment in segments],
        [len(segment.values) for segment in segments],
    )
    matrix = np.full((n_slots, len(minutes)), np.nan)
    matrix[rows, columns] = np.concatenate([segment.values for segment in segments])
    return matrix


def _compute_pair_moments(matrix: np.ndarray, offsets: dict[int, float]) -> PairMoments:
    """Compute one span's pairwise moments, with means relative to each gauge's offset to preserve precision.

    Matrix products are accurate enough for nearly all pairs. Near-constant pairs are recomputed from their deviations.
    """
    is_present = ~np.isnan(matrix)
    indicator = is_present.astype(float)
    offset = np.array([[offsets.get(slot, 0.0)] for slot in range(len(matrix))])
    row_min = np.nan_to_num(np.fmin.reduce(matrix, axis=1, keepdims=True))
    shifted = np.where(is_present, matrix - row_min, 0)
    n = indicator @ indicator.T
    sums = shifted @ indicator.T
    squares = shifted**2 @ indicator.T
    mean = sums / np.maximum(n, 1)
    moments = PairMoments(
        n,
        row_min - offset + mean,
        squares - sums * mean,
        shifted @ shifted.T - sums * mean.T,
    )

    is_stable = (moments.spread > _MARGIN * squares) | (squares == 0)
    needs_recompute = ~(is_stable & is_stable.T)
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        partners = needs_recompute[row]
        overlap = is_present[row] & is_present[partners]
        row_mean, row_deviations = _compute_means_and_deviations(
            matrix[row], overlap, offset[row]
        )
        _, partner_deviations = _compute_means_and_deviations(
            matrix[partners], overlap, 0
        )
        moments.mean[row, partners] = row_mean
        moments.spread[row, partners] = (row_deviations * row_deviations).sum(axis=1)
        moments.product[row, partners] = (row_deviations * partner_deviations).sum(
            axis=1
        )
    return moments


def _compute_means_and_deviations(
    rows: np.ndarray, overlap: np.ndarray, offset: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and deviations over the overlapping minutes.

    Subtracting the minimum first makes the deviations of a constant gauge exactly zero.
    """
    n = overlap.sum(axis=1)
    row_min = np.where(n > 0, np.where(overlap, rows, np.inf).min(axis=1), 0)
    shifted = np.where(overlap, rows - row_min[:, None], 0)
    mean = shifted.sum(axis=1) / np.maximum(n, 1)
    return row_min - offset + mean, np.where(overlap, shifted - mean[:, None], 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each gauge's connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = labels[np.where(adjacency, labels, labels[:, None]).min(axis=1)]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
