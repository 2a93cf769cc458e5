"""Vectorized range selection: find the k-th smallest value in many ranges of an array at once.

Value ranks are partitioned one bit at a time and each query's range is mapped through the partitions,
so the cost of a query is independent of the length of its range. See Gagie, Puglisi and Turpin,
"Range quantile queries: another virtue of wavelet trees" (2009).

This module runs on executors and imports nothing from the package. A row's `samples` are structs of
`enters`, `leaves` and `amount`, in any order; the window at tick T contains those with enters <= T < leaves.
Samples must expire in FIFO order: none may leave before one that entered earlier.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Rows are processed in chunks of about this many samples, so the arrays stay in the CPU cache.
_CHUNK_SAMPLES = 1 << 13


def kth_smallest(
    ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray, ks: np.ndarray
) -> np.ndarray:
    """Return `sorted(ranks[start:end])[k]` for each query. Ranks must be non-negative."""
    result = np.zeros(len(ks), np.int64)
    zeros_before = np.zeros(len(ranks) + 1, np.int64)
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        is_zero = ranks & (1 << bit) == 0
        np.cumsum(is_zero, out=zeros_before[1:])
        low_starts = zeros_before.take(starts)
        low_ends = zeros_before.take(ends)
        n_low = low_ends - low_starts
        is_high = ks >= n_low
        starts = np.where(is_high, zeros_before[-1] + starts - low_starts, low_starts)
        ends = np.where(is_high, zeros_before[-1] + ends - low_ends, low_ends)
        ks = ks - n_low * is_high
        result = 2 * result + is_high
        ranks = np.concatenate([ranks[is_zero], ranks[~is_zero]])
    return result


class SampleWindows:
    """Samples from multiple rows, sorted so that every window is a contiguous range. Ticks lie in [-1, span]."""

    def __init__(self, samples: pa.ListArray, span: int):
        self._span, self._width = span, span + 2
        rows = _get_row_indices(samples)
        entry_ticks, exit_ticks, amounts = (
            field.to_numpy() for field in samples.flatten().flatten()
        )
        amount_order = np.lexsort((amounts, rows))
        self._sorted = amounts[amount_order]
        self._firsts = np.searchsorted(rows, np.arange(len(samples)))
        ranks = np.empty(len(amounts), np.int64)
        ranks[amount_order] = np.arange(len(amounts)) - self._firsts[rows]
        entry_keys = rows * self._width + entry_ticks
        exit_keys = rows * self._width + exit_ticks
        time_order = np.argsort(entry_keys + exit_keys)
        self._entries = entry_keys[time_order]
        self._exits = exit_keys[time_order]
        self._ranks = ranks[time_order]

    def changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and ticks in [0, span) at which a sample enters or leaves the window, in order."""
        time_keys = np.union1d(self._entries, self._exits)
        return np.divmod(time_keys[time_keys % self._width < self._span], self._width)

    def bounds(
        self, rows: np.ndarray, ticks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the windows at the given rows and ticks."""
        time_keys = rows * self._width + ticks
        return np.searchsorted(self._exits, time_keys, "right"), np.searchsorted(
            self._entries, time_keys, "right"
        )

    def amounts(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, ks: np.ndarray
    ) -> np.ndarray:
        """Return the k-th smallest amount in each window, with zero-based k."""
        return self._sorted[
            self._firsts[rows] + kth_smallest(self._ranks, starts, ends, ks)
        ]


def window_quantiles(
    levels: Sequence[int], span: int, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each row's window changes: `tick`, `n_samples` and `quantiles` at the per-mille `levels` (0 if empty)."""
    for batch in batches:
        for chunk in _iter_chunks(batch):
            windows = SampleWindows(batch[chunk], span)
            rows, ticks = windows.changes()
            starts, ends = windows.bounds(rows, ticks)
            non_empty = np.flatnonzero(ends > starts)
            quantiles = np.zeros((len(ticks), len(levels)))
            quantiles[non_empty] = _compute_quantiles(
                windows,
                rows[non_empty],
                starts[non_empty],
                ends[non_empty],
                np.array(levels),
            )
            quantile_lists = pa.ListArray.from_arrays(
                np.arange(len(ticks) + 1, dtype=np.int32) * len(levels),
                quantiles.ravel(),
            )
            changes = pa.StructArray.from_arrays(
                [ticks, ends - starts, quantile_lists],
                ["tick", "n_samples", "quantiles"],
            )
            yield _group_by_row(changes, rows, chunk)


def ranked_amounts(span: int, batches: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
    """For each row of `samples` and `questions`, yield the amount at each query's one-based `rank` as of its `tick`."""
    for batch in batches:
        samples, queries = batch.flatten()
        for chunk in _iter_chunks(samples):
            windows = SampleWindows(samples[chunk], span)
            rows = _get_row_indices(queries[chunk])
            flat_queries = queries[chunk].flatten()
            starts, ends = windows.bounds(rows, flat_queries.field("tick").to_numpy())
            amounts = windows.amounts(
                rows, starts, ends, flat_queries.field("rank").to_numpy() - 1
            )
            yield _group_by_row(pa.array(amounts), rows, chunk)


def _compute_quantiles(
    windows: SampleWindows,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    sizes = (ends - starts)[:, None]
    positions = np.clip(levels * (sizes + 1), 1000, 1000 * sizes)
    ks = (
        np.stack([positions // 1000, (positions + 999) // 1000], axis=2).reshape(
            len(rows), 2 * len(levels)
        )
        - 1
    )
    # Deduplicate consecutive lookups: in a small window, most levels resolve to the largest sample.
    is_new_rank = np.diff(ks, axis=1, prepend=-1) != 0
    window_indices = np.nonzero(is_new_rank)[0]
    amounts = windows.amounts(
        rows[window_indices],
        starts[window_indices],
        ends[window_indices],
        ks[is_new_rank],
    ).astype(np.float64)
    lower, upper = (
        amounts[np.cumsum(is_new_rank) - 1]
        .reshape(len(rows), len(levels), 2)
        .transpose(2, 0, 1)
    )
    return lower + (upper - lower) * (positions % 1000) / 1000


def _iter_chunks(list_array: pa.ListArray) -> Iterator[slice]:
    offsets = list_array.offsets.to_numpy()
    start = 0
    while start < len(list_array):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + _CHUNK_SAMPLES, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def _get_row_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(list_array)), np.diff(list_array.offsets.to_numpy()))


def _group_by_row(values: pa.Array, rows: np.ndarray, chunk: slice) -> pa.ListArray:
    offsets = np.searchsorted(rows, np.arange(chunk.stop - chunk.start + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
