"""Maintain reservoir samples across ticks. This module runs on executors and imports nothing from the package."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

# Number of per-tick reservoirs to buffer before computing their statistics in one batch.
_TICKS_AT_ONCE = 2048


def describe_reservoirs(
    size: int,
    quantiles: Mapping[str, int],
    kept: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each tick's `draws` and `amounts` into its series' reservoir and yield the reservoir's statistics.

    The reservoir holds the amounts with the `size` smallest draws so far. Input must be sorted by series
    and tick, with `is_first` marking the start of each series. Columns in `kept` are passed through.
    """
    draws = np.empty(0)
    amounts = np.empty(0, np.int64)
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_TICKS_AT_ONCE):
            samples = []
            candidates = zip(
                chunk["is_first"].to_pylist(),
                _to_numpy_arrays(chunk["draws"]),
                _to_numpy_arrays(chunk["amounts"]),
            )
            for is_first, new_draws, new_amounts in candidates:
                draws = new_draws if is_first else np.concatenate([draws, new_draws])
                amounts = (
                    new_amounts if is_first else np.concatenate([amounts, new_amounts])
                )
                if len(draws) > size:
                    selected_idx = np.argsort(draws, kind="stable")[:size]
                    draws = draws[selected_idx]
                    amounts = amounts[selected_idx]
                samples.append(np.sort(amounts))
            yield pa.record_batch(
                {name: chunk[name] for name in kept}
                | _describe_samples(samples, quantiles)
            )


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        list_array.flatten().to_numpy(), np.cumsum(list_array.value_lengths())[:-1]
    )


def _describe_samples(
    samples: list[np.ndarray], quantiles: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Compute vectorized statistics for sorted, non-empty samples. Quantile levels are in thousandths."""
    values = np.concatenate(samples)
    n = np.array([len(sample) for sample in samples])
    offsets = np.cumsum(n) - n
    # Viewed as unsigned, the difference from the sample minimum is exact for any 64-bit integers.
    shifted = (values - np.repeat(values[offsets], n)).view(np.uint64).astype(float)
    deviations = shifted - np.repeat(np.add.reduceat(shifted, offsets) / n, n)
    values = values.astype(float)
    stats = {
        "n_samples": n,
        "min": values[offsets],
        "max": values[offsets + n - 1],
        "mean": np.add.reduceat(values, offsets) / n,
        "stddev": np.sqrt(
            np.add.reduceat(deviations**2, offsets) / np.maximum(n - 1, 1)
        ),
    }
    for name, level in quantiles.items():
        rank, fraction = np.divmod(np.clip(level * (n + 1), 1000, 1000 * n), 1000)
        lower = values[offsets + rank - 1]
        upper = values[offsets + rank - (fraction == 0)]
        stats[name] = lower + (upper - lower) * fraction / 1000
    return stats
