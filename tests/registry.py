"""Pure-Python reference implementation of the statistics reported for a single metric series."""

import math
import statistics
from collections import Counter

BUCKET_US = 5_000_000


def expected_statistics(
    kind: str, updates: list[tuple[int, int]], at_us: int, window_s: int = 300
) -> dict[str, float]:
    """Compute the statistics at `at_us` from `(timestamp_us, amount)` updates; empty if no update precedes it."""
    prior_updates = [(us, amount) for us, amount in updates if us < at_us]
    if not prior_updates:
        return {}
    increments = [
        (us, 1 if kind in ("histogram", "timer") else amount)
        for us, amount in prior_updates
    ]
    stats = {"count": sum(n for _, n in increments)}
    if kind in ("meter", "timer"):
        stats["mean_rate"] = stats["count"] * 1e6 / (at_us - min(prior_updates)[0])
        stats |= {
            name: _ewma_rate(increments, at_us, tau)
            for name, tau in {"m1": 60, "m5": 300, "m15": 900}.items()
        }
    if kind in ("histogram", "timer"):
        samples = sorted(
            amount for us, amount in prior_updates if us >= at_us - window_s * 1_000_000
        )
        stats |= {
            name: value / (1e9 if kind == "timer" else 1)
            for name, value in describe_samples(samples or [0]).items()
        }
    return stats


def describe_samples(samples: list[int]) -> dict[str, float]:
    """Return the min, max, mean, standard deviation and percentiles of sorted samples."""
    stats = {
        "min": samples[0],
        "max": samples[-1],
        "mean": statistics.mean(samples),
        "stddev": statistics.stdev(samples) if len(samples) > 1 else 0,
    }
    for name, quantile in {
        "median": 0.5,
        "p75": 0.75,
        "p95": 0.95,
        "p98": 0.98,
        "p99": 0.99,
        "p999": 0.999,
    }.items():
        position = min(max(quantile * (len(samples) + 1), 1), len(samples))
        lower = samples[math.floor(position) - 1]
        upper = samples[math.ceil(position) - 1]
        stats[name] = lower + position % 1 * (upper - lower)
    return stats


def _ewma_rate(increments: list[tuple[int, int]], at_us: int, tau: int) -> float:
    buckets = Counter()
    for us, n in increments:
        buckets[us // BUCKET_US] += n
    first_bucket = min(buckets)
    end_bucket = at_us // BUCKET_US
    alpha = 1 - math.exp(-5 / tau)
    rate = buckets[first_bucket] / 5 if first_bucket < end_bucket else 0
    for bucket in range(first_bucket + 1, end_bucket):
        rate += alpha * (buckets.get(bucket, 0) / 5 - rate)
    return 0 if abs(rate) < 1e-9 else rate
