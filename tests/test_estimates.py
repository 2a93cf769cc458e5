"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from metricframe.operators.observations import amounts
from metricframe.operators.sampling import uniform_sample
from metricframe.plans import ingest, point_series, samples
from metricframe.plans.point_series_sql import EXACT_SERIES_CARDINALITY
from metricframe.plans.samples_sql import SORTED_DAILY_DURATIONS, SORTED_SNAPSHOTS
from metricframe.plans.shared_sql import QUANTILE_LEVELS
from metricframe.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.fleet import MIDNIGHT, generate_dirty_tables, point, update, write_tables
from tests.registry import describe_samples


@pytest.fixture(scope="module")
def busy_fleet():
    """Extend the dirty tables with a high-volume timer, a long tail of names, and a metric with many endpoints."""
    rng = random.Random(3)
    dataset = generate_dirty_tables()
    dataset["observations"] += [
        update("timer", n / 100 - 200, int(rng.lognormvariate(17, 2)), "busy")
        for n in range(40_000)
    ]
    dataset["observations"] += [
        update("counter", 0, 1, f"tail.{int(rng.paretovariate(0.1))}")
        for _ in range(60_000)
    ]
    dataset["raw_points"] += [
        point(n % 3 * 3000, "1", endpoint=f"e{n // 2}", tags=f"n={n % 2}")
        for n in range(60_000)
    ]
    return dataset


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory, busy_fleet):
    return write_tables(tmp_path_factory.mktemp("busy"), **busy_fleet)


def read_samples(spark, input_dir):
    return amounts(read_table(spark, input_dir, "observations"), ["histogram", "timer"])


def pair_with_exact(estimates, input_dir, query, n_keys):
    """Return (estimated, exact) row pairs, joined on the first `n_keys` columns."""
    estimated_by_key, exact_by_key = (
        {tuple(row.values())[:n_keys]: row for row in table.to_pylist()}
        for table in (estimates.toArrow(), run_sql(input_dir, query))
    )
    assert estimated_by_key.keys() == exact_by_key.keys()
    return [(estimated_by_key[key], exact_by_key[key]) for key in estimated_by_key]


def test_snapshot_quantiles_are_within_rank_error_bound(spark, busy_dir):
    for estimate, exact in pair_with_exact(
        samples.approx_snapshot_quantiles(spark, busy_dir),
        busy_dir,
        SORTED_SNAPSHOTS,
        4,
    ):
        sorted_samples = exact["samples"]
        n = len(exact["samples"])
        assert estimate["n_samples"] == n
        for name, level in QUANTILE_LEVELS.items():
            min_rank = max(math.floor((level - 0.001) * n), 1)
            max_rank = min(math.ceil((level + 0.001) * n) + 1, n)
            assert (
                sorted_samples[min_rank - 1]
                <= estimate[name]
                <= sorted_samples[max_rank - 1]
            )


def test_stored_summaries_are_compact_and_accurate_within_one_percent(
    spark, busy_dir, output_dir
):
    rollup = samples.quantile_summary_rollup(spark, busy_dir, output_dir)
    for estimate, exact in pair_with_exact(rollup, busy_dir, SORTED_DAILY_DURATIONS, 2):
        sorted_samples = exact["samples"]
        assert (estimate["n_samples"], estimate["n_series"]) == (
            len(sorted_samples),
            exact["n_series"],
        )
        for name in ("median", "p95", "p99"):
            expected = (
                sorted_samples[
                    math.ceil(QUANTILE_LEVELS[name] * len(sorted_samples)) - 1
                ]
                / 1e9
            )
            assert estimate[name] == pytest.approx(expected, rel=0.0101)
    assert (
        spark.read.parquet(f"{output_dir}/summaries")
        .selectExpr("max(size(buckets))")
        .first()[0]
        < 1000
    )


def test_summaries_match_when_identities_are_too_large_to_broadcast(
    spark, odd_dir, request
):
    broadcast_result = samples.quantile_summary_rollup(spark, odd_dir).toArrow()
    request.getfixturevalue("no_broadcast")
    assert_same_rows(
        samples.quantile_summary_rollup(spark, odd_dir).toArrow(), broadcast_result
    )


def test_cardinalities_are_within_five_percent(spark, busy_dir):
    estimates = point_series.approx_series_cardinality(spark, busy_dir)
    for estimate, exact in pair_with_exact(
        estimates, busy_dir, EXACT_SERIES_CARDINALITY, 2
    ):
        assert estimate["approx_series"] == pytest.approx(exact["n_series"], rel=0.05)
        assert estimate["approx_endpoints"] == pytest.approx(
            exact["n_endpoints"], rel=0.05
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, busy_dir, busy_fleet
):
    counts = Counter((row["source"], row["name"]) for row in busy_fleet["observations"])
    estimates = {
        (row.source, row.name): row.approx_rows
        for row in ingest.heavy_series(spark, busy_dir).collect()
    }
    assert len(counts) > 20_000
    assert {
        key for key, n in counts.items() if n >= 0.004 * counts.total()
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.002 * counts.total()
        assert estimate == pytest.approx(counts[key], abs=0.001 * counts.total())


def test_reservoir_sample_has_expected_size_and_matches_series_distribution(
    spark, busy_dir
):
    sampled = samples.reservoir_sample(spark, busy_dir).toArrow().to_pandas()
    population = read_samples(spark, busy_dir).distinct().toArrow().to_pandas()
    assert sampled.seq.is_unique and len(sampled.merge(population)) == len(sampled)
    for series, rows in population.groupby(["source", "name", "kind"]):
        sample = sampled.groupby(["source", "name", "kind"]).get_group(series)
        assert (len(sample), set(sample.n_total)) == (min(len(rows), 1028), {len(rows)})
        for column in ("amount", "ts"):
            cdfs = [
                pdf[column].sort_values().searchsorted(rows[column], "right") / len(pdf)
                for pdf in (rows, sample)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() < 0.06


def test_uniform_sample_is_independent_of_row_order_and_salting(
    spark, odd_dir, request
):
    df = read_samples(spark, odd_dir)
    unsalted = uniform_sample(df, 5).toArrow()
    request.getfixturevalue("tiny_groups")
    assert_same_rows(uniform_sample(df.repartition(5), 5).toArrow(), unsalted)


def test_decaying_reservoir_retains_all_samples_below_capacity(spark, odd_dir):
    columns = [
        "struct(source, name, kind) AS series",
        "unix_seconds(ts) AS second",
        "amount",
    ]
    history = read_samples(spark, odd_dir).distinct().selectExpr(*columns).collect()
    snapshots = samples.decaying_reservoir_report(spark, odd_dir).collect()
    assert {row[:3] for row in snapshots} == {row.series for row in history}
    for row in snapshots:
        seen = sorted(
            amount
            for series, second, amount in history
            if series == row[:3] and second < row.timestamp
        )
        expected = {
            name: value / (1e9 if row.kind == "timer" else 1)
            for name, value in describe_samples(seen).items()
        }
        assert (row["count"], row.n_samples) == (len(seen), len(seen))
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_full_decaying_reservoir_follows_decay_rate_and_is_unchanged_while_idle(
    spark, tables
):
    # Each amount is the second at which it was recorded, so the mean gives the samples' average age.
    rows = [update("histogram", n / 100, n // 100) for n in range(90_000)] + [
        update("counter", 1500, 1)
    ]
    snapshots = (
        samples.decaying_reservoir_report(spark, tables(observations=rows))
        .orderBy("timestamp")
        .collect()
    )
    last_active = next(row for row in snapshots if row.timestamp == MIDNIGHT + 900)
    assert (last_active["count"], last_active.n_samples) == (90_000, 1028)
    assert 900 - last_active.mean == pytest.approx(1 / 0.015, rel=0.1)
    assert (snapshots[-1].timestamp, snapshots[-1][4:]) == (
        MIDNIGHT + 1560,
        last_active[4:],
    )
