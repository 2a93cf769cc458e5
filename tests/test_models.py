"""Tests for clustering, correlation groups and the failure model, using brute-force results and held-out data."""

import random

import numpy as np
import pandas as pd
import pytest

from metricframe.operators.clustering import k_means
from metricframe.operators.components import connected_components
from metricframe.operators.correlation import find_correlated_groups
from metricframe.plans.applications import source_clusters
from metricframe.plans.delivery_audit import delivery_failure_model
from metricframe.plans.delivery_audit_sql import ATTEMPTS_CTE
from metricframe.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.fleet import timestamp_at, update


def assert_converged(pdf, features, n_clusters):
    assert sorted(pdf.cluster.unique()) == list(range(n_clusters))
    centroids = pdf.groupby("cluster")[features].mean().to_numpy()
    distances = np.linalg.norm(
        pdf[features].to_numpy()[:, None] - centroids[None], axis=2
    )
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(pdf)), pdf.cluster], abs=1e-9
    )
    assert (pdf.distance - distances.min(axis=1)).max() <= 0.001


def test_sources_converge_to_four_clusters(spark, sample_dir):
    clusters = source_clusters(spark, sample_dir).toPandas()
    share_columns = [column for column in clusters if column.endswith("_share")]
    assert clusters[share_columns].sum(axis=1).to_numpy() == pytest.approx(1)
    assert_converged(clusters, share_columns, 4)


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tables):
    duplicate_row = update("timer", 0, 1, source="c")
    rows = [update("gauge", 0, "1", source=source) for source in "aabc"]
    rows += [duplicate_row, duplicate_row, update("Gauge", 0, 1, source="d")]
    clusters = (
        source_clusters(spark, tables(observations=rows)).orderBy("source").toPandas()
    )
    assert clusters.timer_share.tolist() == [0, 0, 0.5]
    assert_converged(clusters, ["gauge_share", "timer_share"], 2)


def test_k_means_converges_to_same_result_regardless_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "id % 3 + pmod(hash(id), 1000) / 900 AS x",
        "pmod(hash(-id), 1000) / 1e3 AS y",
    )
    results = [
        k_means(materialize(df.repartition(n)), ["x", "y"], 3).toArrow() for n in (2, 7)
    ]
    assert_converged(results[0].to_pandas(), ["x", "y"], 3)
    assert_same_rows(*results)


def test_connected_components_of_long_random_path_and_star_graph(spark):
    path_nodes = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((7, leaf) for leaf in range(30)),
        (500, 500),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert roots == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(range(1, 30), 0)


@pytest.mark.parametrize(
    "block_size, span_minutes", [(3, 1440), (128, 1440), (5, 7), (128, 1)]
)
def test_correlated_groups_match_brute_force_regardless_of_block_size_and_span(
    spark, block_size, span_minutes
):
    rng = np.random.default_rng(5)
    angle = np.linspace(0, 4 * np.pi, 40)
    # Gauges with adjacent phases are correlated, so they form one connected component whose ends are uncorrelated.
    gauges = {
        f"wave{n}": 1e12 + np.sin(angle + 0.3 * step) * 50
        for step, n in enumerate(rng.permutation(6))
    }
    gauges |= {f"noise{n}": rng.normal(size=40) for n in range(3)}
    gauges |= {
        "mirror": -gauges["noise0"],
        "flat": np.full(40, 0.1),
        "brief": np.where(angle < 2, gauges["noise1"], np.nan),
    }
    gauges |= {
        "step": np.where(angle < 9, 0.1, 7),
        "early": np.where(angle < 8, angle, np.nan),
    }
    wide_pdf = pd.DataFrame(gauges).sort_index(axis=1)
    reachable = (
        (wide_pdf - wide_pdf.min()).corr(min_periods=10).abs() >= 0.9
    ).to_numpy() | np.eye(len(gauges), dtype=bool)
    degrees = reachable.sum(axis=1) - 1
    reachable = np.linalg.matrix_power(reachable, len(gauges))
    expected = list(
        zip(
            wide_pdf.columns,
            wide_pdf.columns[reachable.argmax(axis=1)],
            reachable.sum(axis=1),
            degrees,
        )
    )

    rows = [
        ("p", name, minute, value)
        for (minute, name), value in wide_pdf.stack().dropna().items()
    ]
    values_df = spark.createDataFrame(
        rows, "source string, name string, minute bigint, value double"
    )
    assert max(size for _, _, size, _ in expected) == 6
    actual = find_correlated_groups(
        values_df, block_size=block_size, span_minutes=span_minutes
    )
    assert sorted(actual.drop("source").collect()) == expected


def brier_scores(predictions, input_dir):
    """Return the Brier scores on held-out attempts for the model and a baseline of per-host training failure rates."""
    attempts = run_sql(
        input_dir, f"WITH {ATTEMPTS_CTE} SELECT * FROM attempts"
    ).to_pandas()
    is_training = 10 * (attempts.us - attempts.us.min()) <= 7 * (
        attempts.us.max() - attempts.us.min()
    )
    training = attempts[is_training]
    assert sorted(predictions.receipt_id) == sorted(attempts[~is_training].receipt_id)
    assert predictions.p_fail.between(0, 1).all()
    baseline = predictions.host.map(training.groupby("host").failed.mean()).fillna(
        training.failed.mean()
    )
    return ((predictions.p_fail - predictions.failed) ** 2).mean(), (
        (baseline - predictions.failed) ** 2
    ).mean()


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_failure_model_is_no_worse_than_per_host_baseline(spark, request, data):
    input_dir = request.getfixturevalue(data)
    predictions = delivery_failure_model(spark, input_dir).toPandas()
    model_error, baseline_error = brier_scores(predictions, input_dir)
    assert model_error <= baseline_error + 0.005 + 2 / len(predictions)


def test_failure_model_learns_truncated_bodies_fail_without_label_leakage(
    spark, tables, output_dir
):
    rng = random.Random(2)
    payloads = [
        {"payload_id": n, "body": "[{" if n % 7 == 0 else "[{}]"} for n in range(1000)
    ]
    receipts = [
        {
            "receipt_id": n,
            "payload_id": n,
            "host": f"h{n % 3}",
            "sent_at": timestamp_at(n),
            "status": 200 if is_success else 400,
        }
        for n in range(1000)
        for is_success in [n % 7 and rng.random() > n % 3 / 5]
    ]
    input_dir = tables(payloads=payloads, receipts=receipts)
    predictions = (
        delivery_failure_model(spark, input_dir, output_dir)
        .orderBy("receipt_id")
        .toPandas()
    )
    model_error, baseline_error = brier_scores(predictions, input_dir)
    assert model_error < 0.7 * baseline_error
    assert (
        spark.read.parquet(f"{output_dir}/model").where("key = 'cut_off'").first().rate
        > 0.9
    )

    relabeled_dir = tables(
        payloads=payloads,
        receipts=receipts[:700] + [row | {"status": None} for row in receipts[700:]],
    )
    assert (
        delivery_failure_model(spark, relabeled_dir)
        .orderBy("receipt_id")
        .toPandas()
        .p_fail.equals(predictions.p_fail)
    )
