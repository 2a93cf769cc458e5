"""Tests for logs that are too large for the session's shuffle partition count."""

from metricframe.plans.maintenance import incremental_report
from tests.fleet import update
from tests.plans import get_shuffle_partition_counts, written_plans


def test_large_log_increases_series_shuffle_partitions(spark, tables, small_tasks):
    rows = [update("counter", 2 * n, 1, f"m{n % 5}") for n in range(120)]
    with written_plans() as plans:
        points = incremental_report(spark, tables(observations=rows))
    assert 12 in get_shuffle_partition_counts("source", *plans)
    assert sorted(row.value for row in points.collect()) == sorted([6, 12, 18, 24] * 5)
