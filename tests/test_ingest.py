"""Tests for ingesting a large log."""

from metricframe.plans import ingest
from metricframe.sources.scratch import materialize
from tests.fleet import update


def test_deduplication_uses_bounded_partition_sizes(
    spark, tables, small_tasks, monkeypatch
):
    rows = [update("counter", n, 1) for n in range(100)]
    partition_counts = []
    input_dir = tables(observations=rows + rows[:20])

    def materialize_spy(deduplicated_df):
        partition_counts.append(deduplicated_df.rdd.getNumPartitions())
        return materialize(deduplicated_df)

    monkeypatch.setattr(ingest, "materialize", materialize_spy)
    result = ingest.ingest_observations(spark, input_dir)
    assert sorted(result.select("outcome", "n_rows").collect()) == [
        ("counter", 100),
        ("repeat", 20),
    ]
    assert partition_counts == [12]
