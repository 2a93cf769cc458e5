"""Tests for streaming ingestion of a large micro-batch."""

from metricframe.streaming import tables as landing
from metricframe.sources.scratch import materialize
from tests.fleet import update


def test_deduplicates_in_partitions_of_bounded_size(
    spark, tables, small_tasks, monkeypatch
):
    rows = [update("counter", n, 1) for n in range(100)]
    partition_counts = []
    input_dir = tables(observations=rows + rows[:20])

    def materialize_spy(deduplicated_df):
        partition_counts.append(deduplicated_df.rdd.getNumPartitions())
        return materialize(deduplicated_df)

    monkeypatch.setattr(landing, "materialize", materialize_spy)
    result_df = landing.stream_ingest(spark, input_dir, n_batches=1)
    assert result_df.select("route", "n_rows").collect() == [("on_time", 100)]
    assert partition_counts == [12]
