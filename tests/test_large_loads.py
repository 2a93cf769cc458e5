"""Tests for appending a large load to the series store."""

from metricframe.plans import history
from metricframe.sources.scratch import materialize
from tests.fleet import update
from tests.plans import get_shuffle_partition_counts, explain_plan


def test_append_deduplication_uses_bounded_partition_sizes(
    spark, frame, output_dir, small_tasks, monkeypatch
):
    rows = [update("counter", n, 1) for n in range(100)]
    plans = []
    store = history.SeriesStore(spark, output_dir)
    store.build(frame("observations", rows[:90]))

    def materialize_spy(df):
        plans.append(explain_plan(df))
        return materialize(df)

    monkeypatch.setattr(history, "materialize", materialize_spy)
    store.append(frame("observations", rows + rows[80:]))
    assert get_shuffle_partition_counts("seq", *plans) == {12}
    assert store.balances().select("n_updates", "count").collect() == [(100, 100)]
