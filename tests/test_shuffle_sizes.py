"""Tests for the data that export jobs shuffle."""

from itertools import groupby

from metricframe.operators.reporter import STATISTICS_BY_KIND, report_series
from metricframe.operators.schedules import PeriodicSchedule
from metricframe.operators.skew import split_by_size
from metricframe.operators.update_log import build_update_log
from metricframe.plans.tuning import tune_log_scan
from tests.fleet import MIDNIGHT, update


def test_series_populates_only_statistics_for_its_kind(frame):
    kinds = ("counter", "histogram", "meter", "timer")
    log_df = build_update_log(
        frame("observations", [update(kind, 1, 5) for kind in kinds])
    )
    rows = (
        report_series(log_df, PeriodicSchedule.grid(60, MIDNIGHT + 60))
        .series(["kind"])
        .collect()
    )
    non_null_stats = {
        row.kind: {
            name for name in STATISTICS_BY_KIND["timer"] if row[name] is not None
        }
        for row in rows
    }
    assert non_null_stats == {kind: set(STATISTICS_BY_KIND[kind]) for kind in kinds}


def test_large_log_groups_are_contiguous_after_shuffle(spark, odd_dir, small_scans):
    df = spark.range(300, numPartitions=1).selectExpr("string(id % 50) AS name", "id")
    with tune_log_scan(spark, odd_dir):
        shuffled_rows = split_by_size(df, ["name"]).light.collect()
    assert [
        len(list(group)) for _, group in groupby(row.name for row in shuffled_rows)
    ] == [6] * 50
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
