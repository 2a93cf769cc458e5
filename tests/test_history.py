"""Tests that series store reports match those computed from the log while scanning or shuffling far less data."""

import re

import pytest

from metricframe import ReportOptions, report_at
from metricframe.operators.skew import MAX_GROUP_ROWS
from metricframe.plans import history_sql
from metricframe.plans.history import SeriesStore
from metricframe.session import session_settings
from metricframe.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.fleet import MIDNIGHT, update, write_tables

SECONDS = [-9000, -3601, -3600, -900, -300.000001, -300, -2, 0, 3, 61, 3599, 7300]


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """Write a five-hour log of every metric kind, with an idle hour, duplicates, and two high-volume series."""
    kinds = ("counter", "histogram", "meter", "timer")
    rows = [
        update(kind, second, 7 * n - 20)
        for kind in kinds
        for n, second in enumerate(SECONDS)
    ]
    rows += [
        update("gauge", second, reading)
        for second, reading in [(-9000, "1"), (-5, "[]"), (20, None), (30, "{")]
    ]
    rows += [
        update(kind, second, second, "busy")
        for kind in ("counter", "timer")
        for second in range(-4000, 400, 50)
    ]
    return write_tables(
        tmp_path_factory.mktemp("log"),
        observations=[*rows, *rows[::3], update("junk", 11000, 1)],
    )


@pytest.fixture(scope="module")
def store_dir(spark, log_dir, tmp_path_factory):
    """Overwrite a store built from different rows, using a skew threshold that marks the high-volume series as heavy."""
    path = str(tmp_path_factory.mktemp("stores") / "it's é")
    log = read_table(spark, log_dir, "observations")
    SeriesStore(spark, path).build(
        log.selectExpr("* EXCEPT (ts)", "ts - INTERVAL 1 DAY AS ts"), n_buckets=2
    )
    with session_settings(spark, {MAX_GROUP_ROWS[0]: "50"}):
        SeriesStore(spark, path).build(log, n_buckets=3)
    return path


def test_rebuild_overwrites_previous_balances(spark, log_dir, store_dir):
    assert_matches_sql(
        SeriesStore(spark, store_dir).balances().toArrow(),
        log_dir,
        history_sql.SERIES_HISTORY_STORE,
    )


@pytest.mark.parametrize(
    "seconds, period_s", [(0, 60), (3.000001, 60), (100, 1200), (90_000, 60)]
)
def test_report_from_store_matches_report_from_log(
    spark, log_dir, store_dir, seconds, period_s
):
    at_us = MIDNIGHT * 1_000_000 + round(seconds * 1_000_000)
    options = ReportOptions(period_s)
    actual = SeriesStore(spark, store_dir).report_at(at_us, options)
    expected = report_at(read_table(spark, log_dir, "observations"), at_us, options)
    assert_same_rows(
        actual.drop("value_json").toArrow(), expected.drop("value_json").toArrow()
    )


def test_report_reads_only_its_hour_partition(spark, store_dir):
    files = (
        SeriesStore(spark, store_dir)
        .report_at((MIDNIGHT + 100) * 1_000_000)
        .inputFiles()
    )
    partitions = {tuple(file.split("/")[-3:-1]) for file in files}
    assert partitions == {
        (table, f"hour={MIDNIGHT}")
        for table in ("balances", "samples", "light", "heavy")
    }


def test_counter_report_shuffles_only_partial_sums_of_heavy_series(
    spark, log_dir, store_dir, capsys
):
    points = SeriesStore(spark.newSession(), store_dir).counter_report()
    points.explain()
    light_plan, heavy_plan = re.split(
        r"FileScan.*Bucketed: true.*", capsys.readouterr().out
    )
    assert "Exchange" not in light_plan
    assert re.search(r"Exchange.*\n.*partial_sum", heavy_plan)
    assert_matches_sql(points.toArrow(), log_dir, history_sql.STORED_COUNTER_REPORT)


def test_unbuilt_store_raises_and_empty_store_returns_no_rows(spark, frame, output_dir):
    store = SeriesStore(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        store.report_at(0)
    store.build(frame("observations", []))
    assert store.balances().count() == store.counter_report().count() == 0
