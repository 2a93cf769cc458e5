"""Tests that incremental appends to the series store give the same reports as a full build without rescanning history."""

from pathlib import Path

import pytest

from metricframe import report_at
from metricframe.operators.skew import MAX_GROUP_ROWS
from metricframe.plans import history, history_sql
from metricframe.plans.history import SeriesStore
from metricframe.session import session_settings
from metricframe.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.fleet import MIDNIGHT, to_arrow_table, update, write_tables

AGGREGATED_KINDS = ("counter", "histogram", "meter", "timer")

INITIAL_UPDATES = [
    *(
        update(kind, second, 9)
        for kind in AGGREGATED_KINDS
        for second in (-3702, -200, 30)
    ),
    update("meter", -98, 2**55, "twin"),
    update("meter", -4000, 3, "idle"),
    update("gauge", -100, "1"),
    update("gauge", -100, "1", "cleared"),
    *(update("counter", second, 1, "growing") for second in range(-4000, 0, 500)),
]
LATE_UPDATES = [
    # One update that predates each series' first update, and one that belongs to an already stored snapshot.
    *(update(kind, second, 4) for kind in AGGREGATED_KINDS for second in (-3800, -10)),
    # Falls in the same time bucket as the series' first update.
    update("meter", -99, 7, "twin"),
    update("gauge", -5000, "2"),
    update("gauge", -100, None, "cleared"),
    *(update("counter", second, 2, "growing") for second in range(-3990, 0, 500)),
    *INITIAL_UPDATES[::2],
]
SUBSEQUENT_UPDATES = [
    update("timer", 7190, 5),
    update("timer", 7300, 6, "new"),
    update("junk", 11000, 1),
    *LATE_UPDATES[::3],
]


def get_data_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("log"),
        observations=INITIAL_UPDATES + LATE_UPDATES + SUBSEQUENT_UPDATES,
    )


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    """Build a store from three loads. The second fails after writing everything but its samples and is retried."""
    store_path = str(tmp_path_factory.mktemp("stores") / "it's é")
    store = SeriesStore(spark, store_path)
    original_append_rows = history.append_rows
    initial_df, late_df, subsequent_df = (
        spark.createDataFrame(to_arrow_table("observations", rows))
        for rows in (INITIAL_UPDATES, LATE_UPDATES * 2, SUBSEQUENT_UPDATES)
    )

    def fail_on_samples_write(rows, path, split_by):
        if path.endswith("samples"):
            raise OSError("the disk is full")
        original_append_rows(rows, path, split_by)

    with session_settings(spark, {MAX_GROUP_ROWS[0]: "12"}):
        store.build(initial_df, n_buckets=2)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="full"
        ):
            patch.setattr(history, "append_rows", fail_on_samples_write)
            store.append(late_df)
        store.append(late_df)
        store.append(subsequent_df)
    return store_path


def test_balances_after_append_match_full_log(spark, log_dir, store_dir):
    assert_matches_sql(
        SeriesStore(spark, store_dir).balances().toArrow(),
        log_dir,
        history_sql.SERIES_HISTORY_APPEND,
    )


@pytest.mark.parametrize("seconds", [45, 7400])
def test_report_after_append_matches_full_log(spark, log_dir, store_dir, seconds):
    at_us = (MIDNIGHT + seconds) * 1_000_000
    actual = SeriesStore(spark, store_dir).report_at(at_us)
    expected = report_at(read_table(spark, log_dir, "observations"), at_us)
    assert_same_rows(
        actual.drop("value_json").toArrow(), expected.drop("value_json").toArrow()
    )


def test_series_exceeding_skew_threshold_is_appended_to_heavy_table(
    spark, log_dir, store_dir
):
    for table in ("light", "heavy"):
        assert (
            not spark.read.parquet(f"{store_dir}/{table}")
            .filter("name = 'growing'")
            .isEmpty()
        )
    points = SeriesStore(spark, store_dir).counter_report()
    assert_matches_sql(points.toArrow(), log_dir, history_sql.STORED_COUNTER_REPORT)


def test_late_row_reads_no_unrelated_partitions_and_rewrites_no_files(
    spark, frame, output_dir
):
    store = SeriesStore(spark, output_dir)
    store.build(
        frame("observations", [update("counter", 3600 * hour, 1) for hour in range(4)]),
        n_buckets=2,
    )
    required_partitions = {
        ("light", f"hour={MIDNIGHT}"),
        ("balances", f"hour={MIDNIGHT + 4 * 3600}"),
    }
    backups = {
        path: path.read_bytes()
        for path in get_data_file_mtimes(output_dir)
        if path.parts[-3:-1] not in required_partitions
    }
    backups = {
        path: content
        for path, content in backups.items()
        if path.parent.name.startswith("hour=")
    }
    # Deliberately corrupt these files so that any attempt to read them fails.
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    mtimes_before = get_data_file_mtimes(output_dir)

    store.append(frame("observations", [update("counter", 5, 10)]))

    assert (
        len(backups) >= 6
        and mtimes_before.items() < get_data_file_mtimes(output_dir).items()
    )
    for path, content in backups.items():
        path.write_bytes(content)
    assert [
        row["count"] for row in store.balances().orderBy("timestamp").collect()
    ] == [11, 12, 13, 14]


def test_append_to_unbuilt_store_raises(spark, frame, output_dir):
    with pytest.raises(FileNotFoundError):
        SeriesStore(spark, output_dir).append(frame("observations", INITIAL_UPDATES))
