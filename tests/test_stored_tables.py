"""Tests for the output and idempotency of jobs that persist tables."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from metricframe import ReportOptions
from metricframe.plans import ingest, maintenance, point_series
from metricframe.sources import outputs
from metricframe.sources.outputs import MergeOnReadTable, CopyOnWriteTable
from metricframe.sources.scratch import materialize, create_scratch_dir, get_shared_dir
from metricframe.sources.tables import table_path
from metricframe.streaming.tables import start_counter_speed, start_latest_gauges
from tests.fleet import MIDNIGHT, to_arrow_table, timestamp_at, point, update
from tests.streams import crash

TODAY = timestamp_at(0).date()
YESTERDAY = TODAY - timedelta(days=1)
COUNTER_OPTIONS = ReportOptions(kinds=("counter",))


def totals(points_df):
    return sorted((row.timestamp - MIDNIGHT, row.value) for row in points_df.collect())


def list_dirs(path, pattern):
    return sorted(
        str(directory.relative_to(path)) for directory in Path(path).glob(pattern)
    )


def test_rollups_are_partitioned_by_resolution_and_date_and_overwritten_on_rerun(
    spark, tables, output_dir
):
    for seconds in (-1, 1):
        point_series.downsample_points(
            spark, tables(raw_points=[point(seconds, "1")]), output_dir
        )
    partitions = list_dirs(f"{output_dir}/rollups", "resolution=*/date=*")
    assert partitions == [
        f"resolution=300/date={TODAY}",
        f"resolution=3600/date={TODAY}",
    ]


def test_daily_report_is_incremental_and_idempotent(spark, tables, output_dir):
    options = ReportOptions(period_s=43_200, kinds=("counter",))
    maintenance.report_day(
        spark,
        tables(observations=[update("counter", -1, 5)]),
        output_dir,
        YESTERDAY,
        options,
        is_first=True,
    )
    input_dir = tables(observations=[update("counter", 130_000, 1)])
    with pytest.raises(ValueError, match="has not been reported"):
        maintenance.report_day(
            spark, input_dir, output_dir, TODAY + timedelta(days=1), options
        )
    for day in (TODAY, TODAY + timedelta(days=1), TODAY):
        maintenance.report_day(spark, input_dir, output_dir, day, options)
    stored_totals = totals(spark.read.parquet(f"{output_dir}/points"))
    assert stored_totals == [
        (0, 5),
        (43_200, 5),
        (86_400, 5),
        (129_600, 5),
        (172_800, 6),
    ]


def test_late_data_repair_corrects_counts_and_is_idempotent(spark, tables, output_dir):
    input_dir = tables(
        observations=[
            update("counter", 10, 1, late_s=60),
            update("counter", 130, 4, late_s=50),
        ]
    )
    changes_df = maintenance.late_data_repair(spark, input_dir, output_dir).orderBy(
        "timestamp"
    )
    assert changes_df.select("action", "old_count", "new_count").collect() == [
        ("insert", None, 1),
        ("update", 1, 5),
    ]
    assert maintenance.late_data_repair(spark, input_dir, output_dir).count() == 0
    stored_df = spark.read.parquet(f"{output_dir}/counts").withColumnRenamed(
        "count", "value"
    )
    assert totals(stored_df) == [(60, 1), (120, 1), (180, 5)]


def test_catalog_loads_are_idempotent_and_order_independent(spark, tables, output_dir):
    latest_update = update("gauge", -10, "new")
    late_arrival = update("gauge", -500, "old", late_s=900)
    input_dir = tables(observations=[latest_update, latest_update, late_arrival])
    for day in (TODAY, YESTERDAY, TODAY):
        catalog_df = maintenance.merge_catalog_load(spark, input_dir, output_dir, day)
    entries_df = catalog_df.selectExpr(
        "unix_seconds(first_ts)", "n_updates", "last_seq", "last_reading"
    )
    assert entries_df.collect() == [(MIDNIGHT - 500, 2, latest_update["seq"], "new")]


def test_catalog_snapshot_supersedes_covered_loads_until_invalidated_by_reload(
    spark, tables, output_dir
):
    input_dir = tables(
        observations=[
            update("gauge", -10, "new"),
            update("gauge", -500, "old", late_s=900),
        ]
    )

    def read_entries_and_source_dirs():
        catalog_df = maintenance.read_catalog(spark, output_dir)
        entries = catalog_df.selectExpr(
            "unix_seconds(first_ts)", "n_updates", "last_reading"
        ).collect()
        return entries, {Path(file).parents[1].name for file in catalog_df.inputFiles()}

    expected = [(MIDNIGHT - 500, 2, "new")]
    maintenance.series_catalog_merge(spark, input_dir, output_dir)
    for cutoff_date in (YESTERDAY, TODAY, YESTERDAY):
        maintenance.snapshot_catalog(spark, output_dir, cutoff_date)
        # Deliberately corrupt the load covered by the snapshot so that any attempt to read it fails.
        for file in Path(f"{output_dir}/catalog/load={YESTERDAY}").glob("*.parquet"):
            file.write_bytes(b"unreadable")
        assert read_entries_and_source_dirs() == (
            expected,
            {"catalog", "catalog_snapshots"},
        )

    maintenance.merge_catalog_load(spark, input_dir, output_dir, YESTERDAY)
    assert read_entries_and_source_dirs() == (expected, {"catalog"})


def test_upsert_does_not_overwrite_newer_point_with_late_older_point(frame, output_dir):
    newer_point = point(60, "2", tags="a=1,b=2")
    older_point = point(0, "1", tags="b=2,a=1")
    for row in (newer_point, older_point, older_point):
        latest_df = maintenance.upsert_latest_points(
            frame("raw_points", [row]), output_dir
        )
    assert latest_df.select("tag_set", "value_json").collect() == [("a=1,b=2", "2")]


def count_rows_written(path, write_fn):
    """Return the number of rows `write_fn` writes under `path`, asserting that it removes no existing Parquet files."""
    files_before = set(Path(path).rglob("*.parquet"))
    write_fn()
    files_after = set(Path(path).rglob("*.parquet"))
    assert files_before <= files_after
    return sum(pq.read_metadata(file).num_rows for file in files_after - files_before)


def test_small_load_into_large_table_writes_only_loaded_rows(
    spark, frame, tables, output_dir
):
    def make_upsert(points):
        return partial(
            maintenance.upsert_latest_points,
            frame("raw_points", points),
            f"{output_dir}/points",
        )

    assert (
        count_rows_written(
            output_dir, make_upsert([point(0, "1", metric=str(n)) for n in range(2000)])
        )
        == 2000
    )
    assert (
        count_rows_written(output_dir, make_upsert([point(60, "2", metric="7")])) == 1
    )

    rows = [update("meter", -1, 1, str(n)) for n in range(2000)] + [
        update("meter", 1, 1, "7")
    ]
    merge_load = partial(
        maintenance.merge_catalog_load, spark, tables(observations=rows), output_dir
    )
    assert [
        count_rows_written(output_dir, partial(merge_load, day))
        for day in (YESTERDAY, TODAY)
    ] == [2000, 1]


def test_small_micro_batch_into_large_table_writes_only_changed_rows(inbox, output_dir):
    observation_source = inbox("observations")
    point_source = inbox("raw_points")
    feed_gauges = partial(
        observation_source.feed,
        partial(start_latest_gauges, observation_source.stream, f"{output_dir}/gauges"),
    )
    feed_gauges(*(update("gauge", 0, "1", str(n)) for n in range(2000)))
    assert (
        count_rows_written(
            output_dir, partial(feed_gauges, update("gauge", 1, "2", "7"))
        )
        == 1
    )

    feed_counters = partial(
        point_source.feed,
        partial(start_counter_speed, point_source.stream, f"{output_dir}/speeds"),
    )
    feed_counters(*(point(10 * n, str(n), counter_type="COUNTER") for n in range(2000)))
    # Expect three rows: the speeds of the late point and its successor, plus a candidate for the series' latest point.
    assert (
        count_rows_written(
            output_dir, partial(feed_counters, point(15, "9", counter_type="COUNTER"))
        )
        == 3
    )


def test_compaction_drops_old_versions_and_recovers_from_crash(
    spark, output_dir, monkeypatch
):
    table = MergeOnReadTable(
        spark, output_dir, "key bigint, version int", ["key"], ["version"]
    )

    def append_version(version, n_keys=100):
        table.append(
            spark.range(n_keys).selectExpr("id AS key", f"{version} AS version")
        )

    append_version(1)
    append_version(2)
    monkeypatch.setattr(outputs, "UNCOMPACTED_BYTES", 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(outputs, "replace_table", crash)
        append_version(3, n_keys=50)
    assert dict(table.read().groupBy("version").count().collect()) == {2: 50, 3: 50}
    for version in (4, 5):
        append_version(version, n_keys=10 ** (version - 1))
    assert spark.read.parquet(output_dir).groupBy("version").count().collect() == [
        (5, 10_000)
    ]


def test_ingest_deduplicates_and_is_idempotent(spark, tables, output_dir):
    valid_row = update("timer", -1, 5)
    input_dir = tables(
        observations=[
            valid_row,
            valid_row,
            valid_row,
            update("gauge", 1, "1"),
            update("gauge", 1, "NaN"),
        ]
    )
    for _ in range(2):
        ingest.ingest_observations(spark, input_dir, output_dir)
    observations_path = f"{output_dir}/observations"
    assert list_dirs(observations_path, "kind=*/date=*") == [
        f"kind=gauge/date={TODAY}",
        f"kind=timer/date={YESTERDAY}",
    ]
    assert spark.read.parquet(observations_path).count() == 2
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "outcome", "n_rows"
    )
    assert sorted(quarantine_df.collect()) == [("bad_reading", 1), ("repeat", 2)]


def test_ingest_rejects_log_with_missing_column(spark, tmp_path):
    pq.write_table(
        to_arrow_table("observations", []).drop_columns(["amount"]),
        table_path(str(tmp_path), "observations"),
    )
    with pytest.raises(ValueError, match="lacks the columns amount"):
        ingest.ingest_observations(spark, str(tmp_path))


def test_malformed_bodies_and_elements_are_quarantined(spark, tables, output_dir):
    bodies = [None, '[{"metric": "a"', "[]", '[7, {"metric": "a"}, null]', "{}"]
    payload_rows = [
        {"payload_id": payload_id, "body": body}
        for payload_id, body in enumerate(bodies)
    ]
    decoded_df = ingest.ingest_payloads(
        spark, tables(payloads=payload_rows), output_dir
    )
    assert decoded_df.collect() == [
        (3, 1, None, "a", None, 0, None, "null", "GAUGE", "")
    ]
    assert spark.read.parquet(f"{output_dir}/quarantine").orderBy(
        "payload_id", "position"
    ).collect() == [
        (0, None, "not_an_array", None),
        (1, None, "not_an_array", '[{"metric": "a"'),
        (3, 0, "not_an_object", "7"),
        (3, 2, "not_an_object", "null"),
        (4, None, "not_an_array", "{}"),
    ]


def test_upsert_interrupted_during_publish_is_completed_on_next_read(
    spark, output_dir, monkeypatch
):
    schema = "key int, value string, part int"
    table = CopyOnWriteTable(spark, output_dir, schema, "part")
    table.upsert(spark.createDataFrame([(1, "old", 0), (2, "old", 1)], schema), ["key"])

    def fail_publish(_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CopyOnWriteTable, "_publish", fail_publish)
        table.upsert(spark.createDataFrame([(1, "new", 0)], schema), ["key"])
    assert sorted(table.read().collect()) == [(1, "new", 0), (2, "old", 1)]


def test_rewrite_can_delete_all_rows_in_partition(spark, output_dir):
    table = CopyOnWriteTable(spark, output_dir, "key int, part int", "part")
    table.upsert(spark.createDataFrame([(1, 0), (2, 1)], "key int, part int"), ["key"])
    table.rewrite([1], lambda existing_df: existing_df.filter("key != 2"))
    assert table.read().collect() == [(1, 0)]


def test_intermediate_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
    assert create_scratch_dir(spark, "job").startswith(checkpoint_dir)


def test_rejects_cluster_without_shared_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=fake_context
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session)
