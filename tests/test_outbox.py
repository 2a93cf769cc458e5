"""Tests for the outbox of pending requests."""

import pyarrow.parquet as pq

from metricframe.sources.outbox import Outbox


def test_pending_request_bodies_are_compressed_with_zstd(spark, tmp_path):
    outbox = Outbox(
        spark.range(1, numPartitions=1).selectExpr("'[1]' AS body"), str(tmp_path), 10
    )
    (file,) = tmp_path.glob("run=*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert [wave.collect() for wave in outbox.waves()] == [[("[1]",)]]
