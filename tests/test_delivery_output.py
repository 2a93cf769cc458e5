"""Tests for the batch and streaming delivery sinks and the batch delivery outbox. No sockets are opened."""

import json
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from metricframe import DeliveryOptions
from metricframe.operators.transports import InterruptedTransport
from metricframe.sources.delivery_output import DeliveryOutput
from metricframe.sources.outbox import Outbox
from metricframe.streaming.spool import stream_delivery_sink


@pytest.fixture
def requests(spark):
    host = "if(id % 5 = 0, 'down', 'up')"
    return spark.range(0, 20, 1, 1).selectExpr(
        "id", f"{host} AS host", f"'http://' || {host} AS url", "'[]' AS body"
    )


def outcome(path, batch_id=0):
    return json.loads(Path(path, f"batch={batch_id}", "_OUTCOME").read_text())


def test_interrupted_batch_write_resends_only_uncommitted_part(
    spark, requests, tmp_path, recorder
):
    path = str(tmp_path / "sent é")
    options = DeliveryOptions(senders=1, read_timeout_ms=70)
    failing_transport = partial(InterruptedTransport, recorder, {"id": 10})
    with pytest.raises(PySparkException, match="Interruption"):
        DeliveryOutput(
            spark, path, ["id"], failing_transport, options, part_size=4
        ).write(requests)
    # The recorder writes its log only when it is closed.
    assert [request.row["id"] for request in recorder.requests()] == list(range(10))
    assert outcome(path)["outcome"] == "aborted"

    writer = DeliveryOutput(
        spark,
        path,
        ["id"],
        recorder,
        DeliveryOptions(senders=3, read_timeout_ms=70),
        part_size=5,
    )
    assert sorted(row.id for row in writer.attempts("id bigint").collect()) == list(
        range(8)
    )
    writer.write(requests.orderBy("host"))
    assert Counter(request.row["id"] for request in recorder.requests()) == Counter(
        [*range(20), 8, 9]
    )
    assert outcome(path) == {
        "outcome": "committed",
        "n_tasks": 1,
        "n_sent": 12,
        "n_failed": 2,
        "n_skipped": 8,
    }

    for receipts in (writer.attempts("id bigint"), writer.receipts("id bigint")):
        actual = sorted(
            receipts.selectExpr("id", "status", "error IS NOT NULL", "failed").collect()
        )
        assert actual == [
            (n, 200, False, False) if n % 5 else (n, None, True, True)
            for n in range(20)
        ]
    assert len(recorder.requests()) == 22
    assert {
        (sent.method, sent.connect_timeout_ms, sent.read_timeout_ms)
        for sent in recorder.requests()
    } == {("PATCH", 5000, 70)}


def test_missing_url_column_or_keys_are_rejected_before_sending(
    spark, requests, output_dir, recorder
):
    with pytest.raises(PySparkException, match="lack the columns url"):
        DeliveryOutput(spark, output_dir, ["id"], recorder).write(requests.drop("url"))
    with pytest.raises(ValueError):
        DeliveryOutput(spark, output_dir, [], recorder)
    assert not recorder.requests()


def test_streaming_sink_deduplicates_payloads_and_skips_committed_parts(
    spark, tables, output_dir, recorder, stored
):
    payloads = [
        {
            "payload_id": n,
            "source": "p",
            "host": "up",
            "timestamp": 1,
            "chunk": 0,
            "body": "[]",
        }
        for n in range(40)
    ]
    input_dir = tables(
        payloads=[*payloads, *payloads, payloads[0] | {"payload_id": 99, "body": None}]
    )
    receipts = stream_delivery_sink(
        spark, input_dir, output_dir, n_batches=2, transport=recorder, part_size=1
    )
    assert sorted(receipts.select("payload_id", "failed").collect()) == [
        (n, False) for n in range(40)
    ]
    assert stored("receipts", "payload_id") == [(n,) for n in range(40)]
    assert (
        max(
            Counter(
                request.row["payload_id"] for request in recorder.requests()
            ).values()
        )
        == 1
    )
    outcomes = [outcome(f"{output_dir}/receipts", batch_id) for batch_id in (0, 1)]
    assert sum(batch["n_skipped"] for batch in outcomes) > 0
    assert sum(batch["n_sent"] + batch["n_skipped"] for batch in outcomes) == 40


def test_outbox_file_count_scales_with_data_and_waves_read_only_their_files(
    spark, output_dir
):
    outbox = Outbox(spark.range(0, 250, 1, 2), output_dir, wave_size=100)
    assert len(outbox.rows().inputFiles()) == 4
    waves = list(outbox.waves())
    ids = [[row.id for row in wave.collect()] for wave in waves]
    assert [len(wave) for wave in ids] == [100, 100, 50] and sorted(
        sum(ids, [])
    ) == list(range(250))
    assert [len(wave.inputFiles()) for wave in waves] == [1, 2, 2]
    reopened = Outbox(spark.range(5), output_dir, wave_size=7)
    assert [
        sorted(row.id for row in wave.collect()) for wave in reopened.waves()
    ] == list(map(sorted, ids))
