"""Tests for the payload wire format and delivery without duplicates."""

import threading
from types import SimpleNamespace

import pyarrow as pa
import pytest
import urllib3

from metricframe import DeliveryOptions, HttpTransport
from metricframe.operators.transports import Answer, Request, Transport, send_batches
from metricframe.plans import points
from tests.compare import parse_strict_json
from tests.fleet import MIDNIGHT, timestamp_at, point, update

FIELDS = [
    "source",
    "endpoint",
    "metric",
    "timestamp",
    "step",
    "value",
    "counter_type",
    "tags",
]


def payload(payload_id, body="[]", host="up"):
    return {
        "payload_id": payload_id,
        "source": "s",
        "host": host,
        "timestamp": MIDNIGHT,
        "chunk": 0,
        "body": body,
    }


def test_encoded_points_have_exactly_seven_keys_and_preserve_value_types(spark, tables):
    expected_values = {
        "9007199254740993": 9007199254740993,
        '"17"': "17",
        ' {"a": [true]} ': {"a": [True]},
        "n/a": None,
        None: None,
    }
    rows = [
        point(0, text, metric=f'{n} "é"\\\n', endpoint=None)
        for n, text in enumerate(expected_values)
    ]
    [encoded] = points.encode_payloads(spark, tables(raw_points=rows + rows)).collect()
    common_fields = {
        "endpoint": None,
        "timestamp": MIDNIGHT,
        "step": 60,
        "counterType": "GAUGE",
        "tags": "",
    }
    assert sorted(parse_strict_json(encoded.body), key=lambda item: item["metric"]) == [
        common_fields | {"metric": row["metric"], "value": value}
        for row, value in zip(rows, expected_values.values())
    ]


def test_raw_points_are_chunked_by_batch_size(spark, tables):
    encoded_df = points.encode_payloads(
        spark, tables(raw_points=[point(0, str(n)) for n in range(5)] * 2), batch_size=2
    )
    assert sorted(encoded_df.select("chunk", "n_points").collect()) == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_requests_run_concurrently_and_receipts_preserve_order():
    class BarrierTransport(Transport):
        in_flight = 3
        everyone = threading.Barrier(3)

        def send(self, request):
            self.everyone.wait(timeout=10)
            return Answer(200, request.body)

    batch = pa.record_batch({"url": ["u"] * 6, "body": list("abcdef")})
    [receipts] = send_batches(
        BarrierTransport,
        Request("PATCH", "", "", {}, 1, 1, {}),
        ["body"],
        iter([batch]),
    )
    assert receipts["response"].to_pylist() == list("abcdef")


def test_http_transport_forwards_request_and_returns_error_status(monkeypatch):
    calls = []

    def fake_request(_, method, url, **options):
        calls.append(
            (
                method,
                url,
                options["body"],
                options["timeout"].connect_timeout,
                options["redirect"],
            )
        )
        return SimpleNamespace(status=503, data="满".encode())

    monkeypatch.setattr(urllib3.PoolManager, "request", fake_request)
    transport = HttpTransport()
    assert transport.send(
        Request("PATCH", "http://agent.test:1/v1/push", "[é]", {}, 250, 5000, {})
    ) == (503, "满")
    transport.close()
    assert calls == [
        ("PATCH", "http://agent.test:1/v1/push", "[é]".encode(), 0.25, False)
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"connect_timeout_ms": 0},
        {"read_timeout_ms": -1},
        {"senders": 0},
        {"wave_size": 0},
    ],
)
def test_rejects_invalid_options(bad):
    with pytest.raises(ValueError):
        DeliveryOptions(**bad)
