"""Transports that send requests to agents. This module runs on executors and imports nothing from the package."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa

OUTCOME = pa.schema(
    [
        ("sent_at", pa.timestamp("us", tz="UTC")),
        ("elapsed_ms", pa.int32()),
        ("status", pa.int32()),
        ("response", pa.string()),
        ("error", pa.string()),
    ]
)

# Requests with a non-empty value in this column are not sent. The value is recorded as the receipt's error.
REFUSAL = "refusal"


class Request(NamedTuple):
    """An outgoing request. `row` holds all columns of its source row."""

    method: str
    url: str
    body: str
    headers: Mapping[str, str]
    connect_timeout_ms: int
    read_timeout_ms: int
    row: Mapping[str, Any]


class Answer(NamedTuple):
    status: int
    response: str | None


class Transport(ABC):
    """Base class for sending requests. Each task creates one instance, reuses it for all requests and closes it."""

    # Whether request rows must include their agent's latest health probe.
    reads_probes = False
    # Maximum number of concurrent requests per task. If greater than 1, `send` must be thread-safe.
    in_flight = 1

    @abstractmethod
    def send(self, request: Request) -> Answer:
        """Return the agent's response regardless of status, or raise if none is received."""

    def close(self) -> None:
        """Release any connections."""


class HttpTransport(Transport):
    """HTTP transport that uses keep-alive connections, without retries or redirects. Requires urllib3."""

    in_flight = 16

    def __init__(self):
        import urllib3

        self._pool = urllib3.PoolManager(
            num_pools=256, maxsize=self.in_flight, retries=False
        )
        self._timeout = urllib3.Timeout

    def send(self, request: Request) -> Answer:
        response = self._pool.request(
            request.method,
            request.url,
            body=request.body.encode(),
            headers=dict(request.headers),
            timeout=self._timeout(
                connect=request.connect_timeout_ms / 1000,
                read=request.read_timeout_ms / 1000,
            ),
            redirect=False,
        )
        return Answer(response.status, response.data.decode(errors="replace"))

    def close(self) -> None:
        self._pool.clear()


class ProbeTransport(Transport):
    """Dry-run transport that replays each agent's latest health probe result without opening a socket."""

    reads_probes = True

    def send(self, request: Request) -> Answer:
        if request.row["probe_status"] is None:
            raise ConnectionError(f"no agent answers at {request.url}")
        if (request.row["probe_ms"] or 0) > request.read_timeout_ms:
            raise TimeoutError(f"no answer within {request.read_timeout_ms} ms")
        return Answer(request.row["probe_status"], request.row["probe_response"])


class Interruption(BaseException):
    """Aborts the sending task, unlike an `Exception`, which only fails the current request."""


class InterruptedTransport(Transport):
    """Wraps another transport and simulates a crash when a request's row matches all `fatal_values`."""

    def __init__(
        self, transport: Callable[[], Transport], fatal_values: Mapping[str, Any]
    ):
        self._transport = transport()
        self._fatal = fatal_values
        self.in_flight = self._transport.in_flight

    def send(self, request: Request) -> Answer:
        if all(request.row[column] == value for column, value in self._fatal.items()):
            raise Interruption(f"stopped at {dict(self._fatal)}")
        return self._transport.send(request)

    def close(self) -> None:
        self._transport.close()


def send_batches(
    transport: Callable[[], Transport],
    template: Request,
    kept: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Attempt to send each row of a partition once, and yield its `kept` columns plus the `OUTCOME` columns."""
    with closing(transport()) as sender, ThreadPoolExecutor(
        sender.in_flight
    ) as thread_pool:
        map_fn = map if sender.in_flight == 1 else thread_pool.map
        for batch in batches:
            requests = (
                template._replace(url=row["url"], body=row["body"], row=row)
                for row in batch.to_pylist()
            )
            outcomes = pa.RecordBatch.from_pylist(
                list(map_fn(partial(_attempt_send, sender), requests)), OUTCOME
            )
            yield pa.RecordBatch.from_arrays(
                batch.select(kept).columns + outcomes.columns, [*kept, *OUTCOME.names]
            )


def _attempt_send(sender: Transport, request: Request) -> dict[str, Any]:
    outcome = {"sent_at": time.time_ns() // 1000}
    if request.row.get(REFUSAL):
        return outcome | {"error": request.row[REFUSAL]}
    start_time = time.monotonic()
    try:
        outcome["status"], outcome["response"] = sender.send(request)
    except Exception as error:
        # Record the error so that one unreachable agent does not prevent delivery to the others.
        outcome["error"] = f"{type(error).__name__}: {error}"
    outcome["elapsed_ms"] = int((time.monotonic() - start_time) * 1000)
    return outcome
