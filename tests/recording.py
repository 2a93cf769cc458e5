"""A fake transport that records requests without opening a network connection."""

import json
import sys
import uuid
from pathlib import Path

from pyspark import cloudpickle

from metricframe.operators.transports import Answer, Request, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingTransportFactory:
    """Create transports that fail for the host `down` and write their requests to a directory on close."""

    def __init__(self, log_dir: Path):
        self.folder = log_dir
        log_dir.mkdir()

    def __call__(self) -> Transport:
        return _RecordingTransport(self.folder / uuid.uuid4().hex)

    def requests(self) -> list[Request]:
        return [
            Request(*fields)
            for path in self.folder.glob("*.json")
            for fields in json.loads(path.read_text())
        ]


class _RecordingTransport(Transport):
    def __init__(self, log_path: Path):
        self._log = log_path
        self._requests = []

    def send(self, request: Request) -> Answer:
        self._requests.append(request)
        if request.row["host"] == "down":
            raise OSError("unreachable")
        return Answer(200, "accepted")

    def close(self) -> None:
        self._log.write_text(json.dumps(self._requests))
        self._log.rename(self._log.with_suffix(".json"))
