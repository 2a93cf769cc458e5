"""Writers for the delivery sink: each task sends its requests and commits their receipts as part files.

This module runs on executors and imports only `transports` from the package.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)

from metricframe.operators.transports import Request, Transport, send_batches


@dataclass
class RequestCounts(WriterCommitMessage):
    """Per-task request counts: sent, failed (a subset of sent), and skipped as completed by an earlier attempt."""

    n_sent: int = 0
    n_failed: int = 0
    n_skipped: int = 0


@dataclass(frozen=True)
class CheckpointedSender:
    """Sends requests and checkpoints their receipts in one directory per task, with one file per committed part."""

    folder: str
    key: Sequence[str]
    kept: Sequence[str]
    part_size: int
    template: Request
    transport: Callable[[], Transport]

    def send_partition(
        self, batch_id: int, partition_id: int, batches: Iterable[pa.RecordBatch]
    ) -> RequestCounts:
        """Send the partition's requests that do not have a receipt yet.

        If interrupted, the uncommitted part is discarded and the transport is closed.
        """
        fs, task_dir = _resolve_filesystem(
            f"{self.folder}/batch={batch_id}/task={partition_id}"
        )
        committed_keys = {
            key
            for part in _list_parts(fs, task_dir)
            for key in self._keys(_read(fs, part, self.key))
        }
        counts = RequestCounts()

        def iter_unsent_batches() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unsent = (
                    batch.filter(
                        [key not in committed_keys for key in self._keys(batch)]
                    )
                    if committed_keys
                    else batch
                )
                counts.n_skipped += len(batch) - len(unsent)
                yield unsent

        request_batches = _split_batches(iter_unsent_batches(), self.part_size)
        with closing(
            send_batches(self.transport, self.template, self.kept, request_batches)
        ) as receipts:
            for part in _combine_batches(receipts, self.part_size):
                _commit_part(fs, task_dir, part)
                counts.n_sent += len(part)
                counts.n_failed += len(part) - part["status"].to_pylist().count(200)
        return counts

    def note_outcome(
        self, batch_id: int, outcome: str, task_counts: Sequence[RequestCounts | None]
    ) -> None:
        """Write an `_OUTCOME` marker file next to the receipts, with the counts summed over completed tasks."""
        completed_counts = [
            asdict(counts) for counts in task_counts if counts is not None
        ]
        totals = {
            name: sum(counts[name] for counts in completed_counts)
            for name in asdict(RequestCounts())
        }
        fs, batch_dir = _resolve_filesystem(f"{self.folder}/batch={batch_id}")
        fs.create_dir(batch_dir)
        with fs.open_output_stream(f"{batch_dir}/_OUTCOME") as stream:
            stream.write(
                json.dumps(
                    {"outcome": outcome, "n_tasks": len(completed_counts), **totals}
                ).encode()
            )

    def _keys(self, rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(rows[column].to_pylist() for column in self.key))


@dataclass
class BatchWriter(DataSourceArrowWriter):
    """Writer for batch jobs, which supply their own batch ID."""

    sender: CheckpointedSender
    batch_id: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> RequestCounts:
        return self.sender.send_partition(
            self.batch_id, TaskContext.get().partitionId(), iterator
        )

    def commit(self, messages: list[RequestCounts | None]) -> None:
        self.sender.note_outcome(self.batch_id, "committed", messages)

    def abort(self, messages: list[RequestCounts | None]) -> None:
        self.sender.note_outcome(self.batch_id, "aborted", messages)


@dataclass
class StreamWriter(DataSourceStreamArrowWriter):
    """Writer for streaming jobs, which use the micro-batch ID as the batch ID."""

    sender: CheckpointedSender

    def write(self, iterator: Iterator[pa.RecordBatch]) -> RequestCounts:
        task_context = TaskContext.get()
        return self.sender.send_partition(
            int(task_context.getLocalProperty("streaming.sql.batchId")),
            task_context.partitionId(),
            iterator,
        )

    def commit(self, messages: list[RequestCounts | None], batchId: int) -> None:
        self.sender.note_outcome(batchId, "committed", messages)

    def abort(self, messages: list[RequestCounts | None], batchId: int) -> None:
        self.sender.note_outcome(batchId, "aborted", messages)


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split the batches so that a batch boundary falls after every `size` rows."""
    remaining = size
    for batch in batches:
        while len(batch):
            chunk = batch[:remaining]
            batch = batch[remaining:]
            remaining = remaining - len(chunk) or size
            yield chunk


def _combine_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows == size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _commit_part(fs: FileSystem, directory: str, part: pa.Table) -> None:
    """Commit a part file atomically: write it under an underscore-prefixed name, which readers ignore, then rename."""
    filename = f"part-{uuid.uuid4().hex}.parquet"
    fs.create_dir(directory)
    pq.write_table(part, f"{directory}/_{filename}", filesystem=fs)
    fs.move(f"{directory}/_{filename}", f"{directory}/{filename}")


def _list_parts(fs: FileSystem, directory: str) -> list[str]:
    entries = fs.get_file_info(FileSelector(directory, allow_not_found=True))
    return [entry.path for entry in entries if entry.base_name.startswith("part-")]


def _read(fs: FileSystem, path: str, columns: Sequence[str]) -> pa.Table:
    with pq.ParquetFile(path, filesystem=fs) as parquet_file:
        return parquet_file.read(columns=list(columns))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + unquote(uri.removeprefix("file:")).lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
