"""Durable outbox for pending requests, so they can be sent in waves (bounded batches) and survive a restart."""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.operators.ordered import OrderedGroups, sum_before
from metricframe.sources.files import HadoopPath
from metricframe.sources.outputs import BODY_FORMAT

# Row groups limit a file's read parallelism, so keep them small to give a wave with few files many sender tasks.
_ROW_GROUP_BYTES = 4 << 20


class Outbox:
    """Persists requests under `path`, unless an earlier run did, and reads them in waves of at most `wave_size`.

    The requests are stored as one unpartitioned table whose file sizes follow the job's partitions. Each
    row's global index is its file's start offset plus its index in that file, and a wave is a range of these
    indexes. Reading a wave therefore needs no shuffle, is deterministic across runs, and collects only that
    wave's file names and offsets to the driver.
    """

    def __init__(self, requests_df: DataFrame, path: str, wave_size: int):
        self._spark = requests_df.sparkSession
        self._schema = requests_df.schema
        layout_file = HadoopPath(self._spark, f"{path}/_LAYOUT")
        if not layout_file.exists():
            run_dir = f"run={uuid.uuid4().hex}"
            self._folder = f"{path}/{run_dir}"
            layout_file.write_note(
                json.dumps([run_dir, self._store(requests_df, wave_size), wave_size])
            )
        run_dir, self._n_requests, self._wave_size = json.loads(layout_file.read_note())
        self._folder = f"{path}/{run_dir}"

    def rows(self) -> DataFrame:
        """Return all stored requests."""
        return self._read([self._folder])

    def waves(self) -> Iterator[DataFrame]:
        """Yield the requests one wave at a time. Always yields at least one wave, which may be empty."""
        if self._n_requests <= self._wave_size:
            yield self.rows()
            return
        files_df = self._spark.read.parquet(f"{self._folder}.files")
        for first_row in range(0, self._n_requests, self._wave_size):
            last_row = first_row + self._wave_size - 1
            offsets = dict(
                files_df.filter(f"start <= {last_row} AND start + count > {first_row}")
                .select("file", "start")
                .collect()
            )
            offset_map = F.create_map(
                *(F.lit(item) for entry in offsets.items() for item in entry)
            )
            row_index = offset_map[F.col("_metadata.file_name")] + F.col(
                "_metadata.row_index"
            )
            yield self._read([f"{self._folder}/{file}" for file in offsets]).filter(
                row_index.between(first_row, last_row)
            )

    def _store(self, requests_df: DataFrame, wave_size: int) -> int:
        """Write the requests and return their count. If they span several waves, also write each file's start offset."""
        size_options = {
            "maxRecordsPerFile": wave_size,
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        requests_df.write.options(**size_options, **BODY_FORMAT).parquet(self._folder)
        n_requests = self.rows().count()
        if n_requests > wave_size:
            file_counts_df = (
                self.rows().groupBy(F.col("_metadata.file_name").alias("file")).count()
            )
            offsets_df = (
                OrderedGroups.of_ranges(file_counts_df, ["file"])
                .fold(start=sum_before(F.col("count")))
                .rows
            )
            offsets_df.select("file", "start", "count").write.parquet(
                f"{self._folder}.files"
            )
        return n_requests

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
