"""Deterministic, sharded writer and reader for WARC archives.

Records are range-partitioned into shards and sorted by URL, and a shard rolls over to a new file when the
current one is full. The same pages produce byte-identical files regardless of input partitioning.

Each task writes to a temporary name and renames the file on completion. The manifest, a Parquet table listing
the files, is committed last by a rename. Readers rely only on the manifest, so failed or retried tasks are safe.
"""

import gzip
import hashlib
import math
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metricframe.llm.tables import deduplicate_by_id, uniform
from metricframe.llm.tasks import CHUNK_BYTES, Batches, iter_chunk_slices, map_batches
from metricframe.llm.warc_records import WarcRecord, format_record, parse_records
from metricframe.operators.skew import (
    LookupTable,
    broadcast_if_small,
    get_shuffle_partitions,
)
from metricframe.sources.files import HadoopPath
from metricframe.sources.scratch import materialize_to_parquet

MANIFEST_FILENAME = "manifest.parquet"
EPOCH = datetime.fromtimestamp(0, UTC)

# Limits the number of URLs held in memory as shard boundaries.
MAX_SHARDS = 1 << 15

_SAMPLES_PER_SHARD = 16
_FILES_PER_SHARD = 4
_HEADER_BYTES = 512
_MANIFEST_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("shard", pa.int64()),
        ("n_records", pa.int64()),
        ("n_bytes", pa.int64()),
        ("sha256", pa.string()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    zip(
        WarcRecord._fields,
        [
            pa.int64(),
            pa.string(),
            pa.string(),
            pa.binary(),
            pa.int64(),
            pa.string(),
            pa.int64(),
        ],
    )
)


def write_archive(
    pages: DataFrame,
    folder: str,
    max_file_bytes: int = 1_000_000_000,
    min_shards: int = 32,
    min_revisit_bytes: int = 0,
    captured_at: datetime = EPOCH,
) -> DataFrame:
    """Write one record for each row of `page_id`, `url` and `html`, and return the manifest.

    Records are sorted by full URL, then by id, within and across files.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written
    as a response and the others as revisits. Each record is a gzip member. A file exceeds `max_file_bytes` only
    if a single record does. Raises FileExistsError if the folder already contains a manifest.

    Null `html` becomes an empty payload, and a page without a URL gets a URN based on its id. Rows are
    deduplicated by `page_id`, and rows with a null `page_id` are dropped. Empty input produces an empty manifest.
    Other input columns are ignored, regardless of their names.

    Each shard is written by its own task. Tasks access the folder through Arrow, not Spark's Hadoop configuration,
    so its scheme must be `file`, `hdfs`, `s3`, `s3a` or `gs`, with credentials in the executors' environment.
    """
    spark = pages.sparkSession
    if HadoopPath(spark, f"{folder}/{MANIFEST_FILENAME}").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    pages = deduplicate_by_id(pages, "page_id").selectExpr(
        "*", "coalesce(url, '') AS address"
    )
    page_index = materialize_to_parquet(
        pages.selectExpr(
            "* EXCEPT (payload)",
            "length(payload) AS n_bytes",
            "sha2(payload, 256) AS content",
        )
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    boundaries = _compute_shard_boundaries(page_index, max_file_bytes, min_shards)
    compress = partial(_compress_records, boundaries, date)
    pages_with_revisits = pages.join(
        broadcast_if_small(_find_revisits(page_index, min_revisit_bytes)),
        "page_id",
        "left",
    )
    members = map_batches(
        pages_with_revisits,
        compress,
        "shard bigint, address string, page_id bigint, member binary",
    )
    shards = members.repartitionById(len(boundaries) + 1, F.col("shard").cast("int"))
    shards = shards.sortWithinPartitions("shard", "address", "page_id")

    output_path = HadoopPath(spark, folder)
    output_path.make_folder()
    write = partial(_write_files, output_path.uri(), max_file_bytes)
    manifest = map_batches(
        shards.select("shard", "member"), write, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    staging_path = f"{folder}/{_temporary_name(MANIFEST_FILENAME)}"
    manifest.write.parquet(staging_path)
    HadoopPath(spark, staging_path).move_to(f"{folder}/{MANIFEST_FILENAME}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: `file`, `shard`, `n_records`, `n_bytes` and `sha256`."""
    if not HadoopPath(spark, f"{folder}/{MANIFEST_FILENAME}").exists():
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{MANIFEST_FILENAME}"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files listed in the manifest and return one row per `WarcRecord`.

    The job fails if a record is corrupt or a file's checksum does not match the manifest.
    """
    manifest = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        manifest,
        partial(_read_files, HadoopPath(spark, folder).uri()),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _find_revisits(page_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages that duplicate another page's payload, with that page's id and URL."""
    responses = (
        page_index.where(F.col("n_bytes") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("response"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
        .selectExpr(
            "content", "response.page_id AS refers_to", "response.url AS refers_to_url"
        )
    )
    duplicates = LookupTable(responses, ["content"]).attach(
        page_index.select("page_id", "content")
    )
    return duplicates.where("page_id != refers_to").drop("content")


def _compute_shard_boundaries(
    page_index: DataFrame, max_file_bytes: int, min_shards: int
) -> list[tuple[str, int]]:
    """Return sort keys that split records into shards of similar byte size, using deterministic hash sampling."""
    record_bytes = F.col("n_bytes").cast("bigint") + _HEADER_BYTES
    total_bytes = page_index.select(F.sum(record_bytes)).collect()[0][0] or 0
    n_shards = min(
        max(
            min_shards, 1, math.ceil(total_bytes / (_FILES_PER_SHARD * max_file_bytes))
        ),
        MAX_SHARDS,
    )
    is_sampled = uniform("page_id") * total_bytes < record_bytes * (
        n_shards * _SAMPLES_PER_SHARD
    )
    sample = (
        page_index.where(is_sampled)
        .select("address", "page_id")
        .orderBy("address", "page_id")
        .toLocalIterator()
    )
    return list(
        map(tuple, islice(sample, _SAMPLES_PER_SHARD, None, _SAMPLES_PER_SHARD))
    )


def _compress_records(
    borders: list[tuple[str, int]], date: str, batches: Batches
) -> Batches:
    """Compress records before the shuffle, so that less data is shuffled and the writers only copy bytes."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"]):
            pages = batch[chunk].to_pydict()
            fields = (
                pages[name]
                for name in ("page_id", "url", "payload", "refers_to", "refers_to_url")
            )
            yield pa.record_batch(
                {
                    "shard": [
                        bisect_right(borders, key)
                        for key in zip(pages["address"], pages["page_id"])
                    ],
                    "address": pages["address"],
                    "page_id": pages["page_id"],
                    "member": [
                        zlib.compress(format_record(*page, date), wbits=31)
                        for page in zip(*fields)
                    ],
                }
            )


def _write_files(folder_uri: str, max_file_bytes: int, batches: Batches) -> Batches:
    file_system, folder = _resolve_filesystem(folder_uri)
    for (shard, file_number), members in groupby(
        _assign_file_numbers(batches, max_file_bytes), itemgetter(0, 1)
    ):
        filename = f"part-{shard:05d}-{file_number:05d}.warc.gz"
        entry = _write_file(file_system, folder, filename, map(itemgetter(2), members))
        yield pa.RecordBatch.from_pylist(
            [{"file": filename, "shard": shard, **entry}], _MANIFEST_SCHEMA
        )


def _assign_file_numbers(
    batches: Batches, max_file_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield `(shard, file_number, member)`, rolling over to a new file when a gzip member does not fit."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["member"].to_pylist())
    )
    for shard, members in groupby(rows, itemgetter(0)):
        file_number = file_bytes = 0
        for _, member in members:
            if file_bytes and file_bytes + len(member) > max_file_bytes:
                file_number, file_bytes = file_number + 1, 0
            file_bytes += len(member)
            yield shard, file_number, member


def _write_file(
    file_system: FileSystem, folder: str, filename: str, members: Iterable[bytes]
) -> dict[str, object]:
    temp_path = f"{folder}/{_temporary_name(filename)}"
    digest = hashlib.sha256()
    n_records = 0
    n_bytes = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for member in members:
            stream.write(member)
            digest.update(member)
            n_records, n_bytes = n_records + 1, n_bytes + len(member)
    file_system.move(temp_path, f"{folder}/{filename}")
    return {"n_records": n_records, "n_bytes": n_bytes, "sha256": digest.hexdigest()}


def _temporary_name(filename: str) -> str:
    return f".{filename}.{uuid.uuid4().hex}.open"


def _read_files(folder_uri: str, batches: Batches) -> Batches:
    file_system, folder = _resolve_filesystem(folder_uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path, n_records = f"{folder}/{entry['file']}", 0
        with file_system.open_input_stream(path, compression=None) as raw_stream:
            hashing_stream = _HashingStream(raw_stream)
            for records in _batch_records(parse_records(gzip.open(hashing_stream))):
                n_records += len(records)
                yield pa.record_batch(list(map(list, zip(*records))), _RECORD_SCHEMA)
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{path} has {n_records} records, not {entry['n_records']}"
            )
        if hashing_stream.digest.hexdigest() != entry["sha256"]:
            raise ValueError(f"{path} is not the file that the manifest lists")


class _HashingStream:
    """Stream wrapper that updates a SHA-256 `digest` on each read, so checksum verification needs no second pass."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.digest.update(content)
        return content


def _batch_records(records: Iterable[WarcRecord]) -> Iterator[list[WarcRecord]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += record.payload_bytes + _HEADER_BYTES
        if n_bytes >= CHUNK_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
