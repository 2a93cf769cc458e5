"""Tests for reading and writing WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from metricframe.llm import warc
from metricframe.llm.jobs import archive_pages
from metricframe.llm.tables import read_corpus
from metricframe.llm.warc import read_archive, write_archive
from metricframe.llm.warc_records import format_record, parse_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGES = [
    (
        n,
        f"https://{'hot' if n % 3 else n}.example/{n % 50}",
        generate_text(n if n % 4 else 0, 90),
    )
    for n in range(300)
]


def expected_records(pages):
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def read_archive_files(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_serialized_record_matches_warc_format(table, tmp_path):
    captured_at = datetime(2025, 3, 10, 12, tzinfo=UTC)
    write_archive(
        table("pages", [(7, "http://a.example/é x\r\nA: b", "")]),
        str(tmp_path),
        captured_at=captured_at,
    )
    [content] = read_archive_files(tmp_path).values()
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 0\r\n\r\n"
    assert gzip.decompress(content).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\n"
        "WARC-Record-ID: <urn:page:7:sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ>\r\n"
        "WARC-Date: 2025-03-10T12:00:00Z\r\n"
        "WARC-Target-URI: http://a.example/%C3%A9%20x%0D%0AA:%20b\r\n"
        "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )


def test_edge_case_pages_round_trip(spark, table, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        generate_text("long", 500_000),
        "é",
        "é",
    ]
    pages = [
        (n - 3, [None, "", "x" * 5000, "http://a.example/"][n % 4], html)
        for n, html in enumerate(htmls)
    ]
    archive_dir = str(tmp_path / "with space")
    write_archive(table("pages", [*pages, *pages, (None, "u", "no id")]), archive_dir)
    records_df = read_archive(spark, archive_dir).orderBy("page_id")
    actual = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ).collect()
    assert actual == expected_records(pages)
    payloads = dict(records_df.select("page_id", "payload").collect())
    restored = [
        payloads[row.page_id if row.refers_to is None else row.refers_to].decode()
        for row in actual
    ]
    assert restored == [html or "" for html in htmls]


def test_files_are_sorted_size_capped_in_manifest_and_independent_of_partitioning(
    table, tmp_path
):
    options = {"max_file_bytes": 20_000, "min_shards": 4}
    manifest = write_archive(
        table("pages", PAGES), str(tmp_path / "a"), **options
    ).collect()
    write_archive(
        table("pages", PAGES[::-1]).repartition(7), str(tmp_path / "b"), **options
    )
    files = read_archive_files(tmp_path / "a")
    assert files == read_archive_files(tmp_path / "b")
    assert 1 < len({entry.shard for entry in manifest}) < len(files)
    assert max(map(len, files.values())) <= 20_000
    assert {entry.file: (entry.n_bytes, entry.sha256) for entry in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    records = parse_records(io.BytesIO(gzip.decompress(b"".join(files.values()))))
    assert [(record.target_uri, record.page_id) for record in records] == sorted(
        (url, n) for n, url, _ in PAGES
    )


def test_urls_with_long_common_prefix_are_sorted_by_full_url(table, tmp_path):
    pages = [
        (n, f"https://a.example/{'x' * 3000}/{n * 37 % 200:03d}", str(n))
        for n in range(200)
    ]
    write_archive(table("pages", pages), str(tmp_path), min_shards=4)
    files = read_archive_files(tmp_path)
    records = parse_records(io.BytesIO(gzip.decompress(b"".join(files.values()))))
    assert len(files) > 1
    assert [record.page_id for record in records] == sorted(
        range(200), key=lambda n: pages[n][1]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, table, tmp_path):
    pages = [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_archive(table("pages", pages), str(tmp_path), min_revisit_bytes=3)
    assert [
        row.refers_to for row in sorted(read_archive(spark, str(tmp_path)).collect())
    ] == [None, None, 3, None]


def test_failed_write_commits_nothing_and_can_be_retried(spark, table, tmp_path):
    def failing_chunks():
        yield b"half a file"
        raise OSError("lost the executor")

    with pytest.raises(OSError):
        warc._write_file(
            *warc._resolve_filesystem(tmp_path.as_uri()),
            "part-00000-00000.warc.gz",
            failing_chunks(),
        )
    assert read_archive_files(tmp_path) == {}
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    (tmp_path / "part-99999-00000.warc.gz").write_bytes(b"left by another attempt")
    write_archive(table("pages", PAGES), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archive(table("pages", PAGES), str(tmp_path))


def test_detects_corruption(spark, table, tmp_path):
    record = format_record(1, "u", b"payload", None, None, "2025-03-10T12:00:00Z")
    # Deliberately corrupted records.
    for corrupted in (
        record.replace(b"\npayload", b"\nPayload"),
        record[:-6],
        record[1:],
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted)))
    [entry] = write_archive(table("pages", PAGES[:2]), str(tmp_path)).collect()
    (tmp_path / entry.file).write_bytes(gzip.compress(record))
    with pytest.raises(PythonException, match="has 1 records, not 2"):
        read_archive(spark, str(tmp_path)).count()


@pytest.mark.parametrize("refers_to", [None, 2])
def test_rejects_record_truncated_at_any_offset(refers_to):
    record = format_record(1, "u", b"payload", refers_to, "v", "2025-03-10T12:00:00Z")
    for length in range(1, len(record)):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(record[:length])))


def test_rejects_valid_file_that_does_not_match_manifest(spark, table, tmp_path):
    [entry] = write_archive(table("pages", PAGES[:1]), str(tmp_path)).collect()
    other_record = format_record(1, "u", b"payload", None, None, "2025-03-10T12:00:00Z")
    (tmp_path / entry.file).write_bytes(gzip.compress(other_record))
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path)).count()


def test_job_returns_one_record_per_page(spark, sample_dir, corpus_dir):
    pages = read_corpus(spark, sample_dir, "pages").collect()
    assert sorted(archive_pages(spark, sample_dir).collect()) == expected_records(pages)
    assert archive_pages(spark, corpus_dir()).count() == 0


def test_each_shard_is_written_by_a_separate_task(table, output_dir):
    manifest_df = write_archive(table("pages", PAGES), output_dir, min_shards=12)
    # Each task writes its own manifest part file, so the file name identifies the task.
    shards, task_files = zip(
        *manifest_df.select("shard", "_metadata.file_name").distinct().collect()
    )
    assert len(shards) == len(set(shards)) == len(set(task_files)) > 8
