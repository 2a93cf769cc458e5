"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Sample splitters that partition the sorted suffixes into ranges of bounded size.
2. Each task sorts its documents' suffixes into runs, front-codes them and emits one block per range.
3. Each range merges its blocks with loser trees and detects repeats from the longest common prefix (LCP) lengths.
4. The matches are cogrouped with their documents, and the matched spans are removed.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). With more ranges
than `fan_out`, step 2 runs in multiple levels to keep blocks large and the merge fan-in low.

Frequent text cannot skew a range. Identical suffixes are deduplicated within each run. If a seed is frequent
enough to become a splitter, its windows are hash-partitioned across all ranges, which keeps equal windows together.

Other input columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metricframe.llm.arrays import (
    binary_array,
    to_flat_bytes,
    list_array,
    lengths_to_offsets,
    row_sums,
    find_run_offsets,
)
from metricframe.llm.front_coding import FrontCoder
from metricframe.llm.loser_tree import merge_runs
from metricframe.llm.suffixes import (
    MATCH_DTYPE,
    NO_MATCH,
    SuffixRecordLayout,
    as_byte_matrix,
)
from metricframe.llm.tables import deduplicate_by_id
from metricframe.llm.tasks import (
    Batches,
    iter_chunk_slices,
    map_batches,
    map_groups,
    struct_array,
)
from metricframe.operators.skew import get_shuffle_partitions
from metricframe.sources.scratch import materialize_to_parquet

# Caps the number of splitters sent to every task (19 bytes each). Beyond this limit, ranges grow in size instead.
MAX_RANGES = 1 << 20

_SAMPLES_PER_RANGE = 32
_TEXT_BYTES_PER_RECORD = 16
_RUN_BLOCK_SCHEMA = pa.schema(
    [
        ("target", pa.int64()),
        ("bundle", pa.int64()),
        ("run", pa.list_(pa.binary())),
        ("findings", pa.binary()),
    ]
)
_MATCH_SCHEMA = "doc_id bigint, start int, twin int, skip smallint, length smallint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    window: int = 50,
    range_bytes: int = 6 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` as half-open byte ranges, and the `kept`
    bytes, which may start or end inside a multi-byte character. Substrings are matched against the original
    input and never cross document boundaries. Repeats within a single document are retained. Null text is
    treated as empty. Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped.

    `range_bytes` is the amount of text a task sorts or merges at a time. Neither it nor `fan_out` affects the result.
    """
    if fan_out < 2:
        raise ValueError("the fan-out must be at least 2")
    suffixes = SuffixRecordLayout(window)
    texts_df = deduplicate_by_id(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
        )
    )
    n_bytes = texts_df.select(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    n_ranges = min(max(n_partitions, n_bytes // range_bytes), MAX_RANGES)
    splitters = _sample_range_boundaries(
        texts_df, suffixes, stride=1 + n_bytes // (n_ranges * _SAMPLES_PER_RANGE)
    )

    # Number of adjacent ranges that share a target at the current merge level.
    width = 1
    while width * fan_out <= len(splitters):
        width *= fan_out
    sort_func = partial(
        _sort_runs, suffixes, splitters, width, range_bytes // _TEXT_BYTES_PER_RECORD
    )
    # Sort the input so that a retried task produces the same runs.
    blocks_df = map_batches(
        texts_df.sortWithinPartitions("doc_id"),
        sort_func,
        from_arrow_schema(_RUN_BLOCK_SCHEMA),
    )
    while width > 1:
        merge_func = partial(_merge_and_split, suffixes, width // fan_out)
        blocks_df = map_groups(
            _group_by_target(blocks_df, width, n_partitions),
            merge_func,
            blocks_df.schema,
        )
        width = width // fan_out
    matches_df = materialize_to_parquet(
        map_groups(
            _group_by_target(blocks_df, width, n_partitions),
            partial(_merge_and_find_matches, suffixes),
            _MATCH_SCHEMA,
        )
    )

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_ranges)).alias("lot")
    cogrouped = (
        texts_df.select("*", bucket)
        .groupBy("lot")
        .cogroup(matches_df.select("*", bucket).groupBy("lot"))
    )
    return cogrouped.applyInArrow(_remove_matched_spans, _RESULT_SCHEMA)


def _group_by_target(pieces: DataFrame, width: int, n_partitions: int) -> GroupedData:
    """Assign merge groups to partitions round-robin. There are too few groups for hashing to balance the load."""
    assigned_df = pieces.selectExpr(
        "*", f"int((target * {width} + bundle) % {n_partitions}) AS task"
    )
    return assigned_df.repartitionById(n_partitions, "task").groupBy(
        "task", "target", "bundle"
    )


def _sample_range_boundaries(
    texts: DataFrame, suffixes: SuffixRecordLayout, stride: int
) -> np.ndarray:
    """Return evenly spaced seeds from a sorted sample of every `stride`-th window, about one per range and partition."""
    first_start = F.pmod(F.xxhash64("doc_id"), F.lit(stride))
    last_start = F.octet_length("text") - suffixes.window
    windows_df = (
        texts.where(first_start <= last_start)
        .select(
            "doc_id",
            "text",
            F.sequence(first_start, last_start.cast("bigint"), F.lit(stride)).alias(
                "starts"
            ),
        )
        .selectExpr(
            "doc_id",
            f"explode(transform(starts, at -> substring(text, at + 1, {suffixes.window}))) AS text",
        )
    )

    def extract_seeds(batches: Batches) -> Batches:
        for records in _iter_anchored_records(suffixes, batches):
            seeds = pa.array(suffixes.seeds(records).tolist(), pa.binary())
            yield pa.record_batch(
                {
                    "seed": seeds,
                    "tie": (records["doc"] + records["start"]).view(np.int64),
                }
            )

    sample_df = (
        materialize_to_parquet(
            map_batches(windows_df, extract_seeds, "seed binary, tie bigint")
        )
        .orderBy("seed", "tie")
        .select("seed")
    )
    splitters_df = sample_df.withColumn("place", F.monotonically_increasing_id()).where(
        f"place % {_SAMPLES_PER_RANGE} = 0"
    )
    return np.unique(
        np.array([row.seed for row in splitters_df.collect()], f"S{suffixes.seed}")
    )


def _iter_anchored_records(
    suffixes: SuffixRecordLayout, batches: Batches
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield from suffixes.anchored(
                *to_flat_bytes(batch["text"][chunk]), batch["doc_id"][chunk].to_numpy()
            )


def _sort_runs(
    suffixes: SuffixRecordLayout,
    splitters: np.ndarray,
    width: int,
    run_records: int,
    batches: Batches,
) -> Batches:
    """Sort a partition's suffixes into runs of about `run_records` records and yield each run's blocks."""
    record_buffer, match_buffer = [], []

    def flush() -> pa.RecordBatch:
        records = np.concatenate(record_buffer, dtype=suffixes.dtype)
        matches = np.concatenate(match_buffer)
        record_buffer.clear()
        match_buffer.clear()
        records, lcp = suffixes.sort(records)
        return _split_run_into_blocks(suffixes, width, records, lcp, matches)

    for records in _iter_anchored_records(suffixes, batches):
        seeds = suffixes.seeds(records)
        records["range"] = range_ids = np.searchsorted(splitters, seeds)
        is_hot = (
            splitters.take(range_ids, mode="clip") == seeds
            if len(splitters)
            else np.zeros(len(records), bool)
        )
        window_records, matches = suffixes.scattered(
            records.compress(is_hot), len(splitters) + 1
        )
        record_buffer += [records.compress(~is_hot), window_records]
        match_buffer.append(matches)
        if sum(map(len, record_buffer + match_buffer)) >= run_records:
            yield flush()
    if record_buffer:
        yield flush()


def _split_run_into_blocks(
    suffixes: SuffixRecordLayout,
    width: int,
    records: np.ndarray,
    lcp: np.ndarray,
    findings: np.ndarray,
) -> pa.RecordBatch:
    """Split a sorted run into one front-coded block per `width` ranges, attaching its matches to one of the blocks.

    Each target receives the records of `width` ranges, so its blocks are distributed across `width` bundles.
    """
    if not len(records):
        return pa.RecordBatch.from_pylist([], _RUN_BLOCK_SCHEMA)
    records, lcp, duplicate_matches = suffixes.settle_copies(records, lcp)
    coder = FrontCoder(suffixes)
    targets = records["range"] // width
    run_hash = hash((int(records["doc"][0]), int(records["start"][0])))
    blocks = [
        {
            "target": int(targets[start]),
            "bundle": run_hash % width,
            "run": coder.encode(records[start:end], lcp[start:end]),
        }
        for start, end in pairwise(find_run_offsets(targets))
    ]
    blocks[run_hash // width % len(blocks)]["findings"] = (
        findings.tobytes() + duplicate_matches.tobytes()
    )
    return pa.RecordBatch.from_pylist(blocks, _RUN_BLOCK_SCHEMA)


def _merge_blocks(
    suffixes: SuffixRecordLayout, pieces: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the blocks' decoded records, their merge order, the LCP lengths in that order, and the attached matches."""
    records, lcp, run_offsets = FrontCoder(suffixes).decode(pieces["run"].to_pylist())
    matches = np.frombuffer(
        b"".join(pieces["findings"].drop_null().to_pylist()), MATCH_DTYPE
    )
    return records, *merge_runs(as_byte_matrix(records), lcp, run_offsets), matches


def _merge_and_split(
    suffixes: SuffixRecordLayout, width: int, pieces: pa.Table
) -> pa.Table:
    records, order, lcp, matches = _merge_blocks(suffixes, pieces)
    return pa.Table.from_batches(
        [_split_run_into_blocks(suffixes, width, records.take(order), lcp, matches)]
    )


def _merge_and_find_matches(suffixes: SuffixRecordLayout, pieces: pa.Table) -> pa.Table:
    records, order, lcp, matches = _merge_blocks(suffixes, pieces)
    matches = np.concatenate([matches, suffixes.find_repeats(records, order, lcp)])
    return pa.table(
        {name: np.ascontiguousarray(matches[name]) for name in MATCH_DTYPE.names}
    )


def _remove_matched_spans(texts: pa.Table, findings: pa.Table) -> pa.Table:
    data, offsets = to_flat_bytes(texts["text"].combine_chunks())
    starts, ends = _removed_spans(
        findings, pd.Index(texts["doc_id"].to_numpy()), offsets
    )
    span_offsets = np.searchsorted(starts, offsets)
    doc_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": list_array(
                struct_array(start=starts - doc_offsets, end=ends - doc_offsets),
                span_offsets,
            ),
            "kept": binary_array(
                retained_bytes,
                offsets - lengths_to_offsets(row_sums(ends - starts, span_offsets)),
            ),
        }
    )


def _removed_spans(
    findings: pa.Table, doc_ids: pd.Index, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's matches into maximal spans and return their start and end offsets in the concatenated bytes."""
    doc_id, start, ref_start, skip, length = (
        findings[name].to_numpy() for name in MATCH_DTYPE.names
    )
    doc_offsets = offsets[doc_ids.get_indexer(doc_id)]
    # Resolve `twin` references. A referenced record may itself be a reference, or may have no match (-1).
    resolved_idx = np.arange(len(start))
    position_index = pd.Index(doc_offsets + start)
    unresolved = np.flatnonzero(ref_start != NO_MATCH)
    while unresolved.size:
        resolved_idx[unresolved] = ref_idx = position_index.get_indexer(
            doc_offsets[unresolved] + ref_start[resolved_idx[unresolved]]
        )
        unresolved = unresolved[(ref_idx >= 0) & (ref_start[ref_idx] != NO_MATCH)]
    has_match = resolved_idx >= 0
    resolved_idx = resolved_idx[has_match]
    starts = (doc_offsets + start)[has_match] + skip[resolved_idx]

    order = np.argsort(starts)
    starts = starts[order]
    doc_offsets = doc_offsets[has_match][order]
    max_ends = np.maximum.accumulate(starts + length[resolved_idx][order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        doc_offsets[1:] != doc_offsets[:-1]
    )
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]
