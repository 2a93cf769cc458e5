"""Anchored suffix records, which are sorted to find repeated byte windows.

Each window is anchored at its minimizer: the position near its start whose next four bytes have the lowest
hash. Equal windows select the same anchor, and adjacent windows usually share one. A single suffix and the
bytes preceding it therefore represent about 17 windows of 50 bytes, without missing any repeats. The hash
is only used to select anchors; equality is always checked on the bytes themselves.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from metricframe.llm.arrays import (
    GOLDEN_RATIO_64,
    common_prefix_lengths,
    hash_spans,
    concat_ranges,
    find_run_offsets,
    argsort_rows,
)

MIN_WINDOW, MAX_WINDOW = 16, 128

# A match for the record at `start`: remove `length` bytes after skipping the first `skip`. If `twin` is set,
# it is the offset of an identical record in the same document, and that record's match applies instead.
MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("twin", "i4"),
        ("skip", "i2"),
        ("length", "i2"),
    ]
)
NO_MATCH = -1

_RANGE_BYTES = 4
_WINDOWS_PER_BATCH = 1 << 18
# Flipping the sign bit makes a big-endian id sort like the signed number.
_SIGN_BIT = np.uint64(1 << 63)


def as_byte_matrix(records: np.ndarray) -> np.ndarray:
    """View contiguous records as the rows of a byte matrix. The rows' lexicographic order is the record sort order."""
    return records.view(np.uint8).reshape(len(records), records.itemsize)


class SuffixRecordLayout:
    """Suffix record layout and operations for a given window length.

    A record represents the windows that start `near` to `far` bytes before its anchor. The first of them
    starts at offset `start` in the document. Bytes outside these windows are zeroed. Every window contains
    the first `seed` bytes of the suffix, which determine the `range` in which the record is merged.
    """

    def __init__(self, window: int):
        if not MIN_WINDOW <= window <= MAX_WINDOW:
            raise ValueError(f"the window must have {MIN_WINDOW} to {MAX_WINDOW} bytes")
        self.window = window
        self.reach = window * 5 // 8
        self.seed = window - self.reach
        key_fields = [
            ("range", ">u4"),
            ("suffix", "u1", window),
            ("before", "u1", self.reach),
        ]
        self.dtype = np.dtype(
            [
                *key_fields,
                ("near", "u1"),
                ("far", "u1"),
                ("doc", ">u8"),
                ("start", ">u4"),
            ]
        )
        distances = np.arange(self.reach + 1)[:, None]
        self.suffix_used = np.arange(window) < window - distances
        self.before_used = np.arange(self.reach) >= self.reach - distances

    def anchored(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield records covering all windows of the texts, in bounded batches. The `range` field is left unset."""
        is_window_start = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        is_window_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        padded = np.pad(data, (self.reach, self.window))
        contexts = sliding_window_view(padded, self.reach + self.window)
        for batch_start in range(0, len(data), _WINDOWS_PER_BATCH):
            window_starts = np.flatnonzero(
                is_window_start[batch_start : batch_start + _WINDOWS_PER_BATCH]
            )
            if not window_starts.size:
                continue
            anchors = (
                batch_start
                + self._anchors(
                    data[batch_start : batch_start + window_starts[-1] + self.window]
                )[window_starts]
            )
            run_offsets = find_run_offsets(anchors)
            anchor = anchors[run_offsets[:-1]]
            first_start = batch_start + window_starts[run_offsets[:-1]]
            last_start = batch_start + window_starts[run_offsets[1:] - 1]
            doc_idx = np.searchsorted(offsets, first_start, "right") - 1
            context = contexts[anchor]
            records = np.zeros(len(anchor), self.dtype)
            records["suffix"] = context[:, self.reach :] * self.suffix_used.take(
                anchor - last_start, axis=0
            )
            records["before"] = context[:, : self.reach] * self.before_used.take(
                anchor - first_start, axis=0
            )
            records["near"], records["far"] = anchor - last_start, anchor - first_start
            records["doc"], records["start"] = (
                doc_ids[doc_idx].view(np.uint64) ^ _SIGN_BIT,
                first_start - offsets[doc_idx],
            )
            yield records

    def seeds(self, records: np.ndarray) -> np.ndarray:
        """Return each record's seed as a byte string."""
        return (
            np.ascontiguousarray(records["suffix"][:, : self.seed])
            .view(f"S{self.seed}")
            .ravel()
        )

    def scattered(
        self, records: np.ndarray, n_ranges: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand records into one record per window, anchored at the window start and hash-partitioned into ranges.

        Records are deduplicated first to avoid expanding duplicates. The duplicates' matches are also returned.
        """
        records, _, matches = self.settle_copies(*self.sort(records))
        is_reference = matches["twin"] != NO_MATCH
        n_windows = matches["length"][is_reference].astype(np.int64) - self.window + 1
        references = np.repeat(matches[is_reference], n_windows)
        for field in ("start", "twin"):
            references[field] += concat_ranges(0, n_windows)

        n_windows = records["far"].astype(np.int64) - records["near"] + 1
        record_idx = np.repeat(np.arange(len(records)), n_windows)
        window_offsets = concat_ranges(0, n_windows)
        contexts = sliding_window_view(
            np.hstack([records["before"], records["suffix"]]), self.window, axis=1
        )
        windows = contexts[
            record_idx, self.reach - records["far"][record_idx] + window_offsets
        ]
        starts = np.arange(len(windows)) * self.window
        window_records = np.zeros(len(windows), self.dtype)
        window_records["range"] = (
            hash_spans(windows.ravel(), starts, starts + self.window) % n_ranges
        )
        window_records["suffix"] = windows
        window_records["doc"], window_records["start"] = (
            records["doc"][record_idx],
            records["start"][record_idx] + window_offsets,
        )
        return window_records, np.concatenate([matches[~is_reference], references])

    def sort(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted records and each record's longest common prefix (LCP) length with its predecessor."""
        records = records.take(argsort_rows(as_byte_matrix(records)))
        return records, common_prefix_lengths(as_byte_matrix(records))

    def settle_copies(
        self, records: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate sorted records, returning the first occurrences, their LCP lengths and matches for the rest."""
        is_first = lcp < self.dtype.fields["doc"][1]
        first_idx = np.flatnonzero(is_first)
        original_idx = first_idx[np.cumsum(is_first)[~is_first] - 1]
        duplicates = records.compress(~is_first)
        matches = self._findings(duplicates, duplicates["near"], duplicates["far"])
        is_same_doc = duplicates["doc"] == records["doc"][original_idx]
        matches["twin"][is_same_doc] = records["start"][original_idx[is_same_doc]]
        return records.take(first_idx), lcp[first_idx], matches

    def find_repeats(
        self, records: np.ndarray, order: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return matches for the records that share a window with an earlier document. `order` is their sort order.

        Windows at the same distance from their anchors are equal if their suffixes lie in the same interval of
        sufficiently long common prefixes, and the same holds for the reversed bytes before their anchors.
        """
        lcp = lcp - _RANGE_BYTES
        is_candidate = (lcp >= self.seed) | np.append(lcp[1:] >= self.seed, False)
        records = records.take(order[is_candidate])
        lcp = lcp[is_candidate]
        reversed_prefixes = np.ascontiguousarray(records["before"][:, ::-1])
        prefix_order = argsort_rows(reversed_prefixes)
        prefix_lcp = common_prefix_lengths(reversed_prefixes.take(prefix_order, axis=0))
        prefix_rank = np.empty_like(prefix_order)
        prefix_rank[prefix_order] = np.arange(len(records))

        near = records["near"].copy()
        far = records["far"].copy()
        doc_keys = records["doc"].astype(np.uint64)
        min_distance = np.full(len(records), self.reach)
        max_distance = np.full(len(records), -1)
        for distance in range(self.reach + 1):
            record_idx = np.flatnonzero((near <= distance) & (distance <= far))
            suffix_group = np.cumsum(lcp < self.window - distance)[record_idx]
            prefix_group = np.cumsum(prefix_lcp < distance)[prefix_rank[record_idx]]
            window_ids, unique_windows = pd.factorize(
                suffix_group * (len(records) + 1) + prefix_group
            )
            min_doc_keys = np.full(len(unique_windows), np.iinfo(np.uint64).max)
            np.minimum.at(min_doc_keys, window_ids, doc_keys[record_idx])
            repeat_idx = record_idx[doc_keys[record_idx] > min_doc_keys[window_ids]]
            min_distance[repeat_idx], max_distance[repeat_idx] = (
                np.minimum(min_distance[repeat_idx], distance),
                distance,
            )
        matched_idx = np.flatnonzero(max_distance >= 0)
        return self._findings(
            records.take(matched_idx),
            min_distance[matched_idx],
            max_distance[matched_idx],
        )

    def _findings(
        self, records: np.ndarray, min_distance: np.ndarray, max_distance: np.ndarray
    ) -> np.ndarray:
        """Build one match per record. Its windows all overlap, so the outermost repeated ones cover those in between."""
        matches = np.empty(len(records), MATCH_DTYPE)
        matches["doc_id"] = (records["doc"] ^ _SIGN_BIT).view(np.int64)
        matches["start"], matches["twin"] = records["start"], NO_MATCH
        matches["skip"], matches["length"] = (
            records["far"] - max_distance,
            max_distance - min_distance + self.window,
        )
        return matches

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor: the leftmost position with the minimum hash among its first `reach` + 1."""
        n_positions = len(data) - self.seed + 1
        packed_keys = np.empty((n_positions, 2), "<u4")
        packed_keys[:, 0] = np.arange(n_positions, dtype=np.uint32)
        packed_keys[:, 1] = np.ndarray(n_positions, "<u4", data, strides=1) * np.uint32(
            GOLDEN_RATIO_64 >> 32
        )
        rolling_min = packed_keys.view("<u8").ravel()
        n_covered = 1
        while n_covered <= self.reach:
            step = min(n_covered, self.reach + 1 - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered = n_covered + step
        return (rolling_min & 0xFFFFFFFF).view(np.int64)
