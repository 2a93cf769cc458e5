"""Front coding of sorted suffix runs for network transfer.

Each suffix is encoded as the length of its longest common prefix (LCP) with its predecessor, plus the remaining
bytes. The merge needs the LCP lengths anyway, so they are computed once and reused.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

from metricframe.llm.arrays import lengths_to_offsets
from metricframe.llm.suffixes import SuffixRecordLayout, as_byte_matrix


class FrontCoder:
    """Encodes a run as compressed streams: the LCP lengths, the remaining text, and one per additional byte column."""

    def __init__(self, layout: SuffixRecordLayout):
        self._dtype = layout.dtype
        self._text_width = layout.dtype.fields["near"][1]
        self._columns = np.arange(self._text_width, dtype=np.uint8)
        # Lookup table of the text bytes a record uses, indexed by its `near` and `far` fields.
        used_masks = np.zeros((layout.reach + 1, layout.reach + 1), layout.dtype)
        used_masks["range"], used_masks["suffix"], used_masks["before"] = (
            0x01010101,
            layout.suffix_used[:, None],
            layout.before_used,
        )
        self._used = np.ascontiguousarray(
            as_byte_matrix(used_masks.ravel())[:, : self._text_width]
        ).view(bool)
        self._n_distances = layout.reach + 1
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def encode(self, records: np.ndarray, lcp: np.ndarray) -> list[bytes]:
        """Encode a non-empty run of sorted records as compressed streams."""
        lcp = lcp.astype(np.uint8)
        lcp[0] = 0
        rows = as_byte_matrix(records)
        text = rows[:, : self._text_width][self._is_written(records, lcp)]
        return [
            self._compress(stream.tobytes())
            for stream in (lcp, text, *rows[:, self._text_width :].T)
        ]

    def decode(
        self, runs: Sequence[Sequence[bytes]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode several runs and return their concatenated records and LCP lengths, and the run offsets."""
        offsets = lengths_to_offsets(
            [zstandard.frame_content_size(streams[0]) for streams in runs]
        )
        records = np.zeros(offsets[-1], self._dtype)
        lcp = np.empty(offsets[-1], np.uint8)
        rows = as_byte_matrix(records)
        for streams, start, end in zip(runs, offsets, offsets[1:]):
            lcp[start:end], text, *columns = (
                np.frombuffer(self._decompress(stream), np.uint8) for stream in streams
            )
            rows[start:end, self._text_width :] = np.transpose(columns)
            rows[start:end, : self._text_width][
                self._is_written(records[start:end], lcp[start:end])
            ] = text

        rows_to_fill = np.arange(len(records))
        for column in range(self._text_width):
            rows_to_fill = rows_to_fill[lcp[rows_to_fill] > column]
            follows_gap = np.diff(rows_to_fill, prepend=-1) > 1
            rows[rows_to_fill, column] = rows[
                np.maximum.accumulate(rows_to_fill * follows_gap) - 1, column
            ]
        return records, lcp, offsets

    def _is_written(self, records: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        is_used = self._used.take(
            records["near"].astype(np.int64) * self._n_distances + records["far"],
            axis=0,
        )
        return is_used & (self._columns >= lcp[:, None])
