"""Vectorized NumPy helpers for batches of texts.

Ragged arrays are stored as a flat array of values plus `offsets`: row i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Lookup table indexed by byte value: 0 for word separators (space, tab and line breaks), otherwise 1.
IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ranges within a flat byte array, grouped by text through `offsets`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def get_arrow_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow string, binary or list array. They may not start at 0."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array. Values must be non-null."""
    offsets = get_arrow_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return the offsets of maximal runs of equal values. Runs are also split at `offsets`, if given."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    if offsets is not None:
        is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def split_words(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray = IS_WORD_BYTE
) -> Spans:
    """Split each text into maximal runs of bytes of the same class, dropping runs of class 0."""
    classes = byte_classes.take(data)
    run_offsets = find_run_offsets(classes, offsets)
    word_runs = np.flatnonzero(classes[run_offsets[:-1]])
    starts = run_offsets[word_runs]
    return Spans(starts, run_offsets[word_runs + 1], np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, plus `padding` extra positions. The end is zero-padded."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = sliding_uint64(data)

    def hash_block(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip"))
            + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_block(starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets),
    )
    return hashes


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a contiguous byte matrix in ascending lexicographic order."""
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return pc.sort_indices(strings).to_numpy().astype(np.int64)


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row; 0 for the first row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)
