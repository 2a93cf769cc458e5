"""Vectorised batch encoding and decoding with a SentencePiece BPE model.

The sentencepiece library is only used to read the model file. Texts are pre-tokenised into words that no piece
spans, BPE merges run once per distinct word in a batch, and the resulting ids are gathered back per text.

Each result is a single column that the caller aliases, so it cannot collide with other columns.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from metricframe.llm.arrays import (
    binary_array,
    to_flat_bytes,
    list_array,
    get_arrow_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from metricframe.llm.merge_rounds import MergeTable
from metricframe.llm.tables import sanitise_text
from metricframe.llm.tasks import apply_chunked, struct_array

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"

# Larger chunks contain more duplicate words, so fewer words need BPE merges overall.
_CHUNK_BYTES = 2 << 20
_N_CODE_POINTS = 0x110000
_SPACE_BYTE = ord(" ")
_DECODE_ERROR_HANDLER = "replace_each_byte"
codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback that prepends a space to each text and applies no other normalisation."""

    serialized: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a local model file, whose bytes are shipped to executors. Raises ValueError for unsupported models."""
        with open(path, "rb") as file:
            model = cls(file.read())
        _get_codec(model.serialized)
        return model

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids, without BOS or EOS. Null or empty text yields an empty array."""
        return apply_chunked(
            self._encode, sanitise_text(text), "array<int>", _CHUNK_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Null arrays count as empty, null ids are skipped, and out-of-vocabulary ids fail."""
        non_null_ids = F.coalesce(F.array_compact(ids.cast("array<int>")), F.array())
        return apply_chunked(self._decode, non_null_ids, "string")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode the text in one pass, returning a struct of its token `ids` and the `decoded` text."""
        result_type = "struct<ids: array<int>, decoded: string>"
        return apply_chunked(
            self._round_trip, sanitise_text(text), result_type, _CHUNK_BYTES
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        return _get_codec(self.serialized).encode(texts)

    def _decode(self, ids: pa.Array) -> pa.Array:
        return _get_codec(self.serialized).decode(ids)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return struct_array(ids=ids, decoded=self._decode(ids))


class PieceCodec:
    """A model's lookup tables. An out-of-vocabulary character maps to the symbol `n_pieces` + its code point."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self._n_pieces = len(model)
        all_ids = list(range(self._n_pieces))
        raw_pieces = model.id_to_piece(all_ids)
        is_byte = np.array(model.is_byte(all_ids))
        self._is_control = np.array(model.is_control(all_ids))
        is_special = is_byte | self._is_control | np.array(model.is_unknown(all_ids))
        pieces = {
            raw_pieces[i].replace(SPACE_MARKER, " "): i
            for i in all_ids
            if not is_special[i]
        }
        _check_supported(model, pieces, n_byte_pieces=is_byte.sum())

        char_symbols = {
            char: self._n_pieces + ord(char) for piece in pieces for char in piece
        }
        symbols = char_symbols | pieces
        self._merges = MergeTable(
            symbols, {piece: model.get_score(i) for piece, i in pieces.items()}
        )
        self._symbols = np.arange(
            self._n_pieces, self._n_pieces + _N_CODE_POINTS, dtype=np.int32
        )
        self._symbols[list(map(ord, char_symbols))] = [
            symbols[char] for char in char_symbols
        ]
        self._neighbours = pd.Index(
            sorted(
                {ord(a) << 32 | ord(b) for piece in pieces for a, b in pairwise(piece)}
            )
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._space_block = _space_block(pieces, model)

        id_to_bytes = dict.fromkeys(all_ids, b"") | {
            i: piece.encode() for piece, i in pieces.items()
        }
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array(id_to_bytes.values(), pa.binary())
        self._opens_with_space = (
            np.array([piece.startswith(SPACE_MARKER) for piece in raw_pieces])
            & ~is_special
        )
        self._check_agrees(model, list(pieces))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to lists of token ids. The texts must not be null."""
        data, offsets = to_flat_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
        is_non_empty = offsets[:-1] < offsets[1:]
        data = np.insert(data, offsets[:-1][is_non_empty], _SPACE_BYTE)
        offsets = offsets + lengths_to_offsets(is_non_empty)

        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(*to_flat_bytes(words.dictionary))

        word_indices = words.indices.to_numpy()
        n_ids = np.diff(id_offsets).take(word_indices)
        text_offsets = lengths_to_offsets(n_ids)[np.searchsorted(word_offsets, offsets)]
        return list_array(
            ids.take(concat_ranges(id_offsets.take(word_indices), n_ids)), text_offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to texts. Each invalid UTF-8 byte is replaced with U+FFFD."""
        ids = id_lists.flatten().to_numpy()
        offsets = get_arrow_offsets(id_lists)
        offsets -= offsets[0]
        data, byte_offsets = to_flat_bytes(self._surfaces.take(ids))
        raw_texts = binary_array(data, byte_offsets[offsets]).to_pylist()
        n_controls = row_sums(self._is_control.take(ids), offsets)

        def decode_row(raw_text: bytes, row_ids: np.ndarray, has_controls: bool) -> str:
            parts = [raw_text]
            if has_controls:
                # A control token produces no text, but it terminates a byte-fallback sequence.
                parts = [
                    b"".join(self._surfaces.take(list(part)).to_pylist())
                    for _, part in groupby(row_ids, is_control)
                ]
                row_ids = row_ids[~self._is_control[row_ids]]
            decoded = "".join(
                part.decode(errors=_DECODE_ERROR_HANDLER) for part in parts
            )
            return (
                decoded[1:]
                if row_ids.size and self._opens_with_space[row_ids[0]]
                else decoded
            )

        is_control = self._is_control.__getitem__
        return pa.array(
            list(map(decode_row, raw_texts, np.split(ids, offsets[1:-1]), n_controls)),
            pa.string(),
        )

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        offsets = lengths_to_offsets(row_sums(data & 0xC0 != 0x80, offsets))
        is_boundary = self._cuts(code_points, offsets)
        symbols, segment_offsets = self._merges.apply(
            self._symbols.take(code_points), np.flatnonzero(is_boundary)
        )
        return self._with_byte_fallback(
            symbols, segment_offsets[np.cumsum(is_boundary)[offsets] - 1]
        )

    def _cuts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries that no merge can cross. Splitting there saves merge rounds on long words."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(
                code_points[:-1].astype(np.int64) << 32 | code_points[1:]
            )
            < 0
        )
        is_boundary[offsets] = True
        if self._space_block:
            n_blocks = np.maximum(
                row_sums(code_points == _SPACE_BYTE, offsets) // self._space_block - 1,
                0,
            )
            is_boundary[
                np.repeat(offsets[:-1], n_blocks)
                + self._space_block * concat_ranges(1, n_blocks)
            ] = True
        return is_boundary

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each out-of-vocabulary character with the ids of its UTF-8 bytes."""
        is_oov = symbols >= self._n_pieces
        code_points = (symbols[is_oov] - self._n_pieces).astype("<i4")
        n_ids = np.ones(len(symbols), np.int64)
        n_ids[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = np.repeat(symbols, n_ids)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self._n_pieces] = self._byte_ids[utf8_bytes]
        return ids, lengths_to_offsets(n_ids)[offsets]

    def _check_agrees(
        self, model: sentencepiece.SentencePieceProcessor, pieces: list[str]
    ) -> None:
        """Check that this codec and sentencepiece encode a probe text identically.

        The library does not expose whether a model is a unigram model or has user-defined pieces.
        """
        probe = "".join(pieces[:300] + pieces[::100])
        if self.encode(pa.array([probe]))[0].as_py() != model.encode(probe):
            raise ValueError("the model does not encode by plain byte-pair merges")


@lru_cache(maxsize=1)
def _get_codec(serialized: bytes) -> PieceCodec:
    return PieceCodec(serialized)


def _check_supported(
    model: sentencepiece.SentencePieceProcessor,
    pieces: dict[str, int],
    n_byte_pieces: int,
) -> None:
    probe = " A\N{LATIN SMALL LIGATURE FI}  b\t"
    if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(
            "the model must add a leading space and normalise nothing else"
        )
    if n_byte_pieces != 256:
        raise ValueError("the model must have byte fallback")
    if any(
        re.search("[^ ] ", piece) or model.is_unused(i) for piece, i in pieces.items()
    ):
        raise ValueError(
            "the model must have no unused pieces and none that span words"
        )


def _space_block(
    pieces: dict[str, int], model: sentencepiece.SentencePieceProcessor
) -> int:
    """Return the block size the model uses to split long runs of spaces from the left, or 0 if it does not."""
    longest = max(
        (piece for piece in pieces if not piece.strip(" ")), key=len, default=""
    )
    runs = (" " * n for n in range(2 * len(longest) - 1, 4 * len(longest)))
    return (
        len(longest)
        if longest and all(model.encode(run)[0] == pieces[longest] for run in runs)
        else 0
    )
