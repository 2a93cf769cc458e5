"""Vectorized tokenization and word-shape features for batches of texts. Positions are in code points.

A token is a run of letters and digits, or any other single non-whitespace character. Its shape describes
its character classes rather than the characters themselves: `Xxxx`, `9999`, hex or not, and so on.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from metricframe.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# Character class bit flags. Every letter or digit has one of the first four.
_UPPER, _LOWER, _UNCASED, _DIGIT, _NOT_HEX, _SIGN = (1 << bit for bit in range(6))
_WORD_CHAR_FLAGS = _UPPER | _LOWER | _UNCASED | _DIGIT

# Number lengths are exact up to the longest card number; word lengths use coarse buckets.
_NUMBER_LENGTH_BUCKETS = np.array([*range(20), *[20] * 11, 32])
_WORD_LENGTH_BUCKETS = np.array([0, 1, 2, *[3] * 12, 15])

# Each feature template combines the shapes, or the words, at these offsets from the current token.
SHAPE_TEMPLATES = (
    (0,),
    (-1,),
    (1,),
    (-2,),
    (2,),
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (0, 1, 2),
)
WORD_TEMPLATES = ((0,), (-1,), (-2,), (-3,), (1,), (2,), (-2, -1))


@dataclass(frozen=True)
class Tokens:
    """Token spans for a batch of texts, indexed into their newline-joined concatenation.

    `lines` holds the offsets that group tokens by line, excluding empty lines. `text_starts` holds each text's start.
    """

    codes: np.ndarray
    flags: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        flags = _character_flags().take(code_points, mode="clip")
        is_same_token = (flags[:-1] & _WORD_CHAR_FLAGS != 0) & (
            flags[1:] & _WORD_CHAR_FLAGS != 0
        )
        starts = np.flatnonzero((flags[1:] != 0) & ~is_same_token) + 1
        ends = np.flatnonzero((flags[:-1] != 0) & ~is_same_token) + 1
        line_offsets = np.unique(
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        )
        return cls(
            code_points,
            flags,
            starts,
            ends,
            line_offsets,
            1
            + lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)),
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of 64-bit feature keys per template, one key per token. Features never cross line boundaries."""
        padding = max(
            abs(offset)
            for template in (*SHAPE_TEMPLATES, *WORD_TEMPLATES)
            for offset in template
        )
        # Zero-pad between lines so that offsets beyond a line read zeros.
        positions = np.arange(len(self.starts)) + padding * np.repeat(
            np.arange(1, len(self.lines)), np.diff(self.lines)
        )
        template_id = 0
        for values, templates in (
            (self._shapes(), SHAPE_TEMPLATES),
            (self._words(), WORD_TEMPLATES),
        ):
            padded, keys = np.zeros(
                (2, len(positions) + padding * (len(self.lines) + 1)), np.uint64
            )
            padded[positions] = mix64(values + 1)
            for template in templates:
                template_id += 1
                keys.fill(template_id)
                for offset in template:
                    keys *= GOLDEN_RATIO_64
                    keys[padding:-padding] += padded[padding + offset :][
                        : len(padded) - 2 * padding
                    ]
                yield keys.take(positions)

    def _shapes(self) -> np.ndarray:
        """Pack each token's symbol or Luhn result, length bucket, first and combined flags, and leading-space bit."""
        lengths = self.ends - self.starts
        first_flags = self.flags[self.starts]
        # Reducing up to the next token is safe because the whitespace in between has no flags.
        combined_flags = np.bitwise_or.reduceat(self.flags, self.starts)
        has_digit = combined_flags & _DIGIT != 0
        length_buckets = np.where(
            has_digit,
            _NUMBER_LENGTH_BUCKETS.take(lengths, mode="clip"),
            _WORD_LENGTH_BUCKETS.take(lengths, mode="clip"),
        )
        fields = (
            np.where(
                first_flags == _SIGN,
                self.codes[self.starts],
                self._passes_luhn(combined_flags == _DIGIT),
            ),
            length_buckets,
            first_flags & _WORD_CHAR_FLAGS,
            np.where(has_digit, combined_flags, combined_flags & _WORD_CHAR_FLAGS),
            self.flags[self.starts - 1] == 0,
        )
        shapes = np.zeros(len(lengths), np.uint64)
        for field in fields:
            shapes = shapes << 8 | field.astype(np.uint64)
        return shapes

    def _passes_luhn(self, is_number: np.ndarray) -> np.ndarray:
        """Return a mask of the numeric tokens that have more than eight digits and a valid Luhn check digit."""
        candidate_indices = np.flatnonzero(is_number & (self.ends - self.starts > 8))
        lengths = (self.ends - self.starts)[candidate_indices]
        offsets_from_end = concat_ranges(0, lengths)
        digits = (
            self.codes[
                np.repeat(self.ends[candidate_indices], lengths) - 1 - offsets_from_end
            ]
            - ord("0")
        ) << offsets_from_end % 2
        is_valid = np.zeros(len(is_number), bool)
        is_valid[candidate_indices] = (
            row_sums(digits // 10 + digits % 10, lengths_to_offsets(lengths)) % 10 == 0
        )
        return is_valid

    def _words(self) -> np.ndarray:
        """Hash each token's length and its first and last three characters, ignoring ASCII case and digit values."""
        hashes = (self.ends - self.starts).astype(np.uint64)
        for offset in range(3):
            clamped_offset = np.minimum(offset, self.ends - 1 - self.starts)
            for positions in (
                self.starts + clamped_offset,
                self.ends - 1 - clamped_offset,
            ):
                hashes = hashes * GOLDEN_RATIO_64 + np.where(
                    self.flags[positions] == _DIGIT, 0, self.codes[positions] | 0x20
                )
        return hashes


@cache
def _character_flags() -> np.ndarray:
    """Build the flag lookup table by code point. The last entry is `_SIGN` and covers all code points beyond the BMP."""

    def classify(character: str) -> int:
        if character in "0123456789":
            return _DIGIT
        if unicodedata.category(character)[0] not in "LMN":
            return 0 if character.isspace() else _SIGN
        case_flag = (
            _UPPER
            if character.isupper()
            else _LOWER if character.islower() else _UNCASED
        )
        return case_flag if character in "abcdefABCDEF" else case_flag | _NOT_HEX

    return np.array(
        [classify(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )
