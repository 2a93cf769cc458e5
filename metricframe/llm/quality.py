"""Quality filtering based on word, symbol and repetition counts, and a likelihood ratio against trusted text.

Trusted text and the raw corpus are each modelled as a multinomial over hashed unigrams and bigrams.
A document's score is the mean log ratio of the two over its n-grams. See Xie et al., "Data Selection
for Language Models via Importance Resampling" (2023); here a fixed threshold replaces the resampling.

Extra input columns are ignored and cannot cause name collisions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.llm.arrays import (
    GOLDEN_RATIO_64,
    IS_WORD_BYTE,
    Spans,
    binary_array,
    to_flat_bytes,
    hash_spans,
    mix64,
    row_sums,
    offsets_to_row_indices,
    split_words,
)
from metricframe.llm.tables import sanitise_text
from metricframe.llm.tasks import (
    Batches,
    apply_chunked,
    iter_chunk_slices,
    map_batches,
    struct_array,
)

N_BUCKETS = 1 << 14
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Lookup tables indexed by byte value: counted symbols, non-newline bytes, and the character classes
# whose runs form n-gram tokens (0 whitespace, 1 alphanumeric, 2 punctuation).
_IS_SYMBOL = np.array([byte in b"#*$%&|<>" for byte in range(256)])
_IS_LINE_BYTE = np.array([byte != ord("\n") for byte in range(256)], np.uint8)
_TOKEN_CLASS = IS_WORD_BYTE * np.array(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
)

_METRICS_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "log_ratio: double>"
)


@dataclass(frozen=True)
class QualityModel:
    """A quality scorer holding the log probability ratio of trusted text to the raw corpus per n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, trusted: DataFrame, raw: DataFrame) -> QualityModel:
        """Fit the model on n-gram counts from the `text` column of both DataFrames, pre-aggregated within each task.

        The trusted counts are smoothed towards the raw distribution, so without trusted text all ratios are 1.
        """
        text = sanitise_text().alias("text")
        corpora = trusted.select(F.lit(0).alias("side"), text).union(
            raw.select(F.lit(1), text)
        )
        partial_counts = map_batches(
            corpora, _count_ngrams, "bucket bigint, trusted bigint, raw bigint"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("trusted"), F.sum("raw"))
            .toArrow()
        )
        counts = np.zeros((2, N_BUCKETS))
        counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
        raw_probs = (counts[1] + 1) / (counts[1].sum() + N_BUCKETS)
        trusted_probs = (counts[0] + N_BUCKETS * raw_probs) / (
            counts[0].sum() + N_BUCKETS
        )
        return cls(np.log(trusted_probs / raw_probs))

    def judge(self, documents: DataFrame, min_log_ratio: float = -0.3) -> DataFrame:
        """Return each input row's `doc_id` with quality metrics for its full text. Null text is treated as empty.

        - `n_words`: number of runs of characters other than ASCII whitespace; `word_chars`: their total code points.
        - `n_symbols`: number of characters in `#*$%&|<>`.
        - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
        - `n_repeat_words`: number of words covered by a word trigram that occurs more than once.
        - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEATED_PERCENT` of them repeated.
        - `kept`: not `base_failed`, and a `log_ratio` of at least `min_log_ratio`.
        - `log_ratio`: mean trusted-to-raw log-likelihood ratio, in nats per n-gram; 0 if there are no n-grams.
        """
        base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
        return (
            documents.select(
                "doc_id",
                apply_chunked(self._measure, sanitise_text(), _METRICS_TYPE).alias(
                    "measures"
                ),
            )
            .select("doc_id", "measures.*")
            .selectExpr(
                "* EXCEPT (log_ratio)",
                f"{base_failed} AS base_failed",
                f"NOT ({base_failed}) AND log_ratio >= {float(min_log_ratio)}D AS kept",
                "log_ratio",
            )
        )

    def _measure(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = to_flat_bytes(texts)
        words = split_words(data, offsets)
        ngrams = _ngram_buckets(data, offsets)
        log_ratio_sums = sum(
            row_sums(self.log_ratios.take(buckets), row_offsets, np.float64)
            for buckets, row_offsets in ngrams
        )
        return struct_array(
            n_words=np.diff(words.offsets),
            word_chars=row_sums(words.ends - words.starts, words.offsets)
            - _count_true_per_row(data & 0xC0 == 0x80, offsets),
            n_symbols=_count_true_per_row(_IS_SYMBOL.take(data), offsets),
            n_dup_lines=_count_duplicate_lines(data, offsets, words),
            n_repeat_words=_count_repeated_words(data, words),
            log_ratio=log_ratio_sums
            / np.maximum(sum(np.diff(row_offsets) for _, row_offsets in ngrams), 1),
        )


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(2 * N_BUCKETS, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            bucket_base = batch["side"][chunk].to_numpy() * N_BUCKETS
            for buckets, offsets in _ngram_buckets(
                *to_flat_bytes(batch["text"][chunk])
            ):
                counts += np.bincount(
                    buckets + np.repeat(bucket_base, np.diff(offsets)),
                    minlength=len(counts),
                )
    trusted_counts, raw_counts = counts.reshape(2, N_BUCKETS)
    nonzero_buckets = np.flatnonzero(trusted_counts + raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "trusted": trusted_counts[nonzero_buckets],
            "raw": raw_counts[nonzero_buckets],
        }
    )


def _ngram_buckets(
    data: np.ndarray, offsets: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash buckets of the unigrams and of the bigrams, each with the offsets that group them by text."""
    tokens = split_words(data, offsets, _TOKEN_CLASS)
    unigrams = hash_spans(data, tokens.starts, tokens.ends)
    last_tokens = np.unique(tokens.offsets)[1:] - 1
    bigrams = np.delete(
        mix64(unigrams * GOLDEN_RATIO_64 + np.roll(unigrams, -1)), last_tokens
    )
    bigram_offsets = tokens.offsets - np.searchsorted(last_tokens, tokens.offsets)
    return [
        ((hashes & (N_BUCKETS - 1)).view(np.int64), row_offsets)
        for hashes, row_offsets in [
            (unigrams, tokens.offsets),
            (bigrams, bigram_offsets),
        ]
    ]


def _count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _factorize_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Dictionary-encode spans as integer codes below the span count. Codes are equal exactly when the bytes are."""
    spans_and_gaps = binary_array(
        data, np.append(np.column_stack([spans.starts, spans.ends]), len(data))
    )
    return (
        spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, words: Spans
) -> np.ndarray:
    lines = split_words(data, offsets, _IS_LINE_BYTE)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate = pd.Index(
        offsets_to_row_indices(lines.offsets) * len(has_word)
        + _factorize_spans(data, lines)
    ).duplicated()
    return _count_true_per_row(is_duplicate & has_word, lines.offsets)


def _count_repeated_words(data: np.ndarray, words: Spans) -> np.ndarray:
    word_codes = _factorize_spans(data, words)
    row_indices = offsets_to_row_indices(words.offsets)
    trigram_starts = np.flatnonzero(row_indices[2:] == row_indices[:-2])
    # Extend each trigram's key one word at a time, dropping trigrams as soon as their key is unique.
    keys = row_indices[trigram_starts]
    for step in range(3):
        keys = pd.factorize(keys * len(word_codes) + word_codes[trigram_starts + step])[
            0
        ]
        has_duplicate = np.bincount(keys)[keys] > 1
        trigram_starts = trigram_starts[has_duplicate]
        keys = keys[has_duplicate]
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[trigram_starts[:, None] + np.arange(3)] = True
    return _count_true_per_row(is_repeated, words.offsets)
