"""Detect and redact personally identifiable information (PII).

Regex patterns detect PII with a fixed format. A conditional random field (CRF) over word shapes adds entities that
are only recognisable by shape and context: names, street addresses, credentials, local phone numbers, or any other
kind in its training data. Each line of text is one CRF sequence, and a task decodes about a megabyte at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.llm.crf import LinearChainCRF
from metricframe.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from metricframe.llm.tables import collect_sample, sanitise_text
from metricframe.llm.tasks import apply_chunked
from metricframe.llm.word_shapes import Tokens

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
DETECTED_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)

_DETECTED_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("by_pattern", pa.bool_()),
        ]
    )
)


@dataclass(frozen=True)
class PiiModel:
    """A PII tagger made up of the learned entity `kinds`, a vocabulary per feature template, and a linear-chain CRF.

    Labels use BIO encoding: 0 is outside any span, and kind k uses 2k + 1 for a span's first token and 2k + 2 after it.
    """

    kinds: tuple[str, ...]
    vocabularies: tuple[np.ndarray, ...]
    chain: LinearChainCRF

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 4000,
        max_example_chars: int = 2000,
        n_epochs: int = 6,
        l2: float = 0.5,
        min_feature_count: int = 3,
    ) -> PiiModel:
        """Train on a DataFrame with `LABELLED_SCHEMA`, treating all text outside the spans as non-PII.

        Only a bounded sample is collected to the driver: up to `max_examples` distinct rows of at most
        `max_example_chars` characters, selected by hash. Null texts and spans with a null field are ignored, and
        the first of overlapping spans takes precedence. A model trained on no spans only detects pattern matches.
        """
        eligible = labelled.filter(F.length("text") <= max_example_chars).select(
            sanitise_text().alias("text"), "spans"
        )
        examples = collect_sample(eligible, max_examples)
        raw_spans = (
            (Span(span.kind, span.start, span.end) for span in row.spans or () if span)
            for row in examples
        )
        spans = [
            [span for span in text_spans if None not in span]
            for text_spans in raw_spans
        ]
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )

        tokens = Tokens.of([row.text for row in examples])
        feature_counts = (
            np.unique(keys, return_counts=True) for keys in tokens.features()
        )
        vocabularies = tuple(
            keys[counts >= min_feature_count] for keys, counts in feature_counts
        )
        labels = _spans_to_labels(tokens, spans, kinds)
        crf = LinearChainCRF.fit(
            _encode_features(tokens, vocabularies),
            labels,
            tokens.lines,
            _allowed_transitions(kinds),
            n_epochs,
            l2,
        )
        return cls(kinds, vocabularies, crf)

    def find(self, text: Column) -> Column:
        """Detect PII spans in the full text, as `DETECTED_SPANS_TYPE` with code point offsets.

        All pattern matches are included. A CRF span is added unless pattern matches fully cover it or one of a
        different kind overlaps it. Spans are sorted by kind (`PATTERN_KINDS` first, then the rest by name) and
        then by start offset. Null or empty text yields an empty array.
        """
        return apply_chunked(self._find, sanitise_text(text), DETECTED_SPANS_TYPE)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans predicted by the CRF alone for each text, ordered by start offset."""
        tokens = Tokens.of(texts)
        spans = [[] for _ in texts]
        labels = self.chain.decode(
            _encode_features(tokens, self.vocabularies), tokens.lines
        )
        next_is_inside = np.append((labels[1:] > 0) & (labels[1:] % 2 == 0), False)[
            : len(labels)
        ]
        first_tokens = np.flatnonzero(labels % 2)
        last_tokens = np.flatnonzero((labels > 0) & ~next_is_inside)
        text_indices = (
            np.searchsorted(tokens.text_starts, tokens.starts[first_tokens], "right")
            - 1
        )
        starts, ends = (
            offsets - tokens.text_starts[text_indices]
            for offsets in (tokens.starts[first_tokens], tokens.ends[last_tokens])
        )
        for text_index, label, start, end in zip(
            text_indices, labels[first_tokens], starts.tolist(), ends.tolist()
        ):
            spans[text_index].append(Span(self.kinds[label // 2], start, end))
        return spans

    def _find(self, chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        ranks = {
            kind: rank
            for rank, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *self.kinds]))
        }

        def merge_spans(text: str, crf_spans: list[Span]) -> list[tuple]:
            regex_spans = pattern_spans(text)
            detected = [(*span, True) for span in regex_spans]
            detected += [
                (*span, False)
                for span in _select_additional_spans(crf_spans, regex_spans, len(text))
            ]
            return sorted(detected, key=lambda span: (ranks[span[0]], span))

        return pa.array(
            list(map(merge_spans, texts, self.tag(texts))), _DETECTED_SPANS_ARROW_TYPE
        )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. `[EMAIL]`. Overlapping spans are merged; null stays null."""

    def replace_spans(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                "".join(_iter_redacted_parts(row["text"], row["spans"] or ()))
                for row in rows.flatten().to_pylist()
            ],
            pa.string(),
        )

    row = F.array(F.struct(sanitise_text(text).alias("text"), spans.alias("spans")))
    return F.when(text.isNotNull(), apply_chunked(replace_spans, row, "string"))


def _iter_redacted_parts(text: str, spans: Iterable[dict]) -> Iterator[str]:
    cursor = 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            yield f"{text[cursor : span['start']]}[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    yield text[cursor:]


def _encode_features(tokens: Tokens, vocabularies: Sequence[np.ndarray]) -> np.ndarray:
    """Return the feature id for each template and token, or 0 for out-of-vocabulary features."""
    features = np.empty((len(vocabularies), len(tokens.starts)), np.int32)
    id_offset = 1
    for row, keys, vocabulary in zip(features, tokens.features(), vocabularies):
        indices = pc.index_in(keys, value_set=pa.array(vocabulary)).fill_null(
            -id_offset
        )
        np.add(indices.to_numpy(), id_offset, out=row)
        id_offset += len(vocabulary)
    return features


def _spans_to_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Convert spans to BIO labels. A span labels every token it overlaps within its own text."""
    labels = np.zeros(len(tokens.starts), np.int64)
    for text_start, text_end, text_spans in zip(
        tokens.text_starts, tokens.text_starts[1:], spans
    ):
        for kind, start, end in text_spans:
            first_token = np.searchsorted(
                tokens.ends, text_start + max(start, 0), "right"
            )
            span_labels = labels[
                first_token : np.searchsorted(
                    tokens.starts, min(text_start + end, text_end)
                )
            ]
            if start < end and not span_labels.any():
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
    # A span that crosses a line break restarts with a B label on the new line.
    line_starts = tokens.lines[:-1]
    labels[line_starts] -= (labels[line_starts] > 0) & (labels[line_starts] % 2 == 0)
    return labels


def _allowed_transitions(kinds: Sequence[str]) -> np.ndarray:
    """Return the BIO transition mask: an I label may only follow a B or I label of the same kind."""
    prev_label, next_label = np.indices((2 * len(kinds) + 1,) * 2)
    return (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )


def _select_additional_spans(
    crf_spans: Sequence[Span], regex_spans: Sequence[Span], n_chars: int
) -> Sequence[Span]:
    if not crf_spans or not regex_spans:
        return crf_spans
    kind_bits = {kind: 1 << i for i, kind in enumerate(PATTERN_KINDS)}
    coverage = np.zeros(n_chars, np.int8)
    for span in regex_spans:
        coverage[span.start : span.end] |= kind_bits[span.kind]
    span_masks = ((span, coverage[span.start : span.end]) for span in crf_spans)
    return [
        span
        for span, mask in span_masks
        if not mask.all() and not (mask & ~kind_bits.get(span.kind, 0)).any()
    ]
