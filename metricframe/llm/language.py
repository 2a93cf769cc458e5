"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in a language's labelled sample. The phrase
count times the logarithm of the sample length estimates the text's code length under that language, and
the language with the shortest code is predicted. See Ziv and Merhav, "A measure of relative entropy between
individual sequences with application to universal classification" (1993).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframe.llm.arrays import to_flat_bytes
from metricframe.llm.automaton import Lanes, PhraseCounter
from metricframe.llm.tables import MAX_LABELS, sample_per_label, sanitise_text
from metricframe.llm.tasks import apply_chunked, struct_array

UNDETERMINED = "und"

# One of this many folds of each sample is held out to measure the phrase rate of unseen text in that language.
_HELD_OUT_FOLDS = 8
_MIN_HELD_OUT_CHARS = 200
# Log odds that typical text belongs to its language. Reversed text gets the negative of this value.
_TYPICAL_LOG_ODDS = 6

_LETTER_PATTERN = r"\p{L}"
_SPACE_BYTE = ord(" ")
_ASCII_NON_LETTERS_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE_BYTE for b in range(256)], np.uint8
)


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script. The result is never null."""
    return text.isNotNull() & text.rlike(_LETTER_PATTERN)


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, each with its normalised sample text.

    `yardsticks` holds each language's calibration baseline: the phrases per byte of its held-out text and of
    that text reversed. An entry is None if the sample is too small to distinguish the two.
    """

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]
    yardsticks: tuple[tuple[float, float] | None, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        chars_per_language: int = 65_536,
        texts_per_language: int = 256,
        max_languages: int = MAX_LABELS,
    ) -> LanguageModel:
        """Train on `text` and `lang`, deduplicating rows and skipping those with no language or no letters.

        Each language's sample has at most `chars_per_language` characters, drawn in equal excerpts from up
        to `texts_per_language` texts selected by hash. Only that sample is collected to the driver. Every task
        holds all automata, so exceeding `max_languages` raises ValueError. Other columns are ignored.
        """
        valid_df = labelled_df.filter(has_letter(F.col("text")))
        candidates = valid_df.select(
            "lang",
            _sample_excerpt(F.col("text"), F.lit(chars_per_language)).alias("text"),
        )
        chars_per_text = F.floor(
            chars_per_language / F.count("*").over(Window.partitionBy("lang"))
        )
        excerpts = sample_per_label(
            candidates, "lang", texts_per_language, max_languages
        ).select("lang", _sample_excerpt(sanitise_text(), chars_per_text).alias("text"))
        texts = dict(
            excerpts.groupBy("lang")
            .agg(F.array_join(F.sort_array(F.collect_list("text")), " "))
            .collect()
        )
        languages = tuple(sorted(texts))
        samples = tuple(
            _normalise_texts(pa.array([texts[language]]))[0].tobytes()
            for language in languages
        )
        return cls(languages, samples, tuple(map(_compute_baseline, samples)))

    def identify(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte` for the whole text.

        `score` is the product of two probabilities. The first is the predicted language's softmax probability,
        where each extra normalised phrase penalises a language by a factor of e; ties go to the first language.
        The second is the probability that the text is in that language at all, based on its phrases per byte:
        it is 0.5 midway between the language's two baselines in `yardsticks`.
        `bits_per_byte` is the cross entropy under the predicted language.
        Null texts and texts without letters get `und`, 0 and null, as do all texts if the model has no languages.
        """
        result_type = "struct<lang_pred: string, score: double, bits_per_byte: double>"
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            result_type
        )
        if not self.languages:
            return undetermined
        return F.when(
            has_letter(text),
            apply_chunked(self._identify, sanitise_text(text), result_type),
        ).otherwise(undetermined)

    @cached_property
    def _counters(self) -> list[PhraseCounter]:
        """Build the automata lazily in each task, as their tables are hundreds of times larger than the samples."""
        return [PhraseCounter(sample) for sample in self.samples]

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = _normalise_texts(texts)
        lanes = Lanes.of(data, offsets)
        n_bytes = np.maximum(np.diff(offsets), 1)
        phrase_counts = np.array([counter.count(lanes) for counter in self._counters])
        bits_per_phrase = np.log2([[len(sample) + 256] for sample in self.samples])
        bits = phrase_counts * bits_per_phrase
        min_bits = bits.min(axis=0)
        preds = bits.argmin(axis=0)
        score = 1 / np.exp((min_bits - bits) / bits_per_phrase.max()).sum(axis=0)
        for lang_idx, baseline in enumerate(self.yardsticks):
            if baseline is not None:
                mask = preds == lang_idx
                score[mask] *= _familiarity_score(
                    phrase_counts[lang_idx, mask], n_bytes[mask], *baseline
                )
        return struct_array(
            lang_pred=pa.array(self.languages).take(preds),
            score=score,
            bits_per_byte=min_bits / n_bytes,
        )


def _compute_baseline(sample: bytes) -> tuple[float, float] | None:
    text = sample.decode()
    n_held_out = len(text) // _HELD_OUT_FOLDS
    if n_held_out < _MIN_HELD_OUT_CHARS:
        return None
    data, offsets = to_flat_bytes(
        pa.array([text[-n_held_out:], text[-n_held_out:][::-1]])
    )
    typical_rate, reversed_rate = PhraseCounter(text[:-n_held_out].encode()).count(
        Lanes.of(data, offsets)
    ) / np.diff(offsets)
    return (
        (float(typical_rate), float(reversed_rate))
        if reversed_rate > 1.1 * typical_rate
        else None
    )


def _familiarity_score(
    phrase_counts: np.ndarray,
    n_bytes: np.ndarray,
    typical_rate: float,
    reversed_rate: float,
) -> np.ndarray:
    """Return the probability that each text is in the language, based on its phrases per byte.

    Counts are adjusted downwards because the last phrase is truncated and small counts are noisy.
    """
    phrase_rate = (phrase_counts - 1 - np.sqrt(phrase_counts) / 2) / n_bytes
    log_odds = (
        _TYPICAL_LOG_ODDS
        * (typical_rate + reversed_rate - 2 * phrase_rate)
        / (reversed_rate - typical_rate)
    )
    return (1 + np.tanh(log_odds / 2)) / 2


def _sample_excerpt(text: Column, n_chars: Column) -> Column:
    """Return up to `n_chars` characters from a hash-based offset, to avoid over-representing headers."""
    start = 1 + F.pmod(F.hash(text), F.greatest(F.length(text) - n_chars + 1, F.lit(1)))
    return F.when(F.octet_length(text) <= n_chars, text).otherwise(
        F.substring(text, start.cast("int"), n_chars)
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII digits, punctuation and whitespace into one space."""
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    data = _ASCII_NON_LETTERS_TO_SPACE.take(data)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] == _SPACE_BYTE)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
