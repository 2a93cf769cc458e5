"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

SYLLABLES = {
    "en": ["th", "ing", "ed", "wh", "ly", "an", "er", "sh", "ou", "ea"],
    "de": ["sch", "ung", "keit", "ü", "ein", "ge", "tz", "er", "ß", "ch"],
    "fr": ["eau", "é", "que", "oi", "ç", "eux", "an", "è", "ou", "ier"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r",
    "1234 !?",
    "\x00",
    "é",
    "日本語のテキスト",
    "😀 🙂",
    "a" * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "kept",
    "count",
    "digest",
    "key",
    "score",
    "rate",
    "wanted",
    "row",
    "trip",
    "id",
    "_rank",
    "_salt",
    "_all",
]


def generate_text(seed: object, n_words: int, language: str = "en") -> str:
    """Generate random words from a language's syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "x") -> str:
    """Replace the words at the given positions with placeholders ending in `suffix`."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}{suffix}"
    return " ".join(words)
