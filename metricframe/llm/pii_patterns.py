"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, card numbers and international phone numbers.

Each kind is searched independently for leftmost, non-overlapping matches. A match that fails validation is
dropped, and no part of it is rescanned. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Only match from the start of a digit run: a match that fails there would also fail inside the run.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open range [start, end) of a text, in code points."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return all pattern matches as spans, in `PATTERN_KINDS` order and then by start offset."""
    spans_by_kind = (
        _find_emails(text),
        _find_valid_matches(
            _IP_PATTERN,
            text,
            lambda match: all(_is_valid_octet(octet) for octet in match.split(".")),
        ),
        _find_valid_matches(
            _CARD_PATTERN,
            text,
            lambda match: 13 <= len(digits := _extract_digits(match)) <= 19
            and _passes_luhn(digits),
        ),
        _find_valid_matches(
            _PHONE_PATTERN, text, lambda match: 9 <= len(_extract_digits(match)) <= 15
        ),
    )
    return [
        Span(kind, *span)
        for kind, spans in zip(PATTERN_KINDS, spans_by_kind)
        for span in spans
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets. Domains are much rarer than words, so match them first and scan back for the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _find_valid_matches(
    pattern: re.Pattern, text: str, is_valid: Callable[[str], bool]
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_octet(octet: str) -> bool:
    significant_digits = octet.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
