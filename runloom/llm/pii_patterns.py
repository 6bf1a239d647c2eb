"""Detect fixed-format PII with regular expressions and validation checks."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, end exclusive."""

    kind: str
    start: int
    end: int


# The first two patterns consume the prefix even if the rest does not match, to avoid rescanning long character runs.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP_PATTERN = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

PATTERN_KINDS = ("email", "ip", "card", "phone")


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, grouped by kind and ordered by start."""
    matches_by_kind = (
        (
            match
            for match in EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match[1]
        ),
        (
            match
            for match in IP_PATTERN.finditer(text)
            if match[1] and all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in CARD_PATTERN.finditer(text)
            if 13 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits)
        ),
        (
            match
            for match in PHONE_PATTERN.finditer(text)
            if 9 <= len(_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for match in matches
    ]


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or "0") <= 255
