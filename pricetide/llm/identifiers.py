"""Detect known PII formats and candidate identifiers in a single text, without corpus-level context."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import regex

# Span kinds, in priority order for spans with the same start offset.
BASE_KINDS = ("email", "ip", "card", "phone")
KEY, LEARNED = "key", "identifier"
KINDS = (*BASE_KINDS, KEY, LEARNED)

# A text that does not match this pattern has no spans or candidates. Also compatible with Arrow's regex engine.
PREFILTER_PATTERN = r"[0-9_@]|\.[A-Za-z]|[\[(]at[\])]|A[KS]IA"

MIN_CANDIDATE_CHARS = 6

# The lookbehinds do not affect the results. They avoid retrying at every position in a long run of letters or digits.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Access keys with a documented prefix, and long strings that alternate between letters and digits.
_PREFIXED_KEY = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}")
_RANDOM_KEY = re.compile(
    r"(?=[A-Za-z0-9]{16})[0-9]*+(?:[A-Za-z]++[0-9]++){4}[A-Za-z0-9]*+"
)

_CANDIDATE = re.compile(
    rf"""(?<![\w@]) (?:
      (?: \+?\(?[0-9](?:[ ().-]{{0,2}}[0-9]){{5,}}+      # Digits in groups,
        | (?=(?:\w++-)*?\w*?(?:{PREFILTER_PATTERN}))@?\w              # or a word with a mark anywhere in it,
      )\w*+ (?:(?:[.@/+-]|[\[(](?:at|dot)[\])])\w++)*+   # and whatever is joined to it.
      | (?P<plain>\w++-)++                               # A hyphened word without a mark is passed over at once.
    )""",
    re.VERBOSE,
)

Span = tuple[int, int, str | None]


def find_base_spans(text: str) -> list[Span]:
    """Return (start, end, kind) for the leftmost matches of each base kind, dropping those that fail validation."""
    matches_by_kind = [
        ("email", _EMAIL.finditer(text) if "@" in text else ()),
        (
            "ip",
            (
                match
                for match in _IP.finditer(text)
                if all(map(_is_octet, match[0].split(".")))
            ),
        ),
        (
            "card",
            (
                match
                for match in _CARD.finditer(text)
                if _is_card_number(_DIGIT.findall(match[0]))
            ),
        ),
        (
            "phone",
            (
                match
                for match in _PHONE.finditer(text)
                if 10 <= len(_DIGIT.findall(match[0])) <= 15
            ),
        ),
    ]
    return sorted(
        (
            (*match.span(), kind)
            for kind, matches in matches_by_kind
            for match in matches
        ),
        key=lambda span: span[0],
    )


def find_mentions(text: str) -> Iterator[Span]:
    """Yield the spans from `find_base_spans`, then candidate identifiers (kind `KEY` or None) that overlap none of them."""
    base_spans = find_base_spans(text)
    yield from base_spans
    starts = [span[0] for span in base_spans]
    max_ends = list(accumulate((span[1] for span in base_spans), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if (
            not match["plain"]
            and end - start >= MIN_CANDIDATE_CHARS
            and max_ends[bisect_left(starts, end)] <= start
        ):
            yield start, end, (
                KEY
                if _PREFIXED_KEY.fullmatch(match[0]) or _RANDOM_KEY.fullmatch(match[0])
                else None
            )


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _is_card_number(digits: list[str]) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )
