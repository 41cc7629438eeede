"""Regex-based PII detection: definite matches identified by format alone, and candidates for the labelers to vote on.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


_DIGIT = re.compile("[0-9]")
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
_TITLES = "Dear Dr Frau Herr Mme Mr Mrs Ms Patient Prof Señor Señora".split()
_NOT_A_TITLE = "".join(f"(?<!{title})" for title in _TITLES)
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# Each PII type has a cheap prefilter that rejects most texts, a pattern and, for definite matches, a validator.
# The email pattern also matches a bare local part, so each run of letters is scanned only once.
_CERTAIN_PATTERNS = {
    "email": (
        re.compile("@"),
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (_DIGIT, re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (_DIGIT, re.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card),
    "phone": (
        _DIGIT,
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
_CANDIDATE_PATTERNS = {
    "masked_email": (
        re.compile(r"at[\])]"),
        re.compile(
            rf"(?<![\w.+-])[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}"
        ),
    ),
    "card_like": (
        _DIGIT,
        re.compile(
            r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{6}[ -][0-9]{5}|(?:[ .-][0-9]{4}){3}))(?![0-9])"
        ),
    ),
    "local_phone": (
        _DIGIT,
        re.compile(
            r"(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ ./-][0-9]{3,4}){2}(?![0-9])"
        ),
    ),
    "national_id": (
        _DIGIT,
        re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
    ),
    "iban": (
        _DIGIT,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    "birth_date": (
        _DIGIT,
        re.compile(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
    ),
    "address": (_DIGIT, re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,3}}\b")),
    "secret": (
        _DIGIT,
        re.compile(
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"
        ),
    ),
    "name": (
        re.compile(""),
        re.compile(rf"{_CAPITALISED}{_NOT_A_TITLE}(?: {_CAPITALISED}){{1,2}}\b"),
    ),
}

CERTAIN_KINDS = tuple(_CERTAIN_PATTERNS)
CANDIDATE_KINDS = tuple(_CANDIDATE_PATTERNS)


def _prefilter_patterns(text: str, patterns: dict[str, tuple]) -> Iterator[tuple]:
    matches = {
        prefilter: prefilter.search(text)
        for prefilter in {entry[0] for entry in patterns.values()}
    }
    return (
        (kind, *rest)
        for kind, (prefilter, *rest) in patterns.items()
        if matches[prefilter]
    )


def find_certain_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, ordered by type and start offset.

    Matches of the same type are leftmost and non-overlapping. A match that fails validation is dropped entirely.
    """
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in _prefilter_patterns(text, _CERTAIN_PATTERNS)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Find spans that loosely match the remaining PII types, ordered by type and start offset."""
    patterns = _prefilter_patterns(text, _CANDIDATE_PATTERNS)
    return [
        Span(kind, *match.span())
        for kind, pattern in patterns
        for match in pattern.finditer(text)
    ]
