"""Detect PII in standard formats using regular expressions and validation rules."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def is_ip_address(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers from 0 to 255."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and octet.isdecimal() and int(octet) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    return (
        len(text) >= 12
        and 12 <= len(digits := _digits(text)) <= 19
        and passes_luhn(digits)
    )


# Maps each PII kind to (pattern, validator, required character). The first two patterns also match their leading run
# on its own, which the validator rejects; this keeps the regex engine from retrying at every character of that run.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda m: "@" in m,
        "@",
    ),
    "ip": (re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"), is_ip_address, "."),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card, ""),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda m: 9 <= len(_digits(m)) <= 15,
        "+",
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation. Rejected matches are not searched for shorter ones."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid, required_char) in _RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
