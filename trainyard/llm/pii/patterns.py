"""Fixed patterns whose matches are always treated as PII, regardless of model scores.

Matches are leftmost and non-overlapping within a kind. A match that fails validation is dropped
without retrying its substrings. Every search runs in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    probability: float = 1.0


def find_base_spans(text: str) -> list[Span]:
    """Return the fixed-pattern matches in ``BASE_KINDS`` order, then by position."""
    spans = list(_find_email_spans(text))
    rules = (
        ("ip", _IP, is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(value: str) -> str:
    return _NON_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part to avoid a match attempt at every character."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1
