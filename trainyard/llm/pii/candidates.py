"""High-recall generators of overlapping PII candidate spans, and the features used to classify them."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator

from trainyard.llm.pii.patterns import Span, extract_digits, is_ip, passes_luhn

# Keywords that often precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email_address": "contact correo courriel email mail mailto reach write",
    "ip_address": "addr address client host ip ipv login server",
    "card_number": "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    "phone_number": "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone",
    "national_id": "security social ssn taxpayer tin",
    "bank_account": "account bank compte cuenta iban konto transfer",
    "secret": "apikey auth bearer clave contraseña key passe passwd password passwort pwd secret token",
}
# Keywords that often precede numbers and codes that are not PII.
NON_PII_KEYWORDS = (
    "build checksum chapter commit count date digest doi hash invoice isbn item md order page part"
    " population price ref release revision section serial sha sku time timestamp total tracking uuid version"
)
CANDIDATE_KINDS = tuple(CONTEXT_KEYWORDS)

_CONTEXT_KEYWORD_SETS = {
    kind: set(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = set(NON_PII_KEYWORDS.split())
_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3

_NUMBER_RUN = re.compile(r"[0-9](?:[0-9]|[ ()./-]{1,3}(?=[0-9]))*+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
# Allowed digit counts per kind, and the maximum number of digit groups in a candidate.
_DIGIT_COUNTS = {
    "phone_number": range(7, 16),
    "national_id": range(9, 10),
    "card_number": range(13, 20),
}
_MAX_GROUPS = 7

_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot | DOT )"
_HOST = rf"[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+)++"
_EMAIL_DOMAIN_PATTERNS = [
    re.compile(at + _HOST) for at in ("@ ?", r"[\[({](?:at|AT)[\])}] ?", " at ", " AT ")
]
_REVERSED_LOCAL_PART = re.compile(r" ?[\w.%+-]+")
_LOCAL_PART_LOOKBACK = 65
_IPV6_GROUPS = re.compile(r":[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){1,6}+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"',;]{6,}+)""")
_LONG_TOKEN = re.compile(r"[A-Z0-9_][A-Za-z0-9_+/-]{11,}+")
_TOKEN_HEAD_CHARS, _LEAST_TOKEN_CHARS = 16, 16

_WORD = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\b\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b"
)
_YEAR = re.compile(r"(?:19|20)\d\d")
# Access key prefixes of widely used services.
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_",
    "xox",
    "eyJ",
)


def generate_candidates(text: str) -> Iterator[Span]:
    for generator in (
        _find_numbers,
        _find_emails,
        _find_ipv6_addresses,
        _find_ibans,
        _find_secrets,
    ):
        yield from generator(text)


def extract_features(text: str, span: Span) -> list[float]:
    """Encode a candidate's kind, format and context as a feature vector."""
    kind_one_hot = [span.kind == kind for kind in CANDIDATE_KINDS]
    return [
        *kind_one_hot,
        *_format_features(span.kind, text[span.start : span.end]),
        *_context_features(text, span),
    ]


def _find_numbers(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups that fits a kind's digit count or the IPv4 format."""
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _DIGIT_GROUP.finditer(text, *run.span())]
        for first_group, (start, _) in enumerate(groups):
            digit_count = 0
            for group_count, (group_start, end) in enumerate(
                groups[first_group : first_group + _MAX_GROUPS], 1
            ):
                digit_count += end - group_start
                prev_char = text[start - 1 : start]
                has_phone_prefix = prev_char == "+" or (
                    prev_char == "(" and ")" in text[start:end]
                )
                for kind, allowed_counts in _DIGIT_COUNTS.items():
                    if digit_count in allowed_counts:
                        yield Span(
                            kind,
                            start - (has_phone_prefix and kind == "phone_number"),
                            end,
                        )
                if (
                    group_count == 4
                    and end - start == digit_count + 3
                    and text.count(".", start, end) == 3
                ):
                    yield Span("ip_address", start, end)


def _find_emails(text: str) -> Iterator[Span]:
    for pattern in _EMAIL_DOMAIN_PATTERNS:
        for domain in pattern.finditer(text):
            if local_part := _REVERSED_LOCAL_PART.match(
                _text_before(text, domain.start(), _LOCAL_PART_LOOKBACK)[::-1]
            ):
                yield Span(
                    "email_address", domain.start() - local_part.end(), domain.end()
                )


def _find_ipv6_addresses(text: str) -> Iterator[Span]:
    for match in _IPV6_GROUPS.finditer(text):
        prefix = _text_before(text, match.start(), 4)
        start = (
            match.start() - len(prefix) + len(prefix.rstrip("0123456789ABCDEFabcdef"))
        )
        yield Span("ip_address", start, match.end())


def _find_ibans(text: str) -> Iterator[Span]:
    """Yield IBAN candidates, which may end at any space because unrelated digits can follow."""
    for match in _IBAN.finditer(text):
        for length in range(15, len(match[0]) + 1):
            if match[0][length : length + 1] in ("", " "):
                yield Span("bank_account", match.start(), match.start() + length)


def _find_secrets(text: str) -> Iterator[Span]:
    """Find assigned values, and long tokens that are not just a capitalised word."""
    offsets = {
        (match.start(1), match.start(1) + len(match[1].rstrip(".)")))
        for match in _ASSIGNED_VALUE.finditer(text)
    }
    for match in _LONG_TOKEN.finditer(text):
        if not (match[0].isalpha() and match[0].istitle()):
            prefix = _text_before(text, match.start(), _TOKEN_HEAD_CHARS)
            start = (
                match.start()
                - len(prefix)
                + len(prefix.rstrip("abcdefghijklmnopqrstuvwxyz-"))
            )
            if match.end() - start >= _LEAST_TOKEN_CHARS:
                offsets.add((start, match.end()))
    return (Span("secret", start, end) for start, end in sorted(offsets) if start < end)


def _text_before(text: str, position: int, length: int) -> str:
    return text[max(position - length, 0) : position]


def _format_features(kind: str, value: str) -> list[float]:
    groups = _DIGIT_GROUP.findall(value)
    group_sizes = [len(group) for group in groups] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        sum(group_sizes),
        len(groups),
        group_sizes[0],
        group_sizes[len(group_sizes) // 2],
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        int(groups[0][0]) if groups else -1,
        sum(group_sizes) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        *map(value.count, " .-/:()[@_"),
        value.lower().count("dot"),
        value.startswith("+"),
        value.startswith(_KEY_PREFIXES),
        bool(_DATE.search(value)),
        sum(bool(_YEAR.fullmatch(group)) for group in groups),
        _is_well_formed(kind, value),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's checksum or syntax check, or False if there is none."""
    if kind == "card_number":
        return passes_luhn(extract_digits(value))
    if kind == "bank_account":
        return iban_checksum(value.replace(" ", "")) == 1
    if kind == "ip_address" and ":" in value:
        try:
            return int(ipaddress.IPv6Address(value)) > 1
        except ValueError:
            return False
    return kind == "ip_address" and is_ip(value)


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _context_features(text: str, span: Span) -> list[float]:
    left_context = _text_before(text, span.start, _CONTEXT_CHARS)
    # A context keyword applies only to the first number that follows it.
    clause = re.split(r"[\n.;] |\n|[0-9]{4}", left_context)[-1]
    words = set(_WORD.findall(clause.lower())[-_CONTEXT_WORDS:])
    adjacent_chars = left_context[-2:].rjust(2, "\n") + text[
        span.end : span.end + 2
    ].ljust(2, "\n")
    return [
        bool(words & _CONTEXT_KEYWORD_SETS[span.kind]),
        any(
            words & keywords
            for kind, keywords in _CONTEXT_KEYWORD_SETS.items()
            if kind != span.kind
        ),
        bool(words & _NON_PII_KEYWORD_SET),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        *map(_character_class, adjacent_chars),
    ]


def _character_class(character: str) -> int:
    """Rank a character from 0 (a clear delimiter) to 5 (a clear continuation of the value)."""
    if character.isalnum():
        return 5 if character.isdigit() else 4
    return (
        0
        if character.isspace()
        else 3 if character in "-/+_(" else 2 if character in ".:" else 1
    )
