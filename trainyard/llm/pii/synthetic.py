"""Synthetic labeled text generated from templates, for training a PII detector without annotated data.

All values are randomly generated, not taken from real people. PII is mixed with hard negatives such
as dates, order numbers and commit hashes, with and without a preceding context keyword.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from trainyard.llm.batches import map_rows
from trainyard.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_checksum,
)
from trainyard.llm.pii.patterns import extract_digits, passes_luhn

# Each wildcard in a format expands to a random character from its set; "~" expands to a random word.
_WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "&": "0123456789abcdef",
}

# Formats that are PII in any context, separated by "|".
_UNAMBIGUOUS_PII_FORMATS = {
    "email_address": "~@~.com|~.~@~.~.org|~.##@~#.~.com|~ [at] ~ [dot] com|~(at)~(dot)de|~[at]~.net"
    "|~.~ (at) ~.fr|~ at ~ dot com|~## AT ~ DOT org|~ @ ~.es|~é~@~.fr",
    "ip_address": "1##.%#.#.1##|%#.1##.%#.%#|%#.%#.1##.#|2001:&&&:&&&&::&&&&|fe80::&&&&:&&&:&&&&:&&&&"
    "|2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
    "card_number": "4###############|5###############|4### #### #### ####|5###-####-####-####"
    "|37## ###### #####|34#############|4###.####.####.####|6011 #### #### ####",
    "phone_number": "+1 (%##) %##-####|+1-%##-%##-####|(%##) %##-####|%##-%##-####|%##.%##.####"
    "|+44 %# #### ####|+49 %# #######|+33 % ## ## ## ##|0% ## ## ## ##|0%# #### ####|0%##/#######"
    "|+%##########|1-%##-%##-####",
    "national_id": "%##-##-####|1##-##-####|0##-##-####",
    "bank_account": "DE00 #### #### #### #### ##|DE00##################|GB00 ^^^^ #### #### #### ##"
    "|FR00 #### #### #### #### #### ###|ES00####################|NL00^^^^##########",
    "secret": f"AKIA{'^' * 16}|ASIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}|sk_live_{'*' * 24}|AIza{'*' * 35}",
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_PII_FORMATS = {
    "ip_address": "%.#.#.#",
    "phone_number": "%#########|%##-####|%## ### ###",
    "national_id": "%########|%## ## ####",
    "secret": f"{'&' * 18}|{'&' * 32}|{'&' * 40}|{'&' * 64}|{'*' * 10}|{'*' * 24}|~~##!|~~####",
}
# Formats that are never PII.
_NON_PII_FORMATS = (
    "20##-0%-1#|1#.0%.19##|0%/2#/20##|20##-0%-2# 1#:3#:4#|1#:2#:5#|19##-20##|19## 19## 20##|%#.###.###"
    "|% ### ###|%######.##|%#.######|-%#.###### %#.######|978-#-####-####-#|978##########|1#########"
    "|1############|%######|%#######|%###############|%#################"
    "|%## %# %### % %# %##|% % %# %# % %# %#"
    "|%#.# %#.# %.## %#.#|%##-%##|%.##.####.###|%.#.##|%##.%##.%##.9##|%####-####|(20##) %##-%##|%#### %####"
    "|&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&|https://~.com/~/%####|https://~.org/~-~-20##/~|~ at ~.com"
    "|~=~~|~: ~~|~::~~|~_~_~_~#|^^^^^_^^^^^^_^^^^^^|MAXIMUMTEMPERATURE|Get~By~And~|XY## #### #### ####"
    '|~@%.#.#|~ = "~_~"|%#:%#:%#|10.####/~.20##.#####'
)


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans`` in the schema ``detector.fit_detector`` expects."""

    def generate_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            generate_synthetic_example(Random(f"{seed} {row['id']}")) for row in rows
        )

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return map_rows(spark.range(num_rows), generate_partition, schema)


def generate_synthetic_example(rng: Random) -> dict:
    text = _generate_filler(rng) * (rng.random() < 0.9)
    spans = []
    for _ in range(rng.randint(1, 3)):
        kind, prefix, value = (
            _generate_pii(rng) if rng.random() < 0.55 else _generate_non_pii(rng)
        )
        text += prefix
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += (
            value
            + prefix[-1:] * prefix.endswith('"')
            + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
        )
        # Sometimes omit the filler to produce adjacent values, which the fixed patterns get wrong.
        text += _generate_filler(rng) * (rng.random() < 0.75)
    return {"text": text.rstrip(), "spans": spans}


def _generate_pii(rng: Random) -> tuple[str, str, str]:
    kind = rng.choice(list(_UNAMBIGUOUS_PII_FORMATS))
    needs_cue = kind in _AMBIGUOUS_PII_FORMATS and rng.random() < (
        0.6 if kind == "secret" else 0.2
    )
    value = _fill_random_format(
        (_AMBIGUOUS_PII_FORMATS if needs_cue else _UNAMBIGUOUS_PII_FORMATS)[kind], rng
    )
    if kind == "card_number":
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    if kind == "bank_account":
        value = f"{value[:2]}{98 - iban_checksum(value.replace(' ', '')):02}{value[4:]}"
    has_cue = needs_cue or rng.random() < 0.3
    return (
        kind,
        _generate_cue(CONTEXT_KEYWORDS[kind], rng, assigns=kind == "secret") * has_cue,
        value,
    )


def _generate_non_pii(rng: Random) -> tuple[None, str, str]:
    formats = (
        _NON_PII_FORMATS
        if rng.random() < 0.75
        else "|".join(_AMBIGUOUS_PII_FORMATS.values())
    )
    cue = _generate_cue(
        rng.choice([NON_PII_KEYWORDS, _generate_word(rng)]),
        rng,
        assigns=rng.random() < 0.4,
    )
    return None, cue * (rng.random() < 0.6), _fill_random_format(formats, rng)


def _generate_cue(keywords: str, rng: Random, assigns: bool) -> str:
    keyword = rng.choice([str.lower, str.lower, str.title, str.upper])(
        rng.choice(keywords.split())
    )
    return keyword + rng.choice(
        ["=", " = ", ": ", ' = "', ': "'] if assigns else [" ", " ", ": ", " is "]
    )


def _fill_random_format(formats: str, rng: Random) -> str:
    template = rng.choice(formats.split("|"))
    parts = (
        _generate_word(rng) if char == "~" else rng.choice(_WILDCARDS.get(char, char))
        for char in template
    )
    return "".join(parts)


def _generate_word(rng: Random) -> str:
    syllables = (rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(4))
    return "".join(syllables)[: rng.randint(2, 8)]


def _generate_filler(rng: Random) -> str:
    return "".join(f"{_generate_word(rng)} " for _ in range(rng.randint(1, 5)))
