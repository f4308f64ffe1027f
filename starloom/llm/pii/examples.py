"""Annotated training sentences for the default model. All names, addresses and numbers are synthetic.

They mix loosely formatted PII with hard negatives: numbers and addresses that only resemble PII. If you have your own
annotated texts, train on those instead.
"""

from __future__ import annotations

import random
import re

# Format placeholders: # is any digit, N a digit from 2 to 9, H a hex digit, W a word, and L a Luhn check digit.
_PII_FORMATS = {
    "email": (
        "W.W@W.com|W##@W.W.org|W [at] W [dot] com|W.W(at)W.de|W[at]W[.]net|W at W dot com|W_W AT W DOT org|W @ W.fr"
        "|W (at) W (dot) W (dot) es|W#@W dot com"
    ),
    "ip": (
        "1##.N#.#.1##|N#.1##.N#.N#|N#[.]1##[.]#[.]N#|1##.N#.1##[.]N#|N# dot 1## dot # dot N#|2HHH:HHH::HHHH"
        "|2HHH:HHHH:HHH:H:HHHH:HHHH:HH:HHHH|fe80::HHHH:HHHH:HHHH:HHHH|2HHH:HHHH:HHHH::H"
    ),
    "card": (
        "4##############L|5### #### #### ###L|4###-####-####-###L|4###.####.####.###L|37## ###### ####L"
        "|4###########L|6###############L|5##############L"
    ),
    "phone": (
        "(N##) N##-####|N##-N##-####|N##.N##.####|N## N## ####|+1 (N##) N##-####|+N# N# ########|0N# #######"
        "|0N ## ## ## ##|0N.##.##.##.##|0N# #### ####|(0N#) ### ## ##|1-N##-N##-####|+N##########"
    ),
}
_NON_PII_FORMATS = (
    "20##-0N-1#|1#.0N.20##|20##-0N-1# 1#:3#:4#|1#:2#:3#|19##-20##|N ### ###|N#.###.###|N## ### ###|N ### ### ###"
    "|N.######|N####.##|N#.#####|978-N-##-######-#|978##########|1############|################|#### #### #### ####"
    "|HH:HH:HH:HH:HH:HH|HH::HH|::|N#:N#:N#|N.###.3##.N###|N##.4##.N.7##|N# N# N# N# N#|#####-####|N###### ##"
    "|W@N.##.#|W at N.##|W @ N#.##|19## 19## 20## 20##|N######|N#######|N##########|N##-###|N# ### N#"
)
# These formats count as PII only when preceded by a PII keyword.
_AMBIGUOUS_FORMATS = {
    "phone": "N##N######|N##-####|N## ### ###|N#######",
    "email": "W at W.com|W at W.org",
}

_PII_PREFIXES = {
    "email": "Email:|write to|my e-mail is|Contact|Kontakt:|courriel :|correo",
    "ip": "IP|login from|client|host address|IPv6:|Adresse",
    "card": "card|Visa|paid with|card number:|Karte|carte n°|tarjeta",
    "phone": "Phone:|call me on|Tel.|mobile|Fax:|reach me at|Telefon|téléphone :|móvil",
}
_NON_PII_PREFIXES = "order|Invoice no|SKU|serial|version|build|id|total|visit|Rechnung|commande|pedido|#|$"
_NON_PII_SUFFIXES = "USD|bytes|units|views|people|km"
_WORDS = "the a of and see new from here lorem ipsum anna jon mira info team example shop river und der les con para"


def generate_annotated_sentences(
    count: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate sentences annotated with (kind, start, end) PII spans. About half contain no PII."""
    rng, words = random.Random(seed), _WORDS.split()

    def pick(choices: str) -> str:
        return rng.choice(choices.split("|"))

    def fill_template(template: str) -> str:
        choices = {
            "#": "0123456789",
            "N": "23456789",
            "H": "0123456789abcdef",
            "W": words,
        }
        value = re.sub("[#NHW]", lambda match: rng.choice(choices[match[0]]), template)
        return value.replace("L", _luhn_check_digit(value))

    def sample_words() -> list[str]:
        return rng.choices(words, k=rng.randrange(7))

    sentences = []
    for _ in range(count):
        is_pii = rng.random() < 0.5
        is_ambiguous = rng.random() < 0.15
        has_prefix = rng.random() < 0.4
        kind = rng.choice(list(_AMBIGUOUS_FORMATS if is_ambiguous else _PII_FORMATS))
        unambiguous_formats = _PII_FORMATS[kind] if is_pii else _NON_PII_FORMATS
        formats = _AMBIGUOUS_FORMATS[kind] if is_ambiguous else unambiguous_formats
        before, value, after = (
            sample_words(),
            fill_template(pick(formats)),
            sample_words(),
        )
        if is_pii and (has_prefix or is_ambiguous):
            before.append(pick(_PII_PREFIXES[kind]))
        elif has_prefix:
            before.append(pick(_NON_PII_PREFIXES))
        elif not is_pii and rng.random() < 0.2:
            after.insert(0, pick(_NON_PII_SUFFIXES))
        start = len(" ".join([*before, ""]))
        sentences.append(
            (
                " ".join([*before, value, *after]),
                [(kind, start, start + len(value))] * is_pii,
            )
        )
    return sentences


def _luhn_check_digit(value: str) -> str:
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", value))]
    return str(
        -sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
        % 10
    )
