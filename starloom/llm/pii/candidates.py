"""Candidate PII spans and the features used to classify them, implemented entirely as built-in Spark expressions.

No pattern backtracks across more than one match or recurses per repetition, so runtime stays linear in text length,
even for pathological input such as a megabyte of digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.arrays import let, running_totals

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
_ALONE_BEFORE = "(?<![0-9A-Za-z])"
_ALONE_AFTER = "(?![0-9A-Za-z])"

# Context keywords that precede each kind of PII, or non-PII numbers, in English, German, French and Spanish.
_PII_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login|adresse|dirección",
    "card": "card|visa|mastercard|amex|paid|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|contact|reach|telefon|handy|téléphone|portable|teléfono|móvil",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|sku|serial|version|build|id|total|date|time|visit|rechnung|commande|pedido"
_UNITS = "%|€|usd|eur|kg|km|ms|bytes|units|views|people"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in `value` pass the Luhn checksum used by payment cards."""

    def weight_digit(char: Column, i: Column) -> Column:
        product = (F.ascii(char) - ord("0")) * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


@dataclass(frozen=True)
class CandidateGenerator:
    """Defines candidates as the leftmost non-overlapping matches of `pattern`. `trigger` is a prefilter regex."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)


# Strict formats with validation checks. Their matches count as PII regardless of context.
VALIDATED_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(_IPV4),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(14, 19)
        & passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)

# Loose formats: obfuscated email addresses, defanged IPv4, IPv6, grouped or short card numbers, and phone numbers
# without a country code. These overlap each other and also match dates, prices and code.
_DOT = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?| dot )"
_AT_DOMAIN = (
    rf"(?: ?@ ?| ?[\[(]at[\])] ?| at ){_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++"
)
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        f"(?i){_AT_DOMAIN}",
        f"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT_DOMAIN}",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        rf"{_ALONE_BEFORE}[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}{_ALONE_AFTER}",
    ),
    CandidateGenerator(
        "ip",
        ":",
        "(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:])",
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        rf"{_ALONE_BEFORE}(?:[0-9]{{13,19}}|[0-9]{{4}}([ .-])(?:[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}})\1[0-9]{{4,5}})"
        + _ALONE_AFTER,
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        rf"{_ALONE_BEFORE}(?=[+(0-9][ ().0-9-]{{6}})(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{1,5}}\)[ .-]?)?"
        rf"[0-9]{{1,15}}(?:[ .-][0-9]{{2,8}}){{0,4}}{_ALONE_AFTER}",
    ),
)


def find_candidate_spans(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return spans with `kind`, `start`, exclusive `end` (in code points), `value`, and `before`/`after` context."""
    return F.flatten(
        F.array_compact(
            F.array(*(_find_matches(text, generator) for generator in generators))
        )
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's spans. Spark omits match offsets, so they are derived from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        ends = running_totals(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.filter(
            F.transform(ends, to_span), lambda span: generator.check(span.value)
        )

    def build_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, generator.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        )

    return F.when(
        text.rlike(generator.trigger),
        let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_if_matched),
    )


def _regex_count_feature(pattern: str) -> Callable[[Column], Column]:
    return lambda span: F.regexp_count(span.value, F.lit(pattern))


def _regex_match_feature(field: str, pattern: str) -> Callable[[Column], Column]:
    return lambda span: span[field].rlike(pattern)


def _has_pii_keyword(span: Column) -> Column:
    checks = (
        F.when(span.kind == kind, span.before.rlike(rf"(?iU)\b(?:{keywords})\b"))
        for kind, keywords in _PII_KEYWORDS.items()
    )
    return F.coalesce(*checks)


FEATURES: dict[str, Callable[[Column], Column]] = {
    "kind": lambda span: F.array_position(F.lit(list(KINDS)), span.kind),
    "length": lambda span: F.length(span.value),
    "digits": _regex_count_feature("[0-9]"),
    "letters": _regex_count_feature("[A-Za-z]"),
    "groups": _regex_count_feature("[0-9A-Za-z]+"),
    "spaces": _regex_count_feature(" "),
    "dots": _regex_count_feature(r"\."),
    "dashes": _regex_count_feature("-"),
    "colons": _regex_count_feature(":"),
    "brackets": _regex_count_feature(r"[\[(]"),
    "first_group": lambda span: F.length(
        F.regexp_extract(span.value, "[0-9A-Za-z]+", 0)
    ),
    "last_group": lambda span: F.length(
        F.regexp_extract(F.reverse(span.value), "[0-9A-Za-z]+", 0)
    ),
    "dial_prefix": _regex_match_feature("value", r"^\(?[+0]"),
    "issuer_prefix": _regex_match_feature("value", "^[3-6]"),
    "luhn": lambda span: (span.kind == "card") & passes_luhn(span.value),
    "octets": _regex_match_feature("value", rf"^{_OCTET}(?:{_DOT}{_OCTET}){{3}}$"),
    "has_year": _regex_match_feature(
        "value",
        "^(?:19|20)[0-9]{2}[^0-9]|^[0-9]{1,2}[^0-9][0-9]{2}[^0-9](?:19|20)[0-9]{2}",
    ),
    "in_thousands": _regex_match_feature("value", "^[0-9]{1,3}(?:[ .][0-9]{3})++$"),
    "ends_in_domain": _regex_match_feature("value", "[^0-9A-Za-z-][A-Za-z]{2,7}$"),
    "announced": _has_pii_keyword,
    "announced_as_other": _regex_match_feature(
        "before", rf"(?iU)\b(?:{_NON_PII_KEYWORDS})\b[^.]*$|[#$€£=/] ?$"
    ),
    "followed_by_unit": _regex_match_feature("after", f"(?i)^ ?(?:{_UNITS})"),
}


def features(span: Column) -> Column:
    """Evaluate FEATURES for one candidate span, returning an array of doubles."""
    return F.array(*(feature(span).cast("double") for feature in FEATURES.values()))
