"""Strict PII matching, candidate span generation and feature extraction for span classification.

All scans run in linear time, so pathological input cannot stall a task.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from starloom.llm.boosting import NUM_BINS

STRICT_KINDS = EMAIL, IP, CARD, PHONE = ("email", "ip", "card", "phone")
IBAN, SSN = "iban", "ssn"
KINDS = (*STRICT_KINDS, IBAN, SSN)


class Span(NamedTuple):
    """A PII span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


_LOCAL_PART_CHARACTERS = frozenset(f"{string.ascii_letters}{string.digits}._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBERS = re.compile(r"[0-9][0-9 ()./-]*")
_DIGITS = re.compile(r"[0-9]+")
_IBAN_PATTERN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_WORD_END = re.compile(r"\w\b")
_COLON_RUN = re.compile(r":[0-9A-Fa-f]*+:[0-9A-Fa-f:]*+")
_HEX_BEFORE = re.compile(r"[0-9A-Fa-f]{0,4}\Z")
_AT = re.compile(r"[@\[({ ](?:(?<=@)|(?<=[\[({])(?i:at)[\])}]|(?<= )(?i:at) )")
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_NAME_BEFORE = re.compile(
    rf"(?<![\w%+-])[\w%+-]++(?:{_DOT}[\w%+-]++){{0,3}} ?\Z", re.IGNORECASE
)
_HOST_AFTER = re.compile(
    rf" ?[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}", re.IGNORECASE
)
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])\d\d?\1\d\d?\b|\b\d\d?([./-])\d\d?\2(?:19|20)\d\d"
)
_WORD = re.compile(r"[^\W\d_]+")

_MAX_DIGIT_GROUPS = 7
_CONTEXT_CHARS = 40
# Context keywords for each PII kind in English, German, French and Spanish, followed by keywords
# that indicate non-PII numbers.
_CONTEXT_KEYWORDS = (
    {"email", "mail", "mailto", "write", "contact", "courriel", "correo", "kontakt"},
    {"ip", "address", "host", "server", "client", "adresse", "dirección"},
    {
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    },
    {
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
        "móvil",
    },
    {"iban", "account", "bank", "konto", "compte", "cuenta"},
    {"ssn", "social", "security", "taxpayer"},
    {
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "ref",
        "id",
        "version",
        "total",
        "scores",
    },
)
# The most common top-level domains.
_TOP_LEVEL_DOMAINS = {
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "info",
    "uk",
    "de",
    "fr",
    "es",
    "it",
    "nl",
}


def may_contain_pii(text: str) -> bool:
    """Cheap prefilter that never rejects text containing a strict or candidate span."""
    return (
        any(digit in text for digit in string.digits)
        or ":" in text
        or _may_contain_email(text)
    )


def find_strict_spans(text: str) -> list[Span]:
    """Return unambiguous PII spans: the leftmost matches of each kind that pass validation."""
    spans = list(_find_strict_emails(text))
    for number_match in _NUMBERS.finditer(text):
        search_args = text, max(number_match.start() - 1, 0), number_match.end()
        for kind, pattern, is_valid in (
            (IP, _DOTTED_QUAD, _is_ipv4),
            (CARD, _DIGIT_RUN, _is_card),
            (
                PHONE,
                _INTERNATIONAL_PHONE,
                lambda value: 9 <= len(_extract_digits(value)) <= 15,
            ),
        ):
            spans += [
                Span(kind, *m.span())
                for m in pattern.finditer(*search_args)
                if is_valid(m[0])
            ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield overlapping candidates: obfuscated emails, IPv6, IBANs and runs of digit groups."""
    for at_match in _AT.finditer(text) if _may_contain_email(text) else ():
        if host := _HOST_AFTER.match(text, at_match.end()):
            if local_part := _NAME_BEFORE.search(
                text, max(at_match.start() - 80, 0), at_match.start()
            ):
                yield Span(EMAIL, local_part.start(), host.end())
    for colon_match in _COLON_RUN.finditer(text):
        if 4 <= len(colon_match[0]) <= 40:
            prefix = _HEX_BEFORE.search(
                text, max(colon_match.start() - 4, 0), colon_match.start()
            )
            yield Span(IP, prefix.start(), colon_match.end())
    for number_match in _NUMBERS.finditer(text):
        if iban_match := _IBAN_PATTERN.match(text, max(number_match.start() - 2, 0)):
            for word_end in _WORD_END.finditer(
                text, iban_match.start() + 14, iban_match.end()
            ):
                yield Span(IBAN, iban_match.start(), word_end.end())
        if len(number_match[0]) >= 7:
            yield from _find_number_spans(text, *number_match.span())


def features(text: str, span: Span) -> list[int]:
    """Return ``FEATURE_COUNT`` format and context features for a span, each below ``NUM_BINS``."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    group_sizes = list(map(len, groups))
    digits = "".join(groups)
    words_before = _WORD.findall(before.lower())[::-1]
    span_words = _WORD.findall(value.lower())
    numbers_before = _DIGITS.findall(before)
    numbers_after = _DIGITS.findall(after)
    has_digit_before = before.rstrip(" ()./-:,")[-1:].isdigit()
    has_digit_after = after.lstrip(" ()./-:,")[:1].isdigit()
    raw_features = [
        KINDS.index(kind),
        len(value),
        len(digits),
        len(groups),
        group_sizes[0],
        group_sizes[-1],
        group_sizes[len(group_sizes) // 2 - 1],
        min(group_sizes),
        max(group_sizes),
        int(digits[:1] or 0),
        passes_luhn(digits),
        *map(value.count, " -./:@+"),
        value.count("(") + value.count("[") + value.count("{"),
        value.count("(") == value.count(")"),
        _DATE.search(value) is not None,
        (kind == IP and _is_ipv6(value))
        or (kind == IBAN and iban_checksum(value) == 1),
        span_words.count("dot"),
        bool(span_words) and span_words[-1] in _TOP_LEVEL_DOMAINS,
        _adjacency_score(before[:-3:-1]),
        _adjacency_score(after[:2]),
        len(numbers_before[-1]) if has_digit_before and numbers_before else 0,
        len(numbers_after[0]) if has_digit_after and numbers_after else 0,
        len(numbers_before) + len(numbers_after),
        *[
            next(
                (i for i, word in enumerate(words_before) if word in keywords), NUM_BINS
            )
            for keywords in _CONTEXT_KEYWORDS
        ],
    ]
    return [min(int(feature), NUM_BINS - 1) for feature in raw_features]


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_checksum(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    characters = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in characters[4:] + characters[:4])) % 97


def _may_contain_email(text: str) -> bool:
    return "@" in text or re.search(r"\.\w", text) is not None or "dot" in text.lower()


def _find_strict_emails(text: str) -> Iterator[Span]:
    """Find emails domain first, since searching for the local part would rescan every long word."""
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARACTERS:
            start -= 1
        if start < domain.start():
            yield Span(EMAIL, start, domain.end())
            prev_end = domain.end()


def _find_number_spans(text: str, start: int, end: int) -> Iterator[Span]:
    window: list[tuple[int, int]] = []
    total_digits = 0
    for group in _DIGITS.finditer(text, start, end):
        window = [*window[1 - _MAX_DIGIT_GROUPS :], (group.start(), total_digits)]
        total_digits += len(group[0])
        for span_start, digits_before in window:
            num_digits = total_digits - digits_before
            if 13 <= num_digits <= 19:
                yield Span(CARD, span_start, group.end())
            if 7 <= num_digits <= 15:
                has_prefix = text[span_start - 1 : span_start] in ("+", "(")
                yield Span(PHONE, span_start - has_prefix, group.end())
            if num_digits == 9:
                yield Span(SSN, span_start, group.end())


def _adjacency_score(characters: str) -> int:
    """Score how strongly two adjacent characters (nearest first) attach a span to nearby text."""
    if not characters.strip() or characters[0].isspace():
        return int(characters[1:].isdigit())
    if characters[0].isalnum():
        return 6
    if characters[0] in "$€£#=+":
        return 5
    return 2 + characters[1:].isalnum() + characters[1:].isdigit()


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


FEATURE_COUNT = len(features("", Span(EMAIL, 0, 0)))
