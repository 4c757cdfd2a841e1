"""Regex patterns for standard PII formats, and the validation applied to detected spans."""

from __future__ import annotations

import ipaddress
import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# A match only counts if group 1 is set. The email and IP patterns also consume non-matching runs, since
# no later position in such a run could match. This keeps the search linear on long runs.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_DIGIT = re.compile("[0-9]")
_OBFUSCATED_EMAIL = re.compile(
    r"\w.*(?:@|\Wat\W).*\w.*(?:\.|\Wdot\W)\W*\w", re.IGNORECASE | re.DOTALL
)
_MAX_SPAN_LENGTH = 320


class Span(NamedTuple):
    """A PII span of one ``kind``, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches for each kind, dropping those that fail validation."""
    candidate_kinds = (KINDS[:1] if "@" in text else ()) + (
        KINDS[1:] if _DIGIT.search(text) else ()
    )
    return [
        Span(kind, *match.span())
        for kind in candidate_kinds
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and (kind == "email" or _is_valid_match(kind, match[0]))
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value``, in any format, could be PII of this kind. Kinds with no validation always pass."""
    if kind not in KINDS:
        return True
    if len(value) > _MAX_SPAN_LENGTH:
        return False
    if kind == "email":
        return bool(
            re.search(r"@|\Wdot\W|[(\[]at", value, re.IGNORECASE)
            and _OBFUSCATED_EMAIL.match(value)
        )
    if kind == "ip" and ":" in value:
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    return _is_valid_match(kind, value)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid payment card number."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _is_valid_match(kind: str, value: str) -> bool:
    digit_groups = re.findall("[0-9]+", value)
    digits = "".join(digit_groups)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            not octet[:-3].strip("0") and int(octet[-3:]) <= 255
            for octet in digit_groups
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 9 <= len(digits) <= 15
