"""Regex detection of structured PII: email addresses, IP addresses, card numbers and phone numbers.

Every search runs in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Prefilter: every IP, card or phone match lies within one of these runs.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][\x20().+0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``KINDS`` order, with custom kinds last."""
    return sorted(
        spans, key=lambda span: (span.start, (*KINDS, span.kind).index(span.kind))
    )


def find_pattern_spans(text: str, check_luhn: bool = True) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation. Substrings of rejected matches aren't retried."""
    spans = list(_find_emails(text))
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for match in _IP_PATTERN.finditer(text, *numeric_run.span()):
            if all(float(octet) <= 255 for octet in match[0].split(".")):
                spans.append(Span("ip", *match.span()))
        for match in _CARD_PATTERN.finditer(text, *numeric_run.span()):
            digits = _extract_digits(match[0])
            if 12 <= len(digits) <= 19 and (not check_luhn or _passes_luhn(digits)):
                spans.append(Span("card", *match.span()))
        for match in _PHONE_PATTERN.finditer(text, *numeric_run.span()):
            if 9 <= len(_extract_digits(match[0])) <= 15:
                spans.append(Span("phone", *match.span()))
    return sort_spans(spans)


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching the domain, then scanning backward for the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(number: str) -> list[int]:
    return [int(char) for char in number if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
