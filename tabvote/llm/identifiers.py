"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

Each kind is matched left to right without overlap. A match that fails validation is discarded
entirely, and its substrings are not retried. Runtime is linear in the length of the text.
"""

import re
import string
from collections.abc import Iterator

from tabvote.llm.spans import Span

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> list[Span]:
    """Return identifier spans, ordered by kind as in ``IDENTIFIER_KINDS``, then by start offset."""
    detectors = (
        ("ip", _DOTTED_NUMBERS, _is_ipv4_address),
        ("card", _SPACED_DIGITS, _is_card_number),
        (
            "phone",
            _INTERNATIONAL_NUMBER,
            lambda number: 9 <= len(_extract_digits(number)) <= 15,
        ),
    )
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backwards from the "@": matching the local part first is quadratic on long words.
    prev_end = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > prev_end and text[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < match.start():
            prev_end = match.end()
            yield Span("email", start, prev_end)


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]+", "", number)


def _is_ipv4_address(dotted: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in dotted.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(luhn_doubled)) % 10 == 0
