"""Detect email addresses, IP addresses, card numbers and phone numbers in linear time.

Matches of each kind are leftmost and non-overlapping; matches that fail validation are dropped.
"""

import re
import string
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the first digit of a number gives the same matches without retrying at later digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, canonical value) in ``IDENTIFIER_KINDS`` order, then by start."""
    for start, end in _find_emails(text):
        yield "email", start, end, text[start:end].lower()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span(), digits
    for match in _PHONE.finditer(text):
        if 9 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 15:
            yield "phone", *match.span(), digits


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backward from each domain to avoid rescanning long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        at_pos, end = domain.span()
        start = min_start + len(text[min_start:at_pos].rstrip(_LOCAL_PART))
        min_start = end if start < at_pos else at_pos
        if start < at_pos:
            yield start, end


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
