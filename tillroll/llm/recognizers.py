"""Rule-based recognizers for personal data (PII) that run in time linear in the text length."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the start of a digit run gives the same matches and avoids rescanning long runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pii_spans(text: str) -> list[Span]:
    """Return (kind, start, end) spans sorted by start, then in the order of :data:`KINDS`.

    Offsets are in code points, end exclusive. For each kind, the leftmost non-overlapping matches
    are found and invalid ones are dropped: IP octets must be at most 255, card numbers need 12 to
    19 digits and a valid Luhn checksum, and phone numbers need 9 to 15 digits.
    """
    spans = [("email", *span) for span in _find_email_spans(text)]
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and extending left, to avoid testing every word."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
