"""Regex detection of fixed-format PII. Each type is matched independently, left to right and without overlaps.

A match that fails validation is dropped without trying a shorter one. Every search is linear in the text length.
"""

import re
from collections.abc import Iterator

PII_TYPES = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(pii_type, start, end)`` for each match, ordered by ``PII_TYPES`` and then by position."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    if any(digit in text for digit in "0123456789"):
        for pii_type, pattern, is_valid in (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ):
            spans += [
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Scanning backwards from ``@`` avoids retrying the match at every letter of a long word."""
    cursor = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
