"""Detect identifiers in a text by their format, and find candidate tokens that may be other identifiers.

Every search runs in linear time for any input. Offsets are in code points, and the end offset is exclusive.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KEY_KIND = "key"

MIN_CANDIDATE_LENGTH = 6

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Published access key formats: AWS key ids, GitHub tokens and Slack tokens.
_KNOWN_KEY = re.compile(
    r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|xox[abpr]-[0-9A-Za-z-]{10,}"
)
_LETTER_BEFORE_DIGIT = re.compile(r"[A-Za-z][0-9]")

# A candidate's allowed characters, and its suffix from the first digit or @. Spaces may separate digit groups.
_CANDIDATE_CHARACTERS = _MAILBOX_CHARACTERS + "/"
_CANDIDATE_TAIL = re.compile(r"[0-9@](?:[A-Za-z0-9._%+/@-]|(?<=[0-9]) (?=[0-9]))*+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str | None


def find_base_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, ordered by start and then kind.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is not retried with
    a shorter span. Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, excluded: list[Span]) -> Iterator[Span]:
    """Yield spans of tokens that contain a digit or @ and do not overlap any span in ``excluded``.

    ``excluded`` must be sorted by start. Only tokens in a known access key format are assigned a kind.
    """
    starts = [span.start for span in excluded]
    max_ends = [0, *accumulate((span.end for span in excluded), max)]
    prev_end = 0
    for match in _CANDIDATE_TAIL.finditer(text):
        start = prev_end + len(
            text[prev_end : match.start()].rstrip(_CANDIDATE_CHARACTERS)
        )
        end = match.start() + len(match[0].rstrip("._%+/-"))
        prev_end = match.end()
        if (
            end - start >= MIN_CANDIDATE_LENGTH
            and max_ends[bisect_left(starts, end)] <= start
        ):
            yield Span(
                start, end, KEY_KIND if _KNOWN_KEY.fullmatch(text, start, end) else None
            )


def looks_random(token: str) -> bool:
    """Return whether letters and digits alternate as in a generated key. Not conclusive: checksums also match."""
    return (
        len(token) >= 16
        and token.isalnum()
        and len(_LETTER_BEFORE_DIGIT.findall(token)) >= 4
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and scanning backward, since a forward search is quadratic on long words."""
    min_start = 0
    for match in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < match.start():
            yield Span(start, match.end(), "email")
        min_start = match.end() if start < match.start() else match.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
