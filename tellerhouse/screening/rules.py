"""Fraud report rules. They check only the card owner, not the transaction amount or result."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_PASSPORT = 1
BAD_ACCOUNT = 2
CITY_HOP = 3
AMOUNT_GUESSING = 4


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``event_type`` where ``applies`` is true at the given time. Null is treated as false.

    The predicate can reference the owner columns and ``listed``, the passport's blacklist flag.
    """

    name: str
    event_type: int
    applies: Callable[[Column], Column]


EXPIRED_PASSPORT = Rule(
    "expired_passport",
    BAD_PASSPORT,
    lambda as_of_ts: F.col("passport_valid_to") < as_of_ts,
)
BLACKLISTED_PASSPORT = Rule(
    "blacklisted_passport", BAD_PASSPORT, lambda _as_of_ts: F.col("listed")
)
EXPIRED_ACCOUNT = Rule(
    "expired_account",
    BAD_ACCOUNT,
    lambda as_of_ts: F.col("account_valid_to") < as_of_ts,
)

REPORT_RULES = (EXPIRED_PASSPORT, BLACKLISTED_PASSPORT, EXPIRED_ACCOUNT)


def classify(rules: Sequence[Rule], as_of_ts: Column) -> Column:
    """Return the event type of the first matching rule, or null if none matches."""
    return F.coalesce(
        *[F.when(rule.applies(as_of_ts), rule.event_type) for rule in rules]
    )
