"""String normalization for keys, names and locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1-based start positions of the four digit groups in a formatted card number.
CARD_GROUP_STARTS = (1, 6, 11, 16)


def truncate_string(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters to fit a warehouse column. Empty strings become null."""
    return F.nullif(F.substring(text, 1, max_length), F.lit(""))


def strip_card_spaces(card_num: Column | str) -> Column:
    """Remove all ASCII spaces, preserving other whitespace and leading zeros."""
    return F.replace(card_num, F.lit(" "))


def compact_card_groups(card_num: Column | str) -> Column:
    """Concatenate a card number's four digit groups, assuming each is as long as the first.

    This reproduces the legacy loader's card key. It returns null for a number without spaces, so
    the load jobs use :func:`strip_card_spaces` instead.
    """
    group_length = F.instr(card_num, " ") - 1
    groups = [
        F.substr(card_num, F.lit(start), group_length) for start in CARD_GROUP_STARTS
    ]
    return F.when(group_length > 0, F.concat(*groups))


def full_name(
    first_name: Column | str, last_name: Column | str, patronymic: Column | str
) -> Column:
    """Concatenate the name parts with spaces. Nulls become empty strings, so both separators are always kept."""
    return F.concat_ws(
        " ",
        *[F.coalesce(name, F.lit("")) for name in (first_name, last_name, patronymic)],
    )


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison of names and cities."""
    return F.lower(F.trim(text))


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits, returning null if none remain."""
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))
