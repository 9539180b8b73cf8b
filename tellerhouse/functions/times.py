"""Helpers for timezone-naive timestamps with second precision.

Every warehouse timestamp is a ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and
``unix_timestamp`` convert through the session time zone and shift timestamps that fall in a
daylight saving gap, so this module avoids them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel dates used in the warehouse.
INITIAL_WATERMARK = datetime(1800, 1, 1)  # default for a table with no stored watermark
EMPTY_WATERMARK = datetime(
    1899, 1, 1
)  # watermark stored when the initial load has no rows
MISSING_DATE = datetime(1900, 1, 1)  # placeholder for a missing audit or expiry date
OPEN_END = datetime(9999, 12, 31)  # end date of an open SCD2 version

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
DAY_PATTERN = "yyyy-MM-dd"

_PATTERN_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss")


def timestamp_sql(moment: datetime) -> str:
    """Format a datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def timestamps_sql(timestamps: Iterable[datetime]) -> str:
    """Format datetimes as a SQL ``array<timestamp_ntz>`` expression. The input may be empty."""
    return f"CAST(array({', '.join(map(timestamp_sql, timestamps))}) AS array<timestamp_ntz>)"


def timestamp_ntz_lit(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal column. ``lit`` would produce a timezone-aware timestamp."""
    return F.expr(timestamp_sql(moment))


def end_of_second(moment: datetime) -> datetime:
    """Return the last microsecond of the given second. Unlike adding a second, this cannot overflow."""
    return moment.replace(microsecond=999_999)


def parse_timestamp(text: Column | str, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a valid timestamp that exactly matches ``pattern``, returning null otherwise.

    The pattern must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``, in
    any order and with any separators. Year 0 is rejected.
    """
    fields_regex = _PATTERN_FIELD.sub(
        lambda field: f"(?<{field[0]}>[0-9]{{{len(field[0])}}})", re.escape(pattern)
    )
    full_regex = rf"\A{fields_regex}\z".replace("(?<yyyy>", "(?!0000)(?<yyyy>")
    text = normalized = _to_column(text)
    if pattern not in (TIMESTAMP_PATTERN, DAY_PATTERN):
        target_pattern = TIMESTAMP_PATTERN if "HH" in pattern else DAY_PATTERN
        normalized = F.regexp_replace(
            text, full_regex, _PATTERN_FIELD.sub(r"${\g<0>}", target_pattern)
        )
    return F.when(text.rlike(full_regex), normalized.try_cast("timestamp_ntz"))


def to_seconds(time: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_ntz_lit(datetime.min) + seconds_since_year_one(time).cast(
        "interval second"
    )


def second_before(time: Column | str) -> Column:
    """Subtract one second to get the inclusive end of a version whose successor starts at ``time``."""
    return _to_column(time) - F.expr("INTERVAL 1 SECOND")


def seconds_since_year_one(time: Column | str) -> Column:
    """Return seconds since 0001-01-01. The result is never negative, so ``div`` is safe for time bucketing."""
    return (_to_column(time) - timestamp_ntz_lit(datetime.min)).cast("bigint")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    time = _to_column(time)
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def timestamp_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(_to_column(time).cast("string"), ".", 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
