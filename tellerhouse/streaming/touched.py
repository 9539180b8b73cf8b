"""Prune historical rows to those a micro-batch can affect, before any shuffle."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import seconds_since_year_one, timestamp_ntz_lit
from tellerhouse.storage.scratch import materialize

# Maximum number of (key, day) hashes to broadcast, at eight bytes each.
MAX_LATE_KEYS = 2_000_000

_DAY_SECONDS = 86_400


class AffectedKeys:
    """The values of ``key``, and the days, that lie within ``reach_seconds`` of some new transactions.

    Most of a batch falls on a day or two, and a few late rows on many earlier ones. Stored rows of those
    quiet days meet only a broadcast of the late keys. A day with too many keys for that is taken whole,
    and a day without a new row not at all.
    """

    def __init__(
        self, transactions: DataFrame, key: str, margin_seconds: int = 0
    ) -> None:
        days = F.explode(
            F.sequence(
                _day_number("trans_date", -margin_seconds),
                _day_number("trans_date", margin_seconds),
            )
        )
        self._key = key
        self._visits = transactions.select(key, days.alias("day"))

    def narrow(
        self, stored_df: DataFrame, start: str, end: str | None = None
    ) -> DataFrame:
        """Return a superset of the stored rows whose key is affected at ``start``, or between ``start`` and ``end``."""
        late_keys, sparse, dense = self._days
        if not (sparse or dense):
            return stored_df.limit(0)
        # Filter on the raw columns so predicate pushdown can skip whole files.
        min_ts = _day_to_timestamp(min(sparse + dense), time.min)
        max_ts = _day_to_timestamp(max(sparse + dense), time.max)
        df = stored_df.filter(
            (F.col(end or start) >= min_ts) & (F.col(start) <= max_ts)
        )
        predicate = _day_number(end) - _day_number(start) > 1 if end else F.lit(False)
        for column in filter(None, (start, end)):
            hash_col = f"_late_{column}"
            df = df.join(
                F.broadcast(late_keys.toDF(hash_col)),
                self._hash(_day_number(column)) == F.col(hash_col),
                "left",
            )
            predicate |= _day_number(column).isin(dense) | F.col(hash_col).isNotNull()
        return df.filter(predicate).select(stored_df.columns)

    @cached_property
    def _days(self) -> tuple[DataFrame, list[int], list[int]]:
        keys = materialize(
            self._visits.select(
                "day", self._hash(F.col("day")).alias("key")
            ).distinct(),
            "touched",
        )
        key_counts = sorted(
            (count, day) for day, count in keys.groupBy("day").count().collect()
        )
        num_sparse = sum(
            total <= MAX_LATE_KEYS
            for total in accumulate(count for count, _ in key_counts)
        )
        sparse = [day for _, day in key_counts[:num_sparse]]
        dense = [day for _, day in key_counts[num_sparse:]]
        return keys.filter(~F.col("day").isin(dense)).select("key"), sparse, dense

    def _hash(self, day: Column) -> Column:
        """Hash the key and day. The low bits hold the day, so different days cannot collide and duplicate joined rows."""
        return F.shiftleft(F.xxhash64(self._key), 22).bitwiseXOR(day)


def _day_number(column: str, offset_seconds: int = 0) -> Column:
    return F.floor((seconds_since_year_one(column) + offset_seconds) / _DAY_SECONDS)


def _day_to_timestamp(day: int, time_of_day: time) -> Column:
    return timestamp_ntz_lit(
        datetime.combine(
            date.fromordinal(min(max(day + 1, 1), date.max.toordinal())), time_of_day
        )
    )
