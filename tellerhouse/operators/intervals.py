"""Point-in-time queries and temporal joins on SCD Type 2 tables. Interval bounds are inclusive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tellerhouse.functions.times import OPEN_END, timestamp_sql, timestamps_sql
from tellerhouse.operators.joins import lookup_join
from tellerhouse.operators.sequences import KeyOrder

# A join compares each event with every version of its key, which is acceptable up to about this many versions.
MAX_VERSIONS_TO_JOIN = 256

# A version is visible to runs once it is both loaded and effective, until the same is true of its successor.
_KNOWN_FROM = "greatest(run_ts, effective_from)"
_KNOWN_TO = "greatest(effective_to, closed_run_ts - INTERVAL 1 MICROSECOND)"


def live(versions: DataFrame) -> DataFrame:
    """Filter out tombstone versions."""
    return versions.filter("deleted_flg = 'N'")


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each key, including tombstones."""
    return history.filter(f"effective_to = {timestamp_sql(OPEN_END)}")


def current_rows(history: DataFrame) -> DataFrame:
    """Return the latest version of each non-deleted key, even if it is future-dated."""
    return live(get_open_versions(history))


def get_versions_at(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions effective at ``timestamp``, including tombstones."""
    return history.filter(
        f"{timestamp_sql(timestamp)} BETWEEN effective_from AND effective_to"
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the dimension as of ``timestamp``."""
    return live(get_versions_at(history, timestamp))


def as_of_timestamps(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return a snapshot of the dimension at each timestamp (``as_of_ts``), including late-arriving changes."""
    return expand_periods_at_timestamps(live(history), timestamps)


def expand_periods_at_timestamps(
    periods: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return one row per period and timestamp (``as_of_ts``) that falls within it."""
    return _explode_timestamps(periods, timestamps).filter(
        "as_of_ts BETWEEN effective_from AND effective_to"
    )


def as_known_at_runs(history: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Return a snapshot of the dimension as it was known at each run (``as_of_ts``).

    Changes loaded by later runs are ignored, even if backdated: a version stays visible
    until its successor is both loaded and effective.
    """
    return _explode_timestamps(live(history), runs).filter(
        f"as_of_ts BETWEEN {_KNOWN_FROM} AND {_KNOWN_TO}"
    )


def get_known_periods(history: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Return each version from :func:`as_known_at_runs` once, with its period set to when it is visible to runs."""
    periods = live(history).selectExpr(
        "* EXCEPT (effective_from, effective_to)",
        f"{_KNOWN_FROM} AS effective_from",
        f"{_KNOWN_TO} AS effective_to",
    )
    return periods.filter(
        f"exists({timestamps_sql(runs)}, run -> run >= effective_from AND run <= effective_to)"
    )


def merge_adjacent(periods: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Merge each key's contiguous periods that have equal values in ``value_columns``.

    ``periods`` is read twice, so it should be materialized.
    """
    columns = [*value_columns, "effective_from", "effective_to"]
    order = KeyOrder.measured(periods, key, ["effective_from"])

    def boundary_sql(neighbour: str, end: str, start: str) -> str:
        merge_conditions = [
            f"{end} + INTERVAL 1 SECOND = {start}",
            *(f"{name} <=> {neighbour}.{name}" for name in value_columns),
        ]
        return f"({' AND '.join(merge_conditions)}) IS NOT TRUE"

    is_start = boundary_sql("previous", "previous.effective_to", "effective_from")
    is_end = boundary_sql("following", "effective_to", "following.effective_from")
    boundaries = order.with_neighbours(
        periods,
        columns,
        {"previous": -1, "following": 1},
        keep=f"{is_start} OR {is_end}",
    )
    boundaries = boundaries.selectExpr(
        key, *columns, f"{is_start} AS opens", f"{is_end} AS closes"
    )
    return order.with_neighbours(
        boundaries, ["effective_to"], {"closing": 1}, keep="opens"
    ).selectExpr(
        key,
        *value_columns,
        "effective_from",
        "IF(closes, effective_to, closing.effective_to) AS effective_to",
    )


def join_overlapping(periods: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Join periods to overlapping versions on ``key``, clipped to each overlap. Uncovered time is dropped."""
    versions = history.withColumnsRenamed(
        {"effective_from": "_from", "effective_to": "_to"}
    )
    joined = lookup_join(
        periods, versions, key, where="_from <= effective_to AND effective_from <= _to"
    )
    return joined.selectExpr(
        "* EXCEPT (effective_from, effective_to, _from, _to)",
        "greatest(effective_from, _from) AS effective_from",
        "least(effective_to, _to) AS effective_to",
    )


def join_at(events: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Left join each event to the version of its key that is effective at ``time`` (a point-in-time join).

    Each event is compared with every version of its key. If a key can have many, use :func:`lookup_at`.
    """
    joined = lookup_join(
        events, history, key, "left", f"{time} BETWEEN effective_from AND effective_to"
    )
    return joined.drop("effective_from", "effective_to")


def lookup_at(events: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Run a point-in-time join with :func:`join_at` or :func:`merge_at`, depending on the versions per key.

    ``history`` is read twice, so it should be materialized.
    """
    return (join_at if has_few_versions(history, key) else merge_at)(
        events, history, key, time
    )


def has_few_versions(history: DataFrame, key: str) -> bool:
    """Return whether every key has at most ``MAX_VERSIONS_TO_JOIN`` versions."""
    return (
        history.groupBy(key).count().filter(f"count > {MAX_VERSIONS_TO_JOIN}").isEmpty()
    )


def merge_at(events: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Compute the same result as :func:`join_at` by sorting the union of events and versions.

    This needs more shuffles, but scales linearly with both inputs.
    """
    value_columns = [
        column
        for column in history.columns
        if column not in (key, "effective_from", "effective_to")
    ]
    version_struct = (
        f"struct(effective_from, effective_to, {', '.join(value_columns)}) AS _version"
    )
    version_starts = history.selectExpr(
        key, f"effective_from AS {time}", version_struct, "false AS _is_event"
    )
    # Events that tie on key and time may be in any order; the hash acts as a salt so that large ties can be split.
    merged = events.selectExpr(
        "*", "true AS _is_event", "hash(*) AS _spread"
    ).unionByName(version_starts, True)
    order = KeyOrder(key, (time, "_is_event", "_spread"), split=True)
    versioned_events = order.with_max_before(merged, "_version", "_latest").filter(
        "_is_event"
    )
    value_exprs = [
        f"IF({time} <= _latest.effective_to, _latest.{column}, NULL) AS {column}"
        for column in value_columns
    ]
    return versioned_events.selectExpr(*events.columns, *value_exprs)


def _explode_timestamps(df: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    return df.selectExpr(f"explode({timestamps_sql(timestamps)}) AS as_of_ts", "*")
