"""Streams that maintain activity aggregates incrementally. Each micro-batch rewrites only the rows it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerhouse.functions.amounts import TOTAL_TYPE, total
from tellerhouse.functions.times import seconds_since_year_one, hour_start
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.warehouse import KeyedTable, Load, Warehouse
from tellerhouse.streaming.runner import start_deriving
from tellerhouse.streaming.touched import AffectedKeys

TERMINAL_HOURS = KeyedTable(
    "terminal_hours",
    f"terminal string, hour_start timestamp_ntz, transactions bigint, rejects bigint, success_amt {TOTAL_TYPE}",
    key=("terminal", "hour_start"),
)
CARD_SESSIONS = KeyedTable(
    "card_sessions",
    "card_num string, session_start timestamp_ntz, session_end timestamp_ntz, "
    f"transactions bigint, rejects bigint, total_amt {TOTAL_TYPE}",
    key=("card_num", "session_start"),
)
SESSION_GAP_SECONDS = 1800

_COUNT_AGGS = (
    "count(*) AS transactions",
    "count_if(oper_result = 'REJECT') AS rejects",
)
_SUM_AGGS = ("sum(transactions) AS transactions", "sum(rejects) AS rejects")
_GAP = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"


def start_terminal_hours(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`TERMINAL_HOURS`. Late transactions are aggregated into their event-time hour."""
    return start_deriving(TERMINAL_HOURS, feed, warehouse, _update_hours, every)


def start_card_sessions(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`CARD_SESSIONS`. A late transaction can extend a session or merge two sessions."""
    return start_deriving(CARD_SESSIONS, feed, warehouse, _update_sessions, every)


def build_partial_sessions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate transactions per card into tumbling windows the length of the session gap.

    A card's transactions in one window always share a session. Even a hot card yields at most 48 rows per day.
    """
    period = (
        (seconds_since_year_one("trans_date") / SESSION_GAP_SECONDS)
        .cast("bigint")
        .alias("period")
    )
    bounds = ("min(trans_date) AS session_start", "max(trans_date) AS session_end")
    grouped = transactions.groupBy("card_num", period)
    return grouped.agg(
        *map(F.expr, (*bounds, *_COUNT_AGGS)), total("amt").alias("total_amt")
    ).drop("period")


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each card's full or partial sessions that overlap or are at most one session gap apart."""
    window_spec = "PARTITION BY card_num ORDER BY session_start"
    prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*",
            f"IF(session_start <= {prev_max_end} + {_GAP}, NULL, session_start) AS opens",
        )
        .selectExpr(
            "* EXCEPT (session_start)",
            f"max(opens) OVER ({window_spec}) AS session_start",
        )
        .groupBy("card_num", "session_start")
        .agg(
            *map(F.expr, ("max(session_end) AS session_end", *_SUM_AGGS)),
            total("total_amt").alias("total_amt"),
        )
    )


def _update_hours(tables: Load, transactions: DataFrame) -> None:
    keys = list(TERMINAL_HOURS.key)
    increments = (
        transactions.filter("terminal IS NOT NULL")
        .groupBy("terminal", hour_start("trans_date").alias("hour_start"))
        .agg(
            *map(F.expr, _COUNT_AGGS),
            total("amt", where="oper_result = 'SUCCESS'").alias("success_amt"),
        )
    )

    def filter_affected(hours: DataFrame) -> DataFrame:
        return (
            AffectedKeys(transactions, "terminal")
            .narrow(hours, "hour_start")
            .join(increments, keys, "left_semi")
        )

    grouped = (
        tables.folders(TERMINAL_HOURS)
        .read(filter_affected)
        .union(increments)
        .groupBy(*keys)
    )
    tables.upsert(
        TERMINAL_HOURS,
        grouped.agg(*map(F.expr, _SUM_AGGS), total("success_amt").alias("success_amt")),
    )


def _update_sessions(tables: Load, transactions: DataFrame) -> None:
    partial_sessions = build_partial_sessions(transactions)
    merge_bounds = partial_sessions.groupBy("card_num").agg(
        F.expr(f"min(session_start) - {_GAP} AS reach_start"),
        F.expr(f"max(session_end) + {_GAP} AS reach_end"),
    )

    def filter_affected(sessions: DataFrame) -> DataFrame:
        # session_end never decreases, so if one version of a session passes this filter, all later versions do too.
        pruned = AffectedKeys(transactions, "card_num", SESSION_GAP_SECONDS).narrow(
            sessions, "session_start", "session_end"
        )
        overlap_condition = "session_end >= reach_start AND session_start <= reach_end"
        return lookup_join(
            pruned, merge_bounds, "card_num", "left_semi", where=overlap_condition
        )

    affected = tables.folders(CARD_SESSIONS).read(filter_affected)
    tables.upsert(
        CARD_SESSIONS,
        merge_sessions(affected.unionByName(partial_sessions)),
        removing=affected,
    )
