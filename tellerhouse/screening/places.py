"""Enrich transactions with terminal locations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tellerhouse.functions.times import timestamp_sql
from tellerhouse.operators.intervals import join_at


def terminal_periods(terminals: DataFrame) -> DataFrame:
    """Return the terminal history with each first version backdated, since terminals predate their first snapshot.

    A terminal has at most one version per snapshot, which bounds the window size and downstream join fan-out.
    """
    is_first_version = (
        "effective_from = min(effective_from) OVER (PARTITION BY terminal_id)"
    )
    return terminals.selectExpr(
        "terminal_id AS terminal",
        "terminal_type",
        "terminal_city",
        "deleted_flg",
        f"IF({is_first_version}, {timestamp_sql(datetime.min)}, effective_from) AS effective_from",
        "effective_to",
    )


def locate_transactions(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add the terminal's type, city and status (``live``, ``retired`` or ``unknown``) as of the transaction time."""
    status_expr = "CASE deleted_flg WHEN 'N' THEN 'live' WHEN 'Y' THEN 'retired' ELSE 'unknown' END AS terminal_status"
    located = join_at(
        transactions, terminal_periods(terminals), "terminal", "trans_date"
    )
    return located.selectExpr(
        *transactions.columns, "terminal_type", "terminal_city", status_expr
    )
