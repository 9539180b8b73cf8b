"""Turnover by location and daily account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.amounts import TOTAL_TYPE, total
from tellerhouse.operators.intervals import live, lookup_at

INFLOW = "oper_type IN ('DEPOSIT', 'REFUND')"
OUTFLOW = "oper_type IN ('PURCHASE', 'WITHDRAWAL', 'TRANSFER')"


def turnover_rollup(located_transactions: DataFrame) -> DataFrame:
    """Roll up turnover by day, city and terminal type (``depth`` 3), with subtotals and a grand total (``depth`` 0)."""
    return (
        located_transactions.selectExpr("date(trans_date) AS trans_day", "*")
        .fillna("UNKNOWN", ["terminal_city", "terminal_type"])
        .rollup("trans_day", "terminal_city", "terminal_type")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS depth"),
            F.expr("count(*) AS transactions"),
            F.expr("count_if(oper_result = 'REJECT') AS rejects"),
            F.expr("count(DISTINCT card_num) AS cards"),
            total("amt", where="oper_result = 'SUCCESS'").alias("success_amt"),
        )
        .selectExpr("depth", "* EXCEPT (depth)")
    )


def build_account_statements(
    transactions: DataFrame, card_history: DataFrame
) -> DataFrame:
    """Compute daily inflow, outflow and running net per account.

    A point-in-time join attributes each transaction to the account its card belonged to at the time.
    """
    successful_transactions = transactions.filter(
        f"oper_result = 'SUCCESS' AND ({INFLOW} OR {OUTFLOW})"
    )
    cash_flows = successful_transactions.selectExpr(
        "card_num", "trans_date", "amt", f"{INFLOW} AS inward"
    )
    card_accounts = live(card_history).selectExpr(
        "card_num", "account_num", "effective_from", "effective_to"
    )
    running_net = (
        "sum(inflow - outflow) OVER (PARTITION BY account_num ORDER BY trans_day)"
    )
    return (
        lookup_at(cash_flows, card_accounts, "card_num", "trans_date")
        .filter("account_num IS NOT NULL")
        .groupBy("account_num", F.expr("date(trans_date) AS trans_day"))
        .agg(
            F.expr("count(*) AS transactions"),
            total("amt", where="inward").alias("inflow"),
            total("amt", where="NOT inward").alias("outflow"),
        )
        .selectExpr("*", f"CAST({running_net} AS {TOTAL_TYPE}) AS running_net")
    )
