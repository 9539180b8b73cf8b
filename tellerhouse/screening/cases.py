"""Screening views for investigators. Transactions are pre-aggregated per card before joining to owners."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.amounts import total
from tellerhouse.functions.text import folded
from tellerhouse.functions.times import timestamp_ntz_lit
from tellerhouse.operators.joins import lookup_join
from tellerhouse.screening.owners import (
    OwnershipChain,
    find_broken_chains,
    with_blacklist_entry,
)
from tellerhouse.screening.report import mark_blacklisted
from tellerhouse.screening.rules import BAD_ACCOUNT, BAD_PASSPORT, REPORT_RULES, Rule


def card_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions per card. Spark prunes any aggregates the caller does not use."""
    return transactions.groupBy("card_num").agg(
        F.expr("count(*) AS transactions"),
        total("amt").alias("total_amt"),
        total("amt", where="oper_result = 'SUCCESS'").alias("success_amt"),
        F.expr("min(trans_date) AS first_trans_date"),
        F.expr("max(trans_date) AS last_trans_date"),
    )


def build_daily_summary(report: DataFrame) -> DataFrame:
    """Count the fraud report's events, distinct passports and first-seen passports per day and event type."""
    return (
        report.groupBy(F.expr("date(event_dt) AS event_day"), "event_type", "passport")
        .agg(F.expr("count(*) AS events"))
        .selectExpr(
            "*", "min(event_day) OVER (PARTITION BY event_type, passport) AS first_day"
        )
        .groupBy("event_day", "event_type")
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("count(passport) AS passports"),
            F.expr(
                "count_if(passport IS NOT NULL AND event_day = first_day) AS new_passports"
            ),
        )
    )


def compute_exposure(transactions: DataFrame, flagged_cards: DataFrame) -> DataFrame:
    """Return one row per flagged client with transaction counts, card count and total successful amount."""
    return (
        flagged_cards.join(card_activity(transactions), "card_num")
        .groupBy("client_id", "fio", "passport_num", "phone")
        .agg(
            F.expr(
                f"sum(IF(event_type = {BAD_PASSPORT}, transactions, 0)) AS type1_count"
            ),
            F.expr(
                f"sum(IF(event_type = {BAD_ACCOUNT}, transactions, 0)) AS type2_count"
            ),
            F.expr("count(*) AS cards"),
            total("success_amt").alias("success_amt"),
            F.expr("min(first_trans_date) AS first_event_dt"),
            F.expr("max(last_trans_date) AS last_event_dt"),
        )
    )


def compute_rule_overlap(
    transactions: DataFrame,
    owners: DataFrame,
    blacklist: DataFrame,
    now: datetime,
    rules: Sequence[Rule] = REPORT_RULES,
) -> DataFrame:
    """Count how often each rule combination fires, including rules masked by a higher-priority one in the report."""
    rule_flags = [
        F.coalesce(rule.applies(timestamp_ntz_lit(now)), F.lit(False)).alias(rule.name)
        for rule in rules
    ]
    return (
        mark_blacklisted(owners, blacklist)
        .join(card_activity(transactions), "card_num")
        .groupBy(*rule_flags)
        .agg(
            F.expr("sum(transactions) AS transactions"),
            F.expr("count(*) AS cards"),
            total("total_amt").alias("total_amt"),
        )
    )


def unscreened_cards(
    transactions: DataFrame, chain: OwnershipChain, now: datetime
) -> DataFrame:
    """Return cards whose transactions cannot be screened because the ownership chain is broken."""
    metric_columns = ["transactions", "total_amt", "last_trans_date"]
    broken_chains = find_broken_chains(
        card_activity(transactions).selectExpr("card_num", *metric_columns), chain, now
    )
    return broken_chains.selectExpr("card_num", "broken_link", "cause", *metric_columns)


def find_late_blacklist_hits(
    transactions: DataFrame, owners: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Find transactions made on or after the owner's blacklist entry date but loaded before that entry arrived."""
    blacklisted_owners = with_blacklist_entry(owners, blacklist).filter(
        "entry_dt IS NOT NULL"
    )
    late_hits = lookup_join(
        transactions,
        blacklisted_owners,
        "card_num",
        where="entry_dt <= trans_date AND listed_ts > run_ts",
    )
    return late_hits.selectExpr(
        "trans_id",
        "trans_date",
        "client_id",
        "passport_num",
        "entry_dt",
        "run_ts AS loaded_ts",
        "listed_ts",
    )


def find_expiring_documents(
    transactions: DataFrame, owners: DataFrame, now: datetime, days: int = 30
) -> DataFrame:
    """Find cards that will be flagged within ``days`` unless a passport or account is renewed."""
    unpivot_expr = "stack(2, 'passport', passport_valid_to, 'account', account_valid_to) AS (document, expires_at)"
    expiring = owners.selectExpr("card_num", unpivot_expr, "client_id", "phone").filter(
        F.col("expires_at").between(
            timestamp_ntz_lit(now), timestamp_ntz_lit(now + timedelta(days=days))
        )
    )
    with_activity = expiring.join(card_activity(transactions), "card_num", "left")
    return with_activity.selectExpr(
        *expiring.columns, "coalesce(transactions, 0) AS transactions"
    )


def rank_top_terminals(
    located: DataFrame, flagged_cards: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` terminals in each city by flagged transaction count.

    Each task keeps only its local top N per city before the ranking shuffle.
    """
    city_transactions = located.select(
        folded("terminal_city").alias("city"), "terminal", "card_num"
    ).filter("city IS NOT NULL")
    rank_expr = (
        "row_number() OVER (PARTITION BY city ORDER BY flagged DESC, terminal) AS place"
    )
    return (
        lookup_join(
            city_transactions,
            flagged_cards.selectExpr("card_num", "event_type"),
            "card_num",
            "left",
        )
        .groupBy("city", "terminal")
        .agg(F.expr("count(event_type) AS flagged"), F.expr("count(*) AS transactions"))
        .filter("flagged > 0")
        .selectExpr("city", rank_expr, "terminal", "flagged", "transactions")
        .filter(f"place <= {top_n}")
    )
