"""Screening queries. ``folder`` is the path to a warehouse or a directory of landed inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.models.fraud_score import get_latest_labels
from tellerhouse.operators.intervals import current_rows
from tellerhouse.plans.tables import DEFAULT_REPORT_TIME, Tables
from tellerhouse.schemas import CLIENTS
from tellerhouse.screening import backtest, blacklist, cases, owners, patterns, report
from tellerhouse.session import run_concurrently
from tellerhouse.sources.landed import read_landed
from tellerhouse.storage.warehouse import Warehouse


def card_owners(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Return every active card with its account and client."""
    return owners.card_owners(Tables(spark, folder).chain(), now)


def enrich_transactions(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Return every transaction with its card owner and a blacklist flag."""
    tables = Tables(spark, folder)
    card_holders = owners.card_owners(tables.chain(), now)
    return owners.enrich_transactions(
        tables.transactions(), card_holders, tables.blacklist()
    )


def locate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every transaction with its terminal's type and city as of the transaction time."""
    located = Tables(spark, folder).located_transactions()
    return located.selectExpr(
        "trans_id",
        "trans_date",
        "terminal",
        "terminal_type",
        "terminal_city",
        "terminal_status",
    )


def fraud_report_event_time(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Build the fraud report using the owner, expiry dates and blacklist entries in effect at event time."""
    tables = Tables(spark, folder)
    chain = tables.chain(reusable=True)
    return report.fraud_report_at_event_time(
        tables.transactions(), chain, tables.blacklist(), now
    )


def fraud_report_null_expiry_valid(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Build the fraud report for banks where a null expiry means "never expires".

    If ``folder`` is a warehouse, it must have been loaded with null expiry dates preserved.
    """
    tables = Tables(spark, folder, keep_null_expiry=True)
    return report.fraud_report(
        tables.transactions(), tables.chain(), tables.blacklist(), now
    ).drop("trans_id")


def fraud_report_all_types(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Build the fraud report including city hops (type 3) and amount guessing (type 4)."""
    tables = Tables(spark, folder)
    located, chain = run_concurrently(
        spark, lambda: _pattern_input(tables), tables.chain
    )
    return report.fraud_report_with_patterns(located, chain, tables.blacklist(), now)


def fraud_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose event type or owner differs between their daily run and event-time screening.

    The stored report has no transaction IDs, so each run's results are recomputed from the data available to it.
    """
    tables = Tables(spark, folder)
    runs, chain = run_concurrently(
        spark, tables.transaction_runs, lambda: tables.chain(reusable=True)
    )
    inputs = tables.transactions(), chain, tables.blacklist()
    event_time_report = report.fraud_report_at_event_time(
        *inputs, max(runs, default=datetime.min)
    )
    return report.find_corrections(
        report.fraud_report_by_run(*inputs, runs), event_time_report
    )


def fraud_rule_backtest(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Count analyst-confirmed alerts, cleared alerts and missed fraud per run and rule."""
    tables = Tables(spark, folder)
    located, chain = run_concurrently(
        spark, lambda: _pattern_input(tables, "run_ts"), tables.chain
    )
    flags = backtest.flag_transactions(
        located, report.get_flagged_cards(chain, tables.blacklist(), now), now
    )
    return backtest.backtest(
        flags, get_latest_labels(read_landed(spark, folder, "review_labels"))
    )


def fraud_rule_overlap(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Count how often the three report rules fire, individually and in combination."""
    tables = Tables(spark, folder)
    return cases.compute_rule_overlap(
        tables.transactions(),
        owners.card_owners(tables.chain(), now),
        tables.blacklist(),
        now,
    )


def fraud_daily_summary(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Summarize the fraud report by day and event type."""
    tables = Tables(spark, folder)
    return cases.build_daily_summary(
        report.fraud_report(
            tables.transactions(), tables.chain(), tables.blacklist(), now
        )
    )


def fraud_exposure(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Compute fraud exposure per flagged client."""
    tables = Tables(spark, folder)
    return cases.compute_exposure(
        tables.transactions(),
        report.get_flagged_cards(tables.chain(), tables.blacklist(), now),
    )


def top_fraud_terminals(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Return the three terminals with the most flagged transactions in each city."""
    tables = Tables(spark, folder)
    located, chain = run_concurrently(spark, tables.located_transactions, tables.chain)
    return cases.rank_top_terminals(
        located, report.get_flagged_cards(chain, tables.blacklist(), now)
    )


def unscreened_cards(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Return cards whose transactions cannot be screened, with the broken link in their ownership chain."""
    tables = Tables(spark, folder)
    return cases.unscreened_cards(tables.transactions(), tables.chain(), now)


def expiring_documents(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Return cards whose passport or account expires within 30 days."""
    tables = Tables(spark, folder)
    return cases.find_expiring_documents(
        tables.transactions(), owners.card_owners(tables.chain(), now), now
    )


def blacklist_rescreen(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Find transactions by blacklisted owners that were loaded before the blacklist entry arrived."""
    tables = Tables(spark, folder)
    return cases.find_late_blacklist_hits(
        tables.transactions(),
        owners.card_owners(tables.chain(), now),
        tables.blacklist(),
    )


def blacklist_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients whose passport number differs from a blacklisted one only in non-digit characters."""
    tables = Tables(spark, folder)
    return blacklist.find_near_matches(
        current_rows(tables.history(CLIENTS)), tables.blacklist()
    )


def blacklist_prefilter(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a Bloom filter of the blacklist and return the clients that are possible matches."""
    tables, warehouse = Tables(spark, folder), warehouse or Warehouse.temporary(spark)
    history, _ = run_concurrently(
        spark,
        lambda: tables.history(CLIENTS),
        lambda: blacklist.store_digest(tables.blacklist(), warehouse),
    )
    return blacklist.prefilter(current_rows(history), warehouse)


def fraud_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Detect cards used in two cities within an hour (event type 3)."""
    tables = Tables(spark, folder)
    return patterns.city_hops(
        tables.reusable(
            tables.located_transactions().select(*patterns.HOP_INPUT_COLUMNS)
        )
    )


def fraud_amount_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Detect successful transactions after three rapid declines with decreasing amounts (event type 4)."""
    tables = Tables(spark, folder)
    return patterns.amount_guessing(
        tables.reusable(tables.transactions().select(*patterns.GUESSING_INPUT_COLUMNS))
    )


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return every transaction with its card's velocity metrics for the trailing hour."""
    velocity = patterns.card_velocity(Tables(spark, folder).transactions())
    return velocity.selectExpr(
        "trans_id", "card_num", "trans_date", "hour_count", "hour_rejects", "hour_amt"
    )


def _pattern_input(tables: Tables, *extra_columns: str) -> DataFrame:
    """Return located transactions with only the columns the pattern rules need, plus ``extra_columns``."""
    columns = dict.fromkeys(
        (*patterns.HOP_INPUT_COLUMNS, *patterns.GUESSING_INPUT_COLUMNS, *extra_columns)
    )
    return tables.reusable(tables.located_transactions().select(*columns))
