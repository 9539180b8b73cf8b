"""Build the fraud report as of a fixed time, each transaction's run, or its event time.

Owners are resolved across the dimensions first, so the fact table needs only one join. Events include
``trans_id`` but the stored report does not, so identical rows there represent different transactions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import timestamp_ntz_lit
from tellerhouse.operators.joins import lookup_join
from tellerhouse.screening.owners import (
    OwnershipChain,
    card_owners,
    card_owners_by_run,
    with_blacklist_entry,
    with_owner_at,
)
from tellerhouse.screening.patterns import amount_guessing, city_hops
from tellerhouse.screening.rules import REPORT_RULES, Rule, classify
from tellerhouse.storage.scratch import materialize

_REPORT_COLUMNS = (
    "trans_id",
    "trans_date AS event_dt",
    "passport_num AS passport",
    "fio",
    "phone",
    "event_type",
    "report_dt",
)


def mark_blacklisted(owners: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add a ``listed`` flag for owners whose passport is blacklisted, regardless of the entry date."""
    return with_blacklist_entry(owners, blacklist).selectExpr(
        "*", "entry_dt IS NOT NULL AS listed"
    )


def get_flagged_cards(
    chain: OwnershipChain,
    blacklist: DataFrame,
    now: datetime,
    rules: Sequence[Rule] = REPORT_RULES,
) -> DataFrame:
    """Return cards whose owner triggers a rule at ``now``, with the ``event_type`` for all their transactions."""
    owners = mark_blacklisted(card_owners(chain, now), blacklist)
    return _classify_events(owners, timestamp_ntz_lit(now), rules).withColumn(
        "report_dt", timestamp_ntz_lit(now)
    )


def fraud_report(
    transactions: DataFrame,
    chain: OwnershipChain,
    blacklist: DataFrame,
    now: datetime,
    rules: Sequence[Rule] = REPORT_RULES,
) -> DataFrame:
    """Return one row per transaction whose owner triggers a rule at ``now``."""
    flagged = get_flagged_cards(chain, blacklist, now, rules)
    return lookup_join(transactions, flagged, "card_num").selectExpr(*_REPORT_COLUMNS)


def fraud_report_by_run(
    transactions: DataFrame,
    chain: OwnershipChain,
    blacklist: DataFrame,
    runs: Sequence[datetime],
    rules: Sequence[Rule] = REPORT_RULES,
) -> DataFrame:
    """Screen each transaction in ``runs`` as of its run timestamp, using only the data available to that run."""
    owners = card_owners_by_run(chain, runs, blacklist).selectExpr(
        "*", "listed_ts <= run_ts AS listed"
    )
    flagged = _classify_events(owners, F.col("run_ts"), rules).selectExpr(
        "*", "run_ts AS report_dt"
    )
    return lookup_join(transactions, flagged, ["card_num", "run_ts"]).selectExpr(
        *_REPORT_COLUMNS
    )


def fraud_report_at_event_time(
    transactions: DataFrame,
    chain: OwnershipChain,
    blacklist: DataFrame,
    now: datetime,
    rules: Sequence[Rule] = REPORT_RULES,
) -> DataFrame:
    """Screen each transaction using the owner, expiry dates and blacklist entries in effect at event time."""
    events = transactions.selectExpr("trans_id", "trans_date", "card_num")
    enriched = with_owner_at(events, chain, blacklist, "trans_date")
    flagged = _classify_events(
        enriched.selectExpr("*", "entry_dt <= trans_date AS listed"),
        F.col("trans_date"),
        rules,
    )
    return flagged.withColumn("report_dt", timestamp_ntz_lit(now)).selectExpr(
        *_REPORT_COLUMNS
    )


def fraud_report_with_patterns(
    located: DataFrame, chain: OwnershipChain, blacklist: DataFrame, now: datetime
) -> DataFrame:
    """Build the report including city hops and amount guessing. Each transaction gets its lowest matching event type.

    ``located`` has one row per ``trans_id`` and is read several times, so it should be materialized. Owner rules
    have lower event types than pattern rules, so pattern hits are reported only for cards with unflagged owners.
    """
    event_columns = ["trans_id", "card_num", "trans_date"]
    hits = [
        detect(located).select(*event_columns, "event_type")
        for detect in (city_hops, amount_guessing)
    ]
    pattern_hits = (
        hits[0]
        .union(hits[1])
        .groupBy(*event_columns)
        .agg(F.expr("min(event_type) AS event_type"))
    )
    owners = mark_blacklisted(card_owners(chain, now), blacklist)
    event_type = classify(REPORT_RULES, timestamp_ntz_lit(now)).alias("event_type")
    classified_owners = materialize(
        owners.select("card_num", "passport_num", "fio", "phone", event_type), "owners"
    )
    owner_events = lookup_join(
        located.select(*event_columns),
        classified_owners.filter("event_type IS NOT NULL"),
        "card_num",
    )
    pattern_events = lookup_join(
        pattern_hits,
        classified_owners.filter("event_type IS NULL").drop("event_type"),
        "card_num",
    )
    return (
        owner_events.unionByName(pattern_events)
        .withColumn("report_dt", timestamp_ntz_lit(now))
        .selectExpr(*_REPORT_COLUMNS)
    )


def find_corrections(reported: DataFrame, actual: DataFrame) -> DataFrame:
    """Return transactions whose event type, passport or name differs between two screening results.

    Corrections are ``missed`` (only in ``actual``), ``withdrawn`` (only in ``reported``), ``reassigned``
    (passport or name differs, regardless of type) or ``retyped`` (only the type differs). Phone changes are ignored.
    """
    compared_columns = {"type": "event_type", "passport": "passport", "fio": "fio"}

    def select_prefixed(events: DataFrame, prefix: str) -> DataFrame:
        alias_exprs = [
            f"{column} AS {prefix}_{name}" for name, column in compared_columns.items()
        ]
        return events.selectExpr("trans_id", "event_dt", *alias_exprs)

    correction_expr = """
        CASE
            WHEN reported_type IS NULL THEN 'missed'
            WHEN actual_type IS NULL THEN 'withdrawn'
            WHEN NOT (reported_passport <=> actual_passport AND reported_fio <=> actual_fio) THEN 'reassigned'
            WHEN reported_type != actual_type THEN 'retyped'
        END AS correction
    """
    joined = select_prefixed(reported, "reported").join(
        select_prefixed(actual, "actual"), ["trans_id", "event_dt"], "full"
    )
    prefixed_columns = [
        f"{prefix}_{name}"
        for name in compared_columns
        for prefix in ("reported", "actual")
    ]
    return joined.selectExpr(
        "trans_id", "event_dt", correction_expr, *prefixed_columns
    ).filter("correction IS NOT NULL")


def _classify_events(
    df: DataFrame, as_of_ts: Column, rules: Sequence[Rule]
) -> DataFrame:
    return df.withColumn("event_type", classify(rules, as_of_ts)).filter(
        "event_type IS NOT NULL"
    )
