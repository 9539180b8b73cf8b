"""Link analysis queries. ``folder`` is either a warehouse or a landing directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.identity import compromise, duplicates, rings, risk
from tellerhouse.models.fraud_score import get_latest_labels
from tellerhouse.operators.intervals import current_rows
from tellerhouse.plans.tables import DEFAULT_REPORT_TIME, Tables
from tellerhouse.schemas import CLIENTS
from tellerhouse.screening.report import get_flagged_cards
from tellerhouse.sources.landed import read_landed


def duplicate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of current clients that are likely duplicates."""
    return duplicates.duplicate_clients(
        current_rows(Tables(spark, folder).history(CLIENTS))
    )


def duplicate_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each current client a group ID shared with its likely duplicates."""
    return duplicates.find_duplicate_groups(
        current_rows(Tables(spark, folder).history(CLIENTS))
    )


def identity_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients into identity rings by shared passports and phone numbers."""
    tables = Tables(spark, folder)
    return rings.find_identity_rings(tables.reusable(tables.history(CLIENTS)))


def blacklist_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of identity graph hops from each client to a blacklisted passport holder."""
    tables = Tables(spark, folder)
    return rings.compute_blacklist_distance(
        tables.reusable(tables.history(CLIENTS)), tables.blacklist()
    )


def terminal_risk_rank(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Score terminals by graph proximity to flagged cards."""
    tables = Tables(spark, folder)
    return risk.compute_terminal_risk(
        tables.transactions(),
        get_flagged_cards(tables.chain(), tables.blacklist(), now),
    )


def common_purchase_points(
    spark: SparkSession, folder: str, significance: float = compromise.SIGNIFICANCE
) -> DataFrame:
    """Find terminals used by unusually many cards before their first confirmed fraud."""
    tables = Tables(spark, folder)
    labels = get_latest_labels(read_landed(spark, folder, "review_labels"))
    transactions = tables.reusable(
        tables.transactions().select("trans_id", "trans_date", "card_num", "terminal")
    )
    return compromise.common_purchase_points(transactions, labels, significance)
