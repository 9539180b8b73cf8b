"""Data quality checks that reconcile loaded data with the source feed and the legacy loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.amounts import total
from tellerhouse.functions.text import truncate_string, compact_card_groups
from tellerhouse.operators.facts import (
    TRANSACTION_VALUE_COLUMNS,
    validate_transactions,
    build_transaction_fact,
    get_valid_transactions,
)
from tellerhouse.operators.staging import clean_field
from tellerhouse.schemas import CARDS


def feed_quality(feed: DataFrame) -> DataFrame:
    """Compute control totals per run. Each delivered row counts as rejected, duplicate (``repeated``) or loaded."""
    delivered_totals = (
        validate_transactions(feed)
        .groupBy("run_ts")
        .agg(F.expr("count(*) AS delivered"), F.expr("count(reason) AS rejected"))
    )
    loaded_totals = (
        build_transaction_fact(feed)
        .groupBy("run_ts")
        .agg(
            F.expr("count(*) AS loaded"),
            F.expr("count_if(trans_date <= run_ts - INTERVAL 24 HOURS) AS late"),
            F.expr("count_if(trans_date > run_ts) AS ahead"),
            total("amt").alias("loaded_amt"),
        )
    )
    return delivered_totals.join(loaded_totals, "run_ts", "left").selectExpr(
        *delivered_totals.columns,
        "delivered - rejected - coalesce(loaded, 0) AS repeated",
        *[
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("loaded", "late", "ahead", "loaded_amt")
        ],
    )


def find_conflicting_transactions(feed: DataFrame) -> DataFrame:
    """Find transaction IDs delivered with conflicting values, which deduplication would hide."""
    return (
        get_valid_transactions(feed)
        .groupBy("trans_id", *TRANSACTION_VALUE_COLUMNS)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(run_ts) AS first_run"),
            F.expr("max(run_ts) AS last_run"),
        )
        .groupBy("trans_id")
        .agg(
            F.expr("sum(copies) AS deliveries"),
            F.expr("count(*) AS variants"),
            F.expr("min(amt) AS min_amt"),
            F.expr("max(amt) AS max_amt"),
            F.expr("min(struct(first_run, trans_date, amt)).amt AS loaded_amt"),
            F.expr("max(last_run) AS last_run_ts"),
        )
        .filter("variants > 1")
    )


def compute_rounding_drift(transactions: DataFrame) -> DataFrame:
    """Compare exact daily totals with totals of amounts rounded to whole units, as the legacy loader stored them."""
    return transactions.groupBy(F.expr("date(trans_date) AS trans_day")).agg(
        F.expr("count(*) AS transactions"),
        total("amt").alias("exact_amt"),
        total("round(amt)").alias("whole_amt"),
        total("round(amt) - amt").alias("drift"),
    )


def compare_card_keys(card_extracts: DataFrame) -> DataFrame:
    """Compare each card number's legacy key (built from digit groups) with its current key (spaces removed)."""
    card_numbers = card_extracts.select("card_num").dropna().distinct()
    keys = card_numbers.select(
        F.expr("card_num AS raw_card_num"),
        truncate_string(compact_card_groups("card_num"), CARDS.key_field.width).alias(
            "grouped_key"
        ),
        clean_field(CARDS.key_field).alias("stripped_key"),
    )
    return keys.selectExpr("*", "coalesce(grouped_key = stripped_key, false) AS agree")
