"""Validation and deduplication of the two fact feeds: card transactions and blacklisted passports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.amounts import parse_amount
from tellerhouse.functions.text import truncate_string, strip_card_spaces
from tellerhouse.functions.times import DAY_PATTERN, parse_timestamp
from tellerhouse.operators.quarantine import build_quarantine_records

# Non-key columns, in tie-breaking order for duplicates with the same id and run.
TRANSACTION_VALUE_COLUMNS = (
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)

# Required fields and the reject reason reported when each is null, in priority order.
_REJECT_REASONS = {
    "trans_id": "no_id",
    "trans_date": "bad_date",
    "amt": "bad_amount",
    "card_num": "no_card",
}


def transaction_key() -> Column:
    """Return the ``trans_id`` expression for a landed row."""
    return truncate_string("transaction_id", 50).alias("trans_id")


def validate_transactions(feed: DataFrame) -> DataFrame:
    """Add a ``clean`` struct of parsed fields and a reject ``reason``, which is null for valid rows."""
    clean_struct = F.struct(
        *[value.alias(name) for name, value in _clean_fields().items()]
    )
    reason = _reject_reason({name: F.col(f"clean.{name}") for name in _REJECT_REASONS})
    # Use explode because Spark would inline a plain projection into downstream filters and parse each field twice.
    return feed.select("*", F.explode(F.array(clean_struct)).alias("clean")).select(
        "*", reason.alias("reason")
    )


def get_valid_transactions(feed: DataFrame) -> DataFrame:
    """Return the valid rows in the fact table schema, including duplicates."""
    return (
        validate_transactions(feed)
        .filter("reason IS NULL")
        .selectExpr("clean.*", "run_ts")
    )


def get_rejected_transactions(feed: DataFrame) -> DataFrame:
    """Return the raw invalid rows with their first reject reason, without building the ``clean`` struct."""
    reason = _reject_reason(_clean_fields())
    return feed.filter(reason.isNotNull()).select("*", reason.alias("reason"))


def build_transaction_fact(feed: DataFrame) -> DataFrame:
    """Deduplicate valid rows by ``trans_id``, keeping the earliest run and breaking ties by lowest column values.

    Partial aggregation runs before the shuffle, so heavily duplicated ids are cheap.
    """
    first_record = F.expr(
        f"min(struct(run_ts, {', '.join(TRANSACTION_VALUE_COLUMNS)})) AS first"
    )
    deduplicated = get_valid_transactions(feed).groupBy("trans_id").agg(first_record)
    return deduplicated.selectExpr(
        "trans_id",
        *[f"first.{column}" for column in (*TRANSACTION_VALUE_COLUMNS, "run_ts")],
    )


def blacklist_reject_reason() -> Column:
    """Return the reject reason for a landed blacklist row, or null if it is valid."""
    is_key_missing = F.expr("coalesce(passport_num, '') = ''")
    return F.when(is_key_missing, "no_key").when(
        parse_timestamp("entry_dt", DAY_PATTERN).isNull(), "bad_date"
    )


def get_valid_blacklist_entries(feed: DataFrame) -> DataFrame:
    """Return the valid blacklist rows in the fact table schema, including duplicates."""
    return feed.filter(blacklist_reject_reason().isNull()).select(
        truncate_string("passport_num", 30).alias("passport_num"),
        parse_timestamp("entry_dt", DAY_PATTERN).alias("entry_dt"),
        "run_ts",
    )


def get_blacklist_rejects(feed: DataFrame) -> DataFrame:
    """Return the invalid blacklist rows as quarantine records."""
    return build_quarantine_records(
        feed, "blacklist_feed", "passport_num", blacklist_reject_reason()
    )


def build_blacklist_fact(feed: DataFrame) -> DataFrame:
    """Deduplicate valid entries by passport, keeping the earliest entry date from the earliest run."""
    deduplicated = (
        get_valid_blacklist_entries(feed)
        .groupBy("passport_num")
        .agg(F.expr("min(struct(run_ts, entry_dt)) AS first"))
    )
    return deduplicated.selectExpr("passport_num", "first.entry_dt", "first.run_ts")


def _clean_fields() -> dict[str, Column]:
    return {
        "trans_id": transaction_key(),
        "trans_date": parse_timestamp("transaction_date"),
        "amt": parse_amount("amount"),
        "card_num": truncate_string(strip_card_spaces("card_num"), 50),
        "oper_type": truncate_string("oper_type", 50),
        "oper_result": truncate_string("oper_result", 30),
        "terminal": truncate_string("terminal", 50),
    }


def _reject_reason(fields: dict[str, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(fields[name].isNull(), reason)
            for name, reason in _REJECT_REASONS.items()
        ]
    )
