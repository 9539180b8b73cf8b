"""Resolve card ownership by joining the card, account and client dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.text import full_name
from tellerhouse.operators.intervals import (
    as_of,
    expand_periods_at_timestamps,
    has_few_versions,
    join_at,
    join_overlapping,
    get_known_periods,
    live,
    lookup_at,
    get_versions_at,
)
from tellerhouse.operators.joins import lookup_join
from tellerhouse.session import run_concurrently

OWNER_COLUMNS = (
    "card_num",
    "account_num",
    "account_valid_to",
    "client_id",
    "fio",
    "passport_num",
    "passport_valid_to",
    "phone",
)


class OwnershipChain(NamedTuple):
    """The three dimension histories that link a card to its owner."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame

    def links(
        self, select_versions: Callable[[DataFrame], DataFrame], *extra_columns: str
    ) -> OwnershipChain:
        """Apply ``select_versions`` to each history and select the owner columns, aliased so the join keys match."""
        cards, accounts, clients = map(select_versions, self)
        with_full_name = clients.withColumn(
            "fio", full_name("first_name", "last_name", "patronymic")
        )
        return OwnershipChain(
            cards.selectExpr("card_num", "account_num", *extra_columns),
            accounts.selectExpr(
                "account_num",
                "valid_to AS account_valid_to",
                "client AS client_id",
                *extra_columns,
            ),
            with_full_name.selectExpr(
                "client_id",
                "fio",
                "passport_num",
                "passport_valid_to",
                "phone",
                *extra_columns,
            ),
        )


def card_owners(chain: OwnershipChain, now: datetime) -> DataFrame:
    """Return one row per card whose card, account and client versions are all active at ``now``."""
    return _join_chain(chain.links(lambda history: as_of(history, now)))


def card_owners_by_run(
    chain: OwnershipChain, runs: Sequence[datetime], blacklist: DataFrame | None = None
) -> DataFrame:
    """Return card owners as known at each run (``run_ts``), with their blacklist entry if ``blacklist`` is given.

    Versions are joined once, regardless of how many runs they span, and only then expanded to one row per run.
    """
    period_columns = "effective_from", "effective_to"
    cards, accounts, clients = chain.links(
        lambda history: get_known_periods(history, runs), *period_columns
    )
    enriched_clients = (
        clients if blacklist is None else with_blacklist_entry(clients, blacklist)
    )
    owners = join_overlapping(
        cards, join_overlapping(accounts, enriched_clients, "client_id"), "account_num"
    )
    blacklist_columns = [
        column for column in enriched_clients.columns if column not in clients.columns
    ]
    return expand_periods_at_timestamps(owners, runs).selectExpr(
        *OWNER_COLUMNS, "as_of_ts AS run_ts", *blacklist_columns
    )


def with_owner_at(
    events: DataFrame, chain: OwnershipChain, blacklist: DataFrame, time_column: str
) -> DataFrame:
    """Add the card owner as of ``time_column`` and their blacklist entry, dropping events with no owner.

    The three histories should be materialized. They are normally pre-joined into validity periods per card,
    so the events need only one join. Very long histories would cause a row explosion in that pre-join,
    so in that case the events are joined to each history in turn.
    """
    cards, accounts, clients = chain.links(live, "effective_from", "effective_to")
    histories = {
        "card_num": cards,
        "account_num": accounts,
        "client_id": with_blacklist_entry(clients, blacklist),
    }
    checks = [
        partial(has_few_versions, history, key)
        for key, history in zip(histories, (cards, accounts, clients))
    ]
    if all(run_concurrently(events.sparkSession, *checks)):
        account_holders = join_overlapping(
            accounts, histories["client_id"], "client_id"
        )
        events = join_at(
            events,
            join_overlapping(cards, account_holders, "account_num"),
            "card_num",
            time_column,
        )
    else:
        for key, history in histories.items():
            events = lookup_at(events, history, key, time_column)
    return events.filter("fio IS NOT NULL")


def with_blacklist_entry(owners: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``entry_dt`` and ``listed_ts`` from the passport's blacklist entry, or nulls if it has none."""
    entries = blacklist.selectExpr("passport_num", "entry_dt", "run_ts AS listed_ts")
    return lookup_join(owners, entries, "passport_num", "left")


def enrich_transactions(
    transactions: DataFrame, owners: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return every transaction with its card owner, if any, and a ``blacklisted`` flag."""
    enriched = lookup_join(
        transactions, with_blacklist_entry(owners, blacklist), "card_num", "left"
    )
    return enriched.selectExpr(
        "trans_id",
        "trans_date",
        "amt",
        *OWNER_COLUMNS,
        "entry_dt IS NOT NULL AS blacklisted",
    )


def find_orphan_links(chain: OwnershipChain, now: datetime) -> DataFrame:
    """Find active cards without an active account, and active accounts without an active client."""

    def check_references(
        dimension: str,
        children: DataFrame,
        key: str,
        foreign_key: str,
        parents: DataFrame,
        parent_key: str,
    ) -> DataFrame:
        references = as_of(children, now).selectExpr(
            f"'{dimension}' AS dimension",
            f"{key} AS business_key",
            f"{foreign_key} AS parent_key",
        )
        parent_versions = get_versions_at(parents, now).selectExpr(
            f"{parent_key} AS parent_key", "deleted_flg"
        )
        joined = lookup_join(references, parent_versions, "parent_key", "left")
        return joined.selectExpr(
            *references.columns,
            f"{_broken_link_cause_sql('parent_key', 'deleted_flg')} AS cause",
        )

    cards = check_references(
        "cards", chain.cards, "card_num", "account_num", chain.accounts, "account_num"
    )
    accounts = check_references(
        "accounts", chain.accounts, "account_num", "client", chain.clients, "client_id"
    )
    return cards.union(accounts).filter("cause IS NOT NULL")


def find_broken_chains(
    cards_in_use: DataFrame, chain: OwnershipChain, now: datetime
) -> DataFrame:
    """Return the input cards that have no owner, with the first ``broken_link`` and its ``cause``."""
    join_steps = (
        ("card", "card_num", chain.cards, ["account_num"]),
        ("account", "account_num", chain.accounts, ["client AS client_id"]),
        ("client", "client_id", chain.clients, []),
    )
    joined, broken_link_exprs = cards_in_use, []
    for link, key, history, foreign_keys in join_steps:
        versions = get_versions_at(history, now).selectExpr(
            key, *foreign_keys, f"deleted_flg AS {link}_flg"
        )
        joined = lookup_join(joined, versions, key, "left")
        cause = _broken_link_cause_sql(key, f"{link}_flg")
        broken_link_exprs.append(
            F.expr(
                f"IF({cause} IS NULL, NULL, struct('{link}' AS broken_link, {cause} AS cause))"
            )
        )
    broken_chains = joined.withColumn(
        "first_break", F.coalesce(*broken_link_exprs)
    ).filter("first_break IS NOT NULL")
    return broken_chains.selectExpr(*cards_in_use.columns, "first_break.*")


def _broken_link_cause_sql(key: str, deleted_column: str) -> str:
    """Build a SQL expression giving the reason ``key`` matches no active version, or null if it matches one."""
    return f"""
        CASE
            WHEN {key} IS NULL THEN 'no_reference'
            WHEN {deleted_column} IS NULL THEN 'unknown'
            WHEN {deleted_column} = 'Y' THEN 'deleted'
        END
    """


def _join_chain(chain: OwnershipChain, *extra_keys: str) -> DataFrame:
    account_holders = lookup_join(
        chain.accounts, chain.clients, ["client_id", *extra_keys]
    )
    return lookup_join(
        chain.cards, account_holders, ["account_num", *extra_keys]
    ).selectExpr(*OWNER_COLUMNS, *extra_keys)
