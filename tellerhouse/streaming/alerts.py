"""Streams that raise alerts regardless of the order in which events arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerhouse.operators.joins import lookup_join
from tellerhouse.plans.loader import Loader
from tellerhouse.schemas import FACT_BLACKLIST, FACT_TRANSACTIONS
from tellerhouse.screening.owners import with_blacklist_entry
from tellerhouse.screening.patterns import (
    GUESSING_INPUT_COLUMNS,
    GUESSING_SECONDS,
    amount_guessing,
)
from tellerhouse.session import run_concurrently
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import (
    TableFolders,
    KeyedTable,
    Load,
    Table,
    Warehouse,
)
from tellerhouse.streaming.runner import start_deriving, start_loading
from tellerhouse.streaming.touched import AffectedKeys

BLACKLIST_HITS = Table(
    "blacklist_hits",
    "trans_id string, trans_date timestamp_ntz, card_num string, "
    "passport_num string, entry_dt timestamp_ntz, alert_ts timestamp_ntz",
)
GUESSING_ALERTS = KeyedTable(
    "amount_guessing_alerts",
    "trans_id string, card_num string, trans_date timestamp_ntz, amt decimal(18,2), "
    "first_trans_id string, first_amt decimal(18,2), event_type int",
    key=("trans_id",),
)


def start_blacklist_hits(
    transaction_feed: DataFrame,
    blacklist_feed: DataFrame,
    warehouse: Warehouse,
    owners: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append to :data:`BLACKLIST_HITS` as soon as both a transaction and its owner's blacklist entry have arrived.

    New transactions are joined to all entries and earlier ones only to new entries, so each pair is emitted once.
    """

    def find_hits(transactions: TableFolders, blacklist: TableFolders) -> DataFrame:
        # Materialize the blacklisted cards first so Spark knows how few there are and avoids shuffling the fact table.
        cards = with_blacklist_entry(
            owners.select("card_num", "passport_num"), blacklist.read()
        )
        hits = lookup_join(
            transactions.read(),
            materialize(cards.filter("listed_ts IS NOT NULL"), "listed"),
            "card_num",
        )
        return hits.selectExpr("*", "greatest(run_ts, listed_ts) AS alert_ts")

    def append_hits(loader: Loader, batch_df: DataFrame) -> None:
        run_concurrently(
            loader.spark,
            lambda: loader.add_transactions(
                batch_df.filter("payment IS NOT NULL").select("payment.*")
            ),
            lambda: loader.add_listings(
                batch_df.filter("listing IS NOT NULL").select("listing.*")
            ),
        )
        tables = loader.tables
        processed, new_transactions = tables.consume(
            FACT_TRANSACTIONS, into=BLACKLIST_HITS
        )
        _, new_entries = tables.consume(FACT_BLACKLIST, into=BLACKLIST_HITS)
        hits = find_hits(new_transactions, tables.folders(FACT_BLACKLIST))
        tables.append(
            BLACKLIST_HITS,
            hits.union(find_hits(processed, new_entries)) if processed else hits,
        )

    combined_feed = transaction_feed.selectExpr("struct(*) AS payment").unionByName(
        blacklist_feed.selectExpr("struct(*) AS listing"), allowMissingColumns=True
    )
    return start_loading(
        BLACKLIST_HITS.name, combined_feed, warehouse, append_hits, every
    )


def start_guessing_alerts(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`GUESSING_ALERTS`. A late transaction can complete or invalidate a sequence.

    A new transaction only affects its card's alerts within the maximum sequence duration. Alerts on the
    affected days are recomputed from those days' transactions plus a lookback window of that duration.
    """
    return start_deriving(
        GUESSING_ALERTS, feed, warehouse, _update_guessing_alerts, every
    )


def _update_guessing_alerts(tables: Load, transactions: DataFrame) -> None:
    fact_df = tables.read(FACT_TRANSACTIONS)
    existing = tables.folders(GUESSING_ALERTS)
    if not existing:
        tables.upsert(GUESSING_ALERTS, amount_guessing(fact_df))
        return
    affected_keys = AffectedKeys(transactions, "card_num", GUESSING_SECONDS)
    filter_affected = partial(affected_keys.narrow, start="trans_date")
    ranges = fact_df.selectExpr(
        *GUESSING_INPUT_COLUMNS,
        f"trans_date + INTERVAL {GUESSING_SECONDS} SECONDS AS reach",
    )
    context = materialize(
        affected_keys.narrow(ranges, "trans_date", "reach").drop("reach"), "context"
    )
    tables.upsert(
        GUESSING_ALERTS,
        filter_affected(amount_guessing(context)),
        removing=existing.read(filter_affected),
    )
