"""Query wrappers that replay a folder of landed inputs through a stream and return the table it maintains.

The stream is stopped after every delivery and resumed from its checkpoint. By default, all earlier runs are
delivered together, followed by the latest. With ``run_by_run``, each is delivered separately; the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellerhouse.operators.scd2 import format_for_export
from tellerhouse.plans.tables import DEFAULT_REPORT_TIME, Tables
from tellerhouse.schemas import (
    CLIENTS,
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
    SOURCE_SCHEMAS,
    TERMINALS,
)
from tellerhouse.screening.owners import card_owners
from tellerhouse.session import run_concurrently
from tellerhouse.sources.drop_folder import DropFolder
from tellerhouse.sources.landed import landed_by, read_inputs, read_landed
from tellerhouse.sources.replay import Backlog, replay_deliveries, restore_drop_files
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import Warehouse
from tellerhouse.streaming import activity, alerts, loads
from tellerhouse.streaming.runner import read_inbox


def stream_transactions(
    spark: SparkSession, folder: str, *, run_by_run: bool = False
) -> DataFrame:
    """Build the transaction fact table by ingesting files as they arrive."""
    warehouse = Warehouse.temporary(spark)
    backlog = Backlog(
        spark, restore_drop_files(read_landed(spark, folder, "drop_files")).path
    )
    for _ in replay_deliveries([backlog], run_by_run=run_by_run):
        loads.consume_transaction_files(
            DropFolder(spark, backlog.inbox, encoded_names=True), warehouse
        )
    return warehouse.read(FACT_TRANSACTIONS)


def stream_scd2(
    spark: SparkSession, folder: str, *, run_by_run: bool = False
) -> DataFrame:
    """Build the client SCD2 history from a stream of extracts."""
    start = partial(loads.start_history, dimension=CLIENTS)
    return format_for_export(
        _replay(spark, folder, [CLIENTS.source], start, run_by_run).read(CLIENTS.table)
    )


def stream_terminal_snapshots(
    spark: SparkSession, folder: str, *, run_by_run: bool = False
) -> DataFrame:
    """Build the terminal SCD2 history from a stream of full snapshots."""
    start = partial(loads.start_history, dimension=TERMINALS)
    return format_for_export(
        _replay(spark, folder, [TERMINALS.source], start, run_by_run).read(
            TERMINALS.table
        )
    )


def stream_fraud_report(
    spark: SparkSession, folder: str, *, run_by_run: bool = False
) -> DataFrame:
    """Build the fraud report, screening each transaction once on arrival."""
    warehouse = Warehouse.temporary(spark)
    backlog = Backlog.of_rows(read_landed(spark, folder, "transaction_feed"))
    reference_inputs = read_inputs(spark, folder, ("blacklist_feed", *SOURCE_SCHEMAS))
    for last_run in replay_deliveries([backlog], run_by_run=run_by_run):
        feed = read_inbox(spark, backlog.inbox, "transaction_feed")
        loads.start_fraud_report(
            feed, warehouse, partial(landed_by, reference_inputs, last_run)
        ).awaitTermination()
    return warehouse.read(FRAUD_REPORT)


def stream_blacklist_hits(
    spark: SparkSession,
    folder: str,
    now: datetime = DEFAULT_REPORT_TIME,
    *,
    run_by_run: bool = False,
) -> DataFrame:
    """Match transactions to blacklisted passports in either arrival order, using card owners as of ``now``."""
    owners = materialize(
        card_owners(Tables(spark, folder).chain(), now).select(
            "card_num", "passport_num"
        ),
        "owners",
    )
    start = partial(alerts.start_blacklist_hits, owners=owners)
    return _replay(
        spark, folder, ["transaction_feed", "blacklist_feed"], start, run_by_run
    ).read(alerts.BLACKLIST_HITS)


def stream_terminal_hourly(
    spark: SparkSession, folder: str, *, run_by_run: bool = False
) -> DataFrame:
    """Return transaction counts, decline counts and turnover per terminal and hour."""
    warehouse = _replay(
        spark, folder, ["transaction_feed"], activity.start_terminal_hours, run_by_run
    )
    return warehouse.read(activity.TERMINAL_HOURS)


def stream_card_sessions(
    spark: SparkSession, folder: str, *, run_by_run: bool = False
) -> DataFrame:
    """Sessionize each card's transactions."""
    warehouse = _replay(
        spark, folder, ["transaction_feed"], activity.start_card_sessions, run_by_run
    )
    return warehouse.read(activity.CARD_SESSIONS)


def stream_amount_guessing(
    spark: SparkSession, folder: str, *, run_by_run: bool = False
) -> DataFrame:
    """Return the amount-guessing alerts that are still active after the last run."""
    warehouse = _replay(
        spark, folder, ["transaction_feed"], alerts.start_guessing_alerts, run_by_run
    )
    return warehouse.read(alerts.GUESSING_ALERTS)


def _replay(
    spark: SparkSession,
    folder: str,
    inputs: list[str],
    start: Callable[..., StreamingQuery],
    run_by_run: bool,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    backlogs = run_concurrently(
        spark,
        *[
            partial(Backlog.of_rows, read_landed(spark, folder, name))
            for name in inputs
        ],
    )
    for _ in replay_deliveries(backlogs, run_by_run=run_by_run):
        streams = [
            read_inbox(spark, backlog.inbox, name)
            for backlog, name in zip(backlogs, inputs)
        ]
        start(*streams, warehouse).awaitTermination()
    return warehouse
