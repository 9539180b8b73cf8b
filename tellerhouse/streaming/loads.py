"""Streams that load the core warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerhouse.plans.loader import Loader
from tellerhouse.schemas import BANK_DIMENSIONS, FACT_BLACKLIST, QUARANTINE, Dimension
from tellerhouse.session import run_concurrently
from tellerhouse.sources.drop_folder import DropFolder
from tellerhouse.sources.landed import runs_of
from tellerhouse.sources.transaction_files import (
    to_transaction_feed,
    get_malformed_lines,
    parse_lines,
    scan_lines,
)
from tellerhouse.storage.warehouse import Warehouse
from tellerhouse.streaming.runner import start_loading


def consume_transaction_files(
    folder: DropFolder, warehouse: Warehouse, archive: str | None = None
) -> None:
    """Ingest the drop folder's transaction files into the fact table, then archive them.

    Spark never reads a path twice, but branches reuse file names. New files are therefore given unique
    names and moved to an intake folder next to the archive, which the stream reads. They are archived
    once checkpointed. Files left there by an interrupted call are picked up by the next one.
    """
    archive = (archive or f"{warehouse.root}/archive").rstrip("/")
    folder.move(
        folder.files_of("transactions"),
        f"{archive}-intake",
        lambda name: f"{name}.{uuid4().hex}",
    )
    intake = DropFolder(
        folder.spark, f"{archive}-intake", encoded_names=folder.encoded_names
    )

    def ingest(loader: Loader, batch_df: DataFrame) -> None:
        lines = parse_lines(batch_df).withColumn(
            "file_name", F.regexp_replace("file_name", r"\.\w+$", "")
        )
        run_concurrently(
            loader.spark,
            lambda: loader.add_transactions(to_transaction_feed(lines)),
            lambda: loader.tables.append(QUARANTINE, get_malformed_lines(lines)),
        )

    if pending_files := intake.files_of("transactions"):
        start_loading(
            "transaction_files", scan_lines(intake, streaming=True), warehouse, ingest
        ).awaitTermination()
        intake.move(pending_files, archive, lambda name: name.rpartition(".")[0])


def start_history(
    extracts: DataFrame,
    warehouse: Warehouse,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of full extracts into the dimension's SCD2 history. Extracts in one batch apply sequentially."""

    def merge_batch(loader: Loader, batch_df: DataFrame) -> None:
        loader.load_dimension(dimension, batch_df)

    return start_loading(dimension.table.name, extracts, warehouse, merge_batch, every)


def start_fraud_report(
    feed: DataFrame,
    warehouse: Warehouse,
    get_inputs: Callable[[], Mapping[str, DataFrame]],
    every: str | None = None,
) -> StreamingQuery:
    """Screen each new transaction once, against the warehouse state as of its run.

    ``get_inputs`` returns the blacklist feed and the three extracts landed so far, keyed by name. If any of their
    tables is missing a run in the batch, they are loaded first, so the stream never gets ahead of the histories.
    """

    def load_missing_runs(loader: Loader, batch_df: DataFrame) -> None:
        tables = [FACT_BLACKLIST, *(dimension.table for dimension in BANK_DIMENSIONS)]
        loaded_runs = set.intersection(
            *[set(loader.tables.runs(table)) for table in tables]
        )
        if not (loaded_runs and loaded_runs.issuperset(runs_of(batch_df))):
            loader.load_inputs(get_inputs())

    def screen_batch(loader: Loader, batch_df: DataFrame) -> None:
        run_concurrently(
            loader.spark,
            lambda: loader.add_transactions(batch_df),
            lambda: load_missing_runs(loader, batch_df),
        )
        loader.load_report()

    return start_loading("fraud_report", feed, warehouse, screen_batch, every)
