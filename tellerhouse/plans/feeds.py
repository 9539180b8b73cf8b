"""Drop folder ingestion: land the three feeds, log every file, and archive the processed files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.facts import validate_transactions, blacklist_reject_reason
from tellerhouse.operators.staging import clean_field
from tellerhouse.plans.loader import Loader
from tellerhouse.schemas import FILE_LOG, LANDING_BLACKLIST, TERMINALS
from tellerhouse.session import run_concurrently
from tellerhouse.sources.drop_folder import UNKNOWN_FEED, DropFolder, classify_feed
from tellerhouse.sources.landed import filter_by_runs
from tellerhouse.sources.transaction_files import (
    to_transaction_feed,
    get_malformed_lines,
    parse_lines,
    scan_lines,
)
from tellerhouse.sources.workbooks import (
    BLACKLIST_SHEET,
    SHEETS,
    TERMINAL_SHEET,
    decode_workbooks,
    sheet_fields_sql,
    get_sheet_rows,
    get_unreadable_workbooks,
)
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Delivery:
    """The file ``listing``, parsed text ``lines`` and ``workbooks`` for a set of runs. Each file is decoded once."""

    listing: DataFrame
    lines: DataFrame
    workbooks: DataFrame

    @classmethod
    def read(cls, folder: DropFolder, runs: list[datetime]) -> Delivery:
        # List files before reading them, so that a file arriving in between is never archived unread.
        listing = filter_by_runs(folder.listing(), runs)
        lines, workbooks = run_concurrently(
            folder.spark,
            lambda: parse_lines(filter_by_runs(scan_lines(folder), runs)),
            lambda: materialize(
                filter_by_runs(decode_workbooks(folder, *SHEETS), runs), "sheets"
            ),
        )
        return cls(listing, lines, workbooks)

    def feeds(self) -> dict[str, DataFrame]:
        """Return the three feeds in their landing schemas, keyed by feed name."""
        return {
            "transaction_feed": to_transaction_feed(self.lines),
            "terminal_feed": get_sheet_rows(self.workbooks, TERMINAL_SHEET).selectExpr(
                *TERMINAL_SHEET.fields, "run_ts"
            ),
            "blacklist_feed": get_sheet_rows(
                self.workbooks, BLACKLIST_SHEET
            ).selectExpr(*BLACKLIST_SHEET.fields, "run_ts"),
        }

    def file_log(self) -> DataFrame:
        """Return one row per file with its feed, load status, and counts of rows read and rejected."""
        sheets = self.workbooks.selectExpr(
            "*", *sheet_fields_sql(TERMINAL_SHEET), *sheet_fields_sql(BLACKLIST_SHEET)
        )
        is_rejected = (
            F.when(F.col("problem").isNotNull(), None)
            .when(
                F.col("feed") == TERMINAL_SHEET.feed,
                clean_field(TERMINALS.key_field).isNull(),
            )
            .when(
                F.col("feed") == BLACKLIST_SHEET.feed,
                blacklist_reject_reason().isNotNull(),
            )
        )
        input_dfs = [
            self.listing,
            validate_transactions(self.lines).selectExpr(
                "run_ts", "file_name", "reason IS NOT NULL AS rejected"
            ),
            sheets.select(
                "run_ts", "file_name", is_rejected.alias("rejected"), "problem"
            ),
        ]
        metrics = (
            "max(size) AS size",
            "count(rejected) AS rows_read",
            "count_if(rejected) AS rows_rejected",
        )
        status = f"CASE WHEN feed = '{UNKNOWN_FEED}' THEN 'ignored' WHEN problems > 0 THEN 'unreadable' ELSE 'loaded' END"
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
            )
            .groupBy("run_ts", "file_name")
            .agg(*map(F.expr, (*metrics, "count(problem) AS problems")))
            .filter("size IS NOT NULL")
            .withColumn("feed", classify_feed("file_name"))
            .selectExpr("*", f"{status} AS status")
        )


def load_files(loader: Loader, folder: DropFolder, runs: Iterable[datetime]) -> None:
    """Load the three feeds for runs whose files are not yet loaded, and record every file in the file log."""
    if pending_runs := loader.claim(FILE_LOG, runs):
        delivery = Delivery.read(folder, pending_runs)
        run_concurrently(
            loader.spark,
            lambda: loader.load_inputs(delivery.feeds()),
            lambda: _record_delivery(loader, delivery),
        )


def load_feeds(
    folder: DropFolder, warehouse: Warehouse, archive: str | None = None
) -> None:
    """Land both workbook feeds, carry them on to the blacklist and terminal history, and add new transactions.

    This is the first half of the daily run on its own. The daily run of the same time, or a backfill of
    the extracts, finishes the day later.
    """
    loader = Loader(warehouse)
    load_files(loader, folder, folder.folders)
    loader.finish()
    archive_consumed(folder, warehouse, archive)


def archive_consumed(
    folder: DropFolder, warehouse: Warehouse, archive: str | None = None
) -> None:
    """Move the feed files recorded in the file log to ``archive``, which defaults to a directory in the warehouse.

    Using the persisted log also recovers from a run that stopped just before archiving. Unrecognized
    files stay in place. Files that arrived after the load are left for the next run.
    """
    file_log_df = filter_by_runs(warehouse.read(FILE_LOG), list(folder.folders)).filter(
        "status != 'ignored'"
    )
    logged_files = set(file_log_df.select("run_ts", "file_name", "size").collect())
    processed_files = [
        file
        for file in folder.files
        if (file.run_ts, file.file_name, file.size) in logged_files
    ]
    folder.move(processed_files, archive or f"{warehouse.root}/archive")


def _record_delivery(loader: Loader, delivery: Delivery) -> None:
    """Log the files, land the blacklist rows, and quarantine malformed lines and unreadable files."""
    loader.quarantine(
        get_malformed_lines(delivery.lines).union(
            get_unreadable_workbooks(delivery.workbooks)
        )
    )
    loader.append_together(
        {
            FILE_LOG: delivery.file_log(),
            LANDING_BLACKLIST: get_sheet_rows(delivery.workbooks, BLACKLIST_SHEET),
        }
    )
