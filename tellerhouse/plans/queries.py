"""Load jobs exposed as queries over a folder of landed inputs.

Each job brings ``warehouse`` up to date and returns the table that it maintains. If no warehouse
is given, the job uses an empty temporary one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.functions.times import INITIAL_WATERMARK, timestamp_ntz_lit
from tellerhouse.operators.facts import (
    get_blacklist_rejects,
    get_rejected_transactions,
    get_valid_blacklist_entries,
)
from tellerhouse.operators.marks import (
    filter_changed_since,
    compute_watermark,
    build_watermark_row,
    read_watermarks,
)
from tellerhouse.operators.scd2 import format_for_export
from tellerhouse.operators.staging import change_time, conform, extract_rejects
from tellerhouse.plans import daily, feeds
from tellerhouse.plans.loader import Loader
from tellerhouse.plans.recovery import simulate_restart, row_counts_by_run
from tellerhouse.plans.tables import DEFAULT_REPORT_TIME, Tables
from tellerhouse.schemas import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    BLACKLIST_WATERMARK,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FILE_LOG,
    FRAUD_REPORT,
    LOAD_MARKS,
    QUARANTINE,
    REPORT_WATERMARK,
    SOURCE_SCHEMAS,
    TERMINALS,
    TERMINALS_WATERMARK,
    TRANSACTION_REJECTS,
    Dimension,
)
from tellerhouse.screening import report
from tellerhouse.session import run_concurrently
from tellerhouse.sources.landed import (
    DAILY_INPUTS,
    get_latest_extract,
    read_inputs,
    read_landed,
    filter_by_runs,
    runs_of,
)
from tellerhouse.sources.replay import restore_drop_files
from tellerhouse.storage.warehouse import Table, Warehouse


def daily_run(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the daily job for each day of archived files and extracts, in order, and return the fraud report."""
    warehouse = warehouse or Warehouse.temporary(spark)
    extracts = read_inputs(spark, folder, SOURCE_SCHEMAS)
    drop_files, extract_runs = run_concurrently(
        spark,
        lambda: restore_drop_files(read_landed(spark, folder, "drop_files")),
        lambda: runs_of(*extracts.values()),
    )
    for run in sorted({*drop_files.folders, *extract_runs}):
        sources = {name: filter_by_runs(df, [run]) for name, df in extracts.items()}
        daily.daily_run(
            drop_files.of_run(run) if run in drop_files.folders else None,
            sources,
            warehouse,
            run,
        )
    return warehouse.read(FRAUD_REPORT)


def daily_run_backfill(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill all landed days in one load and return the same fraud report as sequential daily runs."""
    warehouse = warehouse or Warehouse.temporary(spark)
    daily.backfill(read_inputs(spark, folder, DAILY_INPUTS), warehouse)
    return warehouse.read(FRAUD_REPORT)


def daily_run_restart(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Interrupt the last run between writes, restart it, then rerun it. Return table row counts after each run."""
    warehouse = warehouse or Warehouse.temporary(spark)
    inputs = read_inputs(spark, folder, DAILY_INPUTS)
    runs = runs_of(*inputs.values())
    simulate_restart(inputs, warehouse, runs)
    return row_counts_by_run(warehouse.snapshot(), runs)


def load_feeds(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the archived files into the landing tables and the transaction fact, and return each file's status."""
    warehouse = warehouse or Warehouse.temporary(spark)
    feeds.load_feeds(
        restore_drop_files(read_landed(spark, folder, "drop_files")), warehouse
    )
    return warehouse.read(FILE_LOG).drop("size")


def fact_transactions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the transaction fact, deduplicating valid transactions by ID and keeping the earliest run's row."""
    feed = read_landed(spark, folder, "transaction_feed")
    return _load(
        spark,
        warehouse,
        FACT_TRANSACTIONS,
        lambda loader: loader.load_transactions(feed),
    )


def fact_blacklist(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the blacklist fact, deduplicating by passport and keeping the earliest run's row."""
    feed = read_landed(spark, folder, "blacklist_feed")
    return _load(
        spark, warehouse, FACT_BLACKLIST, lambda loader: loader.load_blacklist(feed)
    )


def dim_clients(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the SCD2 history of client names, passports and phone numbers."""
    return _load_history(spark, folder, warehouse, CLIENTS)


def dim_accounts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the SCD2 history of account expiry dates and owners."""
    return _load_history(spark, folder, warehouse, ACCOUNTS)


def dim_cards(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the SCD2 history of card-to-account assignments."""
    return _load_history(spark, folder, warehouse, CARDS)


def dim_terminals(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the SCD2 history of terminal types and locations from full snapshots without change timestamps."""
    return _load_history(spark, folder, warehouse, TERMINALS)


def stage_clients(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each run's new and changed clients."""
    return _load_staging(spark, folder, warehouse, CLIENTS)


def stage_accounts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each run's new and changed accounts."""
    return _load_staging(spark, folder, warehouse, ACCOUNTS)


def stage_cards(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each run's new and changed cards."""
    return _load_staging(spark, folder, warehouse, CARDS)


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed transactions that fail validation, with their raw values and rejection reason."""
    rejects = get_rejected_transactions(read_landed(spark, folder, "transaction_feed"))
    return Warehouse.temporary(spark).store(TRANSACTION_REJECTS, rejects)


def source_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source, terminal and blacklist rows that are quarantined because they cannot be loaded."""
    dimension_rejects = [
        extract_rejects(read_landed(spark, folder, dimension.source), dimension)
        for dimension in DIMENSIONS
    ]
    rejects = reduce(
        DataFrame.union,
        dimension_rejects,
        get_blacklist_rejects(read_landed(spark, folder, "blacklist_feed")),
    )
    return Warehouse.temporary(spark).store(QUARANTINE, rejects).drop("record")


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the latest extracts that changed after the watermarks in ``load_marks``."""
    watermarks = read_watermarks(read_landed(spark, folder, "load_marks"))

    def get_changed_rows(dimension: Dimension) -> DataFrame:
        watermark = watermarks[dimension.mark]
        return filter_changed_since(
            get_latest_extract(read_landed(spark, folder, dimension.source)), watermark
        ).select(
            F.lit(dimension.mark.table_name).alias("source"),
            F.col(dimension.key_field.source_name).alias("raw_key"),
            change_time(dimension).alias("change_ts"),
            timestamp_ntz_lit(watermark).alias("mark"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *[partial(get_changed_rows, dimension) for dimension in BANK_DIMENSIONS],
        ),
    )


def advance_watermark(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    now: datetime = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Import the watermarks in ``load_marks`` and advance them based on the landed inputs."""
    tables = Tables(spark, folder)
    inputs = read_inputs(spark, folder, (*DAILY_INPUTS, "load_marks"))

    def propose_watermarks(loader: Loader) -> None:
        loader.propose_marks(inputs["load_marks"])
        for dimension in BANK_DIMENSIONS:
            conformed = conform(
                filter_changed_since(inputs[dimension.source], INITIAL_WATERMARK),
                dimension,
            )
            loader.propose_marks(
                compute_watermark(
                    conformed.dropna(subset=dimension.key), "change_ts", dimension.mark
                )
            )
        loader.propose_marks(
            compute_watermark(inputs["terminal_feed"], "run_ts", TERMINALS_WATERMARK)
        )
        loader.propose_marks(
            compute_watermark(
                get_valid_blacklist_entries(inputs["blacklist_feed"]),
                "entry_dt",
                BLACKLIST_WATERMARK,
            )
        )
        events = report.fraud_report(
            tables.transactions(), tables.chain(), tables.blacklist(), now
        )
        loader.propose_marks(compute_watermark(events, "event_dt", REPORT_WATERMARK))

    return _load(spark, warehouse, LOAD_MARKS, propose_watermarks)


def fraud_report(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    now: datetime = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Report transactions made with an expired or blacklisted passport (type 1) or an expired account (type 2).

    Brings the warehouse's facts and dimensions up to date, then screens all previously unscreened
    transactions as of ``now``.
    """
    inputs = read_inputs(
        spark, folder, ("transaction_feed", "blacklist_feed", *SOURCE_SCHEMAS)
    )

    def load_and_screen(loader: Loader) -> None:
        loader.load_inputs(inputs)
        loader.load_report(now)

    return _load(spark, warehouse, FRAUD_REPORT, load_and_screen)


def fraud_report_since_mark(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    now: datetime = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Append and return only the events after the report watermark. Late-arriving transactions are missed.

    Uses the later of the warehouse's watermark and the one in ``load_marks``. This is an alternative to
    the daily run's screening; running both on the same warehouse would report duplicate events.
    """
    tables = Tables(spark, folder)
    landed_watermarks = read_landed(spark, folder, "load_marks")
    loader = Loader(warehouse or Warehouse.temporary(spark))
    watermark = max(
        loader.marks[REPORT_WATERMARK],
        read_watermarks(landed_watermarks)[REPORT_WATERMARK],
    )
    new_transactions = tables.transactions().filter(
        F.col("trans_date") > timestamp_ntz_lit(watermark)
    )
    appended = loader.add_to_report(
        report.fraud_report(new_transactions, tables.chain(), tables.blacklist(), now)
    )
    loader.propose_marks(build_watermark_row(spark, watermark, REPORT_WATERMARK))
    loader.finish()
    return appended


def _load_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None, dimension: Dimension
) -> DataFrame:
    extracts = read_landed(spark, folder, dimension.source)
    history = _load(
        spark,
        warehouse,
        dimension.table,
        lambda loader: loader.load_dimension(dimension, extracts),
    )
    return format_for_export(history)


def _load_staging(
    spark: SparkSession, folder: str, warehouse: Warehouse | None, dimension: Dimension
) -> DataFrame:
    extracts = read_landed(spark, folder, dimension.source)
    return _load(
        spark,
        warehouse,
        dimension.staging_table,
        lambda loader: loader.load_staging(dimension, extracts),
    )


def _load(
    spark: SparkSession,
    warehouse: Warehouse | None,
    table: Table,
    step: Callable[[Loader], None],
) -> DataFrame:
    loader = Loader(warehouse or Warehouse.temporary(spark))
    step(loader)
    loader.finish()
    return loader.tables.read(table)
