"""SCD2 history queries. Queries that do not need raw extracts also accept a warehouse path as ``folder``."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.functions.times import INITIAL_WATERMARK, timestamp_text
from tellerhouse.history import changes, reconcile, repair
from tellerhouse.operators import intervals
from tellerhouse.operators.marks import extract_changes_and_keys, read_watermarks
from tellerhouse.operators.scd2 import format_for_export, scd2_apply
from tellerhouse.operators.staging import (
    conform,
    profile_extracts,
    build_key_observations,
)
from tellerhouse.plans.loader import Loader
from tellerhouse.plans.tables import DEFAULT_REPORT_TIME, Tables
from tellerhouse.schemas import ACCOUNTS, CLIENTS, DIMENSIONS, LANDED_SCHEMAS
from tellerhouse.screening import owners
from tellerhouse.session import run_concurrently
from tellerhouse.sources.landed import (
    get_latest_extract,
    read_landed,
    filter_by_runs,
    runs_of,
)
from tellerhouse.storage.warehouse import Table, Warehouse

REPAIRED_ACCOUNTS = Table(
    "repaired_account_history", LANDED_SCHEMAS["legacy_account_hist"]
)
UNREPAIRABLE_ACCOUNTS = Table(
    "legacy_account_rejects", f"{LANDED_SCHEMAS['legacy_account_hist']}, reason string"
)
REBUILT_ACCOUNTS = Table(
    "rebuilt_account_history", LANDED_SCHEMAS["legacy_account_hist"]
)


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current record for each client."""
    current_clients = intervals.current_rows(Tables(spark, folder).history(CLIENTS))
    return current_clients.selectExpr(
        CLIENTS.key, *CLIENTS.attributes, "effective_from"
    )


def as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of all accounts as of each run timestamp, based on the fully loaded history."""
    run_timestamps, history = run_concurrently(
        spark,
        lambda: runs_of(read_landed(spark, folder, ACCOUNTS.source)),
        lambda: Tables(spark, folder).history(ACCOUNTS),
    )
    snapshots = intervals.as_of_timestamps(history, run_timestamps)
    return snapshots.selectExpr(
        "as_of_ts", ACCOUNTS.key, *ACCOUNTS.attributes, "effective_from"
    )


def match_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview merging the latest account extract into the history built from earlier extracts."""
    extracts = read_landed(spark, folder, ACCOUNTS.source)
    profile = profile_extracts(extracts, ACCOUNTS)
    *prior_runs, latest_run = profile.runs or [INITIAL_WATERMARK]
    prior_profile = replace(
        profile, marks={run: profile.marks[run] for run in prior_runs}
    )
    history = scd2_apply(
        None, filter_by_runs(extracts, prior_runs), ACCOUNTS, prior_profile
    )
    observations = build_key_observations(
        filter_by_runs(extracts, [latest_run]), ACCOUNTS, profile
    )
    return reconcile.match_changes(history, observations, ACCOUNTS, latest_run)


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients that differ between the warehouse and the latest extract."""
    extract, history = run_concurrently(
        spark,
        lambda: conform(
            get_latest_extract(read_landed(spark, folder, CLIENTS.source)), CLIENTS
        ),
        lambda: Tables(spark, folder).history(CLIENTS),
    )
    return reconcile.reconcile(history, extract, CLIENTS)


def client_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of client changes with old and new values."""
    tables = Tables(spark, folder)
    return changes.build_change_log(tables.reusable(tables.history(CLIENTS)), CLIENTS)


def dimension_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted, updated, deleted and reactivated keys per dimension and day."""
    return changes.count_daily_changes(_load_all_histories(spark, folder))


def history_merge_log(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted, updated, deleted and reactivated keys per dimension and merge run."""
    return changes.count_changes_by_run(_load_all_histories(spark, folder))


def card_ownership_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which each card belonged to one account and client."""
    timeline = changes.build_ownership_timeline(
        Tables(spark, folder).chain(reusable=True)
    )
    return timeline.withColumn("owned_to", timestamp_text("owned_to"))


def orphan_links(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Find active cards with no active account and active accounts with no active client."""
    return owners.find_orphan_links(Tables(spark, folder).chain(), now)


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report integrity violations in the legacy history for each affected account."""
    return repair.audit_history(
        read_landed(spark, folder, "legacy_account_hist"), ACCOUNTS.key
    )


def history_repair(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a repaired copy of the legacy account history, quarantining rows with a null key."""
    legacy_history = read_landed(spark, folder, "legacy_account_hist")
    null_key_rows = legacy_history.filter(f"{ACCOUNTS.key} IS NULL").selectExpr(
        "*", "'no_key' AS reason"
    )
    transaction = (warehouse or Warehouse.temporary(spark)).begin()
    run_concurrently(
        spark,
        lambda: transaction.replace(
            REPAIRED_ACCOUNTS, repair.repair_history(legacy_history, ACCOUNTS)
        ),
        lambda: transaction.replace(UNREPAIRABLE_ACCOUNTS, null_key_rows),
    )
    transaction.commit()
    return format_for_export(transaction.read(REPAIRED_ACCOUNTS))


def history_continue(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Migrate the legacy account history and watermark, then load incrementally from changed rows and source keys.

    The repaired history becomes the warehouse dimension, which daily runs then extend. Legacy tables are not modified.
    """
    repaired_history = repair.repair_history(
        read_landed(spark, folder, "legacy_account_hist"), ACCOUNTS
    )
    legacy_watermark = read_watermarks(read_landed(spark, folder, "load_marks"))[
        ACCOUNTS.mark
    ]
    loader = Loader(warehouse or Warehouse.temporary(spark))
    loader.adopt_history(ACCOUNTS, repaired_history, legacy_watermark)
    source = read_landed(spark, folder, ACCOUNTS.source)
    loader.load_dimension(
        ACCOUNTS,
        extract_changes_and_keys(source, ACCOUNTS, loader.marks[ACCOUNTS.mark]),
    )
    loader.finish()
    return format_for_export(loader.tables.read(ACCOUNTS.table))


def history_rebuild(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and write the account history from all retained extracts, ignoring watermarks."""
    rebuilt_history = repair.rebuild_history(
        conform(read_landed(spark, folder, ACCOUNTS.source), ACCOUNTS), ACCOUNTS
    )
    return format_for_export(
        (warehouse or Warehouse.temporary(spark)).store(
            REBUILT_ACCOUNTS, rebuilt_history
        )
    )


def _load_all_histories(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    histories = Tables(spark, folder).histories(*DIMENSIONS)
    return {
        dimension.name: history for dimension, history in zip(DIMENSIONS, histories)
    }
