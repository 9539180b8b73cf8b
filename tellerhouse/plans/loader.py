"""Warehouse load steps shared by the batch and streaming jobs."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tellerhouse.functions.times import INITIAL_WATERMARK, OPEN_END, timestamp_sql
from tellerhouse.operators import facts
from tellerhouse.operators.joins import find_unmatched_rows, prune_by_id_blocks
from tellerhouse.operators.marks import (
    advance_watermarks,
    compute_watermark,
    build_watermark_row,
    read_watermarks,
)
from tellerhouse.operators.pruning import filter_by_files, source_file
from tellerhouse.operators.scd2 import scd2_apply
from tellerhouse.operators.staging import (
    ExtractProfile,
    extract_rejects,
    profile_extracts,
    stage,
)
from tellerhouse.schemas import (
    ACCOUNTS,
    BLACKLIST_WATERMARK,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
    LANDING_TERMINALS,
    LOAD_MARKS,
    QUARANTINE,
    REPORT_WATERMARK,
    TERMINALS,
    TRANSACTION_REJECTS,
    Dimension,
    WatermarkKey,
)
from tellerhouse.screening.owners import OwnershipChain
from tellerhouse.screening.report import fraud_report, fraud_report_by_run
from tellerhouse.session import run_concurrently
from tellerhouse.sources.landed import filter_by_runs, runs_of
from tellerhouse.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

KEEP_NULL_EXPIRY = "keep_null_expiry"
# Above this many stored deliveries, prune the fact table by ID before joining it to a new delivery.
MAX_DELIVERIES_TO_SHUFFLE = 7
# Run timestamp assigned to SCD2 versions migrated from another loader.
ADOPTION_RUN = INITIAL_WATERMARK


class OutOfOrderExtract(ValueError):
    """Raised when an extract predates an already loaded extract or the transactions to be screened against it."""


class PendingRuns(NamedTuple):
    """The ``runs`` that are new or whose row count changed, the subset to reprocess (``again``), and all ``rows``."""

    runs: list[datetime]
    again: list[datetime]
    rows: DataFrame


class Loader:
    """A warehouse load whose steps are committed atomically by :meth:`finish`.

    Processed runs are tracked per table and skipped by the ``load_`` steps, so loads are idempotent:
    rerunning a committed load writes nothing, and rerunning an uncommitted one starts from scratch.
    Steps for different tables may run concurrently.

    With ``keep_null_expiry``, a null passport or account expiry means "never expires" instead of
    defaulting to a past date. The warehouse's first load sets this policy for all later loads.
    """

    def __init__(self, warehouse: Warehouse, *, keep_null_expiry: bool = False) -> None:
        self.spark = warehouse.spark
        self.tables = warehouse.begin()
        self.keep_null_expiry = self.tables.manifest.policies.setdefault(
            KEEP_NULL_EXPIRY, keep_null_expiry
        )
        if keep_null_expiry and not self.keep_null_expiry:
            raise ValueError(
                f"{warehouse.root} already stores missing expiries as past dates"
            )
        self.marks = read_watermarks(self.tables.read(LOAD_MARKS))
        self._proposed_marks: list[DataFrame] = []
        self._quarantined: list[DataFrame] = []

    def load_inputs(self, inputs: Mapping[str, DataFrame]) -> None:
        """Load landed feeds and extracts concurrently, dispatching on input name. Missing inputs are skipped."""
        steps = {
            "transaction_feed": self.load_transactions,
            "blacklist_feed": self.load_blacklist,
            **{
                dimension.source: partial(self.load_dimension, dimension)
                for dimension in DIMENSIONS
            },
        }
        run_concurrently(
            self.spark, *[partial(steps[name], df) for name, df in inputs.items()]
        )

    def load_transactions(self, feed: DataFrame) -> None:
        """Load the transaction feed runs that are new or have gained rows since they were loaded."""
        pending = self.claim_rows(FACT_TRANSACTIONS, feed)
        if pending.runs:
            self.add_transactions(pending.rows, pending.again)

    def add_transactions(
        self, feed: DataFrame, reprocessed_runs: Sequence[datetime] = ()
    ) -> None:
        """Quarantine the feed's bad rows and append its unseen transactions. It holds the runs ``again`` anew."""
        folders = self.tables.folders(FACT_TRANSACTIONS)
        existing = folders.read()
        if (
            folders
            and max(len(folders), len(self.tables.runs(FACT_TRANSACTIONS)))
            > MAX_DELIVERIES_TO_SHUFFLE
        ):
            existing = prune_by_id_blocks(
                existing, feed.select(facts.transaction_key()), "trans_id"
            )
        new_rows = find_unmatched_rows(
            facts.build_transaction_fact(feed), existing, "trans_id"
        )
        rejects = self._new_rejects(
            TRANSACTION_REJECTS, facts.get_rejected_transactions(feed), reprocessed_runs
        )
        self.append_together(
            {FACT_TRANSACTIONS: new_rows, TRANSACTION_REJECTS: rejects}
        )

    def load_blacklist(self, feed: DataFrame) -> None:
        """Load the blacklist feed runs that are new or have gained rows since they were loaded."""
        pending = self.claim_rows(FACT_BLACKLIST, feed)
        if pending.runs:
            self.add_listings(pending.rows, pending.again)

    def add_listings(
        self, feed: DataFrame, reprocessed_runs: Sequence[datetime] = ()
    ) -> None:
        """Append new passports and quarantine invalid rows, skipping rejects stored for ``reprocessed_runs``."""
        new_rows = find_unmatched_rows(
            facts.build_blacklist_fact(feed),
            self.tables.read(FACT_BLACKLIST),
            "passport_num",
        )
        self.tables.append(FACT_BLACKLIST, new_rows)
        self.quarantine(
            self._new_rejects(
                QUARANTINE, facts.get_blacklist_rejects(feed), reprocessed_runs
            )
        )
        self.propose_marks(
            compute_watermark(
                facts.get_valid_blacklist_entries(feed), "entry_dt", BLACKLIST_WATERMARK
            )
        )

    def adopt_history(
        self, dimension: Dimension, history: DataFrame, mark: datetime
    ) -> None:
        """Bootstrap the dimension from another loader's valid SCD2 history and watermark. Later calls are no-ops.

        The migrated versions get the earliest run timestamp, so they are visible to every run.
        """
        if self.tables.folders(dimension.table):
            if ADOPTION_RUN not in self.tables.runs(dimension.table):
                raise ValueError(
                    f"{dimension.table.name} already has a history of its own"
                )
            return
        run_sql = timestamp_sql(ADOPTION_RUN)
        closed_run_sql = f"IF(effective_to = {timestamp_sql(OPEN_END)}, NULL, {run_sql}) AS closed_run_ts"
        self.tables.append(
            dimension.table,
            history.selectExpr("*", f"{run_sql} AS run_ts", closed_run_sql),
        )
        self.tables.note_runs(dimension.table, [ADOPTION_RUN])
        self.marks[dimension.mark] = mark
        self.propose_marks(build_watermark_row(self.spark, mark, dimension.mark))

    def load_dimension(self, dimension: Dimension, extracts: DataFrame) -> None:
        """Merge full extracts into the dimension's SCD2 history, oldest first."""
        if self.keep_null_expiry:
            dimension = dimension.keeping_null_expiry()
        table = dimension.table
        extracts = self._unseen_runs(table, extracts)
        profile = self._take_in(table, extracts, dimension, dimension.mark)
        if not profile.delivered_runs:
            return
        extracts = filter_by_files(extracts, profile.files)
        latest_folder = self.tables.folders(table)[-1:]
        open_versions = (
            latest_folder.read(lambda versions: versions.filter("is_open"))
            if latest_folder
            else None
        )
        self.quarantine(extract_rejects(extracts, dimension))
        writes = [
            lambda: self.tables.append(
                table, scd2_apply(open_versions, extracts, dimension, profile)
            )
        ]
        if dimension == TERMINALS and profile.runs:
            writes.append(
                lambda: self.tables.replace(
                    LANDING_TERMINALS, filter_by_runs(extracts, profile.runs[-1:])
                )
            )
        run_concurrently(self.spark, *writes)

    def load_staging(self, dimension: Dimension, extracts: DataFrame) -> None:
        """Stage new and changed rows, partitioned by run, for downstream change data consumers.

        Staging has its own watermark, so it can be scheduled independently of the SCD2 load.
        """
        table = dimension.staging_table
        extracts = self._unseen_runs(table, extracts)
        profile = self._take_in(
            table, extracts, dimension, WatermarkKey("STAGE", dimension.mark.table_name)
        )
        if profile.delivered_runs:
            self.tables.append(table, stage(extracts, dimension, profile))
            self.quarantine(extract_rejects(extracts, dimension))

    def load_report(
        self, now: datetime | None = None, *, last_run: datetime = datetime.max
    ) -> None:
        """Screen the stored transactions that have not been screened yet.

        Transactions are evaluated as of ``now`` if given, otherwise as of their own run, using only the
        data available then. In the latter case, transactions from a run after ``last_run`` raise
        :class:`OutOfOrderExtract`, because the dimension histories do not cover that run yet.
        """
        _, unscreened = self.tables.consume(FACT_TRANSACTIONS, into=FRAUD_REPORT)
        if not unscreened:
            return
        transactions = unscreened.read()
        blacklist = self.tables.read(FACT_BLACKLIST)
        chain = OwnershipChain(
            *[
                self.tables.read(dimension.table)
                for dimension in (CARDS, ACCOUNTS, CLIENTS)
            ]
        )
        if now is not None:
            self.add_to_report(fraud_report(transactions, chain, blacklist, now))
            return
        runs = runs_of(unscreened.partitions())
        if runs and runs[-1] > last_run:
            raise OutOfOrderExtract(
                f"transactions up to {runs[-1]} wait to be screened; backfill their extracts"
            )
        self.add_to_report(fraud_report_by_run(transactions, chain, blacklist, runs))

    def add_to_report(self, events: DataFrame) -> DataFrame:
        """Append events to the fraud report, queue its watermark update, and return the appended rows."""
        appended = self.tables.append(FRAUD_REPORT, events).read()
        self.propose_marks(compute_watermark(appended, "event_dt", REPORT_WATERMARK))
        return appended

    def append_together(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark,
            *[
                partial(self.tables.append, table, df)
                for table, df in rows_by_table.items()
            ],
        )

    def quarantine(self, rejects: DataFrame) -> None:
        """Buffer rows for the quarantine table. The volume is low, so :meth:`finish` stores them all in one write."""
        self._quarantined.append(rejects)

    def propose_marks(self, marks: DataFrame) -> None:
        """Queue watermark updates for the control table. They are written last and can only advance a watermark."""
        self._proposed_marks.append(marks)

    def claim(self, table: Table, runs: Iterable[datetime]) -> list[datetime]:
        """Record the runs as processed for the table and return those not already recorded."""
        pending_runs = sorted(set(runs) - set(self.tables.runs(table)))
        self.tables.note_runs(table, pending_runs)
        return pending_runs

    def claim_rows(self, table: Table, df: DataFrame) -> PendingRuns:
        """Record each run and its row count for the table, and return the pending runs, pruned to their source files.

        A load that starts while a run is still landing sees only part of it. The next load picks up the rest.
        """
        recorded_counts = self.tables.manifest.sizes.setdefault(table.name, {})
        input_counts = Counter()
        files_by_run = defaultdict(set)
        for run, file, row_count in (
            df.groupBy("run_ts", source_file(df)).count().collect()
        ):
            input_counts[run] += row_count
            files_by_run[run].add(file)
        pending_runs = sorted(
            run
            for run, row_count in input_counts.items()
            if row_count != recorded_counts.get(run.isoformat())
        )
        recorded_counts.update(
            {run.isoformat(): input_counts[run] for run in pending_runs}
        )
        reprocessed_runs = sorted(
            set(pending_runs) - set(self.claim(table, pending_runs))
        )
        pruned = filter_by_files(
            df, {file for run in pending_runs for file in files_by_run[run]}
        )
        return PendingRuns(
            pending_runs, reprocessed_runs, filter_by_runs(pruned, pending_runs)
        )

    def finish(self) -> None:
        """Write the quarantined rows, then the watermarks, and commit the load. No-op if there is nothing to write."""
        if self._quarantined:
            self.tables.append(
                QUARANTINE, reduce(DataFrame.unionByName, self._quarantined)
            )
            self._quarantined.clear()
        if self._proposed_marks:
            self.tables.replace(
                LOAD_MARKS,
                advance_watermarks(self.tables.read(LOAD_MARKS), self._proposed_marks),
            )
        if self.tables.has_writes:
            self.tables.commit()
            log.info(
                "Load %d of %s is complete",
                self.tables.manifest.sequence,
                self.tables.warehouse.root,
            )
        else:
            log.info("%s is already up to date", self.tables.warehouse.root)

    def _new_rejects(
        self, table: Table, rejects: DataFrame, reprocessed_runs: Sequence[datetime]
    ) -> DataFrame:
        return (
            rejects.exceptAll(filter_by_runs(self.tables.read(table), reprocessed_runs))
            if reprocessed_runs
            else rejects
        )

    def _unseen_runs(self, table: Table, extracts: DataFrame) -> DataFrame:
        loaded_runs = self.tables.runs(table)
        return (
            extracts.filter(
                f"run_ts NOT IN ({', '.join(map(timestamp_sql, loaded_runs))})"
            )
            if loaded_runs
            else extracts
        )

    def _take_in(
        self,
        table: Table,
        extracts: DataFrame,
        dimension: Dimension,
        mark: WatermarkKey,
    ) -> ExtractProfile:
        profile = profile_extracts(extracts, dimension, self.marks[mark])
        if profile.delivered_runs:
            earliest_run = profile.delivered_runs[0]
            loaded_runs = self.tables.runs(table)
            if loaded_runs and earliest_run < loaded_runs[-1]:
                raise OutOfOrderExtract(
                    f"{table.name} is at {loaded_runs[-1]} and cannot take the extract of {earliest_run}"
                )
            self.tables.note_runs(table, profile.delivered_runs)
        if profile.newest_change is not None:
            self.propose_marks(
                build_watermark_row(self.spark, profile.newest_change, mark)
            )
        return profile
