"""Fact and dimension tables for reports, read from a warehouse or derived directly from landed inputs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.operators.facts import build_blacklist_fact, build_transaction_fact
from tellerhouse.operators.scd2 import build_history
from tellerhouse.plans.loader import KEEP_NULL_EXPIRY
from tellerhouse.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    TERMINALS,
    Dimension,
)
from tellerhouse.screening.owners import OwnershipChain
from tellerhouse.screening.places import locate_transactions
from tellerhouse.session import run_concurrently
from tellerhouse.sources.landed import read_landed, runs_of
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import Warehouse

# Default as-of time at which reports evaluate expiry dates and ownership.
DEFAULT_REPORT_TIME = datetime(2024, 1, 31, 15, 33)


class Tables:
    """Read access to the warehouse tables for ``folder``.

    If the folder is a warehouse, all tables are read from a single snapshot. Otherwise the folder
    holds landed inputs, and the tables are derived from them using the same rules as a load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, keep_null_expiry: bool = False
    ) -> None:
        warehouse = Warehouse(spark, folder)
        self.spark = spark
        self._folder = folder
        self._stored = warehouse.snapshot() if warehouse.exists() else None
        self._keep_null_expiry = keep_null_expiry
        if (
            self._stored
            and keep_null_expiry
            and not self._stored.manifest.policies.get(KEEP_NULL_EXPIRY)
        ):
            raise ValueError(
                f"{folder} stores missing expiries as past dates; use landed inputs instead"
            )

    def transactions(self) -> DataFrame:
        if self._stored:
            return self._stored.read(FACT_TRANSACTIONS)
        return build_transaction_fact(self._landed("transaction_feed"))

    def delivered_transactions(self) -> DataFrame:
        """Return the cheapest source of transaction ``run_ts`` values: the stored fact if any, else the raw feed."""
        return self.transactions() if self._stored else self._landed("transaction_feed")

    def transaction_runs(self) -> list[datetime]:
        """Return the runs that delivered transactions, oldest first."""
        return runs_of(self.delivered_transactions())

    def blacklist(self) -> DataFrame:
        if self._stored:
            return self._stored.read(FACT_BLACKLIST)
        return build_blacklist_fact(self._landed("blacklist_feed"))

    def history(self, dimension: Dimension) -> DataFrame:
        if self._stored:
            return self._stored.read(dimension.table)
        if self._keep_null_expiry:
            dimension = dimension.keeping_null_expiry()
        return build_history(self._landed(dimension.source), dimension)

    def histories(
        self, *dimensions: Dimension, reusable: bool = False
    ) -> list[DataFrame]:
        """Read or build the SCD2 histories of several dimensions concurrently."""

        def get_history(dimension: Dimension) -> DataFrame:
            return (
                self.reusable(self.history(dimension))
                if reusable
                else self.history(dimension)
            )

        return run_concurrently(
            self.spark, *[partial(get_history, dimension) for dimension in dimensions]
        )

    def chain(self, *, reusable: bool = False) -> OwnershipChain:
        return OwnershipChain(
            *self.histories(CARDS, ACCOUNTS, CLIENTS, reusable=reusable)
        )

    def located_transactions(self) -> DataFrame:
        """Return transactions enriched with their terminal's type, city and status as of the transaction time."""
        return locate_transactions(self.transactions(), self.history(TERMINALS))

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize a derived table or projection for repeated reads. Stored tables are returned unchanged."""
        return df if self._stored else materialize(df, "table")

    def _landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self._folder, name)
