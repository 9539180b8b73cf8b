"""Failure recovery simulation, and row counts for validating the warehouse afterwards."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import timestamps_sql
from tellerhouse.plans.daily import backfill
from tellerhouse.plans.loader import Loader
from tellerhouse.schemas import (
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
)
from tellerhouse.sources.landed import landed_by
from tellerhouse.storage.warehouse import Snapshot, Table, Warehouse


def simulate_restart(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    runs: list[datetime],
    stop_after: tuple[str, ...] = ("transaction_feed", "bank_clients"),
) -> None:
    """Load ``runs``, leaving the last one uncommitted after it has written the inputs named in ``stop_after``.

    The run is then restarted from the committed state, and rerun once more to exercise idempotency.
    """
    if len(runs) > 1:
        backfill(landed_by(inputs, runs[-2]), warehouse)
    interrupted_loader = Loader(warehouse)
    interrupted_loader.load_inputs({name: inputs[name] for name in stop_after})
    for _attempt in ("restart", "repeat"):
        backfill(inputs, warehouse)


def row_counts_by_run(snapshot: Snapshot, runs: list[datetime]) -> DataFrame:
    """Return each table's row count after each run, plus the number of open versions for SCD2 tables."""
    run_column_by_table = {
        FACT_TRANSACTIONS: "run_ts",
        FACT_BLACKLIST: "run_ts",
        FRAUD_REPORT: "report_dt",
    }
    scd2_tables = [dimension.table for dimension in DIMENSIONS]

    def get_count_deltas(table: Table, run_column: str) -> DataFrame:
        """Return each row's contribution to ``row_count`` and ``open_rows``, tagged with its run."""
        count_exprs = "1 AS row_count", "0 AS open_rows"
        return snapshot.read(table).selectExpr(
            f"{run_column} AS run_ts", f"'{table.name}' AS table_name", *count_exprs
        )

    def get_scd2_count_deltas(table: Table) -> DataFrame:
        """Return two deltas per version: +1 to both counts when inserted, and -1 to ``open_rows`` when closed."""
        insert_delta = f"run_ts, '{table.name}', 1, 1"
        close_delta = f"closed_run_ts, '{table.name}', 0, -1"
        return snapshot.read(table).selectExpr(
            f"stack(2, {insert_delta}, {close_delta})"
        )

    def quote_names(tables: Iterable[Table]) -> str:
        return ", ".join(f"'{table.name}'" for table in tables)

    zero_deltas_sql = f"SELECT explode({timestamps_sql(runs)}), col, 0, 0 FROM explode(array({quote_names([*run_column_by_table, *scd2_tables])}))"
    deltas = [
        *(
            get_count_deltas(table, run_column)
            for table, run_column in run_column_by_table.items()
        ),
        *map(get_scd2_count_deltas, scd2_tables),
        snapshot.warehouse.spark.sql(zero_deltas_sql),
    ]
    cumulative_window = "OVER (PARTITION BY table_name ORDER BY run_ts)"
    return (
        reduce(DataFrame.union, deltas)
        .filter("run_ts IS NOT NULL")
        .groupBy("run_ts", "table_name")
        .agg(
            F.expr("sum(row_count) AS row_count"), F.expr("sum(open_rows) AS open_rows")
        )
        .selectExpr(
            "run_ts",
            "table_name",
            f"sum(row_count) {cumulative_window} AS row_count",
            f"IF(table_name IN ({quote_names(scd2_tables)}), sum(open_rows) {cumulative_window}, NULL) AS open_rows",
        )
    )
