"""End-to-end pipelines: the daily load from raw inputs and the multi-day backfill from landed data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tellerhouse.functions.times import timestamp_ntz_lit
from tellerhouse.plans.feeds import archive_consumed, load_files
from tellerhouse.plans.loader import Loader
from tellerhouse.session import run_concurrently
from tellerhouse.sources.drop_folder import DropFolder
from tellerhouse.storage.warehouse import Warehouse


def daily_run(
    drop_folder: DropFolder | str | None,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_ts: datetime,
    archive: str | None = None,
    *,
    keep_null_expiry: bool = False,
) -> None:
    """Load one day's files and extracts, and screen the new transactions.

    ``sources`` maps ``bank_clients``, ``bank_accounts`` and ``bank_cards`` to full extracts, which
    must not change while being read. A missing feed or a missing or empty extract is a no-op.
    The run is atomic for readers and idempotent, so it can be restarted at any point.
    """
    spark = warehouse.spark
    folder = (
        DropFolder(spark, drop_folder, run_ts)
        if isinstance(drop_folder, str)
        else drop_folder
    )
    extracts = {
        name: df.withColumn("run_ts", timestamp_ntz_lit(run_ts))
        for name, df in sources.items()
    }
    loader = Loader(warehouse, keep_null_expiry=keep_null_expiry)
    steps = [] if folder is None else [lambda: load_files(loader, folder, [run_ts])]
    run_concurrently(spark, *steps, lambda: loader.load_inputs(extracts))
    loader.load_report(last_run=run_ts)
    loader.finish()
    if folder is not None:
        archive_consumed(folder, warehouse, archive)


def backfill(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    *,
    keep_null_expiry: bool = False,
) -> None:
    """Load the runs of the landed feeds and extracts that are missing from the warehouse.

    Each table processes all days in one pass, so the number of Spark jobs does not grow with the
    backlog. The result is the same as loading and screening each day separately.
    """
    loader = Loader(warehouse, keep_null_expiry=keep_null_expiry)
    loader.load_inputs(inputs)
    loader.load_report()
    loader.finish()
