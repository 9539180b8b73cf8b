"""Queries over the raw drop files. Each query takes a folder of landed inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.schemas import QUARANTINE
from tellerhouse.sources.drop_folder import route_files
from tellerhouse.sources.landed import read_landed
from tellerhouse.sources.replay import restore_drop_files
from tellerhouse.sources.transaction_files import (
    get_malformed_lines,
    read_transaction_files,
)
from tellerhouse.sources.workbooks import (
    BLACKLIST_SHEET,
    TERMINAL_SHEET,
    Sheet,
    decode_workbooks,
    get_sheet_rows,
    get_unreadable_workbooks,
)
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def route_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return file counts and total bytes per run and feed, flagging missing feeds."""
    drop_files_df = read_landed(spark, folder, "drop_files")
    return route_files(
        drop_files_df.selectExpr("run_ts", "file_name", "length(file_bytes) AS size")
    )


def read_transactions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse all transaction files into seven string fields. Malformed lines are quarantined."""
    drop_folder = restore_drop_files(read_landed(spark, folder, "drop_files"))
    lines = materialize(read_transaction_files(drop_folder), "lines")
    _quarantine(get_malformed_lines(lines), warehouse)
    return lines.drop("line")


def read_terminals(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse all terminal workbooks into four string fields. Unreadable files are quarantined."""
    return _read_sheets(spark, folder, TERMINAL_SHEET, warehouse)


def read_blacklist(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse all blacklist workbooks, returning dates as strings. Unreadable files are quarantined."""
    return _read_sheets(spark, folder, BLACKLIST_SHEET, warehouse)


def _read_sheets(
    spark: SparkSession, folder: str, sheet: Sheet, warehouse: Warehouse | None
) -> DataFrame:
    drop_folder = restore_drop_files(read_landed(spark, folder, "drop_files"))
    decoded_df = materialize(decode_workbooks(drop_folder, sheet), sheet.feed)
    _quarantine(get_unreadable_workbooks(decoded_df), warehouse)
    return get_sheet_rows(decoded_df, sheet)


def _quarantine(rejected_df: DataFrame, warehouse: Warehouse | None) -> None:
    load = (warehouse or Warehouse.temporary(rejected_df.sparkSession)).begin()
    load.append(QUARANTINE, rejected_df)
    load.commit()
    log.info(
        "What could not be read is in the table %s of %s",
        QUARANTINE.name,
        load.warehouse.root,
    )
