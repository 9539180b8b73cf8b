"""Read the terminal and blacklist workbooks. Files are decoded on the executors and cells are returned as strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.quarantine import build_quarantine_records
from tellerhouse.schemas import BLACKLIST_FIELDS, TERMINAL_FIELDS
from tellerhouse.sources import xlsx
from tellerhouse.sources.drop_folder import (
    BINARY_FILE_SCHEMA,
    DropFolder,
    classify_feed,
)

# Pickle the xlsx module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROW_COLUMNS = (
    "run_ts timestamp_ntz, file_name string, feed string, "
    "cells array<struct<text: string, number: string>>, problem string"
)
# Excel stores dates as serial numbers: days since this epoch.
_EXCEL_EPOCH = "DATE '1899-12-30'"


@dataclass(frozen=True)
class Sheet:
    """A feed's worksheet layout: the sheet name and its fields starting at column A. ``days`` lists the date fields."""

    feed: str
    name: str
    fields: tuple[str, ...]
    days: tuple[str, ...] = ()


TERMINAL_SHEET = Sheet("terminals", "terminals", TERMINAL_FIELDS)
BLACKLIST_SHEET = Sheet("blacklist", "blacklist", BLACKLIST_FIELDS, days=("entry_dt",))
SHEETS = (TERMINAL_SHEET, BLACKLIST_SHEET)


def decode_workbooks(folder: DropFolder, *sheets: Sheet) -> DataFrame:
    """Decode the feeds' workbooks into one ``cells`` row per data row and one ``problem`` row per unreadable file.

    Pass the result to :func:`get_sheet_rows` or :func:`get_unreadable_workbooks`; materialize it first to use both.
    """
    feeds = [sheet.feed for sheet in sheets]
    files_df = folder.scan(
        folder.spark.read.format("binaryFile"), BINARY_FILE_SCHEMA, feeds, "content"
    )
    decoded_df = files_df.withColumn("feed", classify_feed("file_name")).mapInArrow(
        _make_decoder(sheets), _ROW_COLUMNS
    )
    if all(file.size for file in folder.files_of(*feeds)):
        return decoded_df
    # Spark's file sources skip empty files, so add them from the listing.
    listing_df = (
        folder.listing()
        .withColumn("feed", classify_feed("file_name"))
        .filter(F.col("feed").isin(feeds))
    )
    empty_files_df = listing_df.filter("size = 0").selectExpr(
        "run_ts", "file_name", "feed", "'empty file' AS problem"
    )
    return decoded_df.unionByName(empty_files_df, allowMissingColumns=True)


def sheet_fields_sql(sheet: Sheet) -> list[str]:
    """Build SQL expressions that extract the sheet's fields as strings from a decoded row's ``cells``."""
    return [
        f"{_cell_text_sql(f'get(cells, {i})', is_day=name in sheet.days)} AS {name}"
        for i, name in enumerate(sheet.fields)
    ]


def get_sheet_rows(decoded_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return one feed's rows with ``run_ts``, ``file_name`` and the sheet's fields as strings."""
    fields = sheet_fields_sql(sheet)
    return decoded_df.filter(f"feed = '{sheet.feed}' AND problem IS NULL").selectExpr(
        "run_ts", "file_name", *fields
    )


def get_unreadable_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return quarantine records for the unreadable workbooks, including their error messages."""
    unreadable_df = decoded_df.filter("problem IS NOT NULL").selectExpr(
        "run_ts", "file_name", "problem"
    )
    return build_quarantine_records(
        unreadable_df, "drop_files", "file_name", F.lit("unreadable_file")
    )


def _cell_text_sql(cell_expr: str, *, is_day: bool) -> str:
    number_expr = f"{cell_expr}.number"
    return f"coalesce({cell_expr}.text, {_date_text_sql(number_expr) if is_day else _number_text_sql(number_expr)})"


def _date_text_sql(number_expr: str) -> str:
    """Build SQL that formats an Excel serial date as ``yyyy-MM-dd``.

    Out-of-range values are left unchanged and fail validation downstream.
    """
    days_expr = f"floor(try_cast({number_expr} AS double))"
    min_serial, max_serial = (
        f"datediff(DATE '{bound}', {_EXCEL_EPOCH})" for bound in (date.min, date.max)
    )
    in_range = f"{days_expr} BETWEEN {min_serial} AND {max_serial}"
    return f"IF({in_range}, string(date_add({_EXCEL_EPOCH}, int({days_expr}))), {number_expr})"


def _number_text_sql(number_expr: str) -> str:
    """Build SQL that formats integers, including ``1.2E9`` and ``12.0``, as plain digits. Others are unchanged."""
    integer_expr = f"try_cast({number_expr} AS decimal(38,0))"
    return f"IF(double({integer_expr}) = try_cast({number_expr} AS double), string({integer_expr}), {number_expr})"


def _make_decoder(
    sheets: Sequence[Sheet],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    layouts = {sheet.feed: (sheet.name, len(sheet.fields)) for sheet in sheets}
    cells_type = pa.list_(pa.struct({"text": pa.string(), "number": pa.string()}))

    def to_cell_struct(cell: xlsx.Cell) -> tuple[str | None, str | None]:
        return (None, str(cell)) if isinstance(cell, Decimal) else (cell, None)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (feed, content) in enumerate(zip(batch["feed"], batch["content"])):
                try:
                    raw_rows = xlsx.read_sheet(content.as_py(), *layouts[feed.as_py()])
                    rows, error_message = [
                        [to_cell_struct(cell) for cell in row] for row in raw_rows
                    ], None
                except xlsx.UnreadableWorkbook as error:
                    rows, error_message = [None], str(error)
                if rows:
                    file_metadata = batch.select(["run_ts", "file_name", "feed"]).take(
                        [i] * len(rows)
                    )
                    output_batch = file_metadata.append_column(
                        "cells", pa.array(rows, cells_type)
                    )
                    yield output_batch.append_column(
                        "problem", pa.array([error_message] * len(rows), pa.string())
                    )

    return decode_batches
