"""Reference parsing of the ``drop_files`` table, independent of the library's readers."""

from __future__ import annotations

from tellerhouse.schemas import SOURCE_SCHEMAS
from tests.support.frames import run_sql_definition, sql, write_landed
from tests.support.workbooks import read_workbook

_LAYOUTS = {"terminal": ("terminals", "ABCD"), "passport": ("blacklist", "AB", "A")}


def read_dropped_sheets(data_dir, prefix):
    """Return the rows of each workbook matching ``prefix``, keyed by run and file name (``None`` if unreadable)."""
    files = sql(
        data_dir, f"FROM drop_files WHERE starts_with(file_name, '{prefix}')"
    ).fetchall()
    return {
        (run_ts, name): read_workbook(content, *_LAYOUTS[prefix])
        for name, run_ts, content in files
    }


def land_dropped_feeds(data_dir, output_dir):
    """Write landed inputs with the three feeds parsed from the ``drop_files`` table in ``data_dir``."""

    def read_sheet_feed(prefix):
        return [
            (*row, run_ts)
            for (run_ts, _), rows in read_dropped_sheets(data_dir, prefix).items()
            for row in rows or []
        ]

    return write_landed(
        output_dir,
        transaction_feed=[
            (*line[2:9], line[0])
            for line in run_sql_definition(data_dir, "read_transactions")
            if line[-1]
        ],
        terminal_feed=read_sheet_feed("terminal"),
        blacklist_feed=read_sheet_feed("passport"),
        **{name: sql(data_dir, f"FROM {name}").fetchall() for name in SOURCE_SCHEMAS},
    )
