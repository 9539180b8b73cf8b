"""Tests for reading text files and workbooks from a drop folder. All data, including corrupt files, is synthetic."""

from collections import Counter

import pytest

from tellerhouse.plans.queries import load_feeds
from tellerhouse.schemas import (
    FACT_TRANSACTIONS,
    LANDING_BLACKLIST,
    LANDING_TERMINALS,
    QUARANTINE,
    TRANSACTION_FIELDS,
)
from tellerhouse.sources import queries, transaction_files
from tellerhouse.sources.drop_folder import DropFolder, run_folder_name
from tellerhouse.sources.transaction_files import (
    get_malformed_lines,
    read_transaction_files,
    scan_lines,
)
from tellerhouse.sources.workbooks import (
    BLACKLIST_SHEET,
    TERMINAL_SHEET,
    decode_workbooks,
    get_sheet_rows,
    get_unreadable_workbooks,
)
from tellerhouse.storage.scratch import materialize
from tests.support.dropped import read_dropped_sheets, land_dropped_feeds
from tests.support.frames import (
    at,
    to_multiset,
    run_sql_definition,
    executed_plan,
    settings,
    sql,
    write_landed,
)
from tests.support.workbooks import make_workbook, make_workbook_from_xml

RUN = at("2024-01-27 15:33")


def drop(spark, drop_dir, files):
    for name, content in files.items():
        (drop_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return DropFolder(spark, str(drop_dir), RUN)


def test_fields_are_parsed_by_position_and_keep_raw_values(spark, tmp_path):
    text = '\ufeffa;b;c;d;e;f;g\r\n007; x ;1,50;;nan;"p;""q""";""\r\n\r\na;b;c;d;e;f;g\nб\rв;2;3;4;5;6;7'
    lines_df = read_transaction_files(
        drop(spark, tmp_path, {"transact ж+%20.xlsx": text, "Transact.txt": text})
    )
    assert to_multiset(lines_df.select(*TRANSACTION_FIELDS)) == to_multiset(
        [
            ("007", " x ", "1,50", None, "nan", 'p;"q"', None),
            tuple("abcdefg"),
            ("б\rв", *"234567"),
        ]
    )
    metadata_df = lines_df.select("run_ts", "file_name", "well_formed").distinct()
    assert to_multiset(metadata_df) == to_multiset([(RUN, "transact ж+%20.xlsx", True)])


def test_skips_header_even_if_empty_and_keeps_malformed_lines(spark, tmp_path):
    files = {
        "transact_1": "\n1;2;3;4;5;6;7\n \n1;2\n1;2;3;4;5;6;7;\n",
        "transact_2": "",
        "transact_3": "header",
    }
    lines_df = read_transaction_files(drop(spark, tmp_path, files))
    assert to_multiset(
        lines_df.select("transaction_id", "well_formed", "line")
    ) == to_multiset(
        [
            ("1", True, None),
            (None, False, " "),
            (None, False, "1;2"),
            (None, False, "1;2;3;4;5;6;7;"),
        ]
    )
    assert (
        get_malformed_lines(lines_df)
        .filter("""contains(record, '"line":"1;2"')""")
        .count()
        == 1
    )


def test_large_file_is_read_in_splits_and_only_header_is_skipped(spark, tmp_path):
    text = "\n".join(f"{i};;;;;;" for i in range(3000))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        drop_folder = drop(
            spark, tmp_path, {"transact_1": text, "transact_2": text[:600]}
        )
        assert scan_lines(drop_folder).select("block").distinct().count() > 4
        ids = to_multiset(
            read_transaction_files(drop_folder)
            .filter("file_name = 'transact_1'")
            .selectExpr("int(transaction_id)")
        )
    assert ids == to_multiset((i,) for i in range(1, 3000))


@pytest.mark.parametrize("headers_in_filter", [0, 2])
def test_header_detection_does_not_shuffle_lines(
    spark, tmp_path, monkeypatch, headers_in_filter
):
    plans = {}

    def capture_plan_and_materialize(df, label):
        plans[label] = executed_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(transaction_files, "materialize", capture_plan_and_materialize)
    monkeypatch.setattr(transaction_files, "MAX_HEADERS_IN_FILTER", headers_in_filter)
    files = {f"transact_{number}": f"header\n{number};;;;;;" for number in "12"}
    lines_df = read_transaction_files(drop(spark, tmp_path, files))
    assert to_multiset(lines_df.select("transaction_id")) == to_multiset(["1", "2"])
    assert "Exchange" not in plans["lines"]
    assert "Exchange hashpartitioning" not in executed_plan(lines_df)


@pytest.mark.parametrize("names", [[], ["transact[1]*.txt"]])
def test_subdirectories_are_not_read(spark, tmp_path, names):
    archive_dir = tmp_path / "transactions archive" / run_folder_name(RUN)
    archive_dir.mkdir(parents=True)
    drop(spark, archive_dir, {"transact_old.txt": "header\nold;;;;;;"})
    drop_folder = drop(spark, tmp_path, dict.fromkeys(names, "header\nnew;;;;;;"))
    lines_df = read_transaction_files(drop_folder).select("file_name", "transaction_id")
    assert to_multiset(lines_df) == to_multiset((name, "new") for name in names)
    assert decode_workbooks(drop_folder, TERMINAL_SHEET).isEmpty()


def test_decodes_all_text_cell_types(spark, tmp_path):
    strings_xml = (
        '<si><t xml:space="preserve"> Юг\n</t></si>'
        "<si><r><t>ул</t></r><r><t>._x000D_</t></r><rPh><t>x</t></rPh></si>"
    )
    rows_xml = (
        '<row r="2"><c r="A2"><v>1.2E3</v></c><c r="C2" t="s"><v>0</v></c><c r="D2" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t/></is></c><c r="B3"/><c r="AA3"><v>1</v></c></row>'
        '<row><c t="str"><v>T1</v></c><c t="inlineStr"><is><r><t>P</t></r><r><t>OS</t></r></is></c></row>'
    )
    drop_folder = drop(
        spark,
        tmp_path,
        {"terminals.xlsx": make_workbook_from_xml("terminals", rows_xml, strings_xml)},
    )
    actual_df = get_sheet_rows(
        decode_workbooks(drop_folder, TERMINAL_SHEET), TERMINAL_SHEET
    ).select(*TERMINAL_SHEET.fields)
    assert to_multiset(actual_df) == to_multiset(
        [("1200", None, " Юг\n", "ул.\r"), ("T1", "POS", None, None)]
    )


def test_converts_excel_serial_dates_and_numeric_passports(spark, tmp_path):
    rows = [(45319.75, 12345678.0), ("soon", "0012 345678"), (1e12, None), (None, 0)]
    drop_folder = drop(
        spark, tmp_path, {"passports.xlsx": make_workbook("blacklist", rows)}
    )
    actual_df = get_sheet_rows(
        decode_workbooks(drop_folder, BLACKLIST_SHEET), BLACKLIST_SHEET
    ).select(*BLACKLIST_SHEET.fields)
    assert to_multiset(actual_df) == to_multiset(
        [("2024-01-28", "12345678"), rows[1], ("1000000000000.0", None), (None, "0")]
    )


def test_unreadable_workbook_is_reported_and_yields_no_rows(spark, tmp_path):
    valid_workbook = make_workbook("terminals", [("T1",)])
    valid_row_xml = '<row r="2"><c r="A2"><v>1</v></c></row>'
    unreadable_files = {
        "terminals_cut": valid_workbook[:-30],
        "terminals_empty": b"",
        "terminals_text": "not a workbook",
        "terminals_other_sheet": make_workbook("Terminals", [("T2",)]),
        "terminals_broken_xml": make_workbook_from_xml(
            "terminals", valid_row_xml + "<row>"
        ),
        "terminals_lost_string": make_workbook_from_xml(
            "terminals", valid_row_xml + '<row r="3"><c t="s"><v>5</v></c></row>'
        ),
    }
    decoded_df = decode_workbooks(
        drop(spark, tmp_path, {"terminals": valid_workbook, **unreadable_files}),
        TERMINAL_SHEET,
    )
    assert to_multiset(
        get_sheet_rows(decoded_df, TERMINAL_SHEET).select("terminal_id")
    ) == to_multiset([("T1",)])
    assert to_multiset(
        get_unreadable_workbooks(decoded_df).select("raw_key")
    ) == to_multiset((name,) for name in unreadable_files)


@pytest.mark.parametrize("files", [[], ["stray.txt"]])
def test_backlog_without_feed_files_is_empty(spark, tmp_path, files):
    (tmp_path / run_folder_name(RUN)).mkdir()
    drop(spark, tmp_path / run_folder_name(RUN), dict.fromkeys(files, "x"))
    backlog = DropFolder(spark, str(tmp_path))
    assert read_transaction_files(backlog).isEmpty()
    assert decode_workbooks(backlog, TERMINAL_SHEET).isEmpty()


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("query", "prefix"),
    [(queries.read_terminals, "terminal"), (queries.read_blacklist, "passport")],
)
def test_workbook_queries_match_reference_reader(spark, request, data, query, prefix):
    data_dir = request.getfixturevalue(data)
    expected = [
        (*file_key, *row)
        for file_key, rows in read_dropped_sheets(data_dir, prefix).items()
        for row in rows or []
    ]
    assert expected
    assert to_multiset(query(spark, data_dir)) == to_multiset(expected)


def expected_file_log(data_dir, scratch_dir):
    """Yield the expected log entry for each file by running its rows through the SQL definitions in isolation."""
    sheets = read_dropped_sheets(data_dir, "terminal") | read_dropped_sheets(
        data_dir, "passport"
    )
    lines = run_sql_definition(data_dir, "read_transactions")
    feeds_by_prefix = {
        "transact": ("transactions", "transaction_feed", "transaction_rejects"),
        "terminal": ("terminals", "terminal_feed", "source_rejects"),
        "passport": ("blacklist", "blacklist_feed", "source_rejects"),
    }
    for run_ts, name in sql(
        data_dir, "SELECT run_ts, file_name FROM drop_files"
    ).fetchall():
        feed, table, rejects_query = feeds_by_prefix.get(
            name[:8], ("other", None, None)
        )
        rows = sheets.get(
            (run_ts, name), [line[2:9] for line in lines if line[:2] == (run_ts, name)]
        )
        if table is None or rows is None:
            yield run_ts, name, feed, "unreadable" if table else "ignored", 0, 0
        else:
            isolated_dir = write_landed(
                scratch_dir, **{table: [(*row, run_ts) for row in rows]}
            )
            yield run_ts, name, feed, "loaded", len(rows), len(
                run_sql_definition(isolated_dir, rejects_query)
            )


def test_load_feeds_accounts_for_every_file(spark, awkward, warehouse, tmp_path):
    file_log_df = load_feeds(spark, awkward, warehouse)
    assert to_multiset(file_log_df) == to_multiset(expected_file_log(awkward, tmp_path))

    feeds_dir = land_dropped_feeds(awkward, tmp_path)
    latest_snapshot_sql = (
        "FROM terminal_feed WHERE run_ts = (SELECT max(run_ts) FROM terminal_feed)"
    )
    assert to_multiset(warehouse.read(FACT_TRANSACTIONS)) == to_multiset(
        run_sql_definition(feeds_dir, "fact_transactions")
    )
    assert to_multiset(warehouse.read(LANDING_BLACKLIST)) == to_multiset(
        sql(feeds_dir, "FROM blacklist_feed").fetchall()
    )
    assert to_multiset(warehouse.read(LANDING_TERMINALS)) == to_multiset(
        sql(feeds_dir, latest_snapshot_sql).fetchall()
    )
    malformed_count = sum(
        not line[-1] for line in run_sql_definition(awkward, "read_transactions")
    )
    reason_counts = Counter(row.reason for row in warehouse.read(QUARANTINE).collect())
    assert (reason_counts["unreadable_file"], reason_counts["malformed_line"]) == (
        3,
        malformed_count,
    )
    rejected_sheet_rows = [
        row
        for row in run_sql_definition(feeds_dir, "source_rejects")
        if row[0].endswith("_feed")
    ]
    assert to_multiset(
        warehouse.read(QUARANTINE).filter("source != 'drop_files'").drop("record")
    ) == to_multiset(rejected_sheet_rows)


def test_small_files_share_partitions_and_only_headers_are_skipped(spark, tmp_path):
    transaction_ids = [str(i) for i in range(3 * spark.sparkContext.defaultParallelism)]
    for transaction_id in transaction_ids:
        # A synthetic transaction.
        (tmp_path / f"transactions_{transaction_id}.txt").write_text(
            f"header\n{transaction_id};2024-01-01 10:00:00;5;card;;;"
        )
    drop_folder = DropFolder(spark, str(tmp_path), at("2024-01-02"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            scan_lines(drop_folder).rdd.getNumPartitions()
            <= spark.sparkContext.defaultParallelism
        )
        assert to_multiset(
            read_transaction_files(drop_folder).select("transaction_id")
        ) == to_multiset(zip(transaction_ids))
