"""Tests for how much source and warehouse data a load scans. All rows and files are synthetic."""

from collections import defaultdict

import pytest

from tellerhouse.operators.pruning import filter_by_files, source_file
from tellerhouse.plans import daily, loader
from tellerhouse.plans.feeds import Delivery
from tellerhouse.plans.recovery import row_counts_by_run
from tellerhouse.schemas import (
    CARDS,
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
    LOAD_MARKS,
    QUARANTINE,
    TRANSACTION_REJECTS,
)
from tellerhouse.sources.landed import landed_by, read_landed, runs_of
from tellerhouse.sources.replay import Backlog, replay_deliveries
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import Load, Warehouse
from tellerhouse.streaming.loads import start_fraud_report
from tellerhouse.streaming.runner import read_inbox
from tests.support.awkward_bank import RUNS
from tests.support.frames import at, to_multiset, make_df, landed, rows_per_scan

OPENED = at("2020-01-01")


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrames that loads write, keyed by table."""
    writes_by_table = defaultdict(list)
    original_write = Load._write

    def spy_write(load, table, df):
        writes_by_table[table].append(df)
        return original_write(load, table, df)

    monkeypatch.setattr(Load, "_write", spy_write)
    return writes_by_table


def make_landed_input(spark, folder, name, files):
    for rows in files:
        landed(spark, name, rows).coalesce(1).write.mode("append").parquet(
            f"{folder}/{name}.parquet"
        )
    return read_landed(spark, str(folder), name)


def payment(trans_id, run):
    return trans_id, "2024-01-26 10:00:00", "5", "1", None, None, "T", run


def test_history_load_scans_only_files_of_current_run(
    spark, warehouse, tmp_path, writes
):
    def make_card_row(card_num, run, account="A", update_ts=None):
        return card_num, account, OPENED, update_ts, RUNS[run]

    files = [
        [make_card_row(str(i), 0) for i in range(20)],
        [make_card_row("1", 1), make_card_row("1", 2, "B", RUNS[2])],
        [make_card_row("2", 2, None, RUNS[1])] * 2,
        [make_card_row(None, 2), ("3", "A", None, None, RUNS[2])],
        [],
    ]
    reference_warehouse = Warehouse.temporary(spark)
    for target, cards_df in (
        (
            reference_warehouse,
            landed(spark, "bank_cards", [row for rows in files for row in rows]),
        ),
        (warehouse, make_landed_input(spark, tmp_path, "bank_cards", files)),
    ):
        for run in RUNS[1:3]:
            daily.backfill(landed_by({"bank_cards": cards_df}, run), target)

    assert sorted(rows_per_scan(writes[CARDS.table][-1])) == [6, 20]
    assert rows_per_scan(writes[QUARANTINE][-1]) == [6]
    assert warehouse.read(QUARANTINE).count() == 2
    for table in (CARDS.table, QUARANTINE, LOAD_MARKS):
        assert to_multiset(warehouse.read(table)) == to_multiset(
            reference_warehouse.read(table)
        )


def test_file_pruning_handles_special_characters_in_file_names(spark, tmp_path):
    names = ["plain", "a b", "50%25+1", "it's", "день"]
    for row_id, name in enumerate(names):
        spark.range(row_id, row_id + 1).toPandas().to_parquet(
            tmp_path / f"{name}.parquet"
        )
    df = spark.read.parquet(str(tmp_path))
    for row_id, file in df.select("id", source_file(df)).collect():
        pruned_df = filter_by_files(df, [file])
        assert (to_multiset(pruned_df), rows_per_scan(pruned_df)) == (
            to_multiset([(row_id,)]),
            [1],
        )


def test_file_pruning_keeps_rows_without_single_source_file(spark, tmp_path):
    cards_df = make_landed_input(
        spark, tmp_path, "bank_cards", [[("1", "A", OPENED, None, RUNS[0])]] * 2
    )
    for df in (cards_df.distinct(), cards_df.union(cards_df), spark.range(3)):
        files = {file for (file,) in df.select(source_file(df)).collect()}
        assert files == {None}
        assert to_multiset(filter_by_files(df, files)) == to_multiset(df)


def test_load_quarantines_rejects_from_all_sources_in_one_write(spark, warehouse):
    rows_by_source = {
        "bank_cards": [(None, "A", OPENED, None, RUNS[0])] * 2,
        "bank_accounts": [("A", None, None, None, None, RUNS[0])],
        "bank_clients": [],
        "blacklist_feed": [("never", "P", RUNS[0])],
    }
    for _attempt in ("load", "repeat"):
        daily.backfill(
            {name: landed(spark, name, rows) for name, rows in rows_by_source.items()},
            warehouse,
        )
    assert len(warehouse.snapshot().folders(QUARANTINE)) == 1
    assert to_multiset(warehouse.read(QUARANTINE).select("source", "reason")) == {
        ("bank_cards", "no_key"): 2,
        ("bank_accounts", "no_change_time"): 1,
        ("blacklist_feed", "bad_date"): 1,
    }


def test_file_log_scans_workbooks_once(spark):
    def make_row(file_name, feed, *texts):
        return RUNS[0], file_name, feed, [(text, None) for text in texts], None

    decoded_rows = [
        *(make_row("terminals", "terminals", key) for key in ("T", "T", "", None)),
        *(
            make_row("passports", "blacklist", *cells)
            for cells in (("2024-01-01", "P"), ("never", "P"), ())
        ),
        (RUNS[0], "passports 2", "blacklist", None, "no workbook"),
    ]
    file_ddl = "run_ts timestamp_ntz, file_name string"
    cells_ddl = "cells array<struct<text: string, number: string>>"
    file_names = "terminals", "terminals 2", "passports", "passports 2"
    log_df = Delivery(
        listing=make_df(
            spark,
            f"{file_ddl}, size bigint",
            [(RUNS[0], name, 1) for name in file_names],
        ),
        lines=landed(spark, "transaction_feed", []).selectExpr(
            "*", "'transactions' AS file_name"
        ),
        workbooks=materialize(
            make_df(
                spark,
                f"{file_ddl}, feed string, {cells_ddl}, problem string",
                decoded_rows,
            )
        ),
    ).file_log()
    assert to_multiset(
        log_df.select("file_name", "status", "rows_read", "rows_rejected")
    ) == to_multiset(
        [
            ("terminals", "loaded", 4, 2),
            ("terminals 2", "loaded", 0, 0),
            ("passports", "loaded", 3, 2),
            ("passports 2", "unreadable", 0, 0),
        ]
    )
    assert rows_per_scan(log_df) == [len(decoded_rows)]


def test_feed_load_scans_only_files_of_new_or_appended_runs(
    spark, warehouse, tmp_path, writes
):
    def ingest_files(*files):
        daily.backfill(
            {
                "transaction_feed": make_landed_input(
                    spark, tmp_path, "transaction_feed", files
                )
            },
            warehouse,
        )

    first_run_rows = [payment(str(i), RUNS[0]) for i in range(20)]
    ingest_files(first_run_rows, [payment("early", RUNS[1]), payment(None, RUNS[1])])
    ingest_files(
        [payment("late", RUNS[1]), payment(None, RUNS[1])],
        [payment("1", RUNS[2]), payment("new", RUNS[2])] * 2,
    )
    ingest_files([])

    assert sorted(rows_per_scan(writes[FACT_TRANSACTIONS][-1])) == [8, 21]
    expected = [
        *((row[0], RUNS[0]) for row in first_run_rows),
        ("early", RUNS[1]),
        ("late", RUNS[1]),
        ("new", RUNS[2]),
    ]
    assert to_multiset(
        warehouse.read(FACT_TRANSACTIONS).select("trans_id", "run_ts")
    ) == to_multiset(expected)
    assert to_multiset(warehouse.read(TRANSACTION_REJECTS).select("reason")) == {
        ("no_id",): 2
    }
    assert warehouse.snapshot().manifest.sequence == 2


def test_row_counts_by_run_scans_history_once(spark, warehouse):
    cards = [
        ("1", "A", OPENED, None, RUNS[0]),
        ("2", None, OPENED, None, RUNS[0]),
        ("1", "B", None, RUNS[1], RUNS[1]),
    ]
    daily.backfill({"bank_cards": landed(spark, "bank_cards", cards)}, warehouse)
    counts_df = row_counts_by_run(warehouse.snapshot(), RUNS[:3])
    assert rows_per_scan(counts_df) == [4]
    card_counts_df = counts_df.where("table_name = 'dim_cards'").drop("table_name")
    assert to_multiset(card_counts_df) == to_multiset(
        [(RUNS[0], 2, 2), (RUNS[1], 4, 2), (RUNS[2], 4, 2)]
    )


def test_fraud_report_stream_finds_runs_without_scanning_fact_table(
    spark, warehouse, monkeypatch
):
    lookups = []

    def spy_runs_of(df):
        lookups.append((runs_of(df), df.inputFiles()))
        return runs_of(df)

    monkeypatch.setattr(loader, "runs_of", spy_runs_of)
    rows = [
        payment("1", RUNS[0]),
        payment("2", RUNS[1]),
        payment("1", RUNS[2]),
        payment(None, RUNS[2]),
    ]
    backlog = Backlog.of_rows(landed(spark, "transaction_feed", rows))
    for _ in replay_deliveries([backlog]):
        start_fraud_report(
            read_inbox(spark, backlog.inbox, "transaction_feed"), warehouse, dict
        ).awaitTermination()
    assert lookups == [([RUNS[0], RUNS[1]], []), ([], [])]
    assert warehouse.read(FRAUD_REPORT).isEmpty()


def test_partition_values_match_stored_rows(spark, warehouse):
    runs = [
        None,
        at("0001-01-01"),
        at("2024-03-10 02:30"),
        at("2024-01-01 10:00:00.00025"),
    ]
    fact_loader = loader.Loader(warehouse)
    fact_loader.add_transactions(
        landed(spark, "transaction_feed", [payment(str(run), run) for run in runs])
    )
    folders = fact_loader.tables.folders(FACT_TRANSACTIONS)
    assert (
        to_multiset(folders.partitions())
        == to_multiset(folders.read().select("run_ts"))
        == to_multiset(zip(runs))
    )
