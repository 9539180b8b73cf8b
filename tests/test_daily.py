"""End-to-end tests for daily loads, backfills, crash recovery and idempotency."""

from pathlib import Path

import pytest

from tellerhouse.operators.marks import read_watermarks
from tellerhouse.plans import daily, queries
from tellerhouse.plans import loader as loader_module
from tellerhouse.plans.feeds import load_feeds
from tellerhouse.plans.loader import Loader, OutOfOrderExtract
from tellerhouse.schemas import (
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FILE_LOG,
    FRAUD_REPORT,
    LANDING_TERMINALS,
    LOAD_MARKS,
    QUARANTINE,
    REPORT_WATERMARK,
    SOURCE_SCHEMAS,
    TRANSACTION_REJECTS,
)
from tellerhouse.sources.drop_folder import DropFolder
from tellerhouse.sources.landed import (
    DAILY_INPUTS,
    landed_by,
    read_inputs,
    read_landed,
    filter_by_runs,
)
from tellerhouse.sources.replay import restore_drop_files
from tellerhouse.storage.warehouse import Load, Warehouse
from tests.support.awkward_bank import RUNS
from tests.support.frames import (
    assert_matches_definition,
    to_multiset,
    run_sql_definition,
    landed,
)

TABLES = (
    FACT_TRANSACTIONS,
    FACT_BLACKLIST,
    FRAUD_REPORT,
    LOAD_MARKS,
    LANDING_TERMINALS,
    QUARANTINE,
    TRANSACTION_REJECTS,
    *(dimension.table for dimension in DIMENSIONS),
)
# A synthetic transaction file.
SINGLE_TRANSACTION_CSV = (
    "header\n1;2024-01-26 10:00:00;5,00;0000 0001;PURCHASE;SUCCESS;T1\n"
)


class SimulatedCrash(Exception):
    """Raised to simulate an application failure during a run."""


def crash(*_arguments):
    raise SimulatedCrash


def read_table_contents(warehouse):
    snapshot = warehouse.snapshot()
    return {table.name: to_multiset(snapshot.read(table)) for table in TABLES}


def list_file_names(directory):
    return sorted(path.name for path in Path(directory).rglob("*") if path.is_file())


def test_backfill_is_atomic_and_idempotent(
    spark, awkward, awkward_warehouse, warehouse, monkeypatch
):
    inputs = read_inputs(spark, awkward, DAILY_INPUTS)
    daily.backfill(landed_by(inputs, RUNS[1]), warehouse)
    contents_before_crash = read_table_contents(warehouse)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Load, "commit", crash)
        daily.backfill(landed_by(inputs, RUNS[2]), warehouse)
    assert read_table_contents(warehouse) == contents_before_crash

    daily.backfill(landed_by(inputs, RUNS[2]), warehouse)
    daily.backfill(inputs, warehouse)
    files_before_rerun = list_file_names(warehouse.root.removeprefix("file:"))
    daily.backfill(inputs, warehouse)
    assert list_file_names(warehouse.root.removeprefix("file:")) == files_before_rerun
    assert read_table_contents(warehouse) == read_table_contents(awkward_warehouse)


def test_feed_arriving_after_extracts_is_loaded_and_screened_for_fraud(
    spark, awkward, warehouse
):
    inputs = read_inputs(spark, awkward, DAILY_INPUTS)
    daily.backfill(
        inputs
        | {"transaction_feed": filter_by_runs(inputs["transaction_feed"], RUNS[:1])},
        warehouse,
    )
    daily.backfill(inputs, warehouse)
    assert_matches_definition(
        warehouse.read(FRAUD_REPORT), awkward, "fraud_report_by_run"
    )


def test_late_arriving_rows_for_existing_run_are_loaded_once(spark, warehouse):
    valid_fields = ("2024-01-26 10:00:00", "5", "card", None, None, "T", RUNS[0])
    invalid_row = (*[None] * 7, RUNS[0])
    transactions = [
        ("1", *valid_fields),
        invalid_row,
        ("2", *valid_fields),
        invalid_row,
    ]
    blacklist_entries = [
        (entry_date, passport, RUNS[0])
        for passport in "PQ"
        for entry_date in ("2024-01-01", "never")
    ]
    for num_rows in (2, 4, 4):
        feeds = {
            "transaction_feed": transactions[:num_rows],
            "blacklist_feed": blacklist_entries[:num_rows],
        }
        daily.backfill(
            {name: landed(spark, name, rows) for name, rows in feeds.items()}, warehouse
        )
    assert to_multiset(
        warehouse.read(FACT_TRANSACTIONS).select("trans_id")
    ) == to_multiset(["1", "2"])
    assert to_multiset(
        warehouse.read(FACT_BLACKLIST).select("passport_num")
    ) == to_multiset(["P", "Q"])
    assert (
        warehouse.read(TRANSACTION_REJECTS).count(),
        warehouse.read(QUARANTINE).count(),
    ) == (2, 2)
    assert warehouse.snapshot().manifest.sequence == 2


def test_preloading_feeds_does_not_change_daily_run_output(spark, awkward, tmp_path):
    baseline, preloaded = (
        Warehouse(spark, str(tmp_path / name)) for name in ("alone", "halves")
    )
    for warehouse in (baseline, preloaded):
        drop_folder = restore_drop_files(read_landed(spark, awkward, "drop_files"))
        run_ts = min(drop_folder.folders)
        if warehouse is preloaded:
            load_feeds(drop_folder.of_run(run_ts), warehouse)
        daily.daily_run(
            drop_folder.of_run(run_ts),
            landed_by(read_inputs(spark, awkward, SOURCE_SCHEMAS), run_ts),
            warehouse,
            run_ts,
        )
    assert not baseline.read(FACT_BLACKLIST).isEmpty()
    assert read_table_contents(preloaded) == read_table_contents(baseline)


def test_daily_run_raises_on_unscreened_transactions_from_later_run(
    spark, warehouse, tmp_path
):
    (tmp_path / "transactions.txt").write_text(SINGLE_TRANSACTION_CSV)
    load_feeds(DropFolder(spark, str(tmp_path), RUNS[1]), warehouse)
    with pytest.raises(OutOfOrderExtract, match="wait to be screened"):
        daily.daily_run(None, {}, warehouse, RUNS[0])


def test_plain_text_loads_regardless_of_file_extension(warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    extensions = ["txt", "gz", "bz2", "GZ", "zst", "gzip", "snappy", "deflate", "lz4"]
    drop_dir.mkdir()
    for extension in extensions:
        (drop_dir / f"transactions.{extension}").write_text(
            SINGLE_TRANSACTION_CSV.replace("\n1;", f"\r\n{extension};")
        )
    daily.daily_run(str(drop_dir), {}, warehouse, RUNS[0])
    assert to_multiset(
        warehouse.read(FACT_TRANSACTIONS).select("trans_id")
    ) == to_multiset(zip(extensions))
    assert to_multiset(warehouse.read(FILE_LOG).select("status", "rows_read")) == {
        ("loaded", 1): len(extensions)
    }
    assert list_file_names(drop_dir) == []


def test_keep_null_expiry_treats_null_as_never_expiring(spark, awkward, warehouse):
    first_extracts = landed_by(read_inputs(spark, awkward, SOURCE_SCHEMAS), RUNS[0])
    daily.backfill(first_extracts, warehouse, keep_null_expiry=True)
    report_df = queries.fraud_report(spark, awkward, warehouse)
    assert_matches_definition(report_df, awkward, "fraud_report_null_expiry_valid")


def test_keep_null_expiry_cannot_change_after_initial_load(awkward_warehouse):
    with pytest.raises(ValueError, match="past dates"):
        Loader(awkward_warehouse, keep_null_expiry=True)


def test_files_are_archived_only_after_load_commits(warehouse, tmp_path, monkeypatch):
    drop_dir = tmp_path / "drop"
    archive_dir = tmp_path / "archive"
    drop_dir.mkdir()
    (drop_dir / "transactions_1.txt").write_text(SINGLE_TRANSACTION_CSV)
    (drop_dir / "notes.txt").write_text("no feed")

    def run_daily_load(run_ts):
        daily.daily_run(str(drop_dir), {}, warehouse, run_ts, str(archive_dir))

    for target, attr_name in ((Load, "commit"), (daily, "archive_consumed")):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target, attr_name, crash)
            run_daily_load(RUNS[0])
        assert list_file_names(drop_dir) == ["notes.txt", "transactions_1.txt"]

    (drop_dir / "transactions_2.txt").write_text(
        SINGLE_TRANSACTION_CSV + SINGLE_TRANSACTION_CSV.replace("header\n1;", "2;")
    )
    run_daily_load(RUNS[0])
    assert (list_file_names(drop_dir), list_file_names(archive_dir)) == (
        ["notes.txt", "transactions_2.txt"],
        ["transactions_1.txt"],
    )
    run_daily_load(RUNS[1])
    assert list_file_names(drop_dir) == ["notes.txt"]
    assert to_multiset(
        warehouse.read(FACT_TRANSACTIONS).select("trans_id", "run_ts")
    ) == to_multiset([("1", RUNS[0]), ("2", RUNS[1])])


def test_prefiltering_existing_ids_does_not_change_fact_table(
    spark, awkward, warehouse, monkeypatch
):
    monkeypatch.setattr(loader_module, "MAX_DELIVERIES_TO_SHUFFLE", 0)
    for runs in (RUNS[:3], RUNS[3:]):
        loader = Loader(warehouse)
        loader.load_transactions(
            filter_by_runs(read_landed(spark, awkward, "transaction_feed"), runs)
        )
        loader.finish()
    assert_matches_definition(
        warehouse.read(FACT_TRANSACTIONS), awkward, "fact_transactions"
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.fact_blacklist,
        queries.stage_cards,
        queries.fraud_report,
        queries.advance_watermark,
    ],
)
def test_job_is_idempotent(spark, awkward, warehouse, job):
    assert to_multiset(job(spark, awkward, warehouse)) == to_multiset(
        job(spark, awkward, warehouse)
    )


def test_report_watermark_advances_to_latest_appended_event(spark, awkward, warehouse):
    expected = run_sql_definition(awkward, "fraud_report_since_mark")
    queries.fraud_report_since_mark(spark, awkward, warehouse)
    assert queries.fraud_report_since_mark(spark, awkward, warehouse).isEmpty()
    assert to_multiset(warehouse.read(FRAUD_REPORT)) == to_multiset(expected)
    assert read_watermarks(warehouse.read(LOAD_MARKS))[REPORT_WATERMARK] == max(
        event[0] for event in expected
    )
