"""Tests for invariants across the SCD Type 2 history views."""

import pytest

from tellerhouse.history import queries
from tellerhouse.history.repair import audit_history, repair_history
from tellerhouse.operators.marks import extract_changes_and_keys, read_watermarks
from tellerhouse.plans import queries as loads
from tellerhouse.plans.loader import Loader
from tellerhouse.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    LOAD_MARKS,
    QUARANTINE,
)
from tellerhouse.sources.landed import read_landed, filter_by_runs
from tellerhouse.storage.scratch import materialize
from tests.support.awkward_bank import RUNS
from tests.support.frames import (
    assert_matches_definition,
    at,
    to_multiset,
    sql,
    write_landed,
)

OPEN = "9999-12-31 00:00:00"
FAR = at("2030-01-01")


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_loaded_histories_pass_audit(awkward_warehouse, dimension):
    assert audit_history(
        awkward_warehouse.read(dimension.table), dimension.key
    ).isEmpty()


def test_repair_history_passes_audit_and_is_idempotent(spark, awkward):
    repaired_df = materialize(
        repair_history(read_landed(spark, awkward, "legacy_account_hist"), ACCOUNTS)
    )
    assert audit_history(repaired_df, ACCOUNTS.key).isEmpty()
    assert to_multiset(repair_history(repaired_df, ACCOUNTS)) == to_multiset(
        repaired_df
    )


@pytest.mark.parametrize(
    "dimension", [CLIENTS, CARDS], ids=lambda dimension: dimension.name
)
def test_incremental_load_matches_full_extract_load(
    spark, awkward, awkward_warehouse, warehouse, dimension
):
    for runs in (RUNS[:2], RUNS[2:4], RUNS[4:]):
        loader = Loader(warehouse)
        source_df = filter_by_runs(read_landed(spark, awkward, dimension.source), runs)
        loader.load_dimension(
            dimension,
            extract_changes_and_keys(
                source_df, dimension, loader.marks[dimension.mark]
            ),
        )
        loader.finish()

    def read_state(target):
        rejects_df = target.read(QUARANTINE).filter(f"source = '{dimension.source}'")
        return (
            to_multiset(target.read(dimension.table)),
            to_multiset(rejects_df),
            Loader(target).marks[dimension.mark],
        )

    assert read_state(warehouse) == read_state(awkward_warehouse)


def test_history_continue_resumes_from_legacy_watermark(spark, warehouse, tmp_path):
    start = at("2022-01-01")
    watermark = at("2024-01-10")
    later = at("2024-01-20")
    deleted_flags = {"kept": "N", "changed": "N", "gone": "N", "back": "D"}
    update_times = {
        "kept": watermark,
        "changed": later,
        "back": later,
        "new": later,
        "missed": watermark,
        None: watermark,
    }
    folder = write_landed(
        tmp_path,
        legacy_account_hist=[
            (key, FAR, "old", start, start, flag) for key, flag in deleted_flags.items()
        ],
        load_marks=[
            ("BANK", "ACCOUNTS", watermark),
            ("BANK", "ACCOUNTS", None),
            ("TEST", "ACCOUNTS", FAR),
        ],
        bank_accounts=[
            (key, FAR, "new", start, update_ts, RUNS[0])
            for key, update_ts in update_times.items()
        ],
    )
    expected = [
        ("kept", FAR, "old", start, OPEN, "N"),
        ("changed", FAR, "old", start, "2024-01-19 23:59:59", "N"),
        ("back", FAR, "old", start, "2024-01-19 23:59:59", "D"),
        ("gone", FAR, "old", start, "2024-01-26 15:32:59", "N"),
        ("gone", FAR, "old", RUNS[0], OPEN, "Y"),
        *[(key, FAR, "new", later, OPEN, "N") for key in ("changed", "back", "new")],
    ]
    for job in (queries.history_continue, queries.history_continue, loads.dim_accounts):
        assert to_multiset(job(spark, folder, warehouse)) == to_multiset(expected)
    assert warehouse.snapshot().manifest.sequence == 1
    assert read_watermarks(warehouse.read(LOAD_MARKS))[ACCOUNTS.mark] == later
    assert to_multiset(warehouse.read(QUARANTINE).select("reason")) == to_multiset(
        [("no_key",)]
    )


def test_history_continue_passes_audit_and_preserves_legacy_versions(
    spark, awkward, warehouse
):
    continued_df = queries.history_continue(spark, awkward, warehouse)
    assert audit_history(warehouse.read(ACCOUNTS.table), ACCOUNTS.key).isEmpty()
    legacy_df = queries.history_repair(spark, awkward)
    assert to_multiset(legacy_df.filter(f"effective_to != '{OPEN}'")) <= to_multiset(
        continued_df
    )
    assert to_multiset(legacy_df.drop("effective_to")) < to_multiset(
        continued_df.drop("effective_to")
    )


def test_history_continue_without_legacy_rows_matches_regular_load(
    spark, awkward, awkward_warehouse, tmp_path
):
    folder = write_landed(
        tmp_path, bank_accounts=sql(awkward, "FROM bank_accounts").fetchall()
    )
    assert_matches_definition(
        queries.history_continue(spark, folder), awkward, "dim_accounts"
    )
    with pytest.raises(ValueError, match="history of its own"):
        queries.history_continue(spark, awkward, awkward_warehouse)


def test_watermark_supports_max_timestamp(spark, tmp_path):
    max_ts = at("9999-12-31 23:59:59")
    accounts = [
        ("A", FAR, "C", max_ts, max_ts.replace(microsecond=999_999), run)
        for run in RUNS[:2]
    ]
    folder = write_landed(
        tmp_path, bank_accounts=accounts, load_marks=[("BANK", "ACCOUNTS", max_ts)]
    )
    assert to_multiset(
        loads.stage_accounts(spark, folder).select("run_ts", "change_ts")
    ) == to_multiset([(RUNS[0], max_ts)])
    assert to_multiset(loads.dim_accounts(spark, folder)) == to_multiset(
        [("A", FAR, "C", max_ts, OPEN, "N")]
    )
    assert loads.extract_incremental(spark, folder).isEmpty()
