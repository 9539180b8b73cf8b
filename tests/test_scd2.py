"""Tests for the SCD2 merge, using hand-written cases and random extracts checked against a Python reference."""

from dataclasses import replace
from datetime import timedelta
from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tellerhouse.functions.times import MISSING_DATE, INITIAL_WATERMARK, OPEN_END
from tellerhouse.operators import joins, scd2
from tellerhouse.operators.scd2 import build_history, scd2_apply
from tellerhouse.operators.staging import profile_extracts
from tellerhouse.plans.loader import Loader, OutOfOrderExtract
from tellerhouse.schemas import CLIENTS, TERMINALS
from tellerhouse.storage.warehouse import Warehouse
from tests.support.frames import at, to_multiset, executed_plan, landed

ONE_SECOND = timedelta(seconds=1)
RUN_TIMESTAMPS = [at(f"2024-01-0{day} 15:33") for day in range(1, 8)]
COMPARED_COLUMNS = (
    "client_id",
    "date_of_birth",
    "phone",
    "effective_from",
    "effective_to",
    "deleted_flg",
)

few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def client(run_ts, phone, updated=None, created=None, key="K", born=None):
    return key, None, None, None, born, None, None, phone, created, updated, run_ts


def get_client_history(spark, rows):
    """Return the SCD2 versions of client K, adding null-key rows so each of the first five runs has an extract."""
    null_key_rows = [client(run_ts, None, key=None) for run_ts in RUN_TIMESTAMPS[:5]]
    history_df = build_history(
        landed(spark, "bank_clients", rows + null_key_rows), CLIENTS
    )
    return [
        tuple(row)
        for row in history_df.orderBy("effective_from")
        .select(*COMPARED_COLUMNS[2:])
        .collect()
    ]


def test_history_tracks_update_delete_and_reinsert(spark):
    rows = [
        client(RUN_TIMESTAMPS[0], "a", created=at("2023-01-01")),
        client(RUN_TIMESTAMPS[1], "b", at("2024-01-02 10:00")),
        client(RUN_TIMESTAMPS[4], "b", at("2024-01-05 09:00")),
    ]
    assert get_client_history(spark, rows) == [
        ("a", MISSING_DATE, at("2024-01-02 09:59:59"), "N"),
        ("b", at("2024-01-02 10:00"), at("2024-01-03 15:32:59"), "N"),
        ("b", at("2024-01-03 15:33"), at("2024-01-05 08:59:59"), "Y"),
        ("b", at("2024-01-05 09:00"), OPEN_END, "N"),
    ]


def test_duplicates_birth_date_changes_and_late_updates_create_no_version(spark):
    initial_row = client(RUN_TIMESTAMPS[0], "a", at("2024-01-01"))
    rows = [
        initial_row,
        initial_row,
        client(RUN_TIMESTAMPS[0], None, at("2024-01-01 00:00:00.7")),
        client(RUN_TIMESTAMPS[1], "a", at("2024-01-02"), born=at("1980-01-01")),
        client(RUN_TIMESTAMPS[2], "late", at("2024-01-02")),
        client(RUN_TIMESTAMPS[3], "undated"),
        client(RUN_TIMESTAMPS[4], "undated"),
    ]
    assert get_client_history(spark, rows) == [("a", at("2024-01-01"), OPEN_END, "N")]


def test_delete_is_deferred_until_future_dated_version_is_effective(spark):
    assert get_client_history(
        spark, [client(RUN_TIMESTAMPS[0], "a", RUN_TIMESTAMPS[2])]
    ) == [
        ("a", RUN_TIMESTAMPS[2], RUN_TIMESTAMPS[3] - ONE_SECOND, "N"),
        ("a", RUN_TIMESTAMPS[3], OPEN_END, "Y"),
    ]


def test_terminal_extract_without_valid_rows_deletes_nothing(spark):
    rows = [
        ("T", "POS", "A", None, RUN_TIMESTAMPS[0]),
        (None, "POS", "A", None, RUN_TIMESTAMPS[1]),
        ("T", "POS", "A", "", RUN_TIMESTAMPS[2]),
    ]
    history_df = build_history(landed(spark, "terminal_feed", rows), TERMINALS)
    assert to_multiset(
        history_df.select("effective_from", "effective_to", "deleted_flg")
    ) == to_multiset([(RUN_TIMESTAMPS[0], OPEN_END, "N")])


def test_all_runs_share_one_shuffle(spark):
    history_df = build_history(
        landed(
            spark,
            "bank_clients",
            [client(run_ts, "a", run_ts) for run_ts in RUN_TIMESTAMPS],
        ),
        CLIENTS,
    )
    assert executed_plan(history_df).count("Exchange") == 1


def generate_random_extracts(rng):
    """Generate extracts with randomly missing keys and change timestamps before or after each run."""
    lag = timedelta(days=rng.choice([-2, -1, 0, 0, 1, 3]))
    rows = []
    for run_ts in RUN_TIMESTAMPS:
        timestamps = [
            run_ts - lag + timedelta(seconds=offset)
            for offset in (-90_000, -86_399, -7200, -1, 0, 1)
        ]
        timestamps += [
            at("1700-01-01"),
            at("1850-01-01"),
            at("1860-01-01"),
            MISSING_DATE,
        ] * (run_ts == RUN_TIMESTAMPS[0])
        for key in map(str, range(150)):
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                audit_values = rng.choice(
                    [(rng.choice(timestamps), None)] * 3
                    + [(None, rng.choice(timestamps)), (None, None)]
                )
                rows.append(
                    client(
                        run_ts,
                        rng.choice(["a", "a", "b", None]),
                        *audit_values,
                        key,
                        rng.choice(RUN_TIMESTAMPS[:2]),
                    )
                )
    return rows


def build_expected_history(rows):
    """Build the reference SCD2 history by applying each run sequentially in plain Python."""
    versions_by_key, watermark = {}, INITIAL_WATERMARK
    for run_ts in sorted({row[-1] for row in rows}):
        extract = [row for row in rows if row[-1] == run_ts]
        staged = {}
        for key, _, _, _, birth_date, _, _, phone, created, updated, _ in extract:
            if (change_ts := updated or created) and change_ts > watermark:
                values = (
                    birth_date,
                    phone or "",
                    created or MISSING_DATE,
                    updated or MISSING_DATE,
                )
                staged[key, change_ts] = max(
                    values, staged.get((key, change_ts), values)
                )
        for (key, change_ts), (birth_date, phone, _, updated) in sorted(staged.items()):
            watermark = max(watermark, change_ts)
            if key not in versions_by_key:
                versions_by_key[key] = [(updated, birth_date, phone, "N")]
            elif change_ts > versions_by_key[key][-1][0] and versions_by_key[key][-1][
                2:
            ] != (phone, "N"):
                versions_by_key[key].append((change_ts, birth_date, phone, "N"))
        for key in versions_by_key.keys() - {row[0] for row in extract}:
            start, birth_date, phone, deleted_flag = versions_by_key[key][-1]
            if deleted_flag == "N" and start < run_ts:
                versions_by_key[key].append((run_ts, birth_date, phone, "Y"))
    return [
        (key, birth_date, phone or None, start, end, deleted_flag)
        for key, versions in versions_by_key.items()
        for (start, birth_date, phone, deleted_flag), end in zip(
            versions, [*(version[0] - ONE_SECOND for version in versions[1:]), OPEN_END]
        )
    ]


@settings(few_examples, max_examples=12)
@given(st.randoms(use_true_random=True))
def test_single_pass_merge_matches_reference(spark, rng):
    rows = generate_random_extracts(rng)
    assert to_multiset(
        build_history(landed(spark, "bank_clients", rows), CLIENTS).select(
            *COMPARED_COLUMNS
        )
    ) == to_multiset(build_expected_history(rows))


@few_examples
@given(st.randoms(use_true_random=True))
def test_hot_key_merge_matches_reference(spark, many_small_tasks, rng):
    rows = generate_random_extracts(rng)
    extracts_df = landed(spark, "bank_clients", rows)
    profile = replace(profile_extracts(extracts_df, CLIENTS), has_hot_key=True)
    assert to_multiset(
        scd2_apply(None, extracts_df, CLIENTS, profile).select(*COMPARED_COLUMNS)
    ) == to_multiset(build_expected_history(rows))


def load(warehouse, rows):
    loader = Loader(warehouse)
    loader.load_dimension(CLIENTS, landed(warehouse.spark, "bank_clients", rows))
    loader.finish()


@few_examples
@given(st.randoms(use_true_random=True))
def test_overlapping_incremental_loads_match_reference(spark, rng):
    rows = generate_random_extracts(rng)
    warehouse = Warehouse.temporary(spark)
    for last_run_ts in [
        *sorted(rng.sample(RUN_TIMESTAMPS[:-1], 2)),
        RUN_TIMESTAMPS[-1],
        RUN_TIMESTAMPS[-1],
    ]:
        load(warehouse, [row for row in rows if row[-1] <= last_run_ts])
    assert to_multiset(
        warehouse.read(CLIENTS.table).select(*COMPARED_COLUMNS)
    ) == to_multiset(build_expected_history(rows))
    assert warehouse.snapshot().manifest.sequence == 3


def test_out_of_order_extract_is_rejected(warehouse):
    load(warehouse, [client(RUN_TIMESTAMPS[1], "a", RUN_TIMESTAMPS[1])])
    with pytest.raises(OutOfOrderExtract):
        load(warehouse, [client(RUN_TIMESTAMPS[0], "b", RUN_TIMESTAMPS[0])])


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_merge_skips_unchanged_keys_and_matches_reference(
    warehouse, monkeypatch, broadcast_limit
):
    merged_keys, original_merge = set(), scd2._merged

    def merge_spy(history_df, extracts_df, *args):
        merged_keys.update(row.client_id for row in extracts_df.collect())
        return original_merge(history_df, extracts_df, *args)

    monkeypatch.setattr(scd2, "MIN_ROWS_TO_SIFT", 0)
    monkeypatch.setattr(scd2, "_merged", merge_spy)
    monkeypatch.setattr(joins, "MAX_NUMBERS_TO_BROADCAST", broadcast_limit)
    runs_by_key = {
        "steady": RUN_TIMESTAMPS,
        "leaves": RUN_TIMESTAMPS[:1],
        "returns": [RUN_TIMESTAMPS[0], RUN_TIMESTAMPS[-1]],
        "misses one": RUN_TIMESTAMPS[:2] + RUN_TIMESTAMPS[3:],
    }
    rows = [
        client(run_ts, "a", at("2020-01-01"), None, key, RUN_TIMESTAMPS[0])
        for key, runs in runs_by_key.items()
        for run_ts in runs
    ]
    rows += generate_random_extracts(Random(broadcast_limit))
    for last_run_ts in (RUN_TIMESTAMPS[1], RUN_TIMESTAMPS[-2], RUN_TIMESTAMPS[-1]):
        load(warehouse, [row for row in rows if row[-1] <= last_run_ts])
    assert to_multiset(
        warehouse.read(CLIENTS.table).select(*COMPARED_COLUMNS)
    ) == to_multiset(build_expected_history(rows))
    assert runs_by_key.keys() - merged_keys == {"steady"}
