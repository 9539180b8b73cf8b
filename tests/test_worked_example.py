"""End-to-end tests on a fictional bank dataset, small enough to derive every expected row by hand.

Ann and Bob have expired passports, and Cat has a valid one. On 5 January card 1 moves from Ann's account to
Bob's, and card 2 from Cat's to Ann's. Cat is missing from the second run's extract and reappears in the third.
"""

import numpy as np
import pytest

from tellerhouse.catalog import all_queries
from tests.support.frames import at, to_multiset, write_landed

QUERIES = all_queries()
FIRST, SECOND, THIRD = RUNS = [at(f"2024-01-{day} 15:33") for day in ("02", "10", "20")]
START = at("2024-01-01")
MOVE = at("2024-01-05")
RETURN = at("2024-01-15")
EXPIRED = at("2020-01-01")
VALID = at("2030-01-01")
OPEN = "9999-12-31 00:00:00"


def client(name, passport_expiry, updated=START, runs=RUNS, phone="1"):
    return [
        (
            name,
            "Lee",
            name,
            "J",
            START,
            f"P-{name}",
            passport_expiry,
            name + phone,
            START,
            updated,
            run,
        )
        for run in runs
    ]


def account(account_num, client_id, updated=START, runs=RUNS):
    return [(account_num, VALID, client_id, START, updated, run) for run in runs]


def card(card_num, account_num, updated=START, runs=RUNS):
    return [(card_num, account_num, START, updated, run) for run in runs]


def payment(
    trans_id, day_and_time, card_num, terminal, amount=10, result="SUCCESS", run=SECOND
):
    return (
        trans_id,
        f"2024-01-{day_and_time}:00",
        str(amount),
        card_num,
        "PURCHASE",
        result,
        terminal,
        run,
    )


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    folder = write_landed(
        tmp_path_factory.mktemp("worked"),
        bank_clients=[
            *client("Ann", EXPIRED),
            *client("Bob", EXPIRED, runs=RUNS[:2]),
            *client("Bob", EXPIRED, RETURN, [THIRD], phone="2"),
            *client("Cat", VALID, runs=[FIRST]),
            *client("Cat", VALID, RETURN, [THIRD]),
        ],
        bank_accounts=[
            *account("A", "Ann"),
            *account("B", "Bob"),
            *account("C", "Cat"),
        ],
        bank_cards=[
            *card("1", "A", runs=[FIRST]),
            *card("1", "B", MOVE, RUNS[1:]),
            *card("2", "C", runs=[FIRST]),
            *card("2", "A", MOVE, RUNS[1:]),
            *card("3", "C"),
        ],
        terminal_feed=[(city, "POS", city, None, FIRST) for city in ("North", "South")],
        blacklist_feed=[("2024-01-01", "P-nobody", FIRST)],
        transaction_feed=[
            payment("Ann's", "03 10:00", "1", "North"),
            payment("Bob's", "06 10:00", "1", "North"),
            payment("Bob's hop", "06 10:30", "1", "South"),
            payment("Cat's", "03 10:00", "2", "North"),
            *[
                payment(
                    f"try {n}", f"16 10:0{n}", "3", "South", 50 - n, "REJECT", THIRD
                )
                for n in range(3)
            ],
            payment("guess", "16 10:05", "3", "South", run=THIRD),
            payment("hop", "16 10:50", "3", "North", run=THIRD),
        ],
    )
    return lambda query_name: QUERIES[query_name](spark, folder)


def test_ownership_intervals_split_on_reassignments_and_tombstones_but_not_phone_changes(
    ask,
):
    timeline_df = ask("card_ownership_timeline")
    assert to_multiset(timeline_df) == to_multiset(
        [
            ("1", "A", "Ann", START, "2024-01-04 23:59:59"),
            ("1", "B", "Bob", MOVE, OPEN),
            ("2", "C", "Cat", START, "2024-01-04 23:59:59"),
            ("2", "A", "Ann", MOVE, OPEN),
            ("3", "C", "Cat", START, "2024-01-10 15:32:59"),
            ("3", "C", "Cat", RETURN, OPEN),
        ]
    )
    key_columns = ["card_num", "account_num", "client_id"]
    assert to_multiset(
        timeline_df.filter(f"owned_to = '{OPEN}'").select(key_columns)
    ) == to_multiset(ask("card_owners").select(key_columns))


def test_churn_aggregates_by_day_and_merge_log_by_run(ask):
    # Dimension, change timestamp and run timestamp, then counts of inserted, updated, deleted, reinserted and active keys.
    events = [
        ("clients", START, FIRST, 3, 0, 0, 0, 3),
        ("clients", SECOND, SECOND, 0, 0, 1, 0, 2),
        ("clients", RETURN, THIRD, 0, 1, 0, 1, 3),
        ("accounts", START, FIRST, 3, 0, 0, 0, 3),
        ("cards", START, FIRST, 3, 0, 0, 0, 3),
        ("cards", MOVE, SECOND, 0, 2, 0, 0, 3),
        ("terminals", FIRST, FIRST, 2, 0, 0, 0, 2),
    ]
    assert to_multiset(ask("dimension_churn")) == to_multiset(
        (dimension, change_ts.date(), *counts)
        for dimension, change_ts, _, *counts in events
    )
    assert to_multiset(ask("history_merge_log")) == to_multiset(
        (dimension, run, *counts) for dimension, _, run, *counts in events
    )


def test_lowest_event_type_takes_precedence(ask):
    passport_events = [
        (trans_id, 1) for trans_id in ("Ann's", "Bob's", "Bob's hop", "Cat's")
    ]
    report_df = ask("fraud_report_all_types").select("trans_id", "event_type")
    assert to_multiset(report_df) == to_multiset(
        [*passport_events, ("hop", 3), ("guess", 4)]
    )


def test_card_reassignment_between_flagged_owners_produces_correction(ask):
    assert to_multiset(ask("fraud_report_corrections").drop("event_dt")) == to_multiset(
        [
            ("Ann's", "reassigned", 1, 1, "P-Bob", "P-Ann", "Bob Lee J", "Ann Lee J"),
            ("Cat's", "withdrawn", 1, None, "P-Ann", None, "Ann Lee J", None),
        ]
    )


def test_terminal_risk_matches_ten_iterations_of_personalized_pagerank(ask):
    # The nodes are cards 1, 2 and 3, then terminals North and South. Cards 1 and 2 are flagged.
    adjacency = np.zeros((5, 5))
    adjacency[[0, 0, 1, 2, 2], [3, 4, 3, 3, 4]] = 1
    adjacency += adjacency.T
    scores = seed_scores = np.array([0.5, 0.5, 0, 0, 0])
    for _ in range(10):
        scores = 0.15 * seed_scores + 0.85 * adjacency @ (
            scores / adjacency.sum(axis=0)
        )
    assert to_multiset(ask("terminal_risk_rank")) == to_multiset(
        [("North", 3, scores[3]), ("South", 2, scores[4])]
    )


def test_merge_preview_classifies_each_change_type(spark, tmp_path):
    active_keys = ("changed", "unchanged", "deleted", "quiet")
    previous_rows = [
        row for key in active_keys for row in account(key, "Ann", runs=RUNS[:2])
    ]
    previous_rows += [
        row
        for key in ("returned", "stale")
        for row in account(key, "Ann", runs=[FIRST])
    ]
    latest_extract = {
        "changed": ("Bob", RETURN),
        "quiet": ("Bob", START),
        "stale": ("Ann", MOVE),
    }
    latest_extract |= dict.fromkeys(
        ["unchanged", "returned", "new", None], ("Ann", RETURN)
    )
    rows = previous_rows + [
        row
        for key, values in latest_extract.items()
        for row in account(key, *values, [THIRD])
    ]
    expected_timestamps = dict.fromkeys(
        ["changed", "unchanged", "returned", "new"], RETURN
    ) | {"stale": MOVE, "deleted": THIRD}
    preview_df = QUERIES["match_changes"](
        spark, write_landed(tmp_path, bank_accounts=rows)
    )
    assert to_multiset(preview_df) == to_multiset(
        (action, action, change_ts) for action, change_ts in expected_timestamps.items()
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_history_rebuild_orders_late_arriving_changes_by_change_time(
    spark, tmp_path, copies
):
    rows = [*account("A", "Ann", None, [FIRST]), *account("A", "Cat", SECOND, [SECOND])]
    rows += [*account("A", "Bob", MOVE, [THIRD]), *account("A", "Cat", RETURN, [THIRD])]
    assert to_multiset(
        QUERIES["history_rebuild"](
            spark, write_landed(tmp_path, bank_accounts=rows * copies)
        )
    ) == to_multiset(
        [
            ("A", VALID, "Ann", at("1900-01-01"), "2024-01-04 23:59:59", "N"),
            ("A", VALID, "Bob", MOVE, "2024-01-10 15:32:59", "N"),
            ("A", VALID, "Cat", SECOND, OPEN, "N"),
        ]
    )


def test_reports_skimming_terminal_but_not_clean_terminal_with_same_volume(
    spark, tmp_path
):
    victim_counts = {"skimmer": 20, "clean": 4, "other": 3, "fourth": 5}
    cards = [
        (f"{terminal}{n}", terminal, n < count)
        for terminal, count in victim_counts.items()
        for n in range(50)
    ]
    transactions = [
        payment(f"visit {card_num}", "03 10:00", card_num, terminal)
        for card_num, terminal, _ in cards
    ]
    transactions += [
        payment(card_num, "04 10:00", card_num, "where the thief shops")
        for card_num, _, is_compromised in cards
        if is_compromised
    ]
    labels = [
        (card_num, 1, THIRD) for card_num, _, is_compromised in cards if is_compromised
    ]
    folder = write_landed(tmp_path, transaction_feed=transactions, review_labels=labels)
    z_score = np.sqrt(2 * (20 * np.log(20 / 8) + 30 * np.log(30 / 42)))
    assert to_multiset(QUERIES["common_purchase_points"](spark, folder)) == to_multiset(
        [("skimmer", 50, 20, 8.0, z_score)]
    )
    assert QUERIES["common_purchase_points"](spark, folder, significance=1e-6).isEmpty()
