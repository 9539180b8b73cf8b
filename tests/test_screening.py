"""Tests for the fraud rules, using hand-written cases. All people and documents are fictional."""

from datetime import timedelta
from decimal import Decimal

from tellerhouse.functions.times import MISSING_DATE, OPEN_END
from tellerhouse.operators import sequences
from tellerhouse.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
)
from tellerhouse.screening.owners import OwnershipChain
from tellerhouse.screening.patterns import amount_guessing, card_velocity, city_hops
from tellerhouse.screening.report import fraud_report, fraud_report_at_event_time
from tellerhouse.screening.rules import REPORT_RULES
from tests.support.frames import at, to_multiset, executed_plan, make_df, settings

RUN_TS = at("2024-01-31 15:33")
PAID_AT = at("2024-01-18 12:00")
FAR_FUTURE = at("2030-01-01")

# Maps each card to (passport expiry, blacklist date, account expiry, account deleted flag).
CASES = {
    "clean": (FAR_FUTURE, None, FAR_FUTURE, "N"),
    "old passport": (at("2024-01-15"), None, FAR_FUTURE, "N"),
    "listed": (FAR_FUTURE, at("2024-01-01"), FAR_FUTURE, "N"),
    "listed in future": (FAR_FUTURE, at("2024-06-01"), FAR_FUTURE, "N"),
    "old account": (FAR_FUTURE, None, at("2024-01-20"), "N"),
    "both old": (at("2024-01-20"), None, at("2024-01-15"), "N"),
    "no passport expiry": (MISSING_DATE, None, FAR_FUTURE, "N"),
    "expires today": (at("2024-01-31"), None, FAR_FUTURE, "N"),
    "expires now": (RUN_TS, None, RUN_TS, "N"),
    "deleted account": (at("2024-01-15"), None, FAR_FUTURE, "Y"),
}


def payment(trans_id, trans_ts, amount=1, result="REJECT", card="card", terminal=None):
    return trans_id, trans_ts, Decimal(amount), card, None, result, terminal, RUN_TS


def create_transactions_df(spark, rows):
    return make_df(spark, FACT_TRANSACTIONS.schema, rows)


def timestamp_after(seconds):
    return at("2024-01-18 23:50") + timedelta(seconds=seconds)


def screening_inputs(spark):
    def create_history_df(dimension, rows):
        versions = [
            (*values, MISSING_DATE, OPEN_END, deleted_flag, RUN_TS, None)
            for *values, deleted_flag in rows
        ]
        return make_df(spark, dimension.table.schema, versions)

    cases = [(name, *case) for name, case in CASES.items()]
    ownership_chain = OwnershipChain(
        create_history_df(CARDS, [(name, name, "N") for name in CASES]),
        create_history_df(
            ACCOUNTS,
            [
                (name, expiry, name, deleted_flag)
                for name, _, _, expiry, deleted_flag in cases
            ],
        ),
        create_history_df(
            CLIENTS,
            [
                (name, "Lee", "Ann", None, None, name, expiry, None, "N")
                for name, expiry, *_ in cases
            ],
        ),
    )
    blacklist_df = make_df(
        spark,
        FACT_BLACKLIST.schema,
        [
            (name, blacklist_date, RUN_TS)
            for name, _, blacklist_date, *_ in cases
            if blacklist_date
        ],
    )
    return (
        create_transactions_df(
            spark, [payment(card, PAID_AT, card=card) for card in (*CASES, "unknown")]
        ),
        ownership_chain,
        blacklist_df,
    )


def get_event_types(report_df):
    return dict(report_df.select("trans_id", "event_type").collect())


def test_rules_evaluated_at_report_time(spark):
    report_df = fraud_report(*screening_inputs(spark), RUN_TS)
    passport_cases = [
        "old passport",
        "listed",
        "listed in future",
        "both old",
        "no passport expiry",
        "expires today",
    ]
    assert get_event_types(report_df) == dict.fromkeys(passport_cases, 1) | {
        "old account": 2
    }
    assert to_multiset(
        report_df.select("event_dt", "fio", "report_dt").distinct()
    ) == to_multiset([(PAID_AT, "Ann Lee ", RUN_TS)])


def test_rule_order_determines_event_type(spark):
    assert (
        get_event_types(
            fraud_report(*screening_inputs(spark), RUN_TS, REPORT_RULES[::-1])
        )["both old"]
        == 2
    )


def test_rules_evaluated_at_event_time(spark):
    report_df = fraud_report_at_event_time(*screening_inputs(spark), RUN_TS)
    assert get_event_types(report_df) == {
        "old passport": 1,
        "listed": 1,
        "no passport expiry": 1,
        "both old": 2,
    }


def test_city_hops_compares_against_last_non_null_city(spark, many_small_tasks):
    visits = [
        (0, "Юг"),
        (10, " юг"),
        (20, None),
        (3610, "Север"),
        (7211, "Юг"),
        (7211, "Север"),
    ]
    rows = [
        payment(str(i), timestamp_after(offset), terminal=city)
        for i, (offset, city) in enumerate(visits)
    ]
    hops_df = city_hops(
        create_transactions_df(spark, rows).withColumnRenamed(
            "terminal", "terminal_city"
        )
    )
    assert to_multiset(
        hops_df.select("trans_id", "prev_trans_id", "prev_city", "gap_seconds")
    ) == to_multiset([("3", "1", " юг", 3600), ("5", "4", "Юг", 0)])


def test_amount_guessing_requires_three_declines_with_decreasing_amounts_within_window(
    spark, many_small_tasks
):
    declines = ["REJECT"] * 3
    attempts_by_card = {
        "on the limit": ([4, 3, 2, 1], declines, 1200),
        "too slow": ([4, 3, 2, 1], declines, 1201),
        "not falling": ([4, 3, 2, 2], declines, 3),
        "interrupted": ([4, 3, 2, 1], ["REJECT", None, "REJECT"], 3),
    }
    rows = [
        payment(f"{card} {i}", timestamp_after(offset), amount, result, card)
        for card, (amounts, results, last_offset) in attempts_by_card.items()
        for i, (offset, amount, result) in enumerate(
            zip([0, 0, 1, last_offset], amounts, [*results, "SUCCESS"])
        )
    ]
    flagged_df = amount_guessing(create_transactions_df(spark, rows))
    assert to_multiset(flagged_df.select("trans_id", "first_trans_id")) == to_multiset(
        [("on the limit 3", "on the limit 0")]
    )


def test_velocity_window_spans_midnight_and_includes_tied_timestamps(spark):
    rows = [
        payment(str(i), timestamp_after(offset), 10**i)
        for i, offset in enumerate([0, 3599, 3599, 3600])
    ]
    velocity_df = card_velocity(create_transactions_df(spark, rows)).select(
        "trans_id", "hour_count", "hour_amt"
    )
    assert to_multiset(velocity_df) == to_multiset(
        [("0", 1, 1), ("1", 3, 111), ("2", 3, 111), ("3", 3, 1110)]
    )


def create_alternating_city_transactions(spark, counts_by_card):
    """Create one transaction per second for each card, alternating between two cities."""
    rows = [
        payment(f"{card} {i}", timestamp_after(i), card=card, terminal="AB"[i % 2])
        for card, count in counts_by_card.items()
        for i in range(count)
    ]
    return create_transactions_df(spark, rows).withColumnRenamed(
        "terminal", "terminal_city"
    )


def test_unskewed_cards_use_one_shuffle_sized_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_SCAN_TASK", 2)
    card_count = spark.sparkContext.defaultParallelism + 5
    plan = executed_plan(
        city_hops(
            create_alternating_city_transactions(
                spark, dict.fromkeys(map(str, range(card_count)), 2)
            )
        )
    )
    assert plan.count("Exchange") == 1
    assert f", {card_count}), REPARTITION_BY_NUM" in plan


def test_hot_key_is_range_partitioned_without_losing_hops(spark, many_small_tasks):
    counts_by_card = {"busy": 60, "quiet": 3, "single": 1}
    with settings(spark, {sequences.HOT_KEY_ROWS_SETTING: "10"}):
        hops_df = city_hops(
            create_alternating_city_transactions(spark, counts_by_card)
        ).select("trans_id", "prev_trans_id")
    assert "rangepartitioning" in executed_plan(hops_df)
    expected_hops = [
        (f"{card} {i}", f"{card} {i - 1}")
        for card, count in counts_by_card.items()
        for i in range(1, count)
    ]
    assert to_multiset(hops_df) == to_multiset(expected_hops)
