"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tellerhouse.reports import queries
from tellerhouse.screening.queries import blacklist_prefilter
from tests.support.awkward_bank import RUNS
from tests.support.frames import to_multiset, run_sql_definition, write_landed


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_cards_per_terminal(spark, folder, warehouse):
    cards_by_terminal = defaultdict(list)
    for _, _, _, card, _, _, terminal, _ in run_sql_definition(
        folder, "fact_transactions"
    ):
        cards_by_terminal[terminal].append(card)
    estimates = queries.approx_terminal_cards(spark, folder, warehouse).collect()
    assert {row.terminal for row in estimates} == cards_by_terminal.keys() - {None}
    for terminal, transaction_count, estimate in estimates:
        exact_count = len(set(cards_by_terminal[terminal]))
        assert transaction_count == len(cards_by_terminal[terminal])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert to_multiset(
        queries.approx_terminal_cards(spark, folder, warehouse)
    ) == to_multiset(estimates)


def test_sketches_update_when_rows_arrive_for_loaded_run(spark, warehouse, tmp_path):
    key_run_pairs = [
        ("1", RUNS[0]),
        ("2", RUNS[1]),
        ("3", RUNS[2]),
        ("3", RUNS[1]),
        ("4", RUNS[1]),
    ]
    rows = [
        (key, "2024-01-01 10:00:00", "5", f"card {key}", None, None, "T", run_ts)
        for key, run_ts in key_run_pairs
    ]
    for landed_count, expected_count in ((3, 3), (5, 4)):
        folder = write_landed(tmp_path, transaction_feed=rows[:landed_count])
        assert to_multiset(
            queries.approx_terminal_cards(spark, folder, warehouse)
        ) == to_multiset([("T", expected_count, expected_count)])


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_group = defaultdict(list)
    for _, trans_ts, amount, _, operation_type, *_ in run_sql_definition(
        folder, "fact_transactions"
    ):
        amounts_by_group[trans_ts.date(), operation_type].append(amount)
    estimates = queries.approx_amount_quantiles(spark, folder).collect()
    assert {
        (day, operation_type): count for day, operation_type, count, *_ in estimates
    } == {key: len(values) for key, values in amounts_by_group.items()}
    for day, operation_type, count, *quantiles in estimates:
        amounts = sorted(amounts_by_group[day, operation_type])
        tolerance = 0.001 * count + 1
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_heavy_hitters(spark, folder):
    transactions = run_sql_definition(folder, "fact_transactions")
    exact_counts = Counter(
        [("card", row[3]) for row in transactions]
        + [("terminal", row[6]) for row in transactions if row[6]]
    )
    estimates = {
        (entity_type, entity): count
        for entity_type, entity, count in queries.approx_heavy_hitters(
            spark, folder
        ).collect()
    }
    assert estimates.keys() >= {
        entity
        for entity, count in exact_counts.items()
        if count >= 0.001 * len(transactions)
    }
    for entity, count in estimates.items():
        assert exact_counts[entity] >= 0.0005 * len(transactions)
        assert abs(count - exact_counts[entity]) <= 0.0005 * len(transactions)


def test_blacklist_prefilter_has_no_false_negatives(spark, folder):
    blacklisted_passports = {
        passport for passport, *_ in run_sql_definition(folder, "fact_blacklist")
    }
    clients = {
        (row[0], row[5]) for row in run_sql_definition(folder, "current_rows") if row[5]
    }
    candidates = set(to_multiset(blacklist_prefilter(spark, folder)))
    assert (
        set()
        < {client for client in clients if client[1] in blacklisted_passports}
        <= candidates
        <= clients
    )
    non_blacklisted_passports = {
        passport for _, passport in clients
    } - blacklisted_passports
    assert (
        len({passport for _, passport in candidates} - blacklisted_passports)
        <= 0.01 * len(non_blacklisted_passports) + 5
    )
