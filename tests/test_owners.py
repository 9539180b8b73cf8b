"""Tests for card ownership as of each run."""

from tellerhouse.operators.intervals import as_known_at_runs
from tellerhouse.plans.tables import Tables
from tellerhouse.screening.owners import card_owners_by_run
from tests.support.awkward_bank import RUNS
from tests.support.frames import to_multiset, executed_plan


def test_versions_are_joined_before_exploding_by_run(spark, awkward_warehouse):
    chain = Tables(spark, awkward_warehouse.root).chain()
    owners_df = card_owners_by_run(chain, RUNS)
    assert executed_plan(owners_df).count("Generate explode") == 1

    cards_df, accounts_df, clients_df = chain.links(
        lambda df: as_known_at_runs(df, RUNS), "as_of_ts AS run_ts"
    )
    expected_df = cards_df.join(accounts_df, ["account_num", "run_ts"]).join(
        clients_df, ["client_id", "run_ts"]
    )
    assert not owners_df.isEmpty()
    assert to_multiset(owners_df) == to_multiset(expected_df.select(owners_df.columns))
