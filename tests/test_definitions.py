"""Tests that every query with a SQL definition returns the same rows and columns as that definition."""

import pytest

from tellerhouse.catalog import all_queries
from tellerhouse.operators import intervals
from tellerhouse.sql_definitions import statements
from tests.support.frames import assert_matches_definition, run_sql_definition

QUERIES = all_queries()
DEFINITIONS = {name: name for name in QUERIES if name in statements()} | {
    "daily_run_backfill": "fraud_report_by_run",
    "daily_run_restart": "row_counts_by_run",
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_definition_on_edge_case_data(spark, awkward, name):
    assert run_sql_definition(
        awkward, DEFINITIONS[name]
    ), "the awkward bank gives this query nothing to find"
    assert_matches_definition(QUERIES[name](spark, awkward), awkward, DEFINITIONS[name])


@pytest.mark.parametrize(
    "name",
    [
        "fraud_exposure",
        "fraud_city_hop",
        "card_ownership_timeline",
        "client_change_log",
        "history_merge_log",
        "account_daily_statement",
    ],
)
def test_matches_definition_on_persisted_warehouse(
    spark, awkward, awkward_warehouse, every_key_is_hot, name
):
    assert_matches_definition(
        QUERIES[name](spark, awkward_warehouse.root), awkward, name
    )


@pytest.mark.parametrize("name", ["fraud_report_event_time", "account_daily_statement"])
def test_matches_definition_when_versions_exceed_join_limit(
    spark, awkward, awkward_warehouse, many_small_tasks, monkeypatch, name
):
    monkeypatch.setattr(intervals, "MAX_VERSIONS_TO_JOIN", 1)
    assert_matches_definition(
        QUERIES[name](spark, awkward_warehouse.root), awkward, name
    )
