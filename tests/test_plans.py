"""Tests that physical plans avoid operations that would not scale on a large cluster."""

import re

import pytest

from tellerhouse.catalog import all_queries
from tellerhouse.schemas import FACT_TRANSACTIONS
from tellerhouse.sources.landed import filter_by_runs
from tests.support.awkward_bank import RUNS
from tests.support.frames import executed_plan, settings

QUERIES = all_queries()
UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "SinglePartition",
    "EvalPython",
)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_transactions",
        "fraud_city_hop",
        "card_velocity",
        "fraud_daily_summary",
        "top_fraud_terminals",
        "unscreened_cards",
        "turnover_rollup",
        "account_daily_statement",
        "dimension_churn",
        "duplicate_clients",
        "duplicate_client_groups",
        "transaction_anomalies",
        "approx_heavy_hitters",
    ],
)
def test_reports_avoid_forced_broadcasts_single_partitions_and_python_udfs(
    spark, awkward_warehouse, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(QUERIES[name](spark, awkward_warehouse.root))
    assert [operator for operator in UNSCALABLE_PLAN_PATTERNS if operator in plan] == []


def test_watermark_filter_is_pushed_down_to_scan(spark, awkward):
    plan = executed_plan(QUERIES["extract_incremental"](spark, awkward))
    assert "PushedFilters: [IsNotNull(run_ts), EqualTo(run_ts" in plan
    assert "Or(GreaterThan(update_dt" in plan


def test_report_scan_prunes_unused_columns(spark, awkward_warehouse):
    plan = executed_plan(
        QUERIES["amount_rounding_drift"](spark, awkward_warehouse.root)
    )
    assert "ReadSchema: struct<trans_date:timestamp_ntz,amt:decimal(18,2)>" in plan


def test_run_filter_prunes_fact_table_partitions(awkward_warehouse):
    plan = executed_plan(
        filter_by_runs(awkward_warehouse.read(FACT_TRANSACTIONS), RUNS[-1:])
    )
    assert "PartitionFilters: [isnotnull(run_ts" in plan


def test_fraud_report_does_not_shuffle_fact_table_by_trans_id(spark, awkward_warehouse):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            QUERIES["fraud_report_all_types"](spark, awkward_warehouse.root)
        )
    assert not re.search(r"hashpartitioning\(trans_id#\d+, \d+\)", plan)


def test_backtest_materializes_only_columns_used_by_rules(spark, awkward):
    files = QUERIES["fraud_rule_backtest"](spark, awkward).inputFiles()
    materialized_df = spark.read.parquet(
        *[file for file in files if "tellerhouse-table-" in file]
    )
    required_columns = {
        "run_ts",
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        "oper_result",
        "terminal_city",
    }
    assert set(materialized_df.columns) == required_columns
