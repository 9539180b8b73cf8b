"""Change views over SCD2 histories. These assume valid histories with no gaps between versions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.intervals import join_overlapping, live, merge_adjacent
from tellerhouse.schemas import Dimension
from tellerhouse.screening.owners import OwnershipChain

_SUCCESSOR_START = "effective_to + INTERVAL 1 SECOND"


def build_change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row for each tracked attribute or delete flag that changed between consecutive versions.

    Each version is joined to the one that ends a second earlier, so even a skewed key with many
    versions is distributed across all tasks.
    """
    key = dimension.key
    compare_cols = [*dimension.tracked, "deleted_flg"]
    values_expr = f"struct({', '.join(compare_cols)})"
    closed_versions = history.filter("closed_run_ts IS NOT NULL")
    old_versions = closed_versions.selectExpr(
        key, f"{_SUCCESSOR_START} AS changed_at", f"{values_expr} AS old"
    )
    new_versions = history.selectExpr(
        key, "effective_from AS changed_at", f"{values_expr} AS new"
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in compare_cols
    )
    return (
        new_versions.join(old_versions, [key, "changed_at"])
        .selectExpr(
            key,
            "changed_at",
            f"stack({len(compare_cols)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def count_daily_changes(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Count new, changed, deleted and reactivated keys per dimension and day, with the end-of-day active total."""
    return _count_changes_by_period(
        histories, "change_day", "date(effective_from)", f"date({_SUCCESSOR_START})"
    )


def count_changes_by_run(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Count key changes per dimension and load run, as control totals for each merge."""
    return _count_changes_by_period(histories, "run_ts", "run_ts", "closed_run_ts")


def build_ownership_timeline(chain: OwnershipChain) -> DataFrame:
    """Return the maximal intervals in which each card belonged to one account and client.

    Versions that differ only in unrelated attributes, such as phone number, are merged before the joins,
    so every resulting interval boundary is an actual ownership change. ``chain`` should be materialized.
    """
    cards, accounts, clients = chain.links(live, "effective_from", "effective_to")
    account_holders = join_overlapping(
        merge_adjacent(accounts, "account_num", "client_id"),
        merge_adjacent(clients, "client_id"),
        "client_id",
    )
    return join_overlapping(cards, account_holders, "account_num").selectExpr(
        "card_num",
        "account_num",
        "client_id",
        "effective_from AS owned_from",
        "effective_to AS owned_to",
    )


def _count_changes_by_period(
    histories: Mapping[str, DataFrame],
    period_col: str,
    period_expr: str,
    next_period_expr: str,
) -> DataFrame:
    """Count versions by change type and period without shuffling by key.

    A closed version identifies both its successor's period and the state before the change. Any version
    start without a corresponding close is a new key.
    """
    events_expr = f"stack(2, {period_expr}, true, {next_period_expr}, false) AS ({period_col}, starts)"
    event_dfs = [
        history.selectExpr(
            f"'{name}' AS dimension",
            "deleted_flg = 'Y' AS tombstone",
            "closed_run_ts",
            events_expr,
        )
        for name, history in histories.items()
    ]
    count_exprs = (
        "count_if(starts) - count_if(NOT starts) AS added",
        "count_if(NOT starts) - count_if(tombstone) AS changed",
        "count_if(starts AND tombstone) AS deleted",
        "count_if(NOT starts AND tombstone) AS returned",
    )
    live_keys_expr = f"sum(added + returned - deleted) OVER (PARTITION BY dimension ORDER BY {period_col}) AS live_keys"
    return (
        reduce(DataFrame.union, event_dfs)
        .filter("starts OR closed_run_ts IS NOT NULL")
        .groupBy("dimension", period_col)
        .agg(*map(F.expr, count_exprs))
        .selectExpr("*", live_keys_expr)
    )
