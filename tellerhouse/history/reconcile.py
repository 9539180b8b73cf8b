"""Reconcile a source extract with the warehouse before or after a merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import timestamp_sql
from tellerhouse.operators.intervals import current_rows, get_open_versions
from tellerhouse.operators.scd2 import differs_sql
from tellerhouse.schemas import Dimension


def match_changes(
    history: DataFrame, observations: DataFrame, dimension: Dimension, run_ts: datetime
) -> DataFrame:
    """Determine each key's merge action by comparing one run's key observations with the history.

    ``action`` is ``new``, ``stale``, ``returned``, ``changed`` or ``unchanged`` for the key's latest
    staged row, or ``deleted`` for an active key that is missing from the extract.
    """
    key = dimension.key
    tracked_cols = dimension.tracked
    run_ts_sql = timestamp_sql(run_ts)
    incoming = observations.groupBy(key).agg(
        F.expr(f"max(struct(change_ts, {', '.join(tracked_cols)})) AS incoming")
    )
    action_expr = f"""
        CASE
            WHEN incoming IS NULL THEN IF(deleted_flg = 'N' AND effective_from < {run_ts_sql}, 'deleted', NULL)
            WHEN incoming.change_ts IS NULL THEN NULL
            WHEN effective_from IS NULL THEN 'new'
            WHEN incoming.change_ts <= effective_from THEN 'stale'
            WHEN deleted_flg = 'Y' THEN 'returned'
            WHEN {differs_sql(tracked_cols, "incoming")} THEN 'changed'
            ELSE 'unchanged'
        END
    """
    return (
        incoming.join(get_open_versions(history), key, "full")
        .selectExpr(
            key,
            f"{action_expr} AS action",
            f"coalesce(incoming.change_ts, {run_ts_sql}) AS change_ts",
        )
        .filter("action IS NOT NULL")
    )


def reconcile(
    history: DataFrame, conformed_extract: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return mismatched keys, labeled ``missing`` (extract only), ``extra`` (warehouse only) or ``differs``.

    This detects changes that the watermark misses because their timestamp is backdated or null.
    """
    key = dimension.key
    tracked_cols = dimension.tracked
    source = conformed_extract.filter(f"{key} IS NOT NULL").selectExpr(
        key, *tracked_cols, "true AS in_source", "change_ts"
    )
    target = current_rows(history).selectExpr(
        key, *tracked_cols, "false AS in_source", "effective_from"
    )
    agg_exprs = [
        F.expr(f"max({name}) AS {name}")
        for name in ("in_source", "change_ts", "effective_from")
    ]
    finding_expr = "CASE WHEN effective_from IS NULL THEN 'missing' WHEN NOT in_source THEN 'extra' ELSE 'differs' END"
    return (
        source.unionByName(target, allowMissingColumns=True)
        .groupBy(key, *tracked_cols)
        .agg(*agg_exprs)
        .groupBy(key)
        .agg(
            F.expr("bool_or(in_source AND effective_from IS NOT NULL) AS agree"),
            *agg_exprs,
        )
        .filter("NOT agree")
        .selectExpr(
            key,
            f"{finding_expr} AS finding",
            "change_ts AS source_change_ts",
            "effective_from",
        )
    )
