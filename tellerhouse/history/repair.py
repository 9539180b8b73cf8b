"""Audit and repair a legacy SCD2 history, or rebuild one from retained extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import OPEN_END, timestamp_sql, to_seconds
from tellerhouse.operators.scd2 import differs_sql, version_end
from tellerhouse.operators.sequences import KeyOrder
from tellerhouse.schemas import Dimension


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Find keys that have duplicates, inverted intervals, overlaps or gaps, or do not have exactly one open version."""
    df = history.filter(f"{key} IS NOT NULL")
    key_order = KeyOrder.measured(df, key, ["effective_from", "effective_to"])
    deduplicated = (
        key_order.clustered(df).groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    )
    versions = deduplicated.selectExpr(
        key,
        "effective_from",
        "effective_to",
        "copies",
        "IF(effective_to < effective_from, NULL, effective_to) AS sound_end",
    )
    audit_exprs = (
        "sum(copies - 1) AS repeated_rows",
        "count_if(sound_end IS NULL) AS inverted_rows",
        f"count_if(sound_end = {timestamp_sql(OPEN_END)}) AS open_rows",
        "count_if(sound_end IS NOT NULL AND effective_from <= covered_to) AS overlap_rows",
        "count_if(sound_end IS NOT NULL AND effective_from > covered_to + INTERVAL 1 SECOND) AS gap_rows",
    )
    return (
        key_order.with_max_before(versions, "sound_end", "covered_to")
        .groupBy(key)
        .agg(*map(F.expr, audit_exprs))
        .filter(
            "open_rows != 1 OR repeated_rows + inverted_rows + overlap_rows + gap_rows > 0"
        )
    )


def repair_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Derive a valid history from each version's ``effective_from`` and values, ignoring the stored ``effective_to``.

    Ties on ``effective_from`` are broken by preferring tombstones, then the greatest attribute values.
    """
    key = dimension.key
    value_cols = ["deleted_flg", *dimension.attributes]
    df = history.filter(f"{key} IS NOT NULL").withColumn(
        "effective_from", to_seconds("effective_from")
    )
    return _build_scd2_versions(
        df, key, "effective_from", ranked_by=value_cols, compared=value_cols
    ).selectExpr(
        key, *dimension.attributes, "effective_from", "effective_to", "deleted_flg"
    )


def rebuild_history(conformed_extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild the history from all extracts, ignoring watermarks so late-arriving changes are applied in order.

    Ties on ``change_ts`` are broken by preferring the latest run. Deletions are not detected.
    """
    key = dimension.key
    df = conformed_extracts.filter(f"{key} IS NOT NULL AND change_ts IS NOT NULL")
    ranked_by = ["run_ts", *dimension.attributes, "create_dt", "update_dt"]
    return _build_scd2_versions(
        df, key, "change_ts", ranked_by, dimension.tracked
    ).selectExpr(
        key,
        *dimension.attributes,
        "IF(previous IS NULL, least(update_dt, change_ts), change_ts) AS effective_from",
        "effective_to",
        "'N' AS deleted_flg",
    )


def _build_scd2_versions(
    df: DataFrame, key: str, time_col: str, ranked_by: list[str], compared: list[str]
) -> DataFrame:
    """Keep the highest-ranked row per key and timestamp, drop unchanged versions, and add ``effective_to``."""
    key_order = KeyOrder.measured(df, key, [time_col])
    deduplicated = (
        key_order.clustered(df)
        .groupBy(key, time_col)
        .agg(F.expr(f"max(struct({', '.join(ranked_by)})) AS winner"))
    )
    changes = key_order.with_neighbours(
        deduplicated.selectExpr(key, time_col, "winner.*"),
        compared,
        {"previous": -1},
        keep=f"previous IS NULL OR {differs_sql(compared, 'previous')}",
    )
    return key_order.with_neighbours(changes, [time_col], {"successor": 1}).withColumn(
        "effective_to", version_end(f"successor.{time_col}")
    )
