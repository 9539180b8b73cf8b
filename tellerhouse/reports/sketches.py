"""Approximate aggregations that use mergeable sketches to avoid shuffling the entire fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import timestamp_ntz_lit
from tellerhouse.plans.loader import Loader
from tellerhouse.sources.landed import filter_by_runs
from tellerhouse.storage.warehouse import Table, Warehouse

TERMINAL_SUMMARIES = Table(
    "terminal_summaries",
    "terminal string, run_ts timestamp_ntz, transactions bigint, cards binary",
)

# 2^14 HyperLogLog registers give a standard error of 0.8%. Sketches of terminals with few cards are much smaller.
CARD_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-aggregate the large per-task sketches in 256 groups so that no single task has to merge them all.
_MERGE_GROUP = "pmod(spark_partition_id(), 256) AS merge_group"


def store_terminal_summaries(
    transactions: DataFrame, source_rows: DataFrame, warehouse: Warehouse
) -> None:
    """Store a transaction count and an HLL sketch of cards per terminal and run.

    Processes the runs in ``source_rows`` that are new or have gained rows.
    """
    loader = Loader(warehouse)
    pending_runs, reprocessed_runs, _ = loader.claim_rows(
        TERMINAL_SUMMARIES, source_rows
    )
    # Rows added to an earlier run may supersede their duplicates in later runs, so recompute those runs too.
    stale_runs = [
        run
        for run in loader.tables.runs(TERMINAL_SUMMARIES)
        if reprocessed_runs and run >= reprocessed_runs[0]
    ]
    summaries = (
        filter_by_runs(transactions, pending_runs + stale_runs)
        .filter("terminal IS NOT NULL")
        .groupBy("terminal", "run_ts")
        .agg(
            F.expr("count(*) AS transactions"),
            F.hll_sketch_agg("card_num", CARD_SKETCH_BITS).alias("cards"),
        )
    )
    if stale_runs:
        unchanged_summaries = loader.tables.read(TERMINAL_SUMMARIES).filter(
            F.col("run_ts") < timestamp_ntz_lit(stale_runs[0])
        )
        loader.tables.replace(TERMINAL_SUMMARIES, unchanged_summaries.union(summaries))
    elif pending_runs:
        loader.tables.append(TERMINAL_SUMMARIES, summaries)
    loader.finish()


def estimate_terminal_cards(summaries: DataFrame) -> DataFrame:
    """Merge per-run summaries into a transaction count and an approximate distinct card count per terminal."""
    return summaries.groupBy("terminal").agg(
        F.expr("sum(transactions) AS transactions"),
        F.expr(
            "least(hll_sketch_estimate(hll_union_agg(cards)), sum(transactions)) AS approx_cards"
        ),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of amounts per day and operation type.

    The KLL sketch stores integer cents, so every estimate is an observed amount. ``percentile_approx``
    uses doubles and can lose precision on large amounts.
    """
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS decimal(18,2)) AS {name}"
        for name, rank in QUANTILES.items()
    ]
    return (
        transactions.selectExpr(
            "date(trans_date) AS trans_day", "oper_type", "amt", _MERGE_GROUP
        )
        .groupBy("trans_day", "oper_type", "merge_group")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(amt * 100), {QUANTILE_SKETCH_SIZE}) AS cents"
            ),
        )
        .groupBy("trans_day", "oper_type")
        .agg(
            F.expr("sum(transactions) AS transactions"),
            F.expr(f"kll_merge_agg_bigint(cents, {QUANTILE_SKETCH_SIZE}) AS cents"),
        )
        .selectExpr("trans_day", "oper_type", "transactions", *quantile_exprs)
    )


def find_heavy_hitters(
    transactions: DataFrame, threshold_divisor: int = 1000
) -> DataFrame:
    """The cards and terminals that have at least one in ``one_in`` of all transactions.

    The sketch never counts too low, so none is missed. It counts too high by at most about a quarter
    of that threshold, which lets a few slightly smaller ones in.
    """
    max_items_tracked = 10 * threshold_divisor
    unpivot_sql = (
        "stack(2, 'card', card_num, 'terminal', terminal) AS (kind, entity_id)"
    )
    return (
        transactions.selectExpr(unpivot_sql, _MERGE_GROUP)
        .groupBy("kind", "merge_group")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(
                f"approx_top_k_accumulate(entity_id, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("kind")
        .agg(
            F.expr("sum(total) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "kind",
            "total",
            f"approx_top_k_estimate(sketch, {2 * threshold_divisor}) AS leaders",
        )
        .selectExpr("kind", "total", "inline(leaders) AS (entity_id, approx_count)")
        .filter(
            f"entity_id IS NOT NULL AND approx_count * {threshold_divisor} >= total"
        )
        .drop("total")
    )
