"""Rules on the sequence of a card's transactions. None of them gives a very busy card to one task.

City hops and amount guessing read their input more than once, so it should be stored.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.amounts import TOTAL_TYPE
from tellerhouse.functions.text import folded
from tellerhouse.functions.times import seconds_since_year_one
from tellerhouse.operators.joins import lookup_join
from tellerhouse.operators.sequences import scan_neighbours
from tellerhouse.screening.rules import AMOUNT_GUESSING, CITY_HOP

HOP_SECONDS = 3600
GUESSING_SECONDS = 1200
GUESSING_MIN_DECLINES = 3
VELOCITY_SECONDS = 3600

# Input columns required by each rule.
HOP_INPUT_COLUMNS = ("trans_id", "card_num", "trans_date", "terminal_city")
GUESSING_INPUT_COLUMNS = ("trans_id", "card_num", "trans_date", "amt", "oper_result")

_DAY_SECONDS = 86_400
_scan_cards = partial(scan_neighbours, key="card_num", order=("trans_date", "trans_id"))


def city_hops(located: DataFrame, within_seconds: int = HOP_SECONDS) -> DataFrame:
    """Detect impossible travel: transactions within ``within_seconds`` of the card's previous one in another city."""
    city_transactions = located.filter("terminal_city IS NOT NULL").select(
        *HOP_INPUT_COLUMNS
    )
    gap_expr = "bigint(trans_date - previous.trans_date)"
    hops = _scan_cards(
        city_transactions,
        columns=["trans_id", "trans_date", "terminal_city"],
        offsets={"previous": -1},
        keep=f"terminal_city != previous.terminal_city AND {gap_expr} <= {within_seconds}",
    )
    return hops.filter(
        folded("terminal_city") != folded("previous.terminal_city")
    ).selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "terminal_city",
        "previous.trans_id AS prev_trans_id",
        "previous.terminal_city AS prev_city",
        f"{gap_expr} AS gap_seconds",
        f"{CITY_HOP} AS event_type",
    )


def amount_guessing(
    transactions: DataFrame,
    declines: int = GUESSING_MIN_DECLINES,
    within_seconds: int = GUESSING_SECONDS,
) -> DataFrame:
    """Detect successful transactions directly after a rapid series of declines, with amounts decreasing throughout."""
    attempt_offsets = {f"try_{lag}": -lag for lag in range(declines, 0, -1)}
    first_attempt = f"try_{declines}"
    amount_columns = [*(f"{attempt}.amt" for attempt in attempt_offsets), "amt"]
    conditions = [
        "succeeded",
        *(f"{attempt}.declined" for attempt in attempt_offsets),
        *(f"{higher} > {lower}" for higher, lower in pairwise(amount_columns)),
        f"bigint(trans_date - {first_attempt}.trans_date) <= {within_seconds}",
    ]
    columns = ["trans_id", "card_num", "trans_date", "amt"]
    outcome_exprs = (
        "oper_result = 'SUCCESS' AS succeeded",
        "oper_result = 'REJECT' AS declined",
    )
    attempts = transactions.selectExpr(*columns, *outcome_exprs)
    hits = _scan_cards(
        attempts,
        columns=["trans_id", "trans_date", "amt", "declined"],
        offsets=attempt_offsets,
        keep=" AND ".join(conditions),
    )
    return hits.selectExpr(
        *columns,
        f"{first_attempt}.trans_id AS first_trans_id",
        f"{first_attempt}.amt AS first_amt",
        f"{AMOUNT_GUESSING} AS event_type",
    )


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Add the card's rolling one-hour transaction count, decline count and amount, including the current row.

    Transactions are pre-aggregated per card and second. Windows are partitioned by card and day, with
    a one-hour overlap from the previous day, so no partition exceeds 90,000 rows. Each rolling
    sum is the difference of two cumulative sums, which Spark computes in linear time.
    """
    metrics = {
        "hour_count": "count(*)",
        "hour_rejects": "count_if(oper_result = 'REJECT')",
        "hour_amt": "sum(amt)",
    }
    with_seconds = transactions.withColumn(
        "second", seconds_since_year_one("trans_date")
    )
    day_buckets_expr = f"sequence(second div {_DAY_SECONDS}, (second + {VELOCITY_SECONDS - 1}) div {_DAY_SECONDS})"

    def cumulative_sum_sql(metric: str, frame_end: str) -> str:
        window_spec = f"PARTITION BY card_num, day ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"coalesce(sum({metric}) OVER ({window_spec}), 0)"

    rolling_sums = [
        f"{cumulative_sum_sql(metric, 'CURRENT ROW')} - {cumulative_sum_sql(metric, f'{VELOCITY_SECONDS} PRECEDING')} AS {metric}"
        for metric in metrics
    ]
    per_second = (
        with_seconds.groupBy("card_num", "second")
        .agg(*[F.expr(f"{sql} AS {metric}") for metric, sql in metrics.items()])
        .selectExpr("*", f"explode({day_buckets_expr}) AS day")
        .selectExpr("card_num", "second", "day", *rolling_sums)
        .filter(f"day = second div {_DAY_SECONDS}")
    )
    return lookup_join(with_seconds, per_second, ["card_num", "second"]).selectExpr(
        *transactions.columns,
        "hour_count",
        "hour_rejects",
        f"CAST(hour_amt AS {TOTAL_TYPE}) AS hour_amt",
    )
